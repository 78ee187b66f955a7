"""Merge statements of the staging-and-merge database upsert (no database is run)."""

import pytest

from freshtable.plans.definitions import Database
from freshtable.sinks.jdbc import merge_statement

COLS = ["name", "phone", "address"]


def test_postgresql_merge():
    sql = merge_statement("postgresql", "ads_user_income", "ads_user_income_staging",
                          ["name", "phone"], COLS, ["address"])
    assert sql == ('INSERT INTO ads_user_income ("name", "phone", "address") SELECT "name", '
                   '"phone", "address" FROM ads_user_income_staging ON CONFLICT ("name", '
                   '"phone") DO UPDATE SET "address" = EXCLUDED."address"')


def test_mysql_and_derby_merge():
    mysql = merge_statement("mysql", "t", "s", ["name", "phone"], COLS, ["address"])
    assert "ON DUPLICATE KEY UPDATE `address` = s.`address`" in mysql
    derby = merge_statement("derby", "t", "s", ["name", "phone"], COLS, ["address"])
    assert 't."name" = s."name" AND t."phone" = s."phone"' in derby
    assert "WHEN NOT MATCHED THEN INSERT" in derby


def test_unknown_dialect_and_urls():
    with pytest.raises(ValueError):
        merge_statement("oracle", "t", "s", ["k"], ["k"], [])
    db = Database("postgresql", host="h", port=5432, database="d", schema="ads")
    assert db.url() == "jdbc:postgresql://h:5432/d?currentSchema=ads"
