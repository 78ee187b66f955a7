"""Lookups through the key index against a scan of the whole table."""

import random

from pyspark.sql import functions as F

from freshtable.schemas import SOURCE_USER
from freshtable.sources.key_index import KeyIndex


def _users(spark, ids, name):
    return spark.createDataFrame([(n,) for n in ids], "id long").select(
        "id", F.lit(name).alias("name"), *(F.lit(None).cast(kind).alias(column) for column, kind in
                                           (("phone", "string"), ("address", "string"), ("updated_at", "timestamp"))))


def _found(index, spark, ids):
    found = index.lookup(spark.createDataFrame([(n,) for n in ids], "id long"))
    return sorted((r["id"], r["name"]) for r in found.rows.collect()), found.opened, found.skipped


def test_lookups_open_only_files_that_may_hold_a_key(spark, run_dir):
    rng = random.Random(1)
    ids = [rng.randrange(-(1 << 62), 1 << 62) for _ in range(6000)]
    source = f"{run_dir}/of users"               # a blank, as Spark writes such names differently
    _users(spark, ids, "old").repartition(12, "id").write.parquet(source)
    index = KeyIndex(spark, f"{run_dir}/index", source, "id", SOURCE_USER)
    files = index.update()
    assert files == 12 and index.update() == 0
    for wanted in ([ids[0]], ids[:3], [ids[5], ids[5], None, 17]):
        rows, opened, skipped = _found(index, spark, wanted)
        assert rows == sorted((n, "old") for n in {*wanted} & {*ids})
        assert 1 <= opened <= len(wanted) + 1 and opened + skipped == 12
    assert _found(index, spark, ids)[:2] == (sorted((n, "old") for n in ids), 12)
    assert _found(index, spark, [None]) == ([], 0, 12)


def test_new_and_replaced_files_are_found(spark, run_dir):
    source = f"{run_dir}/users"
    _users(spark, range(0, 100), "old").repartition(3).write.parquet(source)
    index = KeyIndex(spark, f"{run_dir}/index", source, "id", SOURCE_USER)
    assert _found(index, spark, [5, 500])[0] == [(5, "old")]
    _users(spark, range(400, 600), "more").write.mode("append").parquet(source)
    assert _found(index, spark, [5, 500])[0] == [(5, "old"), (500, "more")]
    _users(spark, [5, 6], "new").repartition(2, "id").write.mode("overwrite").parquet(source)
    assert _found(index, spark, [5, 500])[0] == [(5, "new")]
    assert _found(KeyIndex(spark, f"{run_dir}/index", source, "id", SOURCE_USER), spark, [6])[0] == [(6, "new")]


def test_files_without_keys_and_a_single_file(spark, run_dir):
    _users(spark, [None, None], "none").coalesce(1).write.parquet(f"{run_dir}/users")
    index = KeyIndex(spark, f"{run_dir}/index", f"{run_dir}/users", "id", SOURCE_USER)
    assert _found(index, spark, [1, None]) == ([], 1, 0)
    _users(spark, [1, None], "one").coalesce(1).write.mode("append").parquet(f"{run_dir}/users")
    assert _found(index, spark, [1, None]) == ([(1, "one")], 1, 1)
