"""Upserting into a database table through a staging table and one merge statement.

Spark's JDBC writer has no upsert.  The rows are written in parallel by the
executors into a staging table (overwritten on every attempt, so a retried
batch starts clean), and one statement then merges staging into the target:
``ON CONFLICT`` for PostgreSQL, ``ON DUPLICATE KEY UPDATE`` for MySQL,
``MERGE`` for Derby.  The merge runs in the database, on its unique key, in
one transaction.  Rows are reduced to one per full key before staging,
because a merge statement must never see the same key twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from freshtable.operators.upsert import keep_winner_per_key
from freshtable.plans.definitions import Database

DRIVERS = {
    "postgresql": "org.postgresql.Driver",
    "mysql": "com.mysql.cj.jdbc.Driver",
    "derby": "org.apache.derby.jdbc.EmbeddedDriver",
}


def _quote(dialect: str, name: str) -> str:
    return f"`{name}`" if dialect == "mysql" else f'"{name}"'


def merge_statement(dialect: str, target: str, staging: str, keys: Sequence[str],
                    columns: Sequence[str], update: Sequence[str]) -> str:
    """The statement merging ``staging`` into ``target`` on ``keys``.

    Matched rows get ``update`` columns from staging (NULLs included); other
    staging rows are inserted.  Rows with a NULL key part never match, so
    they are inserted.
    """
    q = lambda c: _quote(dialect, c)
    cols = ", ".join(q(c) for c in columns)
    if dialect == "postgresql":
        sets = ", ".join(f"{q(c)} = EXCLUDED.{q(c)}" for c in update)
        return (f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} "
                f"ON CONFLICT ({', '.join(q(k) for k in keys)}) DO UPDATE SET {sets}")
    if dialect == "mysql":
        sets = ", ".join(f"{q(c)} = s.{q(c)}" for c in update)
        return (f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} AS s "
                f"ON DUPLICATE KEY UPDATE {sets}")
    if dialect == "derby":
        on = " AND ".join(f"t.{q(k)} = s.{q(k)}" for k in keys)
        sets = ", ".join(f"{q(c)} = s.{q(c)}" for c in update)
        values = ", ".join(f"s.{q(c)}" for c in columns)
        return (f"MERGE INTO {target} t USING {staging} s ON {on} "
                f"WHEN MATCHED THEN UPDATE SET {sets} "
                f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({values})")
    raise ValueError(f"no merge statement for dialect {dialect!r}")


def _properties(db: Database) -> dict[str, str]:
    props = {"driver": DRIVERS[db.dialect]}
    if db.user:
        props["user"] = db.user
    if db.password:
        props["password"] = db.password
    return props


def execute(spark, db: Database, statement: str) -> int:
    """Run one statement on the database from the driver; returns the update count."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in _properties(db).items():
        if key != "driver":
            props.setProperty(key, value)
    jvm.java.lang.Class.forName(DRIVERS[db.dialect])
    conn = jvm.java.sql.DriverManager.getConnection(db.url(), props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            count = stmt.executeUpdate(statement)
            conn.commit()
            return count
        finally:
            stmt.close()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def upsert_jdbc(rows: DataFrame, db: Database, target: str, keys: Sequence[str],
                update: Sequence[str], rank: Sequence[str] = (), staging: str | None = None,
                num_partitions: int = 8, batchsize: int = 1000) -> int:
    """Upsert ``rows`` into database table ``target`` (unique on ``keys``).

    Rows are reduced to one per full key (greatest ``rank``) unless ``rank``
    is empty and the caller guarantees it, written to the staging table by
    ``num_partitions`` parallel connections, then merged in one statement.
    Returns the merge's update count.
    """
    columns = [c for c in rows.columns if c not in rank]
    if rank:
        rows = keep_winner_per_key(rows, keys, rank, columns)
    staging = staging or f"{target}_staging"
    (rows.select(*columns).repartition(num_partitions).write
     .mode("overwrite").option("truncate", "true").option("batchsize", str(batchsize))
     .jdbc(db.url(), staging, properties=_properties(db)))
    spark = rows.sparkSession
    return execute(spark, db, merge_statement(db.dialect, target, staging, keys, columns, update))
