"""Reading source tables from a database, in parallel ranges of a key.

A plain JDBC read is one query on one connection.  Giving Spark the key
column and its bounds splits the read into ``num_partitions`` disjoint key
ranges, one connection each.  Lookups of a few changed keys push an ``IN``
list to the database instead of scanning the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshtable.plans.definitions import Database
from freshtable.sinks.jdbc import _properties


def key_bounds(spark: SparkSession, db: Database, table: str, key: str) -> tuple[int, int] | None:
    """Least and greatest key, from one small query."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(db.url(), query, properties=_properties(db)).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_table_ranges(spark: SparkSession, db: Database, table: str, key: str,
                      num_partitions: int = 8, fetchsize: int = 10000) -> DataFrame:
    """The whole table, read as ``num_partitions`` disjoint ranges of ``key``.

    Spark's range split covers the whole key domain (the first range is open
    below, the last open above, NULL keys go with the first), so every row is
    read exactly once.
    """
    props = {**_properties(db), "fetchsize": str(fetchsize)}
    bounds = key_bounds(spark, db, table, key)
    if bounds is None:
        return spark.read.jdbc(db.url(), table, properties=props)
    lo, hi = bounds
    return spark.read.jdbc(db.url(), table, column=key, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=num_partitions, properties=props)


def lookup_keys(spark: SparkSession, db: Database, table: str, key: str, keys: DataFrame,
                max_in_list: int = 1000, num_partitions: int = 8) -> DataFrame:
    """Rows of ``table`` whose ``key`` is among ``keys`` (one column of keys).

    At most ``max_in_list + 1`` distinct keys are fetched to the driver: if
    they fit, they are pushed to the database as an ``IN`` list; otherwise
    the table is read in key ranges and semi-joined with the keys.
    """
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    sample = [r[0] for r in distinct.limit(max_in_list + 1).collect()]
    if len(sample) <= max_in_list:
        if not sample:
            return read_table_ranges(spark, db, table, key, 1).limit(0)
        return (spark.read.jdbc(db.url(), table, properties=_properties(db))
                .where(F.col(key).isin(sample)))
    return read_table_ranges(spark, db, table, key, num_partitions).join(
        distinct, on=key, how="left_semi")
