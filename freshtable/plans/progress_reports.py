"""How far jobs have come, and where they should start."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshtable.plans.estate import ORDER_TABLE, PREFIX, USER_TABLE, messages
from freshtable.session import new_run_dir
from freshtable.sources.offsets import first_open_records, least_offsets_per_hour, start_offsets
from freshtable.sources.tables import read_table


def consistent_sync_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The moment up to which all targets of each job version hold every change.

    ``pending`` changes have not reached at least one target yet; the earliest of
    them arrived at ``consistent_at``, which is NULL when there is none.
    """
    commits = read_table(spark, tables_dir, "offset_commits").withColumn(
        "version", F.substring_index("group_id", ".", -1))
    groups = commits.groupBy("version").agg(F.sort_array(F.collect_set("group_id")).alias("groups"))
    waiting = first_open_records(messages(spark, tables_dir), commits, "version")
    return groups.join(waiting, "version", "left").select(
        "version", "groups", F.coalesce("pending", F.lit(0)).cast("long").alias("pending"), "consistent_at")


def start_offsets_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offset from which each handled partition holds every change made since a given hour.

    The stored index has a row for each hour of each partition, so more landed
    records only add rows or lower their offsets.
    """
    topics = [f"{PREFIX}.{table}" for table in (USER_TABLE, ORDER_TABLE)]
    path = f"{new_run_dir(spark, 'start_offsets_by_time')}/hours"
    least_offsets_per_hour(messages(spark, tables_dir).where(F.col("topic").isin(topics))).write.parquet(path)
    return start_offsets(spark.read.parquet(path))
