"""Landed change messages replayed through the streaming jobs, as if they arrived now.

A replay rebuilds a target from history with the batches the live stream would
have cut.  The landed table is read in place, in the order of arrival.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshtable.plans.definitions import JobDefinition
from freshtable.plans.estate import ORDER_TABLE, PREFIX, USER_GROUP, USER_TABLE
from freshtable.plans.handlers import ORDER_FIELDS, ORDER_MIRROR, USER_INCOME
from freshtable.session import new_run_dir
from freshtable.sources.offsets import current_offsets
from freshtable.sources.tables import read_table
from freshtable.streaming.coalesced import start_coalesced_refresh
from freshtable.streaming.jobs import (order_history_refresh, order_totals_refresh, order_wide_refresh,
                                       user_income_stream)
from freshtable.streaming.landed import LandedTopics, between_offsets, copy_stream, in_arrival_order
from freshtable.streaming.open_windows import RECORD
from freshtable.streaming.refresh import start_batch_report

BEHIND_GROUP = "user_handle.v2"


def _landed(spark: SparkSession, tables_dir: str) -> LandedTopics:
    return in_arrival_order(read_table(spark, tables_dir, "change_messages"))


def count_or_time_batches_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The count-or-time batches of both handled tables, cut on the replayed stream."""
    run_dir = new_run_dir(spark, "count_or_time_batches_stream")
    job = JobDefinition(name="crm_batches", topic_prefix=PREFIX,
                        handlers=(USER_INCOME, ORDER_MIRROR)).validate()
    start_batch_report(spark, job, _landed(spark, tables_dir), f"{run_dir}/batches",
                       f"{run_dir}/checkpoint").awaitTermination()
    return spark.read.schema(
        "table_name string, window_start timestamp, batch_no int, n long, "
        "first_arrival timestamp, last_arrival timestamp, fired_by string"
    ).option("recursiveFileLookup", "true").parquet(f"{run_dir}/batches")


def user_income_sync_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user refresh run continuously over the replayed stream."""
    run_dir = new_run_dir(spark, "user_income_sync_stream")
    refresh, table = user_income_stream(spark, _landed(spark, tables_dir), tables_dir, run_dir)
    refresh.awaitTermination()
    return table.read().select("name", "phone", "address")


def order_wide_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide orders after the replayed stream: every order that a change touched."""
    run_dir = new_run_dir(spark, "order_wide_stream")
    refresh, table = order_wide_refresh(spark, _landed(spark, tables_dir), tables_dir, run_dir)
    refresh.awaitTermination()
    return table.read().drop("_version")


def user_income_sync_resume(spark: SparkSession, tables_dir: str, stop_at: int = 1) -> DataFrame:
    """Stop the streaming refresh after micro-batch ``stop_at`` wrote but before it
    was recorded as done, restart it from its checkpoint and run to the end."""
    run_dir = new_run_dir(spark, "user_income_sync_resume")
    landed = _landed(spark, tables_dir)
    refresh, _ = user_income_stream(spark, landed, tables_dir, run_dir,
                                    fail_after_write=lambda batch_id: batch_id == stop_at)
    try:
        refresh.awaitTermination()
    except Exception as stop:
        if f"stopped after writing batch {stop_at}" not in str(stop):
            raise
    refresh, table = user_income_stream(spark, landed, tables_dir, run_dir)
    refresh.awaitTermination()
    return table.read().select("name", "phone", "address")


def order_mirror_as_of(spark: SparkSession, tables_dir: str, at: str = "2026-02-15 00:00:00") -> DataFrame:
    """The order mirror as it stood at ``at`` (UTC), read from the orders' history.

    ``written_at`` is when the latest batch up to then wrote the order.
    """
    run_dir = new_run_dir(spark, "order_mirror_as_of")
    refresh, table = order_history_refresh(spark, _landed(spark, tables_dir), tables_dir, run_dir)
    refresh.awaitTermination()
    moment = F.timestamp_micros(F.lit(int(datetime.fromisoformat(at).replace(tzinfo=UTC).timestamp()) * 1_000_000))
    rest = [name for name in ORDER_FIELDS if name != "id"]
    latest = F.max_by(F.struct(*rest, "written_at"), "written_at").alias("latest")
    return table.read().where(F.col("written_at") <= moment).groupBy("id").agg(latest).select("id", "latest.*")


def replay_order_totals(spark: SparkSession, tables_dir: str, mirror_start: DataFrame) -> DataFrame:
    """Order totals per status after the replayed stream, for a mirror that begins as ``mirror_start``."""
    refresh, _, totals = order_totals_refresh(spark, _landed(spark, tables_dir), tables_dir,
                                              new_run_dir(spark, "order_totals"), mirror_start)
    refresh.awaitTermination()
    return totals.read()


def coalesced_key_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every refresh of a user or an order in a replay that collects each key's changes first."""
    refresh, keys = start_coalesced_refresh(
        spark, _landed(spark, tables_dir), PREFIX, tables_dir, new_run_dir(spark, "coalesced_key_refresh"),
        {USER_TABLE: "ods_user", ORDER_TABLE: "ods_order"})
    refresh.awaitTermination()
    keys.take(spark.createDataFrame([], RECORD), None, "end")
    return keys.refreshes()


def version_catch_up_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user changes that version 2 of the user job must still read to reach version 1.

    They run from the committed offset of one group to that of the other, for
    every partition that both have committed.
    """
    run_dir = new_run_dir(spark, "version_catch_up_stream")
    topic = f"{PREFIX}.{USER_TABLE}"
    current = current_offsets(read_table(spark, tables_dir, "offset_commits").where(F.col("topic") == topic))
    low, high = (current.where(F.col("group_id") == group).select("topic", "kpartition", F.col("committed_offset").alias(name))
                 for group, name in ((BEHIND_GROUP, "low"), (USER_GROUP, "high")))
    topics = between_offsets(read_table(spark, tables_dir, "change_messages"), low.join(high, ["topic", "kpartition"]))
    columns = "kpartition int, koffset long, arrival_ts timestamp, value string"
    if not topics.steps:
        return spark.createDataFrame([], columns)
    copy_stream(spark, topics, f"{run_dir}/changes", f"{run_dir}/checkpoint",
                ["kpartition", "koffset", "arrival_ts", "value"])
    return spark.read.schema(columns).option("recursiveFileLookup", "true").parquet(f"{run_dir}/changes")
