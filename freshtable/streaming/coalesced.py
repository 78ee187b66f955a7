"""Refreshing a key once after many changes, instead of with every batch.

A key's changes are collected until it has been quiet for a while, or until
there are very many; then its source row is looked up once.  What each key still
waits for is a row in a table of its own, so pending keys survive a restart, and
quiet ones are refreshed by the clock, without a later change.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshtable.operators.records import ORDER
from freshtable.plans.definitions import Handler, JobDefinition
from freshtable.schemas import TABLE_SCHEMAS
from freshtable.session import materialize, table_path
from freshtable.sinks.keyed_table import KeyedTable
from freshtable.sinks.rejects import append_rejects
from freshtable.sources.key_index import KeyIndex
from freshtable.streaming.landed import LandedTopics
from freshtable.streaming.refresh import RunningRefresh, StreamSetup, start_stream

QUIET_SECONDS = 600
MOST_CHANGES = 100
# What a key waits for: the number of its next refresh, and the changes collected for it (0: none).
PENDING = "id long, refresh_no int, changes long, first long, last long"
REFRESH = ("table_name string, id long, refresh_no int, first_arrival timestamp, fired_at timestamp, "
           "changes long, fired_by string, found boolean")


def coalesce_changes(records: DataFrame, pending: DataFrame, clock: int | None,
                     quiet_seconds: int = QUIET_SECONDS, most: int = MOST_CHANGES) -> DataFrame:
    """The refreshes that ``records`` and ``pending`` keys make, fired or still open.

    ``clock`` is the time up to which all records have come, in microseconds; None
    says that no more will.  Records must be later than those pending.  Changes
    within one span of ``quiet_seconds`` always belong together, so a key with very
    many changes is cut by one row for each span, not by its records.
    """
    quiet = quiet_seconds * 1_000_000
    at = F.unix_micros("arrival_ts")
    # one shuffle gathers a key's span, drops copies in it and numbers its records
    placed = (records.where("id IS NOT NULL").select("id", *ORDER, F.floor(at / quiet).alias("_span"))
              .repartition("id", "_span").distinct()
              .withColumn("pos", F.row_number().over(Window.partitionBy("id", "_span").orderBy(*ORDER)) - 1))
    placed = materialize(placed)
    waiting = pending.where("changes > 0").select("id", F.lit(-1 << 62).alias("_span"), "changes", "first", "last")
    spans = placed.groupBy("id", "_span").agg(F.count("*").alias("changes"), F.min(at).alias("first"),
                                              F.max(at).alias("last")).union(waiting)
    in_order = Window.partitionBy("id").orderBy("_span")
    apart = F.coalesce(F.col("first") - F.lag("last").over(in_order) >= quiet, F.lit(True))
    spans = spans.withColumn("_apart", apart.cast("int")).withColumn("_group", F.sum("_apart").over(in_order))
    earlier = F.sum("changes").over(Window.partitionBy("id", "_group").orderBy("_span")) - F.col("changes")
    spans = materialize(spans.withColumn("_earlier", earlier))
    # records are counted on from those of earlier spans and of earlier micro-batches
    number = F.floor((F.col("_earlier") + F.col("pos")) / most)
    parts = (placed.join(spans.select("id", "_span", "_group", "_earlier"), ["id", "_span"])
             .groupBy("id", "_group", number.alias("_part"))
             .agg(F.count("*").alias("changes"), F.min(at).alias("first"), F.max(at).alias("last")))
    held = spans.where(F.col("_span") == -1 << 62).select("id", "_group", F.lit(0).cast("long").alias("_part"),
                                                          "changes", "first", "last")
    whole = parts.union(held).groupBy("id", "_group", "_part").agg(
        F.sum("changes").alias("changes"), F.min("first").alias("first"), F.max("last").alias("last"))
    of_key = Window.partitionBy("id").orderBy("_group", "_part")
    full = F.col("changes") >= most
    over = F.lit(True) if clock is None else F.col("last") + quiet <= clock
    return (whole.join(pending.select("id", F.col("refresh_no").alias("_next")), "id", "left")
            .select("id", (F.coalesce("_next", F.lit(0)) + F.row_number().over(of_key) - 1).alias("refresh_no"),
                    "changes", "first", "last",
                    F.when(full, "count").when(over | F.lead("id").over(of_key).isNotNull(), "quiet").alias("fired_by"),
                    F.lead("id").over(of_key).isNull().alias("latest")))


class CoalescedRefresh:
    """Mirrors of source tables, refreshed key by key when a key's changes have been collected."""

    def __init__(self, spark: SparkSession, tables_dir: str, run_dir: str, sources: dict[str, str]):
        self.spark = spark
        self.run_dir = run_dir
        self.indexes = {table: KeyIndex(spark, f"{run_dir}/indexes/{source}", table_path(tables_dir, source), "id",
                                        TABLE_SCHEMAS[source]) for table, source in sources.items()}
        self.pending = {table: KeyedTable(spark, f"{run_dir}/pending/{table}", ["id"]) for table in sources}
        self.mirrors = {table: KeyedTable(spark, f"{run_dir}/mirrors/{table}", ["id"]) for table in sources}
        for table, source in sources.items():
            if not self.pending[table].exists():
                self.mirrors[table].create(spark.createDataFrame([], TABLE_SCHEMAS[source]))
                self.pending[table].create(spark.createDataFrame([], PENDING))

    def take(self, records: DataFrame, clock: int | None, name: str) -> None:
        """Collect the changes of a micro-batch and refresh the keys whose turn it is.

        The pending keys are saved last and with the micro-batch's ``name``, so one
        that was interrupted is done again from the same keys.
        """
        for table, pending in self.pending.items():
            if pending.has_done(name):
                continue
            found = materialize(coalesce_changes(records.where(F.col("table_name") == table), pending.read(), clock))
            fired = found.where("fired_by IS NOT NULL")
            rows = materialize(self.indexes[table].lookup(fired.select("id")).rows)
            self.mirrors[table].upsert_latest(rows, name)
            ends = F.when(F.col("fired_by") == "count", F.col("last")).otherwise(F.col("last") + QUIET_SECONDS * 1_000_000)
            (fired.join(rows.select("id", F.lit(True).alias("_found")), "id", "left")
             .select(F.lit(table).alias("table_name"), "id", "refresh_no", F.timestamp_micros("first").alias("first_arrival"),
                     F.timestamp_micros(ends).alias("fired_at"), "changes", "fired_by",
                     F.col("_found").isNotNull().alias("found"))
             .write.mode("overwrite").parquet(f"{self.run_dir}/refreshes/{table}/{name}"))
            is_open = F.col("fired_by").isNull()
            pending.upsert_latest(found.where("latest").select(
                "id", F.when(is_open, F.col("refresh_no")).otherwise(F.col("refresh_no") + 1).alias("refresh_no"),
                F.when(is_open, F.col("changes")).otherwise(0).alias("changes"), "first", "last"), name)

    def refreshes(self) -> DataFrame:
        """All refreshes so far."""
        return (self.spark.read.schema(REFRESH).option("recursiveFileLookup", "true")
                .parquet(f"{self.run_dir}/refreshes"))


def start_coalesced_refresh(spark: SparkSession, messages: DataFrame | LandedTopics, prefix: str, tables_dir: str,
                            run_dir: str, sources: dict[str, str],
                            trigger: dict | None = None) -> tuple[RunningRefresh, CoalescedRefresh]:
    """Start refreshing mirrors of ``sources``, which names the source of each changed table.

    Unreadable messages become rejects.  After a replay, ``take`` with no records
    and no clock refreshes the keys that still wait.
    """
    job = JobDefinition("coalesced", prefix, (Handler("coalesced", tuple(sources), lambda batch, ctx: None),),
                        mode="earliest").validate()
    setup = StreamSetup(f"{run_dir}/checkpoints", f"{run_dir}/rejects")
    refresh = CoalescedRefresh(spark, tables_dir, run_dir, sources)
    replayed = isinstance(messages, LandedTopics)

    def quarantine(batch: DataFrame, tally: list, batch_id: int) -> None:
        if any(row["corrupt"] for row in tally):
            append_rejects(batch.where("corrupt").select("table_name", "kpartition", "koffset", "value", "reason"),
                           setup.rejects(job), "parse", batch_id=batch_id)

    def take(records: DataFrame, counts: dict[str, int], batch_id: int | str) -> None:
        now = records.agg(F.unix_micros(F.max("arrival_ts"))).first()[0] or 0 if replayed else time.time_ns() // 1000
        refresh.take(records, now, f"batch-{batch_id}")

    running = start_stream(spark, job, messages, setup.checkpoint(job), take, quarantine, cut_batches=False,
                           trigger=trigger, keep_awake=True)
    return running, refresh
