"""Refresh jobs run continuously over a change stream.

``start_refresh`` wires one job: its topics are read from the stream, messages
are parsed, and ``foreachBatch`` quarantines unreadable records, cuts the others
into count-or-time batches (or takes each micro-batch as one batch) and hands
them to the job's handlers.  Progress lives in the job's own checkpoint folder,
``<checkpoint_root>/<job>.<version>``, and what waits in an open window beside
it: a new version starts afresh, and a restart with the same version resumes
after the last finished micro-batch.  An interrupted micro-batch is run again
with the same records and the same batch id, by which the target knows whether
it has the batch already.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freshtable.operators import records as rec
from freshtable.operators.batching import batch_summary
from freshtable.plans.definitions import JobDefinition
from freshtable.plans.handlers import HandlerContext, run_handlers
from freshtable.shared_files import exists
from freshtable.sinks.keyed_table import KeyedTable
from freshtable.sinks.rejects import append_rejects
from freshtable.sources import offsets as progress
from freshtable.sources.key_index import KeyIndex
from freshtable.streaming.landed import LandedTopics
from freshtable.streaming.open_windows import RECORD_COLUMNS, OpenWindows

# Gets the records of the batches that closed, their number per table, and an id.
BatchSink = Callable[[DataFrame, dict[str, int], int | str], None]


@dataclass
class StreamSetup:
    """Where a streaming job keeps its state and side outputs."""

    checkpoint_root: str
    rejects_path: str
    received_path: str | None = None

    def checkpoint(self, job: JobDefinition) -> str:
        return os.path.join(self.checkpoint_root, job.consumer_group)

    def rejects(self, job: JobDefinition) -> str:
        """Each job keeps its own rejects, so jobs never write the same files."""
        return f"{self.rejects_path}/job={job.consumer_group}"


def _has_checkpoint(spark: SparkSession, folder: str) -> bool:
    return exists(spark, folder + "/offsets")


def apply_start_mode(spark: SparkSession, stream: DataFrame, job: JobDefinition,
                     setup: StreamSetup, existing: Callable[[], DataFrame] | None = None,
                     committed: DataFrame | None = None) -> DataFrame:
    """Restrict a file-backed stream to what ``job.mode`` reads on first start.

    A saved checkpoint always wins: the stream then resumes where it was.
    ``latest`` skips records already landed at the first start (their
    highest offset per partition is saved beside the checkpoint);
    ``resume`` starts at the ``committed`` offsets (``topic, kpartition,
    committed_offset``) of the first start, saved in the same place;
    ``earliest`` reads everything.  Kafka sources use ``startingOffsets``
    instead.
    """
    folder = setup.checkpoint(job)
    if job.mode == "earliest":
        return stream
    if job.mode == "resume":
        if committed is None:
            raise ValueError("mode resume needs committed offsets")
        starts_path = folder + "_start"
        if not _has_checkpoint(spark, folder):
            committed.write.mode("overwrite").parquet(starts_path)
        return progress.select_start(stream, "resume", spark.read.parquet(starts_path))
    ends_path = folder + "_start"
    if not _has_checkpoint(spark, folder):
        if existing is None:
            raise ValueError("mode latest on files needs the landed records")
        progress.partition_ends(existing()).write.mode("overwrite").parquet(ends_path)
    ends = spark.read.parquet(ends_path)
    return progress.select_start(stream, "latest", existing_end=ends)


class RunningRefresh:
    """A started stream and the windows it holds open."""

    def __init__(self, query: StreamingQuery, at_end: Callable[[], None] | None, replay: bool = False):
        self.query = query
        self._at_end = at_end
        self._replay = replay

    def awaitTermination(self) -> None:
        """Wait for the stream to end, then close the windows it left open.

        Only a run over a fixed input (``availableNow``, or a landed table) has an
        end; a stream that was stopped keeps its open windows for the next start.
        """
        if self._replay:
            self.query.processAllAvailable()
            self.query.stop()
        else:
            self.query.awaitTermination()
        if self._at_end is not None:
            self._at_end()
            self._at_end = None

    def stop(self) -> None:
        self._at_end = None
        self.query.stop()


def start_stream(spark: SparkSession, job: JobDefinition, messages: DataFrame | LandedTopics, checkpoint: str,
                 on_batches: BatchSink, on_messages: Callable[[DataFrame, list, int], None] | None = None,
                 cut_batches: bool = True, trigger: dict | None = None,
                 after_write: Callable[[int], None] | None = None, keep_awake: bool = False) -> RunningRefresh:
    """Parse ``messages`` and give ``on_batches`` what closes in each micro-batch.

    Without ``cut_batches`` it gets all readable records of a micro-batch.  With
    ``keep_awake`` it is called every now and then on a quiet stream, too.
    """
    landed = messages if isinstance(messages, LandedTopics) else None
    trigger = {"processingTime": "0 seconds"} if landed else (
        trigger or {"processingTime": f"{job.window_seconds} seconds"})
    has_end = bool(landed or trigger.get("availableNow") or trigger.get("once"))

    def parse(records: DataFrame) -> DataFrame:
        topics = rec.select_tables(records, job.topic_prefix, list(job.routes()))
        return rec.extract_keys(topics).select(
            *RECORD_COLUMNS, "corrupt", "reason", F.when(F.col("corrupt"), F.col("value")).alias("value"))

    stream = landed.ranges(spark) if landed else parse(messages)
    windows = None
    if cut_batches:
        windows = OpenWindows(spark, checkpoint + "_windows", job.window_seconds, job.max_count)
    if (cut_batches or keep_awake) and not has_end:
        # a row a second keeps micro-batches coming, so quiet windows end by the clock
        clock = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
        stream = stream.unionByName(clock.select(F.lit(False).alias("corrupt")),
                                    allowMissingColumns=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if landed:
            # what arrived together lies in few files, so it is spread before it is parsed
            batch = parse(landed.read(batch).repartition("kpartition", "koffset"))
        batch.persist()
        try:
            # tables are a handful, so this is a few rows
            tally = (batch.where(F.col("table_name").isNotNull()).groupBy("table_name", "corrupt")
                     .agg(F.count(F.lit(1)).alias("records"),
                          F.unix_micros(F.max("arrival_ts")).alias("latest")).collect())
            if on_messages is not None:
                on_messages(batch, tally, batch_id)
            readable = batch.where(~F.col("corrupt") & F.col("table_name").isNotNull())
            if windows is None:
                counts = {r["table_name"]: r["records"] for r in tally if not r["corrupt"]}
                on_batches(readable.select(*RECORD_COLUMNS), counts, batch_id)
            else:
                latest = max((r["latest"] for r in tally), default=None)
                with windows.cut(readable, batch_id, latest, time.time_ns() // 1000) as closed:
                    on_batches(*closed, batch_id)
            if after_write is not None:
                after_write(batch_id)
        finally:
            batch.unpersist()

    def close_windows() -> None:
        last = windows.latest()
        if sum(last.held.values()):
            with windows.close() as closed:
                on_batches(*closed, f"{last.batch_id}-end")

    query = (stream.writeStream.queryName(f"{job.name}_{job.version}")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(handle).trigger(**trigger).start())
    return RunningRefresh(query, close_windows if windows is not None and has_end else None,
                          replay=landed is not None)


def start_refresh(spark: SparkSession, job: JobDefinition, messages: DataFrame | LandedTopics,
                  read_source: Callable[[str], DataFrame], targets: dict[str, KeyedTable],
                  setup: StreamSetup, cut_batches: bool = True, trigger: dict | None = None,
                  fail_after_write: Callable[[int], bool] | None = None,
                  indexes: dict[str, KeyIndex] | None = None) -> RunningRefresh:
    """Start the streaming refresh of ``job`` over raw topic ``messages``.

    A landed table (:class:`freshtable.streaming.landed.LandedTopics`) is read as
    fast as it can be, whatever the ``trigger``, and the run ends with it.
    ``cut_batches`` cuts count-or-time batches across micro-batches; otherwise
    each micro-batch is one batch.  ``trigger`` is passed to
    ``DataStreamWriter.trigger`` (default: every ``job.window_seconds``
    seconds).  ``fail_after_write(batch_id)`` lets an operator stop the job
    after a batch was written but before it is recorded as done, to check
    recovery.  ``indexes`` hold key indexes of source tables, so that handlers
    read only the files that may have their keys.
    """

    def on_messages(batch: DataFrame, tally: list, batch_id: int) -> None:
        if setup.received_path is not None:
            received: dict[str, int] = {}
            for r in tally:
                received[r["table_name"]] = received.get(r["table_name"], 0) + r["records"]
            rows = [(job.name, t, n) for t, n in sorted(received.items())]
            (spark.createDataFrame(rows, "job_name string, table_name string, records long")
             .coalesce(1).write.mode("overwrite")
             .parquet(f"{setup.received_path}/job={job.consumer_group}/batch_id={batch_id}"))
        if any(r["corrupt"] for r in tally):
            append_rejects(batch.where("corrupt").select("table_name", "kpartition", "koffset",
                                                         "value", "reason"),
                           setup.rejects(job), "parse", batch_id=batch_id)

    def on_batches(ready: DataFrame, counts: dict[str, int], batch_id: int | str) -> None:
        if any(counts.values()):
            ctx = HandlerContext(spark, read_source, targets, batch_id=batch_id,
                                 indexes=indexes or {}, job_definition=job)
            run_handlers(ready, job, ctx, setup.rejects(job), counts=counts)

    def after_write(batch_id: int) -> None:
        if fail_after_write is not None and fail_after_write(batch_id):
            raise RuntimeError(f"stopped after writing batch {batch_id}")

    return start_stream(spark, job, messages, setup.checkpoint(job), on_batches, on_messages,
                  cut_batches, trigger, after_write)


def start_batch_report(spark: SparkSession, job: JobDefinition, messages: DataFrame | LandedTopics,
                       output_path: str, checkpoint: str,
                       trigger: dict | None = None) -> RunningRefresh:
    """Stream the count-or-time batches of ``job``'s tables into a Parquet table.

    One row per closed batch: ``table_name, window_start, batch_no, n,
    first_arrival, last_arrival, fired_by``.  Each batch is written once, in a
    folder of its micro-batch that a rerun overwrites.
    """

    def write(ready: DataFrame, counts: dict[str, int], batch_id: int | str) -> None:
        if any(counts.values()):
            (batch_summary(ready, job.max_count).write.mode("overwrite")
             .parquet(f"{output_path}/closed_in={batch_id}"))

    return start_stream(spark, job, messages, checkpoint, write, trigger=trigger)
