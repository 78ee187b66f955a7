"""Windows and count-or-time batches of change records.

A refresh job hands each table's changes to its handler in batches: a batch
closes when it holds ``max_count`` records, or when its tumbling arrival
window (``window_seconds``, aligned to the epoch, start included) ends.
Windows follow the recorded ``arrival_ts`` so a replay cuts the same batches.

Inside a window records are ordered by ``(arrival_ts, kpartition, koffset)``;
batch ``k`` of a window holds positions ``k*max_count .. (k+1)*max_count-1``.
Positions come from :func:`positions_in_groups`, which never puts a whole
window into one task; every aggregate below is then over at most
``max_count`` rows per batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshtable.operators.ordering import positions_in_groups
from freshtable.operators.records import ORDER

WINDOW_SECONDS = 10
MAX_COUNT = 100
BATCH = ["table_name", "window_start", "batch_no"]


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` holding ``ts``.

    Pure arithmetic on epoch microseconds, so it does not depend on the
    session time zone.
    """
    width = seconds * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def hour_of(ts: Column) -> Column:
    """``ts`` truncated to the hour, UTC."""
    return window_start(ts, 3600)


def day_of(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def arrival_windows(records: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Count records per table and arrival window (one row per non-empty window)."""
    start = window_start(F.col("arrival_ts"), seconds)
    return (records.groupBy("table_name", start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("records"))
            .select("table_name", "window_start",
                    (F.col("window_start") + F.expr(f"INTERVAL {seconds} SECONDS")).alias("window_end"),
                    "records"))


def assign_batches(records: DataFrame, seconds: int = WINDOW_SECONDS,
                   max_count: int = MAX_COUNT,
                   order: Sequence[str] = ORDER) -> DataFrame:
    """Add ``window_start``, ``pos`` (position in the window) and ``batch_no``."""
    with_window = records.withColumn("window_start", window_start(F.col("arrival_ts"), seconds))
    placed = positions_in_groups(with_window, ["table_name", "window_start"], list(order))
    return placed.withColumn("batch_no", (F.col("pos") / F.lit(max_count)).cast("int"))


def batch_summary(assigned: DataFrame, max_count: int = MAX_COUNT) -> DataFrame:
    """One row per batch: its size, first and last arrival and what closed it."""
    return (assigned.groupBy(*BATCH)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.min("arrival_ts").alias("first_arrival"),
                 F.max("arrival_ts").alias("last_arrival"))
            .withColumn("fired_by", F.when(F.col("n") == max_count, F.lit("count"))
                        .otherwise(F.lit("time"))))


def batch_id_lists(assigned: DataFrame) -> DataFrame:
    """Each batch's record keys in record order, repeats and NULLs kept.

    A batch holds at most ``max_count`` records, so the list is bounded.
    """
    return (assigned.groupBy(*BATCH)
            .agg(F.sort_array(F.collect_list(F.struct("pos", "id"))).alias("_recs"))
            .select(*BATCH, F.col("_recs.id").alias("ids")))


def window_id_lists(assigned: DataFrame, chunk: int = MAX_COUNT) -> DataFrame:
    """Each window's record keys in record order, in one list per window.

    The list is built in two levels: chunks of ``chunk`` positions are
    collected in parallel, then each window concatenates its sorted chunks,
    so no task sorts more than one window's chunk headers.  The result row of
    a window still holds the window's whole list; that is the shape asked
    for.
    """
    chunks = (assigned.withColumn("_chunk", (F.col("pos") / F.lit(chunk)).cast("long"))
              .groupBy("table_name", "window_start", "_chunk")
              .agg(F.sort_array(F.collect_list(F.struct("pos", "id"))).alias("_recs")))
    return (chunks.groupBy("table_name", "window_start")
            .agg(F.sort_array(F.collect_list(F.struct("_chunk", F.col("_recs.id").alias("ids"))))
                 .alias("_chunks"))
            .select("table_name", "window_start",
                    F.flatten(F.col("_chunks.ids")).alias("ids"))
            .withColumn("n", F.size("ids").cast("long"))
            .select("table_name", "window_start", "n", "ids"))
