"""Consumer progress: committed offsets and where a job starts reading.

The commit log holds many rows per (group, topic, partition); the current
offset is the one committed last (ties: the larger offset).  Manual resets
may move it backwards and count like any commit.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshtable.plans.definitions import START_MODES

PARTITION = ["group_id", "topic", "kpartition"]


def current_offsets(commits: DataFrame) -> DataFrame:
    """One row per (group, topic, partition) with its current committed offset.

    ``max_by`` over ``(committed_at, committed_offset)`` aggregates partially
    in each task, so a partition with a long commit history costs one row per
    task before the shuffle.
    """
    latest = F.max_by(F.struct("committed_offset", "committed_at"),
                      F.struct("committed_at", "committed_offset"))
    return (commits.groupBy(*PARTITION).agg(latest.alias("_c"))
            .select(*PARTITION, F.col("_c.committed_offset").alias("committed_offset"),
                    F.col("_c.committed_at").alias("committed_at")))


def select_start(messages: DataFrame, mode: str, offsets: DataFrame | None = None,
                 existing_end: DataFrame | None = None) -> DataFrame:
    """The messages a job reads when started in ``mode``.

    ``earliest``: everything.  ``resume``: per partition, offsets at or above
    the group's current committed offset (``offsets`` with ``topic,
    kpartition, committed_offset``); partitions without a commit give
    nothing.  ``latest``: only offsets above ``existing_end`` (``topic,
    kpartition, end_offset`` - the highest offset present at start), i.e.
    nothing that existed when the job started.
    """
    if mode not in START_MODES:
        raise ValueError(f"unknown start mode {mode!r}")
    if mode == "earliest":
        return messages
    if mode == "resume":
        if offsets is None:
            raise ValueError("mode resume needs committed offsets")
        # One row per topic partition, of which a cluster has thousands at
        # most, so the messages are never shuffled.
        starts = offsets.select("topic", "kpartition", F.col("committed_offset").alias("_from"))
        return (messages.join(F.broadcast(starts), on=["topic", "kpartition"], how="inner")
                .where(F.col("koffset") >= F.col("_from")).drop("_from"))
    if existing_end is None:
        raise ValueError("mode latest needs the offsets present at start")
    ends = existing_end.select("topic", "kpartition", F.col("end_offset").alias("_end"))
    return (messages.join(F.broadcast(ends), on=["topic", "kpartition"], how="left")
            .where(F.col("_end").isNull() | (F.col("koffset") > F.col("_end")))
            .drop("_end"))


def kafka_starting_offsets(offsets: DataFrame, partitions: Mapping[str, int]) -> str:
    """Kafka's ``startingOffsets`` JSON for resuming at committed offsets.

    ``offsets`` holds one group's ``topic, kpartition, committed_offset``:
    one row per topic partition, a small bounded set, so it is fetched.
    ``partitions`` is how many each topic has.  Spark wants every one of them
    listed; those without a commit start at their end (-1).
    """
    chosen = {topic: {str(part): -1 for part in range(count)}
              for topic, count in partitions.items()}
    for row in offsets.where(F.col("topic").isin(list(partitions))).collect():
        chosen[row["topic"]][str(row["kpartition"])] = int(row["committed_offset"])
    return json.dumps(chosen)


def partition_ends(messages: DataFrame) -> DataFrame:
    """Highest landed offset per topic partition."""
    return messages.groupBy("topic", "kpartition").agg(F.max("koffset").alias("end_offset"))


def commit_steps(commits: DataFrame) -> DataFrame:
    """When each group first committed past the offsets ``low`` to before ``high``.

    ``done_at`` is the earliest commit of any offset from ``high`` on, so a reset
    to an earlier offset does not undo it.
    """
    least = commits.groupBy(*PARTITION, "committed_offset").agg(F.min("committed_at").alias("at"))
    down = Window.partitionBy(*PARTITION).orderBy(F.desc("committed_offset"))
    return least.select(
        *PARTITION, F.lead("committed_offset", 1, 0).over(down).alias("low"),
        F.col("committed_offset").alias("high"), F.min("at").over(down).alias("done_at"))


def commit_times(records: DataFrame, commits: DataFrame, stretch: int = 10_000) -> DataFrame:
    """Each record once for every group that reads its topic, with ``done_at``.

    ``done_at`` is NULL while the group has not committed past the record.
    Records and commits meet in stretches of offsets, so no partition of a
    topic is handled by one task.
    """
    groups = commits.select("group_id", "topic").distinct()          # configured by hand
    ends = records.groupBy("topic", "kpartition").agg(F.min("koffset").alias("_least"),
                                                      (F.max("koffset") + 1).alias("_end"))
    steps = (commit_steps(commits).join(F.broadcast(ends), on=["topic", "kpartition"])
             .withColumns({"low": F.greatest("low", "_least"), "high": F.least("high", "_end")}).where("low < high")
             .withColumn("_stretch", F.explode(F.sequence(
                 F.floor(F.col("low") / stretch), F.floor((F.col("high") - 1) / stretch))))
             .drop("_least", "_end"))
    wanted = (records.join(F.broadcast(groups), on="topic")
              .withColumn("_stretch", F.floor(F.col("koffset") / stretch)))
    keys = [*PARTITION, "_stretch"]
    same = [wanted[key] == steps[key] for key in keys]
    inside = (wanted["koffset"] >= steps["low"]) & (wanted["koffset"] < steps["high"])
    return wanted.join(steps, on=[*same, inside], how="left").select(
        *(wanted[name] for name in wanted.columns if name != "_stretch"), steps["done_at"])


def first_open_records(messages: DataFrame, commits: DataFrame, together: str) -> DataFrame:
    """Records that some group of a set has not read yet: their number and earliest arrival.

    ``together`` names the column of ``commits`` that tells the sets apart.  What
    a group once committed stays read after a reset, so its furthest offset
    counts.  A group reads all partitions of the topics that it commits.
    """
    readers = commits.select(together, "group_id", "topic").distinct()
    furthest = commits.groupBy(*PARTITION).agg(F.max("committed_offset").alias("done"))
    parts = messages.select("topic", "kpartition").distinct()
    # a set has a partition's record once its slowest group has it
    reached = (parts.join(readers, "topic").join(furthest, PARTITION, "left")
               .groupBy(together, "topic", "kpartition")
               .agg(F.min(F.coalesce("done", F.lit(-1 << 63))).alias("done")))
    waiting = (messages.select("topic", "kpartition", "koffset", "arrival_ts")
               .join(F.broadcast(reached), ["topic", "kpartition"]).where("koffset >= done")
               .groupBy(together, "topic", "kpartition", "koffset").agg(F.min("arrival_ts").alias("arrival_ts")))
    return waiting.groupBy(together).agg(F.count("*").alias("pending"), F.min("arrival_ts").alias("consistent_at"))


def least_offsets_per_hour(messages: DataFrame) -> DataFrame:
    """The least offset of the records created in each hour, per topic partition."""
    micros = F.unix_micros("created_ts")
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
    return messages.groupBy("topic", "kpartition", hour.alias("start_time")).agg(F.min("koffset").alias("least"))


def start_offsets(hours: DataFrame) -> DataFrame:
    """From which offset on every record lies that was created at or after each hour.

    ``hours`` comes from :func:`least_offsets_per_hour`; rows of the same hour may
    repeat, as when later records were added.  A partition has a row an hour, so
    its window is small.
    """
    later = Window.partitionBy("topic", "kpartition").orderBy(F.desc("start_time"))
    return (hours.groupBy("topic", "kpartition", "start_time").agg(F.min("least").alias("least"))
            .select("topic", "kpartition", "start_time", F.min("least").over(later).alias("start_offset")))


def lag(offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """How far each group is behind the landed topics, per topic partition.

    ``end_offset`` is one past the highest landed offset; ``pending`` counts
    distinct landed offsets at or above the committed one (gaps and copies
    do not count).
    """
    per_offset = messages.select("topic", "kpartition", "koffset").distinct()
    ends = per_offset.groupBy("topic", "kpartition").agg(
        (F.max("koffset") + 1).alias("end_offset"))
    pending = (per_offset.join(F.broadcast(offsets.select("group_id", "topic", "kpartition",
                                                          "committed_offset")),
                               on=["topic", "kpartition"], how="inner")
               .where(F.col("koffset") >= F.col("committed_offset"))
               .groupBy(*PARTITION).agg(F.count(F.lit(1)).alias("pending")))
    return (offsets.join(ends, on=["topic", "kpartition"], how="left")
            .join(pending, on=PARTITION, how="left")
            .select(*PARTITION, "committed_offset", "end_offset",
                    (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
                    F.coalesce("pending", F.lit(0)).cast("long").alias("pending")))
