"""A landed table of topic records read as a stream, in place and by offsets.

The stream itself carries ranges of offsets, a few rows to a micro-batch, and
its progress is one offset for each topic partition, as in Kafka.  Each
micro-batch then reads its ranges from the table with Spark's own reader, so the
table is not copied and may lie wherever Spark can read.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from freshtable.session import estimated_bytes

RANGE = "topic string, kpartition int, low long, high long"
STEP_BYTES = 512 << 20
LEAST_STEPS = 3


def _range_source() -> type[DataSource]:
    """The stream of ranges.  Made inside a function so that Spark sends the class
    itself to its planning process, which need not have this package."""

    class OffsetRanges(DataSource):
        @classmethod
        def name(cls) -> str:
            return "topic_offset_ranges"

        def schema(self) -> str:
            return RANGE

        def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
            start, steps = json.loads(self.options["start"]), json.loads(self.options["steps"])

            class Reader(SimpleDataSourceStreamReader):
                def initialOffset(self) -> dict:
                    return start

                def read(self, since: dict) -> tuple[Iterator[tuple], dict]:
                    following = (step for step in steps if any(step[part] > since[part] for part in step))
                    until = since | next(following, {})
                    return self.readBetweenOffsets(since, until), until

                def readBetweenOffsets(self, since: dict, until: dict) -> Iterator[tuple]:
                    found = []
                    for part, high in until.items():
                        if high > since[part]:
                            topic, number = part.rsplit(" ", 1)
                            found.append((topic, int(number), since[part], high))
                    return iter(found)

                def commit(self, end: dict) -> None:
                    pass

            return Reader()

    return OffsetRanges


@dataclass
class LandedTopics:
    """Ranges of a landed table to read, micro-batch by micro-batch.

    ``start`` holds the first offset of each ``"<topic> <partition>"``, and each
    of ``steps`` the offsets at which a micro-batch ends.
    """

    messages: DataFrame
    start: dict[str, int]
    steps: list[dict[str, int]]

    def ranges(self, spark: SparkSession) -> DataFrame:
        """The stream of ranges."""
        source = _range_source()
        spark.dataSource.register(source)
        return (spark.readStream.format(source.name()).option("start", json.dumps(self.start))
                .option("steps", json.dumps(self.steps)).load())

    def read(self, ranges: DataFrame) -> DataFrame:
        """The records of a micro-batch's ranges, a row for each topic partition at most.

        Topics and offsets reach the scan as filters, which skip the parts of the
        table that landed at other times.
        """
        bounds = ranges.groupBy("topic").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect()
        near = F.lit(False)
        for row in bounds:
            near = near | ((F.col("topic") == row.topic) & (F.col("koffset") >= row.low) & (F.col("koffset") < row.high))
        spark = ranges.sparkSession
        known = spark.createDataFrame(ranges.collect(), RANGE)
        return (self.messages.where(near).join(F.broadcast(known), ["topic", "kpartition"])
                .where("koffset >= low AND koffset < high").select(*self.messages.columns))


def in_arrival_order(messages: DataFrame, step_bytes: int = STEP_BYTES) -> LandedTopics:
    """All of ``messages``, in micro-batches that each hold what arrived in one span of time.

    The spans hold about ``step_bytes`` each.  Arrival times must not fall as the
    offsets of a partition rise.
    """
    count = max(LEAST_STEPS, -(-estimated_bytes(messages, unknown=0) // step_bytes))
    arrival = F.unix_micros("arrival_ts")
    cuts = messages.agg(F.percentile_approx(arrival, [k / count for k in range(1, count)])).first()[0] or []
    span = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<long>"), lambda cut: cut <= arrival))
    ends = (messages.groupBy("topic", "kpartition", span.alias("span"))
            .agg(F.min("koffset").alias("low"), (F.max("koffset") + 1).alias("high")).collect())
    start: dict[str, int] = {}
    for row in ends:                             # a row for each partition and span
        part = f"{row.topic} {row.kpartition}"
        start[part] = min(row.low, start.get(part, row.low))
    steps, reached = [], dict(start)
    for number in range(count):
        for row in ends:
            if row.span == number:
                part = f"{row.topic} {row.kpartition}"
                reached[part] = max(reached[part], row.high)
        steps.append(dict(reached))
    return LandedTopics(messages, start, steps)


def between_offsets(messages: DataFrame, bounds: DataFrame, step_records: int = 1_000_000) -> LandedTopics:
    """The records from ``low`` to before ``high`` of each ``topic`` and ``kpartition`` in ``bounds``.

    A micro-batch moves each partition on by at most ``step_records`` offsets.
    """
    rows = {f"{row.topic} {row.kpartition}": (row.low, row.high)
            for row in bounds.where("low < high").select("topic", "kpartition", "low", "high").collect()}
    longest = max((high - low for low, high in rows.values()), default=0)
    steps = [{part: min(high, low + at + step_records) for part, (low, high) in rows.items()}
             for at in range(0, longest, step_records)]
    return LandedTopics(messages, {part: low for part, (low, _) in rows.items()}, steps)


def copy_stream(spark: SparkSession, topics: LandedTopics, output: str, checkpoint: str,
                columns: list[str], after_write: Callable[[int], None] | None = None) -> None:
    """Stream the records to the Parquet table at ``output`` until the last offset is reached.

    Each micro-batch has a folder of its own, which a rerun overwrites, so a stop
    and a restart neither lose nor repeat a record.
    """
    def write(ranges: DataFrame, batch_id: int) -> None:
        rows = topics.read(ranges).select(*columns)
        (rows.repartitionByRange("kpartition", "koffset").sortWithinPartitions("kpartition", "koffset")
         .write.mode("overwrite").parquet(f"{output}/batch={batch_id}"))
        if after_write is not None:
            after_write(batch_id)

    query = topics.ranges(spark).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
