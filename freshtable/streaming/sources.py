"""Change topics read as streams: from Kafka, or from landed files.

Both readers give the same columns as the landed ``change_messages`` table,
so every operator works on either.  The record schema is declared, never
inferred.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshtable.schemas import CHANGE_MESSAGE


def read_change_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                      file_pattern: str | None = None) -> DataFrame:
    """Stream Parquet files of topic records landed under ``path``.

    Files are picked up oldest first; ``max_files_per_trigger`` bounds the
    size of a micro-batch.  ``file_pattern`` limits which file names are read.
    """
    reader = spark.readStream.schema(CHANGE_MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(path)


def read_change_topics(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str],
                       starting_offsets: str = "latest",
                       max_offsets_per_trigger: int | None = None,
                       options: dict[str, str] | None = None) -> DataFrame:
    """Stream the change topics from Kafka with the landed table's columns.

    ``created_ts`` and ``arrival_ts`` both come from the record timestamp;
    configure the topics with ``LogAppendTime`` so it is the broker's arrival
    time.  Needs the Kafka connector on the classpath.  ``starting_offsets``
    is Kafka's option: ``earliest``, ``latest`` or a JSON map of offsets (see
    :func:`freshtable.sources.offsets.kafka_starting_offsets`).
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets)
              .option("kafka.session.timeout.ms", "120000")
              .option("kafka.request.timeout.ms", "120000"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("kpartition"),
        F.col("offset").alias("koffset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("created_ts"),
        F.col("timestamp").alias("arrival_ts"),
    )
