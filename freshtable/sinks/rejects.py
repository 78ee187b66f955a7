"""The rejects table: records a job could not process, kept for replay.

Rows are appended, never rewritten.  Writers that may be retried (a
streaming micro-batch) pass their batch id: each batch and cause then owns
one folder, which a rerun overwrites, so rejects are stored once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshtable.shared_files import exists

# What each stage rejects: unreadable messages, or records of failed batches.
REJECT_SCHEMAS = {
    "parse": ("table_name string, kpartition int, koffset long, value string, reason string, "
              "rejected_at timestamp"),
    "handler": ("table_name string, window_start timestamp, batch_no int, kpartition int, "
                "koffset long, arrival_ts timestamp, id long, records long, error string, "
                "rejected_at timestamp"),
}


def append_rejects(rows: DataFrame, path: str, stage: str,
                   batch_id: int | str | None = None, cause: str = "all") -> None:
    """Append ``rows`` to the rejects table at ``path``.

    ``stage`` names where they were rejected (``parse`` for unreadable
    messages, ``handler`` for batches whose handler failed).  With
    ``batch_id`` the rows replace what the same batch rejected earlier for
    the same ``cause``.
    """
    stamped = rows.withColumn("rejected_at", F.current_timestamp())
    if batch_id is None:
        stamped.write.mode("append").parquet(f"{path}/stage={stage}/batch=once")
    else:
        stamped.write.mode("overwrite").parquet(
            f"{path}/stage={stage}/batch={batch_id}/cause={cause}")


def read_rejects(spark: SparkSession, path: str, stage: str) -> DataFrame:
    """Rejected rows of one stage; none when nothing was rejected."""
    schema, folder = REJECT_SCHEMAS[stage], f"{path}/stage={stage}"
    if not exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
