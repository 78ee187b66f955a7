"""Intermediate tables of a job in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from freshtable.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later steps read the files instead of repeating the work, and losing an
    executor costs only the tasks it was running.  Joins with the result can be
    split where a key is hot, which Spark does not do beside an aggregate.

    The result reads the files lazily, so the folder may be deleted once the
    job's result is written.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
