"""Bounded-memory summaries of the change stream: heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Counters per unit of capacity that keep the sketch's error under
# 0.5 / (capacity + 1) of a group's records.
COUNTERS = 8


def heavy_hitters(records: DataFrame, group_col: str, key_col: str,
                  min_share: float, capacity: int = 4000) -> DataFrame:
    """Keys holding at least ``min_share`` of their group's records, approximately.

    Uses Spark's frequent-items sketch, which each task fills over its own rows
    before the shuffle.  Every key whose true share is at least ``min_share`` is
    reported, and ``share`` is at most ``0.5/(capacity+1)`` above the true one.
    NULL keys are not candidates but count in the group total.  Returns
    ``group_col, key_col, share``.
    """
    most = int(2 / min_share) + 1
    key = F.col(key_col).cast("long")
    top = F.expr(f"approx_top_k(_key, {most}, {max(most, COUNTERS * capacity)})")
    summary = (records.select(F.col(group_col), key.alias("_key")).groupBy(group_col)
               .agg(top.alias("_top"), F.count(F.lit(1)).alias("_total")))
    return (summary.select(group_col, "_total", F.explode("_top").alias("_one"))
            .select(group_col, F.col("_one.item").alias(key_col),
                    (F.col("_one.count") / F.col("_total")).alias("share"))
            .where(F.col(key_col).isNotNull() & (F.col("share") >= min_share)))
