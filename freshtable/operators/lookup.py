"""Looking up the current source rows of changed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_keys(records: DataFrame, key: str = "id") -> DataFrame:
    """Distinct non-NULL keys of readable change records.

    The DISTINCT is a partial aggregation: each task collapses repeats before
    the shuffle, so a key that holds a large share of all changes (a hot
    account, a bulk update) reaches the exchange once per task.
    """
    return (records.where(~F.col("corrupt") & F.col(key).isNotNull())
            .select(key).distinct())


def lookup_changed(source: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """Current source rows whose key is among ``keys``: a left semi join.

    Repeated keys give one row (the source key is unique); NULL and unknown
    keys give none.  The source is read as it is now.  Spark picks the join
    strategy from sizes: AQE turns it into a broadcast join at run time when
    the key side is small, otherwise both sides shuffle on the key; the
    runtime bloom filter prunes the source scan for selective key sets.
    """
    return source.join(keys, on=key, how="left_semi")


def project_entity(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Bind rows to a declared record by column name and keep ``fields``.

    Values are kept as they are: no trimming, case folding or NULL
    replacement.  Column pruning carries the projection into the scan.
    """
    return rows.select(*[F.col(f) for f in fields])
