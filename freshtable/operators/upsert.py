"""Upsert semantics for a target keyed on a composite key.

The target is unique on its key where every key column is non-NULL.  A key
with a NULL part never matches anything (NULL equals nothing), so such rows
always insert and may repeat.  Nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VERSION = "_version"


def all_present(keys: Sequence[str]) -> Column:
    """True when every key column is non-NULL."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def keep_winner_per_key(rows: DataFrame, keys: Sequence[str],
                        rank: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per fully non-NULL key: the one with the greatest ``rank``.

    Rows with a NULL key part are all kept.  Written as ``max_by`` over a
    struct so Spark aggregates partially before the shuffle and no key's rows
    are ever buffered together.  Returns ``columns``.
    """
    keyed = rows.where(all_present(keys))
    others = [c for c in columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in others]),
                    F.struct(*[F.col(c) for c in rank])).alias("_best")
    winners = (keyed.groupBy(*keys).agg(best)
               .select(*keys, *[F.col("_best")[c].alias(c) for c in others]))
    loose = rows.where(~all_present(keys)).select(*columns)
    return winners.select(*columns).unionByName(loose)


def keep_latest(rows: DataFrame, keys: Sequence[str], version: str = VERSION,
                partition_cols: Sequence[str] = ()) -> DataFrame:
    """Decide a versioned upsert over the union of old and fresh rows.

    ``rows`` holds old rows (``_fresh`` false) and fresh rows (``_fresh``
    true, one per full key).  Per full key, a fresh row stays unless an old
    row with that key is newer (a NULL fresh version is newest, a NULL old
    version oldest); old rows stay when no fresh row matches or when they are
    newer than it, repeats included.  Rows with a NULL key part always stay
    and form groups of their own, so they never pile up in one window.  One
    window over ``partition_cols + keys``: when ``rows`` is already
    hash-partitioned by ``partition_cols`` there is no further shuffle.
    """
    present = all_present(keys)
    top = F.struct(F.lit("9999-12-31 00:00:00").cast("timestamp").alias("window_start"),
                   F.lit(2 ** 31 - 1).alias("batch_no"))
    loose_id = F.when(~present, F.xxhash64(*rows.columns)).otherwise(F.lit(0))
    by_key = Window.partitionBy(*partition_cols, *keys, "_loose")
    fresh_v = F.coalesce(F.col(version), top)
    staged = rows.withColumn("_loose", loose_id)
    staged = (staged
              .withColumn("_fresh_v", F.max(F.when(F.col("_fresh"), fresh_v)).over(by_key))
              .withColumn("_old_v", F.max(F.when(~F.col("_fresh"), F.col(version))).over(by_key)))
    keep = (F.when(~present, F.lit(True))
            .when(F.col("_fresh"), F.col("_old_v").isNull() | (fresh_v >= F.col("_old_v")))
            .otherwise(F.col("_fresh_v").isNull()
                       | F.coalesce(F.col(version) > F.col("_fresh_v"), F.lit(False))))
    return staged.where(keep).drop("_loose", "_fresh_v", "_old_v")


def upsert_outcomes(target: DataFrame, fresh: DataFrame, keys: Sequence[str],
                    value: str) -> DataFrame:
    """Counts of inserted, updated and untouched rows for one upsert.

    A fresh row is ``updated`` when a target row has an equal, fully non-NULL
    key, else ``inserted``; a target row no fresh row matches is
    ``untouched``.  ``changed_address`` counts updated rows for which some
    matching target row's ``value`` differs (two NULLs being equal).  All
    three outcomes are returned, zero counts included.  The target is first
    reduced to one row per key (its row count and value range), so repeated
    target rows neither inflate the fresh counts nor skew the join.
    """
    present = all_present(keys)
    old = (target.where(present).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.col(value).isNull(), 1)).alias("_nulls"),
        F.count(value).alias("_values"),
        F.min(value).alias("_lo"), F.max(value).alias("_hi"))
        .withColumn("_t", F.lit(True)))
    new = fresh.select(*keys, F.col(value).alias("_new"), F.lit(True).alias("_f"))
    both = new.join(old, on=list(keys), how="full_outer")
    differs = (F.when(F.col("_new").isNull(), F.col("_values") > 0)
               .otherwise((F.col("_nulls") > 0) | (F.col("_lo") != F.col("_new"))
                          | (F.col("_hi") != F.col("_new"))))
    both = both.select("_f", "_t", "_rows", differs.alias("_diff"))
    # Target rows with a NULL key part never match: untouched, off the join.
    loose = target.where(~present).select(
        F.lit(None).cast("boolean").alias("_f"), F.lit(True).alias("_t"),
        F.lit(1).cast("long").alias("_rows"), F.lit(None).cast("boolean").alias("_diff"))
    row = both.unionByName(loose).agg(
        F.count(F.when(F.col("_f") & F.col("_t").isNull(), 1)).alias("inserted"),
        F.count(F.when(F.col("_f") & F.col("_t"), 1)).alias("updated"),
        F.coalesce(F.sum(F.when(F.col("_t") & F.col("_f").isNull(), F.col("_rows"))),
                   F.lit(0)).alias("untouched"),
        F.count(F.when(F.col("_f") & F.col("_t") & F.col("_diff"), 1)).alias("changed"),
    )
    return row.select(F.explode(F.array(
        F.struct(F.lit("inserted").alias("outcome"), F.col("inserted").alias("rows"),
                 F.lit(None).cast("bigint").alias("changed_address")),
        F.struct(F.lit("updated").alias("outcome"), F.col("updated").alias("rows"),
                 F.col("changed").cast("bigint").alias("changed_address")),
        F.struct(F.lit("untouched").alias("outcome"), F.col("untouched").cast("bigint")
                 .alias("rows"), F.lit(None).cast("bigint").alias("changed_address")),
    )).alias("o")).select("o.*")
