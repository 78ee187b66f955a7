"""Connected components of a graph whose links are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshtable.llm.storage import stored


def _point_to_least(links: DataFrame) -> DataFrame:
    """Join every node's smaller neighbours, and the node, to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    nodes = least.select("a", F.col("least").alias("b"))
    moved = (links.join(least, "a").where("b != least")
             .select(F.col("b").alias("a"), F.col("least").alias("b")))
    return nodes.union(moved).distinct()


def _point_larger_to_least(links: DataFrame) -> DataFrame:
    """Join every node's larger neighbours to the least node around it."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's least node, for every linked node.

    ``links`` holds pairs of numbers ``a`` and ``b``.  Two steps alternate until
    each component is a star around its least node; their number grows with the
    logarithm of the longest path.  Hot nodes meet in joins that Spark can split.
    """
    links = stored(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        links = stored(_point_to_least(_point_larger_to_least(links)), "links")
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
