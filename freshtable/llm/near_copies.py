"""Near copies by SimHash, found with an index on the fingerprints' bytes.

Two 64-bit fingerprints that differ in at most four bits differ in at most four
of their eight bytes, so they share at least four bytes in place.  The index has
a list for every set of four positions and what a fingerprint holds there, so two
fingerprints meet in a list just when they share as many bytes as guaranteed.
Pairs that share more meet in several lists and count in the first.  Each pair is
verified bit by bit.  For other distances the sets have as many positions as
bytes are then shared.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshtable.llm.components import connected_components
from freshtable.llm.storage import stored
from freshtable.llm.words import by_slices
from freshtable.session import ship_package, table_path

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
FINGERPRINT_BYTES = 8
COUNTED_AT_ONCE = 1 << 16


def fingerprint_text(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles, repeats included; 0 for a text without words.

    Capital letters A-Z count as small ones.  A bit is set when more than half
    of the shingles' hashes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    bounds = zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist(), strict=True)
    hashes = np.array([digest(joined[low:high], HASH_SEED) for low, high in bounds], ">u8")
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[at:at + COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big")


def fingerprint(spark: SparkSession, text: str | Column = "text") -> Column:
    """The SimHash of each text as a signed 64-bit number."""
    ship_package(spark)

    def signed(texts: pa.Array) -> pa.Array:
        values = np.array([fingerprint_text(text) for text in texts.to_pylist()], np.uint64)
        return pa.array(values.view(np.int64))

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return by_slices(texts, signed)

    return simhash(text)


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a < b`` of the distinct values in ``fp`` that differ in few bits.

    A pair that shares several lists is kept in the first of them only.  From
    eight bits on a pair may share no byte, so ``max_bits`` must be below that.
    """
    if not 0 <= max_bits < FINGERPRINT_BYTES:
        raise ValueError(f"max_bits must be from 0 to {FINGERPRINT_BYTES - 1}, not {max_bits}")
    needed = FINGERPRINT_BYTES - max_bits
    places = list(combinations(range(FINGERPRINT_BYTES), needed))
    masks = [sum(255 << (8 * at) for at in chosen) for chosen in places]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    lists = F.array(*(F.struct(F.lit(k).alias("list"), F.col("fp").bitwiseAND(F.lit(mask)).alias("bytes"))
                      for k, mask in enumerate(signed)))
    index = prints.select("fp", F.inline(lists))
    left, right = index.withColumnRenamed("fp", "a"), index.withColumnRenamed("fp", "b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    first = F.lit(len(masks))
    for k in reversed(range(len(masks))):
        first = F.when(differing.bitwiseAND(F.lit(signed[k])) == 0, k).otherwise(first)
    # Spark takes the index for as small as the fingerprints' file, and would send all of it to every task.
    return (left.join(right.hint("merge"), (left["list"] == right["list"]) & (left["bytes"] == right["bytes"])
                      & (F.col("a") < F.col("b")) & (F.bit_count(differing) <= max_bits)
                      & (first == left["list"]))
            .select("a", "b"))


def near_copy_groups(docs: DataFrame, *, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fp``, ``component_id`` and ``root`` of every document.

    ``component_id`` is the smallest id of the group, and ``root`` the smallest
    fingerprint, which tells groups apart even where rows repeat an id.
    """
    prints = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                                fingerprint(docs.sparkSession).alias("fp")), "fingerprints")
    classes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "fingerprint-classes")
    links = linked_fingerprints(classes.select("fp"), max_bits)
    groups = connected_components(links)
    named = (classes.join(groups, classes["fp"] == groups["node"], "left")
             .select("fp", "least", F.coalesce("root", "fp").alias("root")))
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    of_print = stored(named.join(least, "root").select("fp", "component_id", "root"), "fingerprint-groups")
    return prints.join(of_print, "fp")


def document_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies that it is in."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    return near_copy_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    One row of each group stays, also where rows repeat an id with other texts.
    Documents with a null id are in no group and stay.
    """
    known = docs.where("doc_id IS NOT NULL")
    kept = (near_copy_groups(known).groupBy("root").agg(F.min(F.struct("doc_id", "text_hash")).alias("least"))
            .select(F.col("least.doc_id").alias("_id"), F.col("least.text_hash").alias("_hash")))
    # The row travels as one column, so its names clash with none made here.
    rows = known.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id"),
                        F.xxhash64("text").alias("_hash"))
    return (rows.join(kept, ["_id", "_hash"], "left_semi").dropDuplicates(["_id", "_hash"]).select("_row.*")
            .union(docs.where("doc_id IS NULL")))
