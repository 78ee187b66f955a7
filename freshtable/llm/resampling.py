"""Drawing the documents that look most like a target collection.

Words are hashed to buckets, and each bucket's gain says how much more frequent
it is in the target than in the corpus.  A document's weight is the sum of its
words' gains.  Random noise with a Gumbel distribution is added to the weights,
so that taking the highest scores draws documents without replacement, each
with a chance that follows its weight.  A distributed radix sort ranks them.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshtable.llm.radix_sort import sorted_positions
from freshtable.llm.storage import stored
from freshtable.llm.words import Words, by_slices, pieces, split_words, text_bytes
from freshtable.session import ship_package, table_path

BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024
GAIN_STEPS = 1000                # gains and noise are whole thousandths
LONG_WORD = 64

# Letters A-Z in lower case; every other ASCII sign but digits and letters ends a word.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A"):ord("Z") + 1] += 32
_PLAIN[[c for c in range(128) if not chr(c).isalnum()]] = 32


def _crc_table() -> np.ndarray:
    """CRC-32 remainders of all bytes."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def crc32_of(words: Words) -> np.ndarray:
    """CRC-32 of each word's bytes, for all words at once, a byte at a time."""
    size = words.end - words.start
    capped = np.minimum(size, LONG_WORD + 1).astype(np.int16)
    order = np.argsort(-capped, kind="stable")
    start, sums = words.start[order], np.full(len(size), 0xFFFFFFFF, np.uint32)
    longer = len(size) - np.cumsum(np.bincount(capped, minlength=LONG_WORD + 2))
    for step, active in enumerate(longer[:LONG_WORD].tolist()):
        if not active:
            break
        part = sums[:active]
        sums[:active] = _CRC[(part ^ words.data[start[:active] + step]) & 255] ^ (part >> 8)
    out = np.empty(len(size), np.uint32)
    out[order] = ~sums
    for k in np.flatnonzero(size > LONG_WORD):
        out[k] = zlib.crc32(words.data[words.start[k]:words.end[k]])
    return out


def word_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word, and the bounds of each text's words."""
    data, bounds = text_bytes(texts)
    words = split_words(_PLAIN[data], bounds)
    return (crc32_of(words) % np.uint32(buckets)).astype(np.int64), words.first


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many words of all texts fall in each bucket."""
    ship_package(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in pieces(batches):
            total += np.bincount(word_buckets(batch.column("text"), buckets)[0], minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "words"])

    rows = (texts.select("text").mapInArrow(count, "bucket long, words long")
            .groupBy("bucket").agg(F.sum("words").alias("words")).toArrow())       # a row per bucket
    found = np.zeros(buckets, np.int64)
    found[rows["bucket"].to_numpy()] = rows["words"].to_numpy()
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of its shares in target and corpus, in thousandths.

    Every bucket counts one word more than it has, so none has a share of zero.
    """
    size = len(corpus)
    all_corpus, all_target = float(corpus.sum() + size), float(target.sum() + size)
    return np.array([math.floor(GAIN_STEPS * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def text_weight(spark: SparkSession, gains: np.ndarray, text: str | Column = "text") -> Column:
    """A struct of ``n_features``, the words of the text, and ``weight``, the sum of their gains."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(gains)

    def weigh(texts: pa.Array) -> pa.Array:
        bucket, first = word_buckets(texts, len(shared.value))
        sums = np.concatenate(([0], np.cumsum(shared.value[bucket])))
        return pa.StructArray.from_arrays([pa.array(np.diff(first).astype(np.int64)), pa.array(np.diff(sums[first]))],
                                          names=["n_features", "weight"])

    @F.arrow_udf("n_features long, weight long")
    def weight(texts: pa.Array) -> pa.Array:
        return by_slices(texts, weigh)

    return weight(text)


def gumbel_noise(doc_id: str, seed: int) -> Column:
    """Noise in thousandths that depends on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / F.lit(4294967296.0)
    return F.floor(F.lit(-float(GAIN_STEPS)) * F.log(-F.log(share))).cast("long")


def resample(docs: DataFrame, target: DataFrame, *, buckets: int = BUCKETS, min_words: int = MIN_WORDS,
             percent: int = DRAWN_PERCENT, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Of the documents with ``min_words`` words, ``percent`` in a hundred are
    drawn: those with the highest scores, ties to the smaller id.  ``rank``
    counts them from 1 and is null for the others.  A null text has no words
    and weight 0.  Documents with a null id are weighed but never drawn; rows
    that repeat an id are documents of their own.  Without a target text, words
    that are rare in the corpus count as typical of the target.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    weighed = docs.select(F.col("doc_id").cast("long"), text_weight(docs.sparkSession, gains).alias("found"))
    scored = stored(weighed.select("doc_id", "found.*").withColumn(
        "score", F.col("weight") + gumbel_noise("doc_id", seed)), "document-scores")
    able = F.col("doc_id").isNotNull() & (F.col("n_features") >= min_words)
    drawn = scored.where(able).count() * percent // 100
    ranked = sorted_positions(scored.where(able), [("score", True), ("doc_id", False)])
    place = F.when(F.col("position") < drawn, F.col("position") + 1)
    return (ranked.withColumn("rank", place).drop("position")
            .union(scored.where(~able).withColumn("rank", F.lit(None).cast("long"))))


def document_resampling(spark: SparkSession, tables: str) -> DataFrame:
    """The tenth of the documents that resembles the benchmark texts, with ranks."""
    return resample(spark.read.parquet(table_path(tables, "documents")),
                    spark.read.parquet(table_path(tables, "benchmark")))
