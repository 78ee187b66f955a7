"""Language identification with n-gram filters that hold a bit per language.

Training lists the character n-grams that many of a language's documents use.
They go into a Bloom filter whose cells hold one bit per language, so a lookup
ANDs a few cells and gets every language that knows the n-gram at once.  A text
belongs to the language that knows most of its n-grams, after the share that
the filter answers by mistake is taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshtable.llm.sampling import id_remainder, in_lowest
from freshtable.llm.words import by_slices, mix, pieces, text_bytes
from freshtable.session import ship_package, table_path

GRAM_BYTES = 4
FILTER_BITS = 20
LOOKUPS = 3
MAX_DOCS_PER_LANGUAGE = 2_000
MIN_DOC_SHARE = 0.02
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_IS_WORD_BYTE = np.zeros(256, bool)
_IS_WORD_BYTE[ord("a"):ord("z") + 1] = True
_IS_WORD_BYTE[128:] = True


def text_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each run of four bytes of letters; other bytes count as a blank."""
    data, bounds = text_bytes(texts)
    data = _LOWER[data]
    clean = np.where(_IS_WORD_BYTE[data], data, np.uint8(32))
    padded = np.full(len(clean) + GRAM_BYTES, 32, np.uint8)
    padded[1:len(clean) + 1] = clean
    grams = np.zeros(len(clean), np.uint32)
    for step in range(GRAM_BYTES):
        grams |= padded[step:step + len(clean)].astype(np.uint32) << np.uint32(8 * step)
    middle = (padded[1:len(clean) + 1] != 32) & (padded[2:len(clean) + 2] != 32)
    at = np.flatnonzero(middle)
    row = np.searchsorted(bounds, at, "right") - 1
    inside = at + 1 < bounds[row + 1]
    return row[inside], grams[at[inside]].astype(np.int64)


def has_letter(texts: pa.Array) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    data, bounds = text_bytes(texts)
    small = _LOWER[data]
    plain = np.flatnonzero((small >= ord("a")) & (small <= ord("z")))
    found = np.diff(np.searchsorted(plain, bounds)) > 0
    for k in np.flatnonzero(~found):
        found[k] = any(map(str.isalpha, texts[int(k)].as_py() or ""))
    return found


@dataclass
class LanguageFilter:
    """Cells with a bit per language; ``false_share`` is each language's error rate."""

    names: list[str]
    cells: np.ndarray
    false_share: np.ndarray

    @classmethod
    def build(cls, profiles: dict[str, np.ndarray]) -> LanguageFilter:
        names = sorted(profiles)
        planes = (len(names) + 63) // 64 or 1
        cells = np.zeros((1 << FILTER_BITS, planes), np.uint64)
        for k, name in enumerate(names):
            for at in cls.places(profiles[name]):
                cells[at, k // 64] |= np.uint64(1) << np.uint64(k % 64)
        full = [np.mean((cells[:, k // 64] >> np.uint64(k % 64)) & np.uint64(1)) ** LOOKUPS
                for k in range(len(names))]
        return cls(names, cells, np.array(full))

    @staticmethod
    def places(grams: np.ndarray) -> list[np.ndarray]:
        spread = mix(grams.astype(np.uint64) + np.uint64(1))
        mask = np.uint64((1 << FILTER_BITS) - 1)
        return [((spread >> np.uint64(k * FILTER_BITS)) & mask).astype(np.int64)
                for k in range(LOOKUPS)]

    def languages_of(self, grams: np.ndarray) -> np.ndarray:
        """For each n-gram, the bits of all languages that know it."""
        first, *others = self.places(grams)
        found = self.cells[first]
        for at in others:
            found &= self.cells[at]
        return found

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score of each text."""
        row, grams = text_ngrams(texts)
        count = len(texts)
        found = self.languages_of(grams)
        total = np.bincount(row, minlength=count)
        known = np.zeros((count, len(self.names)))
        for k in range(len(self.names)):
            bit = (found[:, k // 64] >> np.uint64(k % 64)) & np.uint64(1)
            known[:, k] = np.bincount(row, bit, minlength=count)
        false = self.false_share
        known = np.maximum(known - total[:, None] * false, 0) / (1 - np.minimum(false, 0.999))
        if not self.names:
            return [UNKNOWN] * count, np.zeros(count)
        best = known.argmax(1)
        score = known[np.arange(count), best] / np.maximum(total, 1)
        names = [self.names[k] for k in best]
        for k in np.flatnonzero(~has_letter(texts)):
            names[k], score[k] = UNKNOWN, 0
        return names, np.clip(score, 0, 1)


def _profile_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of a slice use each n-gram, by language."""
    for batch in pieces(batches):
        languages = batch.column("lang").dictionary_encode()
        codes = languages.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        row, grams = text_ngrams(batch.column("text"))
        pairs = np.unique(np.stack([row, grams], 1), axis=0) if len(row) else np.zeros((0, 2), int)
        keys, docs = np.unique((codes[pairs[:, 0]] << 32) | pairs[:, 1], return_counts=True)
        yield pa.RecordBatch.from_pydict({
            "lang": languages.dictionary.take(pa.array(keys >> 32)).cast(pa.string()),
            "gram": keys & 0xFFFFFFFF, "docs": docs.astype(np.int64)})


def train_languages(docs: DataFrame, *, max_docs: int = MAX_DOCS_PER_LANGUAGE) -> LanguageFilter:
    """Build the filter from at most ``max_docs`` documents of each language.

    The sample takes the smallest hashes of the id.  An n-gram joins a
    language's profile when at least one in fifty of its sampled documents use
    it, which leaves fifty times as many as an average document has at most.
    Rows without a language are left out.
    """
    ship_package(docs.sparkSession)
    rows = docs.where("lang IS NOT NULL").select("lang", "doc_id")
    counts = rows.groupBy("lang").agg(F.count("*").alias("count"))      # a row per language
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (rows.join(F.broadcast(counts), "lang").where(in_lowest("doc_id", max_docs, F.col("count")))
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= max_docs)
              .select(F.col("doc_id").alias("_id"), F.col("lang").alias("_lang")).distinct())
    sample = (docs.select("doc_id", "lang", "text")
              .join(F.broadcast(picked), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("lang") == F.col("_lang")))
              .select("lang", "text"))
    sizes = picked.groupBy(F.col("_lang").alias("lang")).agg(F.count("*").alias("size"))
    grams = (sample.mapInArrow(_profile_rows, "lang string, gram long, docs long")
             .groupBy("lang", "gram").agg(F.sum("docs").alias("docs"))
             .join(F.broadcast(sizes), "lang")
             .where(F.col("docs") >= F.greatest(F.lit(2), F.col("size") * MIN_DOC_SHARE)))
    rows = grams.select("lang", "gram").toArrow().to_pandas()
    return LanguageFilter.build({name: part.to_numpy() for name, part in rows.groupby("lang")["gram"]})


def language_of(spark: SparkSession, model: LanguageFilter, text: str | Column = "text") -> Column:
    """A struct of ``lang_pred`` and ``score``, the share of n-grams that the language knows.

    A text that is null or has no letter gets ``und``.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        names, scores = shared.value.predict(texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)],
                                          names=["lang_pred", "score"])

    @F.arrow_udf("lang_pred string, score double")
    def language(texts: pa.Array) -> pa.Array:
        return by_slices(texts, predict)

    return language(text)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from two thirds of the documents."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    held_out = id_remainder("doc_id", 3) == 1
    model = train_languages(docs.where(~held_out))
    return (docs.select("doc_id", language_of(spark, model).alias("found"))
            .select("doc_id", held_out.alias("held_out"), "found.lang_pred", "found.score"))
