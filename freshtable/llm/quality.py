"""Quality scores from a linear model over hashed word n-grams.

A text's features are its words and word pairs, and the same for the words'
*shapes*: letters, capitals and digits each become one sign, runs of a sign
shrink to one, and a word equal to the one before it is marked.  Shapes let the
model judge words that it has never seen.  Each kind's counts are divided by
their sum, so a text's length does not matter, and the score is the sparse dot
product of these shares and the weights, through the logistic function.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshtable.llm.linear import sigmoid, train_ftrl
from freshtable.llm.sampling import id_remainder, labelled_sample
from freshtable.llm.words import Words, by_slices, ngrams, pieces, split_words, text_bytes
from freshtable.session import ship_package, table_path

FEATURE_BITS = 20
MAX_TRAINING_DOCS = 8_000
KEEP_FROM = 0.3
KIND_WEIGHT = 4.0

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[128:] = ord("a")
for _low, _high, _sign in (("a", "z", "a"), ("A", "Z", "A"), ("0", "9", "0")):
    _SHAPE[ord(_low):ord(_high) + 1] = ord(_sign)


def word_shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Hashes of the words' shapes; a word that repeats the one before it differs."""
    signs = _SHAPE[words.data]
    new = np.ones(len(signs), bool)
    new[1:] = signs[1:] != signs[:-1]
    new[words.start] = True
    place = np.concatenate(([0], np.cumsum(new)))
    shapes = Words(signs[new], place[words.start], place[words.end], words.first).hashes()
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[words.first[:-1][words.counts > 0]] = False
    return np.where(again, ~shapes, shapes)


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature: the row and the feature number of each occurrence."""
    words = split_words(*text_bytes(texts))
    row, hashes = words.row, words.hashes()
    shapes = word_shapes(words, hashes)
    size = np.uint64((1 << FEATURE_BITS) - 1)
    for kind, (source, length) in enumerate(((hashes, 1), (hashes, 2), (shapes, 1), (shapes, 2))):
        grams, at = ngrams(source + np.uint64(kind), words.first, length)
        yield row[at], (grams % size).astype(np.int64) + 1


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each labelled text's distinct features with their values."""
    for batch in pieces(batches):
        count = batch.num_rows
        keys, values = [np.arange(count) << FEATURE_BITS], [np.ones(count)]
        for row, feature in features(batch.column("text")):
            key, times = np.unique((row << FEATURE_BITS) | feature, return_counts=True)
            total = np.bincount(row, minlength=count)
            keys.append(key)
            values.append(KIND_WEIGHT * times / total[key >> FEATURE_BITS])
        keys, values = np.concatenate(keys), np.concatenate(values)
        at, back = np.unique(keys, return_inverse=True)
        sums = np.bincount(back, values)
        cuts = np.searchsorted(at, np.arange(1, count) << FEATURE_BITS)
        yield pa.RecordBatch.from_pydict({
            "label": batch.column("label"),
            "at": pa.array([x.tobytes() for x in np.split(
                (at & ((1 << FEATURE_BITS) - 1)).astype(np.int32), cuts)], pa.binary()),
            "value": pa.array([x.tobytes() for x in np.split(
                sums.astype(np.float32), cuts)], pa.binary())})


@dataclass
class QualityModel:
    """Weights by feature number; number 0 is the intercept."""

    weights: np.ndarray

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text; an empty text gets the intercept's."""
        total = np.full(len(texts), float(self.weights[0]))
        for row, feature in features(texts):
            sums = np.bincount(row, self.weights[feature], minlength=len(texts))
            total += KIND_WEIGHT * sums / np.maximum(np.bincount(row, minlength=len(texts)), 1)
        return sigmoid(total)


def train_quality(docs: DataFrame, labels: DataFrame, *, label: str = "quality",
                  max_docs: int = MAX_TRAINING_DOCS) -> QualityModel:
    """Fit the model on at most ``max_docs`` labelled documents.

    Tasks turn the sampled texts into sparse features; only those reach Spark's
    driver, where the weights are fitted.  Without any label every weight is
    zero and each text scores 0.5.
    """
    ship_package(docs.sparkSession)
    rows = (labelled_sample(docs, labels, label, max_docs)
            .mapInArrow(_examples, "label double, at binary, value binary").toArrow())
    examples = [(np.frombuffer(at.as_py(), np.int32), np.frombuffer(value.as_py(), np.float32))
                for at, value in zip(rows["at"], rows["value"], strict=True)]
    return QualityModel(train_ftrl(examples, rows["label"].to_numpy(), 1 << FEATURE_BITS))


def quality_score(spark: SparkSession, model: QualityModel, text: str | Column = "text") -> Column:
    """How likely label 1 is, from the whole text; a null text counts as empty."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model.weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        own = QualityModel(shared.value)
        return by_slices(texts, lambda part: pa.array(own.score_texts(part), pa.float64()))

    return score(text)


def _learned_from(labels: DataFrame) -> DataFrame:
    return labels.where(id_remainder("doc_id", 5) != 0)


def predicted_quality(score: str | Column = "score") -> Column:
    """1 from the score on at which a document is kept, else 0."""
    return (F.col(score) if isinstance(score, str) else score).__ge__(KEEP_FROM).cast("int")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out of the fit."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    labels = spark.read.parquet(table_path(tables, "labels"))
    model = train_quality(docs, _learned_from(labels))
    return (docs.select("doc_id", quality_score(spark, model).alias("score"))
            .select("doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score",
                    predicted_quality().alias("predicted")))


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents whose predicted quality is 1, with their columns unchanged."""
    labels = spark.read.parquet(table_path(tables, "labels"))
    corpus = spark.read.parquet(table_path(tables, "documents"))
    model = train_quality(corpus, _learned_from(labels))
    return docs.where(predicted_quality(quality_score(spark, model)) == 1)
