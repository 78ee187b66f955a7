"""Toxicity scores from a chain of linear models, one per category.

The chain predicts its categories in order.  Each model sees the text's words,
their beginnings and the probabilities that the models before it gave.  In
training those probabilities are out of fold: they come from models that have
not seen the document, as will be the case for new texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshtable.llm.linear import sigmoid, train_ftrl
from freshtable.llm.sampling import labelled_sample
from freshtable.llm.words import Words, by_slices, pieces, split_words, text_bytes
from freshtable.session import ship_package, table_path

FEATURE_BITS = 20
PREFIX_BYTES = (4, 5, 6)
FOLDS = 3
MAX_TRAINING_DOCS = 5_000
MIN_FEATURE_DOCS = 3
MAX_FEATURE_SHARE = 0.5
DOCS_PER_L1 = 600
TOXIC_FROM = 0.2
NEVER = -40.0                    # an intercept that leaves no chance

# Words that mark a toxic document as an insult or as contempt.
CATEGORY_TERMS = {
    "insult": ("idiot", "moron", "stupid", "loser", "clown"),
    "contempt": ("scum", "trash", "pathetic", "worthless", "disgusting"),
}

_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[ord("A"):ord("Z") + 1] += 32
_LETTERS[[c for c in range(33, 127) if not chr(c).isalnum()]] = 32


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and number of every word and word beginning, in lower case, with repeats."""
    data, bounds = text_bytes(texts)
    words = split_words(_LETTERS[data], bounds)
    row, found = words.row, [words.hashes()]
    for size in PREFIX_BYTES:
        ends = np.minimum(words.start + size, words.end)
        found.append(Words(words.data, words.start, ends, words.first).hashes() + np.uint64(size))
    numbers = np.concatenate(found) % np.uint64((1 << FEATURE_BITS) - 1)
    return np.tile(row, len(found)), numbers.astype(np.int64) + 1


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        row, number = text_features(batch.column("text"))
        keys = np.unique(np.concatenate([np.arange(batch.num_rows) << FEATURE_BITS,
                                         (row << FEATURE_BITS) | number]))
        cuts = np.searchsorted(keys, np.arange(1, batch.num_rows) << FEATURE_BITS)
        numbers = (keys & ((1 << FEATURE_BITS) - 1)).astype(np.int32)
        rest = [name for name in batch.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x.tobytes() for x in np.split(numbers, cuts)], pa.binary()),
             *(batch.column(name) for name in rest)], names=["at", *rest])


@dataclass
class ToxicityChain:
    """Per category: weights of the text's features, then of the earlier categories."""

    names: list[str]
    text_weights: list[np.ndarray]
    chain_weights: list[np.ndarray]

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """Probability of each category (columns) for each text (rows)."""
        count = len(texts)
        row, number = text_features(texts)
        used = np.any([w[number] != 0 for w in self.text_weights], axis=0)
        keys = np.unique((row[used] << FEATURE_BITS) | number[used])
        row, number = keys >> FEATURE_BITS, keys & ((1 << FEATURE_BITS) - 1)
        scores = np.zeros((count, len(self.names)))
        for k, (weights, earlier) in enumerate(
                zip(self.text_weights, self.chain_weights, strict=True)):
            sums = weights[0] + np.bincount(row, weights[number], minlength=count)
            scores[:, k] = sigmoid(sums + scores[:, :k] @ earlier)
        return scores


def train_chain(examples: Sequence[np.ndarray], labels: Mapping[str, np.ndarray]) -> ToxicityChain:
    """Fit the chain's models in the order of ``labels``.

    ``examples`` hold each document's distinct feature numbers.  Features of
    under ``MIN_FEATURE_DOCS`` documents or more than ``MAX_FEATURE_SHARE`` of
    them tell categories apart badly and are left out.
    """
    fold = np.arange(len(examples)) % FOLDS
    docs = np.bincount(np.concatenate([[0], *examples]).astype(np.int64), minlength=1 << FEATURE_BITS)
    most = max(MIN_FEATURE_DOCS, MAX_FEATURE_SHARE * len(examples))
    useful = (docs >= MIN_FEATURE_DOCS) & (docs <= most)
    useful[0] = True
    number, size = np.cumsum(useful) - 1, int(useful.sum())
    examples = [number[at[useful[at]]] for at in examples]
    earlier = np.zeros((len(examples), 0), np.float32)
    chain = ToxicityChain(list(labels), [], [])
    for target in labels.values():
        steps = size + np.arange(earlier.shape[1])
        rows = [(np.concatenate([at, steps]), np.concatenate([np.ones(len(at), np.float32), extra]))
                for at, extra in zip(examples, earlier, strict=True)]

        def fit(chosen: np.ndarray, rows=rows, target=target, width=earlier.shape[1]) -> np.ndarray:
            return train_ftrl([rows[k] for k in chosen], target[chosen], size + width,
                              alpha=0.3, l1=len(chosen) / DOCS_PER_L1, epochs=2)

        unseen = np.zeros(len(examples), np.float32)
        for part in range(FOLDS):
            weights = fit(np.flatnonzero(fold != part))
            for k in np.flatnonzero(fold == part):
                unseen[k] = sigmoid(weights[rows[k][0]] @ rows[k][1])
        weights = fit(np.arange(len(examples)))
        if not target.any():                     # nothing shows what belongs to the category
            weights[0] = NEVER
        chain.text_weights.append(np.where(useful, weights[number], 0).astype(np.float32))
        chain.chain_weights.append(weights[size:])
        earlier = np.column_stack([earlier, unseen])
    return chain


def train_toxicity(docs: DataFrame, labels: DataFrame, *,
                   terms: Mapping[str, Sequence[str]] = CATEGORY_TERMS,
                   max_docs: int = MAX_TRAINING_DOCS) -> ToxicityChain:
    """Fit the chain on at most ``max_docs`` labelled documents.

    A toxic document belongs to each category of ``terms`` of which it holds a
    word; the last category, ``toxic``, is the label itself.  Rows without a label
    teach nothing, and a category without any example has probability 0.
    """
    ship_package(docs.sparkSession)
    sample = labelled_sample(docs, labels, "toxic", max_docs)
    text = F.coalesce("text", F.lit(""))
    kinds = {name: ((F.col("label") == 1) & text.rlike(rf"(?i)\b({'|'.join(words)})\b"))
             for name, words in terms.items()}
    rows = (sample.select("text", *(kind.cast("double").alias(f"is_{name}") for name, kind in kinds.items()),
                          F.col("label").alias("is_toxic"), F.xxhash64("doc_id").alias("place")))
    rows = rows.mapInArrow(_examples, "at binary, " + ", ".join(
        f"is_{name} double" for name in [*terms, "toxic"]) + ", place long").toArrow().sort_by("place")
    return train_chain([np.frombuffer(at.as_py(), np.int32) for at in rows["at"]],
                       {name: rows[f"is_{name}"].to_numpy() for name in [*terms, "toxic"]})


def toxicity_of(spark: SparkSession, model: ToxicityChain, text: str | Column = "text") -> Column:
    """A struct with each category's probability; a null text counts as empty."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        scores = shared.value.score_texts(texts)
        return pa.StructArray.from_arrays([pa.array(x) for x in scores.T.copy()],
                                          names=shared.value.names)

    @F.arrow_udf(", ".join(f"{name} double" for name in model.names))
    def toxicity(texts: pa.Array) -> pa.Array:
        return by_slices(texts, score)

    return toxicity(text)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's category probabilities and whether it counts as toxic."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    model = train_toxicity(docs, spark.read.parquet(table_path(tables, "labels")))
    return (docs.select("doc_id", toxicity_of(spark, model).alias("found"))
            .select("doc_id", "found.*", (F.col("found.toxic") >= TOXIC_FROM).alias("is_toxic")))
