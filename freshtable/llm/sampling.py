"""Bounded samples of labelled rows, and the splits that hold rows out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: str | Column, parts: int) -> Column:
    """CRC-32 of the id written as text, modulo ``parts``; a null id gives 0."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    text = F.coalesce(column.cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % F.lit(parts)


def in_lowest(key: str, wanted: int, size: int | Column) -> Column:
    """Whether the hash of ``key`` lies in the part that holds some four times the wanted rows.

    Of ``size`` rows only those need sorting to find the ``wanted`` smallest hashes,
    so no task sorts more than that, however large the table.
    """
    return F.xxhash64(key) / F.lit(2.0 ** 64) + 0.5 <= F.lit(4 * wanted + 100) / size


def labelled_ids(labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` ids with their label, those with the smallest hash.

    Rows with a null id or label teach nothing and are left out.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).select("doc_id", label).distinct()
    return (known.where(in_lowest("doc_id", max_rows, F.lit(max(known.count(), 1))))
            .orderBy(F.xxhash64("doc_id"), label).limit(max_rows))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Texts and labels of at most ``max_rows`` labelled documents.

    The sample is the same on every run.  It is bounded by ``max_rows``, so it is
    broadcast to the documents, which are not shuffled.
    """
    picked = labelled_ids(labels, label, max_rows).select(
        F.col("doc_id").alias("_id"), F.col(label).cast("double").alias("_label"))
    return (docs.select("doc_id", "text")
            .join(F.broadcast(picked), F.col("doc_id") == F.col("_id"))
            .select("doc_id", "text", F.col("_label").alias("label")))
