"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (session, documents, folder of tables), and its result is
written as Parquet before the next stage reads it.  All stages but the last
return the columns of the documents that they were given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from freshtable.llm.decontamination import without_leaks
from freshtable.llm.lines import without_repeated_lines
from freshtable.llm.near_copies import one_of_each_group
from freshtable.llm.packing import pack_corpus
from freshtable.llm.quality import keep_good_documents
from freshtable.llm.storage import stored
from freshtable.session import table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("quality classifier", keep_good_documents),
    ("line dedup", without_repeated_lines),
    ("near-copy dedup", one_of_each_group),
    ("benchmark decontamination", without_leaks),
    ("sequence packing", pack_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
