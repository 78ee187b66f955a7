"""Dropping lines that many documents share, with sorted runs of line hashes.

Documents arrive in batches.  A batch's shared lines are anti-joined with the
runs of lines that earlier batches already hold, and the new ones are added as
a run of their own.  Runs are sorted and sit on levels: when a level is full,
its runs are merged into one run of the next level, so that a batch meets few
runs however many batches came before.  Batches go from the largest document
ids to the smallest, so a line stays with the largest id that holds it.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshtable.llm.storage import stored
from freshtable.session import new_run_dir, table_path
from freshtable.shared_files import read_text, replace_text

SPACES = " \t\n\x0b\x0c\r"
MIN_CHARS = 40
MIN_DOCS = 5
BATCHES = 3
RUNS_PER_LEVEL = 2
KEY = ["key_a", "key_b"]
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class LineRuns:
    """Sorted runs of line hashes, on levels that are merged when full.

    The runs lie in ``folder``.  Opened again with the same folder, they go on with
    all lines of earlier batches, so a new batch need not be held against old texts.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, runs_per_level: int = RUNS_PER_LEVEL) -> None:
        self.spark = spark
        self.folder = folder or new_run_dir(spark, "line-runs")
        self.runs_per_level = runs_per_level
        saved = read_text(spark, f"{self.folder}/levels.json")
        self.schema, self.levels = json.loads(saved) if saved else ("", [])

    def _run(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/{name}")

    def runs(self) -> list[DataFrame]:
        """All runs, the newest first."""
        return [self._run(name) for level in self.levels for name in level]

    def unseen(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines`` whose key no run holds."""
        for run in self.runs():
            lines = lines.join(run.select(*KEY).hint("merge"), KEY, "left_anti")
        return lines

    def add(self, lines: DataFrame) -> None:
        """Store ``lines``, whose keys are new, as a run, and merge the levels that are full.

        The list of runs is replaced in one step, so a stop before leaves the runs as they were.
        """
        levels = [list(level) for level in self.levels]
        self.schema = self.schema or ", ".join(f"{name} {kind}" for name, kind in lines.dtypes)
        for level in range(len(levels) + 1):
            name = f"run-{uuid.uuid4().hex}"
            lines.repartition(*KEY).sortWithinPartitions(*KEY).write.parquet(f"{self.folder}/{name}")
            if level == len(levels):
                levels.append([])
            levels[level].append(name)
            if len(levels[level]) <= self.runs_per_level:
                break
            lines = reduce(DataFrame.union, map(self._run, levels[level]))
            levels[level] = []
        replace_text(self.spark, f"{self.folder}/levels.json", json.dumps([self.schema, levels]))
        self.levels = levels


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACES)), CAPITALS, CAPITALS.lower())


def shared_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """Every occurrence of the lines that at least ``min_docs`` documents hold."""
    text = F.col("text")
    lines = (docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
             .select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split(text, "\n")))
             .where(F.length("col") >= min_chars)
             .select("doc_id", "text_hash", "pos", F.explode(F.array(line_key(F.col("col")))).alias("key"))
             .where(F.length("key") >= min_chars)
             .select("doc_id", "text_hash", "pos", F.xxhash64("key").alias("key_a"),
                     F.xxhash64(F.lit("second"), "key").alias("key_b")))
    lines = stored(lines, "document-lines")
    common = stored(lines.groupBy(*KEY).agg(F.count_distinct("doc_id").alias("docs"))
                    .where(F.col("docs") >= min_docs).select(*KEY), "common-lines")
    return stored(lines.join(common, KEY), "shared-lines")


def repeated_lines(docs: DataFrame, *, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS,
                   batches: int = BATCHES) -> DataFrame:
    """Positions (``pos``) of the lines that their documents lose."""
    lines = shared_lines(docs, min_chars, min_docs)
    cuts = [k / batches for k in range(1, batches)]
    bounds = lines.agg(F.percentile_approx("doc_id", cuts).alias("at")).first()["at"] or []
    edges = [None, *sorted(set(bounds)), None]
    held = LineRuns(docs.sparkSession)
    for low, high in reversed(list(zip(edges, edges[1:], strict=False))):
        batch = lines
        if low is not None:
            batch = batch.where(F.col("doc_id") > low)
        if high is not None:
            batch = batch.where(F.col("doc_id") <= high)
        # Stored, since Spark would else join the runs with every copy of a line.
        held.add(held.unseen(stored(batch.groupBy(*KEY).agg(F.max("doc_id").alias("doc_id")), "line-batch")))
    for run in held.runs():
        lines = lines.join(run, [*KEY, "doc_id"], "left_anti")
    return lines


def _cut(docs: DataFrame, min_chars: int, min_docs: int, batches: int) -> DataFrame:
    """Each row of ``docs`` as one column ``row``, the ``text`` that is left of it, and the counts."""
    gone = (repeated_lines(docs, min_chars=min_chars, min_docs=min_docs, batches=batches)
            .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
            .agg(F.collect_set("pos").alias("_gone")))
    # The row travels as one column, so its names clash with none made here.
    both = (docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("_id"),
                        F.xxhash64("text").alias("_hash"))
            .join(gone, ["_id", "_hash"], "left"))
    # The generator keeps the split from being repeated for every line.
    split = both.select("row", "_gone", F.explode(F.array(
        F.split(F.coalesce("row.text", F.lit("")), "\n"))).alias("_lines"))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_gone"))
    kept = F.array_join(F.transform(left, lambda at: F.get("_lines", at)), "\n")
    return split.select("row", F.when(F.col("_gone").isNull(), F.col("row.text")).otherwise(kept).alias("text"),
                        F.size("_lines").cast("long").alias("n_lines"),
                        F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_dropped"))


def _with_text(docs: DataFrame, *but: str) -> list[Column]:
    """The columns of ``docs`` from ``row``, with the new text, without those named."""
    return [F.col("text") if name == "text" else F.col(f"row.`{name}`") for name in docs.columns if name not in but]


def drop_repeated_lines(docs: DataFrame, *, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS,
                        batches: int = BATCHES) -> DataFrame:
    """``docs`` without the lines that later documents hold too.

    A line counts when it has ``min_chars`` characters and ``min_docs``
    documents hold it; only the largest ``doc_id`` keeps it.  Adds ``n_lines``
    and ``n_dropped``, in place of columns of those names.  A null text counts as
    one empty line and stays null.  Documents with a null id keep all lines and
    are not counted; rows that repeat an id are one document.
    """
    return _cut(docs, min_chars, min_docs, batches).select(
        *_with_text(docs, "n_lines", "n_dropped"), "n_lines", "n_dropped")


def document_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: lines, dropped lines and the digest of the text that is left."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents without repeated lines; ``n_chars`` follows the new text, other columns stay."""
    left = _cut(docs, MIN_CHARS, MIN_DOCS, BATCHES).select(*_with_text(docs))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left
