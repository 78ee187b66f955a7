"""Removing long passages that earlier documents hold already.

Every window of ``window`` words is the head of a suffix, and suffixes with the
same head meet in a suffix tree.  The suffixes are split into trees by a run of
words inside the head, the one with the least hash: equal heads choose the same
run, and neighbouring suffixes mostly share theirs, so they travel as one short
stretch of text.  Only runs that two documents hold get a tree.  A tree branches
until its nodes are ``window`` words deep; a node that deep is a repeat, and its
smallest document keeps it.

A run that very many stretches hold would make a tree too large for a task.  Its
suffixes are split by their whole head instead, each a tree with one node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshtable.llm.storage import stored
from freshtable.llm.words import (
    Words,
    by_slices,
    join_words,
    mix,
    ngrams,
    pieces,
    split_words,
    text_bytes,
)
from freshtable.session import ship_package, table_path

WINDOW_WORDS = 50
RUN_WORDS = 16
MAX_TREE_STRETCHES = 20_000
TREE_BYTES = 8 << 20
ROW = "doc_id long, text_hash long"
SPANS = f"{ROW}, low int, high int"


def chosen_runs(hashes: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Stretches of windows that choose the same run of words.

    Returns the runs' hashes, the first and last window of each stretch (as word
    numbers) and its row.
    """
    run, at = ngrams(hashes, first, RUN_WORDS)
    least = np.full(len(hashes), np.iinfo(np.uint64).max, np.uint64)
    least[at] = run
    spot, width, wanted = np.arange(len(hashes)), 1, window - RUN_WORDS + 1
    while width < wanted:                      # the leftmost least run of 2, 4, 8 ... words' starts
        step = min(width, wanted - width)
        later = least[step:] < least[:-step]
        spot = np.concatenate([np.where(later, spot[step:], spot[:-step]), spot[-step:]])
        least = np.concatenate([np.where(later, least[step:], least[:-step]), least[-step:]])
        width += step
    _, begin = ngrams(hashes, first, window)
    if not len(begin):
        return least[:0], begin, begin, begin
    row = np.searchsorted(first, begin, "right") - 1
    new = np.ones(len(begin), bool)
    new[1:] = (spot[begin[1:]] != spot[begin[:-1]]) | (row[1:] != row[:-1])
    low = np.flatnonzero(new)
    high = np.append(low[1:], len(begin)) - 1
    return least[begin[low]], begin[low], begin[high], row[low]


def _runs(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        words = split_words(*text_bytes(batch.column("text")))
        run, _, _, row = chosen_runs(words.hashes(), words.first, window)
        rows = pa.array(row)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(rows), batch.column("text_hash").take(rows),
             pa.array(run.view(np.int64))], names=["doc_id", "text_hash", "run"])


def _stretches(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The text of each stretch whose run is shared, or the heads of its suffixes."""
    for batch in pieces(batches):
        words = split_words(*text_bytes(batch.column("text")))
        hashes = words.hashes()
        run, low, high, row = chosen_runs(hashes, words.first, window)
        # A run's number among its text's shared ones; heavy runs have their lowest bit set.
        lists = batch.column("runs")
        wanted = lists.flatten().field("run").to_numpy().view(np.uint64)
        heavy = lists.flatten().field("heavy").to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        keys = mix(wanted + owner.astype(np.uint64))
        order = np.argsort(keys)
        own = mix(run + row.astype(np.uint64))
        found = order[np.minimum(np.searchsorted(keys, own, sorter=order), len(order) - 1)]
        shared = keys[found] == own
        light = shared & ~heavy[found]
        begin, end = words.start[low[light]], words.end[high[light] + window - 1]
        text = pa.array([words.data[a:b].tobytes() for a, b in zip(begin, end, strict=True)], pa.binary())
        yield _suffix_rows(batch, row[light], run[light], (low - words.first[row])[light], text, None)
        split = shared & heavy[found]
        count = (high - low + 1)[split]
        if count.sum():
            start = np.repeat(low[split] - np.cumsum(count) + count, count) + np.arange(count.sum())
            rows = np.repeat(row[split], count)
            head, at = ngrams(hashes, words.first, window)
            head = head[np.searchsorted(at, start)]
            yield _suffix_rows(batch, rows, np.repeat(run[split], count), start - words.first[rows],
                               pa.nulls(len(rows), pa.binary()), head)


def _suffix_rows(batch: pa.RecordBatch, row: np.ndarray, run: np.ndarray, low: np.ndarray,
                 text: pa.Array, head: np.ndarray | None) -> pa.RecordBatch:
    rows = pa.array(row)
    heads = pa.nulls(len(row), pa.int64()) if head is None else pa.array(head.view(np.int64))
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id").take(rows), batch.column("text_hash").take(rows),
         pa.array(run.view(np.int64)), pa.array(low.astype(np.int32)), text, heads],
        names=["doc_id", "text_hash", "run", "low", "stretch", "head"])


def tree_nodes(words: Words, run: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The node at depth ``window`` of every suffix, and the suffix's first word.

    The trees of all runs grow together from the top.  Each level branches on
    the next words of the suffixes, and suffixes that are alone leave the tree.
    """
    hashes = words.hashes()
    _, at = ngrams(hashes, words.first, window)
    node = run[np.searchsorted(words.first, at, "right") - 1]
    depth = 0
    for step in (window // 5, window // 5, window - 2 * (window // 5)):
        edge, begin = ngrams(hashes, words.first, step)
        branch = mix(node * np.uint64(3) + edge[np.searchsorted(begin, at + depth)])
        _, back, count = np.unique(branch, return_inverse=True, return_counts=True)
        alone = count[back] == 1
        at, node = at[~alone], branch[~alone]
        depth += step
    return node, at


def _tree_repeats(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Spans of words that a smaller document holds, from stretches sorted by run."""
    waiting: list[pa.RecordBatch] = []
    size = 0

    def grow(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        words = split_words(*text_bytes(table["stretch"].combine_chunks().cast(pa.string())))
        node, at = tree_nodes(words, table["run"].to_numpy().view(np.uint64), window)
        row = np.searchsorted(words.first, at, "right") - 1
        doc = table["doc_id"].to_numpy()[row]
        order = np.lexsort((doc, node))
        new = np.ones(len(node), bool)
        new[1:] = node[order][1:] != node[order][:-1]
        least = np.empty(len(node), np.int64)
        least[order] = doc[order][new][np.cumsum(new) - 1] if len(node) else doc
        again = least < doc
        at, row = at[again], row[again]
        low = table["low"].to_numpy()[row] + at - words.first[row]
        ends = np.ones(len(at), bool)
        ends[:-1] = (at[1:] != at[:-1] + 1) | (row[1:] != row[:-1])
        begins = np.ones(len(at), bool)
        begins[1:] = ends[:-1]
        rows = pa.array(row[begins])
        return pa.RecordBatch.from_arrays(
            [table["doc_id"].combine_chunks().take(rows), table["text_hash"].combine_chunks().take(rows),
             pa.array(low[begins].astype(np.int32)), pa.array((low[ends] + window).astype(np.int32))],
            names=["doc_id", "text_hash", "low", "high"])

    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        size += batch.column("stretch").nbytes
        if size >= TREE_BYTES:                 # all but the last run are complete
            table = pa.Table.from_batches(waiting)
            runs = table["run"].to_numpy()
            cut = int(np.searchsorted(runs, runs[-1]))
            if cut:
                yield grow(table.slice(0, cut))
                waiting = table.slice(cut).combine_chunks().to_batches()
                size = sum(part.column("stretch").nbytes for part in waiting)
    if waiting:
        yield grow(pa.Table.from_batches(waiting))


def repeated_spans(docs: DataFrame, *, window: int = WINDOW_WORDS,
                   max_stretches: int = MAX_TREE_STRETCHES) -> DataFrame:
    """Spans of words, ``low`` to before ``high``, that a smaller ``doc_id`` holds too."""
    ship_package(docs.sparkSession)
    docs = (docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
            .select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"))
    runs = stored(docs.mapInArrow(lambda batches: _runs(batches, window), f"{ROW}, run long"), "word-runs")
    shared = stored(runs.groupBy("run").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"),
                                            F.count("*").alias("count"))
                    .where("least < most")
                    .select("run", (F.col("count") > max_stretches).alias("heavy")), "shared-runs")
    wanted = (runs.join(shared, "run").groupBy("doc_id", "text_hash")
              .agg(F.collect_set(F.struct("run", "heavy")).alias("runs")))
    suffixes = stored(
        docs.dropDuplicates(["doc_id", "text_hash"]).join(wanted, ["doc_id", "text_hash"])
        .mapInArrow(lambda batches: _stretches(batches, window),
                    f"{ROW}, run long, low int, stretch binary, head long"), "suffixes")
    trees = (suffixes.where("head IS NULL").drop("head").repartition("run").sortWithinPartitions("run")
             .mapInArrow(lambda batches: _tree_repeats(batches, window), SPANS))
    heads = suffixes.where("head IS NOT NULL").select("doc_id", "text_hash", "low", "head", "run")
    least = stored(heads.groupBy("run", "head").agg(F.min("doc_id").alias("least")), "least-heads")
    single = (heads.join(least, ["run", "head"]).where("least < doc_id")
              .select("doc_id", "text_hash", "low", (F.col("low") + window).alias("high")))
    return trees.union(single)


def remove_repeats(docs: DataFrame, *, window: int = WINDOW_WORDS,
                   max_stretches: int = MAX_TREE_STRETCHES) -> DataFrame:
    """``docs`` without the passages of ``window`` or more words that smaller ids hold.

    ``text`` becomes the words that are left, joined by one space; ``n_words``
    and ``n_removed`` count words before and what went.  A null text has no
    words.  Documents with a null id neither lose words nor make others lose
    any; rows that repeat an id do not take words from each other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spans = (repeated_spans(docs, window=window, max_stretches=max_stretches)
             .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
             .agg(F.collect_list(F.struct("low", "high")).alias("_spans")))

    @F.arrow_udf("text string, n_words long, n_removed long")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        at = 0

        def part(some: pa.Array) -> pa.Array:
            nonlocal at
            words = split_words(*text_bytes(some))
            own = spans.slice(at, len(some))
            at += len(some)
            filled = own.fill_null([])
            base = np.repeat(words.first[:-1], np.diff(filled.offsets.to_numpy()))
            flat = filled.flatten()
            edges = np.zeros(len(words.start) + 1, np.int64)
            np.add.at(edges, flat.field("low").to_numpy() + base, 1)
            np.add.at(edges, flat.field("high").to_numpy() + base, -1)
            kept = np.cumsum(edges[:-1]) == 0
            left = np.diff(np.concatenate(([0], np.cumsum(kept)))[words.first])
            return pa.StructArray.from_arrays(
                [join_words(words, kept), pa.array(words.counts), pa.array(words.counts - left)],
                names=["text", "n_words", "n_removed"])

        return by_slices(texts, part)

    # The row travels as one column, so its names clash with none made here.
    joined = (docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id"),
                          F.xxhash64("text").alias("_hash"))
              .join(spans, ["_id", "_hash"], "left"))
    others = [F.col(f"_row.`{name}`") for name in docs.columns
              if name not in ("text", "n_words", "n_removed")]
    return joined.select("_row", cut("_row.text", "_spans").alias("_left")).select(*others, "_left.*")


def document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: words, removed words and the digest of the words that are left."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
