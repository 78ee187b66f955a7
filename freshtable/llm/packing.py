"""Packing tokenized documents into training sequences of one length.

Each task tokenizes its documents and packs their pieces into bins: first each
piece goes where it fits best, then a local search empties bins.  It takes the
emptiest bin and moves its pieces into other bins, or exchanges one or two of
them for a smaller one there.  Each step makes a fuller bin fuller, so the sum
of squared fills rises until no bin can be emptied.  Bins that are still not
nearly full are taken apart, and their pieces are packed once more together.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshtable.llm.storage import stored
from freshtable.llm.tokens import piece_tokenizer
from freshtable.llm.words import pieces
from freshtable.session import ship_package, table_path

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
VOCABULARY = "word_bpe_49k.json"
PACKED_AT_ONCE = 50_000
NEARLY_FULL = 0.995
PATIENCE = 20

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = f"{PIECE}, sequence_id long, offset long, settled boolean"


class Bins:
    """Bins of pieces, with a mask of the free spaces that some bin has."""

    def __init__(self, sizes: np.ndarray, capacity: int) -> None:
        self.sizes = sizes.tolist()
        self.capacity = capacity
        self.members: list[set[int]] = []
        self.free: list[int] = []
        self.by_free: list[set[int]] = [set() for _ in range(capacity + 1)]
        self.mask = 0
        for item in np.argsort(-sizes, kind="stable").tolist():
            self.place(item)

    def _list(self, at: int, listed: bool) -> None:
        free = self.free[at]
        if listed:
            self.by_free[free].add(at)
            self.mask |= 1 << free
        else:
            self.by_free[free].discard(at)
            if not self.by_free[free]:
                self.mask &= ~(1 << free)

    def _change(self, at: int, out: tuple[int, ...], into: tuple[int, ...]) -> None:
        self._list(at, False)
        self.members[at].difference_update(out)
        self.members[at].update(into)
        self.free[at] += sum(self.sizes[x] for x in out) - sum(self.sizes[x] for x in into)
        self._list(at, True)

    def best_fit(self, size: int) -> int | None:
        """The fullest bin with room for ``size``."""
        room = self.mask >> size
        if not room:
            return None
        return next(iter(self.by_free[size + (room & -room).bit_length() - 1]))

    def place(self, item: int) -> None:
        at = self.best_fit(self.sizes[item])
        if at is None:
            at = len(self.members)
            self.members.append(set())
            self.free.append(self.capacity)
            self._list(at, True)
        self._change(at, (), (item,))

    def improve(self) -> None:
        """Empty bins by moves and exchanges while the free space could hold one.

        The emptiest bin is tried first.  What is moved out of a bin that can't be
        emptied stays where it went, which makes others fuller.  The search ends
        after ``PATIENCE`` such bins in a row.
        """
        active = {at for at, held in enumerate(self.members) if held and self.free[at]}
        spare = sum(self.free[at] for at in active)
        tried: set[int] = set()
        while spare >= self.capacity and len(tried) < PATIENCE and active - tried:
            worst = max(active - tried, key=lambda at: (self.free[at], at))
            active.remove(worst)
            self._list(worst, False)               # its own room is no target
            while self.members[worst] and self._step(worst, sorted(active)):
                pass
            if self.members[worst]:
                self._list(worst, True)
                active.add(worst)
                tried.add(worst)
            else:
                spare -= self.capacity
                tried.clear()

    def _step(self, source: int, others: list[int]) -> bool:
        """Move one piece, or exchange one or two for a smaller one elsewhere."""
        held = sorted(self.members[source], key=self.sizes.__getitem__, reverse=True)
        for item in held:
            at = self.best_fit(self.sizes[item])
            if at is not None:
                self.members[source].discard(item)
                self.free[source] += self.sizes[item]
                self._change(at, (), (item,))
                return True
        there = [(at, item) for at in others for item in self.members[at]]
        if not there:
            return False
        sizes = np.array([self.sizes[item] for _, item in there])
        room = np.array([self.free[at] for at, _ in there])
        fill = self.capacity - self.free[source]
        pairs = [(a, b) for k, a in enumerate(held[:32]) for b in held[k + 1:33]]
        for out in [*((item,) for item in held), *pairs]:
            gain = sum(self.sizes[x] for x in out) - sizes
            fuller = self.capacity - room + gain > fill
            gain = np.where((gain > 0) & (gain <= room) & fuller, gain, 0)
            best = int(gain.argmax())
            if gain[best]:
                at, back = there[best]
                self.members[source].difference_update(out)
                self.members[source].add(back)
                self.free[source] += int(gain[best])
                self._change(at, (back,), out)
                return True
        return False


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each piece, and whether its bin is nearly full."""
    bins = Bins(lengths, capacity)
    bins.improve()
    place, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    full = np.zeros(len(lengths), bool)
    for at, held in enumerate(bins.members):
        used = 0
        for item in sorted(held):
            place[item], offset[item] = at, used
            used += bins.sizes[item]
            full[item] = bins.free[at] <= capacity * (1 - NEARLY_FULL)
    return place, offset, full


def _tokenized(batches: Iterator[pa.RecordBatch], vocabulary: str, capacity: int) -> Iterator[pa.RecordBatch]:
    """Each document's pieces of at most ``capacity`` tokens."""
    tokenizer = piece_tokenizer(vocabulary)
    for batch in pieces(batches):
        ids, bounds = tokenizer.encode(batch.column("text"))
        count = np.diff(bounds) + 1
        cuts = -(-count // capacity)
        row = np.repeat(np.arange(len(count)), cuts)
        number = np.arange(len(row)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        start = number * capacity
        length = np.minimum(capacity, count[row] - start)
        crc = np.zeros(len(row), np.int64)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        ids = ids.astype("<u4")
        for k, low, high, stop in zip(range(len(row)), (bounds[row] + start).tolist(),
                                      (bounds[row] + start + length).tolist(),
                                      bounds[row + 1].tolist(), strict=True):
            crc[k] = zlib.crc32(end if high > stop else b"", zlib.crc32(ids[low:min(high, stop)]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(row)), pa.array(number.astype(np.int32)),
             pa.array(start), pa.array(length), pa.array(crc)],
            names=["doc_id", "piece", "start", "length", "ids_crc32"])


def _packed(batches: Iterator[pa.RecordBatch], capacity: int, turn: int) -> Iterator[pa.RecordBatch]:
    """Pieces with their places, packed in groups of up to ``PACKED_AT_ONCE``."""
    base = (turn << 62) | (TaskContext.get().partitionId() << 36)
    waiting: list[pa.RecordBatch] = []

    def flush() -> pa.RecordBatch:
        nonlocal base
        table = pa.Table.from_batches(waiting).combine_chunks()
        place, offset, full = pack(table["length"].to_numpy(), capacity)
        sequence = pa.array(place + base)
        base += int(place.max()) + 1
        waiting.clear()
        return pa.RecordBatch.from_arrays(
            [*(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
               for column in table.columns), sequence, pa.array(offset), pa.array(full)],
            names=[*table.column_names, "sequence_id", "offset", "settled"])

    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
        if sum(part.num_rows for part in waiting) >= PACKED_AT_ONCE:
            yield flush()
    if waiting:
        yield flush()


def pack_documents(docs: DataFrame, vocabulary: str, *, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    A document is its text's ids and then an end id; a null text counts as
    empty.  Only documents longer than a sequence are cut.  Returns a row per
    piece: where it starts in its document, its length, the CRC-32 of its ids,
    and its sequence and offset there.  ``vocabulary`` is the tokenizer's file,
    which must exist on every machine.
    """
    ship_package(docs.sparkSession)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _packed(_tokenized(batches, vocabulary, capacity), capacity, 0)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _packed(batches, capacity, 1)

    placed = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(first, PLACED),
                    "packed-pieces")
    loose = placed.where("NOT settled")
    parts = loose.count() // PACKED_AT_ONCE + 1
    packed = (loose.select("doc_id", "piece", "start", "length", "ids_crc32")
              .repartition(parts).mapInArrow(again, PLACED))
    return placed.where("settled").union(packed).drop("settled")


def document_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences; the vocabulary lies in ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def pack_corpus(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The pipeline's last stage: the documents that are left, as packed sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
