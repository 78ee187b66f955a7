"""Finding passages of benchmark items in documents.

A document's windows are as long as the item they are held against.  A window
gets a SimHash fingerprint over 5-word shingles unless it holds too few shingles
of any item to be similar, wherever in the item they are.  An index on blocks of
bits returns every item of that length whose fingerprint lies within the radius,
and the exact similarity of the weighted shingles decides.  A shingle weighs as
often as it occurs.  An item of fewer than five words is one shingle, found where
a document has the same words in a row.

In scripts that put no blanks between words, each character counts as a word.

Items are taken in blocks of bounded size, each held against all documents, so
what tasks keep in memory does not grow with the benchmark.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshtable.llm.words import by_slices, ngrams, split_words, text_bytes
from freshtable.session import ship_package, table_path

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
RADIUS = 25
BLOCKS = 13
ITEMS_PER_BLOCK = 20_000
BYTES_PER_BLOCK = 64 << 20
STARTS_AT_ONCE = 1 << 14
SLOT_BITS = 22
LEAK = "item_id long, first_word int, words int, similarity double"

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A"):ord("Z") + 1] += 32
_PLAIN[[c for c in range(128) if not chr(c).isalnum()]] = 32
# Characters from each first to before each second: Thai to Burmese, Khmer, kana, Chinese.
_UNSPACED = ((0x0E00, 0x10A0), (0x1780, 0x1800), (0x3000, 0x3130), (0x31A0, 0xA000),
             (0xF900, 0xFB00), (0xFF61, 0xFFA0), (0x20000, 0x40000))
_UNSPACED_EDGES = np.array([int.from_bytes(chr(code).encode()[:3], "big") for pair in _UNSPACED for code in pair])


def characters_apart(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with blanks around each character of a script without blanks."""
    lead = np.flatnonzero(data >= 0xE0)        # all of them take three or four bytes
    code = (data[lead].astype(np.int64) << 16) | (data[lead + 1].astype(np.int64) << 8) | data[lead + 2]
    lead = lead[np.searchsorted(_UNSPACED_EDGES, code, "right") % 2 == 1]
    if not len(lead):
        return data, bounds
    gaps = np.unique(np.concatenate([lead, lead + np.where(data[lead] >= 0xF0, 4, 3)]))
    return np.insert(data, gaps, 32), bounds + np.searchsorted(gaps, bounds)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, and the texts' word bounds.

    Capitals A-Z count as small letters and signs as blanks.
    """
    data, bounds = characters_apart(*text_bytes(texts))
    words = split_words(_PLAIN[data], bounds)
    return words.hashes(), words.first


def matches(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``hashes`` and in the sorted ``known`` that hold the same hash."""
    low = np.searchsorted(known, hashes, "left")
    count = np.searchsorted(known, hashes, "right") - low
    return (np.repeat(np.arange(len(hashes)), count),
            np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum()))


def simhash(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """A fingerprint per window of ``width`` hashes: the bits set in more than half of them.

    ``starts`` are sorted.  Sums over all hashes up to each place give any window's
    sums at once, so the cost does not grow with the width.
    """
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        stop = int(np.searchsorted(starts, low + STARTS_AT_ONCE))
        bits = np.unpackbits(hashes[low:int(starts[stop - 1]) + width].view(np.uint8).reshape(-1, 8), axis=1)
        sums = np.zeros((len(bits) + 1, 64), np.int32)
        np.cumsum(bits, axis=0, out=sums[1:])
        begin = starts[at:stop] - low
        out[at:stop] = np.packbits(2 * (sums[begin + width] - sums[begin]) > width, axis=1).view(np.uint64)[:, 0]
        at = stop
    return out


def dense_starts(places: np.ndarray, needed: int, width: int, last: int) -> np.ndarray:
    """Starts from 0 to ``last`` whose window holds at least ``needed`` of the sorted ``places``."""
    if len(places) < needed:
        return np.zeros(0, np.int64)
    low = np.maximum(places[needed - 1:] - width + 1, 0)
    high = np.minimum(places[:len(places) - needed + 1], last) + 1
    low = np.maximum(low, np.concatenate(([0], np.maximum.accumulate(high)[:-1])))        # no start twice
    size = np.maximum(high - low, 0)
    return np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())


class HammingIndex:
    """All fingerprints within ``RADIUS`` bits of a query.

    Of ``BLOCKS`` blocks of bits, one differs in at most ``RADIUS // BLOCKS``
    bits, so each block lists fingerprints under its value and every value one
    bit away.
    """

    def __init__(self, prints: np.ndarray) -> None:
        self.prints = prints
        edges = np.linspace(0, 64, BLOCKS + 1).astype(int)
        self.blocks = list(zip(edges[:-1].tolist(), np.diff(edges).tolist(), strict=True))
        self.lists: list[dict[int, list[int]]] = []
        for low, width in self.blocks:
            lists: dict[int, list[int]] = defaultdict(list)
            for k, value in enumerate(self._values(prints, low, width)):
                for near in (value, *(value ^ (1 << bit) for bit in range(width))):
                    lists[near].append(k)
            self.lists.append(lists)

    @staticmethod
    def _values(prints: np.ndarray, low: int, width: int) -> list[int]:
        return ((prints >> np.uint64(low)) & np.uint64((1 << width) - 1)).tolist()

    def within(self, queries: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs of a query's and a fingerprint's number."""
        found: list[set[int]] = [set() for _ in queries]
        for (low, width), lists in zip(self.blocks, self.lists, strict=True):
            for k, value in enumerate(self._values(queries, low, width)):
                found[k].update(lists.get(value, ()))
        for k, near in enumerate(found):
            near_prints = np.array(sorted(near), np.int64)
            apart = np.bitwise_count(self.prints[near_prints] ^ queries[k])
            for item in near_prints[apart <= RADIUS].tolist():
                yield k, item


class BenchmarkIndex:
    """The shingles and fingerprints of a block of benchmark items."""

    def __init__(self, ids: list[int], texts: pa.Array) -> None:
        words, first = word_hashes(texts)
        hashes, at = ngrams(words, first, SHINGLE_WORDS)
        self.ids, self.size = ids, np.diff(first)
        cuts = np.searchsorted(at, first)
        shingles = [np.unique(hashes[low:high], return_counts=True)
                    for low, high in zip(cuts, cuts[1:], strict=False)]
        self.weights = [dict(zip(keys.tolist(), counts.tolist(), strict=True)) for keys, counts in shingles]
        known = np.concatenate([np.zeros(0, np.uint64), *(keys for keys, _ in shingles)])
        order = np.argsort(known, kind="stable")
        self.hashes = known[order]
        self.item = np.repeat(np.arange(len(ids)), [len(keys) for keys, _ in shingles])[order]
        self.slots = np.zeros(1 << SLOT_BITS, bool)
        self.slots[self._slot(known)] = True
        self.by_size: dict[int, tuple[np.ndarray, HammingIndex]] = {}
        for size in np.unique(self.size[self.size >= SHINGLE_WORDS]).tolist():
            items = np.flatnonzero(self.size == size)
            whole = [simhash(hashes, cuts[k:k + 1], size - SHINGLE_WORDS + 1) for k in items]
            self.by_size[size] = (items, HammingIndex(np.concatenate(whole)))
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in range(1, SHINGLE_WORDS):
            items = np.flatnonzero(self.size == size)
            if len(items):
                whole, at = ngrams(words, first, size)
                whole = whole[np.searchsorted(at, first[items])]
                order = np.argsort(whole, kind="stable")
                self.short[size] = (whole[order], items[order])

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)

    def similarities(self, hashes: list[int], starts: list[int], width: int, item: int) -> Iterator[float]:
        """Similarity of each window: shared weight of the shingles over the weight of all.

        ``starts`` are sorted, so the shared weight follows from the window before.
        """
        weights = self.weights[item]
        total = width + sum(weights.values())
        held: dict[int, int] = defaultdict(int)
        shared, low, high = 0, starts[0], starts[0]
        for start in starts:
            if start > high:                     # a gap: nothing of the last window stays
                held.clear()
                shared, low, high = 0, start, start
            for key in hashes[high:start + width]:
                if key in weights:
                    held[key] += 1
                    shared += held[key] <= weights[key]
            for key in hashes[low:start]:
                if key in weights:
                    shared -= held[key] <= weights[key]
                    held[key] -= 1
            low, high = start, start + width
            yield shared / (total - shared)

    def short_leaks(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, dict]]:
        """Texts' rows with the items of less than a shingle's words, each where it comes first."""
        for size, (known, items) in self.short.items():
            hashes, at = ngrams(words, first, size)
            hit, entry = matches(known, hashes)
            row, item = np.searchsorted(first, at[hit], "right") - 1, items[entry]
            _, once = np.unique(row * len(self.ids) + item, return_index=True)
            for k in once.tolist():
                yield int(row[k]), {"item_id": self.ids[item[k]], "first_word": int(at[hit[k]] - first[row[k]]),
                                    "words": size, "similarity": 1.0}

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        """For each text, the items found and the window most like each."""
        words_here, first = word_hashes(texts)
        hashes, at = ngrams(words_here, first, SHINGLE_WORDS)
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for text, leak in self.short_leaks(words_here, first):
            out[text].append(leak)
        hit = np.flatnonzero(self.slots[self._slot(hashes)])
        found, entry = matches(self.hashes, hashes[hit])
        place, item = hit[found], self.item[entry]
        row = np.searchsorted(first, at[place], "right") - 1
        begin = np.searchsorted(at, first)
        starts: dict[tuple[int, int], list[np.ndarray]] = defaultdict(list)
        for text, one, places in _grouped(row, item, place):
            size = int(self.size[one])
            width = min(size, int(first[text + 1] - first[text])) - SHINGLE_WORDS + 1
            both = width + size - SHINGLE_WORDS + 1
            needed = math.ceil(both * MIN_SIMILARITY / (1 + MIN_SIMILARITY) - 1e-9)
            starts[text, size].append(dense_starts(places - begin[text], needed, width,
                                                   int(begin[text + 1] - begin[text]) - width))
        for (text, size), parts in starts.items():
            every = np.unique(np.concatenate(parts))
            if len(every):
                out[text].extend(self._similar(hashes[begin[text]:begin[text + 1]], every, size))
        return out

    def _similar(self, hashes: np.ndarray, starts: np.ndarray, size: int) -> Iterator[dict]:
        """The items of ``size`` words like one of a text's windows, each with the window most like it."""
        items, index = self.by_size[size]
        width = min(size - SHINGLE_WORDS + 1, len(hashes))
        near: dict[int, list[int]] = defaultdict(list)
        for k, item in index.within(simhash(hashes, starts, width)):
            near[int(items[item])].append(int(starts[k]))
        own = hashes.tolist() if near else []
        for item, at in near.items():
            alike, start = max(zip(self.similarities(own, at, width, item), (-x for x in at), strict=True))
            if alike >= MIN_SIMILARITY:
                yield {"item_id": self.ids[item], "first_word": -start, "words": width + SHINGLE_WORDS - 1,
                       "similarity": alike}


def _grouped(row: np.ndarray, item: np.ndarray, place: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Sorted places by text and item."""
    if not len(row):
        return
    order = np.lexsort((place, item, row))
    row, item, place = row[order], item[order], place[order]
    cuts = np.flatnonzero(np.diff(row, prepend=-1) | np.diff(item, prepend=-1))
    for low, part in zip(cuts, np.split(place, cuts[1:]), strict=True):
        yield int(row[low]), int(item[low]), part


def _indexes(benchmark: DataFrame) -> Iterator[BenchmarkIndex]:
    """An index for each block of items; items without id or text are left out."""
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    size = items.agg(F.count("*").alias("items"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    blocks = max(size.items // ITEMS_PER_BLOCK, size.bytes // BYTES_PER_BLOCK) + 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        yield BenchmarkIndex(part["item_id"].to_pylist(), part["text"].combine_chunks()
                             if part.num_rows else pa.array([], pa.string()))


def leaks_in(spark: SparkSession, index: BenchmarkIndex, text: str | Column = "text") -> Column:
    """The index's items that each text holds, as an array of structs."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(index)
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int32()),
                               ("words", pa.int32()), ("similarity", pa.float64())]))

    @F.arrow_udf(f"array<struct<{LEAK.replace(' ', ':').replace(',:', ', ')}>>")
    def leaks(texts: pa.Array) -> pa.Array:
        return by_slices(texts, lambda part: pa.array(shared.value.leaks(part), kind))

    return leaks(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row per document and benchmark item found in it.

    ``first_word`` and ``words`` say where the most similar window lies.  Items
    of fewer than five words are found where all their words stand in a row.  An
    item without words is never found, nor is any in a null text.
    """
    found = [docs.select("doc_id", F.inline(leaks_in(docs.sparkSession, index)))
             for index in _indexes(benchmark)]
    return reduce(DataFrame.union, found)


def document_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_leaks(spark.read.parquet(table_path(tables, "documents")),
                      spark.read.parquet(table_path(tables, "benchmark")))


def without_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    for index in _indexes(spark.read.parquet(table_path(tables, "benchmark"))):
        docs = docs.where(F.size(leaks_in(spark, index)) == 0)
    return docs
