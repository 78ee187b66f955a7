"""A stored index that says which files of a source table may hold a key.

For each file the index keeps the range of its keys and a Bloom filter of them,
about a byte and a half a key.  A lookup then opens only the files that may hold
one of its keys, as an index in a database would, instead of scanning the table.

Files are told apart by path, size and date.  Files that came or were replaced
since the last update are indexed by the next lookup, and entries of files that
are gone no longer count, so the rows found never depend on how old the index is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freshtable.session import materialize, ship_package
from freshtable.shared_files import exists, hadoop_path

BITS_PER_KEY = 12
PROBES = 6                       # with 12 bits a key, about one key in 300 is found by mistake
MAX_PROBED_KEYS = 1_000_000      # more keys touch nearly every file, so their range alone decides
ENTRY = "file string, size long, changed long, rows long, low long, high long, filter binary"
_FILE = ["file", "size", "changed"]


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The bits that stand for each hash in a filter of ``bits``, a power of two."""
    first = hashes.astype(np.uint64)
    step = (first >> np.uint64(32)) | np.uint64(1)
    return (first[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)) & np.uint64(bits - 1)


def _fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A filter for each file that the task reads, or the part of it."""
    found: dict[tuple, np.ndarray] = {}
    for batch in batches:
        rows = batch.to_pandas()
        for key, part in rows.groupby([*_FILE, "bits"])["hash"]:
            bits = found.setdefault(key, np.zeros(key[3], bool))
            bits[_places(part.to_numpy(), key[3])] = True
    for (*file, _), bits in found.items():
        yield pa.RecordBatch.from_pydict(dict(zip(_FILE, ([x] for x in file), strict=True))
                                         | {"filter": pa.array([np.packbits(bits).tobytes()], pa.binary())})


def _together(parts: pa.Table) -> pa.Table:
    """One filter from those of a file's parts."""
    bits = np.bitwise_or.reduce([np.frombuffer(part.as_py(), np.uint8) for part in parts["filter"]])
    return parts.slice(0, 1).set_column(parts.schema.get_field_index("filter"), "filter",
                                        pa.array([bits.tobytes()], pa.binary()))


@dataclass
class Lookup:
    """The rows found, and how many files were opened and skipped for them."""

    rows: DataFrame
    opened: int
    skipped: int


class KeyIndex:
    """The index of the whole-number column ``key`` of the Parquet table at ``source``.

    ``folder`` holds the index.  A table of a single file is read without one,
    since nothing could be skipped.
    """

    def __init__(self, spark: SparkSession, folder: str, source: str, key: str, schema: StructType):
        self.spark = spark
        self.folder = folder
        self.source = source
        self.key = key
        self.schema = schema

    def _files(self) -> dict[tuple[str, int, int], str]:
        """(name, size, date) -> path of each file of the source now."""
        root, system = hadoop_path(self.spark, self.source)
        found, listed = {}, system.listFiles(root, True)
        while listed.hasNext():
            status = listed.next()
            path = status.getPath()
            if not path.getName().startswith(("_", ".")):
                # written as Spark names the file in its rows
                name = hadoop_path(self.spark, path.toString())[0].toUri().toString()
                found[_plain(name), status.getLen(), status.getModificationTime()] = path.toString()
        return found

    def _entries(self) -> DataFrame:
        if not exists(self.spark, self.folder):
            return self.spark.createDataFrame([], ENTRY)
        return self.spark.read.schema(ENTRY).parquet(self.folder)

    def update(self) -> int:
        """Index the files that have no entry yet; returns how many."""
        files = self._files()
        known = {tuple(row) for row in self._entries().select(*_FILE).collect()}     # a row per file
        new = [path for file, path in files.items() if file not in known]
        if new:
            self._add(new)
        return len(new)

    def _add(self, paths: list[str]) -> None:
        ship_package(self.spark)
        file = F.regexp_replace("_metadata.file_path", "^([a-z0-9]+):/+", "$1:/")
        keys = self.spark.read.schema(self.schema).parquet(*paths).select(
            file.alias("file"), F.col("_metadata.file_size").alias("size"),
            F.unix_millis("_metadata.file_modification_time").alias("changed"), F.col(self.key).alias("key"))
        ranges = keys.groupBy(*_FILE).agg(F.count("key").alias("rows"), F.min("key").alias("low"),
                                          F.max("key").alias("high"))
        bits = F.pow(F.lit(2), F.ceil(F.log2(F.greatest(F.lit(1024), F.col("rows") * BITS_PER_KEY)))).cast("long")
        # a row per file, so the keys are not shuffled
        sized = keys.where("key IS NOT NULL").join(F.broadcast(ranges.select(*_FILE, bits.alias("bits"))), _FILE)
        filters = (sized.select(*_FILE, "bits", F.xxhash64("key").alias("hash"))
                   .mapInArrow(_fill, "file string, size long, changed long, filter binary")
                   .groupBy(*_FILE).applyInArrow(_together, "file string, size long, changed long, filter binary"))
        (ranges.join(filters, _FILE, "left").select(*_FILE, "rows", "low", "high", "filter")
         .write.mode("append").parquet(self.folder))

    def _holds(self, keys: DataFrame) -> Column:
        """Whether a file's filter has one of the keys."""
        wanted = keys.select("key", F.xxhash64("key").alias("hash")).toArrow().sort_by("key")
        shared = self.spark.sparkContext.broadcast((wanted["key"].to_numpy(), wanted["hash"].to_numpy()))

        @F.arrow_udf("boolean")
        def holds(lows: pa.Array, highs: pa.Array, filters: pa.Array) -> pa.Array:
            ids, hashes = shared.value
            out = []
            for low, high, bits in zip(lows.to_pylist(), highs.to_pylist(), filters, strict=True):
                if low is None:                  # a file without keys
                    out.append(False)
                    continue
                inside = hashes[np.searchsorted(ids, low):np.searchsorted(ids, high, "right")]
                packed = np.frombuffer(bits.as_py(), np.uint8)
                at = _places(inside, 8 * len(packed))
                hit = (packed[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1
                out.append(bool(hit.all(1).any()))
            return pa.array(out, pa.bool_())

        return holds("low", "high", "filter")

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def lookup(self, keys: DataFrame) -> Lookup:
        """The current source rows whose key is in ``keys``, which has one column.

        Repeated keys count once; NULL and unknown keys give no rows.
        """
        files = self._files()
        keys = keys.toDF("_key").where("_key IS NOT NULL").distinct()
        if len(files) < 2:
            source = self._read(list(files.values()))
            return Lookup(source.join(keys, source[self.key] == keys["_key"], "left_semi"), len(files), 0)
        ship_package(self.spark)
        self.update()
        keys = materialize(keys)                 # read for the files and for the rows
        found = keys.agg(F.count("*").alias("rows"), F.min("_key").alias("low"), F.max("_key").alias("high")).first()
        if not found.rows:
            return Lookup(self._read([]), 0, len(files))
        entries = self._entries().where((F.col("low") <= found.high) & (F.col("high") >= found.low))
        if found.rows <= MAX_PROBED_KEYS:
            entries = entries.where(self._holds(keys.withColumnRenamed("_key", "key")))
        names = {tuple(row) for row in entries.select(*_FILE).collect()}                # a row per file
        paths = [path for file, path in files.items() if file in names]
        source = self._read(paths).where(F.col(self.key).between(found.low, found.high))
        return Lookup(source.join(keys, source[self.key] == keys["_key"], "left_semi"),
                      len(paths), len(files) - len(paths))


def _plain(name: str) -> str:
    """A file's address with one slash after its scheme, however it was written."""
    scheme, _, path = name.partition(":")
    return f"{scheme}:/{path.lstrip('/')}" if path else name
