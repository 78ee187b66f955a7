"""A Parquet table kept fresh by upserts: hash buckets of its key, and runs of changes.

Plain Parquet has no MERGE.  An upsert writes its own rows only, as a run sorted
by key, so it costs as much as its batch, however its keys are spread.  Reading
puts the latest run's row of each key in place of older ones.  Runs of similar
size are merged now and then, and once they hold a good part of the table they
are folded into the buckets that they touch.

One small file says which buckets and runs are current, and replacing it
switches them all in one step.  A job lost before that step leaves the table as
it was.  One writer per table at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from freshtable.operators.upsert import VERSION, all_present, keep_latest
from freshtable.session import estimated_bytes
from freshtable.shared_files import exists, hadoop_path, read_text, replace_text

BUCKET = "_bucket"
WRITTEN_IN = "_written_in"
MERGED_RUNS = 8                  # as many runs of one level become one run of the next
REMEMBERED = 100                 # names of the last upserts, so that none is done twice
FOLDED_SHARE = 4                 # runs stay below the table's size divided by this
SLICE_BYTES = 8 << 20            # what a task folds of a bucket


class KeyedTable:
    """A Parquet table keyed on ``keys``, in buckets and runs.

    Buckets hold about ``bucket_bytes`` each.  Their number is chosen when the
    table is created and grows with it: an upsert that would leave them more
    than twice that size deals the whole table out anew.

    What ``read`` returned stays readable until the second upsert after it.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str],
                 bucket_bytes: int = 128 << 20):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.bucket_bytes = bucket_bytes
        self._own_writes: set[str] = set()
        self._replaced: list[str] = []

    def exists(self) -> bool:
        return exists(self.spark, f"{self.path}/current.json")

    def _current(self) -> dict:
        """The table's columns, bucket count, the current write of each bucket, and the
        runs from old to new.  ``newest`` is the latest version ever written."""
        return json.loads(read_text(self.spark, f"{self.path}/current.json"))

    @property
    def buckets(self) -> int:
        return self._current()["buckets"]

    @property
    def runs(self) -> int:
        """How many runs wait to be folded into the buckets."""
        return len(self._current()["runs"])

    def _needed(self, size: int) -> int:
        return max(1, -(-size // self.bucket_bytes))

    def _bucket_of(self, columns: Sequence[str], buckets: int) -> Column:
        """Bucket number of a row.

        A row with a full key goes to the bucket of its key, where any later
        row with that key will look for it.  A row with a NULL key part never
        matches anything, so it is placed by a hash of its whole content:
        such rows spread over all buckets instead of piling into the bucket
        of their non-NULL parts.
        """
        content = [F.col(c) for c in columns if c not in (BUCKET, VERSION)]
        digest = F.when(all_present(self.keys), F.xxhash64(*self.keys)).otherwise(
            F.xxhash64(F.lit("loose"), *content))
        return F.pmod(digest, F.lit(buckets)).cast("int")

    def _folder(self, write: str) -> str:
        return f"{self.path}/{WRITTEN_IN}={write}"

    def _places(self, current: dict) -> dict[str, str]:
        """Every folder that the table consists of, and the write that made it."""
        return ({f"{self._folder(write)}/{BUCKET}={bucket}": write
                 for bucket, write in current["writes"].items()}
                | {self._folder(run["write"]): run["write"] for run in current["runs"]})

    def _write(self, rows: DataFrame, *partitions: str) -> tuple[str, int]:
        """Write rows to a folder of their own; its name and size."""
        write = f"w{uuid.uuid4().hex}"
        rows.write.partitionBy(*partitions).parquet(self._folder(write))
        self._own_writes.add(write)
        folder, files = hadoop_path(self.spark, self._folder(write))
        return write, files.getContentSummary(folder).getLength()

    def _write_buckets(self, rows: DataFrame) -> tuple[dict[str, str], int]:
        """Write bucketed rows; bucket -> name of the write, and their size."""
        write, size = self._write(rows, BUCKET)
        folder, files = hadoop_path(self.spark, self._folder(write))
        names = [status.getPath().getName() for status in files.listStatus(folder)]
        return {name.split("=")[1]: write for name in names if name.startswith(BUCKET)}, size

    def _write_run(self, rows: DataFrame, level: int, size: int) -> dict:
        """Write rows as a run sorted by key, about ``bucket_bytes`` to a file."""
        tasks = self._needed(size)
        dealt = rows.repartitionByRange(tasks, *self.keys) if tasks > 1 else rows.coalesce(1)
        write, size = self._write(dealt.sortWithinPartitions(*self.keys))
        return {"write": write, "level": level, "bytes": size}

    def _switch(self, before: dict | None, after: dict) -> None:
        """Make ``after`` current.  Remove what this object wrote and replaced in the upsert before."""
        replace_text(self.spark, f"{self.path}/current.json", json.dumps(after))
        for place in self._replaced:
            folder, files = hadoop_path(self.spark, place)
            files.delete(folder, True)
        kept = self._places(after)
        self._replaced = [place for place, write in (self._places(before) if before else {}).items()
                          if place not in kept and write in self._own_writes]

    def create(self, rows: DataFrame, expected_rows: DataFrame | None = None, name: str | None = None) -> None:
        """Write the whole table, replacing any earlier version in one step.

        The bucket count follows the size of ``expected_rows`` (default: ``rows``).
        ``name`` is remembered like that of an upsert.
        """
        sized = expected_rows if expected_rows is not None else rows
        buckets = self._needed(estimated_bytes(sized, unknown=8 * self.bucket_bytes))
        placed = rows.withColumn(BUCKET, self._bucket_of(rows.columns, buckets))
        writes, size = self._write_buckets(placed.hint("rebalance", BUCKET))
        newest = None
        if VERSION in rows.columns and writes:
            newest = _as_numbers(self._scan({"schema": rows.schema.jsonValue(), "writes": writes})
                                 .agg(F.max(_numbers(VERSION))).first()[0])
        before = self._current() if self.exists() else None
        self._switch(before, {"schema": rows.schema.jsonValue(), "buckets": buckets, "writes": writes,
                            "bytes": size, "runs": [], "newest": newest,
                              "done": [] if name is None else [name]})

    def _scan(self, current: dict, buckets: set[str] | None = None) -> DataFrame:
        """The rows in the buckets."""
        schema = StructType.fromJson(current["schema"])
        places = [f"{self._folder(w)}/{BUCKET}={b}" for b, w in current["writes"].items()
                  if buckets is None or b in buckets]
        if not places:
            return self.spark.createDataFrame([], schema)
        stored = StructType(schema.fields).add(WRITTEN_IN, StringType()).add(BUCKET, IntegerType())
        return (self.spark.read.schema(stored).option("basePath", self.path)
                .parquet(*places).select(*schema.names))

    def _latest(self, schema: StructType, runs: list[DataFrame]) -> DataFrame:
        """The rows of some runs, from old to new: one for each full key, from the last that has it."""
        if len(runs) == 1:
            return runs[0]
        together = reduce(DataFrame.union, (run.withColumn("_run", F.lit(k)) for k, run in enumerate(runs)))
        present = all_present(self.keys)
        others = [name for name in schema.names if name not in self.keys]
        best = F.max_by(F.struct(F.lit(True).alias("_any"), *others), "_run").alias("_best")
        keyed = (together.where(present).groupBy(*self.keys).agg(best)
                 .select(*(F.col(name) if name in self.keys else F.col("_best")[name].alias(name)
                           for name in schema.names)))
        return keyed.union(together.where(~present).drop("_run"))

    def _run_rows(self, current: dict, runs: list[dict] | None = None) -> list[DataFrame]:
        schema = StructType.fromJson(current["schema"])
        return [self.spark.read.schema(schema).parquet(self._folder(run["write"]))
                for run in (current["runs"] if runs is None else runs)]

    def read(self) -> DataFrame:
        """The current rows."""
        return self._rows(self._current())

    def _rows(self, current: dict) -> DataFrame:
        stored = self._scan(current)
        if not current["runs"]:
            return stored
        changed = self._latest(stored.schema, self._run_rows(current))
        return stored.join(changed.select(*self.keys), self.keys, "left_anti").select(*stored.columns).union(changed)

    def has_done(self, name: str | None) -> bool:
        """Whether the upsert called ``name`` is one of the last that the table took in."""
        return name is not None and name in self._current()["done"]

    def upsert_latest(self, fresh: DataFrame, name: str | None = None) -> None:
        """Put each row of ``fresh`` in place of those with its key, unless they are newer.

        An upsert with a ``name`` is done once: the name is saved in the same step
        as its rows, so a job that was stopped after the write can repeat it.

        ``fresh`` holds one row per full key.  Rows with a NULL key part always
        insert.  A batch that comes again, or too late, meets rows of later
        batches; only then the table is read to compare versions (see
        :func:`freshtable.operators.upsert.keep_latest`).
        """
        current = self._current()
        if name is not None and name in current["done"]:
            return
        schema = StructType.fromJson(current["schema"])
        fresh = fresh.select(*schema.names).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            version = _numbers(VERSION) if VERSION in schema.names else F.lit(None).cast("struct<at:long,no:int>")
            found = fresh.agg(F.count("*").alias("rows"), F.min(version).alias("oldest"),
                              F.max(version).alias("newest")).first()
            if not found.rows:
                return
            rows, oldest, newest = fresh, _as_numbers(found.oldest), _as_numbers(found.newest)
            if oldest is not None and current["newest"] is not None and oldest < current["newest"]:
                held = self._rows(current).join(fresh.select(*self.keys), self.keys, "left_semi")
                rows = keep_latest(held.select(*schema.names).withColumn("_fresh", F.lit(False)).union(
                    fresh.withColumn("_fresh", F.lit(True))), self.keys).where("_fresh").drop("_fresh")
            size = estimated_bytes(fresh, unknown=0)
            after = current | {"newest": max(filter(None, (newest, current["newest"])), default=None),
                               "done": [*current["done"], *([name] if name is not None else [])][-REMEMBERED:]}
            waiting = sum(run["bytes"] for run in current["runs"])
            if (waiting + size) * FOLDED_SHARE > current["bytes"]:
                after |= self._fold(current, schema, rows, waiting + size)
            else:
                after["runs"] = self._merge(current, schema, [*current["runs"], self._write_run(rows, 0, size)])
        finally:
            fresh.unpersist()
        self._switch(current, after)

    def _merge(self, current: dict, schema: StructType, runs: list[dict]) -> list[dict]:
        """Merge the newest runs while there are enough of one level."""
        while len(runs) >= MERGED_RUNS and len({run["level"] for run in runs[-MERGED_RUNS:]}) == 1:
            part = runs[-MERGED_RUNS:]
            merged = self._latest(schema, self._run_rows(current, part))
            size = sum(run["bytes"] for run in part)
            runs = [*runs[:-MERGED_RUNS], self._write_run(merged, part[0]["level"] + 1, size)]
        return runs

    def _fold(self, current: dict, schema: StructType, rows: DataFrame, size: int) -> dict:
        """Write new versions of the buckets that ``rows`` and all runs touch, in one shuffle.

        Large buckets are dealt out in slices by key, a file each, so a table of
        few buckets is folded by many tasks.
        """
        changed = self._latest(schema, [*self._run_rows(current), rows]).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            buckets, kept = current["buckets"], current["writes"]
            needed = self._needed(current["bytes"] + size)
            if needed > 2 * buckets:
                buckets, old, kept, touched = needed, self._scan(current), {}, range(needed)
            else:
                # one number per bucket at most
                touched = {str(r[0]) for r in changed.select(
                    self._bucket_of(schema.names, buckets).alias(BUCKET)).distinct().collect()}
                old = self._scan(current, touched)
            slices = -(-(current["bytes"] + size) // (buckets * SLICE_BYTES)) or 1
            part = F.pmod(F.xxhash64(F.lit("slice"), *self.keys, "_loose"), F.lit(slices))
            both = (old.withColumn("_changed", F.lit(False)).union(changed.withColumn("_changed", F.lit(True)))
                    .withColumn(BUCKET, self._bucket_of(schema.names, buckets))
                    .withColumn("_loose", F.when(~all_present(self.keys), F.xxhash64(*schema.names)))
                    .withColumn("_slice", (F.col(BUCKET) * slices + part).cast("int"))
                    .repartition(max(1, len(touched)) * slices, BUCKET, "_slice"))
            replaced = F.max("_changed").over(Window.partitionBy(BUCKET, "_slice", *self.keys, "_loose"))
            merged = (both.withColumn("_replaced", replaced & F.col("_loose").isNull())
                      .where("_changed OR NOT _replaced").select(*schema.names, BUCKET))
            writes, _ = self._write_buckets(merged)
        finally:
            changed.unpersist()
        after = {"buckets": buckets, "writes": kept | writes, "runs": []}
        return after | {"bytes": self._bytes(after)}

    def _bytes(self, current: dict) -> int:
        """Size of the bucket folders."""
        total = 0
        for place in self._places(current):
            folder, files = hadoop_path(self.spark, place)
            total += files.getContentSummary(folder).getLength()
        return total


def _numbers(version: str) -> Column:
    """A batch version as whole numbers, which compare like it; NULL where it is NULL."""
    return F.when(F.col(version).isNotNull(), F.struct(
        F.unix_micros(F.col(version)["window_start"]).alias("at"), F.col(version)["batch_no"].alias("no")))


def _as_numbers(row) -> list[int] | None:
    return None if row is None else list(row)
