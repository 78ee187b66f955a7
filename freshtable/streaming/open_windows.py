"""Count-or-time batches cut across the micro-batches of a stream.

A micro-batch rarely ends where a window does.  After each one, every window
that is over has been handed on whole, and only the newest window is still
open: its full batches are handed on, and the rest, fewer than ``max_count``
records a table, waits in shared storage for the next micro-batch.  Records are
numbered by a global sort, so a table that carries most changes spreads over
all tasks.

A window is over once a later record has arrived, or once the stream is quiet
and the clock has passed the window's end.  No record is ever too late: one
whose window is over joins the window that is open, so batches are numbered in
the order in which they are handed on.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshtable.operators.batching import window_start
from freshtable.operators.ordering import positions_in_groups
from freshtable.operators.records import ORDER
from freshtable.shared_files import read_text, replace_text

RECORD = "table_name string, kpartition int, koffset long, arrival_ts timestamp, id long"
RECORD_COLUMNS = ["table_name", "kpartition", "koffset", "arrival_ts", "id"]


@dataclass
class Progress:
    """How far the open window got when micro-batch ``batch_id`` was done.

    ``window`` is its start in microseconds since the epoch, ``done`` the
    batches already handed on per table, ``held`` the records that wait.
    """

    batch_id: int = -1
    window: int = 0
    done: dict[str, int] = field(default_factory=dict)
    held: dict[str, int] = field(default_factory=dict)


class OpenWindows:
    """Cuts the batches of one job and keeps what waits under ``folder``.

    The notes of the last two micro-batches are kept, so that an interrupted
    micro-batch is cut again from exactly what the one before it left.
    """

    def __init__(self, spark: SparkSession, folder: str, window_seconds: int, max_count: int):
        self.spark = spark
        self.folder = folder
        self.seconds = window_seconds
        self.width = window_seconds * 1_000_000
        self.max_count = max_count

    def _notes(self) -> list[Progress]:
        text = read_text(self.spark, f"{self.folder}/progress.json")
        return [Progress(**note) for note in json.loads(text)] if text else []

    def latest(self) -> Progress:
        """Where the last finished micro-batch left the open window."""
        return max(self._notes(), key=lambda note: note.batch_id, default=Progress())

    def before(self, batch_id: int) -> Progress:
        """Where the micro-batch before ``batch_id`` left the open window."""
        if batch_id == 0:
            return Progress()
        for note in self._notes():
            if note.batch_id == batch_id - 1:
                return note
        raise RuntimeError(f"{self.folder} does not say what waits before batch {batch_id}")

    def _save(self, progress: Progress) -> None:
        kept = [note for note in self._notes() if note.batch_id == progress.batch_id - 1]
        replace_text(self.spark, f"{self.folder}/progress.json",
                     json.dumps([asdict(note) for note in [*kept, progress]]))

    def _held_path(self, batch_id: int) -> str:
        return f"{self.folder}/held-{batch_id % 2}"

    def _held(self, progress: Progress) -> DataFrame:
        if not sum(progress.held.values()):
            return self.spark.createDataFrame([], RECORD)
        return self.spark.read.schema(RECORD).parquet(self._held_path(progress.batch_id))

    @contextmanager
    def cut(self, records: DataFrame, batch_id: int, latest: int | None,
            now: int) -> Iterator[tuple[DataFrame, dict[str, int]]]:
        """The batches that close with the ``records`` of a micro-batch.

        ``latest`` is the newest arrival among them and ``now`` the clock, both
        in microseconds; ``latest`` is None for a quiet stream.  Gives the
        records with ``window_start`` and ``batch_no``, and their number per
        table.  What waits is saved when the caller is done with them.
        """
        before = self.before(batch_id)
        if latest is not None:
            window = max(before.window, latest - latest % self.width)
        else:
            over = before.window + self.width
            window = over if now >= over else before.window
            if not sum(before.held.values()):
                yield records, {}
                self._save(Progress(batch_id, window,
                                    before.done if window == before.window else {}))
                return
        with self._advance(before, records, window, batch_id) as ready:
            yield ready

    @contextmanager
    def close(self) -> Iterator[tuple[DataFrame, dict[str, int]]]:
        """The batches that remain when no more records are to come."""
        last = self.latest()
        none = self.spark.createDataFrame([], RECORD)
        with self._advance(last, none, last.window + self.width, last.batch_id) as ready:
            yield ready

    @contextmanager
    def _advance(self, before: Progress, records: DataFrame, window: int, batch_id: int):
        same = window == before.window
        start = F.greatest(window_start(F.col("arrival_ts"), self.seconds),
                           F.timestamp_micros(F.lit(before.window)))
        waiting = self._held(before).unionByName(records.select(*RECORD_COLUMNS))
        placed = positions_in_groups(waiting.withColumn("window_start", start),
                                     ["table_name", "window_start"], ORDER)
        earlier = _per_table(before.done) + (F.col("pos") / F.lit(self.max_count)).cast("int")
        is_open = F.unix_micros("window_start") == window
        placed = placed.withColumn("batch_no", F.when(
            F.unix_micros("window_start") == before.window, earlier).otherwise(
            (F.col("pos") / F.lit(self.max_count)).cast("int"))).persist()
        try:
            tally = (placed.groupBy("table_name")
                     .agg(F.count(F.lit(1)).alias("all"), F.count_if(is_open).alias("open"))
                     .collect())
            done = dict(before.done) if same else {}
            held, counts = {}, {}
            for row in tally:
                table = row["table_name"]
                full, held[table] = divmod(row["open"], self.max_count)
                done[table] = done.get(table, 0) + full
                counts[table] = row["all"] - held[table]
            closed = ~is_open | (F.col("batch_no") < _per_table(done))
            yield placed.where(closed), counts
            if sum(held.values()):
                (placed.where(~closed).select(*RECORD_COLUMNS).repartition(1)
                 .write.mode("overwrite").parquet(self._held_path(batch_id)))
            self._save(Progress(batch_id, window, done, held))
        finally:
            placed.unpersist()


def _per_table(numbers: dict[str, int]):
    """The number of the row's table; a job handles a handful of tables."""
    found = F.lit(0)
    for table, number in numbers.items():
        found = F.when(F.col("table_name") == table, F.lit(number)).otherwise(found)
    return found
