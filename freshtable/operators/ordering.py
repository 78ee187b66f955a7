"""Position of each row inside its group, without a group ever sitting in one task.

``row_number() OVER (PARTITION BY g ORDER BY o)`` hashes every group to one
task; a group holding a third of all rows would then be a third of the job in
one task.  Instead the rows are globally sorted by ``(g, o)`` - range
partitioning splits a hot group across many partitions - and positions are
computed in two passes, like ``zipWithIndex``:

1. each partition reports its first and last group and the length of those
   runs (one row per partition);
2. a window over that tiny table gives, for each partition, how many rows of
   its first group sit in earlier partitions; that offset is broadcast (its
   size is the number of partitions, a proven bound) and each partition
   numbers its rows from it.

The sorted rows are checkpointed to the shared folder between the passes, so
both passes see the same partitions and a lost executor does not re-run the
sort.  The order columns must order rows completely, up to rows that are
equal in every column (such copies are interchangeable).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from freshtable.session import materialize, shared_dir, ship_package

PART = "_part"
OFFSET = "_offset"


def _column_values(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """A key column as a numpy array, NULL as ``None`` (object dtype when needed)."""
    col = batch.column(batch.schema.get_field_index(name))
    if col.null_count:
        return np.array(col.to_pylist(), dtype=object)
    return col.to_numpy(zero_copy_only=False)


def _run_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """True where a row's group differs from the previous row's (row 0: True)."""
    n = batch.num_rows
    starts = np.zeros(n, dtype=bool)
    if n == 0:
        return starts
    for k in keys:
        values = _column_values(batch, k)
        starts[1:] |= values[1:] != values[:-1]
    starts[0] = True
    return starts


def _key_at(batch: pa.RecordBatch, keys: Sequence[str], row: int) -> tuple:
    return tuple(batch.column(batch.schema.get_field_index(k))[row].as_py() for k in keys)


def _summaries(keys: Sequence[str], schema: pa.Schema):
    """Per partition: its first group and run length, its last group and run length."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = None
        first_key, first_n, first_open = None, 0, True
        cur_key, cur_n = None, 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            part = batch.column(batch.schema.get_field_index(PART))[0].as_py()
            bounds = np.flatnonzero(_run_starts(batch, keys))
            sizes = np.diff(np.append(bounds, batch.num_rows))
            head_key = _key_at(batch, keys, 0)
            tail_key = _key_at(batch, keys, batch.num_rows - 1)
            if cur_key is None:
                first_key, first_n, first_open = head_key, int(sizes[0]), len(sizes) == 1
                cur_key, cur_n = tail_key, int(sizes[-1])
            elif head_key == cur_key:
                if first_open:
                    first_n += int(sizes[0])
                if len(sizes) == 1:
                    cur_n += int(sizes[0])
                else:
                    first_open = False
                    cur_key, cur_n = tail_key, int(sizes[-1])
            else:
                first_open = False
                cur_key, cur_n = tail_key, int(sizes[-1])
        if part is not None:
            row = {PART: [part], "_first_n": [first_n], "_last_n": [cur_n]}
            row.update({f"_f_{k}": [v] for k, v in zip(keys, first_key)})
            row.update({f"_l_{k}": [v] for k, v in zip(keys, cur_key)})
            yield pa.RecordBatch.from_pydict(row, schema=schema)

    return summarize


def _numbering(keys: Sequence[str], pos_col: str, out_cols: Sequence[str]):
    """Number rows inside each group run; the partition's first run starts at
    its offset from earlier partitions."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cur_key, carry = None, 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if cur_key is None:
                # the partition's first run continues from earlier partitions
                offset = batch.column(batch.schema.get_field_index(OFFSET))[0].as_py()
                carry = int(offset or 0)
                cur_key = _key_at(batch, keys, 0)
            starts = _run_starts(batch, keys)
            starts[0] = _key_at(batch, keys, 0) != cur_key
            idx = np.arange(batch.num_rows)
            run_begin = np.maximum.accumulate(np.where(starts, idx, 0))
            first_start = int(np.argmax(starts)) if starts.any() else batch.num_rows
            pos = np.where(idx < first_start, carry + idx, idx - run_begin).astype(np.int64)
            carry = int(pos[-1]) + 1
            cur_key = _key_at(batch, keys, batch.num_rows - 1)
            columns = [batch.column(batch.schema.get_field_index(c)) for c in out_cols[:-1]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(pos)], names=list(out_cols))

    return number


def _arrow_type(dtype):
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(dtype)


def positions_in_groups(df: DataFrame, group_cols: Sequence[str],
                        order_cols: Sequence[str], pos_col: str = "pos",
                        num_partitions: int | None = None) -> DataFrame:
    """Add ``pos_col``: the 0-based position of each row in its group.

    Groups are given by ``group_cols`` and ordered by ``order_cols``.
    """
    shared_dir(df.sparkSession)
    ship_package(df.sparkSession)
    keys = list(group_cols)
    sort_cols = [*keys, *order_cols]
    ranged = (df.repartitionByRange(num_partitions, *sort_cols) if num_partitions
              else df.repartitionByRange(*sort_cols))
    ordered = materialize(ranged.sortWithinPartitions(*sort_cols))
    ordered = ordered.withColumn(PART, F.spark_partition_id())

    key_fields = [ordered.schema[k] for k in keys]
    summary_schema = StructType(
        [StructField(PART, ordered.schema[PART].dataType, False),
         StructField("_first_n", LongType()), StructField("_last_n", LongType())]
        + [StructField(f"_f_{f.name}", f.dataType) for f in key_fields]
        + [StructField(f"_l_{f.name}", f.dataType) for f in key_fields])
    arrow_schema = pa.schema(
        [pa.field(PART, pa.int32()), pa.field("_first_n", pa.int64()),
         pa.field("_last_n", pa.int64())]
        + [pa.field(f"_f_{f.name}", _arrow_type(f.dataType)) for f in key_fields]
        + [pa.field(f"_l_{f.name}", _arrow_type(f.dataType)) for f in key_fields])
    summary = ordered.select(PART, *keys).mapInArrow(_summaries(keys, arrow_schema),
                                                      summary_schema)

    # Running count of each trailing group over the partitions; a partition
    # whose first group is the previous partition's last group starts there.
    by_part = Window.orderBy(PART)
    last_key = F.struct(*[F.col(f"_l_{k}").alias(k) for k in keys])
    first_key = F.struct(*[F.col(f"_f_{k}").alias(k) for k in keys])
    cum_last = F.sum("_last_n").over(
        Window.partitionBy(last_key).orderBy(PART)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    offsets = (summary
               .withColumn("_cum_last", cum_last)
               .withColumn("_prev_last", F.lag(last_key).over(by_part))
               .withColumn("_prev_cum", F.lag("_cum_last").over(by_part))
               .select(PART, F.when(F.col("_prev_last").eqNullSafe(first_key),
                                    F.col("_prev_cum")).otherwise(F.lit(0))
                       .cast("long").alias(OFFSET)))

    out_cols = [*df.columns, pos_col]
    out_schema = StructType([*df.schema.fields, StructField(pos_col, LongType(), False)])
    with_offset = ordered.join(F.broadcast(offsets), on=PART, how="left")
    return (with_offset.select(*df.columns, OFFSET)
            .mapInArrow(_numbering(keys, pos_col, out_cols), out_schema))
