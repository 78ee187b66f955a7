"""Global positions of rows by a distributed least-significant-digit radix sort.

The key is cut into digits.  Each pass is a stable counting sort by one digit,
from the last digit to the first: every task counts its rows per digit, prefix
sums over digits and tasks say where each task's rows of a digit begin, and the
rows move to the places so computed.  All tasks get equally many rows in every
pass, however the keys are spread.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from freshtable.session import materialize, ship_package

DIGIT_BITS = 8
ROWS_PER_TASK = 1_000_000
_TASK, _DIGIT, _NTH, _PLACE = "_task", "_digit", "_nth", "_place"


def _digits(key: str, low: int, high: int, descending: bool) -> list[Column]:
    """The digits of a key between ``low`` and ``high``, the last one first."""
    if high - low < 1 << 63:
        value, bits = F.col(key) - F.lit(low), (high - low).bit_length()
    else:                                        # the distance would not fit a long
        value, bits = F.col(key).bitwiseXOR(F.lit(-1 << 63)), 64
    last = (1 << DIGIT_BITS) - 1
    found = [F.shiftrightunsigned(value, shift).bitwiseAND(F.lit(last)).cast("int")
             for shift in range(0, max(bits, 1), DIGIT_BITS)]
    return [F.lit(last) - digit if descending else digit for digit in found]


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows of each digit in the order in which the task holds them."""
    seen = np.zeros(1 << DIGIT_BITS, np.int64)
    for batch in batches:
        digit = batch.column(_DIGIT).to_numpy(zero_copy_only=False)
        order = np.argsort(digit, kind="stable")
        count = np.bincount(digit, minlength=len(seen))
        nth = np.empty(len(digit), np.int64)
        nth[order] = np.arange(len(digit)) - np.repeat(np.cumsum(count) - count - seen, count)
        seen += count
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nth)], names=[*batch.schema.names, _NTH])


def _counting_pass(rows: DataFrame, digit: Column, tasks: int, per_task: int) -> DataFrame:
    """Move ``rows`` to their places in the stable order by ``digit``."""
    marked = rows.drop(_PLACE).withColumns({_TASK: F.spark_partition_id(), _DIGIT: digit})
    # one row per task and digit, so everything below is small whatever the rows
    tally = marked.groupBy(_TASK, _DIGIT).agg(F.count("*").alias("_rows"))
    earlier_digits = (tally.groupBy(_DIGIT).agg(F.sum("_rows").alias("_all"))
                      .select(_DIGIT, (F.sum("_all").over(Window.orderBy(_DIGIT)) - F.col("_all")).alias("_base")))
    earlier_tasks = F.sum("_rows").over(Window.partitionBy(_DIGIT).orderBy(_TASK)) - F.col("_rows")
    begin = (tally.withColumn("_before", earlier_tasks).join(earlier_digits, _DIGIT)
             .select(_TASK, _DIGIT, (F.col("_base") + F.col("_before")).alias("_begin")))
    numbered = marked.mapInArrow(_number, StructType([*marked.schema.fields]).add(_NTH, LongType()))
    placed = (numbered.join(F.broadcast(begin), [_TASK, _DIGIT])
              .withColumn(_PLACE, F.col("_begin") + F.col(_NTH)).drop(_TASK, _DIGIT, _NTH, "_begin"))
    dealt = placed.repartitionById(tasks, F.floor(F.col(_PLACE) / per_task).cast("int"))
    return materialize(dealt.sortWithinPartitions(_PLACE))


def sorted_positions(rows: DataFrame, keys: Sequence[tuple[str, bool]], name: str = "position") -> DataFrame:
    """Add each row's position, from 0, in the order of ``keys``.

    ``keys`` names whole-number columns, the most significant first, each with
    whether it goes from large to small.  They must not be null.  Rows that are
    equal in all keys get neighbouring positions in any order.
    """
    ship_package(rows.sparkSession)
    rows = materialize(rows)
    spread = rows.agg(F.count("*").alias("rows"), *(
        end(key).cast("long").alias(f"{at}_{key}") for key, _ in keys for at, end in (("low", F.min), ("high", F.max)))).first()
    if not spread["rows"]:
        return rows.withColumn(name, F.lit(None).cast("long"))
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-spread["rows"] // ROWS_PER_TASK))
    per_task = -(-spread["rows"] // tasks)
    for key, descending in reversed(keys):
        for digit in _digits(key, spread[f"low_{key}"], spread[f"high_{key}"], descending):
            rows = _counting_pass(rows, digit, tasks, per_task)
    return rows.withColumnRenamed(_PLACE, name)
