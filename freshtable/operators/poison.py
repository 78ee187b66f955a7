"""Finding the records that make a handler fail, by halving the batches that it refuses.

A handler says only that it failed, not why.  A refused batch is cut in halves,
both are tried, and so on until single records are left.  The parts of all
batches are tried side by side, so the search takes as many passes as the
largest batch can be halved, however many batches failed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshtable.session import materialize

PART = "_part"


def find_poison(records: DataFrame, batch: list[str], check: Callable[[DataFrame, list[str]], DataFrame],
                max_count: int) -> tuple[DataFrame, DataFrame]:
    """Split ``records`` into those that fail alone, with ``error`` and ``calls``, and the others.

    ``batch`` names the columns of a batch, ``pos`` numbers the records of its
    window, and a batch holds at most ``max_count``.  ``check`` is given records
    and the columns that tell the parts apart, and returns the parts at which the
    handler failed, with their ``error``.  ``calls`` counts the parts tried for
    the record's batch, the whole batch included.
    """
    place, keys = F.col("pos") % max_count, [*batch, PART]
    sizes = records.groupBy(*batch).agg(F.count("*").alias("_all"))
    # whole batches are tried first, and only the records of those that fail are handled again
    failed = materialize(records.join(check(records, batch).join(sizes, batch), batch))
    tried = [failed.select(*batch).distinct().withColumn("calls", F.lit(1).cast("long"))]
    poison = [failed.where("_all = 1").select(*records.columns, "error")]
    suspects = failed.where("_all > 1").drop("error")
    for level in range(1, (max_count - 1).bit_length() + 1):
        if suspects.isEmpty():
            break
        # each level cuts a batch into twice as many parts, whose sizes differ by one at most
        suspects = materialize(suspects.withColumn(PART, F.floor(place * 2 ** level / F.col("_all")).cast("int")))
        parts = suspects.groupBy(*keys).agg(F.count("*").alias("_size"))
        tried.append(parts.groupBy(*batch).agg(F.count("*").alias("calls")))
        failed = materialize(suspects.join(check(suspects, keys), keys).join(parts, keys))
        poison.append(failed.where("_size = 1").select(*records.columns, "error"))
        suspects = failed.where("_size > 1").drop("error", "_size")
    calls = reduce(DataFrame.union, tried).groupBy(*batch).agg(F.sum("calls").alias("calls"))
    found = reduce(DataFrame.union, poison)
    return (found.join(calls, batch),
            records.join(found.select(*batch, "pos"), [*batch, "pos"], "left_anti"))
