"""Reading source tables: by changed keys, and in ranges of similar size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshtable.operators.batching import assign_batches
from freshtable.operators.records import drop_null_records
from freshtable.plans.estate import USER_TABLE, handled_records
from freshtable.schemas import SOURCE_USER
from freshtable.session import materialize, new_run_dir, table_path
from freshtable.sources.key_index import KeyIndex
from freshtable.sources.tables import balanced_bounds, range_number, read_table


def indexed_user_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current rows of the users in each ``t_user`` batch, found through a key index.

    All batches are looked up at once.  How many source files that opened and
    skipped is written beside the index.
    """
    run_dir = new_run_dir(spark, "indexed_user_lookup")
    index = KeyIndex(spark, f"{run_dir}/ods_user_keys", table_path(tables_dir, "ods_user"), "id", SOURCE_USER)
    records = drop_null_records(handled_records(spark, tables_dir, [USER_TABLE])).select(
        "table_name", "kpartition", "koffset", "arrival_ts", "id")
    ids = materialize(assign_batches(records).where("id IS NOT NULL")
                      .select("window_start", "batch_no", "id").distinct())
    found = index.lookup(ids.select("id"))
    (spark.createDataFrame([(found.opened, found.skipped)], "files_opened long, files_skipped long")
     .write.parquet(f"{run_dir}/files"))
    return ids.join(found.rows, "id").select("window_start", "batch_no", "id", "name", "phone", "address")


def balanced_scan_ranges(spark: SparkSession, tables_dir: str, ranges: int = 16) -> DataFrame:
    """Ranges of the ids of both source tables that take equally long to read.

    ``lower_id`` is included and ``upper_id`` is not; NULL means no limit.  ``rows``
    comes from reading the tables by these ranges.
    """
    found = []
    for table in ("ods_order", "ods_user"):
        ids = read_table(spark, tables_dir, table).select("id")
        bounds = balanced_bounds(ids, "id", ranges)
        counts = ids.groupBy(range_number("id", bounds).alias("range_no")).agg(F.count("*").alias("rows"))
        lower, upper = (F.array(*map(F.lit, edges)).cast("array<long>") for edges in ([None, *bounds], [*bounds, None]))
        found.append(counts.select(F.lit(table).alias("table_name"), "range_no", F.get(lower, "range_no").alias("lower_id"),
                                   F.get(upper, "range_no").alias("upper_id"), "rows"))
    return found[0].union(found[1])
