"""Which user had which tag at what time, built from the tag table's messages alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshtable.operators.batching import day_of, hour_of
from freshtable.plans.estate import TAG_TABLE, handled_records
from freshtable.plans.sync_jobs import REJECT_COLUMNS
from freshtable.session import materialize, new_run_dir
from freshtable.sinks.keyed_table import KeyedTable
from freshtable.sinks.rejects import append_rejects
from freshtable.sources.tables import read_table


def _changes(records: DataFrame, *groups: str) -> DataFrame:
    """The records of each group whose user or tag differs from the one before."""
    order = Window.partitionBy(*groups).orderBy("arrival_ts", "kpartition", "koffset")
    state = F.struct("user_id", "tag")
    return (records.withColumn("_before", F.lag(state).over(order))
            .where(~F.col("_before").eqNullSafe(state)).drop("_before"))


def tag_periods(records: DataFrame) -> DataFrame:
    """Periods of tag rows: neighbouring records with equal user and tag are one.

    ``records`` holds ``id``, ``user_id``, ``tag`` and a record's place
    (``arrival_ts``, ``kpartition``, ``koffset``).  Repeats go hour by hour first,
    so an id with very many messages reaches its own window with few.
    """
    hourly = _changes(records.withColumn("_hour", hour_of(F.col("arrival_ts"))), "id", "_hour").drop("_hour")
    order = Window.partitionBy("id").orderBy("arrival_ts", "kpartition", "koffset")
    return _changes(hourly, "id").select(
        "id", F.row_number().over(order).alias("version"), "user_id", "tag",
        F.col("arrival_ts").alias("valid_from"), F.lead("arrival_ts").over(order).alias("valid_to"))


def user_tag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full history of user tags, one row for each period of a tag row.

    Messages without a readable user or a tag change nothing, and unreadable ones
    become rejects.
    """
    run_dir = new_run_dir(spark, "user_tag_history")
    records = materialize(handled_records(spark, tables_dir, [TAG_TABLE], extra_long_fields=["user_id"],
                                          extra_text_fields=["tag"])
                          .withColumn("value", F.when(F.col("corrupt"), F.col("value"))))
    append_rejects(records.where("corrupt").select(*REJECT_COLUMNS), f"{run_dir}/rejects", "parse")
    described = (records.where("NOT corrupt AND id IS NOT NULL AND user_id IS NOT NULL AND tag IS NOT NULL")
                 .select("id", "user_id", "tag", "arrival_ts", "kpartition", "koffset")
                 .dropDuplicates(["kpartition", "koffset"]))
    table = KeyedTable(spark, f"{run_dir}/user_tag_history", ["id", "version"])
    table.create(tag_periods(described))
    return table.read()


def tag_order_totals_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and amounts per day and tag, by the tags that users had when they ordered.

    An order counts once for each of its tags, and under the tag NULL if it has none.
    """
    periods = user_tag_history(spark, tables_dir).select(F.col("user_id").alias("_user"), "tag", "valid_from", "valid_to")
    orders = read_table(spark, tables_dir, "ods_order").select("id", "user_id", "amount", "created_at")
    then = ((F.col("_user") == F.col("user_id")) & (F.col("valid_from") <= F.col("created_at"))
            & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("created_at"))))
    tagged = orders.join(periods, then, "left").select("id", "amount", "created_at", "tag").distinct()
    return tagged.groupBy(day_of(F.col("created_at")).alias("day"), "tag").agg(
        F.count("*").alias("orders"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(24,2)").alias("total_amount"))
