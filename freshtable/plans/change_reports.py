"""Jobs over the landed change topics: extraction, batching and monitoring.

Each public function takes a session and the folder holding the estate's
tables and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshtable.functions.json_keys import (exact_number, field_types, parse_message,
                                            variant_long, variant_text)
from freshtable.operators import records as rec
from freshtable.operators.batching import (arrival_windows, assign_batches,
                                           batch_id_lists, batch_summary, day_of,
                                           hour_of, window_id_lists)
from freshtable.operators.sketches import heavy_hitters
from freshtable.plans.estate import (HANDLED, HANDLER_OF, ORDER_TABLE, PREFIX,
                                     USER_TABLE, handled_records, messages)
from freshtable.session import new_run_dir
from freshtable.sinks.rejects import append_rejects, read_rejects
from freshtable.sources.offsets import commit_times
from freshtable.sources.tables import read_table

BATCH_COLUMNS = ["table_name", "window_start", "batch_no", "n", "first_arrival",
                 "last_arrival", "fired_by"]


def readable_records(spark: SparkSession, tables_dir: str, tables=HANDLED,
                     **fields) -> DataFrame:
    """Records of the handled tables whose message parses (NULL keys kept)."""
    return rec.drop_null_records(handled_records(spark, tables_dir, tables, **fields))


# --- extraction -----------------------------------------------------------

def change_key_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key of every landed message and whether the message is unreadable."""
    return rec.extract_keys(messages(spark, tables_dir)).select(
        "topic", "kpartition", "koffset", "id", "corrupt")


def change_table_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table of every message under the estate prefix, from its topic name."""
    return rec.select_tables(messages(spark, tables_dir), PREFIX).select(
        "kpartition", "koffset", "table_name")


def drop_null_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Handled-table records that parse; NULL keys kept, corrupt ones dropped."""
    return readable_records(spark, tables_dir).select(
        "table_name", "kpartition", "koffset", "id")


def order_change_mapping(table: str, value: Column) -> Column:
    """A typed order-change record ``(id, user_id, op)`` or NULL for a corrupt message.

    ``id`` and ``user_id`` follow the key rule (an unreadable ``user_id`` is
    NULL); ``op`` is the text of the top-level ``op`` field when it is a JSON
    string.
    """
    msg = parse_message(value, ["id", "user_id", "op"])
    key = variant_long(msg["id"], exact_number(value, "id"))
    readable = (value.isNotNull() & (value != "") & msg.isNotNull()
                & msg["_corrupt_record"].isNull() & key["ok"])
    record = F.struct(key["value"].alias("id"),
                      variant_long(msg["user_id"], exact_number(value, "user_id"))["value"].alias("user_id"),
                      variant_text(msg["op"]).alias("op"))
    return F.when(readable, record)


def custom_field_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-change records from a user-defined mapping of ``t_order`` messages."""
    orders = rec.select_tables(messages(spark, tables_dir), PREFIX, [ORDER_TABLE])
    return rec.apply_field_mapping(orders, ORDER_TABLE, order_change_mapping).select(
        "table_name", "kpartition", "koffset", "id", "user_id", "op")


def union_change_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User and order change records, whose columns differ, unioned by name."""
    users = readable_records(spark, tables_dir, [USER_TABLE]).select(
        "table_name", "kpartition", "koffset", "id")
    orders = readable_records(spark, tables_dir, [ORDER_TABLE],
                              extra_long_fields=["user_id"]).select(
        "table_name", "kpartition", "koffset", "id", "user_id")
    return rec.union_by_name([users, orders]).select(
        "table_name", "kpartition", "koffset", "id", "user_id")


def change_stream_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of the handled tables' topics as delivered, value untouched."""
    return rec.select_tables(messages(spark, tables_dir), PREFIX, HANDLED).select(
        "table_name", "kpartition", "koffset", "arrival_ts", "value")


def redelivered_message_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per topic record; redelivered copies removed."""
    return rec.dedupe_redelivered(messages(spark, tables_dir)).select(
        "topic", "kpartition", "koffset", "msg_key", "value", "created_ts", "arrival_ts")


def corrupt_message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable messages of handled tables, appended to a rejects table with a reason.

    Returns the rejects as written.  Readable records go on to batching.
    """
    records = handled_records(spark, tables_dir)
    rejects = records.where(F.col("corrupt")).select(
        "table_name", "kpartition", "koffset", "value", "reason")
    path = new_run_dir(spark, "corrupt_message_quarantine") + "/rejects"
    append_rejects(rejects, path, "parse")
    return read_rejects(spark, path, "parse").select(
        "table_name", "kpartition", "koffset", "value", "reason")


# --- windows and batches ---------------------------------------------------

def arrival_windows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per handled table and 10-second arrival window."""
    return arrival_windows(readable_records(spark, tables_dir))


def _assigned(spark: SparkSession, tables_dir: str, tables=HANDLED, prefix_only=False):
    if prefix_only:
        records = rec.drop_null_records(
            rec.change_records(messages(spark, tables_dir), PREFIX))
    else:
        records = readable_records(spark, tables_dir, tables)
    narrow = records.select("table_name", "kpartition", "koffset", "arrival_ts", "id")
    return assign_batches(narrow)


def count_or_time_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches of each handled table: 100 records or the end of a 10-second window."""
    return batch_summary(_assigned(spark, tables_dir)).select(*BATCH_COLUMNS)


def batch_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keys each ``t_user`` batch hands to its handler, in record order."""
    return batch_id_lists(_assigned(spark, tables_dir, [USER_TABLE]))


def collect_by_table_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each handled table's record keys per 10-second window, in one ordered list."""
    return window_id_lists(_assigned(spark, tables_dir))


def route_by_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches of every table under the prefix and the handler each is routed to.

    ``handler`` is NULL for tables nobody handles (unrouted); they are
    reported, not failed.
    """
    summary = batch_summary(_assigned(spark, tables_dir, prefix_only=True))
    handler = F.lit(None).cast("string")
    for table, name in HANDLER_OF.items():
        handler = F.when(F.col("table_name") == table, F.lit(name)).otherwise(handler)
    return summary.select("table_name", "window_start", "batch_no",
                          handler.alias("handler"), F.col("n").alias("records"))


def batch_lookup_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ``t_user`` batch: records, distinct and NULL keys, and keys the source has."""
    assigned = _assigned(spark, tables_dir, [USER_TABLE])
    keys = ["window_start", "batch_no"]
    per_id = assigned.groupBy(*keys, "id").agg(F.count(F.lit(1)).alias("_rows"))
    users = read_table(spark, tables_dir, "ods_user").select("id").distinct()
    return (per_id.join(users.withColumn("_found", F.lit(True)), on="id", how="left")
            .groupBy(*keys)
            .agg(F.sum("_rows").alias("records"), F.count("id").alias("distinct_ids"),
                 F.sum(F.when(F.col("id").isNull(), F.col("_rows")).otherwise(0)).alias("null_ids"),
                 F.count("_found").alias("found")))


def batch_setting_compare(spark: SparkSession, tables_dir: str, windows: Sequence[int] = (1, 10, 60),
                          sizes: Sequence[int] = (10, 100, 1000)) -> DataFrame:
    """What each window length (seconds) and batch size would cost in lookups and in waiting.

    ``lookup_keys`` adds up the distinct keys of all batches, and ``avg_wait_s`` is
    how long a record waits on average until its batch is handed on.
    """
    records = readable_records(spark, tables_dir).select("table_name", "kpartition", "koffset", "arrival_ts", "id")
    found = []
    for seconds in windows:                      # one sort for all sizes of a window length
        placed = assign_batches(records, seconds).withColumn("max_records", F.explode(F.array(*map(F.lit, sizes))))
        since = F.unix_micros("arrival_ts") - F.unix_micros("window_start")
        batches = (placed.groupBy("table_name", "max_records", "window_start",
                                  F.floor(F.col("pos") / F.col("max_records")).alias("batch_no"))
                   .agg(F.count("*").alias("n"), F.size(F.collect_set("id")).alias("keys"),
                        F.max(since).alias("last"), F.sum(since).alias("since")))
        fired = F.when(F.col("n") == F.col("max_records"), F.col("last")).otherwise(seconds * 1_000_000)
        found.append(batches.groupBy("table_name", F.lit(seconds).alias("window_s"), "max_records").agg(
            F.count("*").alias("batches"), F.sum("keys").alias("lookup_keys"),
            (F.sum(F.col("n") * fired - F.col("since")) / F.sum("n") / 1e6).alias("avg_wait_s")))
    return rec.union_by_name(found)


# --- monitoring ---------------------------------------------------------------

def hot_changed_keys(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` most changed keys per handled table, copies counted once.

    Per-key counts aggregate partially before the shuffle, and the rank
    filter lets Spark keep only the best ``top`` keys per table in each task
    before the window's shuffle.
    """
    records = readable_records(spark, tables_dir).select(
        "table_name", "kpartition", "koffset", "id")
    # copies share their id, so one count per (table, id) over distinct records
    # serves both the per-key counts and (NULL ids included) the table totals
    unique = records.dropDuplicates(["table_name", "kpartition", "koffset"])
    all_keys = unique.groupBy("table_name", "id").agg(F.count(F.lit(1)).alias("changes"))
    totals = all_keys.groupBy("table_name").agg(F.sum("changes").alias("_total"))
    per_key = all_keys.where(F.col("id").isNotNull())
    rank = F.row_number().over(Window.partitionBy("table_name")
                               .orderBy(F.col("changes").desc(), F.col("id").asc()))
    ranked = per_key.withColumn("rank", rank).where(F.col("rank") <= top)
    # one row per table: a handful of rows
    return (ranked.join(F.broadcast(totals), on="table_name")
            .select("table_name", F.col("rank").cast("int").alias("rank"), "id", "changes",
                    (F.col("changes") / F.col("_total")).alias("share")))


def hot_changed_keys_approx(spark: SparkSession, tables_dir: str,
                            min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of a handled table's records, in one pass."""
    records = readable_records(spark, tables_dir).select("table_name", "id")
    return heavy_hitters(records, "table_name", "id", min_share)


def approx_distinct_changed_keys(spark: SparkSession, tables_dir: str,
                                 lg_k: int = 14) -> DataFrame:
    """Estimated distinct changed keys per handled table and hour.

    A DataSketches HLL sketch per group (``2**lg_k`` buckets, about 0.8%
    relative error at ``lg_k=14``, near exact for small counts) is built in
    each task and merged after the shuffle, so memory per group is bounded
    whatever the number of keys.
    """
    records = readable_records(spark, tables_dir)
    return (records.groupBy("table_name", hour_of(F.col("arrival_ts")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.hll_sketch_agg("id", lg_k).alias("_sketch"))
            .select("table_name", "hour", "records",
                    F.hll_sketch_estimate("_sketch").cast("double").alias("distinct_ids")))


def sync_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily produce-to-land delay per handled table: median, p99 and max."""
    records = readable_records(spark, tables_dir).select(
        "table_name", "kpartition", "koffset", "created_ts", "arrival_ts")
    unique = records.dropDuplicates(["table_name", "kpartition", "koffset"])
    delay = (F.unix_micros("arrival_ts") - F.unix_micros("created_ts")) / F.lit(1_000_000.0)
    q = F.percentile_approx(delay, [0.5, 0.99], 10000)
    return (unique.groupBy("table_name", day_of(F.col("arrival_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("records"), q.alias("_q"),
                 F.max(delay).alias("max_delay_s"))
            .select("table_name", "day", "records",
                    F.col("_q")[0].cast("double").alias("p50_s"),
                    F.col("_q")[1].cast("double").alias("p99_s"),
                    F.col("max_delay_s").cast("double").alias("max_delay_s")))


def change_volume_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed topic and hour: rows, redelivered copies, corrupt and keyless rows."""
    parsed = rec.extract_keys(messages(spark, tables_dir)).select(
        "topic", "kpartition", "koffset", "arrival_ts", "id", "corrupt")
    hour = hour_of(F.col("arrival_ts")).alias("hour")
    per_record = parsed.groupBy("topic", hour, "kpartition", "koffset").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.col("corrupt"), 1)).alias("_corrupt"),
        F.count(F.when(~F.col("corrupt") & F.col("id").isNull(), 1)).alias("_null_ids"))
    return (per_record.groupBy("topic", "hour")
            .agg(F.sum("_rows").alias("records"), F.count(F.lit(1)).alias("_distinct"),
                 F.sum("_corrupt").alias("corrupt"), F.sum("_null_ids").alias("null_ids"))
            .select("topic", "hour", "records",
                    (F.col("records") - F.col("_distinct")).alias("copies"),
                    "corrupt", "null_ids"))


def message_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level fields and JSON types that each topic's messages carry.

    Shows what a field mapping can rely on, and when a producer changed its
    messages.  Redelivered copies count once; unreadable messages give nothing.
    """
    msgs = rec.dedupe_redelivered(messages(spark, tables_dir).select(
        "topic", "kpartition", "koffset", "value", "arrival_ts"))
    return (msgs.select("topic", "arrival_ts", F.inline(field_types(F.col("value"))))
            .groupBy("topic", "field", "type")
            .agg(F.count(F.lit(1)).alias("records"), F.min("arrival_ts").alias("first_arrival"),
                 F.max("arrival_ts").alias("last_arrival")))


def change_commit_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily delay from a change's landing to each group's commit past it, in seconds.

    ``pending`` counts the changes that the group has not committed past.
    """
    unique = messages(spark, tables_dir).groupBy("topic", "kpartition", "koffset").agg(
        F.max("arrival_ts").alias("arrival_ts"))
    times = commit_times(unique, read_table(spark, tables_dir, "offset_commits"))
    delay = F.unix_micros("done_at") - F.unix_micros("arrival_ts")
    return (times.groupBy("group_id", "topic", day_of(F.col("arrival_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("records"),
                 (F.count(F.lit(1)) - F.count("done_at")).alias("pending"),
                 (F.avg(delay) / 1_000_000).alias("avg_delay_s"),
                 (F.max(delay) / 1_000_000).alias("max_delay_s")))


def offset_continuity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset gaps and redelivered copies per landed topic partition."""
    msgs = messages(spark, tables_dir).select("topic", "kpartition", "koffset")
    per_offset = msgs.groupBy("topic", "kpartition", "koffset").agg(
        F.count(F.lit(1)).alias("_rows"))
    audit = per_offset.groupBy("topic", "kpartition").agg(
        F.min("koffset").alias("min_offset"), F.max("koffset").alias("max_offset"),
        F.sum("_rows").alias("records"), F.count(F.lit(1)).alias("distinct_offsets"))
    return audit.select(
        "topic", "kpartition", "min_offset", "max_offset", "records", "distinct_offsets",
        (F.col("records") - F.col("distinct_offsets")).alias("copies"),
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets"))
        .alias("missing"))


def latest_change_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per handled table and key: how often it changed and its last change."""
    records = readable_records(spark, tables_dir, extra_text_fields=["op"]).where(
        F.col("id").isNotNull()).select(
        "table_name", "id", "kpartition", "koffset", "arrival_ts", "op")
    unique = records.dropDuplicates(["table_name", "id", "kpartition", "koffset"])
    last = F.max_by(F.struct("arrival_ts", "op"),
                    F.struct("arrival_ts", "kpartition", "koffset"))
    return (unique.groupBy("table_name", "id")
            .agg(F.count(F.lit(1)).alias("changes"), last.alias("_last"))
            .select("table_name", "id", "changes",
                    F.col("_last.arrival_ts").alias("last_arrival"),
                    F.col("_last.op").alias("last_op")))


def deleted_source_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed user ids the source no longer has: the sync can neither refresh
    nor remove their target rows."""
    records = readable_records(spark, tables_dir, [USER_TABLE]).where(
        F.col("id").isNotNull()).select("id", "kpartition", "koffset", "arrival_ts")
    per_record = records.groupBy("id", "kpartition", "koffset").agg(
        F.max("arrival_ts").alias("arrival_ts"))
    per_key = per_record.groupBy("id").agg(F.count(F.lit(1)).alias("changes"),
                                           F.max("arrival_ts").alias("last_arrival"))
    users = read_table(spark, tables_dir, "ods_user").select("id")
    return per_key.join(users, on="id", how="left_anti").select(
        "id", "changes", "last_arrival")
