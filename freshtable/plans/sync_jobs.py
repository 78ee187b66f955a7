"""Refresh jobs: keep the application tables fresh from the change topics.

The flagship, ``user_income_sync``, refreshes the application user table
``ads_user_income`` from ``t_user`` changes: the changed ids are looked up in
the current source ``ods_user`` and upserted on ``(name, phone)``, only the
address being overwritten.  Corrupt messages go to a rejects table, nothing is
ever deleted, and a batch that finds no rows leaves the target as it was.

Each job writes its tables into a run folder of its own under the session's
shared checkpoint folder and returns the resulting table as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freshtable.operators import records as rec
from freshtable.operators.batching import BATCH, MAX_COUNT, assign_batches
from freshtable.operators.lookup import changed_keys, lookup_changed, project_entity
from freshtable.operators.poison import find_poison
from freshtable.operators.upsert import (VERSION, all_present, keep_winner_per_key,
                                         upsert_outcomes)
from freshtable.plans.definitions import Database, Handler, JobDefinition
from freshtable.plans.estate import (ORDER_TABLE, PREFIX, TAG_TABLE, USER_GROUP,
                                     USER_TABLE, handled_records, messages)
from freshtable.plans.handlers import (ORDER_FIELDS, ORDER_MIRROR, STRICT_ORDER_MIRROR,
                                       USER_FIELDS, USER_INCOME, USER_KEY,
                                       HandlerContext, fresh_user_rows,
                                       refuse_batches_with_null_ids, run_handlers)
from freshtable.schemas import SOURCE_ORDER, SOURCE_USER
from freshtable.session import materialize, new_run_dir, table_path
from freshtable.shared_files import exists
from freshtable.sinks.keyed_table import KeyedTable
from freshtable.sinks.rejects import append_rejects, read_rejects
from freshtable.sources import offsets as progress
from freshtable.sources.tables import key_range_scan, read_table

VERSION_TYPE = "struct<window_start:timestamp,batch_no:int>"
REPLAYED = ("table_name string, kpartition int, koffset long, id long, "
            "rejected_at timestamp")
POISON = ("window_start timestamp, batch_no int, kpartition int, koffset long, value string, "
          "error string, calls long")
REJECT_COLUMNS = ["table_name", "kpartition", "koffset", "value", "reason"]


# --- building blocks ----------------------------------------------------------

def user_target(spark: SparkSession, run_dir: str, initial: DataFrame) -> KeyedTable:
    """The application user table of a run, seeded from ``initial``."""
    table = KeyedTable(spark, f"{run_dir}/ads_user_income", USER_KEY)
    table.create(initial.select(*USER_FIELDS, F.lit(None).cast(VERSION_TYPE).alias(VERSION)))
    return table


def order_mirror_target(spark: SparkSession, run_dir: str,
                        source: DataFrame | None = None) -> KeyedTable:
    """An empty order mirror keyed on ``id``.

    The mirror never outgrows the source orders, so its bucket count is
    sized from ``source`` when given.
    """
    table = KeyedTable(spark, f"{run_dir}/order_mirror", ["id"])
    schema = StructType([f for f in SOURCE_ORDER.fields])
    empty = spark.createDataFrame([], schema).withColumn(VERSION, F.lit(None).cast(VERSION_TYPE))
    table.create(empty, expected_rows=source)
    return table


def source_reader(spark: SparkSession, tables_dir: str):
    """Read a source table as it is now; never cached, so every batch sees
    the current rows."""
    return lambda name: read_table(spark, tables_dir, name)


def parse_and_quarantine(records: DataFrame, rejects_path: str) -> DataFrame:
    """Divert corrupt records to the rejects table; return all parsed records.

    The parsed records are checkpointed once (only corrupt rows keep their
    raw value), so the rejects write, the batch cutting and the handlers do
    not parse the JSON again, and a lost executor does not re-read the
    topics.  Used where batches are cut and records must keep their order.
    """
    narrow = records.select(
        "table_name", "kpartition", "koffset", "arrival_ts", "id", "corrupt", "reason",
        F.when(F.col("corrupt"), F.col("value")).alias("value"))
    parsed = materialize(narrow)
    append_rejects(parsed.where(F.col("corrupt")).select(*REJECT_COLUMNS), rejects_path, "parse")
    return parsed


def compact_and_quarantine(records: DataFrame, rejects_path: str,
                           extra: tuple[str, ...] = (),
                           measures: tuple[Column, ...] = ()) -> DataFrame:
    """Reduce parsed records to what a one-batch refresh needs, in one pass.

    One aggregation gives a row per readable ``(table, key)`` and a row per
    distinct corrupt record, each with ``records``, the number of messages it
    stands for (copies included).  Partial aggregation collapses hot keys and
    redelivered copies before the shuffle, and only this compact table is
    checkpointed - the changed keys, not every message.  Corrupt rows are
    expanded back to one per message in the rejects table.  ``extra`` names
    further fields of readable records to keep beside the key, ``measures``
    further aggregates of each row's messages.
    """
    bad = F.col("corrupt")
    compact = (records.groupBy(
        "table_name", "corrupt", *[F.when(~bad, F.col(c)).alias(c) for c in ("id", *extra)],
        F.when(bad, F.col("kpartition")).alias("kpartition"),
        F.when(bad, F.col("koffset")).alias("koffset"),
        F.when(bad, F.col("value")).alias("value"),
        F.when(bad, F.col("reason")).alias("reason"))
        .agg(F.count(F.lit(1)).alias("records"), *measures))
    compact = materialize(compact)
    rejects = (compact.where(bad)
               .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("records").cast("int"))))
               .select(*REJECT_COLUMNS))
    append_rejects(rejects, rejects_path, "parse")
    return compact


def user_job(handlers=(USER_INCOME,), on_error: str = "fail") -> JobDefinition:
    return JobDefinition(name="user_handle", topic_prefix=PREFIX, handlers=tuple(handlers),
                         on_error=on_error,
                         source=Database("mysql"), sink=Database("postgresql")).validate()


def _user_rows(table: KeyedTable) -> DataFrame:
    return table.read().select(*USER_FIELDS)


def _order_rows(table: KeyedTable) -> DataFrame:
    return table.read().select(*ORDER_FIELDS)


def refresh(spark: SparkSession, tables_dir: str, job: JobDefinition,
            records: DataFrame, run_dir: str, targets: dict[str, KeyedTable]) -> DataFrame:
    """Quarantine corrupt records and hand readable ones to the job's handlers.

    The whole input is one batch: handlers receive one row per changed
    ``(table, id)`` with ``records``, the number of messages behind it.
    Returns message counts per table and outcome: ``quarantined``,
    ``written``, ``rejected`` (its handler refused or failed) or
    ``unrouted``.
    """
    rejects_path = f"{run_dir}/rejects"
    compact = compact_and_quarantine(records, rejects_path)
    readable = compact.where(~F.col("corrupt")).select("table_name", "id", "records")
    ctx = HandlerContext(spark, source_reader(spark, tables_dir), targets)
    outcomes = run_handlers(readable, job, ctx, rejects_path)
    outcome = F.lit("unrouted")
    for table, state in outcomes.items():
        label = "written" if state == "written" else ("unrouted" if state == "unrouted"
                                                       else "rejected")
        outcome = F.when(F.col("table_name") == table, F.lit(label)).otherwise(outcome)
    return (compact.withColumn("outcome", F.when(F.col("corrupt"), F.lit("quarantined"))
                               .otherwise(outcome))
            .groupBy("table_name", "outcome").agg(F.sum("records").alias("records")))


# --- the flagship and its relatives ---------------------------------------

def user_income_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh ``ads_user_income`` from every ``t_user`` change, as one batch."""
    run_dir = new_run_dir(spark, "user_income_sync")
    target = user_target(spark, run_dir, read_table(spark, tables_dir, "ads_user_income"))
    records = handled_records(spark, tables_dir, [USER_TABLE])
    refresh(spark, tables_dir, user_job(), records, run_dir, {"ads_user_income": target})
    return _user_rows(target)


def changed_user_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current source rows of the user ids that changed (a semi join)."""
    keys = changed_keys(handled_records(spark, tables_dir, [USER_TABLE]))
    users = read_table(spark, tables_dir, "ods_user")
    return lookup_changed(users, keys).select("id", "name", "phone", "address")


def user_entity_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source user rows bound to the user record: the target's columns, as they are."""
    return project_entity(read_table(spark, tables_dir, "ods_user"), USER_FIELDS)


def source_table_scan(spark: SparkSession, tables_dir: str, ranges: int = 8) -> DataFrame:
    """The whole source user table read as disjoint ranges of its key."""
    return key_range_scan(spark, table_path(tables_dir, "ods_user"), "id", ranges,
                          schema=SOURCE_USER).select("id", "name", "phone", "address",
                                                     "updated_at")


def sync_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many target rows one user_income_sync run inserts, updates and leaves."""
    readable = rec.drop_null_records(handled_records(spark, tables_dir, [USER_TABLE]))
    fresh = fresh_user_rows(readable, read_table(spark, tables_dir, "ods_user")).select(
        *USER_FIELDS)
    target = read_table(spark, tables_dir, "ads_user_income")
    return upsert_outcomes(target, fresh, USER_KEY, "address")


def _all_users_one_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    users = read_table(spark, tables_dir, "ods_user").select("id", *USER_FIELDS)
    return keep_winner_per_key(users, USER_KEY, ["id"], USER_FIELDS)


def full_refresh_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the user table from every current source row, replacing it in one write."""
    run_dir = new_run_dir(spark, "full_refresh_rebuild")
    table = KeyedTable(spark, f"{run_dir}/ads_user_income", USER_KEY)
    table.create(_all_users_one_per_key(spark, tables_dir)
                 .withColumn(VERSION, F.lit(None).cast(VERSION_TYPE)))
    return _user_rows(table)


def target_upsert_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every current source user into the user table, overwriting addresses."""
    run_dir = new_run_dir(spark, "target_upsert_full")
    target = user_target(spark, run_dir, read_table(spark, tables_dir, "ads_user_income"))
    fresh = (_all_users_one_per_key(spark, tables_dir)
             .withColumn(VERSION, F.lit(None).cast(VERSION_TYPE)))
    target.upsert_latest(fresh)
    return _user_rows(target)


def user_income_sync_from_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh from the ``t_user`` messages at or after the group's committed offsets.

    After the write, the new committed offsets (one past the highest offset
    read per partition) are appended to the run's commit log.
    """
    run_dir = new_run_dir(spark, "user_income_sync_from_offsets")
    topic = f"{PREFIX}.{USER_TABLE}"
    commits = read_table(spark, tables_dir, "offset_commits").where(
        (F.col("group_id") == USER_GROUP) & (F.col("topic") == topic))
    current = progress.current_offsets(commits)
    msgs = messages(spark, tables_dir).where(F.col("topic") == topic)
    chosen = progress.select_start(msgs, "resume", current)
    target = user_target(spark, run_dir, read_table(spark, tables_dir, "ads_user_income"))
    records = rec.change_records(chosen, PREFIX, [USER_TABLE])
    refresh(spark, tables_dir, user_job(), records, run_dir, {"ads_user_income": target})
    new_commits = (chosen.groupBy("kpartition")
                   .agg((F.max("koffset") + 1).alias("committed_offset"))
                   .select(F.lit(USER_GROUP).alias("group_id"), F.lit(topic).alias("topic"),
                           "kpartition", "committed_offset",
                           F.current_timestamp().alias("committed_at"),
                           F.lit("user_income_sync_from_offsets").alias("meta")))
    new_commits.write.mode("append").parquet(f"{run_dir}/offset_commits")
    return _user_rows(target)


def order_mirror_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep a mirror of the source orders fresh from ``t_order`` changes."""
    run_dir = new_run_dir(spark, "order_mirror_sync")
    mirror = order_mirror_target(spark, run_dir, read_table(spark, tables_dir, "ods_order"))
    job = JobDefinition(name="order_handle", topic_prefix=PREFIX,
                        handlers=(ORDER_MIRROR,), on_error="fail").validate()
    records = handled_records(spark, tables_dir, [ORDER_TABLE])
    refresh(spark, tables_dir, job, records, run_dir, {"order_mirror": mirror})
    return _order_rows(mirror)


def _two_table_job(order_handler: Handler, on_error: str = "quarantine") -> JobDefinition:
    return JobDefinition(name="crm_sync", topic_prefix=PREFIX,
                         handlers=(USER_INCOME, order_handler), on_error=on_error).validate()


def refresh_both_tables(spark: SparkSession,
                        tables_dir: str) -> tuple[DataFrame, dict[str, KeyedTable]]:
    """One job for ``t_user`` and ``t_order``: its records per table and outcome,
    and the two targets that it wrote."""
    run_dir = new_run_dir(spark, "multi_table_sync")
    targets = {"ads_user_income": user_target(spark, run_dir,
                                              read_table(spark, tables_dir, "ads_user_income")),
               "order_mirror": order_mirror_target(spark, run_dir,
                                                   read_table(spark, tables_dir, "ods_order"))}
    records = rec.change_records(messages(spark, tables_dir), PREFIX)
    return refresh(spark, tables_dir, _two_table_job(ORDER_MIRROR), records, run_dir,
                   targets), targets


def multi_table_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One job for ``t_user`` and ``t_order``: route, write both targets, quarantine
    corrupt records and report unrouted tables.  Returns records per table and outcome."""
    return refresh_both_tables(spark, tables_dir)[0]


def _failing_batches_run(spark: SparkSession, tables_dir: str):
    """multi_table_sync with an order handler that refuses batches holding NULL ids.

    ``t_order`` records are cut into count-or-time batches so a refused batch
    is rejected alone; ``t_user`` is handled as one batch, as in
    user_income_sync.
    """
    run_dir = new_run_dir(spark, "handler_failure_quarantine")
    targets = {"ads_user_income": user_target(spark, run_dir,
                                              read_table(spark, tables_dir, "ads_user_income")),
               "order_mirror": order_mirror_target(spark, run_dir,
                                                   read_table(spark, tables_dir, "ods_order"))}
    rejects_path = f"{run_dir}/rejects"
    records = rec.change_records(messages(spark, tables_dir), PREFIX)
    parsed = parse_and_quarantine(records, rejects_path)
    readable = parsed.where(~F.col("corrupt")).drop("corrupt", "reason", "value")
    orders = assign_batches(readable.where(F.col("table_name") == ORDER_TABLE)).drop("pos")
    others = readable.where(F.col("table_name") != ORDER_TABLE)
    ctx = HandlerContext(spark, source_reader(spark, tables_dir), targets)
    job = _two_table_job(STRICT_ORDER_MIRROR)
    run_handlers(others, job, ctx, rejects_path)
    run_handlers(orders, job, ctx, rejects_path)
    return run_dir, targets, rejects_path


def handler_failure_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rejects left when the order handler refuses batches with NULL ids,
    while the user table and the other order batches are written."""
    _, _, rejects_path = _failing_batches_run(spark, tables_dir)
    return read_rejects(spark, rejects_path, "handler").select(
        "table_name", "window_start", F.col("batch_no").cast("int").alias("batch_no"),
        "kpartition", "koffset", "id", "error")


def poison_record_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The very records that make the order handler fail, found batch by batch.

    They are stored as rejects with their message, and all other records are
    written to the order mirror.  ``calls`` is how often the handler was tried
    on parts of the record's batch.
    """
    run_dir = new_run_dir(spark, "poison_record_search")
    mirror = order_mirror_target(spark, run_dir, read_table(spark, tables_dir, "ods_order"))
    parsed = parse_and_quarantine(handled_records(spark, tables_dir, [ORDER_TABLE]), f"{run_dir}/rejects")
    batches = materialize(assign_batches(parsed.where("NOT corrupt").drop("corrupt", "reason", "value")))
    poison, fine = find_poison(batches, BATCH, refuse_batches_with_null_ids, MAX_COUNT)
    # the few rejects fetch their messages; copies of a record hold the same
    topic = messages(spark, tables_dir).where(F.col("topic") == f"{PREFIX}.{ORDER_TABLE}")
    values = (topic.select("kpartition", "koffset", "value")
              .join(poison.select("kpartition", "koffset").distinct(), ["kpartition", "koffset"], "left_semi")
              .dropDuplicates(["kpartition", "koffset"]))
    append_rejects(poison.join(values, ["kpartition", "koffset"], "left"), f"{run_dir}/rejects", "handler")
    run_handlers(fine, user_job((ORDER_MIRROR,)), HandlerContext(
        spark, source_reader(spark, tables_dir), {"order_mirror": mirror}))
    return spark.read.schema(POISON).option("recursiveFileLookup", "true").parquet(f"{run_dir}/rejects/stage=handler")


def replay_rejects(spark: SparkSession, tables_dir: str, run_dir: str,
                   targets: dict[str, KeyedTable], rejects_path: str) -> int:
    """Replay rejected records through the handlers of their tables; mark them done.

    Rejects already marked done are skipped, so a second replay does
    nothing; those of a handler that fails again stay pending.  Returns how
    many records were replayed.
    """
    replayed_path = f"{run_dir}/replayed"
    identity = ["table_name", "kpartition", "koffset", "id", "rejected_at"]
    rejects = read_rejects(spark, rejects_path, "handler").select(
        *identity, "arrival_ts", "window_start", "batch_no").distinct()
    done = (spark.read.schema(REPLAYED).parquet(replayed_path) if exists(spark, replayed_path)
            else spark.createDataFrame([], REPLAYED))
    same = [rejects[c].eqNullSafe(done[c]) for c in identity]
    pending = materialize(rejects.join(done, on=same, how="left_anti"))
    ctx = HandlerContext(spark, source_reader(spark, tables_dir), targets)
    job = JobDefinition(name="replay", topic_prefix=PREFIX,
                        handlers=(USER_INCOME, ORDER_MIRROR)).validate()
    outcome = run_handlers(pending, job, ctx, f"{run_dir}/rejects_of_replay")
    written = pending.where(F.col("table_name").isin(
        [table for table, state in outcome.items() if state == "written"]))
    count = written.count()
    if count:
        written.select(*identity).write.mode("append").parquet(replayed_path)
    return count


def reject_reprocess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay rejected order batches through the fixed handler and mark them done.

    The fixed handler ignores NULL ids.  The result is the order mirror
    after the replay: every order changed in a readable message.
    """
    run_dir, targets, rejects_path = _failing_batches_run(spark, tables_dir)
    replay_rejects(spark, tables_dir, run_dir, targets, rejects_path)
    return _order_rows(targets["order_mirror"])


def custom_batch_handler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user-supplied handler run on each table batch.

    The example handler keeps, for every changed user id found in the
    source, how many of its orders exist and their total amount: it reads
    two source tables and writes its own target keyed on ``id``.
    """
    run_dir = new_run_dir(spark, "custom_batch_handler")
    target = KeyedTable(spark, f"{run_dir}/user_order_totals", ["id"])
    empty = spark.createDataFrame([], "id bigint, orders bigint, amount decimal(24,2)")
    target.create(empty.withColumn(VERSION, F.lit(None).cast(VERSION_TYPE)),
                  expected_rows=read_table(spark, tables_dir, "ods_user").select("id"))

    def order_totals(batch: DataFrame, ctx: HandlerContext) -> None:
        ids = batch.where(F.col("id").isNotNull()).select("id").distinct()
        users = lookup_changed(ctx.read_source("ods_user"), ids).select("id")
        orders = ctx.read_source("ods_order").select(F.col("user_id").alias("id"), "amount")
        totals = (users.join(orders, on="id", how="left")
                  .groupBy("id").agg(F.count("amount").alias("orders"),
                                     F.coalesce(F.sum("amount"), F.lit(0))
                                     .cast("decimal(24,2)").alias("amount"))
                  .withColumn(VERSION, F.lit(None).cast(VERSION_TYPE)))
        ctx.targets["user_order_totals"].upsert_latest(totals)

    job = JobDefinition(name="user_orders", topic_prefix=PREFIX,
                        handlers=(Handler("user_order_totals", (USER_TABLE,), order_totals),))
    records = handled_records(spark, tables_dir, [USER_TABLE])
    refresh(spark, tables_dir, job.validate(), records, run_dir, {"user_order_totals": target})
    return target.read().select("id", "orders", "amount")


def user_order_totals_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep order totals per user fresh from user and order changes.

    A user is recomputed, over all of their current orders, when they changed,
    when one of their orders did, or when an order's message names them (it may
    since have been deleted or given to somebody else).
    """
    run_dir = new_run_dir(spark, "user_order_totals_sync")
    users = read_table(spark, tables_dir, "ods_user").select("id", "name", "phone")
    orders = read_table(spark, tables_dir, "ods_order")
    records = handled_records(spark, tables_dir, extra_long_fields=["user_id"])
    changes = compact_and_quarantine(records, f"{run_dir}/rejects", ("user_id",)).where(
        ~F.col("corrupt"))
    of_orders = changes.where(F.col("table_name") == ORDER_TABLE)
    affected = (changes.where(F.col("table_name") == USER_TABLE).select("id")
                .unionByName(of_orders.select(F.col("user_id").alias("id")))
                .unionByName(lookup_changed(orders, of_orders.select("id").distinct())
                             .select(F.col("user_id").alias("id")))
                .where(F.col("id").isNotNull()).distinct())
    affected = materialize(affected)
    totals = (lookup_changed(orders, affected.withColumnRenamed("id", "user_id"), "user_id")
              .groupBy(F.col("user_id").alias("id"))
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("total_amount"),
                   F.max("created_at").alias("last_order_at")))
    rows = lookup_changed(users, affected).join(totals, on="id", how="left").select(
        "id", "name", "phone", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("total_amount", F.lit(0)).cast("decimal(24,2)").alias("total_amount"),
        "last_order_at", F.lit(None).cast(VERSION_TYPE).alias(VERSION))
    table = KeyedTable(spark, f"{run_dir}/user_order_totals", ["id"])
    table.create(spark.createDataFrame([], rows.schema), expected_rows=users)
    table.upsert_latest(rows)
    return table.read().drop(VERSION)


def user_tags_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's current tags, built from the tag table's messages alone.

    The source's tag rows cannot be queried, so a row's user and tag are those of
    its latest message that names both; the row may have moved to another user.
    """
    run_dir = new_run_dir(spark, "user_tags_sync")
    records = handled_records(spark, tables_dir, [TAG_TABLE], extra_long_fields=["user_id"],
                              extra_text_fields=["tag"])
    described = F.col("user_id").isNotNull() & F.col("tag").isNotNull()
    latest = F.max_by(F.struct("user_id", "tag", "arrival_ts"),
                      F.when(described, F.struct("arrival_ts", "kpartition", "koffset")))
    tag_rows = compact_and_quarantine(records, f"{run_dir}/rejects",
                                      measures=(latest.alias("latest"),))
    # one row per user and tag first, so a user with very many tag rows is counted down in parallel
    tags = (tag_rows.where(~F.col("corrupt") & F.col("id").isNotNull()
                           & F.col("latest.user_id").isNotNull())
            .groupBy("latest.user_id", "latest.tag").agg(F.max("latest.arrival_ts").alias("last")))
    rows = tags.groupBy("user_id").agg(F.sort_array(F.collect_list("tag")).alias("tags"),
                                       F.max("last").alias("last_arrival"))
    table = KeyedTable(spark, f"{run_dir}/user_tags", ["user_id"])
    table.create(rows)
    return table.read()


# --- checks of the target against the source ----------------------------------

def source_target_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the user table with the source users key by key."""
    source = (keep_winner_per_key(
        read_table(spark, tables_dir, "ods_user").where(all_present(USER_KEY))
        .select("id", *USER_FIELDS), USER_KEY, ["id"], USER_FIELDS)
        .select(*USER_KEY, F.col("address").alias("source_address"), F.lit(True).alias("_s")))
    target = (read_table(spark, tables_dir, "ads_user_income").where(all_present(USER_KEY))
              .select(*USER_KEY, F.col("address").alias("target_address"),
                      F.lit(True).alias("_t")))
    both = source.join(target, on=USER_KEY, how="full_outer")
    status = (F.when(F.col("_t").isNull(), F.lit("missing"))
              .when(F.col("_s").isNull(), F.lit("orphan"))
              .when(F.col("source_address").eqNullSafe(F.col("target_address")), F.lit("same"))
              .otherwise(F.lit("differs")))
    return both.select(*USER_KEY, "source_address", "target_address", status.alias("status"))


def missed_source_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source users changed after their last change message, or never announced.

    The refresh only re-reads users whose id arrives on ``t_user``; a source
    row whose ``updated_at`` is later than the last arrival of its id (or
    that no readable message ever named) was updated without a change the
    sync could see, so its target row may be stale.  ``last_arrival`` is NULL
    for users never announced.
    """
    records = rec.drop_null_records(handled_records(spark, tables_dir, [USER_TABLE]))
    last = (records.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.max("arrival_ts").alias("last_arrival")))
    users = read_table(spark, tables_dir, "ods_user").select("id", "updated_at")
    joined = users.join(last, on="id", how="left")
    return joined.where(F.col("last_arrival").isNull()
                        | (F.col("updated_at") > F.col("last_arrival"))).select(
        "id", "updated_at", "last_arrival")


def stale_target_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target rows no current source row backs (deleted users, old phones)."""
    users = read_table(spark, tables_dir, "ods_user").where(all_present(USER_KEY)).select(*USER_KEY)
    target = read_table(spark, tables_dir, "ads_user_income")
    keyed = target.where(all_present(USER_KEY)).join(users.distinct(), on=USER_KEY,
                                                       how="left_anti")
    return keyed.unionByName(target.where(~all_present(USER_KEY))).select(*USER_FIELDS)


def target_key_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source users sharing a target key, and the one a batch keeps (highest id)."""
    users = read_table(spark, tables_dir, "ods_user").where(all_present(USER_KEY))
    return (users.groupBy(*USER_KEY)
            .agg(F.sort_array(F.collect_list("id")).alias("ids"), F.max("id").alias("kept_id"))
            .where(F.size("ids") >= 2)
            .select(*USER_KEY, "ids", "kept_id"))


# --- consumer progress ----------------------------------------------------------

def committed_offsets_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current committed offset of every group, topic and partition."""
    return progress.current_offsets(read_table(spark, tables_dir, "offset_commits"))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each consumer group is behind the landed topics."""
    current = progress.current_offsets(read_table(spark, tables_dir, "offset_commits"))
    return progress.lag(current, messages(spark, tables_dir))


def start_position_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``t_user`` messages group ``user_handle.v1`` reads when started in resume mode."""
    topic = f"{PREFIX}.{USER_TABLE}"
    commits = read_table(spark, tables_dir, "offset_commits").where(
        (F.col("group_id") == USER_GROUP) & (F.col("topic") == topic))
    msgs = messages(spark, tables_dir).where(F.col("topic") == topic)
    chosen = progress.select_start(msgs, "resume", progress.current_offsets(commits))
    return chosen.select("kpartition", "koffset", "arrival_ts", "value")


def resume_start_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each consumer group starts in every partition when it resumes.

    Every group reads the topics of both handled tables.  A partition without a
    commit of the group starts at its end (-1): only records that arrive later.
    """
    topics = [f"{PREFIX}.{table}" for table in (USER_TABLE, ORDER_TABLE)]
    commits = read_table(spark, tables_dir, "offset_commits")
    # consumer groups are configured by hand, so there are a handful
    groups = [row[0] for row in commits.select("group_id").distinct().collect()]
    partitions = (messages(spark, tables_dir).select("topic", "kpartition")
                  .unionByName(commits.select("topic", "kpartition"))
                  .where(F.col("topic").isin(topics)).distinct())
    wanted = partitions.withColumn("group_id", F.explode(
        F.array(*[F.lit(group) for group in groups]).cast("array<string>")))
    current = progress.current_offsets(commits)
    return wanted.join(current, on=progress.PARTITION, how="left").select(
        *progress.PARTITION, F.coalesce("committed_offset", F.lit(-1)).alias("start_offset"))


def job_definition_validate(spark: SparkSession, tables_dir: str, mode: str = "resume",
                            source: str = "mysql", sink: str = "postgresql") -> DataFrame:
    """Check, before a deployment, the jobs that the commit log shows as running.

    The consumer groups ``<job>.<version>`` of one job would run side by side, so
    each is a handler that claims the tables it committed.  Two versions on one
    table are reported, as are an unknown start ``mode`` and unknown ``source`` or
    ``sink`` dialects.  One row per job and problem; ``problem`` is NULL for a job
    that may start.  Groups and tables are a handful.
    """
    claims = (read_table(spark, tables_dir, "offset_commits")
              .where(F.col("topic").startswith(PREFIX + "."))
              .select("group_id", F.expr(f"substring(topic, {len(PREFIX) + 2})").alias("table"))
              .groupBy("group_id").agg(F.sort_array(F.collect_set("table")).alias("tables"))
              .orderBy("group_id").collect())
    jobs: dict[str, list[Handler]] = {}
    for row in claims:
        name = row["group_id"].rpartition(".")[0] or row["group_id"]
        jobs.setdefault(name, []).append(
            Handler(row["group_id"], tuple(row["tables"]), lambda batch, ctx: None))
    found = []
    for name, handlers in jobs.items():
        job = JobDefinition(name=name, topic_prefix=PREFIX, handlers=tuple(handlers), mode=mode,
                            source=Database(source), sink=Database(sink))
        found += [(name, problem) for problem in job.problems() or [None]]
    return spark.createDataFrame(found, "job string, problem string")
