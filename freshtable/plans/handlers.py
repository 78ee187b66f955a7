"""The shipped handlers and the routing of batches to handlers.

``user_income``: for changed user ids, re-read the current source user rows
and upsert ``(name, phone, address)`` into the application table keyed on
``(name, phone)``.  ``order_mirror``: for changed order ids, upsert the
current source order rows into a mirror keyed on ``id``.

Handlers receive all batches of one table that are ready at once and apply
them with the same result as applying them one by one in batch order: a
record's batch version ``(window_start, batch_no)`` travels with the rows it
writes, and the versioned upsert lets the later batch win.  One Spark job per
call, not one per 100-record batch.
"""

from __future__ import annotations

import traceback
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshtable.operators.upsert import VERSION, all_present
from freshtable.plans.definitions import Handler, JobDefinition
from freshtable.session import materialize
from freshtable.sinks.keyed_table import KeyedTable
from freshtable.sinks.rejects import append_rejects
from freshtable.sources.key_index import KeyIndex

USER_KEY = ["name", "phone"]
USER_FIELDS = ["name", "phone", "address"]
ORDER_FIELDS = ["id", "user_id", "amount", "status", "created_at", "updated_at"]


@dataclass
class HandlerContext:
    """What a handler may use: read access to source tables, write access to targets."""

    spark: SparkSession
    read_source: Callable[[str], DataFrame]
    targets: dict[str, KeyedTable]
    batch_id: int | str | None = None
    extra: dict = field(default_factory=dict)
    indexes: dict[str, KeyIndex] = field(default_factory=dict)
    job_definition: JobDefinition | None = None

    @property
    def write_name(self) -> str | None:
        """What this batch's upserts are called, so that a rerun does not insert rows again."""
        return None if self.batch_id is None else f"{self.job_definition.consumer_group}/{self.batch_id}"

    def rows_of(self, name: str, ids: DataFrame) -> DataFrame:
        """Source rows as they are now, with at least those whose id is in ``ids``.

        With an index on the table only the files that may hold the ids are
        read; without one these are all its rows.
        """
        if name in self.indexes:
            return self.indexes[name].lookup(ids).rows
        return self.read_source(name)


def batch_version(batch: DataFrame):
    """The batch version column: ``(window_start, batch_no)`` or NULL when the
    input was handled as one batch."""
    if "window_start" in batch.columns and "batch_no" in batch.columns:
        return F.when(F.col("window_start").isNotNull(), F.struct(
            F.col("window_start"), F.col("batch_no").cast("int").alias("batch_no")))
    return F.lit(None).cast("struct<window_start:timestamp,batch_no:int>")


def fresh_user_rows(batch: DataFrame, users: DataFrame) -> DataFrame:
    """Current user rows for the ids of ``batch``, one per (id, batch) where it matters.

    Rows with a full ``(name, phone)`` key: one per key, from the id whose
    latest batch is latest (ties: the highest id).  Rows with a NULL name or
    phone: one per batch that holds the id, as each batch inserts them.  Both
    come out of one aggregation, so the batch is read once.
    """
    versions = (batch.where(F.col("id").isNotNull())
                .select("id", batch_version(batch).alias(VERSION)).distinct())
    found = users.select("id", *USER_FIELDS).join(versions, on="id", how="inner")
    loose = F.when(~all_present(USER_KEY), F.struct("id", "address", VERSION))
    best = F.max_by(F.struct("address", VERSION), F.struct(VERSION, "id"))
    kept = (found.groupBy(*USER_KEY, loose.alias("_loose"))
            .agg(best.alias("_best"), F.count(F.lit(1)).cast("int").alias("_rows")))
    copies = F.when(F.col("_loose").isNull(), 1).otherwise(F.col("_rows"))
    return (kept.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies)))
            .select(*USER_KEY, "_best.*"))


def user_income_process(batch: DataFrame, ctx: HandlerContext) -> None:
    """Refresh the user table from a batch of ``t_user`` changes."""
    ctx.targets["ads_user_income"].upsert_latest(
        fresh_user_rows(batch, ctx.rows_of("ods_user", batch.select("id"))), ctx.write_name)


def order_mirror_rows(batch: DataFrame, orders: DataFrame) -> DataFrame:
    """Current order rows for the non-NULL ids of ``batch`` with their latest version."""
    versions = (batch.where(F.col("id").isNotNull())
                .groupBy("id").agg(F.max(batch_version(batch)).alias(VERSION)))
    return orders.select(*ORDER_FIELDS).join(versions, on="id", how="inner")


def order_mirror_process(batch: DataFrame, ctx: HandlerContext) -> None:
    """Refresh the order mirror from a batch of ``t_order`` changes."""
    ctx.targets["order_mirror"].upsert_latest(
        order_mirror_rows(batch, ctx.rows_of("ods_order", batch.select("id"))))


def order_history_process(batch: DataFrame, ctx: HandlerContext) -> None:
    """Add the orders of each batch to their history, as they are when the batch is written.

    A batch is written with its last record when it is full, else when its
    window ends.
    """
    job = ctx.job_definition
    full = F.count("*") == job.max_count
    end = F.col("window_start") + F.expr(f"INTERVAL {job.window_seconds} SECONDS")
    written = (batch.groupBy("window_start", "batch_no").agg(full.alias("full"), F.max("arrival_ts").alias("last"))
               .select("window_start", "batch_no", F.when(F.col("full"), F.col("last")).otherwise(end).alias("written_at")))
    ids = (batch.where("id IS NOT NULL").select("window_start", "batch_no", "id").distinct()
           .join(written, ["window_start", "batch_no"]).select("id", "written_at").distinct())
    orders = ctx.rows_of("ods_order", ids.select("id")).select(*ORDER_FIELDS)
    ctx.targets["order_history"].upsert_latest(orders.join(ids, "id"), ctx.write_name)


def order_totals_process(batch: DataFrame, ctx: HandlerContext) -> None:
    """Refresh the order mirror and move each changed order from its old status total to its new one.

    Both tables remember the batch, so a rerun goes on where the job was stopped.
    """
    mirror, totals = ctx.targets["order_mirror"], ctx.targets["order_totals"]
    rows = materialize(order_mirror_rows(batch, ctx.rows_of("ods_order", batch.select("id"))))
    if not totals.has_done(ctx.write_name):
        before = mirror.read().join(rows.select("id"), "id", "left_semi")
        moved = status_totals(rows).union(status_totals(before).select(
            "status", (-F.col("orders")).alias("orders"), (-F.col("total_amount")).alias("total_amount")))
        totals.create(totals.read().union(moved).groupBy("status")
                      .agg(F.sum("orders").alias("orders"), F.sum("total_amount").cast("decimal(24,2)").alias("total_amount"))
                      .where("orders > 0"), name=ctx.write_name)
    mirror.upsert_latest(rows, ctx.write_name)


def status_totals(orders: DataFrame) -> DataFrame:
    """Number and whole amount of the orders of each status, NULL being one of them."""
    return orders.groupBy("status").agg(
        F.count("*").alias("orders"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(24,2)").alias("total_amount"))


def wide_order_process(match: str) -> Callable[[DataFrame, HandlerContext], None]:
    """Refresh the wide orders whose ``match`` column is among the changed ids.

    Rows are read from both sources as they are now, so they replace what earlier
    batches wrote, whichever table's change came first.
    """
    def process(batch: DataFrame, ctx: HandlerContext) -> None:
        changed = batch.where(F.col("id").isNotNull()).select(F.col("id").alias(match)).distinct()
        source = (ctx.rows_of("ods_order", changed) if match == "id" else ctx.read_source("ods_order"))
        orders = source.join(changed, on=match, how="left_semi")
        users = ctx.rows_of("ods_user", orders.select("user_id")).select(
            F.col("id").alias("user_id"), *(F.col(name).alias(f"user_{name}") for name in USER_FIELDS))
        ctx.targets["order_wide"].upsert_latest(
            orders.join(users, on="user_id", how="left")
            .withColumn(VERSION, F.lit(None).cast("struct<window_start:timestamp,batch_no:int>")))

    return process


def refuse_batches_with_null_ids(batch: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Batches holding a record with a NULL id, with the error to record.

    ``keys`` tell the batches, or parts of them, apart.
    """
    keys = keys or [c for c in ("table_name", "window_start", "batch_no") if c in batch.columns]
    return (batch.groupBy(*keys)
            .agg(F.count(F.when(F.col("id").isNull(), 1)).alias("_nulls"))
            .where(F.col("_nulls") > 0)
            .select(*keys, F.lit("order_mirror: batch holds a record with a NULL id")
                    .alias("error")))


USER_INCOME = Handler("user_income", ("t_user",), user_income_process)
ORDER_MIRROR = Handler("order_mirror", ("t_order",), order_mirror_process)
ORDER_HISTORY = Handler("order_history", ("t_order",), order_history_process)
ORDER_TOTALS = Handler("order_totals", ("t_order",), order_totals_process)
WIDE_ORDERS = (Handler("wide_orders_of_users", ("t_user",), wide_order_process("user_id")),
               Handler("wide_orders", ("t_order",), wide_order_process("id")))
STRICT_ORDER_MIRROR = Handler("order_mirror", ("t_order",), order_mirror_process,
                              check=refuse_batches_with_null_ids)


def run_handlers(records: DataFrame, job: JobDefinition, ctx: HandlerContext,
                 rejects_path: str | None = None,
                 counts: dict[str, int] | None = None) -> dict[str, str]:
    """Route readable records by table and call each table's handler once.

    ``records`` must hold readable records only.  The table names are a
    handful of values, so they are fetched to drive the routing.  Tables
    without a handler are reported as ``unrouted`` and skipped; empty tables
    are never handed on.  ``counts`` (records per table), when the caller
    already knows them, saves the job that finds the tables.

    A handler's ``check`` (when it has one) names the batches it refuses;
    their records are appended to the rejects table with the error and the
    rest is processed.  If ``process`` itself raises, ``on_error="fail"``
    re-raises so the batch is retried, and ``"quarantine"`` appends all of
    the table's records to the rejects table and goes on with other tables.
    Returns table -> outcome (``written``, ``partly_rejected``,
    ``quarantined`` or ``unrouted``).
    """
    routes = job.routes()
    if counts is None:
        counts = {r[0]: 1 for r in records.select("table_name").distinct().collect()}
    tables = sorted(t for t, n in counts.items() if t is not None and n > 0)
    outcome: dict[str, str] = {}
    for table in tables:
        part = records.where(F.col("table_name") == table)
        handler = routes.get(table)
        if handler is None:
            outcome[table] = "unrouted"
            continue
        state = "written"
        if handler.check is not None:
            refused = handler.check(part)
            keys = [c for c in refused.columns if c != "error"]
            marks = refused.select(*[F.col(k).alias(f"_r_{k}") for k in keys], "error")
            same = [part[k].eqNullSafe(marks[f"_r_{k}"]) for k in keys]
            bad = part.join(marks, on=same, how="inner").select(*part.columns, "error")
            if not bad.isEmpty():
                if job.on_error == "fail":
                    raise RuntimeError(f"{handler.name} refused a batch of {table}")
                if rejects_path is not None:
                    append_rejects(bad, rejects_path, "handler", batch_id=ctx.batch_id,
                                   cause=f"{table}-refused")
                part = part.join(marks, on=same, how="left_anti")
                state = "partly_rejected"
        if state != "written" and part.isEmpty():
            outcome[table] = state
            continue
        try:
            handler.process(part, ctx)
        except Exception as error:  # a handler may raise anything
            if job.on_error == "fail":
                raise
            state = "quarantined"
            if rejects_path is not None:
                reason = f"{handler.name}: {type(error).__name__}: {error}"
                append_rejects(part.withColumn("error", F.lit(reason)), rejects_path, "handler",
                               batch_id=ctx.batch_id, cause=f"{table}-failed")
            ctx.extra.setdefault("errors", []).append(traceback.format_exc())
        outcome[table] = state
    return outcome
