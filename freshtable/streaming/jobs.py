"""Streaming refresh jobs over the landed change topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshtable.operators.upsert import VERSION
from freshtable.plans.definitions import JobDefinition, validate_all
from freshtable.plans.estate import PREFIX
from freshtable.plans.handlers import (ORDER_FIELDS, ORDER_HISTORY, ORDER_MIRROR, ORDER_TOTALS, USER_INCOME,
                                       USER_KEY, WIDE_ORDERS, status_totals)
from freshtable.plans.sync_jobs import (VERSION_TYPE, order_mirror_target, source_reader,
                                        user_target)
from freshtable.schemas import TABLE_SCHEMAS
from freshtable.session import new_run_dir, table_path
from freshtable.sinks.keyed_table import KeyedTable
from freshtable.sources.key_index import KeyIndex
from freshtable.sources.tables import read_table
from freshtable.streaming.landed import LandedTopics
from freshtable.streaming.refresh import StreamSetup, apply_start_mode, start_refresh
from freshtable.streaming.sources import read_change_files

WIDE_ORDER = ("id long, user_id long, amount decimal(14,2), status string, updated_at timestamp, "
              "user_name string, user_phone string, user_address string, "
              "_version struct<window_start:timestamp,batch_no:int>")


def landed_path(tables_dir: str) -> str:
    """The landed messages as a pattern, which streams need to accept a single file."""
    return table_path(tables_dir, "change_message[s]")


def run_parallel_jobs(spark: SparkSession,
                      tables_dir: str) -> tuple[DataFrame, dict[str, KeyedTable]]:
    """Two refresh jobs side by side on the same topics, each with its own
    subscriptions, checkpoint and target.

    ``user_income`` subscribes to ``t_user``, ``order_mirror`` to ``t_order``;
    both read every landed record from the earliest offset, and each micro-
    batch is handled as one batch.  One job failing does not stop the other:
    each is its own streaming query.  Returns, per job and subscribed table,
    how many records the job received, and the targets.
    """
    run_dir = new_run_dir(spark, "parallel_jobs_sync")
    users = JobDefinition(name="user_income", topic_prefix=PREFIX, handlers=(USER_INCOME,),
                          mode="earliest")
    orders = JobDefinition(name="order_mirror", topic_prefix=PREFIX, handlers=(ORDER_MIRROR,),
                           mode="earliest")
    validate_all([users, orders])
    setup = StreamSetup(checkpoint_root=f"{run_dir}/checkpoints",
                        rejects_path=f"{run_dir}/rejects",
                        received_path=f"{run_dir}/received")
    targets = {
        "ads_user_income": user_target(spark, run_dir,
                                       read_table(spark, tables_dir, "ads_user_income")),
        "order_mirror": order_mirror_target(spark, run_dir,
                                            read_table(spark, tables_dir, "ods_order")),
    }
    read = source_reader(spark, tables_dir)
    queries = []
    for job in (users, orders):
        stream = read_change_files(spark, landed_path(tables_dir))
        queries.append(start_refresh(spark, job, stream, read, targets, setup,
                                     cut_batches=False, trigger={"availableNow": True}))
    failures = []
    for query in queries:
        try:
            query.awaitTermination()
        except Exception as error:  # a failed job must not hide the other's result
            failures.append(error)
    if failures:
        raise failures[0]
    received = spark.read.parquet(setup.received_path)
    return (received.groupBy(F.col("job_name").alias("job"), "table_name")
            .agg(F.sum("records").cast("long").alias("records"))), targets


def parallel_jobs_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that each of two jobs received per table, run side by side."""
    return run_parallel_jobs(spark, tables_dir)[0]


def source_indexes(spark: SparkSession, tables_dir: str, run_dir: str, *tables: str) -> dict[str, KeyIndex]:
    """Indexes on the ids of source tables, kept in ``run_dir``."""
    return {name: KeyIndex(spark, f"{run_dir}/indexes/{name}", table_path(tables_dir, name), "id", TABLE_SCHEMAS[name])
            for name in tables}


def order_wide_refresh(spark: SparkSession, messages: DataFrame, tables_dir: str, run_dir: str,
                       version: str = "v1", trigger: dict | None = None):
    """Start the continuous refresh of the wide orders: each order with its user's details.

    A change of an order refreshes its row, and a change of a user the rows of
    all their orders.  The table starts empty; a restart with the same
    ``version`` goes on from its checkpoint.  Returns the running refresh and
    the table.
    """
    job = JobDefinition(name="order_wide", topic_prefix=PREFIX, handlers=WIDE_ORDERS,
                        mode="earliest", version=version, on_error="fail").validate()
    table = KeyedTable(spark, f"{run_dir}/order_wide", ["id"])
    if not table.exists():
        orders = read_table(spark, tables_dir, "ods_order")
        table.create(spark.createDataFrame([], WIDE_ORDER), expected_rows=orders)
    setup = StreamSetup(checkpoint_root=f"{run_dir}/checkpoints", rejects_path=f"{run_dir}/rejects")
    return start_refresh(spark, job, messages, source_reader(spark, tables_dir),
                         {"order_wide": table}, setup, trigger=trigger,
                         indexes=source_indexes(spark, tables_dir, run_dir, "ods_order", "ods_user")), table


def order_history_refresh(spark: SparkSession, messages: DataFrame | LandedTopics, tables_dir: str, run_dir: str,
                          trigger: dict | None = None):
    """Start the continuous history of the orders: each batch adds its orders as they are then.

    Returns the running refresh and the table, keyed on ``id`` and ``written_at``.
    """
    job = JobDefinition(name="order_history", topic_prefix=PREFIX, handlers=(ORDER_HISTORY,),
                        mode="earliest", on_error="fail").validate()
    orders = read_table(spark, tables_dir, "ods_order")
    table = KeyedTable(spark, f"{run_dir}/order_history", ["id", "written_at"])
    if not table.exists():
        table.create(orders.limit(0).withColumn("written_at", F.lit(None).cast("timestamp")), expected_rows=orders)
    setup = StreamSetup(checkpoint_root=f"{run_dir}/checkpoints", rejects_path=f"{run_dir}/rejects")
    return start_refresh(spark, job, messages, source_reader(spark, tables_dir), {"order_history": table}, setup,
                         trigger=trigger, indexes=source_indexes(spark, tables_dir, run_dir, "ods_order")), table


def order_totals_refresh(spark: SparkSession, messages: DataFrame | LandedTopics, tables_dir: str, run_dir: str,
                         mirror_start: DataFrame, trigger: dict | None = None, fail_after_write=None):
    """Start the continuous refresh of an order mirror and of its totals per status.

    The mirror begins with the orders in ``mirror_start``, which are counted once;
    from then on only changed orders are.  Returns the running refresh, the mirror
    and the totals.
    """
    job = JobDefinition(name="order_totals", topic_prefix=PREFIX, handlers=(ORDER_TOTALS,),
                        mode="earliest", on_error="fail").validate()
    mirror = KeyedTable(spark, f"{run_dir}/order_mirror", ["id"])
    totals = KeyedTable(spark, f"{run_dir}/order_totals", ["status"])
    if not totals.exists():
        mirror.create(mirror_start.select(*ORDER_FIELDS, F.lit(None).cast(VERSION_TYPE).alias(VERSION)))
        totals.create(status_totals(mirror.read()))
    setup = StreamSetup(checkpoint_root=f"{run_dir}/checkpoints", rejects_path=f"{run_dir}/rejects")
    return start_refresh(spark, job, messages, source_reader(spark, tables_dir),
                         {"order_mirror": mirror, "order_totals": totals}, setup, trigger=trigger,
                         fail_after_write=fail_after_write,
                         indexes=source_indexes(spark, tables_dir, run_dir, "ods_order")), mirror, totals


def user_income_stream(spark: SparkSession, messages: DataFrame, tables_dir: str,
                       run_dir: str, version: str = "v1", mode: str = "earliest",
                       trigger: dict | None = None, fail_after_write=None,
                       existing=None, committed: DataFrame | None = None):
    """Start the continuous user refresh over a stream of topic records.

    Records are cut into 10-second, 100-record batches across micro-batches;
    each micro-batch's closed batches are applied in one upsert that gives the
    same table as applying them one by one.  The target lives in ``run_dir``
    and is seeded from ``ads_user_income`` the first time only, so a restart
    continues from what earlier runs wrote.  The checkpoint belongs to
    ``version``: a restart with the same version resumes, a new version
    starts afresh as ``mode`` says (for file streams, ``latest`` needs
    ``existing`` - a function returning the records already landed - and
    ``resume`` needs ``committed`` offsets).  Returns the running refresh and
    the target table.
    """
    job = JobDefinition(name="user_income", topic_prefix=PREFIX,
                        handlers=(USER_INCOME,),
                        mode=mode, version=version).validate()
    table = KeyedTable(spark, f"{run_dir}/ads_user_income", USER_KEY)
    if not table.exists():
        table = user_target(spark, run_dir, read_table(spark, tables_dir, "ads_user_income"))
    setup = StreamSetup(checkpoint_root=f"{run_dir}/checkpoints", rejects_path=f"{run_dir}/rejects")
    if mode != "earliest":
        messages = apply_start_mode(spark, messages, job, setup, existing, committed)
    query = start_refresh(spark, job, messages, source_reader(spark, tables_dir),
                          {"ads_user_income": table}, setup, cut_batches=True,
                          trigger=trigger, fail_after_write=fail_after_write,
                          indexes=source_indexes(spark, tables_dir, run_dir, "ods_user"))
    return query, table
