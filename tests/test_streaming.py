"""Streams over small files built by the test: batching state across micro-batches."""

import os
import time

from pyspark.sql import functions as F

from freshtable.plans.definitions import JobDefinition
from freshtable.plans.handlers import ORDER_MIRROR, USER_INCOME
from freshtable.schemas import CHANGE_MESSAGE
from freshtable.shared_files import exists
from freshtable.streaming.landed import in_arrival_order
from freshtable.streaming.refresh import start_batch_report, start_stream
from freshtable.streaming.sources import read_change_files

PREFIX = "ods.v1.prod.crm"


def _land(spark, folder, batches):
    """Write each list of (table, seconds, offset, value) as its own file, in order."""
    for n, rows in enumerate(batches):
        frame = spark.createDataFrame(
            [(f"{PREFIX}.{t}", 0, o, None, v, None, None, float(s)) for t, s, o, v in rows],
            "topic string, kpartition int, koffset long, msg_key string, value string, "
            "created_ts timestamp, arrival_ts timestamp, secs double")
        frame = frame.withColumn("arrival_ts", F.timestamp_micros((F.col("secs") * 1e6).cast("long")))
        frame = frame.withColumn("created_ts", F.col("arrival_ts")).select(
            *[f.name for f in CHANGE_MESSAGE.fields])
        path = f"{folder}_parts/f{n:03d}"
        frame.coalesce(1).write.parquet(path)
        local = path[5:] if path.startswith("file:") else path
        landed = folder[5:] if folder.startswith("file:") else folder
        os.makedirs(landed, exist_ok=True)
        for name in os.listdir(local):
            if name.endswith(".parquet"):
                target = os.path.join(landed, f"{n:05d}.parquet")
                os.link(os.path.join(local, name), target)
                os.utime(target, (1_700_000_000 + n, 1_700_000_000 + n))


def test_stream_batches_count_across_micro_batches(spark, run_dir):
    # made-up records: table a gets 5 records in window [0, 10) over three files,
    # table b gets 2; max_count 2 -> a: [0,1] count, [2,3] count, [4] time
    land = f"{run_dir}/landing"
    _land(spark, land, [
        [("t_user", 1, 1, '{"id":1}'), ("t_user", 2, 2, '{"id":2}'), ("t_order", 3, 1, '{"id":9}')],
        [("t_user", 4, 3, '{"id":3}'), ("t_user", 5, 4, '{bad'), ("t_order", 6, 2, '{"id":8}')],
        [("t_user", 7, 5, '{"id":null}'), ("t_user", 8, 6, '{"id":4}')],
    ])
    job = JobDefinition(name="batches", topic_prefix=PREFIX, max_count=2,
                        handlers=(USER_INCOME, ORDER_MIRROR)).validate()
    stream = read_change_files(spark, land, max_files_per_trigger=1)
    q = start_batch_report(spark, job, stream, f"{run_dir}/out", f"{run_dir}/cp",
                           trigger={"availableNow": True})
    q.awaitTermination()
    got = sorted((r["table_name"], r["batch_no"], r["n"], r["fired_by"])
                 for r in spark.read.parquet(f"{run_dir}/out").collect())
    assert got == [("t_order", 0, 2, "count"), ("t_user", 0, 2, "count"),
                   ("t_user", 1, 2, "count"), ("t_user", 2, 1, "time")]


def _batches(spark, run_dir, name, files, per_trigger=1, trigger=None, max_count=2):
    """The batches of made-up records, cut with ``per_trigger`` files a micro-batch."""
    land = f"{run_dir}/{name}/landing"
    _land(spark, land, files)
    job = JobDefinition(name=name, topic_prefix=PREFIX, max_count=max_count,
                        handlers=(USER_INCOME, ORDER_MIRROR)).validate()
    running = start_batch_report(spark, job, read_change_files(spark, land, per_trigger),
                                 f"{run_dir}/{name}/out", f"{run_dir}/{name}/cp",
                                 trigger=trigger or {"availableNow": True})
    return running, f"{run_dir}/{name}/out"


def _rows(spark, out):
    return sorted(tuple(r) for r in spark.read.parquet(out).select(
        "table_name", F.unix_seconds("window_start"), "batch_no", "n", "fired_by").collect())


def test_late_records_join_the_open_window(spark, run_dir):
    # made-up records: offsets 3 and 4 land long after their window is over
    running, out = _batches(spark, run_dir, "late", [
        [("t_user", 1, 1, '{"id":1}')],
        [("t_user", 45, 2, '{"id":2}')],
        [("t_user", 5, 3, '{"id":3}'), ("t_user", 6, 4, '{"id":4}')],
    ])
    running.awaitTermination()
    assert _rows(spark, out) == [("t_user", 0, 0, 1, "time"), ("t_user", 40, 0, 2, "count"),
                                 ("t_user", 40, 1, 1, "time")]


def test_a_late_change_still_refreshes_its_row(spark, run_dir, small_dir):
    from freshtable.streaming.jobs import user_income_stream

    users = (spark.read.parquet(f"{small_dir}/ods_user.parquet")
             .where("name IS NOT NULL AND phone IS NOT NULL AND address IS NOT NULL")
             .join(spark.read.parquet(f"{small_dir}/ads_user_income.parquet")
                   .select("name", "phone"), ["name", "phone"], "left_anti")
             .orderBy("id").limit(3).collect())
    land = f"{run_dir}/landing"
    _land(spark, land, [[("t_user", when, n, '{"id":%d}' % user["id"])]
                        for n, (when, user) in enumerate(zip((50, 90, 10), users))])
    running, table = user_income_stream(spark, read_change_files(spark, land, 1), small_dir,
                                        run_dir, trigger={"availableNow": True})
    running.awaitTermination()
    found = {(r["name"], r["phone"], r["address"]) for r in table.read().collect()}
    assert {(u["name"], u["phone"], u["address"]) for u in users} <= found


def test_batches_do_not_depend_on_micro_batches(spark, run_dir):
    # made-up records, three a second in one table and one every four seconds in the other
    rows = sorted([("t_user", n / 3, n, '{"id":%d}' % n) for n in range(90)]
                  + [("t_order", 4.0 * n, n, '{"id":%d}' % n) for n in range(7)],
                  key=lambda r: (r[1], r[2]))
    files = [rows[i:i + 13] for i in range(0, len(rows), 13)]
    results = []
    for per_trigger in (1, 3, 100):
        running, out = _batches(spark, run_dir, f"every{per_trigger}", files, per_trigger,
                                max_count=7)
        running.awaitTermination()
        results.append(_rows(spark, out))
    assert results[0] == results[1] == results[2]
    assert sum(r[3] for r in results[0]) == len(rows)
    assert [r[2:] for r in results[0] if r[:2] == ("t_user", 10)] == [
        (0, 7, "count"), (1, 7, "count"), (2, 7, "count"), (3, 7, "count"), (4, 2, "time")]


def _landed_records(spark, folder, batches):
    _land(spark, folder, batches)
    return read_change_files(spark, folder, max_files_per_trigger=1)


def test_restart_reruns_the_unfinished_batch(spark, run_dir):
    from freshtable.plans.definitions import Handler

    from freshtable.streaming.refresh import StreamSetup, start_refresh

    seen = []
    land = f"{run_dir}/landing"
    files = [[("t_user", 1 + n, n, '{"id":%d}' % n)] for n in range(3)]
    job = JobDefinition(name="ids", topic_prefix=PREFIX, handlers=(
        Handler("ids", ("t_user",), lambda batch, ctx: seen.append(ctx.batch_id)),))
    setup = StreamSetup(f"{run_dir}/cp", f"{run_dir}/rejects")
    failed = []

    def fail_once(batch_id):
        if batch_id == 1 and not failed:
            failed.append(batch_id)
            return True
        return False

    stream = _landed_records(spark, land, files)
    q = start_refresh(spark, job, stream, lambda n: None, {}, setup, cut_batches=False,
                      trigger={"availableNow": True}, fail_after_write=fail_once)
    try:
        q.awaitTermination()
    except Exception:
        pass
    q = start_refresh(spark, job, read_change_files(spark, land, max_files_per_trigger=1),
                      lambda n: None, {}, setup, cut_batches=False, trigger={"availableNow": True})
    q.awaitTermination()
    assert seen == [0, 1, 1, 2]


def test_start_modes_on_files(spark, run_dir):

    from freshtable.streaming.refresh import StreamSetup, apply_start_mode

    land = f"{run_dir}/landing"
    _land(spark, land, [[("t_user", 1, 1, '{"id":1}'), ("t_user", 2, 2, '{"id":2}')]])
    existing = lambda: spark.read.parquet(land)
    for mode, want in (("earliest", 2), ("latest", 0)):
        job = JobDefinition(name="m", topic_prefix=PREFIX, mode=mode, version=mode,
                            handlers=(USER_INCOME,))
        setup = StreamSetup(f"{run_dir}/cp", f"{run_dir}/rejects")
        stream = apply_start_mode(spark, read_change_files(spark, land), job, setup, existing)
        q = (stream.writeStream.format("memory").queryName(f"start_{mode}")
             .trigger(availableNow=True).start())
        q.awaitTermination()
        assert spark.table(f"start_{mode}").count() == want



def test_new_version_in_latest_mode_skips_landed_records(spark, run_dir, small_dir):
    from freshtable.streaming.jobs import user_income_stream

    ids = [r["id"] for r in spark.read.parquet(f"{small_dir}/ods_user.parquet")
           .where("name IS NOT NULL AND phone IS NOT NULL").orderBy("id").limit(3).collect()]
    land = f"{run_dir}/landing"
    _land(spark, land, [[("t_user", 1 + n, n, '{"id":%d}' % i) for n, i in enumerate(ids)]])
    query, table = user_income_stream(spark, read_change_files(spark, land, 1), small_dir,
                                      run_dir, version="v1", trigger={"availableNow": True})
    query.awaitTermination()
    first = sorted(map(tuple, table.read().select("name", "phone", "address").collect()),
                   key=repr)
    query, table = user_income_stream(spark, read_change_files(spark, land, 1), small_dir,
                                      run_dir, version="v2", mode="latest",
                                      trigger={"availableNow": True},
                                      existing=lambda: spark.read.parquet(land))
    query.awaitTermination()
    again = sorted(map(tuple, table.read().select("name", "phone", "address").collect()),
                   key=repr)
    assert again == first
    target = {(r["name"], r["phone"]) for r in
              spark.read.parquet(f"{small_dir}/ads_user_income.parquet").collect()}
    assert len(first) >= len(target)


def test_a_failing_job_leaves_the_other_running(spark, run_dir):
    from freshtable.plans.definitions import Handler
    from freshtable.streaming.refresh import StreamSetup, start_refresh

    def broken(batch, ctx):
        raise ValueError("boom")  # a made-up failure for the test

    land = f"{run_dir}/landing"
    _land(spark, land, [[("t_user", 1, 1, '{"id":1}'), ("t_order", 2, 1, '{"id":2}')],
                        [("t_user", 3, 2, '{"id":3}'), ("t_order", 4, 2, '{"id":4}')]])
    seen = []
    failing = JobDefinition(name="users", topic_prefix=PREFIX, on_error="fail",
                            handlers=(Handler("users", ("t_user",), broken),))
    working = JobDefinition(name="orders", topic_prefix=PREFIX, handlers=(
        Handler("orders", ("t_order",), lambda batch, ctx: seen.append(batch.count())),))
    setup = StreamSetup(f"{run_dir}/cp", f"{run_dir}/rejects", f"{run_dir}/received")
    queries = [start_refresh(spark, job, read_change_files(spark, land, 1), lambda n: None, {},
                             setup, cut_batches=False, trigger={"availableNow": True})
               for job in (failing, working)]
    failed = []
    for q in queries:
        try:
            q.awaitTermination()
        except Exception as error:
            failed.append(error)
    assert len(failed) == 1
    assert sum(seen) == 2


def test_landed_messages_of_one_file_are_parsed_by_many_tasks(spark, run_dir):
    """Messages made up for the test, all in one file."""
    (spark.range(400).select(
        F.lit(f"{PREFIX}.t_user").alias("topic"), F.lit(0).alias("kpartition"), F.col("id").alias("koffset"),
        F.format_string('{"id": %d}', "id").alias("value"), F.timestamp_seconds(F.col("id") + 1_770_000_000).alias("arrival_ts"))
     .coalesce(1).write.parquet(f"{run_dir}/messages"))
    found = []

    def on_messages(batch, tally, batch_id):
        found.append([tuple(row) for row in batch.groupBy(F.spark_partition_id()).agg(F.count("*"), F.sum("id")).collect()])

    job = JobDefinition(name="spread", topic_prefix=PREFIX, handlers=(USER_INCOME,)).validate()
    start_stream(spark, job, in_arrival_order(spark.read.parquet(f"{run_dir}/messages")), f"{run_dir}/checkpoint",
                 lambda *_: None, on_messages, cut_batches=False).awaitTermination()
    assert len(found) == 3 and all(len(parts) > 1 for parts in found)
    assert sum(part[1] for parts in found for part in parts) == 400
    assert sum(part[2] for parts in found for part in parts) == sum(range(400))
