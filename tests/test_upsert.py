"""Lookup and upsert semantics on small hand-built tables (made up for the test)."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from freshtable.operators.upsert import VERSION, keep_latest, upsert_outcomes
from freshtable.plans.definitions import JobDefinition
from freshtable.plans.handlers import USER_INCOME, HandlerContext, run_handlers
from freshtable.plans.sync_jobs import user_target
from freshtable.sinks.keyed_table import KeyedTable
from freshtable.sinks.rejects import append_rejects

USERS = [
    (1, "Ann", "111", "new"), (2, "Bo", "222", "b"), (3, "Cy", "333", None),
    (4, "Di", "445", "d"), (5, "Ed", "555", "e5"), (6, "Ed", "555", "e6"),
    (7, "Flo", None, "f7"), (8, "Flo", None, "f8"), (9, "Gus", "999", "new"),
]
TARGET = [
    ("Ann", "111", "old"), ("Cy", "333", "old"), ("Di", "444", "old"),
    ("Flo", None, "old"), ("Gus", "999", "old"), ("Hal", "000", "old"),
]
CHANGED = [1, 1, 2, 3, 4, 5, 6, 7, 8, 99, None]
EXPECTED = Counter([
    ("Ann", "111", "new"), ("Bo", "222", "b"), ("Cy", "333", None), ("Di", "445", "d"),
    ("Di", "444", "old"), ("Ed", "555", "e6"), ("Flo", None, "f7"), ("Flo", None, "f8"),
    ("Flo", None, "old"), ("Gus", "999", "old"), ("Hal", "000", "old"),
])


def _batch(spark, ids):
    return spark.createDataFrame(
        [("t_user", 0, i, None, v) for i, v in enumerate(ids)],
        "table_name string, kpartition int, koffset long, arrival_ts timestamp, id long")


def _run(spark, run_dir, ids):
    users = spark.createDataFrame(USERS, "id long, name string, phone string, address string")
    target = user_target(spark, run_dir, spark.createDataFrame(
        TARGET, "name string, phone string, address string"))
    job = JobDefinition(name="t", topic_prefix="p", handlers=(USER_INCOME,))
    ctx = HandlerContext(spark, lambda name: users, {"ads_user_income": target})
    batch = _batch(spark, ids)
    if ids:
        run_handlers(batch, job, ctx)
    return Counter(tuple(r) for r in target.read().select("name", "phone", "address").collect())


def test_lookup_and_upsert_cases(spark, run_dir):
    assert _run(spark, run_dir, CHANGED) == EXPECTED


def test_batches_without_found_rows_change_nothing(spark, run_dir):
    start = Counter(TARGET)
    assert _run(spark, run_dir + "/a", [99]) == start
    assert _run(spark, run_dir + "/b", [None]) == start
    assert _run(spark, run_dir + "/c", []) == start


def test_replay_changes_nothing_for_full_keys(spark, run_dir):
    users = spark.createDataFrame(USERS, "id long, name string, phone string, address string")
    target = user_target(spark, run_dir, spark.createDataFrame(
        TARGET, "name string, phone string, address string"))
    job = JobDefinition(name="t", topic_prefix="p", handlers=(USER_INCOME,))
    ctx = HandlerContext(spark, lambda name: users, {"ads_user_income": target})
    run_handlers(_batch(spark, CHANGED), job, ctx)
    once = Counter(tuple(r) for r in target.read().collect())
    run_handlers(_batch(spark, CHANGED), job, ctx)
    twice = Counter(tuple(r) for r in target.read().collect())
    full = lambda c: Counter({k: v for k, v in c.items() if k[0] is not None and k[1] is not None})
    assert full(once) == full(twice)


def test_versioned_upsert_keeps_newer_rows_and_repeats(spark):
    v = lambda b: F.struct(F.lit("2026-02-01 00:00:00").cast("timestamp").alias("window_start"),
                           F.lit(b).alias("batch_no"))
    target = (spark.createDataFrame([("A", "1", "t1"), ("A", "1", "t1"), ("B", "2", "t2"), ("C", "3", "t3")],
                                    "name string, phone string, address string")
              .withColumn(VERSION, F.when(F.col("name") == "B", v(5))))
    fresh = (spark.createDataFrame([("B", "2", "f2"), ("C", "3", "f3")],
                                   "name string, phone string, address string")
             .withColumn(VERSION, v(3)))
    merged = keep_latest(target.withColumn("_fresh", F.lit(False)).unionByName(
        fresh.withColumn("_fresh", F.lit(True))), ["name", "phone"])
    out = Counter(tuple(r)[:3] for r in merged.collect())
    assert out == Counter([("A", "1", "t1"), ("A", "1", "t1"), ("B", "2", "t2"), ("C", "3", "f3")])


def _numbers(spark, first, last, text):
    return spark.range(first, last).select(
        "id", F.concat(F.lit(text), F.col("id").cast("string")).alias("text"),
        F.lit(None).cast("struct<window_start:timestamp,batch_no:int>").alias(VERSION))


def test_buckets_grow_with_the_table(spark, run_dir):
    table = KeyedTable(spark, run_dir, ["id"], bucket_bytes=4096)
    table.create(_numbers(spark, 0, 0, ""), expected_rows=_numbers(spark, 0, 1, ""))
    assert table.buckets == 1 and table.read().count() == 0
    table.upsert_latest(_numbers(spark, 0, 2000, "old"))
    grown = table.buckets
    assert grown > 4
    # opened again, the table keeps its buckets and finds every row
    again = KeyedTable(spark, run_dir, ["id"], bucket_bytes=1 << 20)
    for _ in range(3):
        again.upsert_latest(_numbers(spark, 1000, 1010, "new"))
    assert again.buckets == grown
    rows = {r["id"]: r["text"] for r in again.read().collect()}
    assert len(rows) == again.read().count() == 2000
    assert rows[1000] == "new1000" and rows[999] == "old999"


def test_many_tasks_fold_one_bucket(spark, run_dir, monkeypatch):
    monkeypatch.setattr("freshtable.sinks.keyed_table.SLICE_BYTES", 4096, raising=False)
    table = KeyedTable(spark, run_dir, ["id"])
    table.create(_numbers(spark, 0, 4000, "old"))
    loose = _numbers(spark, 0, 2, "loose").withColumn("id", F.lit(None).cast("long"))
    table.upsert_latest(_numbers(spark, 2000, 6000, "new").union(loose))
    assert table.buckets == 1 and table.runs == 0
    assert table.read().select(F.input_file_name()).distinct().count() > 2
    want = [(n, f"old{n}" if n < 2000 else f"new{n}") for n in range(6000)] + [(None, "loose0"), (None, "loose1")]
    assert Counter((r["id"], r["text"]) for r in table.read().collect()) == Counter(want)


def test_a_stop_before_the_switch_leaves_the_old_table(spark, run_dir, monkeypatch):
    table = KeyedTable(spark, run_dir, ["id"])
    table.create(_numbers(spark, 0, 10, "old"))

    def stop(*_):
        raise RuntimeError("stopped")  # a made-up failure for the test

    monkeypatch.setattr(table, "_switch", stop)
    with pytest.raises(RuntimeError):
        table.upsert_latest(_numbers(spark, 0, 20, "new"))
    found = KeyedTable(spark, run_dir, ["id"])
    assert {r["text"] for r in found.read().collect()} == {f"old{n}" for n in range(10)}
    found.upsert_latest(_numbers(spark, 0, 20, "new"))
    assert {r["text"] for r in found.read().collect()} == {f"new{n}" for n in range(20)}


def _versioned(rows, batch_no):
    version = F.struct(F.lit("2026-02-01 00:00:00").cast("timestamp").alias("window_start"),
                       F.lit(batch_no).alias("batch_no"))
    kind = "struct<window_start:timestamp,batch_no:int>"
    return rows.withColumn(VERSION, (F.lit(None) if batch_no is None else version).cast(kind))


def test_small_batches_write_small_runs(spark, run_dir, monkeypatch):
    table = KeyedTable(spark, run_dir, ["id"], bucket_bytes=1 << 16)
    table.create(_numbers(spark, 0, 100_000, "old"))
    written = []
    write = table._write
    monkeypatch.setattr(table, "_write", lambda rows, *by: written.append(write(rows, *by)) or written[-1])
    want = {n: f"old{n}" for n in range(100_000)}
    for batch_no in range(20):           # keys all over the table
        ids = spark.range(batch_no, 100_000, 997)
        table.upsert_latest(_versioned(ids.select("id", F.format_string("new%d-%d", F.lit(batch_no), "id").alias("text")),
                                       batch_no))
        want |= {n: f"new{batch_no}-{n}" for n in range(batch_no, 100_000, 997)}
        if batch_no in (0, 6, 7, 19):
            found = KeyedTable(spark, run_dir, ["id"]).read().collect()
            assert {r["id"]: r["text"] for r in found} == want and len(found) == len(want)
    assert table.runs == 2 + 4 and len(written) == 20 + 2           # every eighth batch merges eight runs
    assert max(size for _, size in written) < 20_000
    table.upsert_latest(_versioned(_numbers(spark, 0, 60_000, "last").drop(VERSION), 20))
    assert table.runs == 0
    assert {r["id"]: r["text"] for r in table.read().collect()} == want | {n: f"last{n}" for n in range(60_000)}


def test_runs_equal_upserts_one_by_one(spark, run_dir):
    """Random upserts with NULL and repeated keys, in and out of order, against a plain list."""
    import random
    rng = random.Random(5)
    schema = "name string, phone string, address string"
    start = [(rng.choice("abcdefgh"), rng.choice("123"), f"first{k}") for k in range(5000)]
    table = KeyedTable(spark, run_dir, ["name", "phone"])
    table.create(_versioned(spark.createDataFrame(start, schema), None))
    rows = [(*row, None) for row in start]
    for turn, version in enumerate([3, 5, 4, None, 2, 6, 6, 1]):
        fresh = {(rng.choice([*"abcdefghij", None]), rng.choice(["1", "2", "3", None])): f"t{turn}-{k}" for k in range(6)}
        table.upsert_latest(_versioned(spark.createDataFrame([(*k, v) for k, v in fresh.items()], schema), version))
        for key, address in fresh.items():
            same = [row for row in rows if row[:2] == key] if None not in key else []
            if version is None or all(row[3] is None or row[3] <= version for row in same):
                rows = [row for row in rows if row not in same] + [(*key, address, version)]
    assert Counter(tuple(r)[:3] for r in table.read().collect()) == Counter(row[:3] for row in rows)


def test_rejected_user_changes_are_replayed(spark, run_dir):
    from freshtable.plans import sync_jobs as sync

    users = spark.createDataFrame(USERS, "id long, name string, phone string, address string")
    users.withColumn("updated_at", F.lit(None).cast("timestamp")).write.parquet(
        f"{run_dir}/tables/ods_user.parquet")
    target = user_target(spark, run_dir, spark.createDataFrame(
        TARGET, "name string, phone string, address string"))
    changed = _batch(spark, CHANGED).withColumn("error", F.lit("made up for the test"))
    append_rejects(changed, f"{run_dir}/rejects", "handler")
    arguments = (spark, f"{run_dir}/tables", run_dir, {"ads_user_income": target},
                 f"{run_dir}/rejects")
    assert sync.replay_rejects(*arguments) == len(CHANGED)
    assert Counter(tuple(r)[:3] for r in target.read().collect()) == EXPECTED
    assert sync.replay_rejects(*arguments) == 0


def test_outcomes_count_fresh_rows_once(spark):
    target = spark.createDataFrame([("A", "1", "x"), ("A", "1", "y"), ("B", "2", None), (None, "3", "z")],
                                   "name string, phone string, address string")
    fresh = spark.createDataFrame([("A", "1", "x"), ("B", "2", None), ("C", "4", "c")],
                                  "name string, phone string, address string")
    out = {r["outcome"]: (r["rows"], r["changed_address"])
           for r in upsert_outcomes(target, fresh, ["name", "phone"], "address").collect()}
    assert out == {"inserted": (1, None), "updated": (2, 1), "untouched": (1, None)}


def test_replaying_rejects_twice_changes_nothing(spark, small_dir):
    from freshtable.plans import sync_jobs as sync
    run_dir, targets, rejects = sync._failing_batches_run(spark, small_dir)
    first = sync.replay_rejects(spark, small_dir, run_dir, targets, rejects)
    mirror = sorted(map(tuple, targets["order_mirror"].read().select("id").collect()))
    second = sync.replay_rejects(spark, small_dir, run_dir, targets, rejects)
    assert first > 0 and second == 0
    assert sorted(map(tuple, targets["order_mirror"].read().select("id").collect())) == mirror
