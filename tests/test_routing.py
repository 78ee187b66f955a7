"""Routing batches to handlers, refusals, failures and job definitions."""

import pytest
from pyspark.sql import functions as F

from freshtable.plans.definitions import (Database, Handler, JobDefinition,
                                          JobDefinitionError, validate_all)
from freshtable.plans.handlers import HandlerContext, refuse_batches_with_null_ids, run_handlers
from freshtable.sinks.rejects import read_rejects


def _records(spark):
    rows = [("a", 1), ("a", 2), ("b", 3), ("b", None), ("c", 4)]
    return spark.createDataFrame(
        [(t, 0, i, None, k) for i, (t, k) in enumerate(rows)],
        "table_name string, kpartition int, koffset long, arrival_ts timestamp, id long")


def test_each_handler_gets_only_its_table(spark, run_dir):
    seen = []
    handler = Handler("ab", ("a", "b"),
                      lambda batch, ctx: seen.append(
                          sorted({r[0] for r in batch.select("table_name").distinct().collect()})))
    job = JobDefinition(name="j", topic_prefix="p", handlers=(handler,))
    ctx = HandlerContext(spark, lambda n: None, {})
    outcome = run_handlers(_records(spark), job, ctx, f"{run_dir}/rejects")
    assert sorted(seen) == [["a"], ["b"]]
    assert outcome == {"a": "written", "b": "written", "c": "unrouted"}


def test_failing_handler_is_quarantined_and_others_go_on(spark, run_dir):
    def broken(batch, ctx):
        raise ValueError("boom")  # a made-up failure for the test
    written = []
    job = JobDefinition(name="j", topic_prefix="p", handlers=(
        Handler("a", ("a",), broken),
        Handler("b", ("b",), lambda batch, ctx: written.append(batch.count()))))
    ctx = HandlerContext(spark, lambda n: None, {})
    outcome = run_handlers(_records(spark), job, ctx, f"{run_dir}/rejects")
    assert outcome["a"] == "quarantined" and outcome["b"] == "written"
    assert written == [2]
    rejects = read_rejects(spark, f"{run_dir}/rejects", "handler").collect()
    assert sorted(r["koffset"] for r in rejects) == [0, 1]
    assert all("boom" in r["error"] for r in rejects)


def test_fail_policy_stops(spark, run_dir):
    def broken(batch, ctx):
        raise ValueError("boom")  # a made-up failure for the test
    job = JobDefinition(name="j", topic_prefix="p", handlers=(Handler("a", ("a",), broken),),
                        on_error="fail")
    with pytest.raises(ValueError):
        run_handlers(_records(spark), job, HandlerContext(spark, lambda n: None, {}))


def test_refused_batches_become_rejects(spark, run_dir):
    got = []
    job = JobDefinition(name="j", topic_prefix="p", handlers=(
        Handler("b", ("b",), lambda batch, ctx: got.append(batch.count()),
                check=refuse_batches_with_null_ids),))
    batches = _records(spark).withColumn("window_start", F.lit(None).cast("timestamp")) \
        .withColumn("batch_no", F.when(F.col("koffset") == 3, 1).otherwise(0))
    outcome = run_handlers(batches, job, HandlerContext(spark, lambda n: None, {}),
                           f"{run_dir}/rejects")
    assert outcome["b"] == "partly_rejected"
    assert got == [1]
    rejects = read_rejects(spark, f"{run_dir}/rejects", "handler").collect()
    assert [r["koffset"] for r in rejects] == [3]


def test_definitions_are_checked_before_start():
    noop = lambda b, c: None
    bad = JobDefinition(name="j", topic_prefix="p", mode="Latest",
                        handlers=(Handler("x", ("a",), noop), Handler("y", ("a",), noop)),
                        source=Database("oracle"))
    problems = bad.problems()
    assert any("claimed by x, y" in p for p in problems)
    assert any("start mode" in p for p in problems)
    assert any("dialect" in p for p in problems)
    with pytest.raises(JobDefinitionError):
        bad.validate()
    good = JobDefinition(name="j", topic_prefix="p", handlers=(Handler("x", ("a",), noop),))
    assert good.routes()["a"].name == "x"
    with pytest.raises(JobDefinitionError):
        validate_all([good, good])


def test_refused_batch_stops_under_fail_policy(spark):
    job = JobDefinition(name="j", topic_prefix="p", on_error="fail", handlers=(
        Handler("b", ("b",), lambda batch, ctx: None, check=refuse_batches_with_null_ids),))
    with pytest.raises(RuntimeError):
        run_handlers(_records(spark), job, HandlerContext(spark, lambda n: None, {}))


def test_rejects_of_one_micro_batch_stay_apart(spark, run_dir):
    def broken(batch, ctx):
        raise ValueError("boom" * 1000)  # a made-up failure for the test
    job = JobDefinition(name="j", topic_prefix="p", on_error="quarantine", handlers=(
        Handler("a", ("a",), broken), Handler("b", ("b",), broken, check=refuse_batches_with_null_ids)))
    batches = _records(spark).withColumn("window_start", F.lit(None).cast("timestamp")) \
        .withColumn("batch_no", F.when(F.col("koffset") == 3, 1).otherwise(0))
    for _ in range(2):  # a rerun of the micro-batch stores nothing twice
        run_handlers(batches, job, HandlerContext(spark, lambda n: None, {}, batch_id=5), f"{run_dir}/r")
    rejects = read_rejects(spark, f"{run_dir}/r", "handler").collect()
    handled = batches.where("table_name IN ('a', 'b')").count()
    assert len(rejects) == handled
    assert max(len(r["error"]) for r in rejects) > 4000
    assert read_rejects(spark, f"{run_dir}/r", "parse").count() == 0
