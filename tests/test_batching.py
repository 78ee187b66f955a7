"""Count-or-time batches and positions inside groups."""

import random

import pandas as pd
from pyspark.sql import functions as F

from freshtable.operators.batching import assign_batches, batch_summary, window_id_lists
from freshtable.operators.ordering import positions_in_groups

EPOCH = pd.Timestamp("1970-01-01", tz="UTC")


def _records(spark, rows):
    frame = spark.createDataFrame(
        [(t, 0, i, float(s), i) for i, (t, s) in enumerate(rows)],
        "table_name string, kpartition int, koffset long, secs double, id long")
    return frame.withColumn("arrival_ts", F.timestamp_micros((F.col("secs") * 1e6).cast("long")))


def test_count_or_time_cases(spark):
    # window 10 s, max_count 3; times are seconds after the epoch
    rows = [("a", 0), ("a", 1), ("a", 2), ("a", 3), ("a", 9.999), ("a", 10),
            ("b", 4), ("b", 5), ("b", 6)]
    assigned = assign_batches(_records(spark, rows), seconds=10, max_count=3)
    out = batch_summary(assigned, max_count=3).orderBy("table_name", "window_start", "batch_no")
    got = [(r["table_name"], r["batch_no"], r["n"], r["fired_by"]) for r in out.collect()]
    assert got == [("a", 0, 3, "count"), ("a", 1, 2, "time"), ("a", 0, 1, "time"),
                   ("b", 0, 3, "count")]


def test_positions_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(4000):
        hot = rng.random() < 0.6  # one group holds most rows
        g = "hot" if hot else rng.choice(["x", "y", None])
        rows.append((g, 1 if hot else rng.randint(0, 3), rng.randint(0, 40), i))
    df = spark.createDataFrame(rows, "g string, w int, t int, i int")
    expected = pd.DataFrame(rows, columns=["g", "w", "t", "i"])
    expected["gk"] = expected["g"].fillna("\u0000")
    expected = expected.sort_values(["gk", "w", "t", "i"])
    expected["pos"] = expected.groupby(["gk", "w"]).cumcount()
    want = dict(zip(expected["i"], expected["pos"]))
    for parts in (1, 5, 13):
        got = {r["i"]: r["pos"] for r in
               positions_in_groups(df, ["g", "w"], ["t", "i"], num_partitions=parts).collect()}
        assert got == want


def test_window_lists_keep_order_repeats_and_nulls(spark):
    rows = [("a", 1.0, 5), ("a", 2.0, None), ("a", 3.0, 5), ("a", 12.0, 7)]
    frame = spark.createDataFrame(
        [(t, 0, i, s, k) for i, (t, s, k) in enumerate(rows)],
        "table_name string, kpartition int, koffset long, secs double, id long"
    ).withColumn("arrival_ts", F.timestamp_micros((F.col("secs") * 1e6).cast("long")))
    lists = window_id_lists(assign_batches(frame, seconds=10, max_count=2), chunk=2)
    got = sorted((r["n"], r["ids"]) for r in lists.collect())
    assert got == [(1, [7]), (3, [5, None, 5])]


def test_windows_hours_and_days_ignore_the_session_time_zone(spark):
    from freshtable.operators.batching import day_of, hour_of, window_start
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "Asia/Shanghai", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = spark.range(1).select(
                F.timestamp_micros(F.lit(1_770_000_012_345_678)).alias("ts")).select(
                F.unix_micros(window_start(F.col("ts"), 10)).alias("w"),
                F.unix_micros(hour_of(F.col("ts"))).alias("h"),
                F.unix_date(day_of(F.col("ts"))).alias("d")).first()
            results.append(tuple(row))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
    assert results[0] == (1_770_000_010_000_000, 1_769_997_600_000_000, 20486)
