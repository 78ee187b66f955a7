"""Approximate reports against exact answers."""

import random

from compare import data_dir, run_reference
from freshtable.operators.sketches import heavy_hitters
from freshtable.plans import change_reports as reports
from freshtable.plans import reference_sql as ref


def test_heavy_hitters_bounds(spark):
    rng = random.Random(3)
    rows = []
    for i in range(20000):
        grp = rng.choice(["a", "b"])
        r = rng.random()
        key = 1 if r < 0.3 else (2 if r < 0.32 else (None if r < 0.35 else rng.randint(10, 5000)))
        rows.append((grp, key))
    df = spark.createDataFrame(rows, "g string, k long").repartition(7)
    got = {(r["g"], r["k"]): r["share"] for r in heavy_hitters(df, "g", "k", 0.01, 200).collect()}
    totals = {}
    counts = {}
    for g, k in rows:
        totals[g] = totals.get(g, 0) + 1
        if k is not None:
            counts[(g, k)] = counts.get((g, k), 0) + 1
    slack = 1 / 201
    for key, c in counts.items():
        share = c / totals[key[0]]
        if share >= 0.01:
            assert key in got
        if key in got:
            assert share >= 0.01 - slack
            assert abs(got[key] - share) <= slack / 2 + 1e-12


def _exact(sql, tables_dir):
    return run_reference(sql, tables_dir)


def test_hot_keys_approx_against_exact(spark):
    tables = data_dir("sf0.01")
    got = {(r["table_name"], r["id"]): r["share"]
           for r in reports.hot_changed_keys_approx(spark, tables).collect()}
    exact = _exact(ref.WITH_RECORDS + ref.HANDLED + """,
        t AS (SELECT table_name, count(*) AS n FROM handled GROUP BY 1)
        SELECT h.table_name, id, count(*) / any_value(t.n) AS share
        FROM handled h JOIN t USING (table_name) WHERE id IS NOT NULL GROUP BY 1, 2""", tables)
    for row in exact.itertuples():
        key = (row.table_name, int(row.id))
        if row.share >= 0.01:
            assert key in got
            assert abs(got[key] - row.share) <= 0.001
        if row.share < 0.009:
            assert key not in got


def test_distinct_and_quantiles_within_bounds(spark):
    tables = data_dir("sf0.01")
    approx = {(r["table_name"], r["hour"]): r for r in
              reports.approx_distinct_changed_keys(spark, tables).collect()}
    exact = _exact(ref.WITH_RECORDS + ref.HANDLED + """
        SELECT table_name, date_trunc('hour', arrival_ts) AS hour, count(*) AS records,
               count(DISTINCT id) AS d FROM handled GROUP BY ALL""", tables)
    assert len(approx) == len(exact)
    for row in exact.itertuples():
        got = approx[(row.table_name, row.hour.to_pydatetime())]
        assert got["records"] == row.records
        assert abs(got["distinct_ids"] - row.d) <= 0.05 * row.d
    quant = reports.sync_latency_quantiles(spark, tables).collect()
    delays = _exact(ref.WITH_RECORDS + ref.HANDLED + """
        SELECT DISTINCT table_name, kpartition, koffset, CAST(arrival_ts AS DATE) AS day,
               epoch_us(arrival_ts) - epoch_us(created_ts) AS us FROM handled""", tables)
    for r in quant:
        group = delays[(delays.table_name == r["table_name"])
                       & (delays.day.astype(str) == str(r["day"]))]["us"].sort_values() / 1e6
        n = len(group)
        assert r["records"] == n
        assert abs(r["max_delay_s"] - group.iloc[-1]) < 1e-6
        for q, col in ((0.5, "p50_s"), (0.99, "p99_s")):
            below = int((group < r[col] - 1e-6).sum())
            upto = int((group <= r[col] + 1e-6).sum())
            assert below <= q * n + 0.01 * n + 1 and upto >= q * n - 0.01 * n - 1
