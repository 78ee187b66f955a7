"""Key-range scans and start offsets."""

import json

import pytest

from freshtable.plans import lookup_jobs
from freshtable.sources.offsets import current_offsets, kafka_starting_offsets
from freshtable.sources.tables import balanced_bounds, key_range_scan, range_number


@pytest.mark.parametrize("ranges", [1, 3, 50])
def test_key_range_scan_reads_every_row_once(spark, run_dir, ranges):
    # made-up rows with a NULL key and a sparse key range
    rows = [(k, f"r{k}") for k in (-5, 0, 1, 2, 3, 10, 10_000, 2 ** 40)] + [(None, "null")]
    path = f"{run_dir}/table"
    spark.createDataFrame(rows, "id long, v string").write.parquet(path)
    got = sorted(map(tuple, key_range_scan(spark, path, "id", ranges).collect()), key=repr)
    assert got == sorted(rows, key=repr)


@pytest.mark.parametrize("ranges", [1, 2, 16])
def test_ranges_hold_similar_numbers_of_rows(spark, ranges):
    for count in (0, 1, 7, 16, 20_000):
        keys = spark.range(count).selectExpr("CAST(pow(id, 4) AS BIGINT) AS id")      # made-up keys, mostly small ones
        bounds = balanced_bounds(keys, "id", ranges)
        sizes = {r[0]: r[1] for r in keys.groupBy(range_number("id", bounds)).count().collect()}
        wanted = min(ranges, count)
        assert sorted(sizes) == list(range(wanted)) and sum(sizes.values()) == count
        assert max(sizes.values(), default=0) <= -(-2 * count // max(wanted, 1))


def test_balanced_ranges_of_both_tables(spark, small_dir):
    rows = lookup_jobs.balanced_scan_ranges(spark, small_dir).orderBy("table_name", "range_no").collect()
    for table in ("ods_order", "ods_user"):
        part = [row for row in rows if row.table_name == table]
        assert [row.range_no for row in part] == list(range(16))
        assert [row.lower_id for row in part[1:]] == [row.upper_id for row in part[:-1]]
        assert part[0].lower_id is None and part[-1].upper_id is None
        ids = [row.id for row in spark.read.parquet(f"{small_dir}/{table}.parquet").select("id").collect()]
        for row in part:
            assert row.rows == sum((row.lower_id is None or n >= row.lower_id)
                                   and (row.upper_id is None or n < row.upper_id) for n in ids)


def test_current_offsets_and_kafka_start(spark):
    commits = spark.createDataFrame(
        [("g", "t", 0, 10, "2026-02-01 00:00:00"), ("g", "t", 0, 7, "2026-02-02 00:00:00"),
         ("g", "t", 1, 5, "2026-02-01 00:00:00"), ("g", "t", 1, 6, "2026-02-01 00:00:00")],
        "group_id string, topic string, kpartition int, committed_offset long, committed_at string"
    ).selectExpr("group_id", "topic", "kpartition", "committed_offset",
                 "CAST(committed_at AS TIMESTAMP) AS committed_at")
    current = {(r["kpartition"]): r["committed_offset"] for r in current_offsets(commits).collect()}
    assert current == {0: 7, 1: 6}  # a backward reset counts; ties take the larger offset
    start = json.loads(kafka_starting_offsets(current_offsets(commits), {"t": 3, "u": 1}))
    assert start == {"t": {"0": 7, "1": 6, "2": -1}, "u": {"0": -1}}
