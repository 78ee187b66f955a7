"""Keys refreshed once for many changes, against a plain loop over the records."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from compare import data_dir, run_reference
from freshtable.plans import reference_sql as ref
from freshtable.streaming import replay
from freshtable.streaming.coalesced import PENDING, coalesce_changes
from freshtable.streaming.open_windows import RECORD

RECORDS = ref.WITH_RECORDS + ref.HANDLED + """
SELECT DISTINCT table_name, id, epoch_us(arrival_ts) AS at, kpartition, koffset FROM handled WHERE id IS NOT NULL"""


def _plain(records, quiet, most):
    """(key, number, first, end, changes, cause) of each refresh; records are (key, at, ...)."""
    out, of_key = [], defaultdict(list)
    for record in sorted(records, key=lambda r: r[1:]):
        of_key[record[0]].append(record[1])
    for key, times in of_key.items():
        number, held = 0, []
        for at in [*times, None]:
            if held and (len(held) == most or at is None or at >= held[-1] + quiet):
                full = len(held) == most
                out.append((key, number, held[0], held[-1] + (0 if full else quiet), len(held), "count" if full else "quiet"))
                number, held = number + 1, []
            held.append(at)
    return sorted(out)


def test_refreshes_do_not_depend_on_micro_batches(spark):
    rng = random.Random(3)
    rows = sorted((rng.randrange(400) * 1_000_000, rng.choice([1, 1, 1, 2, 3]), n) for n in range(500))
    for cuts in ([0, 500], [0, 100, 101, 350, 500]):
        state, out = {}, []
        for low, high in zip(cuts, cuts[1:]):
            while high < len(rows) and rows[high][0] == rows[high - 1][0]:       # equal times come together
                high += 1
            low = next((k for k in range(low, len(rows)) if not low or rows[k][0] > rows[low - 1][0]), len(rows))
            records = spark.createDataFrame([("t", 0, n, at, key) for at, key, n in rows[low:high]],
                                            "table_name string, kpartition int, koffset long, at long, id long")
            records = records.withColumn("arrival_ts", F.timestamp_micros("at")).union(
                records.withColumn("arrival_ts", F.timestamp_micros("at")))              # redelivered copies
            pending = spark.createDataFrame([(key, *value) for key, value in state.items()], PENDING)
            clock = None if high == len(rows) else rows[high - 1][0]
            for r in coalesce_changes(records, pending, clock, quiet_seconds=5, most=7).collect():
                if r.fired_by:
                    end = r.last + (0 if r.fired_by == "count" else 5_000_000)
                    out.append((r.id, r.refresh_no, r.first, end, r.changes, r.fired_by))
                if r.latest:
                    state[r.id] = ((r.refresh_no + 1, 0, 0, 0) if r.fired_by else (r.refresh_no, r.changes, r.first, r.last))
        assert sorted(out) == _plain([(key, at, n) for at, key, n in rows], 5_000_000, 7)
    assert coalesce_changes(spark.createDataFrame([], RECORD), spark.createDataFrame([], PENDING), None).count() == 0


def test_replayed_changes_refresh_each_key_when_it_is_quiet(spark):
    tables = data_dir("sf0.001")
    records = run_reference(RECORDS, tables).itertuples(index=False, name=None)
    want = _plain([((table, key), *place) for table, key, *place in records], 600_000_000, 100)
    rows = replay.coalesced_key_refresh(spark, tables)
    known = {table: {r.id for r in spark.read.parquet(f"{tables}/{source}.parquet").select("id").collect()}
             for table, source in (("t_user", "ods_user"), ("t_order", "ods_order"))}
    found = rows.select("*", F.unix_micros("first_arrival").alias("first"), F.unix_micros("fired_at").alias("end")).collect()
    assert sorted(((r.table_name, r.id), r.refresh_no, r.first, r.end, r.changes, r.fired_by) for r in found) == want
    assert all(r.found == (r.id in known[r.table_name]) for r in found)
