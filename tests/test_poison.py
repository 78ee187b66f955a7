"""The search for records that make a handler fail, on batches made up for the test."""

import random

from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir, rows_of, run_reference
from freshtable.operators.poison import find_poison
from freshtable.plans import reference_sql as ref
from freshtable.plans import sync_jobs as sync

SEARCHED = ref.WITH_RECORDS + ref.BATCHED + """
SELECT b.window_start, b.batch_no, b.kpartition, b.koffset, m.value
FROM batched b JOIN (SELECT DISTINCT topic, kpartition, koffset, value FROM change_messages) m
  USING (topic, kpartition, koffset)
WHERE b.table_name = 't_order' AND b.id IS NULL"""


def test_exactly_the_failing_records_are_found(spark):
    rng = random.Random(2)
    rows, bad = [], {}
    for number in range(40):
        size = rng.choice([1, 2, 3, 5, 8, 31, 32])
        poison = set(rng.sample(range(size), rng.choice([0, 0, 1, min(2, size), size])))
        bad[number] = (size, poison)
        rows += [(number // 2, number % 2, 32 * (number % 2) + at, at in poison) for at in range(size)]
    records = spark.createDataFrame(rows, "window int, batch int, pos long, poison boolean")

    def check(parts, keys):
        return parts.groupBy(*keys).agg(F.max("poison").alias("fails")).where("fails").select(
            *keys, F.lit("made up for the test").alias("error"))

    found, fine = find_poison(records, ["window", "batch"], check, 32)
    found = found.collect()
    assert sorted((r.window * 2 + r.batch, r.pos % 32) for r in found) == sorted(
        (number, at) for number, (_, poison) in bad.items() for at in poison)
    for row in found:
        size, poison = bad[row.window * 2 + row.batch]
        assert row.calls <= 1 + 2 * len(poison) * (size - 1).bit_length()
    assert sorted(map(tuple, fine.collect())) == sorted(row for row in rows if not row[3])
    assert [frame.count() for frame in find_poison(records.limit(0), ["window", "batch"], check, 32)] == [0, 0]


def test_poison_among_order_changes(spark):
    tables = data_dir("sf0.001")
    found = sync.poison_record_search(spark, tables)
    assert_same_rows(found.select("window_start", "batch_no", "kpartition", "koffset", "value"), SEARCHED, tables)
    assert found.where("calls < 1 OR error IS NULL").count() == 0 and len(rows_of(run_reference(SEARCHED, tables), ["value"]))
