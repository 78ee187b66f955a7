"""Key extraction from change messages: every accepted and rejected spelling."""

import pytest

from freshtable.operators.records import extract_keys

# Hand-written messages (made up for the test): value, expected id, expected reason.
CASES = [
    ('{"id":1,"name":"ignored"}', 1, None),
    ('{"id":"2"}', 2, None),
    ('{"id":3.9}', 3, None),
    ('{"id":-3.9}', -3, None),
    ('{"id":"1,000"}', 1000, None),
    ('{"id":"-1,000.5"}', -1000, None),
    ('{"id":9007199254740993}', 9007199254740993, None),
    ('{"id":4120000000000114932.0}', 4120000000000114932, None),
    ('{"id":"1,690,000,000,016,396,652"}', 1690000000016396652, None),
    ("{'id':8}", 8, None),
    ('{id:9}', 9, None),
    ('{"id":1.5e3}', 1500, None),
    ('{"id":null}', None, None),
    ('{"id":""}', None, None),
    ('{"id":"null"}', None, None),
    ('{}', None, None),
    ('{"ID":5}', None, None),
    ('{"after":{"id":7}}', None, None),
    ('{"id":"abc"}', None, "bad_id"),
    ('{"id":"0x1F"}', None, "bad_id"),
    ('{"id":" 7"}', None, "bad_id"),
    ('{"id":true}', None, "bad_id"),
    ('{"id":{"x":1}}', None, "bad_id"),
    ('{"id":[1]}', None, "bad_id"),
    ('{"id":99999999999999999999}', None, "bad_id"),
    ('{"id":-2310000000000010339123}', None, "bad_id"),
    ('{"id":1e400}', None, "bad_id"),
    ('{bad', None, "not_object"),
    ('[1]', None, "not_object"),
    ('[{"id":1}]', None, "not_object"),
    ('null', None, "not_object"),
    ('   ', None, "not_object"),
    ('', None, "empty"),
    (None, None, "empty"),
    ('{"id":1.690000000131037369E18}', 1690000000131037369, None),
    ('{"id":-1690000000131037369.123456789012345678}', -1690000000131037369, None),
    ("{id:1690000000131037369000e-3}", 1690000000131037369, None),
    ('{"id":"12\\n"}', None, "bad_id"),
    ('{"id":1}{"id":2}', None, "not_object"),
    ('{"id":1} x', None, "not_object"),
    ('{"id":1},{"id":2}', None, "not_object"),
    ('{"id":1}]', None, "not_object"),
    ('{"id":1}}', None, "not_object"),
    ('{"id":1}] }', None, "not_object"),
    ('{"id":1, "after":{"id":2}}', 1, None),
    ("{'remark':'a}{b', id:3} \n", 3, None),
    ('\t{"id":4}\r\n', 4, None),
]


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(i, v) for i, (v, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "n int, value string")
    out = extract_keys(df).orderBy("n").collect()
    return {r["n"]: r for r in out}


@pytest.mark.parametrize("n", range(len(CASES)))
def test_key_rule(extracted, n):
    value, want_id, want_reason = CASES[n]
    row = extracted[n]
    assert row["id"] == want_id, value
    assert row["reason"] == want_reason, value
    assert row["corrupt"] == (want_reason is not None), value


def test_extra_fields(spark):
    from freshtable.plans.change_reports import order_change_mapping
    from pyspark.sql import functions as F
    df = spark.createDataFrame(
        [('{"id":5,"user_id":"7","op":"u"}',), ('{"id":5,"user_id":true,"op":5}',),
         ('{"id":"x","user_id":1,"op":"c"}',)], "value string")
    out = df.select(order_change_mapping("t_order", F.col("value")).alias("r")).collect()
    assert out[0]["r"].asDict() == {"id": 5, "user_id": 7, "op": "u"}
    assert out[1]["r"].asDict() == {"id": 5, "user_id": None, "op": None}
    assert out[2]["r"] is None


def test_random_keys_in_every_spelling(spark):
    import random
    rng = random.Random(11)
    keys = [rng.randint(-(2 ** 63), 2 ** 63 - 1) for _ in range(300)] + [2 ** 63 - 1, -(2 ** 63), 0]
    rows = []
    for k in keys:
        for form in ('{"id":%d}' % k, '{"id":%d.0}' % k, '{"id":"%d"}' % k,
                     '{"id":"%s"}' % f"{k:,}", "{'id':%d}" % k):
            rows.append((k, form))
    df = spark.createDataFrame(rows, "want long, value string")
    bad = extract_keys(df).where("id IS NULL OR id <> want OR corrupt").collect()
    assert bad == []
    over = spark.createDataFrame([('{"id":%d}' % (2 ** 63),), ('{"id":"%d"}' % (-(2 ** 63) - 1),)],
                                 "value string")
    assert [r["reason"] for r in extract_keys(over).collect()] == ["bad_id", "bad_id"]
