"""Topic selection and tagging with odd topic names (made up for the test)."""

from freshtable.operators.records import select_tables, union_by_name

PREFIX = "ods.v1.prod.crm"


def _messages(spark, topics):
    return spark.createDataFrame([(t, 0, i, "{}") for i, t in enumerate(topics)],
                                 "topic string, kpartition int, koffset long, value string")


def test_prefix_selection_keeps_case_and_rejects_lookalikes(spark):
    topics = [f"{PREFIX}.t_user", f"{PREFIX}.T_User", f"{PREFIX}.t_user.extra",
              f"{PREFIX}X.t_user", f"{PREFIX}", "ods.v1.staging.crm.t_user", None]
    got = sorted((r["koffset"], r["table_name"]) for r in
                 select_tables(_messages(spark, topics), PREFIX).collect())
    assert got == [(0, "t_user"), (1, "T_User"), (2, "t_user.extra")]


def test_handled_tables_match_exact_topics_only(spark):
    topics = [f"{PREFIX}.t_user", f"{PREFIX}.t_user_tag", f"{PREFIX}.T_USER", f"{PREFIX}.t_order"]
    got = sorted(r["table_name"] for r in
                 select_tables(_messages(spark, topics), PREFIX, ["t_user", "t_order"]).collect())
    assert got == ["t_order", "t_user"]


def test_union_by_name_fills_missing_columns(spark):
    a = spark.createDataFrame([("t_user", 1)], "table_name string, id long")
    b = spark.createDataFrame([("t_order", 2, 9)], "table_name string, id long, user_id long")
    got = sorted(tuple(r) for r in union_by_name([a, b]).collect())
    assert got == [("t_order", 2, 9), ("t_user", 1, None)]
