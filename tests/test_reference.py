"""Every job with an exact answer against its reference SQL, on the small
tables and on the odd ones (NULLs, repeated rows, repeated keys)."""

from collections import Counter

import pytest

from compare import assert_same_rows, data_dir, rows_of, run_reference, spark_rows
from freshtable.plans import change_reports as reports
from freshtable.plans import lookup_jobs, progress_reports, tag_history
from freshtable.plans import reference_sql as ref
from freshtable.plans import sync_jobs as sync
from freshtable.streaming import jobs as streams
from freshtable.streaming import replay

JOBS = {
    "batch_setting_compare": (reports.batch_setting_compare, ref.BATCH_SETTING_COMPARE),
    "indexed_user_lookup": (lookup_jobs.indexed_user_lookup, ref.INDEXED_USER_LOOKUP),
    "order_mirror_as_of": (replay.order_mirror_as_of, ref.ORDER_MIRROR_AS_OF),
    "version_catch_up_stream": (replay.version_catch_up_stream, ref.VERSION_CATCH_UP_STREAM),
    "consistent_sync_point": (progress_reports.consistent_sync_point, ref.CONSISTENT_SYNC_POINT),
    "start_offsets_by_time": (progress_reports.start_offsets_by_time, ref.START_OFFSETS_BY_TIME),
    "user_tag_history": (tag_history.user_tag_history, ref.USER_TAG_HISTORY),
    "tag_order_totals_daily": (tag_history.tag_order_totals_daily, ref.TAG_ORDER_TOTALS_DAILY),
    "user_income_sync": (sync.user_income_sync, ref.USER_INCOME_SYNC),
    "change_key_extract": (reports.change_key_extract, ref.CHANGE_KEY_EXTRACT),
    "change_table_tag": (reports.change_table_tag, ref.CHANGE_TABLE_TAG),
    "change_stream_read": (reports.change_stream_read, ref.CHANGE_STREAM_READ),
    "drop_null_records": (reports.drop_null_records, ref.DROP_NULL_RECORDS),
    "union_change_streams": (reports.union_change_streams, ref.UNION_CHANGE_STREAMS),
    "custom_field_mapping": (reports.custom_field_mapping, ref.CUSTOM_FIELD_MAPPING),
    "redelivered_message_dedup": (reports.redelivered_message_dedup,
                                  ref.REDELIVERED_MESSAGE_DEDUP),
    "corrupt_message_quarantine": (reports.corrupt_message_quarantine,
                                   ref.CORRUPT_MESSAGE_QUARANTINE),
    "arrival_windows": (reports.arrival_windows_report, ref.ARRIVAL_WINDOWS),
    "count_or_time_batches": (reports.count_or_time_batches, ref.COUNT_OR_TIME_BATCHES),
    "batch_keys": (reports.batch_keys, ref.BATCH_KEYS),
    "collect_by_table_window": (reports.collect_by_table_window, ref.COLLECT_BY_TABLE_WINDOW),
    "route_by_table": (reports.route_by_table, ref.ROUTE_BY_TABLE),
    "batch_lookup_stats": (reports.batch_lookup_stats, ref.BATCH_LOOKUP_STATS),
    "hot_changed_keys": (reports.hot_changed_keys, ref.HOT_CHANGED_KEYS),
    "change_volume_hourly": (reports.change_volume_hourly, ref.CHANGE_VOLUME_HOURLY),
    "offset_continuity_audit": (reports.offset_continuity_audit, ref.OFFSET_CONTINUITY_AUDIT),
    "latest_change_per_key": (reports.latest_change_per_key, ref.LATEST_CHANGE_PER_KEY),
    "deleted_source_keys": (reports.deleted_source_keys, ref.DELETED_SOURCE_KEYS),
    "changed_user_lookup": (sync.changed_user_lookup, ref.CHANGED_USER_LOOKUP),
    "user_entity_projection": (sync.user_entity_projection, ref.USER_ENTITY_PROJECTION),
    "source_table_scan": (sync.source_table_scan, ref.SOURCE_TABLE_SCAN),
    "sync_change_summary": (sync.sync_change_summary, ref.SYNC_CHANGE_SUMMARY),
    "full_refresh_rebuild": (sync.full_refresh_rebuild, ref.FULL_REFRESH_REBUILD),
    "target_upsert_full": (sync.target_upsert_full, ref.TARGET_UPSERT_FULL),
    "user_income_sync_from_offsets": (sync.user_income_sync_from_offsets,
                                      ref.USER_INCOME_SYNC_FROM_OFFSETS),
    "order_mirror_sync": (sync.order_mirror_sync, ref.ORDER_MIRROR_SYNC),
    "multi_table_sync": (sync.multi_table_sync, ref.MULTI_TABLE_SYNC),
    "handler_failure_quarantine": (sync.handler_failure_quarantine,
                                   ref.HANDLER_FAILURE_QUARANTINE),
    "reject_reprocess": (sync.reject_reprocess, ref.REJECT_REPROCESS),
    "source_target_reconcile": (sync.source_target_reconcile, ref.SOURCE_TARGET_RECONCILE),
    "stale_target_rows": (sync.stale_target_rows, ref.STALE_TARGET_ROWS),
    "missed_source_updates": (sync.missed_source_updates, ref.MISSED_SOURCE_UPDATES),
    "target_key_clashes": (sync.target_key_clashes, ref.TARGET_KEY_CLASHES),
    "committed_offsets_current": (sync.committed_offsets_current, ref.COMMITTED_OFFSETS_CURRENT),
    "consumer_lag": (sync.consumer_lag, ref.CONSUMER_LAG),
    "start_position_select": (sync.start_position_select, ref.START_POSITION_SELECT),
    "resume_start_offsets": (sync.resume_start_offsets, ref.RESUME_START_OFFSETS),
    "user_order_totals_sync": (sync.user_order_totals_sync, ref.USER_ORDER_TOTALS_SYNC),
    "parallel_jobs_sync": (streams.parallel_jobs_sync, ref.PARALLEL_JOBS_SYNC),
    "count_or_time_batches_stream": (replay.count_or_time_batches_stream,
                                     ref.COUNT_OR_TIME_BATCHES),
    "user_income_sync_stream": (replay.user_income_sync_stream, ref.USER_INCOME_SYNC_STREAM),
    "custom_batch_handler": (sync.custom_batch_handler, ref.CUSTOM_BATCH_HANDLER),
    "message_field_profile": (reports.message_field_profile, ref.MESSAGE_FIELD_PROFILE),
    "change_commit_delay": (reports.change_commit_delay, ref.CHANGE_COMMIT_DELAY),
    "user_tags_sync": (sync.user_tags_sync, ref.USER_TAGS_SYNC),
    "order_wide_stream": (replay.order_wide_stream, ref.ORDER_WIDE_STREAM),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_its_sql(spark, name, scale):
    job, sql = JOBS[name]
    tables = data_dir(scale)
    assert_same_rows(job(spark, tables), sql, tables)


def test_a_resumed_refresh_equals_one_without_a_stop(spark):
    tables = data_dir("sf0.001")
    assert_same_rows(replay.user_income_sync_resume(spark, tables), ref.USER_INCOME_SYNC_STREAM, tables)


@pytest.mark.parametrize("run", [sync.refresh_both_tables, streams.run_parallel_jobs])
def test_jobs_on_two_tables_write_both_targets(spark, run):
    tables = data_dir("sf0.001")
    _, targets = run(spark, tables)
    assert_same_rows(targets["ads_user_income"].read().drop("_version"), ref.USER_INCOME_SYNC,
                     tables)
    assert_same_rows(targets["order_mirror"].read().drop("_version"), ref.ORDER_MIRROR_SYNC,
                     tables)


def _problems(rows):
    return {(r["job"], r["problem"]) for r in rows.collect()}


def test_job_definitions_from_commit_log(spark):
    tables = data_dir("sf0.001")
    clash = ("user_handle", "table t_user is claimed by user_handle.v1, user_handle.v2")
    assert _problems(sync.job_definition_validate(spark, tables)) == {
        clash, ("order_handle", None)}
    # a start mode and a dialect that do not exist
    found = _problems(sync.job_definition_validate(spark, tables, mode="newest", sink="paper"))
    assert clash in found
    for job in ("user_handle", "order_handle"):
        texts = [problem for name, problem in found if name == job]
        assert any("start mode 'newest'" in text for text in texts)
        assert any("sink dialect 'paper'" in text for text in texts)
