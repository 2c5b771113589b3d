"""Check that the predefined queries return the same rows and column names as their reference SQL in DuckDB."""

import pytest

from eventsluice.plans import (
    copies,
    copies_sql,
    feeds,
    feeds_sql,
    payloads,
    payloads_sql,
    writes,
    writes_sql,
)
from tests.support import assert_matches_sql

PLAN_SQL_PAIRS = [
    (writes.dedup_batch_job, writes_sql.DISTINCT_STAGED_RECORDS),
    (writes.lobby_transform_job, writes_sql.PARSED_LOBBY_EVENTS),
    (writes.message_promote_job, writes_sql.PROMOTED_MESSAGES),
    (writes.user_function_job, writes_sql.MASKED_RECORDS),
    (writes.constant_replace, writes_sql.CONSTANT_MESSAGES),
    (writes.avro_round_trip, writes_sql.DEVICE_REPORTS),
    (writes.schema_checked_write, writes_sql.LOBBY_ENVELOPES),
    (writes.batch_stamped_append, writes_sql.RECORDS_PER_BATCH_TIMESTAMP),
    (writes.promote_by_rules, writes_sql.RULE_OUTCOMES),
    (writes.parse_quarantine, writes_sql.REJECTED_RECORDS),
    (writes.quarantine_lenient_replay, writes_sql.RECOVERED_EVENTS),
    (writes.backfill_parse_dates, writes_sql.BACKFILLED_EVENTS),
    (writes.upsert_latest_delivery, writes_sql.LATEST_DELIVERIES),
    (writes.refile_by_event_date, writes_sql.REPARTITIONED_COUNTS),
    (writes.route_by_env_game, writes_sql.ROUTED_COUNTS),
    (copies.dedup_any_schema, copies_sql.DISTINCT_DEVICE_REPORTS),
    (copies.dedup_first_delivery, copies_sql.FIRST_DELIVERIES),
    (copies.dedup_client_retries, copies_sql.RETRY_BURSTS),
    (copies.batch_first_record, copies_sql.SMALLEST_RECORD_PER_BATCH),
    (copies.dedup_audit_counts, copies_sql.BATCH_COUNTS),
    (copies.duplicate_leak_report, copies_sql.CROSS_BATCH_DUPLICATES),
    (copies.copy_delay_report, copies_sql.DUPLICATE_DELAYS),
    (copies.duplicate_rate_by_client, copies_sql.DUPLICATES_BY_CLIENT),
    (copies.batch_interval_tradeoff, copies_sql.COUNTS_BY_INTERVAL),
    (copies.redelivered_files, copies_sql.REDELIVERED_FILES),
    (copies.top_repeated_records, copies_sql.MOST_DUPLICATED_RECORDS),
    (copies.near_copy_field_diff, copies_sql.NEAR_DUPLICATE_DIFFERENCES),
    (payloads.promote_headers, payloads_sql.PROMOTED_HEADERS),
    (payloads.coerce_ids_to_long, payloads_sql.COERCED_IDS),
    (payloads.default_usage_report, payloads_sql.DEFAULT_USAGE),
    (payloads.payload_key_profile, payloads_sql.KEY_PROFILE),
    (payloads.payload_type_inference, payloads_sql.INFERRED_TYPES),
    (payloads.draft_promotion_rules, payloads_sql.DRAFTED_RULES),
    (payloads.payload_drift_report, payloads_sql.DRIFTED_KEYS),
    (feeds.common_fields_union, feeds_sql.COMMON_FIELDS_OF_ALL_FEEDS),
    (feeds.stage_reconciliation, feeds_sql.DAILY_RECONCILIATION),
    (feeds.staging_file_audit, feeds_sql.AUDITED_FILES),
    (feeds.stranded_records_report, feeds_sql.STRANDED_RECORDS),
    (feeds.reject_reason_report, feeds_sql.REJECT_REASONS),
    (feeds.collector_gap_report, feeds_sql.COLLECTOR_GAPS),
    (feeds.forecast_hourly_volume, feeds_sql.HOURLY_FORECAST),
    (feeds.field_profile, feeds_sql.FIELD_PROFILE),
    (feeds.lobby_activity_daily, feeds_sql.LOBBY_ACTIVITY),
    (feeds.device_clock_skew, feeds_sql.CLOCK_OFFSETS),
    (feeds.session_chain_roots, feeds_sql.SESSION_ROOTS),
]


@pytest.mark.parametrize(
    ("query", "statement"),
    PLAN_SQL_PAIRS,
    ids=[query.__name__ for query, _ in PLAN_SQL_PAIRS],
)
def test_query_matches_sql(spark, data_dir, duck, query, statement):
    assert_matches_sql(query(spark, data_dir), duck, statement)
