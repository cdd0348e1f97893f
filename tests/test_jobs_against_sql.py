"""Tests that every job expressible in SQL matches its reference query on sample and edge-case tables."""

import os

import pytest

from tests.comparison import assert_matches_sql
from tests.odd_tables import split_tables
from weirline.jobs import (
    alerts,
    alerts_sql,
    clusters,
    clusters_sql,
    consumers,
    consumers_sql,
    dead_letters,
    dead_letters_sql,
    payloads,
    payloads_sql,
    routing,
    routing_sql,
    stores,
    stores_sql,
    topics,
    topics_sql,
    user_code,
    user_code_sql,
    windows,
    windows_sql,
)
from weirline.session import defaulting
from weirline.sources.tables import BATCH_BYTES_SETTING

REFERENCE_SQL_BY_JOB = {
    topics.send_receipt_report: topics_sql.SEND_RECEIPT_REPORT,
    topics.delivery_audit: topics_sql.DELIVERY_AUDIT,
    topics.multi_topic_read: topics_sql.MULTI_TOPIC_READ,
    topics.decode_topics: topics_sql.DECODE_TOPICS,
    topics.encode_topic: topics_sql.ENCODE_TOPIC,
    topics.archive_topic: topics_sql.ARCHIVE_TOPIC,
    topics.peek_metrics: topics_sql.PEEK_METRICS,
    topics.resent_record_filter: topics_sql.RESENT_RECORD_FILTER,
    topics.topic_listing: topics_sql.TOPIC_LISTING,
    topics.partition_load: topics_sql.PARTITION_LOAD,
    topics.group_by_key: topics_sql.GROUP_BY_KEY,
    topics.header_profile: topics_sql.HEADER_PROFILE,
    payloads.payload_validation: payloads_sql.PAYLOAD_VALIDATION,
    payloads.typed_payload_table: payloads_sql.TYPED_PAYLOAD_TABLE,
    payloads.payload_field_profile: payloads_sql.PAYLOAD_FIELD_PROFILE,
    payloads.flat_map_values: payloads_sql.FLAT_MAP_VALUES,
    payloads.unwrap_messages: payloads_sql.UNWRAP_MESSAGES,
    payloads.branch_first_match: payloads_sql.BRANCH_FIRST_MATCH,
    windows.suppressed_window_counts: windows_sql.SUPPRESSED_WINDOW_COUNTS,
    windows.closed_window_counts: windows_sql.CLOSED_WINDOW_COUNTS,
    windows.graced_window_counts: windows_sql.GRACED_WINDOW_COUNTS,
    windows.count_changelog: windows_sql.COUNT_CHANGELOG,
    windows.late_records: windows_sql.LATE_RECORDS,
    windows.resume_counts: windows_sql.RESUME_COUNTS,
    windows.shared_clock_window_counts: windows_sql.SHARED_CLOCK_WINDOW_COUNTS,
    windows.late_count_corrections: windows_sql.LATE_COUNT_CORRECTIONS,
    windows.grace_comparison: windows_sql.GRACE_COMPARISON,
    windows.table_to_window_counts: windows_sql.TABLE_TO_WINDOW_COUNTS,
    routing.classify_errors: routing_sql.CLASSIFY_ERRORS,
    routing.error_routing: routing_sql.ERROR_ROUTING,
    routing.poison_record_resume: routing_sql.POISON_RECORD_RESUME,
    routing.fail_fast_stop: routing_sql.FAIL_FAST_STOP,
    routing.retry_until_settled: routing_sql.RETRY_UNTIL_SETTLED,
    routing.retry_costs: routing_sql.RETRY_COSTS,
    routing.publish_route_monitor: routing_sql.PUBLISH_ROUTE_MONITOR,
    routing.failure_rate_windows: routing_sql.FAILURE_RATE_WINDOWS,
    routing.failures_by_ancestor: routing_sql.FAILURES_BY_ANCESTOR,
    dead_letters.dead_letter_monitor: dead_letters_sql.DEAD_LETTER_MONITOR,
    dead_letters.dead_letter_clusters: dead_letters_sql.DEAD_LETTER_CLUSTERS,
    dead_letters.dead_letter_redrive: dead_letters_sql.DEAD_LETTER_REDRIVE,
    dead_letters.replay_chains: dead_letters_sql.REPLAY_CHAINS,
    stores.state_upsert: stores_sql.STATE_UPSERT,
    stores.state_size: stores_sql.STATE_SIZE,
    stores.error_store: stores_sql.ERROR_STORE,
    stores.recovery_store: stores_sql.RECOVERY_STORE,
    stores.recovery_second_start: stores_sql.RECOVERY_SECOND_START,
    stores.recovered_results: stores_sql.RECOVERED_RESULTS,
    stores.rollback_audit: stores_sql.ROLLBACK_AUDIT,
    stores.restart_drains: stores_sql.RESTART_DRAINS,
    clusters.polled_error_clusters: clusters_sql.POLLED_ERROR_CLUSTERS,
    clusters.unbatch_polls: clusters_sql.UNBATCH_POLLS,
    clusters.cluster_sizes: clusters_sql.CLUSTER_SIZES,
    clusters.batch_sizes: clusters_sql.BATCH_SIZES,
    clusters.capped_clusters: clusters_sql.CAPPED_CLUSTERS,
    clusters.capped_polls: clusters_sql.CAPPED_POLLS,
    alerts.timer_tickets: alerts_sql.TIMER_TICKETS,
    alerts.silent_categories: alerts_sql.SILENT_CATEGORIES,
    alerts.count_spikes: alerts_sql.COUNT_SPIKES,
    consumers.group_offsets: consumers_sql.GROUP_OFFSETS,
    consumers.commit_rewinds: consumers_sql.COMMIT_REWINDS,
    consumers.consumer_lag: consumers_sql.CONSUMER_LAG,
    consumers.start_positions: consumers_sql.START_POSITIONS,
    consumers.offset_gaps: consumers_sql.OFFSET_GAPS,
    user_code.try_map_outcomes: user_code_sql.TRY_MAP_OUTCOMES,
    user_code.custom_call_routing: user_code_sql.CUSTOM_CALL_ROUTING,
    user_code.custom_transformer: user_code_sql.CUSTOM_TRANSFORMER,
    user_code.custom_value_transformer: user_code_sql.CUSTOM_VALUE_TRANSFORMER,
    user_code.custom_processor: user_code_sql.CUSTOM_PROCESSOR,
    user_code.custom_header_transformer: user_code_sql.CUSTOM_HEADER_TRANSFORMER,
    user_code.custom_record_action: user_code_sql.CUSTOM_RECORD_ACTION,
    user_code.custom_stage_chain: user_code_sql.CUSTOM_STAGE_CHAIN,
    user_code.custom_fold: user_code_sql.CUSTOM_FOLD,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert (
        assert_matches_sql(job(spark, data_dir), REFERENCE_SQL_BY_JOB[job], data_dir)
        > 0
    )


@pytest.mark.parametrize(
    "job",
    [
        clusters.cluster_sizes,
        routing.failure_rate_windows,
        stores.error_store,
        stores.state_size,
        topics.archive_topic,
        topics.multi_topic_read,
        topics.peek_metrics,
        windows.late_records,
    ],
)
def test_job_matches_reference_sql_across_micro_batches(spark, odd_dir, tmp_path, job):
    batch_bytes = os.path.getsize(f"{odd_dir}/input_records.parquet") // 2
    with defaulting(spark, {BATCH_BYTES_SETTING: str(batch_bytes)}):
        assert_matches_sql(
            job(spark, split_tables(odd_dir, tmp_path, 3)),
            REFERENCE_SQL_BY_JOB[job],
            odd_dir,
        )
