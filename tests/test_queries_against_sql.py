"""Tests that every query expressible in SQL returns the same rows as its reference SQL."""

import pytest

from daybook.queries import (
    arrivals,
    arrivals_sql,
    listening,
    listening_sql,
    loading,
    loading_sql,
    quality,
    quality_sql,
    recovery,
    recovery_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
    users,
    users_sql,
)
from tests.helpers import assert_matches_sql

REFERENCE_SQL = {
    loading.ingest_events: loading_sql.PLAY_LAYER_SUMMARY,
    loading.ingest_daily_drops: loading_sql.LAYER_COUNTS,
    loading.land_bronze: loading_sql.LANDED_COUNTS,
    loading.refine_plays: loading_sql.SILVER_PLAYS,
    loading.refine_users: loading_sql.SILVER_USERS,
    loading.refine_facts: loading_sql.RESENT_FACTS,
    loading.refine_dimension: loading_sql.RESENT_HISTORY,
    loading.merge_user_history: loading_sql.MERGED_HISTORY,
    loading.quarantine_plays: loading_sql.QUARANTINED_PLAYS,
    loading.quarantine_users: loading_sql.QUARANTINED_USERS,
    loading.quarantine_sink: loading_sql.QUARANTINE_FROM_LINES,
    loading.backfill: loading_sql.LAYER_COUNTS,
    loading.export_json_drops: loading_sql.EXPORTED_PLAYS,
    loading.json_drop_export: loading_sql.EXPORTED_USERS,
    loading.evolve_bronze_schema: loading_sql.ROWS_BY_APP_VERSION,
    recovery.idempotent_rerun: recovery_sql.RERUN_DIFFERENCES,
    recovery.replace_corrected_plays: recovery_sql.LAYERS_AFTER_CORRECTION,
    recovery.stale_layer_audit: recovery_sql.LAYER_CONSISTENCY,
    recovery.strict_contract_gate: recovery_sql.SCHEMA_CHECK_RESULTS,
    recovery.merge_corrected_users: recovery_sql.HISTORY_WITH_CORRECTIONS,
    recovery.rebuild_user_history: recovery_sql.REBUILT_HISTORY,
    recovery.replay_quarantine: recovery_sql.FACTS_WITH_ZERO_DURATIONS,
    recovery.resume_plays_ingest: recovery_sql.LAYERS_AFTER_RESUME,
    recovery.recover_user_history: loading_sql.SILVER_USERS,
    upkeep.dedup_across_drops: upkeep_sql.UNIQUE_PLAYS,
    upkeep.incremental_daily_totals: upkeep_sql.DAILY_TITLE_TOTALS,
    upkeep.compact_by_event_date: upkeep_sql.EVENT_DAY_CONTENTS,
    upkeep.propagate_corrections: upkeep_sql.CORRECTED_SEGMENTED_PLAYS,
    upkeep.load_star_schema: upkeep_sql.PLAYS_BY_USER_KEY,
    upkeep.purge_closed_accounts: upkeep_sql.PURGE_COUNTS,
    quality.schema_contract: quality_sql.COLUMN_COMPLETENESS,
    quality.quarantine_report: quality_sql.REJECT_REASON_COUNTS,
    quality.quarantine_resolution: quality_sql.REJECTED_PLAY_OUTCOMES,
    quality.quarantine_salvage: quality_sql.RECOVERABLE_PLAYS,
    quality.drop_reconciliation: quality_sql.RECONCILIATION,
    quality.cast_failure_report: quality_sql.CAST_FAILURES,
    quality.duplicate_conflicts: quality_sql.CONFLICTING_DUPLICATES,
    quality.drop_volume_monitor: quality_sql.DROP_VOLUMES,
    quality.distribution_drift: quality_sql.FEATURE_DRIFT,
    quality.spelling_variants: quality_sql.SPELLING_VARIANTS,
    quality.approx_hot_keys: quality_sql.HOT_KEYS,
    quality.schema_drift_report: quality_sql.JSON_FIELD_PROFILE,
    quality.source_file_audit: quality_sql.FILE_AUDIT,
    quality.corrected_drop_diff: quality_sql.FACT_CHANGES,
    arrivals.rows_per_snapshot: arrivals_sql.PLAYS_PER_DROP,
    arrivals.daily_event_counts: arrivals_sql.PLAYS_PER_EVENT_DAY,
    arrivals.late_events: arrivals_sql.LATE_PLAYS,
    arrivals.event_day_completeness: arrivals_sql.ARRIVAL_CURVES,
    arrivals.estimate_final_daily_counts: arrivals_sql.FINAL_COUNT_ESTIMATES,
    users.current_versions: users_sql.CURRENT_VERSIONS,
    users.scd2_tracked_changes: users_sql.TRACKED_HISTORY,
    users.history_listing: users_sql.HISTORY_LISTING,
    users.late_dimension_changes: users_sql.LATE_VERSIONS,
    users.extract_change_feed: users_sql.CHANGE_FEED,
    users.user_history_as_known: users_sql.KNOWN_STATES,
    users.history_with_deletes: users_sql.HISTORY_WITH_DELETES,
    users.extract_turnover: users_sql.TURNOVER,
    users.history_integrity_audit: users_sql.INTEGRITY_VIOLATIONS,
    users.daily_user_base: users_sql.DAILY_USER_BASE,
    users.plan_transitions: users_sql.PLAN_TRANSITIONS,
    listening.plays_with_user_version: listening_sql.PLAYS_WITH_VERSION,
    listening.orphan_plays: listening_sql.UNMATCHED_PLAYS,
    listening.daily_listening_by_segment: listening_sql.LISTENING_BY_SEGMENT,
    listening.restated_listening: listening_sql.RESTATEMENTS,
    listening.top_content_by_country: listening_sql.WEEKLY_CHARTS,
    listening.user_activity_summary: listening_sql.USER_SUMMARIES,
    listening.listening_sessions: listening_sql.SESSIONS,
    listening.concurrent_plays: listening_sql.CONCURRENT_PLAYS,
    listening.signup_cohort_retention: listening_sql.COHORT_RETENTION,
    streams.stream_refine_plays: loading_sql.SILVER_PLAYS,
    streams.stream_user_history: loading_sql.SILVER_USERS,
    streams.stream_daily_event_counts: streams_sql.DAILY_COUNTS,
    streams.stream_hourly_with_cutoff: streams_sql.HOURLY_TRAFFIC,
    streams.stream_quarantine_monitor: streams_sql.REJECT_RATES,
    streams.stream_enrich_plays: streams_sql.ENRICHED_PLAYS,
    streams.stream_listening_sessions: streams_sql.LIVE_SESSIONS,
    steps.json_drop_scan: steps_sql.SCANNED_PLAY_LINES,
    steps.snapshot_scan: steps_sql.LATEST_EXTRACT,
    steps.history_scan_or_empty: steps_sql.HISTORY_SIZES,
    steps.partition_replace_sink: steps_sql.REPLACED_EXTRACTS,
    steps.table_replace_sink: steps_sql.REPAIRED_HISTORY,
    steps.cast_timestamps: steps_sql.PARSED_TIMES,
    steps.cast_integers: steps_sql.PARSED_DURATIONS,
    steps.rule_required: steps_sql.PLAYS_WITHOUT_IDS,
    steps.rule_parseable: steps_sql.UNPARSEABLE_PLAYS,
    steps.rule_range: steps_sql.PLAYS_OUT_OF_RANGE,
    steps.reject_reasons: steps_sql.PLAY_VALIDATION_RESULTS,
    steps.valid_quarantine_split: steps_sql.USER_VALIDATION_RESULTS,
    steps.conform_fact: steps_sql.CONFORMED_PLAYS,
    steps.event_date: steps_sql.EVENT_DATES,
    steps.dedup_events: steps_sql.DEDUPLICATED_EVENTS,
    steps.version_timestamp: steps_sql.VERSION_STARTS,
    steps.dedup_entities: steps_sql.DEDUPLICATED_ENTITIES,
    steps.union_versions: steps_sql.UNIONED_VERSIONS,
    steps.dedup_versions: steps_sql.DEDUPLICATED_VERSIONS,
    steps.close_intervals: steps_sql.CLOSED_VERSIONS,
    steps.flag_current: steps_sql.CURRENT_FLAGS,
    steps.scd2_merge: loading_sql.MERGED_HISTORY,
}

REFERENCE_SQL_WITHOUT_FILE_PATH = {
    loading.ingest_plays: loading_sql.FACTS_FROM_LINES,
    loading.ingest_users: loading_sql.HISTORY_FROM_LINES,
    loading.ingest_dimension: loading_sql.MERGED_HISTORY_FROM_LINES,
    loading.land_plays: loading_sql.BRONZE_FROM_PLAY_LINES,
    loading.land_users: loading_sql.BRONZE_FROM_USER_LINES,
    loading.backfill_plays: loading_sql.FACTS_FROM_LINES,
    loading.backfill_users: loading_sql.MERGED_HISTORY_FROM_LINES,
    recovery.rerun_plays_drop: recovery_sql.FACTS_AFTER_RERUN,
    recovery.rerun_users_drop: recovery_sql.HISTORY_AFTER_RERUN,
    streams.stream_land_plays: loading_sql.BRONZE_FROM_PLAY_LINES,
    steps.provenance_stamp: steps_sql.USER_LINES_WITH_PROVENANCE,
}


def query_name(query):
    return query.__name__


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=query_name)
def test_query_matches_reference_sql(spark, archive_dir, query):
    assert_matches_sql(query(spark, archive_dir), REFERENCE_SQL[query], archive_dir)


@pytest.mark.parametrize("query", REFERENCE_SQL_WITHOUT_FILE_PATH, ids=query_name)
def test_file_query_matches_reference_sql_and_source_file_contains_snapshot_date(
    spark, archive_dir, query
):
    result_df = query(spark, archive_dir)
    assert_matches_sql(
        result_df.drop("source_file"),
        REFERENCE_SQL_WITHOUT_FILE_PATH[query],
        archive_dir,
    )
    ingested_df = result_df.filter("ingested_at >= TIMESTAMP'2025-11-07 02:00:00Z'")
    assert ingested_df.filter(
        "contains(source_file, string(snapshot_date)) IS NOT TRUE"
    ).isEmpty()
