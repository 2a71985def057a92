"""Registry of the reports that can be run on a lake, keyed by name."""

from __future__ import annotations

from daybook.queries import arrivals, learning, listening, quality, users

LAKE_REPORTS = {
    report.__name__: report
    for report in (
        arrivals.rows_per_snapshot,
        arrivals.daily_event_counts,
        arrivals.late_events,
        arrivals.event_day_completeness,
        arrivals.estimate_final_daily_counts,
        quality.schema_contract,
        quality.quarantine_report,
        quality.sample_quarantine,
        quality.quarantine_resolution,
        quality.quarantine_salvage,
        quality.drop_reconciliation,
        quality.cast_failure_report,
        quality.duplicate_conflicts,
        quality.drop_volume_monitor,
        quality.distribution_drift,
        quality.spelling_variants,
        quality.approx_column_profile,
        quality.approx_hot_keys,
        quality.approx_play_quantiles,
        users.current_versions,
        users.scd2_tracked_changes,
        users.history_listing,
        users.late_dimension_changes,
        users.extract_change_feed,
        users.user_history_as_known,
        users.history_with_deletes,
        users.extract_turnover,
        users.history_integrity_audit,
        users.daily_user_base,
        users.plan_transitions,
        listening.plays_with_user_version,
        listening.orphan_plays,
        listening.daily_listening_by_segment,
        listening.restated_listening,
        listening.top_content_by_country,
        listening.user_activity_summary,
        listening.listening_sessions,
        listening.concurrent_plays,
        listening.signup_cohort_retention,
        listening.linked_accounts,
        listening.content_rank,
        learning.predict_inactive_users,
        learning.recommend_content,
        learning.listener_segments,
        learning.suspicious_listening,
        learning.suggest_quality_rules,
    )
}
