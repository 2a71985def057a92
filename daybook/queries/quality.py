"""Data quality reports for the source feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.analytics import drift, quality, raw_lines, salvage, sketches
from daybook.days import collect_distinct_days, in_days
from daybook.feeds import FEEDS, PLAYS, USERS
from daybook.operators.facts import build_facts
from daybook.queries.dataset import (
    ArchiveDataset,
    union_feed_reports,
    open_dataset,
    without_provenance,
)


def schema_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail unless Bronze has the declared columns, then report column completeness per snapshot date."""
    dataset = open_dataset(spark, data_dir)
    for feed in FEEDS:
        dataset.check_bronze_schema(feed)
    return union_feed_reports(
        spark,
        lambda feed: quality.compute_column_completeness(dataset.bronze(feed), feed),
    )


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows rejected by each validation rule, per feed and snapshot date."""
    dataset = open_dataset(spark, data_dir)
    return union_feed_reports(
        spark, lambda feed: quality.count_rejection_reasons(dataset.quarantine(feed))
    )


def sample_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of up to 20 rejected plays per snapshot date and set of reasons."""
    return quality.quarantine_sample(
        open_dataset(spark, data_dir).quarantine(PLAYS), PLAYS
    )


def quarantine_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify quarantined plays by whether a valid record with the same key reached Silver."""
    return quality.classify_rejected_keys(
        open_dataset(spark, data_dir).bronze(PLAYS), PLAYS
    )


def quarantine_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected plays with recoverable timestamp or duration format errors, and their repaired values."""
    return salvage.find_repairable_plays(
        open_dataset(spark, data_dir).quarantine(PLAYS)
    )


def drop_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Bronze row counts with retained, rejected and duplicate counts, per feed and snapshot date."""
    dataset = open_dataset(spark, data_dir)
    return union_feed_reports(
        spark, lambda feed: quality.reconcile_row_counts(dataset.bronze(feed), feed)
    )


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and cast failures in every typed column, including those that no validation rule rejects."""
    dataset = open_dataset(spark, data_dir)
    return union_feed_reports(
        spark, lambda feed: quality.summarize_cast_failures(dataset.bronze(feed), feed)
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate play IDs within each snapshot date and report whether their values conflict."""
    return quality.find_conflicting_duplicates(
        open_dataset(spark, data_dir).bronze(PLAYS)
    )


def drop_volume_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing, low-volume and high-volume drops in both feeds for redelivery or backfill."""
    dataset = open_dataset(spark, data_dir)
    return union_feed_reports(
        spark, lambda feed: quality.check_daily_volumes(dataset.bronze(feed))
    )


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in durations, hours, delays, countries, plans and null patterns against the prior week."""
    dataset = open_dataset(spark, data_dir)
    feature_extractors = {PLAYS.name: drift.play_traits, USERS.name: drift.user_traits}
    return union_feed_reports(
        spark,
        lambda feed: drift.detect_feature_drift(
            feature_extractors[feed.name](dataset.bronze(feed))
        ),
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user IDs and attributes that differ from a more frequent value only in case or surrounding spaces."""
    return drift.find_spelling_variants(
        open_dataset(spark, data_dir).bronze(USERS), [*USERS.key, *USERS.attributes]
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, empty strings, max length and approximate cardinality per source column and snapshot date."""
    dataset = open_dataset(spark, data_dir)
    return union_feed_reports(
        spark, lambda feed: sketches.profile_columns(dataset.bronze(feed), feed)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs present in at least 0.1% of raw plays, to detect shared accounts, popular content and retry storms."""
    id_columns = ["play_id", "user_id", "content_id", "device_id"]
    return sketches.find_frequent_values(
        open_dataset(spark, data_dir).bronze(PLAYS), id_columns
    )


def approx_play_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate play duration and recording delay quantiles per snapshot date, to detect drift and set thresholds."""
    return sketches.estimate_play_quantiles(open_dataset(spark, data_dir).facts())


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types in the raw JSON, including those that ingestion would silently ignore."""
    archive = ArchiveDataset(spark, data_dir)
    return union_feed_reports(
        spark, lambda feed: raw_lines.profile_json_fields(archive.lines(feed), feed)
    )


def source_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report corrupt and rejected play lines by source file."""
    return raw_lines.audit_files(ArchiveDataset(spark, data_dir).lines(PLAYS), PLAYS)


def corrected_drop_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the facts that the resent plays would add, remove or change."""
    archive = ArchiveDataset(spark, data_dir)
    resent_df = archive.resent(PLAYS)
    original_df = archive.bronze(PLAYS).filter(
        in_days(collect_distinct_days(resent_df))
    )
    old_facts_df, new_facts_df = (
        build_facts(without_provenance(df), PLAYS) for df in (original_df, resent_df)
    )
    changes_df = quality.diff_facts(old_facts_df, new_facts_df, PLAYS)
    return changes_df.selectExpr(
        "*", "old.ms_played AS old_ms", "new.ms_played AS new_ms"
    ).drop("old", "new")
