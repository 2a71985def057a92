"""Queries that run each step of the load to Silver in isolation, for inspecting intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.analytics.loads import union_with_label
from daybook.days import collect_distinct_days
from daybook.feeds import PLAYS, USERS
from daybook.functions.times import to_utc_date
from daybook.operators import history
from daybook.operators.facts import as_facts, earliest_events
from daybook.operators.validation import (
    is_rejected,
    reject_reason,
    rejected_rows,
    valid_rows,
    with_reject_reason,
    with_typed_columns,
)
from daybook.queries.dataset import open_dataset
from daybook.queries.workspace import FIRST_RUN, Workspace
from daybook.sources.drops import read_drops
from daybook.spec import CORRUPT_RECORD, Feed, Rule, positive, readable, required


def json_drop_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the play drops, returning the declared columns as strings and the raw text of corrupt records."""
    return _read_all_drops(Workspace(spark, data_dir), PLAYS).drop(
        "ingested_at", "source_file"
    )


def provenance_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion time, source file and snapshot date of each line in the user extracts."""
    raw_users = _read_all_drops(Workspace(spark, data_dir), USERS)
    return raw_users.select("user_id", "ingested_at", "source_file", "snapshot_date")


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Bronze users partitioned by snapshot date, then read only the latest partition."""
    workspace = Workspace(spark, data_dir)
    bronze = workspace.lake.bronze(USERS)
    days = workspace.archive.drops(USERS)
    bronze.replace(workspace.archive.bronze(USERS), days)
    return bronze.read(days[-1:]).drop(CORRUPT_RECORD)


def history_scan_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count versions and users before the history table exists (first run) and after it is written."""
    workspace = Workspace(spark, data_dir)
    history_by_run = {"first run": workspace.lake.history(USERS).read()}
    workspace.restore_history()
    history_by_run["later run"] = workspace.lake.history(USERS).read()
    count_exprs = ["count(*) AS versions", "count(DISTINCT user_id) AS users"]
    return union_with_label(
        {run: df.selectExpr(*count_exprs) for run, df in history_by_run.items()}, "run"
    )


def partition_replace_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bronze users after overwriting only the partitions covered by the resent extracts."""
    workspace = Workspace(spark, data_dir)
    bronze = workspace.lake.bronze(USERS)
    for batch in (workspace.archive.bronze(USERS), workspace.archive.resent(USERS)):
        bronze.replace(batch, collect_distinct_days(batch))
    return bronze.read().drop(CORRUPT_RECORD)


def table_replace_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored history, recompute its validity intervals and safely overwrite the table."""
    workspace = Workspace(spark, data_dir)
    workspace.restore_history()
    table = workspace.lake.history(USERS)
    table.rewrite(history.merge_history(table.read(), table.empty(), USERS))
    return table.read()


def cast_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed values of the three timestamps of each Bronze play."""
    timestamp_columns = [
        "played_at",
        "played_at_c",
        "created_at",
        "created_at_c",
        "updated_at",
        "updated_at_c",
    ]
    return with_typed_columns(_read_bronze(spark, data_dir, PLAYS), PLAYS).select(
        "snapshot_date", "play_id", *timestamp_columns
    )


def cast_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed duration of each Bronze play."""
    typed_plays = with_typed_columns(_read_bronze(spark, data_dir, PLAYS), PLAYS)
    return typed_plays.select("snapshot_date", "play_id", "ms_played", "ms_played_c")


def rule_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays with a missing ``play_id`` or ``user_id``."""
    return _find_failing_plays(
        spark, data_dir, required("play_id"), required("user_id")
    )


def rule_parseable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays whose ``played_at`` or ``ms_played`` is missing or cannot be parsed."""
    return _find_failing_plays(
        spark, data_dir, readable("played_at"), readable("ms_played")
    )


def rule_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays whose duration can be parsed but is not positive."""
    return _find_failing_plays(spark, data_dir, positive("ms_played"))


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Bronze play with all its reject reasons (empty for valid plays)."""
    return with_reject_reason(_read_bronze(spark, data_dir, PLAYS), PLAYS).select(
        "snapshot_date", "play_id", "reject_reason"
    )


def valid_quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Bronze user row once, labeled with its validation ``outcome``."""
    bronze = _read_bronze(spark, data_dir, USERS)
    rows_by_outcome = {
        "valid": valid_rows(bronze, USERS),
        "quarantined": rejected_rows(bronze, USERS),
    }
    projected = {
        outcome: df.select("snapshot_date", "user_id", "email")
        for outcome, df in rows_by_outcome.items()
    }
    return union_with_label(projected, "outcome")


def conform_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid plays conformed to the Silver schema, before deduplication."""
    return as_facts(_read_valid_rows(spark, data_dir, PLAYS), PLAYS)


def event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid play with its UTC event date."""
    valid_plays = _read_valid_rows(spark, data_dir, PLAYS)
    return valid_plays.select(
        "snapshot_date",
        "play_id",
        "played_at",
        to_utc_date("played_at").alias("event_date"),
    )


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid plays within each drop, keeping the earliest record."""
    return earliest_events(_read_valid_rows(spark, data_dir, PLAYS), PLAYS)


def version_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid user rows with ``valid_from`` set to ``updated_at``, falling back to ``created_at``."""
    versions = history.with_valid_from(_read_valid_rows(spark, data_dir, USERS), USERS)
    return versions.select(
        "snapshot_date", "user_id", "created_at", "updated_at", "valid_from"
    )


def dedup_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each extract to one row per user."""
    return history.kept_rows(_read_bronze(spark, data_dir, USERS), USERS)


def union_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored versions with those from the extracts, as input to the merge."""
    stored_history = open_dataset(spark, data_dir).stored_history()
    return history.pool_versions(stored_history, dedup_entities(spark, data_dir), USERS)


def dedup_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate versions across extracts, keeping the row from the latest extract."""
    return history.deduplicate_versions(dedup_entities(spark, data_dir), USERS)


def close_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version from the extracts with ``valid_to`` set to the user's next ``valid_from``."""
    return history.close_intervals(dedup_versions(spark, data_dir), USERS)


def flag_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval and ``is_current`` flag of each user version."""
    return (
        open_dataset(spark, data_dir)
        .history()
        .select("user_id", "valid_from", "valid_to", "is_current")
    )


def scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the SCD2 merge of the extracts into the stored history. Nothing is written."""
    stored_history = open_dataset(spark, data_dir).stored_history()
    return history.merge_history(stored_history, dedup_entities(spark, data_dir), USERS)


def _read_bronze(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return open_dataset(spark, data_dir).bronze(feed)


def _read_valid_rows(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return valid_rows(_read_bronze(spark, data_dir, feed), feed)


def _read_all_drops(workspace: Workspace, feed: Feed) -> DataFrame:
    return read_drops(
        workspace.lake.spark,
        feed,
        workspace.source(feed),
        workspace.restore_drops(feed),
        FIRST_RUN,
    )


def _find_failing_plays(spark: SparkSession, data_dir: str, *rules: Rule) -> DataFrame:
    rejected_plays = with_typed_columns(
        _read_bronze(spark, data_dir, PLAYS), PLAYS
    ).filter(is_rejected(rules))
    return rejected_plays.select(
        "snapshot_date", *PLAYS.columns, reject_reason(rules).alias("reject_reason")
    )
