"""Queries over the SCD2 user history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.analytics import versions
from daybook.feeds import USERS
from daybook.operators import history
from daybook.operators.ordered import with_global_row_number
from daybook.queries.dataset import open_dataset

_HISTORY_COLUMNS = (
    "user_id",
    "email",
    "country",
    "plan_tier",
    "valid_from",
    "valid_to",
    "is_current",
)


def current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each user."""
    return history.current_versions(open_dataset(spark, data_dir).history()).drop(
        "valid_to", "is_current"
    )


def scd2_tracked_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an SCD2 history in which only a country or plan change starts a new version."""
    return history.collapse_untracked_changes(
        open_dataset(spark, data_dir).history(), USERS
    )


def history_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history with global row numbers, ordered by ``user_id`` and ``valid_from``."""
    user_history = open_dataset(spark, data_dir).history().select(*_HISTORY_COLUMNS)
    return with_global_row_number(user_history, ["user_id", "valid_from"], "line_no")


def late_dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user changes that arrived after their effective date, with their position in the history."""
    return versions.find_late_versions(
        open_dataset(spark, data_dir).kept_users(), USERS
    )


def extract_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change feed from the full extracts, including updates that the history overwrites in place."""
    return versions.build_change_feed(open_dataset(spark, data_dir).kept_users(), USERS)


def user_history_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the system-time history: each user's current version as of each drop, before later corrections."""
    return versions.build_system_time_history(
        open_dataset(spark, data_dir).kept_users(), USERS
    )


def history_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history, closing the current version of users who no longer appear in the extracts."""
    dataset = open_dataset(spark, data_dir)
    return versions.close_deleted_entities(
        dataset.history().select(*_HISTORY_COLUMNS),
        dataset.bronze(USERS),
        USERS,
        dataset.drops(USERS),
    )


def extract_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts added and removed in each extract, to distinguish truncated extracts from real closures."""
    dataset = open_dataset(spark, data_dir)
    return versions.compute_turnover(dataset.bronze(USERS), USERS, dataset.drops(USERS))


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate versions, gaps, overlaps and incorrect ``is_current`` flags in the stored user history."""
    return versions.find_integrity_violations(
        open_dataset(spark, data_dir).stored_history(), USERS
    )


def daily_user_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by country and plan as of the end of each day."""
    dataset = open_dataset(spark, data_dir)
    population = versions.compute_daily_population(
        dataset.history(), ["country", "plan_tier"], dataset.drops(USERS)
    )
    return population.withColumnRenamed("entities", "user_count")


def plan_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily upgrades, downgrades and other plan changes, with the average time on the previous plan."""
    transitions = versions.summarize_transitions(
        open_dataset(spark, data_dir).history(), USERS, "plan_tier"
    )
    return transitions.withColumnsRenamed(
        {"from_value": "from_tier", "to_value": "to_tier", "entities": "user_count"}
    )
