"""Listening reports built from the play facts and the user history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.analytics import listening, networks, versions
from daybook.feeds import PLAYS, USERS
from daybook.operators.validation import valid_rows
from daybook.queries.dataset import open_dataset
from daybook.runtime import create_scratch_folder
from daybook.sources.tables import DailyTable


def plays_with_user_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each play with the user's country and plan as of ``played_at``."""
    dataset = open_dataset(spark, data_dir)
    plays = dataset.facts().select(
        "snapshot_date", "play_id", "user_id", "played_at", "ms_played"
    )
    return listening.with_user_version(
        plays, dataset.segment_history(), landed=dataset.bronze(PLAYS)
    )


def orphan_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users with valid plays that match no user version, along with the reason."""
    dataset = open_dataset(spark, data_dir)
    return listening.find_unmatched_plays(
        dataset.facts(),
        dataset.history(),
        dataset.quarantine(USERS),
        landed=dataset.bronze(PLAYS),
    )


def daily_listening_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the plays, listeners and listening time per country and plan, partitioned by event date."""
    dataset = open_dataset(spark, data_dir)
    segments = listening.aggregate_listening_by_segment(
        dataset.facts(), dataset.segment_history(), landed=dataset.bronze(PLAYS)
    )
    path = (create_scratch_folder(spark, "report") / "listening_by_segment").path
    table = DailyTable(spark, path, segments.schema, "event_date")
    table.replace(segments)
    return table.read()


def restated_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize plays moved to another country or plan by late-arriving user changes, to find days to restate."""
    dataset = open_dataset(spark, data_dir)
    changes = versions.build_change_feed(dataset.kept_users(), USERS)
    return listening.compute_restatements(
        dataset.facts(), changes, landed=dataset.bronze(PLAYS)
    )


def top_content_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played titles per week and country, using the listener's country as of each play."""
    dataset = open_dataset(spark, data_dir)
    return listening.build_weekly_charts(
        dataset.facts(), dataset.segment_history(), landed=dataset.bronze(PLAYS)
    )


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known user's current country, plan and listening totals, including users with no plays."""
    dataset = open_dataset(spark, data_dir)
    return listening.summarize_users(dataset.facts(), dataset.history())


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's plays. A session ends after more than 30 minutes without a new play."""
    return listening.sessionize_plays(open_dataset(spark, data_dir).facts())


def concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which an account had overlapping plays, a sign of account sharing or duplicate logging."""
    return listening.compute_daily_concurrency(
        open_dataset(spark, data_dir).unique_plays()
    ).filter("peak > 1")


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each weekly sign-up cohort that is active in each subsequent week."""
    dataset = open_dataset(spark, data_dir)
    return listening.compute_cohort_retention(
        dataset.facts(), valid_rows(dataset.bronze(USERS), USERS)
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are linked, directly or transitively, by shared devices or email addresses."""
    dataset = open_dataset(spark, data_dir)
    return networks.group_linked_accounts(dataset.facts(), dataset.history())


def content_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank titles by PageRank over the transitions between consecutive plays."""
    return networks.compute_title_pagerank(open_dataset(spark, data_dir).facts())
