"""Play counts by arrival date and event date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.analytics import arrivals
from daybook.feeds import PLAYS
from daybook.queries.dataset import open_dataset


def rows_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts per snapshot date to verify a load."""
    return arrivals.count_plays_by(
        open_dataset(spark, data_dir).fact_keys(), "snapshot_date"
    )


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts per event date, so late-arriving plays are attributed to the day they occurred."""
    return arrivals.count_plays_by(open_dataset(spark, data_dir).facts(), "event_date")


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving plays, whose snapshot date is after their event date."""
    late_plays = arrivals.find_late_facts(open_dataset(spark, data_dir).facts())
    return late_plays.select(
        "snapshot_date",
        "play_id",
        "user_id",
        "played_at",
        "ms_played",
        "event_date",
        "days_late",
    )


def event_day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event date's cumulative play count by snapshot date, to assess when a day is complete."""
    return arrivals.compute_arrival_curves(open_dataset(spark, data_dir).facts())


def estimate_final_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the final play counts for the last seven days from historical arrival lag."""
    dataset = open_dataset(spark, data_dir)
    return arrivals.estimate_final_counts(dataset.facts(), dataset.drops(PLAYS))
