"""Late-arriving data reports that compare the event date of plays with their arrival date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.days import Day, day_literal


def _arrival_lag_days() -> Column:
    return F.datediff("snapshot_date", "event_date")


def count_plays_by(facts: DataFrame, *columns: str) -> DataFrame:
    return facts.groupBy(*columns).agg(F.count("*").alias("plays"))


def find_late_facts(facts: DataFrame) -> DataFrame:
    """Return facts that arrived after their event date, with the lag in ``days_late``."""
    return facts.withColumn("days_late", _arrival_lag_days()).filter("days_late > 0")


def compute_arrival_curves(facts: DataFrame) -> DataFrame:
    """Compute each event date's cumulative play count and share by snapshot date."""
    event_date_window = Window.partitionBy("event_date")
    cumulative_plays = F.sum("plays").over(event_date_window.orderBy("snapshot_date"))
    return count_plays_by(facts, "event_date", "snapshot_date").select(
        "event_date",
        "snapshot_date",
        _arrival_lag_days().alias("lag_days"),
        "plays",
        cumulative_plays.alias("plays_so_far"),
        (cumulative_plays / F.sum("plays").over(event_date_window)).alias(
            "share_so_far"
        ),
    )


def estimate_final_counts(
    facts: DataFrame, snapshot_dates: Sequence[Day], horizon: int = 7
) -> DataFrame:
    """Estimate final play counts for the last ``horizon`` event dates, accounting for late arrivals.

    A date is mature if ``snapshot_dates`` spans it and the following ``horizon`` days. Mature dates give the
    expected completeness at each lag, and each recent date's observed count is divided by that ratio.
    """
    earliest = day_literal(min(snapshot_dates, default=None))
    latest = day_literal(max(snapshot_dates, default=None))
    play_counts = count_plays_by(facts, "event_date", "snapshot_date").select(
        F.datediff(latest, "event_date").alias("age"),
        _arrival_lag_days().alias("lag"),
        (
            F.col("event_date").between(earliest, F.date_sub(latest, horizon))
            & (_arrival_lag_days() <= horizon)
        ).alias("mature"),
        "plays",
    )

    def sum_plays_where(condition: str) -> Column:
        return F.expr(f"coalesce(sum(plays) FILTER (WHERE {condition}), 0)")

    def build_day_stats(age: int) -> Column:
        return F.struct(
            F.date_sub(latest, age).alias("event_date"),
            sum_plays_where(f"age = {age}").alias("observed"),
            F.try_divide(
                sum_plays_where(f"mature AND lag <= {age}"), sum_plays_where("mature")
            ).alias("completeness"),
        )

    daily_stats = play_counts.agg(
        F.array(*map(build_day_stats, range(horizon))).alias("days")
    ).select(F.inline("days"))
    return daily_stats.filter("event_date IS NOT NULL").withColumn(
        "estimated", F.try_divide("observed", "completeness")
    )
