"""Listening metrics built from Silver plays and the user history.

The optional ``landed`` argument holds the raw plays that the facts derive from. When it is given, hot keys (shared
accounts) are detected from its ``user_id`` column alone, which avoids recomputing the facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.compare import most_frequent
from daybook.functions.times import to_utc_date, week_start
from daybook.functions.totals import safe_sum
from daybook.operators.dedup import top_per_key
from daybook.operators.history import current_versions
from daybook.operators.joins import lookup_join, join_version_as_of
from daybook.operators.ordered import with_running_total
from daybook.operators.sessions import sessionize
from daybook.runtime import materialize_for_broadcast

# Duration cap: exceeds the span of all four-digit years without overflowing a play's end timestamp.
_OPEN_ENDED_MS = 10**15


def with_user_version(
    plays: DataFrame,
    history: DataFrame,
    spread_by: Column | str = "play_id",
    landed: DataFrame | None = None,
) -> DataFrame:
    """Add the user's ``valid_from``, ``country`` and ``plan_tier`` as of each play's start time."""
    return join_version_as_of(
        plays,
        history,
        ["user_id"],
        "played_at",
        ["country", "plan_tier"],
        [spread_by],
        landed,
    )


def find_unmatched_plays(
    facts: DataFrame,
    history: DataFrame,
    rejected_users: DataFrame,
    landed: DataFrame | None = None,
) -> DataFrame:
    """Summarize each user's plays that have no matching user version, with the reason in ``problem``."""
    user_records = history.select("user_id", "valid_from").unionByName(
        rejected_users.select("user_id"), allowMissingColumns=True
    )
    reason = F.expr(
        "if(min(valid_from) IS NULL, 'quarantined user', 'before first version')"
    )
    known_users = user_records.groupBy("user_id").agg(
        F.min("valid_from").alias("covered_from"), reason.alias("problem")
    )
    plays = lookup_join(
        facts,
        materialize_for_broadcast(known_users),
        ["user_id"],
        "left",
        spread_by=["play_id"],
        counted_in=landed,
    )
    return (
        plays.filter("covered_from IS NULL OR played_at < covered_from")
        .fillna({"problem": "unknown user"})
        .groupBy("user_id", "problem")
        .agg(
            F.count("*").alias("plays"),
            F.min("played_at").alias("first_played_at"),
            F.max("played_at").alias("last_played_at"),
        )
    )


def aggregate_listening_by_segment(
    facts: DataFrame, history: DataFrame, landed: DataFrame | None = None
) -> DataFrame:
    """Aggregate plays, exact distinct listeners and listening time by event date and country and plan at play time."""
    return (
        with_user_version(facts, history, landed=landed)
        .groupBy("event_date", "country", "plan_tier")
        .agg(
            F.count("*").alias("plays"),
            F.count_distinct("user_id").alias("listeners"),
            safe_sum("ms_played").alias("total_ms"),
        )
    )


def compute_restatements(
    facts: DataFrame, changes: DataFrame, landed: DataFrame | None = None
) -> DataFrame:
    """Aggregate, per event date, the plays that late-arriving user changes reassigned to another country or plan.

    ``changes`` is the user change feed. The ``reported_`` columns hold the values known when the play's own
    snapshot was loaded; ``country`` and ``plan_tier`` hold the restated values.
    """
    # A user has at most one change per snapshot, which bounds the size of the collected list.
    change = F.struct(
        "valid_from", "snapshot_date", F.struct("country", "plan_tier").alias("segment")
    )
    user_changes = materialize_for_broadcast(
        changes.groupBy("user_id").agg(F.collect_list(change).alias("changes"))
    )
    segment_as_of_sql = "array_max(filter(changes, change -> change.valid_from <= played_at AND {})).segment"
    enriched = lookup_join(
        facts,
        user_changes,
        ["user_id"],
        "inner",
        spread_by=["play_id"],
        counted_in=landed,
    ).withColumns(
        {
            "reported": F.expr(
                segment_as_of_sql.format("change.snapshot_date <= snapshot_date")
            ),
            "final": F.expr(segment_as_of_sql.format("true")),
        }
    )
    return (
        enriched.filter(
            "NOT (reported.country <=> final.country AND reported.plan_tier <=> final.plan_tier)"
        )
        .groupBy(
            "event_date",
            F.col("reported.country").alias("reported_country"),
            F.col("reported.plan_tier").alias("reported_plan_tier"),
            F.col("final.country").alias("country"),
            F.col("final.plan_tier").alias("plan_tier"),
        )
        .agg(F.count("*").alias("plays"), safe_sum("ms_played").alias("total_ms"))
    )


def build_weekly_charts(
    facts: DataFrame,
    history: DataFrame,
    top_n: int = 10,
    landed: DataFrame | None = None,
) -> DataFrame:
    """Return the ``top_n`` most played titles per week and listener country at play time."""
    chart_keys = ["week_start", "country"]
    title_counts = (
        with_user_version(
            facts.filter("content_id IS NOT NULL"), history, landed=landed
        )
        .groupBy(week_start("event_date").alias("week_start"), "country", "content_id")
        .agg(
            F.count("*").alias("plays"), F.count_distinct("user_id").alias("listeners")
        )
    )
    ranked = top_per_key(
        title_counts, chart_keys, ["plays DESC", "content_id"], top_n, rank="chart_rank"
    )
    return ranked.select(*chart_keys, "chart_rank", "content_id", "plays", "listeners")


def summarize_users(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Return each known user's current country, plan and listening totals. Users without plays get zero totals."""
    # Count each user's plays by title and by date in one pass. Only the per-date rows have an event_date.
    play_counts = facts.groupingSets(
        [("user_id", "content_id"), ("user_id", "event_date")],
        "user_id",
        "content_id",
        "event_date",
    ).agg(
        F.count("*").alias("plays"),
        safe_sum("ms_played").alias("ms"),
        F.max("played_at").alias("last"),
    )
    totals = play_counts.groupBy("user_id").agg(
        F.expr("sum(plays) FILTER (WHERE event_date IS NOT NULL) AS plays"),
        safe_sum(F.expr("if(event_date IS NULL, 0, ms)")).alias("total_ms"),
        F.count("event_date").alias("active_days"),
        F.count("content_id").alias("titles"),
        F.max("last").alias("last_played_at"),
        most_frequent("content_id", "plays").alias("top_content_id"),
    )
    users = current_versions(history).select("user_id", "country", "plan_tier")
    joined = users.join(totals, "user_id", "left").withColumn(
        "total_ms", F.expr("if(plays IS NULL, 0, total_ms)")
    )
    return joined.fillna(0, ["plays", "active_days", "titles"])


def sessionize_plays(facts: DataFrame) -> DataFrame:
    """Sessionize each user's plays across snapshots and dates, aggregating plays, listening time and devices."""
    sums = {"plays": F.lit(1), "total_ms": F.col("ms_played")}
    return sessionize(facts, sums, distinct=("devices", "device_id"))


def compute_daily_concurrency(plays: DataFrame) -> DataFrame:
    """Compute peak concurrency and the number of plays that started during another play, per user and event date.

    A sweep line avoids pairwise comparisons: the running total of starts minus ends gives the number of
    active plays at each start time.
    """
    end_time_sql = f"timestamp_micros(unix_micros(played_at) + least(ms_played, {_OPEN_ENDED_MS}) * 1000)"
    deltas = (
        plays.selectExpr(
            "user_id",
            f"stack(2, played_at, true, {end_time_sql}, false) AS (instant, is_start)",
        )
        .groupBy("user_id", "instant")
        .agg(
            F.expr("count_if(is_start) AS starts"),
            F.expr("count_if(NOT is_start) AS ends"),
        )
        .withColumn("change", F.expr("starts - ends"))
    )
    concurrency = with_running_total(
        deltas, ["user_id"], "instant", "change", total="running"
    ).filter("starts > 0")
    return concurrency.groupBy(
        "user_id", to_utc_date("instant").alias("event_date")
    ).agg(
        F.max("running").alias("peak"),
        F.expr("sum(if(running > 1, starts, 0)) AS overlapping_plays"),
        F.sum("starts").alias("plays"),
    )


def compute_cohort_retention(facts: DataFrame, valid_users: DataFrame) -> DataFrame:
    """Compute the share of each weekly sign-up cohort that listened in each week since sign-up."""
    user_cohorts = (
        valid_users.filter("created_at IS NOT NULL")
        .groupBy("user_id")
        .agg(week_start(to_utc_date(F.min("created_at"))).alias("cohort_week"))
    )
    active_weeks = facts.select(
        "user_id", week_start("event_date").alias("week")
    ).distinct()
    active_counts = (
        active_weeks.join(user_cohorts, "user_id")
        .filter("week >= cohort_week")
        .groupBy(
            "cohort_week",
            F.expr("cast(datediff(week, cohort_week) / 7 AS int)").alias("week_no"),
        )
        .agg(F.count("*").alias("active_users"))
    )
    cohort_sizes = user_cohorts.groupBy("cohort_week").agg(
        F.count("*").alias("cohort_size")
    )
    return active_counts.join(cohort_sizes, "cohort_week").withColumn(
        "retention", F.expr("active_users / cohort_size")
    )
