"""Abuse scoring for accounts whose plays pass validation but look automated."""

from __future__ import annotations

from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.analytics.listening import compute_daily_concurrency
from daybook.functions.times import HOUR_SECONDS, time_bucket
from daybook.runtime import materialize

# Signal name -> (reason, minimum threshold). Values up to the minimum threshold are always considered normal.
SIGNALS = {
    "peak_active_hours": ("listens day and night", 10.0),
    "peak_daily_plays": ("very many plays", 200.0),
    "peak_parallel_plays": ("many plays at once", 2.0),
    "endless_share": ("plays of absurd length", 0.05),
    "devices": ("many devices", 6.0),
    "top_title_share": ("one title on repeat", 0.3),
    "top_duration_share": ("plays of one length", 0.3),
    "barely_counted_share": ("stops as soon as a play counts", 0.2),
    "countries": ("hops between countries", 3.0),
}
ALERT_SCORE = 0.5

# Plays typically earn royalties from 30 seconds on, so streaming farms stop just after that.
_BORDERLINE_PLAY_RANGE_MS = (30_000, 35_000)
# No title is this long. One such play suggests a stuck timer, but many indicate fabricated listening time.
_EXCESSIVE_DURATION_MS = 12 * HOUR_SECONDS * 1000
# Smoothing term added to each share's denominator, so that a handful of plays cannot trigger a signal.
_PRIOR_PLAYS = 20
# Likewise, added to the account count when computing the number of outlier accounts.
_PRIOR_ACCOUNTS = 20
_UNUSUAL_SHARE = 0.1
_UNREGISTERED_EVIDENCE = 0.2


def compute_account_signals(plays: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per listener with their ``plays`` count, all abuse signals and a ``registered`` flag."""
    dimensions = {
        "hour": time_bucket("played_at", HOUR_SECONDS),
        "title": F.col("content_id"),
        "device": F.col("device_id"),
        "seconds": F.expr("ms_played div 1000"),
    }
    # Grouping sets count each user's plays by every dimension in one pass. Each output row sets only one dimension.
    play_counts = (
        plays.withColumns(dimensions)
        .groupingSets(
            [("user_id", dimension) for dimension in dimensions], "user_id", *dimensions
        )
        .agg(
            F.count("*").alias("plays"),
            F.count_if(F.col("ms_played") > _EXCESSIVE_DURATION_MS).alias("endless"),
            F.count_if(F.col("ms_played").between(*_BORDERLINE_PLAY_RANGE_MS)).alias(
                "barely_counted"
            ),
        )
    )
    daily_stats = play_counts.groupBy("user_id", F.floor(F.col("hour") / 24)).agg(
        F.expr("count(hour) AS active_hours"),
        F.expr("sum(plays) FILTER (WHERE hour IS NOT NULL) AS day_plays"),
        F.expr("sum(barely_counted) FILTER (WHERE hour IS NOT NULL) AS barely_counted"),
        F.expr("sum(endless) FILTER (WHERE hour IS NOT NULL) AS endless"),
        F.expr("count(device) AS devices"),
        F.expr("max(if(title IS NULL, 0, plays)) AS top_title"),
        F.expr("max(if(seconds IS NULL, 0, plays)) AS top_duration"),
    )
    smoothed_plays = f"(sum(day_plays) + {_PRIOR_PLAYS})"
    user_stats = daily_stats.groupBy("user_id").agg(
        F.expr("sum(day_plays) AS plays"),
        F.expr("max(active_hours) AS peak_active_hours"),
        F.expr("max(day_plays) AS peak_daily_plays"),
        F.expr(f"sum(endless) / {smoothed_plays} AS endless_share"),
        F.expr("sum(devices) AS devices"),
        F.expr(f"max(top_title) / {smoothed_plays} AS top_title_share"),
        F.expr(f"max(top_duration) / {smoothed_plays} AS top_duration_share"),
        F.expr(f"sum(barely_counted) / {smoothed_plays} AS barely_counted_share"),
    )
    accounts = history.groupBy("user_id").agg(
        F.expr("count(DISTINCT nullif(upper(trim(country)), '')) AS countries")
    )
    concurrency = (
        compute_daily_concurrency(plays)
        .groupBy("user_id")
        .agg(F.max("peak").alias("peak_parallel_plays"))
    )
    joined = user_stats.join(concurrency, "user_id").join(accounts, "user_id", "left")
    return joined.withColumn("registered", F.isnotnull("countries")).fillna(
        {"countries": 0}
    )


def score_accounts(plays: DataFrame, history: DataFrame) -> DataFrame:
    """Return each listener's abuse ``score`` from 0 to 1, its ``reasons`` and the underlying signals.

    A signal's threshold is roughly its 90th percentile across accounts, or its minimum threshold if that is higher.
    Twice the threshold gives evidence of 0.5, and ten times gives 0.9. Evidence is combined as independent
    probabilities (noisy-OR), so several weak signals can flag an account as ``suspicious``.
    """
    signals = materialize(compute_account_signals(plays, history))
    quantile = 1 - _UNUSUAL_SHARE * (1 + _PRIOR_ACCOUNTS / max(signals.count(), 1))
    percentile_exprs = (
        F.percentile_approx(name, max(quantile, 0.0)).alias(name) for name in SIGNALS
    )
    percentiles = signals.filter(F.lit(quantile > 0)).agg(*percentile_exprs).first()
    evidence = {}
    for name, (reason, min_threshold) in SIGNALS.items():
        threshold = max(min_threshold, percentiles[name] or 0)
        evidence[reason] = F.expr(f"1 - {threshold}D / greatest({name}, {threshold}D)")
    evidence["not in any extract"] = F.when(F.col("registered"), 0.0).otherwise(
        _UNREGISTERED_EVIDENCE
    )

    score = 1 - prod(1 - strength for strength in evidence.values())
    reasons = F.concat_ws(
        ", ", *(F.when(strength > 0, reason) for reason, strength in evidence.items())
    )
    score_cols = [
        score.alias("score"),
        (score >= ALERT_SCORE).alias("suspicious"),
        reasons.alias("reasons"),
    ]
    return signals.select("user_id", *score_cols, "plays", *SIGNALS, "registered")
