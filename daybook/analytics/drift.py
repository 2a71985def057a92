"""Detect source data drift that row-level validation rules cannot catch."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.feeds import PLAYS, USERS
from daybook.functions.compare import most_frequent
from daybook.functions.times import hour_of_day, to_utc_date
from daybook.functions.totals import array_median
from daybook.operators.joins import lookup_join
from daybook.operators.validation import with_typed_columns
from daybook.runtime import materialize
from daybook.spec import Feed

_BASELINE_DAYS = 7
# A feature has drifted when its total variation distance exceeds this threshold plus twice the sampling noise.
_DRIFT_THRESHOLD = 0.05


def play_traits(bronze: DataFrame) -> DataFrame:
    """Return each Bronze play's snapshot date and bucketed features: duration, hour, lag and missing columns."""
    days_late = F.datediff("snapshot_date", to_utc_date("played_at_c"))
    features = {
        "minutes_played": _power_of_two_bucket(F.floor(F.col("ms_played_c") / 60_000)),
        "hour_of_day": hour_of_day("played_at_c"),
        "days_late": _power_of_two_bucket(days_late),
    }
    return _extract_features(bronze, PLAYS, features)


def user_traits(bronze: DataFrame) -> DataFrame:
    """Return each Bronze user row's snapshot date and features: country, plan and missing columns."""
    return _extract_features(
        bronze, USERS, {name: F.col(name) for name in USERS.tracked}
    )


def detect_feature_drift(features: DataFrame) -> DataFrame:
    """Compare each feature's distribution in each snapshot with a baseline from the preceding week.

    ``features`` has ``snapshot_date`` and one string column per feature. A bucket's baseline share is its median
    over that week, so one bad snapshot does not cause false positives later. ``distance`` is the total variation
    distance: the share of rows that would have to change bucket. ``noise`` is the expected distance between
    two samples of these sizes from the same distribution. The first snapshot has no baseline.
    """
    keys = ["snapshot_date", "trait"]
    bucket_counts = materialize(
        features.unpivot("snapshot_date", None, "trait", "bucket")
        .groupBy(*keys, "bucket")
        .count()
    )
    totals = bucket_counts.groupBy(*keys).agg(F.sum("count").alias("total"))
    sample_sizes = (
        _explode_baseline_days(totals)
        .groupBy(*keys)
        .agg(
            F.expr("sum(total) FILTER (WHERE age = 0) AS row_count"),
            F.expr("sum(total) FILTER (WHERE age > 0) AS baseline_rows"),
            F.expr("int(count_if(age > 0)) AS baseline_drops"),
        )
    )
    shares = (
        _explode_baseline_days(bucket_counts.join(totals, keys))
        .groupBy(*keys, "bucket")
        .agg(
            F.expr("sum(if(age = 0, count / total, 0)) AS own"),
            F.expr("collect_list(count / total) FILTER (WHERE age > 0) AS earlier"),
        )
    )

    baseline_share = array_median(
        F.expr("earlier || array_repeat(0D, baseline_drops - size(earlier))")
    )
    # Round so that floating-point error does not break ties between equal deltas.
    share_delta = F.expr("round(own - usual, 12)")
    mean_share = F.expr("(own + usual) / 2")
    variance = (
        mean_share * (1 - mean_share) * F.expr("1 / row_count + 1 / baseline_rows")
    )
    return (
        shares.join(sample_sizes.dropna(), keys)
        .withColumn("usual", baseline_share)
        .withColumns(
            {"gain": share_delta, "grown": F.when(share_delta > 0, F.col("bucket"))}
        )
        .groupBy(*keys, "row_count", "baseline_rows")
        .agg(
            (F.sum(F.abs("gain")) / 2).alias("distance"),
            F.sum(F.sqrt(variance / (2 * pi))).alias("noise"),
            most_frequent("grown", "gain").alias("most_grown"),
        )
        .withColumn(
            "drifted", F.col("distance") > _DRIFT_THRESHOLD + 2 * F.col("noise")
        )
    )


def find_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values in string ``columns`` that differ from a more frequent value only in case or surrounding spaces.

    String comparisons are exact, so each ``variant`` splits a group or fails to match in a join.
    """
    grouped_values = (
        df.unpivot([], columns, "column_name", "variant")
        .dropna()
        .groupBy("column_name", "variant")
    )
    variant_counts = materialize(
        grouped_values.agg(F.count("*").alias("variant_rows")).withColumn(
            "folded", F.lower(F.trim("variant"))
        )
    )
    join_keys = ["column_name", "folded"]
    canonical_values = (
        variant_counts.groupBy(*join_keys)
        .agg(
            most_frequent("variant", "variant_rows").alias("usual"),
            F.max("variant_rows").alias("usual_rows"),
            F.count("*").alias("spellings"),
        )
        .filter("spellings > 1")
    )
    joined = lookup_join(
        variant_counts, canonical_values, join_keys, "inner", spread_by=["variant"]
    )
    return joined.filter("variant <> usual").drop("folded", "spellings")


def _explode_baseline_days(df: DataFrame) -> DataFrame:
    """Emit each row for its own date and every later date whose baseline includes it, with the offset as ``age``."""
    exploded = df.withColumn("age", F.expr(f"explode(sequence(0, {_BASELINE_DAYS}))"))
    return exploded.withColumn("snapshot_date", F.date_add("snapshot_date", "age"))


def _extract_features(
    bronze: DataFrame, feed: Feed, features: Mapping[str, Column]
) -> DataFrame:
    missing = F.concat_ws(
        ", ", *(F.when(F.isnull(name), name) for name in feed.columns)
    )
    buckets = (
        F.coalesce(bucket.cast("string"), F.lit("(none)")).alias(name)
        for name, bucket in features.items()
    )
    return with_typed_columns(bronze, feed).select(
        "snapshot_date", *buckets, missing.alias("missing_columns")
    )


def _power_of_two_bucket(value: Column) -> Column:
    """Round an integer towards zero to a power-of-two bucket (0, 1, 2, 4, 8, ...), preserving its sign."""
    return (F.signum(value) * F.pow(2, F.length(F.bin(F.abs(value))) - 1)).cast(
        "bigint"
    )
