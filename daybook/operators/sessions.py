"""Sessionization: group an account's consecutive plays that start at most 30 minutes apart.

A shared account is continuously active, so one session can hold a large share of all plays. To limit skew, plays
are pre-aggregated into 30-minute slots, which never span sessions. Only the slots, at most 48 per day, are sorted
per account. If a stuck clock turns one slot into a hot key, joins on it are salted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.times import (
    MICROS_PER_SECOND,
    MINUTE_SECONDS,
    micros_between,
    time_bucket,
)
from daybook.functions.totals import safe_sum
from daybook.operators.joins import lookup_join
from daybook.runtime import materialize

SESSION_GAP_SECONDS = 30 * MINUTE_SECONDS


def session_slot(timestamp: Column | str) -> Column:
    return time_bucket(timestamp, SESSION_GAP_SECONDS)


def within_session_gap(earlier: Column | str, later: Column | str) -> Column:
    return micros_between(earlier, later) <= SESSION_GAP_SECONDS * MICROS_PER_SECOND


def with_session_start(intervals: DataFrame) -> DataFrame:
    """Add ``session_start`` to each interval of user activity, which spans ``first`` to ``last``."""
    window = Window.partitionBy("user_id").orderBy("first")
    same_session = within_session_gap(
        F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1)), "first"
    )
    with_starts = intervals.withColumn(
        "session_start", F.when(same_session, None).otherwise(F.col("first"))
    )
    return with_starts.withColumn("session_start", F.max("session_start").over(window))


def sessionize(
    plays: DataFrame, sums: Mapping[str, Column], distinct: tuple[str, str]
) -> DataFrame:
    """Return one row per session with ``user_id``, ``session_start``, ``last_played_at`` and the given measures.

    ``sums`` maps output columns to the expressions to sum. ``distinct`` is an (output column, input column)
    pair for an exact count of distinct non-null values. Each slot tracks the min and max of those values, so
    only the few slots with more than two distinct values need to be joined back to them.
    """
    count_col, value_col = distinct
    partial_aggs = materialize(
        plays.groupBy(
            "user_id", session_slot("played_at").alias("slot"), value_col
        ).agg(
            F.min("played_at").alias("first"),
            F.max("played_at").alias("last"),
            *(safe_sum(expr).alias(name) for name, expr in sums.items()),
        )
    )
    sum_exprs = [safe_sum(name).alias(name) for name in sums]
    slots = partial_aggs.groupBy("user_id", "slot").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        *sum_exprs,
        F.count(value_col).alias("values"),
        F.array(F.min(value_col), F.max(value_col)).alias("extremes"),
    )
    key_cols = ["user_id", "session_start"]
    slots = materialize(with_session_start(slots))
    overflow_slots = slots.filter("values > 2").select(*key_cols, "slot", "values")
    joined = lookup_join(
        partial_aggs,
        overflow_slots,
        ["user_id", "slot"],
        "inner",
        [value_col],
        key_size="values",
    )
    values = slots.select(*key_cols, F.explode("extremes").alias(value_col)).union(
        joined.select(*key_cols, value_col)
    )
    counts = values.groupBy(*key_cols).agg(F.count_distinct(value_col).alias(count_col))
    return (
        slots.groupBy(*key_cols)
        .agg(F.max("last").alias("last_played_at"), *sum_exprs)
        .join(counts, key_cols)
    )
