"""Approximate aggregations that use bounded-size sketches to avoid shuffling every distinct value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.reshape import unpivot_columns
from daybook.functions.times import micros_between
from daybook.spec import Feed

# 2^14 HyperLogLog buckets take about 8 kB and give a standard error of 0.8%.
_HLL_BITS = 14
# A KLL sketch of this size has a rank error within 0.04%.
_KLL_SIZE = 8_192
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of non-null values, hashing them first because the sketch ignores empty strings."""
    return F.expr(
        f"hll_sketch_agg(nvl2(`{column}`, xxhash64(`{column}`), NULL), {_HLL_BITS})"
    )


def build_listener_sketches(facts: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of ``listeners`` per snapshot and event date."""
    return facts.groupBy("snapshot_date", "event_date").agg(
        _distinct_sketch("user_id").alias("listeners")
    )


def estimate_rolling_listeners(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct listeners over rolling windows of ``window_days`` ending on each event date with plays."""
    daily_sketches = sketches.groupBy("event_date").agg(
        F.hll_union_agg("listeners").alias("listeners")
    )
    exploded = daily_sketches.selectExpr(
        "*", f"explode(sequence(0, {max(window_days) - 1})) AS age"
    )
    estimates = [
        F.expr(
            f"hll_sketch_estimate(hll_union_agg(listeners) FILTER (WHERE age < {days})) AS listeners_{days}d"
        )
        for days in window_days
    ]
    by_window_end = exploded.groupBy(
        F.date_add("event_date", "age").alias("event_date")
    )
    return (
        by_window_end.agg(F.min("age").alias("age"), *estimates)
        .filter("age = 0")
        .drop("age")
    )


def estimate_play_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of ``ms_played`` and the recording latency ``delay_ms`` per snapshot.

    The sketch stores 64-bit integers, so each estimate is a value that occurs in the data.
    """
    delay_micros = micros_between("played_at", "created_at")
    measures = facts.withColumn("micros", delay_micros).selectExpr(
        "snapshot_date",
        "ms_played",
        "(micros - pmod(micros, 1000)) div 1000 AS delay_ms",
    )
    sketches = (
        measures.unpivot("snapshot_date", ["ms_played", "delay_ms"], "measure", "value")
        .filter("value IS NOT NULL")
        .groupBy("snapshot_date", "measure")
        .agg(
            F.count("*").alias("value_count"),
            F.kll_sketch_agg_bigint("value", _KLL_SIZE).alias("sketch"),
        )
    )
    quantiles = {
        name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(q))
        for name, q in _QUANTILES.items()
    }
    return sketches.withColumns(quantiles).drop("sketch")


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], inverse_support: int = 1_000
) -> DataFrame:
    """Return values of string ``columns`` that occur in at least ``1 / inverse_support`` of rows, with their counts.

    The first pass finds at most ``2 * inverse_support`` candidates per column with no false negatives
    (Karp, Shenker and Papadimitriou, 2003). The second counts only those, so rare ids are never shuffled.
    """
    frequent_items = df.freqItems(list(columns), support=0.5 / inverse_support).toDF(
        *columns
    )
    candidates = frequent_items.unpivot([], columns, "column_name", "found").selectExpr(
        "column_name", "explode(found) AS value", "true AS is_candidate"
    )
    value_counts = (
        df.unpivot([], columns, "column_name", "value")
        .join(F.broadcast(candidates), ["column_name", "value"], "left")
        .groupBy(
            "column_name", F.expr("if(is_candidate, value, NULL)").alias("key_value")
        )
        .agg(F.count("*").alias("approx_rows"))
    )
    with_total = value_counts.withColumn(
        "total", F.sum("approx_rows").over(Window.partitionBy("column_name"))
    )
    return with_total.filter(
        f"key_value IS NOT NULL AND approx_rows * {inverse_support} >= total"
    ).drop("total")


def profile_columns(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Compute null, empty and approximate distinct counts and the maximum length per snapshot and source column."""

    def build_metrics(name: str) -> dict[str, Column]:
        return {
            "null_count": F.expr(f"count_if(`{name}` IS NULL)"),
            "empty_count": F.expr(f"count_if(`{name}` = '')"),
            "max_length": F.expr(f"max(length(`{name}`))"),
            "approx_distinct": F.hll_sketch_estimate(_distinct_sketch(name)),
        }

    return bronze.groupBy("snapshot_date").agg(
        unpivot_columns(feed.columns, build_metrics)
    )
