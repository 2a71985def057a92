"""History and change analytics for any dimension feed.

``deduped_df`` is the output of ``kept_rows``, with one row per entity and drop, so a window partitioned
by entity holds at most one row per drop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from daybook.days import Day, day_array, day_literal
from daybook.functions.compare import changed_columns, differs_from_previous
from daybook.functions.times import (
    DAY_SECONDS,
    MICROS_PER_SECOND,
    micros_between,
    to_utc_date,
    utc_midnight,
)
from daybook.operators.history import version_window
from daybook.operators.joins import lookup_join
from daybook.operators.ordered import with_lead
from daybook.spec import DimensionFeed

_TURNOVER_STATUSES = ("stayed", "joined", "returned", "skipped", "gone")


def _snapshot_window(feed: DimensionFeed) -> WindowSpec:
    return Window.partitionBy(*feed.key).orderBy("snapshot_date")


def build_change_feed(deduped_df: DataFrame, feed: DimensionFeed) -> DataFrame:
    """Convert full extracts into inserts and updates. A ``silent`` update leaves ``valid_from`` unchanged."""
    compare_cols = [*feed.attributes, "valid_from"]
    current = F.struct(*compare_cols)
    previous = F.col("_before")
    is_update = previous.isNotNull()
    changed_df = deduped_df.withColumn(
        "_before", F.lag(current).over(_snapshot_window(feed))
    ).filter(~current.eqNullSafe(previous))
    return changed_df.select(
        *feed.key,
        "snapshot_date",
        F.when(is_update, "update").otherwise("insert").alias("change_type"),
        *compare_cols,
        F.when(is_update, changed_columns(previous, current, compare_cols)).alias(
            "changed_columns"
        ),
        previous["valid_from"].eqNullSafe(F.col("valid_from")).alias("silent"),
    )


def build_system_time_history(deduped_df: DataFrame, feed: DimensionFeed) -> DataFrame:
    """Return each entity's current version as it was known from drop ``known_from`` to drop ``known_to``."""
    state_cols = ["valid_from", *feed.attributes]
    window = _snapshot_window(feed)
    current_df = deduped_df.withColumn(
        "_newest", F.max("valid_from").over(window)
    ).filter("valid_from = _newest")
    changes_df = current_df.withColumn(
        "_changed", differs_from_previous(state_cols, window)
    ).filter("_changed")
    known_to = F.lead("snapshot_date").over(window)
    return changes_df.select(
        *feed.key,
        F.col("snapshot_date").alias("known_from"),
        known_to.alias("known_to"),
        *state_cols,
    )


def find_late_versions(deduped_df: DataFrame, feed: DimensionFeed) -> DataFrame:
    """Find versions of existing entities that arrived after their effective date.

    Each row includes the start times of the previous and next versions. ``out_of_order`` flags a version
    that arrived after a newer one.
    """
    window = version_window(feed)
    descending_window = Window.partitionBy(*feed.key).orderBy(F.desc("valid_from"))
    versions_df = deduped_df.groupBy(*feed.key, "valid_from").agg(
        F.min("snapshot_date").alias("first_seen")
    )
    arrivals_df = versions_df.select(
        *feed.key,
        "valid_from",
        F.lag("valid_from").over(window).alias("previous_valid_from"),
        F.lead("valid_from").over(window).alias("valid_to"),
        "first_seen",
        F.datediff("first_seen", to_utc_date("valid_from")).alias("days_late"),
        (F.min("first_seen").over(descending_window) < F.col("first_seen")).alias(
            "out_of_order"
        ),
        F.min("first_seen").over(Window.partitionBy(*feed.key)).alias("_known_since"),
    )
    return arrivals_df.filter("days_late > 0 AND _known_since < first_seen").drop(
        "_known_since"
    )


def close_deleted_entities(
    history_df: DataFrame,
    snapshot_keys_df: DataFrame,
    feed: DimensionFeed,
    snapshot_dates: Sequence[Day],
) -> DataFrame:
    """Close the open version of each entity that is missing from the latest of the ``snapshot_dates``.

    ``snapshot_keys_df`` has the key and ``snapshot_date`` of every extract row, valid or not. ``deleted_on``
    is the first drop after the entity was last seen, so an entity that was absent and reappeared stays open.
    """
    next_snapshot_date = F.get(
        F.filter(day_array(snapshot_dates), lambda day: day > F.col("_last_seen")), 0
    )
    deleted_df = (
        snapshot_keys_df.groupBy(*feed.key)
        .agg(F.max("snapshot_date").alias("_last_seen"))
        .filter(F.col("_last_seen") < day_literal(max(snapshot_dates, default=None)))
        .select(*feed.key, next_snapshot_date.alias("deleted_on"))
    )
    should_close = F.col("is_current") & F.isnotnull("deleted_on")
    return history_df.join(deleted_df, list(feed.key), "left").withColumns(
        {
            "valid_to": F.when(
                should_close, F.greatest(utc_midnight("deleted_on"), "valid_from")
            ).otherwise(F.col("valid_to")),
            "is_current": F.col("is_current") & ~should_close,
            "deleted_on": F.when(should_close, F.col("deleted_on")),
        }
    )


def find_integrity_violations(history_df: DataFrame, feed: DimensionFeed) -> DataFrame:
    """Count the invalid rows per entity and violation type. The result is empty for a valid history.

    A corrupt table may hold any number of rows per entity or per version, so this avoids sorting all rows of either.
    """
    version_key = [*feed.key, "valid_from"]
    row_counts_df = history_df.groupBy(*version_key, "valid_to", "is_current").agg(
        F.count("*").alias("_rows")
    )
    versions_df = (
        row_counts_df.dropna(subset="valid_from")
        .groupBy(*version_key)
        .agg(F.sum("_rows").alias("_copies"))
    )
    with_next_df = with_lead(
        versions_df, feed.key, ["valid_from"], {"_next": "valid_from"}
    )

    violation_conditions = {
        "null valid_from": "valid_from IS NULL",
        "wrong flag": "is_current <> (valid_to IS NULL)",
        "gap": "valid_to < _next",
        "overlap": "_next IS NOT NULL AND (valid_to IS NULL OR valid_to > _next)",
        "closed last version": "valid_from IS NOT NULL AND _next IS NULL AND valid_to IS NOT NULL",
    }
    violations = F.array_compact(
        F.array(
            *(
                F.when(F.expr(condition), name)
                for name, condition in violation_conditions.items()
            )
        )
    )
    joined_df = lookup_join(
        row_counts_df, with_next_df, version_key, "left", spread_by=["valid_to"]
    )
    violations_df = joined_df.select(
        *feed.key, F.explode(violations).alias("violation"), "_rows"
    )
    duplicates_df = versions_df.filter("_copies > 1").select(
        *feed.key,
        F.lit("repeated version").alias("violation"),
        F.expr("_copies - 1 AS _rows"),
    )
    return (
        violations_df.unionByName(duplicates_df)
        .groupBy(*feed.key, "violation")
        .agg(F.sum("_rows").alias("row_count"))
    )


def compute_daily_population(
    history_df: DataFrame, segment_cols: Sequence[str], snapshot_dates: Sequence[Day]
) -> DataFrame:
    """Count the ``entities`` per segment at the end of every day from the first snapshot date to the last.

    A version contributes +1 on its start date and -1 on its end date. Only the running totals are
    exploded into daily rows, never the versions themselves.
    """
    first_day = day_literal(min(snapshot_dates, default=None))
    last_day = day_literal(max(snapshot_dates, default=None))
    deltas_df = history_df.select(
        *segment_cols,
        F.expr("stack(2, valid_from, 1, valid_to, -1) AS (_time, _change)"),
    )
    daily_deltas_df = (
        deltas_df.filter(to_utc_date("_time") <= last_day)
        .groupBy(
            *segment_cols, F.greatest(to_utc_date("_time"), first_day).alias("_day")
        )
        .agg(F.sum("_change").alias("_change"))
    )
    window = Window.partitionBy(*segment_cols).orderBy("_day")
    running_totals_df = daily_deltas_df.withColumns(
        {
            "entities": F.sum("_change").over(window),
            "_until": F.coalesce(F.date_sub(F.lead("_day").over(window), 1), last_day),
        }
    )
    as_of_date = F.explode(F.sequence("_day", "_until")).alias("as_of_date")
    return running_totals_df.filter("entities > 0").select(
        as_of_date, *segment_cols, "entities"
    )


def summarize_transitions(
    history_df: DataFrame, feed: DimensionFeed, attribute: str
) -> DataFrame:
    """Count daily transitions between values of ``attribute``, with the mean days spent on the previous value."""
    window = version_window(feed)
    changes_df = history_df.withColumn(
        "_begins", differs_from_previous([attribute], window)
    ).filter("_begins")
    duration_days = micros_between(F.lag("valid_from").over(window), "valid_from") / (
        DAY_SECONDS * MICROS_PER_SECOND
    )
    transitions_df = changes_df.withColumns(
        {"from_value": F.lag(attribute).over(window), "_stay": duration_days}
    ).filter("_stay IS NOT NULL")
    transition_date = to_utc_date("valid_from").alias("move_date")
    return transitions_df.groupBy(
        transition_date, "from_value", F.col(attribute).alias("to_value")
    ).agg(
        F.count("*").alias("moves"),
        F.count_distinct(*feed.key).alias("entities"),
        F.avg("_stay").alias("avg_stay_days"),
    )


def compute_turnover(
    snapshot_keys_df: DataFrame, feed: DimensionFeed, snapshot_dates: Sequence[Day]
) -> DataFrame:
    """Count entities by turnover status for each drop, relative to the previous drop.

    ``snapshot_keys_df`` has the key and ``snapshot_date`` of every extract row, valid or not. An entity that
    the drop no longer contains is ``skipped`` if it reappears in a later drop, and ``gone`` otherwise. Many
    skipped entities indicate a truncated extract rather than closed accounts.
    """
    date_array = day_array(snapshot_dates)
    window = _snapshot_window(feed)
    distinct_keys_df = (
        snapshot_keys_df.select(*feed.key, "snapshot_date").dropna().distinct()
    )
    indexed_df = distinct_keys_df.withColumn(
        "place", F.array_position(date_array, F.col("snapshot_date")).cast("int")
    ).withColumns(
        {"before": F.lag("place").over(window), "after": F.lead("place").over(window)}
    )
    present_status_sql = "CASE WHEN before IS NULL THEN 'joined' WHEN before < place - 1 THEN 'returned' ELSE 'stayed' END"
    absent_status_sql = (
        "CASE WHEN after IS NULL THEN 'gone' WHEN after > place + 1 THEN 'skipped' END"
    )
    statuses_df = indexed_df.selectExpr(
        f"stack(2, place, {present_status_sql}, place + 1, {absent_status_sql}) AS (place, move)"
    )
    count_exprs = (
        F.expr(f"count_if(move = '{status}') AS {status}")
        for status in _TURNOVER_STATUSES
    )
    counts_df = (
        statuses_df.filter(F.col("place") <= len(snapshot_dates))
        .groupBy("place")
        .agg(*count_exprs)
    )
    return counts_df.select(
        F.element_at(date_array, F.col("place")).alias("snapshot_date"),
        *_TURNOVER_STATUSES,
    )
