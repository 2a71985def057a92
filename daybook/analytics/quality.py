"""Data quality and row count reconciliation reports for ingested data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.feeds import PLAYS
from daybook.functions.compare import changed_columns, most_frequent
from daybook.functions.reshape import unpivot_columns
from daybook.functions.totals import array_median
from daybook.operators.sampling import stratified_sample
from daybook.operators.validation import is_rejected, valid_rows, with_typed_columns
from daybook.runtime import fits_broadcast, materialize
from daybook.spec import REASON_SEPARATOR, FactFeed, Feed, typed_name

_BASELINE_DAYS = 7
_LOW_VOLUME_RATIO = 0.5
_HIGH_VOLUME_RATIO = 1.5

# A play's business columns, excluding its creation and update timestamps.
_PLAY_PAYLOAD_COLUMNS = ("user_id", "content_id", "device_id", "played_at", "ms_played")


def _with_rejected_flag(bronze: DataFrame, feed: Feed) -> DataFrame:
    return with_typed_columns(bronze, feed).select(
        "snapshot_date", *feed.key, is_rejected(feed.enforced_rules).alias("_rejected")
    )


def compute_column_completeness(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Count non-null values per snapshot and source column, flagging all-null columns as ``vanished``."""

    def build_metrics(name: str) -> dict[str, Column]:
        return {
            "row_count": F.count("*"),
            "filled_count": F.count(name),
            "vanished": F.count(name) == 0,
            "is_required": F.lit(name in feed.required_columns),
        }

    return bronze.groupBy("snapshot_date").agg(
        unpivot_columns(feed.columns, build_metrics)
    )


def count_rejection_reasons(quarantine: DataFrame) -> DataFrame:
    """Count rejected rows per snapshot and reason. ``sole_count`` counts the rows rejected for that reason only."""
    combination_counts = quarantine.groupBy("snapshot_date", "reject_reason").count()
    return (
        combination_counts.withColumn(
            "reason", F.explode(F.split("reject_reason", REASON_SEPARATOR))
        )
        .groupBy("snapshot_date", "reason")
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(if(reason = reject_reason, count, 0)) AS sole_count"),
        )
    )


def quarantine_sample(
    quarantine: DataFrame, feed: Feed, sample_size: int = 20
) -> DataFrame:
    """Randomly sample rejected rows for manual review, stratified by snapshot and combination of reasons."""
    strata = ["snapshot_date", "reject_reason"]
    return stratified_sample(
        quarantine.select(*strata, *feed.columns), strata, sample_size
    )


def reconcile_row_counts(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Break down each snapshot's Bronze row count into rejected, duplicate and kept rows."""
    key_counts = (
        _with_rejected_flag(bronze, feed)
        .groupBy("snapshot_date", *feed.key)
        .agg(
            F.count("*").alias("_rows"),
            F.expr("count_if(NOT _rejected)").alias("_valid"),
        )
    )
    return key_counts.groupBy("snapshot_date").agg(
        F.expr("sum(_rows) AS raw_rows"),
        F.expr("sum(_rows - _valid) AS rejected_rows"),
        F.expr("sum(greatest(_valid - 1, 0)) AS duplicate_rows"),
        F.expr("count_if(_valid > 0) AS kept_rows"),
    )


def summarize_cast_failures(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Count nulls, successful casts and failed casts per snapshot and typed column, with the top invalid value."""

    def classify_cast(name: str) -> dict[str, Column]:
        return {
            "missing": F.isnull(name),
            "junk": F.when(F.isnull(typed_name(name)), F.col(name)),
        }

    cast_results = with_typed_columns(bronze, feed).select(
        "snapshot_date", unpivot_columns(feed.typed_columns, classify_cast)
    )
    return (
        cast_results.groupBy(*cast_results.columns)
        .count()
        .groupBy("snapshot_date", "column_name")
        .agg(
            F.expr("sum(if(missing, count, 0)) AS null_count"),
            F.expr("sum(if(NOT missing AND junk IS NULL, count, 0)) AS readable_count"),
            F.expr("sum(if(junk IS NOT NULL, count, 0)) AS unreadable_count"),
            most_frequent("junk", "count").alias("top_unreadable"),
        )
    )


def find_conflicting_duplicates(bronze_plays: DataFrame) -> DataFrame:
    """Find play ids duplicated within a snapshot, with the number of distinct payloads in ``variants``.

    ``tied`` flags ids whose earliest records have different payloads, so ``created_at`` alone cannot pick one.
    If the duplicate keys are small enough to broadcast, only their rows are parsed and shuffled.
    """
    keys = ["snapshot_date", "play_id"]
    duplicate_keys = materialize(
        bronze_plays.groupBy(*keys).count().filter("count > 1").select(*keys)
    )
    candidates = bronze_plays.select(*keys, *PLAYS.value_columns)
    if fits_broadcast(duplicate_keys):
        candidates = candidates.join(F.broadcast(duplicate_keys), keys, "semi")
    variants = (
        valid_rows(candidates, PLAYS)
        .groupBy(*keys, *_PLAY_PAYLOAD_COLUMNS)
        .agg(F.count("*").alias("copies"), F.min("created_at").alias("created_at"))
    )
    # The min and max payloads differ if and only if multiple variants share the earliest created_at.
    payload = F.struct(*_PLAY_PAYLOAD_COLUMNS)
    created_micros = F.coalesce(F.unix_micros("created_at"), F.lit(2**63 - 1))
    min_payload = F.min(F.struct(created_micros, payload.alias("content")))["content"]
    max_payload = F.max(F.struct(-created_micros, payload.alias("content")))["content"]
    return (
        variants.groupBy(*keys)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("variants"),
            F.min("created_at").alias("first_created_at"),
            (min_payload != max_payload).alias("tied"),
            F.min("ms_played").alias("min_ms"),
            F.max("ms_played").alias("max_ms"),
        )
        .filter("copies > 1")
    )


def classify_rejected_keys(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Classify each key that has a rejected row by when its first valid row arrived.

    The status is ``covered`` if it arrived no later than the first rejection, ``recovered`` if it arrived
    in a later snapshot, and ``lost`` if the key has no valid row.
    """
    key_stats = (
        _with_rejected_flag(bronze.dropna(subset=list(feed.key)), feed)
        .groupBy(*feed.key)
        .agg(
            F.expr("count_if(_rejected) AS rejected_rows"),
            F.expr("min(snapshot_date) FILTER (WHERE _rejected) AS first_rejected"),
            F.expr("min(snapshot_date) FILTER (WHERE NOT _rejected) AS first_valid"),
        )
    )
    status = (
        F.when(F.isnull("first_valid"), "lost")
        .when(F.col("first_valid") > F.col("first_rejected"), "recovered")
        .otherwise("covered")
    )
    return key_stats.filter("rejected_rows > 0").withColumn("status", status)


def check_daily_volumes(bronze: DataFrame) -> DataFrame:
    """Classify each calendar day's row count as missing, low, high or ok against the preceding week's median."""
    # There is only one count per snapshot, so all counts can be collected and compared in a single row.
    snapshot_counts = (
        bronze.groupBy("snapshot_date")
        .count()
        .agg(
            F.expr("sequence(min(snapshot_date), max(snapshot_date)) AS calendar"),
            F.expr(
                "map_from_entries(collect_list(struct(snapshot_date, count))) AS sizes"
            ),
        )
    )
    daily_counts = snapshot_counts.selectExpr(
        "explode(calendar) AS snapshot_date", "sizes"
    ).selectExpr(
        "snapshot_date",
        "coalesce(sizes[snapshot_date], 0) AS row_count",
        f"map_filter(sizes, (day, size) -> datediff(snapshot_date, day) BETWEEN 1 AND {_BASELINE_DAYS}) AS recent",
    )
    median = array_median(F.map_values("recent"))
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    status = (
        F.when(row_count == 0, "missing")
        .when(row_count < baseline * _LOW_VOLUME_RATIO, "low")
        .when(row_count > baseline * _HIGH_VOLUME_RATIO, "high")
        .otherwise("ok")
    )
    return daily_counts.select(
        "snapshot_date", "row_count", median.alias("baseline")
    ).withColumn("status", status)


def diff_facts(old: DataFrame, new: DataFrame, feed: FactFeed) -> DataFrame:
    """Return facts that differ between two deliveries of the same snapshots, with their ``old`` and ``new`` values."""
    keys = ["snapshot_date", *feed.key]
    value_columns = feed.value_columns
    joined = old.select(*keys, F.struct(*value_columns).alias("old")).join(
        new.select(*keys, F.struct(*value_columns).alias("new")), keys, "full"
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    differences = F.when(
        change_type == "changed",
        changed_columns(F.col("old"), F.col("new"), value_columns),
    )
    return joined.filter("NOT old <=> new").select(
        *keys,
        change_type.alias("change_type"),
        differences.alias("changed_columns"),
        "old",
        "new",
    )
