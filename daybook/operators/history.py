"""Dimension history (SCD type 2): one row per key and ``valid_from``.

Each drop contributes at most one row per key. For a history built only from drops, a window partition
therefore never has more rows than there are drops, however many duplicates the raw data contains.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from daybook.functions.compare import differs_from_previous
from daybook.operators.dedup import (
    deduplicate_per_drop,
    first_per_key,
    split_duplicate_candidates,
    tie_breakers,
)
from daybook.operators.joins import find_hot_keys
from daybook.operators.ordered import with_lead
from daybook.operators.validation import valid_rows
from daybook.runtime import fits_broadcast
from daybook.sources.schemas import select_declared_columns
from daybook.spec import DimensionFeed


def version_window(feed: DimensionFeed) -> WindowSpec:
    """Return a window over each entity's versions, oldest first."""
    return Window.partitionBy(*feed.key).orderBy("valid_from")


def with_valid_from(valid: DataFrame, feed: DimensionFeed) -> DataFrame:
    """Add ``valid_from`` based on the source change time rather than the arrival time."""
    return valid.withColumn("valid_from", F.coalesce(*feed.version_time))


def earliest_entities(valid: DataFrame, feed: DimensionFeed) -> DataFrame:
    """Add ``valid_from`` and keep the earliest version per entity and drop."""
    return deduplicate_per_drop(with_valid_from(valid, feed), feed, "valid_from")


def kept_rows(
    bronze: DataFrame,
    feed: DimensionFeed,
    save_temp: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Validate and deduplicate Bronze rows to one version per entity and drop.

    If ``bronze`` is large and ``save_temp`` is provided to store duplicate keys, only rows with those keys are sorted.
    """
    if save_temp is None or fits_broadcast(bronze):
        return select_declared_columns(
            earliest_entities(valid_rows(bronze, feed), feed), feed.version_schema
        )
    duplicate_candidates, unique_rows = split_duplicate_candidates(
        bronze, feed, save_temp
    )
    unique_versions = select_declared_columns(
        with_valid_from(valid_rows(unique_rows, feed), feed), feed.version_schema
    )
    return unique_versions.union(kept_rows(duplicate_candidates, feed))


def pool_versions(stored: DataFrame, kept: DataFrame, feed: DimensionFeed) -> DataFrame:
    """Union stored and incoming versions, adding an ``is_stored`` flag and dropping the interval ends."""
    columns = feed.version_schema.names
    return stored.select(*columns, F.lit(True).alias("is_stored")).unionByName(
        kept.select(*columns, F.lit(False).alias("is_stored"))
    )


def deduplicate_versions(versions: DataFrame, feed: DimensionFeed) -> DataFrame:
    """Keep each version's row from the latest drop. Within a drop, incoming rows take precedence over stored ones."""
    origin_cols = ["is_stored"] if "is_stored" in versions.columns else []
    order = [
        "snapshot_date DESC NULLS LAST",
        *tie_breakers(versions, [*origin_cols, *feed.attributes]),
    ]
    return first_per_key(versions, [*feed.key, "valid_from"], order).drop(*origin_cols)


def close_intervals(versions: DataFrame, feed: DimensionFeed) -> DataFrame:
    """Set each version's ``valid_to`` to the ``valid_from`` of the entity's next version."""
    return versions.withColumn(
        "valid_to", F.lead("valid_from").over(version_window(feed))
    )


def as_history(versions: DataFrame, feed: DimensionFeed) -> DataFrame:
    """Flag open-ended versions as ``is_current`` and select the columns in Silver schema order."""
    return select_declared_columns(
        versions.withColumn("is_current", F.isnull("valid_to")), feed.silver_schema
    )


def build_history(kept: DataFrame, feed: DimensionFeed) -> DataFrame:
    """Build the history from ``kept_rows`` output. Deduplication and interval closing share one shuffle and sort."""
    return as_history(
        close_intervals(deduplicate_versions(kept.repartition(*feed.key), feed), feed),
        feed,
    )


def has_hot_key(stored: DataFrame, feed: DimensionFeed) -> bool:
    """Return whether any key has too many rows for one task, as can happen in a corrupt or imported history."""
    return not find_hot_keys(stored, feed.key).isEmpty()


def merge_history(
    stored: DataFrame,
    kept: DataFrame,
    feed: DimensionFeed,
    is_skewed: bool | None = None,
) -> DataFrame:
    """Merge ``kept_rows`` output into a stored history and recompute all validity intervals.

    The merge is idempotent, loses no stored version, and inserts late-arriving versions in
    chronological order.

    If ``is_skewed`` is true, extra shuffles are used to process a hot key's versions in ranges. If it is
    None, the stored history is checked for hot keys first.
    """
    combined = pool_versions(stored, kept, feed)
    if not (has_hot_key(stored, feed) if is_skewed is None else is_skewed):
        return build_history(combined, feed)
    versions = deduplicate_versions(combined, feed)
    return as_history(
        with_lead(versions, feed.key, ["valid_from"], {"valid_to": "valid_from"}), feed
    )


def current_versions(history: DataFrame) -> DataFrame:
    return history.filter("is_current")


def collapse_untracked_changes(history: DataFrame, feed: DimensionFeed) -> DataFrame:
    """Collapse consecutive versions so that only a change to a tracked attribute starts a new one.

    Each run keeps its first ``valid_from`` and its last row's values, with its row count in ``versions``.
    The result is derived and never replaces the full history, because a late-arriving change can split a run.
    """
    tracked_cols = feed.tracked or feed.attributes
    window = version_window(feed)
    flagged = history.withColumns(
        {
            "_opens": differs_from_previous(tracked_cols, window),
            "_place": F.row_number().over(window),
        }
    )
    run_start = F.when(F.col("_opens"), F.struct("valid_from", "_place"))
    run_ends = flagged.withColumns(
        {
            "_first": F.last(run_start, ignorenulls=True).over(window),
            "_closes": F.lead("_opens", default=True).over(window),
        }
    ).filter("_closes")
    version_count = F.expr("cast(_place - _first._place + 1 AS bigint) AS versions")
    return run_ends.withColumn("valid_from", F.col("_first.valid_from")).select(
        *history.columns, version_count
    )
