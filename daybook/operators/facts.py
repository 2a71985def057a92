"""Silver facts: valid events, deduplicated per drop and dated by event time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.times import to_utc_date
from daybook.operators.dedup import (
    deduplicate_per_drop,
    first_per_key,
    split_duplicate_candidates,
    tie_breakers,
)
from daybook.operators.joins import KeyFilter
from daybook.operators.validation import valid_rows
from daybook.sources.schemas import select_declared_columns
from daybook.spec import FactFeed


def earliest_events(valid: DataFrame, feed: FactFeed) -> DataFrame:
    """Keep the earliest record of each event per drop. An event delivered in two drops is kept in both."""
    return deduplicate_per_drop(valid, feed, feed.record_time)


def deduplicate_events(valid: DataFrame, feed: FactFeed) -> DataFrame:
    """Deduplicate across drops, keeping each event's earliest record from its first drop. Also accepts fact rows."""
    return first_per_key(
        valid,
        feed.key,
        tie_breakers(valid, ["snapshot_date", feed.record_time, *feed.value_columns]),
    )


def as_facts(valid: DataFrame, feed: FactFeed) -> DataFrame:
    """Add ``event_date``, even for late or future-dated events, and select the columns in Silver schema order."""
    return select_declared_columns(
        valid.withColumn("event_date", to_utc_date(feed.event_time)), feed.silver_schema
    )


def build_facts(bronze: DataFrame, feed: FactFeed) -> DataFrame:
    """Build facts from Bronze rows. Validation runs first, so an invalid duplicate never replaces a valid row."""
    return as_facts(earliest_events(valid_rows(bronze, feed), feed), feed)


def build_facts_for_write(
    bronze: DataFrame, feed: FactFeed, save_temp: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the same rows as ``build_facts``, ready for a write partitioned by drop. Unique events are not shuffled.

    ``bronze`` is scanned three times, so it should be a stored table.
    """
    duplicate_candidates, unique_rows = split_duplicate_candidates(
        bronze, feed, save_temp
    )
    deduplicated = build_facts(duplicate_candidates, feed).hint(
        "rebalance", "snapshot_date"
    )
    return as_facts(valid_rows(unique_rows, feed), feed).union(deduplicated)


def merge_facts(stored: DataFrame, bronze: DataFrame, feed: FactFeed) -> DataFrame:
    """Merge new Bronze rows into the stored facts, deduplicating per drop. The merge is idempotent."""
    combined = stored.drop("event_date").unionByName(valid_rows(bronze, feed))
    return as_facts(earliest_events(combined, feed), feed)


def compute_fact_changes(
    stored: DataFrame,
    bronze: DataFrame,
    feed: FactFeed,
    save_temp: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return the facts to insert for new Bronze rows, and the stored facts they supersede in the same drops.

    Only stored rows matching an incoming key are compared. ``stored`` may still contain previously superseded
    rows. Both results are backed by ``save_temp`` tables, so they are unaffected by writes to ``stored``.
    """
    merge_key = [*feed.key, "snapshot_date"]
    existing = save_temp(
        earliest_events(KeyFilter(bronze, merge_key, save_temp).matching(stored), feed)
    )
    incoming = as_facts(valid_rows(bronze, feed), feed)
    combined = existing.withColumn("is_new", F.lit(False)).unionByName(
        incoming.withColumn("is_new", F.lit(True))
    )
    order = [*tie_breakers(combined, [feed.record_time, *feed.value_columns]), "is_new"]
    inserts = save_temp(
        first_per_key(combined, merge_key, order).filter("is_new").drop("is_new")
    )
    join_condition = [
        F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")) for name in merge_key
    ]
    return inserts, existing.alias("old").join(
        inserts.alias("new"), join_condition, "semi"
    )
