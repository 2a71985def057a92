"""Reconcile the Silver and quarantine layers against Bronze."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.analytics.loads import union_with_label
from daybook.days import Day, collect_distinct_days
from daybook.operators.facts import build_facts
from daybook.operators.validation import rejected_rows
from daybook.plans.ingest import refine
from daybook.sources.lake import Lake
from daybook.spec import FactFeed


def compare_with_bronze(
    lake: Lake, feed: FactFeed, days: Sequence[Day] | None = None
) -> DataFrame:
    """Return stored and expected row counts, and whether the checksums match, per snapshot date and layer.

    Expected rows are recomputed from Bronze. This detects partitions that were re-ingested but not refined,
    refined under different rules, or edited manually.
    """
    bronze = lake.bronze(feed).read(days)
    layers = {
        "silver": _compare_checksums(
            lake.facts(feed).read(days), build_facts(bronze, feed)
        ),
        "quarantine": _compare_checksums(
            lake.quarantine(feed).read(days), rejected_rows(bronze, feed)
        ),
    }
    return union_with_label(layers, "layer")


def find_stale_days(
    lake: Lake, feed: FactFeed, days: Sequence[Day] | None = None
) -> list[Day]:
    return collect_distinct_days(
        compare_with_bronze(lake, feed, days).filter("NOT agrees")
    )


def refine_stale_days(
    lake: Lake, feed: FactFeed, days: Sequence[Day] | None = None
) -> list[Day]:
    """Reprocess only the days that are out of sync with Bronze, and return them."""
    stale_days = find_stale_days(lake, feed, days)
    refine(lake, feed, stale_days)
    return stale_days


def _compare_checksums(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare two tables by summing row hashes per snapshot date. Shuffles only one row per date and task."""
    combined = union_with_label({"stored": stored, "expected": expected}, "_side")
    # xxhash64 skips nulls, so the null flags are needed to detect a value shifting to an adjacent column.
    row_hash = F.xxhash64(*stored.columns, *map(F.isnull, stored.columns)).cast(
        "decimal(20, 0)"
    )
    is_stored = F.col("_side") == "stored"
    return combined.groupBy("snapshot_date").agg(
        F.count_if(is_stored).alias("stored_rows"),
        F.count_if(~is_stored).alias("expected_rows"),
        (F.sum(F.when(is_stored, row_hash).otherwise(-row_hash)) == 0).alias("agrees"),
    )
