"""Jobs that repair stored tables after a delivery is retracted or a validation rule is relaxed.

A corrected drop needs no dedicated job: reloading its day overwrites that partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from daybook.days import Day, collect_distinct_days
from daybook.operators.facts import merge_facts
from daybook.operators.history import build_history, kept_rows
from daybook.operators.validation import rejected_rows, with_reject_reason
from daybook.plans.ingest import store_bronze, store_quarantine
from daybook.sources.lake import Lake
from daybook.spec import DimensionFeed, FactFeed


def rebuild_history(lake: Lake, feed: DimensionFeed) -> None:
    """Rebuild the history table from all of Bronze.

    A merge never retracts a version, so a full rebuild is needed to remove versions from retracted deliveries.
    The existing history stays in place until the new one is complete.
    """
    bronze = lake.bronze(feed)
    if not bronze.exists():
        raise FileNotFoundError(f"cannot rebuild {feed.name} without {bronze.path}")
    lake.history(feed).rewrite(build_history(kept_rows(bronze.read(), feed), feed))


def replace_extracts(
    lake: Lake, feed: DimensionFeed, corrected: DataFrame, days: Sequence[Day]
) -> None:
    """Replace the stored extracts for ``days`` with ``corrected``, as if the originals had never been loaded."""
    store_bronze(lake, feed, corrected, days)
    store_quarantine(lake, feed, lake.bronze(feed).read(days), days)
    rebuild_history(lake, feed)
    lake.mark_finished(feed, days)


def reprocess_quarantine(lake: Lake, feed: FactFeed) -> list[Day]:
    """Revalidate quarantined rows against the feed's current rules and move those that now pass to Silver.

    For relaxed rules this is equivalent to reprocessing all of Bronze, but Bronze is not read and only days
    with a changed reject reason are rewritten. Silver is written first, so a failure between the two writes
    loses no rows. Returns the days with rows released to Silver.
    """
    quarantine = lake.quarantine(feed)
    silver = lake.facts(feed)
    raw_columns = feed.bronze_schema.names
    revalidated = with_reject_reason(
        quarantine.read().selectExpr(*raw_columns, "reject_reason AS _old_reason"), feed
    )
    changed_days = collect_distinct_days(
        revalidated.filter("reject_reason <> _old_reason")
    )
    released_days = collect_distinct_days(revalidated.filter("reject_reason = ''"))

    candidates = quarantine.read(released_days).select(*raw_columns)
    silver.rewrite(
        merge_facts(silver.read(released_days), candidates, feed), released_days
    )
    quarantine.rewrite(
        rejected_rows(quarantine.read(changed_days).select(*raw_columns), feed),
        changed_days,
    )
    return released_days
