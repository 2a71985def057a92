"""Daily ingestion: JSON drops to Bronze, then Bronze to Silver and quarantine.

Every job accepts one or more days. Multiple days are processed in a single pass, with the same result as
one run per day in any order, so a backfill just passes a longer list of days.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.days import Day, DayOrDays, in_days, parse_days
from daybook.operators.facts import build_facts, build_facts_for_write
from daybook.operators.history import (
    build_history,
    has_hot_key,
    kept_rows,
    merge_history,
)
from daybook.operators.validation import rejected_rows
from daybook.runtime import (
    bounded_tasks,
    fits_broadcast,
    run_concurrently,
    temporary_tables,
)
from daybook.sources.drops import MissingDrop, list_drop_dates, read_drops
from daybook.sources.lake import Lake
from daybook.spec import DimensionFeed, Feed

log = logging.getLogger(__name__)


class LostColumns(ValueError):
    """Raised when required columns are entirely null in a drop. ``by_day`` lists them for each affected drop."""

    def __init__(self, feed: Feed, by_day: Mapping[Day, Sequence[str]]) -> None:
        details = "; ".join(
            f"{day} has no {', '.join(columns)}"
            for day, columns in sorted(by_day.items())
        )
        super().__init__(f"refusing {feed.name}: {details}")
        self.by_day = by_day


def ingest(
    lake: Lake,
    feed: Feed,
    source: str,
    days: DayOrDays,
    run_time: datetime | None = None,
    strict: bool = False,
) -> None:
    """Ingest the drops at ``<source>/<day>`` into Bronze, Silver and quarantine, replacing only those days.

    A malformed date or a missing drop fails before anything is written. See ``load`` for ``strict``.
    """
    if days := parse_days(days):
        load(
            lake,
            feed,
            read_drops(lake.spark, feed, source, days, run_time),
            days,
            strict,
        )


def ingest_feeds(
    lake: Lake,
    feeds: Iterable[Feed],
    source: str,
    days: DayOrDays,
    run_time: datetime | None = None,
) -> None:
    """Ingest every feed that has a drop at ``<source>/<feed>/<day>``, one day at a time.

    One feed's missing drop does not block the others. A day missing from all feeds fails before anything is written.
    """
    days = parse_days(days)
    available_drops = [
        (feed, list_drop_dates(lake.spark, f"{source}/{feed.name}")) for feed in feeds
    ]
    if missing := sorted(
        set(days).difference(*(feed_days for _, feed_days in available_drops))
    ):
        raise MissingDrop(f"no feed has a drop under {source} for {', '.join(missing)}")
    for day in days:
        jobs = []
        for feed, feed_days in available_drops:
            if day in feed_days:
                jobs.append(
                    partial(ingest, lake, feed, f"{source}/{feed.name}", day, run_time)
                )
            else:
                log.warning("%s has no drop for %s", feed.name, day)
        run_concurrently(lake.spark, *jobs)


def resume(
    lake: Lake,
    feed: Feed,
    source: str,
    days: DayOrDays,
    run_time: datetime | None = None,
    strict: bool = False,
) -> list[Day]:
    """Ingest and return the ``days`` whose last load was interrupted or never ran."""
    pending_days = [day for day in parse_days(days) if not lake.is_finished(feed, day)]
    ingest(lake, feed, source, pending_days, run_time, strict)
    return pending_days


def load(
    lake: Lake, feed: Feed, bronze: DataFrame, days: Sequence[Day], strict: bool = False
) -> None:
    """Write rows already in the Bronze schema as the full delivery for ``days``, then derive Silver and quarantine.

    ``strict`` rejects any drop missing a required column, which would otherwise quarantine the entire day.
    Existing data for that day is preserved, the other days are loaded, and then ``LostColumns`` is raised.
    """
    if strict and (missing_by_day := find_missing_required_columns(bronze, feed)):
        if valid_days := [day for day in days if day not in missing_by_day]:
            load(lake, feed, bronze.filter(in_days(valid_days)), valid_days)
        raise LostColumns(feed, missing_by_day)
    store_bronze(lake, feed, bronze, days)
    _mark_refined(lake, feed, days)


def land(
    lake: Lake,
    feed: Feed,
    source: str,
    days: DayOrDays,
    run_time: datetime | None = None,
) -> None:
    """Copy drops into Bronze as text with provenance columns, without rejecting any lines or shuffling."""
    if days := parse_days(days):
        store_bronze(
            lake, feed, read_drops(lake.spark, feed, source, days, run_time), days
        )


def refine(lake: Lake, feed: Feed, days: DayOrDays) -> None:
    """Derive Silver and quarantine from existing Bronze partitions without rereading the source drops."""
    days = parse_days(days)
    if missing := sorted(
        set(days).difference(lake.bronze(feed).days(), lake.started_days(feed))
    ):
        raise MissingDrop(f"{feed.name} has not been landed for {', '.join(missing)}")
    lake.mark_started(feed, days)
    _mark_refined(lake, feed, days)


def _mark_refined(lake: Lake, feed: Feed, days: Sequence[Day]) -> None:
    refine_rows(lake, feed, lake.bronze(feed).read(days), days)
    lake.mark_finished(feed, days)
    log.info("refined %s for %s", feed.name, ", ".join(days) or "no day")


def refine_rows(lake: Lake, feed: Feed, bronze: DataFrame, days: Sequence[Day]) -> None:
    """Derive Silver and quarantine from ``bronze``, which must contain all Bronze rows for ``days``."""
    if days:
        steps = (store_silver, store_quarantine)
        with bounded_tasks(lake.spark):
            run_concurrently(
                lake.spark, *(partial(step, lake, feed, bronze, days) for step in steps)
            )


def store_bronze(
    lake: Lake, feed: Feed, bronze: DataFrame, days: Sequence[Day]
) -> None:
    """Overwrite the Bronze partitions for ``days`` and mark them unfinished until they are refined."""
    lake.mark_started(feed, days)
    if isinstance(feed, DimensionFeed):
        lake.streamed_extracts(feed).clear(days)
    lake.bronze(feed).replace(bronze, days, regroup=False)


def store_silver(
    lake: Lake, feed: Feed, bronze: DataFrame, days: Sequence[Day]
) -> None:
    """Overwrite the fact partitions for ``days``, or merge their dimension versions into the history table."""
    if isinstance(feed, DimensionFeed):
        with bounded_tasks(
            lake.spark, bronze, lake.history(feed).read()
        ), temporary_tables(lake.spark) as persist:
            lake.history(feed).rewrite(
                build_merged_history(lake, feed, bronze, persist)
            )
    elif fits_broadcast(bronze):
        lake.facts(feed).replace(build_facts(bronze, feed), days, regroup=len(days) > 1)
    else:
        with bounded_tasks(lake.spark, bronze), temporary_tables(lake.spark) as persist:
            lake.facts(feed).replace(
                build_facts_for_write(bronze, feed, persist), days, regroup=False
            )


def store_quarantine(
    lake: Lake, feed: Feed, bronze: DataFrame, days: Sequence[Day]
) -> None:
    lake.quarantine(feed).replace(rejected_rows(bronze, feed), days)


def build_merged_history(
    lake: Lake,
    feed: DimensionFeed,
    bronze: DataFrame,
    persist: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the stored history merged with ``bronze``, or build it from scratch on the first run."""
    history = lake.history(feed)
    updates = kept_rows(bronze, feed, persist)
    is_skewed = (
        history.exists()
        and not lake.is_history_even(feed)
        and has_hot_key(history.read(), feed)
    )
    if not is_skewed:
        lake.mark_history_even(feed)
    return (
        merge_history(history.read(), updates, feed, is_skewed)
        if history.exists()
        else build_history(updates, feed)
    )


def find_missing_required_columns(
    bronze: DataFrame, feed: Feed
) -> dict[Day, list[str]]:
    """Return the required columns that are entirely null in each drop, omitting drops that have none."""
    required_cols = feed.required_columns
    non_null = (
        bronze.groupBy("snapshot_date")
        .agg(F.array(*map(F.count, required_cols)))
        .collect()
    )
    missing = {
        str(day): [name for name, count in zip(required_cols, counts) if count == 0]
        for day, counts in non_null
    }
    return {day: columns for day, columns in missing.items() if columns}
