"""Lake maintenance: load status reporting and compaction of the small files written by streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from daybook.days import Day, day_range
from daybook.sources.lake import Lake
from daybook.sources.tables import DailyTable
from daybook.spec import Feed


def get_load_statuses(lake: Lake, feed: Feed) -> dict[Day, str]:
    """Map each day from the feed's first drop to its last to a status: finished, unfinished, streamed or missing."""
    started_days = set(lake.started_days(feed))
    bronze_days = set(lake.bronze(feed).days())

    def get_status(day: Day) -> str:
        if day in started_days:
            return "finished" if lake.is_finished(feed, day) else "unfinished"
        return "streamed" if day in bronze_days else "missing"

    known_days = started_days | bronze_days
    return (
        {day: get_status(day) for day in day_range(min(known_days), max(known_days))}
        if known_days
        else {}
    )


def compact(lake: Lake, feed: Feed, days: Sequence[Day]) -> None:
    """Compact ``days`` of every date-partitioned layer into a few well-sized files without changing the data."""
    for layer in lake.layers(feed).values():
        if isinstance(layer, DailyTable):
            table = layer.with_stored_columns()
            existing_days = sorted(set(days).intersection(table.days()))
            table.rewrite(table.read(existing_days), existing_days)
