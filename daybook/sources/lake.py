"""Directory layout of the data lake."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from daybook.days import Day, in_days
from daybook.sources.files import Location
from daybook.sources.tables import DailyTable, Table
from daybook.spec import DimensionFeed, FactFeed, Feed

_FINISHED = "finished"


@dataclass(frozen=True)
class Lake:
    """Raw, refined and rejected rows, stored under ``<root>/{bronze,silver,quarantine}/<feed>``.

    Tables built from Silver go under ``derived/``. Directories with a leading underscore store load
    status and streaming progress.
    """

    spark: SparkSession
    root: str

    def bronze(self, feed: Feed) -> DailyTable:
        return DailyTable(
            self.spark, f"{self.root}/bronze/{feed.name}", feed.bronze_schema
        )

    def quarantine(self, feed: Feed) -> DailyTable:
        return DailyTable(
            self.spark, f"{self.root}/quarantine/{feed.name}", feed.quarantine_schema
        )

    def facts(self, feed: FactFeed) -> DailyTable:
        return DailyTable(
            self.spark, f"{self.root}/silver/{feed.name}", feed.silver_schema
        )

    def history(self, feed: DimensionFeed) -> Table:
        return Table(self.spark, f"{self.root}/silver/{feed.name}", feed.silver_schema)

    def silver(self, feed: Feed) -> Table:
        """Return the fact table for an event feed, or the history table for a dimension."""
        return (
            self.history(feed) if isinstance(feed, DimensionFeed) else self.facts(feed)
        )

    def streamed_extracts(self, feed: DimensionFeed) -> DailyTable:
        """Return the table of candidate rows from streamed drops: one per entity, drop and micro-batch."""
        return DailyTable(
            self.spark, self.derived_path(f"{feed.name}_kept"), feed.typed_schema
        )

    def layers(self, feed: Feed) -> dict[str, Table]:
        return {
            "bronze": self.bronze(feed),
            "silver": self.silver(feed),
            "quarantine": self.quarantine(feed),
        }

    def read_layers(
        self, feed: Feed, days: Collection[Day] | None = None
    ) -> dict[str, DataFrame]:
        """Read each layer, optionally filtered to the given snapshot dates."""

        def read_table(table: Table) -> DataFrame:
            if isinstance(table, DailyTable):
                return table.read(days)
            return table.read() if days is None else table.read().filter(in_days(days))

        return {name: read_table(table) for name, table in self.layers(feed).items()}

    def derived_path(self, name: str) -> str:
        return f"{self.root}/derived/{name}"

    def stream_progress_path(self, name: str) -> str:
        return f"{self.root}/_streams/{name}"

    def mark_started(self, feed: Feed, days: Iterable[Day]) -> None:
        self._mark(feed, days, "started")

    def mark_finished(self, feed: Feed, days: Iterable[Day]) -> None:
        self._mark(feed, days, _FINISHED)

    def started_days(self, feed: Feed) -> list[Day]:
        """Return the days for which a load has started, including those with empty drops."""
        return self._load_marks(feed).names()

    def is_finished(self, feed: Feed, day: Day) -> bool:
        """Return whether the latest load of ``day`` wrote all three layers."""
        return (self._load_marks(feed) / day).read_json() == _FINISHED

    def mark_history_even(self, feed: DimensionFeed) -> None:
        """Mark the history as free of key skew. This stays true, as a drop adds at most one version per key."""
        self._even_mark(feed).write_json(True)

    def is_history_even(self, feed: DimensionFeed) -> bool:
        return self._even_mark(feed).exists()

    def _even_mark(self, feed: DimensionFeed) -> Location:
        return Location(self.spark, f"{self.root}/_loads/{feed.name}.even")

    def _mark(self, feed: Feed, days: Iterable[Day], status: str) -> None:
        marker_dir = self._load_marks(feed)
        for day in days:
            (marker_dir / day).write_json(status)

    def _load_marks(self, feed: Feed) -> Location:
        return Location(self.spark, f"{self.root}/_loads/{feed.name}")
