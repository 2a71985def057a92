"""An isolated source directory and lake where a query runs the production jobs on archived data."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from daybook.days import Day, collect_distinct_days, in_days
from daybook.feeds import USERS
from daybook.plans.ingest import load, refine_rows
from daybook.queries.dataset import ArchiveDataset
from daybook.runtime import create_scratch_folder
from daybook.sources.drops import write_drops
from daybook.sources.lake import Lake
from daybook.spec import Feed

# Fixed timestamps used instead of the current time to keep query results deterministic.
FIRST_RUN = datetime(2025, 11, 7, 2, tzinfo=UTC)
SECOND_RUN = datetime(2025, 11, 8, 2, tzinfo=UTC)


class Workspace:
    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        root = create_scratch_folder(spark, "workspace").path
        self.archive = ArchiveDataset(spark, data_dir)
        self.sources = f"{root}/source"
        self.lake = Lake(spark, f"{root}/lake")

    def source(self, feed: Feed) -> str:
        return f"{self.sources}/{feed.name}"

    def restore_drops(self, feed: Feed) -> list[Day]:
        """Write the archived lines to the feed's dated source directories and return their dates."""
        return write_drops(self.archive.lines(feed), self.source(feed))

    def restore_history(self) -> None:
        """Seed the lake's Silver users table with the archived history."""
        self.archive.stored_history().write.parquet(self.lake.history(USERS).path)

    def load(self, feed: Feed, bronze: DataFrame) -> list[Day]:
        """Write Bronze, Silver and quarantine for every drop in ``bronze`` and return the snapshot dates."""
        days = collect_distinct_days(bronze)
        load(self.lake, feed, bronze, days)
        return days

    def refine(
        self, feed: Feed, bronze: DataFrame, days: list[Day] | None = None
    ) -> list[Day]:
        """Write Silver and quarantine for ``days`` (default: all days in ``bronze``) and return those days."""
        days = collect_distinct_days(bronze) if days is None else days
        refine_rows(self.lake, feed, bronze.filter(in_days(days)), days)
        return days
