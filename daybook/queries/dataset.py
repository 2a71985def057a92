"""Query inputs: an archive of source deliveries, or a lake maintained by the jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daybook.analytics.loads import union_with_label
from daybook.days import Day, collect_distinct_days
from daybook.feeds import FEEDS, PLAYS, USERS
from daybook.operators.facts import as_facts, build_facts, deduplicate_events
from daybook.operators.history import build_history, kept_rows
from daybook.operators.validation import rejected_rows, valid_rows
from daybook.runtime import run_concurrently, materialize_for_broadcast
from daybook.sources.files import Location
from daybook.sources.lake import Lake
from daybook.sources.schemas import check_schema
from daybook.spec import CORRUPT_RECORD, Feed

_LINE_TABLES = {PLAYS.name: "play_lines", USERS.name: "user_lines"}
_LINE_SCHEMA = "line_id bigint, snapshot_date date, file_name string, raw_line string"


class FeedDataset(ABC):
    """Read interface to both feeds for reports. Facts and history omit ``source_file`` and ``ingested_at``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def bronze_path(self, feed: Feed) -> str: ...

    @abstractmethod
    def bronze(self, feed: Feed) -> DataFrame: ...

    @abstractmethod
    def quarantine(self, feed: Feed) -> DataFrame: ...

    @abstractmethod
    def facts(self) -> DataFrame: ...

    @abstractmethod
    def fact_keys(self) -> DataFrame:
        """Return the ``snapshot_date`` and ``play_id`` of every fact, without having to rank duplicates."""

    @abstractmethod
    def unique_plays(self) -> DataFrame:
        """Deduplicate facts across drops, keeping the row from the earliest drop for each play."""

    @abstractmethod
    def history(self) -> DataFrame: ...

    @abstractmethod
    def stored_history(self) -> DataFrame:
        """Return the user history exactly as written by previous runs."""

    def drops(self, feed: Feed) -> list[Day]:
        return collect_distinct_days(self.bronze(feed))

    def kept_users(self) -> DataFrame:
        return kept_rows(without_provenance(self.bronze(USERS)), USERS)

    def segment_history(self) -> DataFrame:
        """Return each user's validity intervals, countries and plans, materialized for joining to plays."""
        return materialize_for_broadcast(
            self.history().select(*USERS.key, "valid_from", "valid_to", *USERS.tracked)
        )

    def check_bronze_schema(self, feed: Feed) -> None:
        """Raise if the stored files do not match the declared Bronze schema. ``_corrupt_record`` is optional."""
        stored = self.spark.read.parquet(self.bronze_path(feed)).drop(CORRUPT_RECORD)
        check_schema(
            stored.schema,
            self.bronze(feed).drop(CORRUPT_RECORD).schema,
            f"Bronze {feed.name}",
        )


class ArchiveDataset(FeedDataset):
    """A dataset backed by a folder of ``<table>.parquet`` tables of source deliveries.

    ``bronze_<feed>`` holds ingested drops, ``resent_<feed>`` redeliveries of some of them,
    ``play_lines`` and ``user_lines`` the raw lines of drops not yet ingested, and ``stored_users`` the history
    from previous runs. An archive has no Silver layer, so facts and history are computed on read.
    """

    def bronze_path(self, feed: Feed) -> str:
        return self._path(f"bronze_{feed.name}")

    def bronze(self, feed: Feed) -> DataFrame:
        return self.spark.read.schema(feed.bronze_schema).parquet(
            self.bronze_path(feed)
        )

    def resent(self, feed: Feed) -> DataFrame:
        return self.spark.read.schema(feed.bronze_schema).parquet(
            self._path(f"resent_{feed.name}")
        )

    def lines(self, feed: Feed) -> DataFrame:
        return self.spark.read.schema(_LINE_SCHEMA).parquet(
            self._path(_LINE_TABLES[feed.name])
        )

    def quarantine(self, feed: Feed) -> DataFrame:
        return rejected_rows(self.bronze(feed), feed)

    def facts(self) -> DataFrame:
        return build_facts(without_provenance(self.bronze(PLAYS)), PLAYS)

    def fact_keys(self) -> DataFrame:
        return (
            valid_rows(self.bronze(PLAYS), PLAYS)
            .select("snapshot_date", "play_id")
            .distinct()
        )

    def unique_plays(self) -> DataFrame:
        return as_facts(
            deduplicate_events(
                valid_rows(without_provenance(self.bronze(PLAYS)), PLAYS), PLAYS
            ),
            PLAYS,
        )

    def history(self) -> DataFrame:
        return build_history(self.kept_users(), USERS)

    def stored_history(self) -> DataFrame:
        return self.spark.read.schema(USERS.silver_schema).parquet(
            self._path("stored_users")
        )

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"


class LakeDataset(FeedDataset):
    """A dataset backed by a lake. Reads the stored Silver and quarantine tables instead of recomputing them."""

    @property
    def lake(self) -> Lake:
        return Lake(self.spark, self.folder)

    def bronze_path(self, feed: Feed) -> str:
        return self.lake.bronze(feed).path

    def bronze(self, feed: Feed) -> DataFrame:
        return self.lake.bronze(feed).read()

    def quarantine(self, feed: Feed) -> DataFrame:
        return self.lake.quarantine(feed).read()

    def facts(self) -> DataFrame:
        return without_provenance(self.lake.facts(PLAYS).read())

    def fact_keys(self) -> DataFrame:
        return self.facts().select("snapshot_date", "play_id")

    def unique_plays(self) -> DataFrame:
        return deduplicate_events(self.facts(), PLAYS)

    def history(self) -> DataFrame:
        return without_provenance(self.stored_history())

    def stored_history(self) -> DataFrame:
        return self.lake.history(USERS).read()


def open_dataset(spark: SparkSession, folder: str) -> FeedDataset:
    is_lake = Location(spark, f"{folder}/bronze").exists()
    return LakeDataset(spark, folder) if is_lake else ArchiveDataset(spark, folder)


def without_provenance(df: DataFrame) -> DataFrame:
    """Drop ``ingested_at`` and ``source_file``. Reports do not show them, and they add significant shuffle cost."""
    return df.drop("ingested_at", "source_file")


def union_feed_reports(
    spark: SparkSession, build_report: Callable[[Feed], DataFrame]
) -> DataFrame:
    """Union the reports of both feeds, with a leading ``feed`` column. Any eager Spark jobs run concurrently."""
    reports = run_concurrently(spark, *(partial(build_report, feed) for feed in FEEDS))
    return union_with_label({feed.name: df for feed, df in zip(FEEDS, reports)}, "feed")
