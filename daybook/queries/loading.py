"""Daily ingestion queries and their individual stages, from JSON drops to the Silver and quarantine tables."""

from __future__ import annotations

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.analytics.loads import count_rows_by_layer, summarize_layers
from daybook.feeds import FEEDS, PLAYS, USERS
from daybook.operators.history import earliest_entities
from daybook.operators.validation import valid_rows
from daybook.plans.ingest import ingest, ingest_feeds, land, store_quarantine
from daybook.queries.dataset import union_feed_reports
from daybook.queries.workspace import FIRST_RUN, Workspace
from daybook.runtime import run_concurrently
from daybook.sources.drops import export_drops, read_drops
from daybook.sources.lake import Lake
from daybook.spec import CORRUPT_RECORD, Feed


def land_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all play drops as strings with lineage columns, keeping corrupt records, and return Bronze."""
    return _load_bronze(Workspace(spark, data_dir), PLAYS)


def land_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all user extracts as strings with lineage columns, keeping corrupt records, and return Bronze."""
    return _load_bronze(Workspace(spark, data_dir), USERS)


def land_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds into Bronze and count total and corrupt rows per feed and snapshot date."""
    work = Workspace(spark, data_dir)
    grouped = union_feed_reports(spark, partial(_load_bronze, work)).groupBy(
        "feed", "snapshot_date"
    )
    return grouped.agg(
        F.count("*").alias("bronze_rows"), F.count(CORRUPT_RECORD).alias("corrupt_rows")
    )


def refine_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast, validate and deduplicate Bronze plays, and return the stored Silver fact table."""
    work = Workspace(spark, data_dir)
    work.refine(PLAYS, work.archive.bronze(PLAYS))
    return work.lake.facts(PLAYS).read()


def refine_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new user version history from the Bronze extracts and return the stored Silver table."""
    work = Workspace(spark, data_dir)
    work.refine(USERS, work.archive.bronze(USERS))
    return work.lake.history(USERS).read()


def refine_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build facts from only the resent plays, to preview them before they overwrite existing data."""
    work = Workspace(spark, data_dir)
    work.refine(PLAYS, work.archive.resent(PLAYS))
    return work.lake.facts(PLAYS).read()


def refine_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the user history from only the resent extracts."""
    work = Workspace(spark, data_dir)
    work.refine(USERS, work.archive.resent(USERS))
    return work.lake.history(USERS).read()


def merge_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the Bronze extracts into the existing user history and return the updated table."""
    work = Workspace(spark, data_dir)
    work.restore_history()
    work.refine(USERS, work.archive.bronze(USERS))
    return work.lake.history(USERS).read()


def quarantine_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return rejected plays with their raw values, cast results and all rejection reasons."""
    return _load_quarantine(Workspace(spark, data_dir), PLAYS)


def quarantine_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return rejected user rows with raw values, timestamp cast results and all rejection reasons."""
    return _load_quarantine(Workspace(spark, data_dir), USERS)


def quarantine_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw play lines and return their quarantine table, including the text of corrupt records."""
    work = Workspace(spark, data_dir)
    bronze_df = _load_bronze(work, PLAYS)
    store_quarantine(work.lake, PLAYS, bronze_df, work.lake.started_days(PLAYS))
    return work.lake.quarantine(PLAYS).read().drop("source_file")


def ingest_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest play drops from their source directories in date order and return Silver."""
    return _ingest_daily(Workspace(spark, data_dir), PLAYS).facts(PLAYS).read()


def ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest user extracts from their source directories in date order and return the new history table."""
    return _ingest_daily(Workspace(spark, data_dir), USERS).history(USERS).read()


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each play drop and summarize every layer by snapshot date."""
    lake = _ingest_daily(Workspace(spark, data_dir), PLAYS)
    return summarize_layers(lake.read_layers(PLAYS), lake.started_days(PLAYS))


def ingest_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the existing user history with one run per extract, and return it."""
    work = Workspace(spark, data_dir)
    work.restore_history()
    return _ingest_daily(work, USERS).history(USERS).read()


def ingest_daily_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both feeds one day at a time and count rows per feed, snapshot date and layer."""
    work = Workspace(spark, data_dir)
    days_by_feed = run_concurrently(
        spark, *(partial(work.restore_drops, feed) for feed in FEEDS)
    )
    ingest_feeds(work.lake, FEEDS, work.sources, chain(*days_by_feed), FIRST_RUN)
    return _counts_by_feed(work.lake)


def backfill_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all play drops in a single run and return Silver."""
    return _ingest_single_batch(Workspace(spark, data_dir), PLAYS).facts(PLAYS).read()


def backfill_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all extracts into the existing user history in a single run, and return it."""
    work = Workspace(spark, data_dir)
    work.restore_history()
    return _ingest_single_batch(work, USERS).history(USERS).read()


def backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty lake with one run per feed and count rows per feed, snapshot date and layer."""
    work = Workspace(spark, data_dir)
    run_concurrently(
        spark, *(partial(_ingest_single_batch, work, feed) for feed in FEEDS)
    )
    return _counts_by_feed(work.lake)


def export_json_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the facts as JSON drops with string values and read them back with the ingestion reader."""
    work = Workspace(spark, data_dir)
    return _export_and_read(work, PLAYS, work.archive.facts())


def json_drop_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export valid users, deduplicated per snapshot date, and read them back with the ingestion reader."""
    work = Workspace(spark, data_dir)
    return _export_and_read(
        work,
        USERS,
        earliest_entities(valid_rows(work.archive.bronze(USERS), USERS), USERS),
    )


def evolve_bronze_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``app_version`` to the schema for the latest drop and count Bronze rows by snapshot date and version.

    Earlier partitions are written without the column and are not rewritten, so it reads as null for them.
    """
    work = Workspace(spark, data_dir)
    days = work.restore_drops(PLAYS)
    evolved_feed = PLAYS.with_column("app_version")
    land(work.lake, PLAYS, work.source(PLAYS), days[:-1], FIRST_RUN)
    land(work.lake, evolved_feed, work.source(PLAYS), days[-1:], FIRST_RUN)
    return (
        work.lake.bronze(evolved_feed)
        .read()
        .groupBy("snapshot_date", "app_version")
        .agg(F.count("*").alias("row_count"))
    )


def _load_bronze(work: Workspace, feed: Feed) -> DataFrame:
    land(work.lake, feed, work.source(feed), work.restore_drops(feed), FIRST_RUN)
    return work.lake.bronze(feed).read()


def _load_quarantine(work: Workspace, feed: Feed) -> DataFrame:
    store_quarantine(
        work.lake, feed, work.archive.bronze(feed), work.archive.drops(feed)
    )
    return work.lake.quarantine(feed).read().drop(CORRUPT_RECORD)


def _ingest_daily(work: Workspace, feed: Feed) -> Lake:
    for day in work.restore_drops(feed):
        ingest(work.lake, feed, work.source(feed), day, FIRST_RUN)
    return work.lake


def _ingest_single_batch(work: Workspace, feed: Feed) -> Lake:
    ingest(work.lake, feed, work.source(feed), work.restore_drops(feed), FIRST_RUN)
    return work.lake


def _counts_by_feed(lake: Lake) -> DataFrame:
    return union_feed_reports(
        lake.spark,
        lambda feed: count_rows_by_layer(
            lake.read_layers(feed), lake.started_days(feed)
        ),
    )


def _export_and_read(work: Workspace, feed: Feed, df: DataFrame) -> DataFrame:
    columns = [*feed.columns, "snapshot_date"]
    days = export_drops(df.select(*columns), work.source(feed))
    return read_drops(df.sparkSession, feed, work.source(feed), days).select(*columns)
