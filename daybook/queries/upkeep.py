"""Queries for incremental maintenance of derived tables and for data erasure."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.analytics.loads import union_with_label
from daybook.days import Day, day_literal, collect_distinct_days, in_days, shift_day
from daybook.feeds import FEEDS, PLAYS, USERS
from daybook.functions.totals import safe_sum
from daybook.operators.facts import build_facts
from daybook.plans.derived import (
    ActiveListeners,
    DailyTitleTotals,
    PlaysByEventDay,
    UniquePlays,
)
from daybook.plans.erasure import erase_closed_accounts
from daybook.plans.warehouse import SegmentedPlays, StarSchema
from daybook.queries.dataset import ArchiveDataset, union_feed_reports
from daybook.queries.workspace import Workspace
from daybook.runtime import materialize, run_concurrently
from daybook.sources.lake import Lake
from daybook.spec import Feed


def dedup_across_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated plays, merge in the latest drop, and return each play with its delivery count."""
    workspace = Workspace(spark, data_dir)
    unique_plays = UniquePlays(workspace.lake)
    for facts, days in _split_backlog_and_latest(workspace.archive):
        unique_plays.update(facts, days)
    return unique_plays.read().drop("ingested_at", "source_file")


def incremental_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily totals per title, recompute the dates affected by resent drops, and return the totals."""
    workspace = Workspace(spark, data_dir)
    totals = DailyTitleTotals(workspace.lake)
    resent = workspace.archive.resent(PLAYS)
    totals.update(workspace.archive.facts(), workspace.archive.drops(PLAYS))
    totals.update(build_facts(resent, PLAYS), collect_distinct_days(resent))
    return totals.read()


def compact_by_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition facts by event date, merge in the latest drop, and return daily totals with a ``rewritten`` flag."""
    workspace = Workspace(spark, data_dir)
    by_event_day = PlaysByEventDay(workspace.lake)
    backlog, latest = _split_backlog_and_latest(workspace.archive)
    by_event_day.update(*backlog)
    rewritten_days = by_event_day.update(*latest)
    daily_totals = (
        by_event_day.read()
        .groupBy("event_date")
        .agg(
            F.count("*").alias("plays"),
            safe_sum("ms_played").alias("total_ms"),
            F.count_distinct("snapshot_date").alias("drops"),
        )
    )
    return daily_totals.withColumn("rewritten", in_days(rewritten_days, "event_date"))


def approx_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 1-, 7- and 28-day active listeners for each event date from sketches stored per drop."""
    workspace = Workspace(spark, data_dir)
    listeners = ActiveListeners(workspace.lake)
    listeners.update(workspace.archive.facts(), workspace.archive.drops(PLAYS))
    return listeners.read()


def propagate_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated plays with country and plan, then apply corrections from both feeds' resent drops."""
    workspace = Workspace(spark, data_dir)
    segmented = SegmentedPlays(workspace.lake)
    for read_batch in (workspace.archive.bronze, workspace.archive.resent):
        days, _ = run_concurrently(
            spark,
            *(
                partial(workspace.load, feed, read_batch(feed))
                for feed in (PLAYS, USERS)
            ),
        )
        UniquePlays(workspace.lake).update(
            workspace.lake.facts(PLAYS).read(days), days, stored=True
        )
        segmented.update(days)
    return segmented.read()


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a star schema in two batches (the backlog, then the last week) and return play totals per user key."""
    workspace = Workspace(spark, data_dir)
    star = StarSchema(workspace.lake)
    drops = workspace.archive.drops(PLAYS)
    is_backlog = (
        F.col("snapshot_date") <= day_literal(shift_day(drops[-1], -7))
        if drops
        else F.lit(False)
    )
    for batch_filter in (is_backlog, ~is_backlog):
        loads = (
            partial(
                workspace.load,
                feed,
                workspace.archive.bronze(feed).filter(batch_filter),
            )
            for feed in FEEDS
        )
        star.update(sorted(set().union(*run_concurrently(spark, *loads))))
    return star.totals()


def purge_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all layers, purge accounts missing from the last three extracts, and return row counts before and after."""
    workspace = Workspace(spark, data_dir)
    run_concurrently(
        spark,
        *(
            partial(workspace.load, feed, workspace.archive.bronze(feed))
            for feed in FEEDS
        ),
    )
    counts_before = materialize(_table_sizes(workspace.lake, "rows_before"))
    erase_closed_accounts(workspace.lake)
    counts = counts_before.join(
        _table_sizes(workspace.lake, "rows_after"), ["feed", "layer"]
    )
    return counts.selectExpr(
        "feed",
        "layer",
        "rows_before",
        "rows_before - rows_after AS rows_removed",
        "rows_after",
    )


def _split_backlog_and_latest(
    archive: ArchiveDataset,
) -> list[tuple[DataFrame, list[Day]]]:
    """Return two ``(facts, days)`` batches: the backlog of earlier drops, then the latest drop."""
    bronze = archive.bronze(PLAYS)
    drops = archive.drops(PLAYS)
    return [
        (build_facts(bronze.filter(in_days(days)), PLAYS), days)
        for days in (drops[:-1], drops[-1:])
    ]


def _table_sizes(lake: Lake, count_column: str) -> DataFrame:
    def count_rows_by_layer(feed: Feed) -> DataFrame:
        counts = {
            layer: df.selectExpr(f"count(*) AS {count_column}")
            for layer, df in lake.read_layers(feed).items()
        }
        return union_with_label(counts, "layer")

    return union_feed_reports(lake.spark, count_rows_by_layer)
