"""Queries that replay the archive through the streaming jobs, restarting them between deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.feeds import PLAYS, USERS
from daybook.plans.ingest import build_merged_history
from daybook.queries.workspace import FIRST_RUN, Workspace
from daybook.sources.drops import stream_drops
from daybook.spec import Feed
from daybook.streaming.layers import StreamedFeed
from daybook.streaming.outlets import EnrichedPlays, DeduplicatedPlays
from daybook.streaming.replay import replay_bronze, replay_lines
from daybook.streaming.sessions import LiveSessions
from daybook.streaming.totals import DailyCounts, HourlyTraffic, RejectMonitor


def stream_land_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream play files into Bronze, ingesting each line exactly once, and return the Bronze table."""
    workspace = Workspace(spark, data_dir)
    source = workspace.source(PLAYS)
    plays = StreamedFeed(workspace.lake, PLAYS)
    replay_lines(
        workspace.archive.lines(PLAYS),
        source,
        lambda: plays.land(stream_drops(spark, PLAYS, source, FIRST_RUN)),
    )
    return workspace.lake.bronze(PLAYS).read()


def stream_refine_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update Silver and quarantined plays as partial drops arrive, and return Silver."""
    return _refine_streamed(Workspace(spark, data_dir), PLAYS)


def stream_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the user history as partial extracts arrive, and return it."""
    return _refine_streamed(Workspace(spark, data_dir), USERS)


def stream_daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain play counts per event date, updating past dates when late plays arrive."""
    workspace = Workspace(spark, data_dir)
    counts = DailyCounts(workspace.lake)
    replay_bronze([workspace.archive.bronze(PLAYS)], PLAYS, counts.sinks)
    return counts.read()


def stream_hourly_with_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly traffic with a cutoff three days after the event date. Later arrivals are tracked separately."""
    workspace = Workspace(spark, data_dir)
    traffic = HourlyTraffic(workspace.lake)
    replay_bronze([workspace.archive.bronze(PLAYS)], PLAYS, traffic.sinks)
    return traffic.read()


def stream_dedup_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each valid play exactly once, on first arrival, ignoring duplicates from retries and later drops."""
    workspace = Workspace(spark, data_dir)
    deduplicated = DeduplicatedPlays(workspace.lake)
    replay_bronze([workspace.archive.bronze(PLAYS)], PLAYS, deduplicated.sinks)
    return deduplicated.read()


def stream_quarantine_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reject rate of each original or resent play file, flagging those above the alert threshold."""
    workspace = Workspace(spark, data_dir)
    monitor = RejectMonitor(workspace.lake)
    replay_bronze(
        [workspace.archive.bronze(PLAYS), workspace.archive.resent(PLAYS)],
        PLAYS,
        monitor.sinks,
    )
    return monitor.read()


def stream_enrich_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streaming plays with the user's country and plan as of the event time."""
    workspace = Workspace(spark, data_dir)
    workspace.lake.history(USERS).rewrite(
        build_merged_history(workspace.lake, USERS, workspace.archive.bronze(USERS))
    )
    enriched = EnrichedPlays(workspace.lake)
    replay_bronze([workspace.archive.bronze(PLAYS)], PLAYS, enriched.sinks)
    return enriched.read()


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize plays, extending and merging sessions when offline plays arrive late."""
    workspace = Workspace(spark, data_dir)
    sessions = LiveSessions(workspace.lake)
    replay_bronze([workspace.archive.bronze(PLAYS)], PLAYS, sessions.sinks)
    return sessions.read()


def _refine_streamed(workspace: Workspace, feed: Feed) -> DataFrame:
    replay_bronze(
        [workspace.archive.bronze(feed)],
        feed,
        StreamedFeed(workspace.lake, feed).refine,
    )
    return workspace.lake.silver(feed).read()
