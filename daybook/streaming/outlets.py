"""Append-only tables of streamed plays for downstream systems. Written rows are modified only by erasure."""

from __future__ import annotations

from pyspark.sql import DataFrame

from daybook.analytics.listening import with_user_version
from daybook.feeds import PLAYS, USERS
from daybook.operators.dedup import deduplicate_within_batches
from daybook.operators.joins import scan_position
from daybook.operators.validation import valid_rows
from daybook.sources.lake import Lake
from daybook.sources.tables import DailyTable
from daybook.streaming.appender import append_once
from daybook.streaming.runner import (
    Sink,
    build_append_writer,
    build_foreach_batch_writer,
)

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class DeduplicatedPlays:
    """Valid plays deduplicated by ``play_id``, keeping the first occurrence however late duplicates arrive.

    IDs are retained indefinitely. That state outgrows executor memory, so it is stored in RocksDB, where a
    micro-batch costs one lookup per row rather than a scan of all earlier plays.
    """

    name = "first_sightings"

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        schema = (
            "play_id string, user_id string, content_id string, device_id string,"
            " played_at timestamp, ms_played bigint, snapshot_date date"
        )
        self.table = DailyTable(lake.spark, lake.derived_path(self.name), schema)

    def read(self) -> DataFrame:
        return self.table.read()

    def sinks(self, bronze_df: DataFrame) -> list[Sink]:
        deduped_df = deduplicate_within_batches(
            self.table.conform(valid_rows(bronze_df, PLAYS)), "play_id"
        ).dropDuplicates(["play_id"])
        return [
            Sink(
                build_append_writer(self.table, deduped_df, self.lake, self.name),
                _ROCKSDB_STATE_SETTINGS,
            )
        ]


class EnrichedPlays:
    """Valid plays enriched with country and plan through a point-in-time join to the user history.

    The history is reloaded for each micro-batch.
    """

    name = "enriched_plays"

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        schema = (
            "snapshot_date date, play_id string, user_id string, played_at timestamp, ms_played bigint,"
            " valid_from timestamp, country string, plan_tier string"
        )
        self.table = DailyTable(lake.spark, lake.derived_path(self.name), schema)

    def read(self) -> DataFrame:
        return self.table.read()

    def sinks(self, bronze_df: DataFrame) -> list[Sink]:
        return [
            Sink(
                build_foreach_batch_writer(self.apply, bronze_df, self.lake, self.name)
            )
        ]

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        enriched_df = with_user_version(
            valid_rows(batch, PLAYS), self.lake.history(USERS).read(), scan_position()
        )
        append_once(
            self.table,
            enriched_df,
            f"{self.lake.stream_progress_path(self.name)}/table",
            batch_id,
        )
