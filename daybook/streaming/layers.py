"""Incrementally update Bronze, Silver and quarantine from partial drops that may arrive out of order.

The tables remain plain Parquet, so any batch job can run on them while the stream is stopped.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from daybook.days import Day, collect_distinct_days, in_days
from daybook.operators.facts import build_facts, earliest_events, compute_fact_changes
from daybook.operators.history import earliest_entities, merge_history
from daybook.operators.joins import KeyFilter, lookup_join, scan_position
from daybook.operators.validation import rejected_rows, valid_rows
from daybook.runtime import run_concurrently, temporary_tables
from daybook.sources.lake import Lake
from daybook.sources.tables import DailyTable
from daybook.spec import DimensionFeed, FactFeed, Feed
from daybook.streaming.appender import append_once
from daybook.streaming.runner import Sink, build_foreach_batch_writer


class StreamedFeed:
    """The streaming counterparts of the batch jobs ``land``, ``refine`` and ``ingest`` for one feed."""

    def __init__(self, lake: Lake, feed: Feed) -> None:
        self.lake = lake
        self.feed = feed

    def land(self, source_df: DataFrame) -> list[Sink]:
        """Append the output of ``stream_drops`` to Bronze. Later files for a day append to its partition."""
        stream_name = f"{self.feed.name}_land"
        return [
            Sink(
                build_foreach_batch_writer(
                    partial(self._land_batch, stream_name),
                    source_df,
                    self.lake,
                    stream_name,
                )
            )
        ]

    def refine(self, bronze: DataFrame) -> list[Sink]:
        """Keep Silver and quarantine equal to the batch job's output for all rows received so far."""
        stream_name = f"{self.feed.name}_refine"
        return [
            Sink(
                build_foreach_batch_writer(
                    partial(self._refine_batch, stream_name),
                    bronze,
                    self.lake,
                    stream_name,
                )
            )
        ]

    def ingest(self, source_df: DataFrame) -> list[Sink]:
        """Land and refine in one stream. Each batch is refined from its Bronze files, so JSON is parsed once."""
        stream_name = f"{self.feed.name}_ingest"

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self._refine_batch(
                stream_name, self._land_batch(stream_name, batch, batch_id), batch_id
            )

        return [
            Sink(
                build_foreach_batch_writer(
                    process_batch, source_df, self.lake, stream_name
                )
            )
        ]

    def _land_batch(
        self, stream_name: str, batch: DataFrame, batch_id: int
    ) -> DataFrame:
        progress_path = f"{self.lake.stream_progress_path(stream_name)}/bronze"
        return append_once(
            self.lake.bronze(self.feed), batch, progress_path, batch_id, regroup=False
        )

    def _refine_batch(self, stream_name: str, batch: DataFrame, batch_id: int) -> None:
        lake, feed = self.lake, self.feed
        upsert = upsert_history if isinstance(feed, DimensionFeed) else upsert_facts
        progress_path = f"{lake.stream_progress_path(stream_name)}/quarantine"
        run_concurrently(
            lake.spark,
            partial(upsert, lake, feed, batch),
            partial(
                append_once,
                lake.quarantine(feed),
                rejected_rows(batch, feed),
                progress_path,
                batch_id,
            ),
        )


def upsert_facts(lake: Lake, feed: FactFeed, batch: DataFrame) -> None:
    """Upsert a micro-batch of events into Silver. Retrying an interrupted upsert adds only the missing rows.

    New events are appended. A partition is rewritten only if a duplicate with an earlier record time
    supersedes one of its existing rows.
    """
    silver = lake.facts(feed)
    days = set(collect_distinct_days(batch))
    existing_days = days.intersection(silver.days())
    if existing_days:
        _merge_into_partitions(
            silver, feed, batch.filter(in_days(existing_days)), existing_days
        )
    if new_days := days - existing_days:
        silver.replace(
            build_facts(batch.filter(in_days(new_days)), feed),
            regroup=len(new_days) > 1,
        )


def _merge_into_partitions(
    silver: DailyTable, feed: FactFeed, batch: DataFrame, days: Collection[Day]
) -> None:
    with temporary_tables(silver.spark) as materialize:
        added_df, superseded_df = compute_fact_changes(
            silver.read(days), batch, feed, materialize
        )
        if rewrite_days := collect_distinct_days(superseded_df):
            key_filter = KeyFilter(
                superseded_df, [*feed.key, "snapshot_date"], materialize
            )
            union_df = silver.read(rewrite_days).unionByName(
                added_df.filter(in_days(rewrite_days))
            )
            deduped_df = key_filter.others(union_df).unionByName(
                earliest_events(key_filter.matching(union_df), feed)
            )
            silver.rewrite(deduped_df, rewrite_days, regroup=len(rewrite_days) > 1)
        if len(rewrite_days) < len(days):
            silver.append(added_df.filter(~in_days(rewrite_days)))


def upsert_history(lake: Lake, feed: DimensionFeed, batch: DataFrame) -> None:
    """Upsert a micro-batch into the SCD2 history. Only the batch's entities are sorted; others pass through.

    A new row can supersede the row previously selected for its entity in the same drop. The superseded
    version is then retracted, unless another drop also contains it. Other drops are read only for that check.
    """
    extracts = lake.streamed_extracts(feed)
    history = lake.history(feed)
    days = collect_distinct_days(batch)
    version_key = [*feed.key, "valid_from"]
    with temporary_tables(lake.spark) as materialize:
        extracts.append(earliest_entities(valid_rows(batch, feed), feed))
        key_filter = KeyFilter(batch, feed.key, materialize)
        incoming_df = materialize(
            earliest_entities(
                key_filter.matching(_read_candidate_rows(lake, feed, days)), feed
            )
        )
        existing_df = materialize(key_filter.matching(history.read()))
        retracted_df = materialize(
            existing_df.filter(in_days(days)).join(
                incoming_df, [*version_key, "snapshot_date"], "anti"
            )
        )
        if not retracted_df.isEmpty():
            other_days_df = _read_candidate_rows(
                lake,
                feed,
                {*extracts.days(), *lake.started_days(feed)}.difference(days),
            )
            matched_df = lookup_join(
                other_days_df,
                retracted_df.select(*feed.key),
                feed.key,
                "semi",
                [scan_position()],
            )
            incoming_df = incoming_df.unionByName(
                earliest_entities(matched_df, feed).join(
                    retracted_df, version_key, "semi"
                )
            )
        retained_df = existing_df.filter(
            existing_df.snapshot_date.isNull() | ~in_days(days)
        )
        history.rewrite(
            key_filter.others(history.read()).unionByName(
                merge_history(retained_df, incoming_df, feed)
            )
        )


def _read_candidate_rows(
    lake: Lake, feed: DimensionFeed, days: Collection[Day]
) -> DataFrame:
    """Read the valid candidate rows for each entity on ``days``, from earlier micro-batches and batch loads."""
    bronze_df = lake.bronze(feed).read(set(days).intersection(lake.started_days(feed)))
    return (
        lake.streamed_extracts(feed).read(days).unionByName(valid_rows(bronze_df, feed))
    )
