"""Incremental sessionization that handles offline plays arriving days late."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.days import Day, collect_distinct_days
from daybook.feeds import PLAYS
from daybook.functions.times import to_utc_date
from daybook.operators.joins import KeyFilter, lookup_join
from daybook.operators.sessions import session_slot, with_session_start
from daybook.operators.validation import valid_rows
from daybook.runtime import fits_broadcast, temporary_tables
from daybook.sources.files import Location
from daybook.sources.lake import Lake
from daybook.sources.tables import DailyTable
from daybook.streaming.runner import Sink, build_foreach_batch_writer

_SESSION_KEY = ["user_id", "session_start"]
_SLOT_KEY = ["user_id", "slot"]
_SLOTS_PER_DAY = 48
_DATE_SOURCE_COLUMNS = {"start_date": "session_start", "end_date": "last_played_at"}


class LiveSessions:
    """Maintain a table of listening sessions and their distinct play counts.

    A late play can extend any session or merge two, so sessions are never final and could not be evicted from a
    state store. Instead, each micro-batch is aggregated into 30-minute slots, which are merged with adjacent stored
    sessions. The largest stored session in a merge, the *base*, keeps its count, and a play ID index identifies the
    plays it has not yet counted. This avoids re-aggregating the history of a continuously active account. In an
    entirely new session, a slot that shares no IDs with other slots contributes its count directly, so most plays
    are never joined to their session.

    Index rows and sessions record the revision that wrote them. A base's count only covers index rows up to its own
    revision, so reprocessing a batch is idempotent whether or not the previous attempt completed.
    """

    name = "live_sessions"

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        path = lake.derived_path(self.name)
        session_schema = "user_id string, session_start timestamp, last_played_at timestamp, plays bigint, revision bigint"
        self.table = DailyTable(
            lake.spark,
            path,
            f"{session_schema}, end_date date, start_date date",
            "start_date",
        )
        index_schema = "user_id string, play_id string, slot bigint, revision bigint, event_date date"
        self.ids = DailyTable(lake.spark, f"{path}_ids", index_schema, "event_date")
        self._last_revision = Location(
            lake.spark, lake.derived_path(f"_{self.name}.revision")
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("revision", *_DATE_SOURCE_COLUMNS)

    def sinks(self, bronze: DataFrame) -> list[Sink]:
        return [
            Sink(
                build_foreach_batch_writer(
                    lambda batch, _: self.apply(batch), bronze, self.lake, self.name
                )
            )
        ]

    def apply(self, batch: DataFrame) -> None:
        revision = F.lit(self._next_revision()).cast("bigint")
        time_buckets = {
            "slot": session_slot("played_at"),
            "event_date": to_utc_date("played_at"),
        }
        by_play = (
            valid_rows(batch, PLAYS)
            .withColumns(time_buckets)
            .groupBy(*_SLOT_KEY, "event_date", "play_id")
        )
        with temporary_tables(self.lake.spark) as materialize:
            new_plays = materialize(
                by_play.agg(
                    F.min("played_at").alias("first"), F.max("played_at").alias("last")
                )
            )
            intervals = materialize(self._stretches(new_plays, materialize))
            date_columns = {
                name: to_utc_date(source)
                for name, source in _DATE_SOURCE_COLUMNS.items()
            }
            sessions = materialize(
                self._merged(intervals, new_plays, materialize).withColumns(
                    date_columns
                )
            )

            reopened_keys = intervals.filter("plays IS NOT NULL").selectExpr(
                "user_id", "first AS session_start"
            )
            affected_keys = reopened_keys.union(
                sessions.select(*_SESSION_KEY)
            ).withColumn("day", to_utc_date("session_start"))
            days = collect_distinct_days(affected_keys, "day")
            unchanged = self.table.read(days).join(reopened_keys, _SESSION_KEY, "anti")
            self.ids.append(new_plays.withColumn("revision", revision))
            self.table.rewrite(
                unchanged.unionByName(sessions.withColumn("revision", revision)), days
            )

    def _next_revision(self) -> int:
        """Allocate the next revision, scanning the index only if the revision file is missing or corrupt."""
        last_revision = (
            self._last_revision.read_json()
            or self.ids.read().agg(F.max("revision")).first()[0]
            or 0
        )
        self._last_revision.write_json(last_revision + 1)
        return last_revision + 1

    def _stretches(
        self, new_plays: DataFrame, materialize: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return new slots and adjacent stored sessions as intervals, with their merged session and ``is_base`` flag.

        ``certain`` is the play count an interval is known to contribute. If null, its play IDs must be deduplicated.
        """
        slots = materialize(_summarize_slots(new_plays, materialize))
        stored = (
            self.table.read()
            .filter(
                _build_date_pruning_filter(
                    collect_distinct_days(new_plays, "event_date")
                )
            )
            .drop(*_DATE_SOURCE_COLUMNS)
        )
        reopened = _find_adjacent_sessions(
            stored.withColumnsRenamed(
                {"session_start": "first", "last_played_at": "last"}
            ),
            slots,
        )

        intervals = with_session_start(
            reopened.unionByName(slots.drop("slot"), allowMissingColumns=True)
        )
        size_window = Window.partitionBy(*_SESSION_KEY).orderBy(
            F.desc_nulls_last("plays"), "first"
        )
        is_base = F.isnotnull("plays") & (F.row_number().over(size_window) == 1)
        is_new_session = (
            F.max("plays")
            .over(size_window.rowsBetween(Window.unboundedPreceding, 0))
            .isNull()
        )
        known_count = F.when(is_base, F.col("plays")).when(
            is_new_session, F.col("own_ids")
        )
        return intervals.withColumns({"is_base": is_base, "certain": known_count}).drop(
            "own_ids"
        )

    def _merged(
        self,
        intervals: DataFrame,
        new_plays: DataFrame,
        materialize: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Aggregate intervals into sessions, adding the distinct uncounted play IDs to the known counts."""
        non_bases = intervals.filter("plays IS NOT NULL AND NOT is_base")
        bases = intervals.filter("is_base")
        play_key = [*_SESSION_KEY, "play_id"]
        new_ids = _assign_ids_to_sessions(
            new_plays,
            intervals.filter("plays IS NULL AND certain IS NULL"),
            materialize,
        ).select(*play_key)
        if bases.isEmpty():
            uncounted_ids = new_ids.distinct()
        else:
            candidate_ids = materialize(
                new_ids.union(
                    _assign_ids_to_sessions(
                        self._ids_during(non_bases), non_bases, materialize
                    ).select(*play_key)
                )
            )
            indexed_ids = KeyFilter(
                candidate_ids, ["user_id", "play_id"], materialize
            ).split(self._ids_during(bases))[0]
            counted_ids = (
                _assign_ids_to_sessions(indexed_ids, bases, materialize)
                .filter("revision <= counted_through")
                .select(*play_key)
            )
            uncounted_ids = candidate_ids.subtract(counted_ids)

        partial_counts = intervals.unionByName(
            uncounted_ids.withColumn("certain", F.lit(1)), allowMissingColumns=True
        )
        return partial_counts.groupBy(*_SESSION_KEY).agg(
            F.max("last").alias("last_played_at"), F.sum("certain").alias("plays")
        )

    def _ids_during(self, intervals: DataFrame) -> DataFrame:
        days = F.explode(F.sequence(to_utc_date("first"), to_utc_date("last")))
        return self.ids.read(
            collect_distinct_days(intervals.withColumn("day", days), "day")
        )


def _summarize_slots(
    new_plays: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each slot's time range and ID count (``own_ids``), which is null if an ID may occur in another slot."""
    possible_duplicates, unique_plays = KeyFilter(
        new_plays, ["user_id", "play_id"], materialize, repeated=True
    ).split(new_plays)
    flagged = unique_plays.withColumn("is_own", F.lit(True)).unionByName(
        possible_duplicates.withColumn("is_own", F.lit(False))
    )
    unique_id_count = F.when(F.every("is_own"), F.count("*")).alias("own_ids")
    return flagged.groupBy(*_SLOT_KEY).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), unique_id_count
    )


def _find_adjacent_sessions(sessions: DataFrame, slots: DataFrame) -> DataFrame:
    """Return sessions that overlap or are adjacent to a slot. Joining on user and day keeps the rows per key low."""
    slot_ranges = sessions.withColumns(
        {"low": session_slot("first") - 1, "high": session_slot("last") + 1}
    )
    by_day = slot_ranges.withColumn(
        "day",
        F.expr(
            f"explode(sequence(low div {_SLOTS_PER_DAY}, high div {_SLOTS_PER_DAY}))"
        ),
    )
    join_condition = F.expr(
        f"user_id = listener AND day = slot div {_SLOTS_PER_DAY} AND slot >= low AND slot <= high"
    )
    matched = by_day.join(
        slots.selectExpr("user_id AS listener", "slot"), join_condition, "semi"
    )
    return matched.select(*sessions.columns).distinct()


def _build_date_pruning_filter(days: Sequence[Day]) -> Column:
    """Build a filter for sessions within a day of any of ``days`` that can be pushed down to skip Parquet files."""
    predicates = (
        f"start_date <= DATE'{day}' + 1 AND end_date >= DATE'{day}' - 1" for day in days
    )
    return F.expr(" OR ".join(predicates) or "false")


def _explode_slots(intervals: DataFrame) -> DataFrame:
    return intervals.withColumn(
        "slot", F.explode(F.sequence(session_slot("first"), session_slot("last")))
    )


def _assign_ids_to_sessions(
    ids: DataFrame, intervals: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Join play IDs to their sessions by slot, salting skewed slots by play ID. ``intervals`` must not overlap."""
    slots = materialize(
        _explode_slots(intervals).selectExpr(
            *_SLOT_KEY, "session_start", "revision AS counted_through"
        )
    )
    if not fits_broadcast(slots):
        ids = KeyFilter(slots, _SLOT_KEY, materialize).split(ids)[0]
    return lookup_join(ids, slots, _SLOT_KEY, "inner", spread_by=["play_id"])
