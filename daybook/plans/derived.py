"""Incrementally maintained tables derived from Silver plays.

Each ``update`` takes all facts from a set of drops. It is idempotent and rewrites only the partitions
that those drops affect.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.analytics.sketches import (
    build_listener_sketches,
    estimate_rolling_listeners,
)
from daybook.days import Day, collect_distinct_days, in_days
from daybook.feeds import PLAYS
from daybook.functions.totals import safe_sum
from daybook.operators.joins import KeyFilter, lookup_join
from daybook.runtime import temporary_tables
from daybook.sources.lake import Lake
from daybook.sources.tables import DailyTable


class UniquePlays:
    """Plays deduplicated across drops, keeping the first delivery of each.

    Redeliveries are stored separately in the small ``repeats`` table. A new drop therefore rewrites no older
    partition, and a play retracted by a corrected drop falls back to its next delivery.
    """

    def __init__(self, lake: Lake) -> None:
        path = lake.derived_path("unique_plays")
        self.table = DailyTable(lake.spark, path, PLAYS.silver_schema)
        self.repeats = DailyTable(lake.spark, f"{path}_repeats", PLAYS.silver_schema)

    def read(self) -> DataFrame:
        """Return each play with its delivery count and latest snapshot date."""
        redeliveries = (
            self.repeats.read()
            .groupBy("play_id")
            .agg(
                F.count_distinct("snapshot_date").alias("repeats"),
                F.max("snapshot_date").alias("last_repeat"),
            )
        )
        return (
            self.table.read()
            .join(redeliveries, "play_id", "left")
            .selectExpr(
                *PLAYS.silver_schema.names,
                "1 + coalesce(repeats, 0) AS deliveries",
                "coalesce(last_repeat, snapshot_date) AS last_snapshot_date",
            )
        )

    def update(
        self, facts: DataFrame, days: Sequence[Day], *, stored: bool = False
    ) -> None:
        """Replace any existing rows from the same drops with ``facts``. Drops may arrive out of order.

        Set ``stored`` to skip staging and repartitioning if the facts are already stored by drop, as in Silver.
        """
        with temporary_tables(facts.sparkSession) as persist:
            incoming = (
                self.table.conform(facts)
                if stored
                else persist(self.table.conform(facts))
            )
            existing = self._rivals(incoming, days, persist)
            deliveries = incoming.unionByName(existing, allowMissingColumns=True)
            # IDs are unique within a drop, so a single drop can only duplicate IDs that are already stored.
            multi_day = len(days) > 1
            dupe_filter = KeyFilter(
                deliveries if multi_day else existing,
                ["play_id"],
                persist,
                repeated=multi_day,
            )
            dupes, unique = dupe_filter.split(incoming)
            dupes = persist(dupes.unionByName(existing, allowMissingColumns=True))
            stats = dupes.groupBy("play_id").agg(
                F.min("snapshot_date").alias("first_day"), F.count("*").alias("n")
            )
            ranked = lookup_join(
                dupes,
                persist(stats.filter("n > 1")),
                ["play_id"],
                "left",
                ["play_id"],
                key_size="n",
            )
            ranked = ranked.withColumn(
                "is_first", F.expr("(snapshot_date = first_day) IS NOT FALSE")
            )
            self._store(
                self.table.for_writing(unique, regroup=not stored),
                ranked,
                days,
                persist,
            )

    def _rivals(
        self,
        incoming: DataFrame,
        days: Sequence[Day],
        persist: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return stored deliveries from other days whose rank may change, with a ``was_first`` flag."""
        originals, repeats = (
            table.read()
            .filter(~in_days(days))
            .withColumn("was_first", F.lit(table is self.table))
            for table in (self.table, self.repeats)
        )
        if {*self.table.days(), *self.repeats.days()}.issubset(days):
            return originals.limit(0)
        # A correction also rechecks all redeliveries, since an interrupted run may have left one in both tables.
        to_recheck = (
            self.repeats.empty()
            if set(days).isdisjoint(self.table.days())
            else self.repeats.read()
        )
        key_filter = KeyFilter(
            incoming.union(self.table.read(days)).union(to_recheck),
            ["play_id"],
            persist,
        )
        return persist(key_filter.matching(originals.unionByName(repeats)))

    def _store(
        self,
        unique: DataFrame,
        ranked: DataFrame,
        days: Sequence[Day],
        persist: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Write ``days`` and move stored deliveries whose first-delivery status changed to the other table.

        Rows are written to the target table before removal from the source, so an interrupted update can be rerun.
        """
        delivery_key = ["play_id", "snapshot_date"]
        columns = PLAYS.silver_schema.names
        moved = persist(
            ranked.filter("was_first <> is_first").dropDuplicates(delivery_key)
        )
        if moved_days := collect_distinct_days(moved):
            self.repeats.append(moved.filter("NOT is_first"))
            moved_filter = KeyFilter(moved, delivery_key, persist)
        for table, predicate in (
            (self.table, "is_first"),
            (self.repeats, "NOT is_first"),
        ):
            rows = ranked.filter("was_first IS NULL").filter(predicate).select(*columns)
            passthrough = unique if table is self.table else table.empty()
            if moved_days:
                candidates, unmatched = moved_filter.split(table.read(moved_days))
                retained = candidates.join(moved, delivery_key, "anti")
                rows = rows.unionByName(retained).unionByName(
                    moved.filter(predicate).select(*columns)
                )
                passthrough = passthrough.unionByName(unmatched)
            rows = passthrough.unionByName(table.for_writing(rows, regroup=True))
            table.rewrite(rows, [*days, *moved_days], regroup=False)


class PlaysByEventDay:
    """A copy of Silver partitioned by ``event_date``, so that filters on it can prune partitions."""

    def __init__(self, lake: Lake) -> None:
        path = lake.derived_path("plays_by_event_day")
        self.table = DailyTable(lake.spark, path, PLAYS.silver_schema, "event_date")

    def read(self) -> DataFrame:
        return self.table.read()

    def update(self, facts: DataFrame, days: Sequence[Day]) -> list[Day]:
        """Replace existing rows from the same drops with ``facts`` and return the rewritten event dates.

        Affected partitions are rewritten in full, so late-arriving data does not accumulate as small files.
        """
        superseded = self.table.read().filter(in_days(days))
        affected_days = collect_distinct_days(
            superseded.unionByName(facts), "event_date"
        )
        self.table.rewrite(
            self.table.read(affected_days).filter(~in_days(days)).unionByName(facts),
            affected_days,
        )
        return affected_days


class DailyTitleTotals:
    """Play count and listening time per event date and title.

    Partial aggregates are also stored per drop, so a corrected drop can be applied without reading other facts.
    """

    _TOTALS = "event_date date, content_id string, plays bigint, total_ms bigint"

    def __init__(self, lake: Lake) -> None:
        path = lake.derived_path("daily_title_totals")
        self.table = DailyTable(lake.spark, path, self._TOTALS, "event_date")
        self._by_drop = DailyTable(
            lake.spark, f"{path}_by_drop", f"{self._TOTALS}, snapshot_date date"
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def update(self, facts: DataFrame, days: Sequence[Day]) -> list[Day]:
        """Recompute and return the event dates affected by the old or new delivery of ``days``."""
        partial_aggs = facts.groupBy("snapshot_date", "event_date", "content_id").agg(
            F.count("*").alias("plays"), safe_sum("ms_played").alias("total_ms")
        )
        with temporary_tables(facts.sparkSession) as persist:
            incoming = persist(partial_aggs)
            affected_days = collect_distinct_days(
                self._by_drop.read(days).unionByName(incoming), "event_date"
            )
            retained = self._by_drop.read().filter(
                ~in_days(days) & in_days(affected_days, "event_date")
            )
            totals = (
                retained.unionByName(incoming)
                .groupBy("event_date", "content_id")
                .agg(
                    F.sum("plays").alias("plays"),
                    safe_sum("total_ms").alias("total_ms"),
                )
            )
            # Replace the old partial aggregates last: a retry needs them to find the event dates to recompute.
            self.table.rewrite(totals, affected_days)
            self._by_drop.replace(incoming, days)
        return affected_days


class ActiveListeners:
    """Approximate distinct listeners over rolling windows, based on one small sketch per drop and event date."""

    def __init__(self, lake: Lake) -> None:
        schema = "event_date date, listeners binary, snapshot_date date"
        self.table = DailyTable(
            lake.spark, lake.derived_path("listener_sketches"), schema
        )

    def read(self) -> DataFrame:
        return estimate_rolling_listeners(self.table.read())

    def update(self, facts: DataFrame, days: Sequence[Day]) -> None:
        self.table.replace(build_listener_sketches(facts), days)


def update_derived_tables(lake: Lake, days: Sequence[Day]) -> None:
    """Update every derived table from the stored Silver plays for ``days``."""
    facts = lake.facts(PLAYS).read(days)
    UniquePlays(lake).update(facts, days, stored=True)
    for table_cls in (PlaysByEventDay, DailyTitleTotals, ActiveListeners):
        table_cls(lake).update(facts, days)
