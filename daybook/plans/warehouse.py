"""Incrementally maintained tables of plays enriched with point-in-time user attributes.

A late-arriving or corrected user row can affect plays in any partition. Each table stores the user versions it was
last built with, so it can detect which users changed and repeat the lookup for only their plays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.analytics.listening import with_user_version
from daybook.days import Day, collect_distinct_days, in_days
from daybook.feeds import PLAYS, USERS
from daybook.functions.totals import safe_sum
from daybook.operators.history import kept_rows
from daybook.operators.joins import KeyFilter, join_version_as_of
from daybook.operators.ordered import with_global_row_number
from daybook.plans.derived import UniquePlays
from daybook.runtime import bounded_tasks, temporary_tables
from daybook.sources.files import Location
from daybook.sources.lake import Lake
from daybook.sources.tables import DailyTable, Table

UNKNOWN_USER_KEY = 0

_PLAY_SCHEMA = (
    "play_id string, user_id string, content_id string, device_id string, played_at timestamp, ms_played bigint,"
    " event_date date, snapshot_date date"
)
_VERSION_SCHEMA = "user_id string, country string, plan_tier string, valid_from timestamp, valid_to timestamp"
# Each task writes one file per day in its data. Up to this limit, the extra files cost less than reshuffling all plays.
_MAX_FILES_PER_TASK = 32


@dataclass(frozen=True)
class PlayChangeSet:
    """Plays inserted into or deleted from the ``days`` partitions. Plays that do not match ``ids`` are unchanged."""

    days: Sequence[Day]
    ids: KeyFilter


class VersionedPlays:
    """Plays partitioned by snapshot date, with ``attribute_schema`` columns added by ``lookup(plays, versions)``."""

    def __init__(
        self,
        lake: Lake,
        name: str,
        attribute_schema: str,
        lookup: Callable[[DataFrame, DataFrame], DataFrame],
    ):
        path = lake.derived_path(name)
        interval_schema = "user_id string, valid_from timestamp, valid_to timestamp"
        self.table = DailyTable(lake.spark, path, f"{_PLAY_SCHEMA}, {attribute_schema}")
        self.versions_used = Table(
            lake.spark, f"{path}_versions", f"{interval_schema}, {attribute_schema}"
        )
        self._carried = self.versions_used.schema.names[3:]
        self._look_up = lookup

    def update(
        self,
        plays: DataFrame,
        days: Sequence[Day],
        versions: DataFrame,
        change_set: PlayChangeSet | None = None,
    ) -> list[Day]:
        """Overwrite ``days`` with ``plays``, sync the other days with ``versions``, and return those that were stale.

        If ``change_set`` is given, ``plays`` also replaces the stored plays that it matches.
        """

        def read_retained_plays(requested_days: Iterable[Day]) -> DataFrame:
            if change_set is None:
                return self.table.read(requested_days)
            remaining = change_set.ids.split(self.table.read(change_set.days))[1]
            return self.table.read(
                set(requested_days).difference(change_set.days)
            ).unionByName(remaining)

        new_versions = self.versions_used.conform(versions)
        stale_days = []
        num_days = len(days) + (len(change_set.days) if change_set else 0)
        rows = self.table.for_writing(
            self._look_up(plays, new_versions), regroup=num_days > _MAX_FILES_PER_TASK
        )
        with temporary_tables(plays.sparkSession) as materialize:
            if other_days := set(self.table.days()).difference(days):
                changed = (
                    new_versions.union(self.versions_used.read())
                    .groupBy(*new_versions.columns)
                    .count()
                    .filter("count = 1")
                )
                user_filter = KeyFilter(changed, ["user_id"], materialize)
                affected_plays = user_filter.split(read_retained_plays(other_days))[
                    0
                ].withColumn("old", F.struct(*self._carried))
                recomputed = self._look_up(
                    affected_plays.drop(*self._carried),
                    materialize(user_filter.split(new_versions)[0]),
                )
                recomputed = materialize(
                    recomputed.withColumn(
                        "differs", F.col("old") != F.struct(*self._carried)
                    ).drop("old")
                )
                stale_days = sorted(
                    {
                        *collect_distinct_days(recomputed.filter("differs")),
                        *(change_set.days if change_set else ()),
                    }
                )
                rows = rows.union(
                    self.table.for_writing(
                        recomputed.filter(in_days(stale_days)), regroup=True
                    )
                )
                # Plays of unchanged users are already grouped by day when read, so they need no repartitioning.
                rows = rows.unionByName(
                    user_filter.split(read_retained_plays(stale_days))[1]
                )

            self.table.rewrite(rows, [*days, *stale_days], regroup=False)
            # Write the versions last, so a retry after a failure can still find the affected users from the old ones.
            self.versions_used.rewrite(new_versions)
        return stale_days


class SegmentedPlays:
    """``UniquePlays`` enriched with the user's country and plan as of the start of each play."""

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self.plays = VersionedPlays(
            lake,
            "segmented_plays",
            "country string, plan_tier string",
            with_user_version,
        )

    def read(self) -> DataFrame:
        return self.plays.table.read()

    def update(self, days: Sequence[Day]) -> None:
        """Sync with the user history and unique plays, both of which must already include the drops for ``days``.

        A corrected drop can move a play to another partition. Such partitions are detected by a checksum of their
        play IDs. Only the IDs in the given drops are reprocessed there, unless other IDs also differ.
        """
        unique_plays = UniquePlays(self.lake).table
        history = self.lake.history(USERS).read()
        plays, change_set = unique_plays.read(days), None
        if other_days := {*unique_plays.days(), *self.plays.table.days()}.difference(
            days
        ):
            other_days = _find_mismatched_days(
                self._deliveries(unique_plays, other_days)
            )
        with temporary_tables(self.lake.spark) as materialize:
            if other_days:
                id_filter = KeyFilter(
                    self._deliveries(unique_plays, days), ["play_id"], materialize
                )
                days = sorted(
                    {
                        *days,
                        *_find_mismatched_days(
                            id_filter.split(self._deliveries(unique_plays, other_days))[
                                1
                            ]
                        ),
                    }
                )
                change_set = PlayChangeSet(
                    [day for day in other_days if day not in days], id_filter
                )
                plays = unique_plays.read(days).unionByName(
                    id_filter.split(unique_plays.read(change_set.days))[0]
                )
            self.plays.update(plays, days, history, change_set)

    def _deliveries(self, unique_plays: DailyTable, days: Iterable[Day]) -> DataFrame:
        """Union the play keys of both tables for ``days``. Keys present in both appear twice."""
        key_columns = ["snapshot_date", "play_id"]
        return (
            unique_plays.read(days)
            .select(*key_columns)
            .union(self.plays.table.read(days).select(*key_columns))
        )


def _find_mismatched_days(play_keys: DataFrame) -> list[Day]:
    checksums = play_keys.groupBy("snapshot_date").agg(
        F.bit_xor(F.xxhash64("play_id")).alias("difference")
    )
    return collect_distinct_days(checksums.filter("difference <> 0"))


class StarSchema:
    """A user dimension with a stable surrogate ``user_key`` per version, and a plays fact table that references it.

    Plays with no matching version get key 0. Plays retain ``user_id`` so they can be joined to late-arriving versions.
    """

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self.users = Table(
            lake.spark,
            lake.derived_path("dim_users"),
            f"user_key bigint, {_VERSION_SCHEMA}",
        )
        self.plays = VersionedPlays(
            lake, "fact_plays", "user_key bigint", _with_user_key
        )
        self._last_key = Location(lake.spark, lake.derived_path("_dim_users.last_key"))

    def update(self, days: Sequence[Day]) -> None:
        """Load both feeds from the lake for ``days``, and re-key the plays affected by late-arriving versions."""
        shuffle_inputs = (
            self.lake.bronze(USERS).read(days),
            self.lake.history(USERS).read(),
        )
        with bounded_tasks(self.lake.spark, *shuffle_inputs), temporary_tables(
            self.lake.spark
        ) as materialize:
            self._number_versions(days, materialize)
        self.plays.update(self.lake.facts(PLAYS).read(days), days, self.users.read())

    def totals(self) -> DataFrame:
        """Return the user dimension with the play count and total listening time for each key."""
        by_key = self.plays.table.read().groupBy("user_key")
        play_totals = by_key.agg(
            F.count("*").alias("plays"), safe_sum("ms_played").alias("total_ms")
        )
        joined = self.users.read().join(play_totals, "user_key", "left")
        return joined.withColumns(
            {
                name: F.expr(f"if(plays IS NULL, 0, {name})")
                for name in ("plays", "total_ms")
            }
        )

    def _number_versions(
        self, days: Sequence[Day], materialize: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Sync the dimension with the history. New versions get sequential keys, ordered by first-seen date, then user.

        The key high-water mark is stored separately, so keys of erased or retracted versions are never reused.
        """
        join_keys = ["user_id", "valid_from"]
        stored = self.users.read()
        keyed = (
            self.lake.history(USERS)
            .read()
            .join(stored.select("user_key", *join_keys), join_keys, "left")
        )
        incoming_by_version = kept_rows(
            self.lake.bronze(USERS).read(days), USERS, materialize
        ).groupBy(*join_keys)
        new_versions = keyed.filter("user_key IS NULL AND valid_from IS NOT NULL").join(
            incoming_by_version.agg(F.min("snapshot_date").alias("first_shown")),
            join_keys,
            "left",
        )
        numbered = with_global_row_number(
            new_versions,
            [F.coalesce("first_shown", "snapshot_date"), *join_keys],
            "place",
        )
        newly_keyed = numbered.withColumn(
            "user_key", F.col("place") + self._highest_key()
        )
        unknown_member = self.lake.spark.range(
            UNKNOWN_USER_KEY, UNKNOWN_USER_KEY + 1
        ).toDF("user_key")
        rows = keyed.filter("user_key IS NOT NULL").unionByName(
            newly_keyed, allowMissingColumns=True
        )
        self.users.rewrite(rows.unionByName(unknown_member, allowMissingColumns=True))
        self._last_key.write_json(self._highest_key())

    def _highest_key(self) -> int:
        return max(
            self._last_key.read_json() or 0,
            self.users.read().agg(F.max("user_key")).first()[0] or 0,
        )


def _with_user_key(plays: DataFrame, versions: DataFrame) -> DataFrame:
    keyed = join_version_as_of(
        plays, versions, ["user_id"], "played_at", ["user_key"], ["play_id"]
    )
    return keyed.fillna({"user_key": UNKNOWN_USER_KEY})
