"""Account erasure across stored tables, including raw and quarantined data."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.days import day_literal, collect_distinct_days
from daybook.feeds import PLAYS, USERS
from daybook.operators.joins import KeyFilter, lookup_join, scan_position
from daybook.plans.derived import PlaysByEventDay, UniquePlays
from daybook.plans.warehouse import SegmentedPlays, StarSchema
from daybook.runtime import fits_broadcast, run_concurrently, temporary_tables
from daybook.sources.files import Location
from daybook.sources.lake import Lake
from daybook.sources.tables import DailyTable, Table
from daybook.streaming.outlets import EnrichedPlays, DeduplicatedPlays
from daybook.streaming.sessions import LiveSessions
from daybook.streaming.totals import DailyCounts, HourlyTraffic

# Paths where an interrupted job can leave rows outside any table: uncommitted writes and staged streaming batches.
_UNCOMMITTED_WRITE_GLOBS = (
    "*/*/{_temporary,.spark-staging-*}",
    "*/_*.staged-*/rows/_temporary",
    "_streams/*/*/staged/_temporary",
    "_streams/*/*/staged/*/*.parquet",
)

log = logging.getLogger(__name__)


class IncompleteErasure(RuntimeError):
    """Raised when uncommitted writes at ``paths`` may still contain rows that should be erased."""

    def __init__(self, paths: list[str]) -> None:
        super().__init__(
            f"could not reach {', '.join(paths)}; restart their jobs or remove them, and erase again"
        )
        self.paths = paths


def find_closed_accounts(extracts: DataFrame, recent_drops: int = 3) -> DataFrame:
    """Return the ``user_id`` of each account with no row, valid or invalid, in the latest extracts.

    Checking several drops prevents a single truncated extract from marking active accounts as closed.
    """
    if recent_drops < 1:
        raise ValueError("an account can only be missed in one drop or more")
    cutoff_day = min(collect_distinct_days(extracts)[-recent_drops:], default=None)
    last_seen = (
        extracts.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(F.max("snapshot_date").alias("day"))
    )
    return last_seen.filter(F.col("day") < day_literal(cutoff_day)).select("user_id")


def erase(table: Table, keys: DataFrame) -> None:
    """Delete rows that match a row of ``keys`` on all its columns. Partitions with no match are not rewritten.

    Matching rows are also deleted from any staged copies of the table left by interrupted runs.
    """
    table = table.with_stored_columns()
    _delete_rows(table, keys)
    for path in table.leftovers():
        log.warning("%s was left by a stopped run and can be removed", path)
        erase(Table(table.spark, f"{path}/rows", table.schema), keys)


def _delete_rows(table: Table, keys: DataFrame) -> None:
    def join_to_keys(df: DataFrame, how: str) -> DataFrame:
        return lookup_join(df, keys, keys.columns, how, spread_by=[scan_position()])

    with temporary_tables(table.spark) as persist:
        prefilter = (
            None
            if fits_broadcast(keys)
            else KeyFilter(_cast_to_table_types(keys, table), keys.columns, persist)
        )

        def drop_matches(df: DataFrame, *partition_cols: str) -> DataFrame:
            """Remove matching rows, shuffling only the candidates that need an exact anti join."""
            if prefilter is None:
                return join_to_keys(df, "anti")
            candidates, unmatched = prefilter.split(df)
            return unmatched.unionByName(
                join_to_keys(candidates, "anti").hint("rebalance", *partition_cols)
            )

        to_delete = join_to_keys(
            table.read() if prefilter is None else prefilter.split(table.read())[0],
            "semi",
        )
        if isinstance(table, DailyTable):
            days = collect_distinct_days(to_delete, table.day_column)
            table.rewrite(
                drop_matches(table.read(days), table.day_column), days, regroup=False
            )
        elif not to_delete.isEmpty():
            table.rewrite(drop_matches(table.read()))


def _cast_to_table_types(keys: DataFrame, table: Table) -> DataFrame:
    """Cast ``keys`` to the table's column types, since equal values only hash the same if their types match."""
    return keys.select(
        *(
            keys[name].try_cast(table.schema[name].dataType).alias(name)
            for name in keys.columns
        )
    )


def erase_accounts(
    lake: Lake, accounts: DataFrame, extra_tables: Iterable[Table] = ()
) -> None:
    """Erase each ``user_id`` in ``accounts`` from all layers of both feeds, the derived tables and ``extra_tables``.

    The Bronze user extracts are erased last because they identify the closed accounts. This allows a rerun
    after an interruption or an ``IncompleteErasure``.
    """
    tables = [*_tables_with_user_id(lake), *extra_tables]
    with temporary_tables(lake.spark) as persist:
        user_ids = persist(accounts.select("user_id").distinct())
        run_concurrently(
            lake.spark,
            *(partial(erase, table, user_ids) for table in tables if table.exists()),
        )
        root = Location(lake.spark, lake.root)
        if uncommitted_paths := [
            path
            for pattern in _UNCOMMITTED_WRITE_GLOBS
            for path in root.matches(pattern)
        ]:
            raise IncompleteErasure(uncommitted_paths)
        erase(lake.bronze(USERS), user_ids)


def _tables_with_user_id(lake: Lake) -> list[Table]:
    """Return every table with a ``user_id`` column, except the Bronze user extracts."""
    sessions = LiveSessions(lake)
    unique_plays = UniquePlays(lake)
    star = StarSchema(lake)
    return [
        *lake.layers(PLAYS).values(),
        lake.history(USERS),
        lake.quarantine(USERS),
        lake.streamed_extracts(USERS),
        unique_plays.table,
        unique_plays.repeats,
        PlaysByEventDay(lake).table,
        star.users,
        *(
            table
            for plays in (star.plays, SegmentedPlays(lake).plays)
            for table in (plays.table, plays.versions_used)
        ),
        sessions.table,
        sessions.ids,
        DailyCounts(lake).ledger,
        HourlyTraffic(lake).too_late,
        DeduplicatedPlays(lake).table,
        EnrichedPlays(lake).table,
    ]


def erase_closed_accounts(lake: Lake, recent_drops: int = 3) -> None:
    erase_accounts(lake, find_closed_accounts(lake.bronze(USERS).read(), recent_drops))
