"""Tests for data corrections, derived table maintenance and account erasure."""

from dataclasses import replace
from pathlib import Path

import pytest

from daybook import PLAYS, USERS, not_negative, required
from daybook.plans import corrections
from daybook.plans.corrections import (
    rebuild_history,
    reprocess_quarantine,
    replace_extracts,
)
from daybook.plans.derived import DailyTitleTotals, PlaysByEventDay, UniquePlays
from daybook.plans.erasure import (
    IncompleteErasure,
    find_closed_accounts,
    erase,
    erase_closed_accounts,
)
from daybook.plans.housekeeping import compact, get_load_statuses
from daybook.plans.ingest import load
from daybook.plans.verification import refine_stale_days, find_stale_days
from daybook.plans.warehouse import SegmentedPlays, StarSchema
from daybook.sources.tables import DailyTable
from daybook.streaming.outlets import EnrichedPlays, DeduplicatedPlays
from daybook.streaming.runner import read_bronze_stream, run_available_now
from daybook.streaming.sessions import LiveSessions
from daybook.streaming.totals import DailyCounts, HourlyTraffic
from tests.helpers import (
    SimulatedFailure,
    make_bronze_df,
    day,
    days,
    make_facts_df,
    make_df,
    parse_timestamp,
    make_play,
    plays,
    collect_rows,
    stop,
    get_file_mtimes,
    user,
    users,
    collect_values,
)


def test_relaxed_rule_releases_quarantined_rows_on_retry(spark, lake, monkeypatch):
    rows = [
        make_play("p1"),
        make_play("p1", ms_played="0", created_at="2026-03-01T09:00:00"),
        make_play("p2", ms_played="0", user_id=None),
        make_play("p3", 2, ms_played="0"),
    ]
    load(lake, PLAYS, plays(spark, *rows), days(1, 2))
    relaxed_feed = PLAYS.with_rule_replaced("ms_played <= 0", not_negative("ms_played"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(corrections, "rejected_rows", stop)
        reprocess_quarantine(lake, relaxed_feed)

    assert reprocess_quarantine(lake, relaxed_feed) == days(1, 2)
    assert reprocess_quarantine(lake, relaxed_feed) == []
    assert collect_rows(lake.facts(PLAYS).read(), "play_id", "ms_played") == [
        ("p1", 0),
        ("p3", 0),
    ]
    assert collect_rows(lake.quarantine(PLAYS).read(), "play_id", "reject_reason") == [
        ("p2", "null user_id")
    ]
    assert find_stale_days(lake, relaxed_feed) == []


def test_stricter_rule_invalidates_only_affected_partitions(spark, lake):
    load(
        lake,
        PLAYS,
        plays(spark, make_play("p1", 1), make_play("p2", 2, device_id=None)),
        days(1, 2),
    )
    stricter_feed = replace(PLAYS, rules=(*PLAYS.rules, required("device_id")))
    assert refine_stale_days(lake, stricter_feed) == days(2)
    assert collect_values(lake.facts(PLAYS).read(), "play_id") == ["p1"]


def test_replacing_extract_removes_its_versions_and_quarantined_rows(spark, lake):
    original_df = users(
        spark,
        user("u1", 1),
        user("u1", 2, updated_at="2026-03-02"),
        user("u2", 2),
        user(None, 2),
    )
    load(lake, USERS, original_df, days(1, 2))
    replace_extracts(lake, USERS, users(spark, user("u1", 2)), days(2))
    assert collect_rows(
        lake.history(USERS).read(), "user_id", "is_current", "snapshot_date"
    ) == [("u1", True, day(2))]
    assert lake.quarantine(USERS).read().isEmpty()


def test_rebuild_history_raises_when_bronze_is_missing(lake):
    with pytest.raises(FileNotFoundError):
        rebuild_history(lake, USERS)


def test_unique_plays_update_is_idempotent_and_order_independent(spark, lake):
    unique_plays = UniquePlays(lake)
    for snapshot_day in (2, 3, 1, 3):
        unique_plays.update(
            make_facts_df(
                spark,
                make_play("resent", snapshot_day, ms_played=str(snapshot_day)),
                make_play(f"p{snapshot_day}", snapshot_day),
            ),
            days(snapshot_day),
        )
    assert collect_rows(
        unique_plays.read(),
        "play_id",
        "ms_played",
        "snapshot_date",
        "deliveries",
        "last_snapshot_date",
    ) == [
        *(
            (f"p{snapshot_day}", 1000, day(snapshot_day), 1, day(snapshot_day))
            for snapshot_day in (1, 2, 3)
        ),
        ("resent", 1, day(1), 3, day(3)),
    ]


def test_redelivered_plays_do_not_rewrite_older_partitions(spark, lake):
    unique_plays = UniquePlays(lake)
    unique_plays.update(make_facts_df(spark, make_play("resent", 1)), days(1))
    mtimes_before = get_file_mtimes(lake.root)
    unique_plays.update(
        make_facts_df(spark, make_play("resent", 2), make_play("new", 2)), days(2)
    )
    assert mtimes_before.items() < get_file_mtimes(lake.root).items()
    assert collect_rows(unique_plays.read(), "play_id", "deliveries") == [
        ("new", 1),
        ("resent", 2),
    ]


@pytest.mark.parametrize("stops_at", ["table", "repeats"])
def test_corrected_snapshot_updates_deletes_and_moves_unique_plays(
    spark, lake, monkeypatch, stops_at
):
    unique_plays = UniquePlays(lake)
    second_day_rows = [
        make_play("handed over", 2, ms_played="2"),
        make_play("taken over", 2),
    ]
    unique_plays.update(
        make_facts_df(
            spark,
            make_play("amended"),
            make_play("withdrawn"),
            make_play("handed over"),
            *second_day_rows,
        ),
        days(1, 2),
    )
    corrected_df = make_facts_df(
        spark,
        make_play("amended", ms_played="900"),
        make_play("taken over", ms_played="1"),
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(getattr(unique_plays, stops_at), "rewrite", stop)
        unique_plays.update(corrected_df, days(1))

    unique_plays.update(corrected_df, days(1))
    assert collect_rows(
        unique_plays.read(), "play_id", "ms_played", "snapshot_date", "deliveries"
    ) == [
        ("amended", 900, day(1), 1),
        ("handed over", 2, day(2), 1),
        ("taken over", 1, day(1), 2),
    ]


def test_corrections_to_both_feeds_propagate_to_other_segmented_plays_partitions(
    spark, lake, at_either_size
):
    def run_pipeline(snapshot_dates, play_rows, user_rows):
        load(lake, PLAYS, plays(spark, *play_rows), snapshot_dates)
        load(lake, USERS, users(spark, *user_rows), days(1))
        UniquePlays(lake).update(lake.facts(PLAYS).read(snapshot_dates), snapshot_dates)
        segmented_plays.update(snapshot_dates)

    segmented_plays = SegmentedPlays(lake)
    original_rows = [
        make_play("moved"),
        make_play("gone"),
        make_play("moved", 2),
        make_play("p3", 3, user_id="u2"),
        make_play("p4", 4),
    ]
    run_pipeline(days(1, 2, 3, 4), original_rows, [user("u1")])
    mtimes_before = get_file_mtimes(
        f"{segmented_plays.plays.table.path}/snapshot_date={day(4)}"
    )
    run_pipeline(
        days(1),
        [make_play(None)],
        [user("u1", email="new@example.com"), user("u2", country="NO")],
    )
    assert collect_rows(
        segmented_plays.read(), "play_id", "snapshot_date", "country"
    ) == [
        ("moved", day(2), "SE"),
        ("p3", day(3), "NO"),
        ("p4", day(4), "SE"),
    ]
    assert mtimes_before.items() <= get_file_mtimes(lake.root).items()


def test_late_version_gets_new_surrogate_key_and_rekeys_plays_on_retry(
    spark, lake, monkeypatch
):
    star_schema = StarSchema(lake)
    raw_rows = [
        make_play("early", played_at="2026-02-01"),
        make_play("late"),
        make_play(user_id="nobody"),
    ]
    load(lake, PLAYS, plays(spark, *raw_rows), days(1))
    load(
        lake,
        USERS,
        users(spark, user("u1", 1), user("u0", 2), user("u1", 2)),
        days(1, 2),
    )
    star_schema.update(days(1, 2))
    assert collect_rows(star_schema.totals(), "user_key", "user_id", "plays") == [
        (0, None, 1),
        (1, "u1", 2),
        (2, "u0", 0),
    ]

    erase(lake.history(USERS), make_df(spark, [("u0",)], "user_id string"))
    erase(star_schema.users, make_df(spark, [("u0",)], "user_id string"))
    load(lake, USERS, users(spark, user("u1", 3, updated_at="2026-02-15")), days(3))
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(DailyTable, "rewrite", stop)
        star_schema.update(days(3))
    star_schema.update(days(3))
    assert collect_rows(
        star_schema.totals(), "user_key", "valid_to", "plays", "total_ms"
    ) == [
        (0, None, 1, 1000),
        (1, parse_timestamp("2026-02-15"), 1, 1000),
        (3, None, 1, 1000),
    ]


def test_late_plays_are_merged_into_one_file_per_event_date(spark, lake):
    plays_by_day = PlaysByEventDay(lake)
    far_future_play = make_play("p0", 1, played_at="9999-12-31T23:00:00-05:00")
    plays_by_day.update(
        make_facts_df(spark, far_future_play, make_play("p1", 1), make_play("p2", 2)),
        days(1, 2),
    )
    mtimes_before = get_file_mtimes(f"{plays_by_day.table.path}/event_date={day(2)}")
    for _ in range(2):
        assert plays_by_day.update(
            make_facts_df(spark, make_play("p3", 3, played_at="2026-03-01")), days(3)
        ) == days(1)
    assert collect_values(plays_by_day.read(), "play_id") == ["p0", "p1", "p2", "p3"]
    assert len(get_file_mtimes(f"{plays_by_day.table.path}/event_date={day(1)}")) == 1
    assert (
        get_file_mtimes(f"{plays_by_day.table.path}/event_date={day(2)}")
        == mtimes_before
    )


def test_corrected_snapshot_recomputes_affected_dates_and_deletes_empty_totals(
    spark, lake
):
    totals = DailyTitleTotals(lake)
    original_rows = [
        make_play("p1", 1),
        make_play("p2", 2),
        make_play("p3", 3),
        make_play("p4", 3, played_at="2026-03-02"),
    ]
    totals.update(make_facts_df(spark, *original_rows), days(1, 2, 3))
    mtimes_before = get_file_mtimes(f"{totals.table.path}/event_date={day(1)}")
    for _ in range(2):
        totals.update(
            make_facts_df(
                spark, make_play("p4", 3, played_at="2026-03-02", content_id=None)
            ),
            days(3),
        )
    assert collect_rows(totals.read()) == [
        (day(1), "c1", 1, 1000),
        (day(2), None, 1, 1000),
        (day(2), "c1", 1, 1000),
    ]
    assert get_file_mtimes(f"{totals.table.path}/event_date={day(1)}") == mtimes_before


def test_compaction_merges_files_and_preserves_rows(spark, lake):
    bronze = lake.bronze(PLAYS)
    for _ in range(3):
        bronze.append(plays(spark, make_play(drop=1), make_play(drop=2)))
    rows_before = collect_rows(bronze.read())
    compact(lake, PLAYS, days(1, 9))
    assert collect_rows(bronze.read()) == rows_before
    assert len(get_file_mtimes(bronze.path)) == 1 + 3


def test_load_statuses_distinguish_missing_from_interrupted_loads(spark, lake):
    lake.mark_finished(PLAYS, days(1))
    lake.mark_started(PLAYS, days(3))
    lake.bronze(PLAYS).append(plays(spark, make_play(drop=4)))
    assert list(get_load_statuses(lake, PLAYS).values()) == [
        "finished",
        "missing",
        "unfinished",
        "streamed",
    ]
    assert get_load_statuses(lake, USERS) == {}


def test_rejected_row_in_recent_extract_keeps_account_open(spark):
    extracts_df = users(
        spark,
        user("closed", 1),
        user(None, 1),
        user("open", 2, email=None),
        user("", 5),
        user("", 9),
    )
    assert collect_values(find_closed_accounts(extracts_df), "user_id") == ["closed"]


def test_erasure_removes_account_from_all_files_and_skips_unaffected_partitions(
    spark, lake, at_either_size
):
    raw_rows = [
        make_play("p1", 1, user_id="closed"),
        make_play("p2", 1, user_id="closed", ms_played="0"),
        make_play("p3", 2),
    ]
    load(
        lake,
        PLAYS,
        plays(spark, *raw_rows, make_play("p4", 1, user_id=None)),
        days(1, 2),
    )
    load(
        lake,
        USERS,
        users(spark, user("closed", 1), user("closed", 1, email=None), user("u1", 2)),
        days(1, 2),
    )
    PlaysByEventDay(lake).update(lake.facts(PLAYS).read(), days(1, 2))
    mtimes_before = {
        file: mtime
        for file, mtime in get_file_mtimes(lake.root).items()
        if str(day(2)) in file.parent.name
    }

    erase_closed_accounts(lake, recent_drops=1)
    files = [str(file) for file in Path(lake.root).rglob("*.parquet")]
    assert (
        collect_values(spark.read.schema("user_id string").parquet(*files), "user_id")
        == [None] * 2 + ["u1"] * 5
    )
    assert mtimes_before.items() <= get_file_mtimes(lake.root).items()


def test_erasure_covers_streaming_warehouse_and_staged_tables(spark, lake):
    raw_rows = [
        make_play(user_id, snapshot_day, user_id=user_id, played_at="2026-02-01")
        for user_id in ("closed", "u1")
        for snapshot_day in (1, 2)
    ]
    load(lake, PLAYS, plays(spark, *raw_rows), days(1, 2))
    load(lake, USERS, users(spark, user("closed", 1), user("u1", 1)), days(1))
    lake.history(USERS).stage(lake.history(USERS).read())
    load(lake, USERS, users(spark, user("u1", 2)), days(2))
    UniquePlays(lake).update(lake.facts(PLAYS).read(), days(1, 2))
    for derived_cls in (SegmentedPlays, StarSchema):
        derived_cls(lake).update(days(1, 2))
    stream_df = read_bronze_stream(spark, PLAYS, lake.bronze(PLAYS).path)
    job_classes = (
        EnrichedPlays,
        DeduplicatedPlays,
        HourlyTraffic,
        DailyCounts,
        LiveSessions,
    )
    run_available_now(
        spark,
        [sink for job_cls in job_classes for sink in job_cls(lake).sinks(stream_df)],
    )

    def count_stored_rows(user_id):
        files = [str(file) for file in Path(lake.root).rglob("*.parquet")]
        return (
            spark.read.schema("user_id string")
            .parquet(*files)
            .filter(f"user_id = '{user_id}'")
            .count()
        )

    active_user_row_count = count_stored_rows("u1")
    erase_closed_accounts(lake, recent_drops=1)
    assert (count_stored_rows("closed"), count_stored_rows("u1")) == (
        0,
        active_user_row_count,
    )


def test_erasure_reports_incomplete_write_and_can_be_retried(spark, lake):
    load(lake, USERS, users(spark, user("closed", 1), user("u1", 2)), days(1, 2))
    plays(spark, make_play(user_id="closed")).write.parquet(
        f"{lake.stream_progress_path('plays_land')}/bronze/staged/day"
    )
    with pytest.raises(IncompleteErasure, match="plays_land/bronze/staged"):
        erase_closed_accounts(lake, recent_drops=1)
    assert collect_values(
        find_closed_accounts(lake.bronze(USERS).read(), 1), "user_id"
    ) == ["closed"]


def test_erasure_and_compaction_preserve_columns_added_by_schema_evolution(spark, lake):
    evolved_feed = PLAYS.with_column("app_version")
    lake.bronze(PLAYS).replace(plays(spark, make_play("p1", 1)))
    lake.bronze(evolved_feed).replace(
        make_bronze_df(
            spark,
            evolved_feed,
            [make_play("p2", 2, app_version="9"), make_play("p3", 2, user_id="u2")],
        )
    )
    erase(lake.bronze(PLAYS), make_df(spark, [("u2",)], "user_id string"))
    compact(lake, PLAYS, days(1, 2))
    assert collect_rows(lake.bronze(evolved_feed).read(), "play_id", "app_version") == [
        ("p1", None),
        ("p2", "9"),
    ]
