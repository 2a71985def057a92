"""Tests that streaming results match batch results regardless of arrival order, batch boundaries and failures."""

import shutil
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from daybook import PLAYS, USERS, ingest
from daybook.operators.validation import rejected_rows, valid_rows
from daybook.plans.erasure import erase_accounts
from daybook.plans.housekeeping import compact
from daybook.queries.dataset_sql import VALID_PLAYS
from daybook.queries.streams import stream_dedup_plays
from daybook.sources.drops import stream_drops
from daybook.sources.files import Location
from daybook.sources.tables import DailyTable
from daybook.streaming import layers
from daybook.streaming.appender import append_once
from daybook.streaming.layers import StreamedFeed, upsert_facts, upsert_history
from daybook.streaming.outlets import EnrichedPlays, DeduplicatedPlays
from daybook.streaming.runner import read_bronze_stream, run_available_now
from daybook.streaming.sessions import LiveSessions
from daybook.streaming.totals import DailyCounts, HourlyTraffic, RejectMonitor
from tests import by_hand
from tests.helpers import (
    SimulatedFailure,
    day,
    make_facts_df,
    make_df,
    make_history_df,
    parse_timestamp,
    make_play,
    plays,
    generate_random_plays,
    collect_rows,
    fetch_sql_rows,
    stop,
    get_file_mtimes,
    user,
    users,
    collect_values,
    write_drop,
)


@pytest.fixture
def deliver(spark, source):
    """Append plays to the source directory, then run a job from its checkpoint over all available data."""

    def run(job, *rows):
        plays(spark, *rows).write.parquet(source, mode="append")
        run_available_now(spark, job(read_bronze_stream(spark, PLAYS, source)))

    return run


def ingest_new_files(lake, source):
    run_available_now(
        lake.spark,
        StreamedFeed(lake, PLAYS).ingest(stream_drops(lake.spark, PLAYS, source)),
    )


def collect_play_ids_by_layer(lake):
    return {
        layer: collect_values(df, "play_id")
        for layer, df in lake.read_layers(PLAYS).items()
    }


def test_restart_completes_partially_failed_batch(lake, source, monkeypatch):
    write_drop(source, 2, [make_play("p1"), make_play("bad1", ms_played="0")], "a.json")
    ingest_new_files(lake, source)
    write_drop(
        source,
        2,
        [make_play("p1", created_at="2026-03-01T09:00:00", ms_played="5")],
        "b.json",
    )
    write_drop(source, 1, [make_play("p2"), make_play("bad2", user_id=None)])
    shutil.copytree(f"{source}/{day(1)}", f"{source}/2026-13-01")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(layers, "upsert_facts", stop)
        ingest_new_files(lake, source)

    ingest_new_files(lake, source)
    assert collect_play_ids_by_layer(lake) == {
        "bronze": ["bad1", "bad2", "p1", "p1", "p2"],
        "silver": ["p1", "p2"],
        "quarantine": ["bad1", "bad2"],
    }
    assert collect_rows(lake.facts(PLAYS).read(), "snapshot_date", "ms_played") == [
        (day(1), 1000),
        (day(2), 5),
    ]


def test_retrying_partial_append_does_not_duplicate_rows(
    spark, lake, tmp_path, monkeypatch
):
    bronze = lake.bronze(PLAYS)
    batch_df = plays(spark, make_play("p1", 1), make_play("p2", 2))
    original_move_to = Location.move_to

    def move_once_then_fail(file, target):
        monkeypatch.setattr(Location, "move_to", stop)
        original_move_to(file, target)

    monkeypatch.setattr(Location, "move_to", move_once_then_fail)
    with pytest.raises(SimulatedFailure):
        append_once(bronze, batch_df, str(tmp_path / "progress"), batch=0)
    monkeypatch.undo()

    append_once(bronze, batch_df, str(tmp_path / "progress"), batch=0)
    assert collect_values(bronze.read(), "play_id") == ["p1", "p2"]
    append_once(bronze, batch_df, str(tmp_path / "progress"), batch=1)
    assert collect_values(bronze.read(), "play_id") == ["p1", "p1", "p2", "p2"]


def test_replayed_batch_returns_its_rows_after_compaction(spark, lake, tmp_path):
    bronze = lake.bronze(PLAYS)
    batch_df = plays(spark, make_play("p1"))
    append_once(bronze, batch_df, str(tmp_path / "progress"), batch=0)
    compact(lake, PLAYS, [str(day(1))])
    assert collect_values(
        append_once(bronze, batch_df, str(tmp_path / "progress"), batch=0), "play_id"
    ) == ["p1"]
    assert collect_values(bronze.read(), "play_id") == ["p1"]


def test_stream_resumes_after_batch_account_erasure(spark, lake, source):
    write_drop(
        source,
        1,
        [
            make_play("p1"),
            make_play("p2", user_id="u2"),
            make_play("bad", ms_played="0"),
        ],
        "a.json",
    )
    ingest_new_files(lake, source)
    erase_accounts(lake, make_df(spark, [("u1",)], "user_id string"))
    write_drop(source, 1, [make_play("p3", user_id="u2")], "b.json")
    ingest_new_files(lake, source)
    assert collect_play_ids_by_layer(lake) == {
        "bronze": ["p2", "p3"],
        "silver": ["p2", "p3"],
        "quarantine": [],
    }


def test_drops_split_across_micro_batches_match_batch_facts_and_quarantine(
    spark, lake, deliver
):
    rows = generate_random_plays(120)
    for batch in (rows[:70], rows[70:]):
        deliver(StreamedFeed(lake, PLAYS).refine, *batch)
    assert collect_rows(lake.quarantine(PLAYS).read()) == collect_rows(
        rejected_rows(plays(spark, *rows), PLAYS)
    )
    assert collect_rows(lake.facts(PLAYS).read()) == collect_rows(
        make_facts_df(spark, *rows)
    )


def test_upsert_appends_new_plays_and_rewrites_only_partitions_with_superseded_rows(
    spark, lake, at_either_size
):
    silver = lake.facts(PLAYS)
    upsert_facts(lake, PLAYS, plays(spark, make_play("p1", 1), make_play("p2", 2)))
    initial_mtimes = get_file_mtimes(silver.path)
    upsert_facts(
        lake,
        PLAYS,
        plays(
            spark,
            make_play("p3", 1),
            make_play("p1", 1),
            make_play("p2", 2, created_at=None, ms_played="7"),
        ),
    )
    assert initial_mtimes.items() < get_file_mtimes(silver.path).items()

    first_partition_mtimes = get_file_mtimes(f"{silver.path}/snapshot_date={day(1)}")
    upsert_facts(
        lake,
        PLAYS,
        plays(
            spark,
            make_play("p4", 1),
            make_play("p2", 2, created_at="2026-03-01", ms_played="5"),
        ),
    )
    assert first_partition_mtimes.items() < get_file_mtimes(silver.path).items()
    assert collect_rows(silver.read(), "play_id", "ms_played") == [
        ("p1", 1000),
        ("p2", 5),
        ("p3", 1000),
        ("p4", 1000),
    ]


def test_superseded_user_version_is_removed_unless_present_in_another_drop(spark, lake):
    updated_fields = {"updated_at": "2026-02-01T00:00:00"}
    batches = [
        [
            user("shown once", 3, **updated_fields),
            user("shown twice", 3, country="NO", **updated_fields),
        ],
        [user("shown twice", 2, **updated_fields), user(None, 2)],
        [user("shown once", 3), user("shown twice", 3)],
    ]
    for batch in [*batches, batches[-1]]:
        upsert_history(lake, USERS, users(spark, *batch))
    expected_df = make_history_df(spark, *(row for batch in batches for row in batch))
    assert collect_rows(lake.history(USERS).read()) == collect_rows(expected_df)


def test_stream_upserts_into_batch_loaded_extract(spark, lake, source):
    write_drop(source, 1, [user("u1")])
    ingest(lake, USERS, source, day(1))
    upsert_history(lake, USERS, users(spark, user("u2")))
    assert collect_values(lake.history(USERS).read(), "user_id") == ["u1", "u2"]


def test_duplicate_with_earlier_created_at_moves_play_to_its_event_date(lake, deliver):
    counts = DailyCounts(lake)
    deliver(counts.sinks, make_play("p1", 5))
    deliver(
        counts.sinks,
        make_play(
            "p1", 5, played_at="2026-03-01T10:00:00", created_at="2026-03-01T10:00:00"
        ),
    )
    assert collect_rows(counts.read()) == [(day(1), 1, 1, 1000)]


def test_daily_counts_share_lake_with_refine_stream_and_recover_from_failure(
    lake, deliver, monkeypatch
):
    counts = DailyCounts(lake)

    def build_combined_sinks(bronze_df):
        return [*counts.sinks(bronze_df), *StreamedFeed(lake, PLAYS).refine(bronze_df)]

    deliver(
        build_combined_sinks, make_play("p1", ms_played=str(2**63 - 1)), make_play("p2")
    )
    assert collect_rows(counts.read()) == [(day(1), 2, 0, None)]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DailyTable, "append", stop)
        deliver(counts.sinks, make_play("p1", ms_played="5"), make_play("p3"))
    deliver(build_combined_sinks, make_play("p1", ms_played="2"))
    assert collect_rows(counts.read()) == [(day(1), 3, 0, 2002)]
    assert collect_values(lake.facts(PLAYS).read(), "ms_played") == [2, 1000, 1000]


def test_rows_past_cutoff_go_to_late_table_and_future_timestamps_do_not_advance_cutoff(
    lake, deliver
):
    traffic = HourlyTraffic(lake)
    event_fields = {"played_at": "2026-03-01T10:59:59"}
    deliver(
        traffic.sinks,
        make_play("future", played_at="2099-01-01T00:00:00"),
        make_play("too late", 5, **event_fields),
    )
    deliver(
        traffic.sinks,
        make_play("just in time", 4, **event_fields),
        make_play("just in time", 4, **event_fields),
    )
    assert collect_rows(traffic.read()) == [
        (parse_timestamp("2026-03-01T10:00"), 2, 2000, 1),
        (parse_timestamp("2099-01-01"), 1, 1000, 0),
    ]
    assert collect_values(traffic.too_late.read(), "play_id") == ["too late"]


def test_dedup_state_survives_restart_and_ignores_rejected_rows(lake, deliver):
    deduplicated_plays = DeduplicatedPlays(lake)
    deliver(
        deduplicated_plays.sinks,
        *[make_play("storm", 20)] * 50,
        make_play("", ms_played="0"),
    )
    deliver(deduplicated_plays.sinks, make_play("storm", 1), make_play("", 2))
    assert collect_rows(deduplicated_plays.read(), "play_id", "snapshot_date") == [
        ("", day(2)),
        ("storm", day(20)),
    ]


def test_each_valid_archive_play_is_emitted_exactly_once(spark, archive_dir):
    emitted_df = stream_dedup_plays(spark, archive_dir)
    valid_plays = set(
        fetch_sql_rows(
            f"SELECT {', '.join(emitted_df.columns)} FROM {VALID_PLAYS}", archive_dir
        )
    )
    assert set(collect_rows(emitted_df)) <= valid_plays
    assert collect_values(emitted_df, "play_id") == sorted(
        {row[0] for row in valid_plays}
    )


def test_reject_rates_accumulate_across_batches_and_replay_is_idempotent(spark, lake):
    monitor = RejectMonitor(lake)
    second_batch_df = plays(
        spark, make_play(drop=2), make_play(drop=2), make_play(None, 2)
    )
    monitor.apply(plays(spark, make_play(drop=1), make_play(drop=2)), 0)
    first_partition_mtimes = get_file_mtimes(
        f"{monitor.table.path}/snapshot_date={day(1)}"
    )
    for _ in range(2):
        monitor.apply(second_batch_df, 1)
    assert collect_rows(monitor.read().drop("source_file")) == [
        (day(1), 1, 0, 0.0, False),
        (day(2), 4, 1, 0.25, True),
    ]
    assert first_partition_mtimes.items() <= get_file_mtimes(lake.root).items()


def test_enrichment_is_idempotent_on_batch_replay(spark, lake):
    lake.history(USERS).rewrite(make_history_df(spark, user()))
    enriched_plays = EnrichedPlays(lake)
    for batch_id, row in [
        (0, make_play("p1")),
        (1, make_play("p2", user_id="unknown")),
        (1, make_play("p2", user_id="unknown")),
    ]:
        enriched_plays.apply(plays(spark, row), batch_id)
    assert collect_rows(enriched_plays.read(), "play_id", "country") == [
        ("p1", "SE"),
        ("p2", None),
    ]


def test_late_plays_extend_and_merge_sessions_including_across_midnight(spark, lake):
    def make_night_play(day_and_time):
        return make_play(
            day_and_time, user_id="owl", played_at=f"2026-03-{day_and_time}:00"
        )

    rows = generate_random_plays(160)
    batches = [
        [
            *rows[:80],
            make_night_play("09T23:40"),
            make_night_play("10T00:40"),
            make_night_play("21T00:10"),
        ],
        [*rows[80:], make_night_play("10T00:10"), make_night_play("20T23:50")],
    ]
    sessions = LiveSessions(lake)
    for batch in [*batches, batches[-1]]:
        sessions.apply(plays(spark, *batch))

    valid_plays = collect_rows(
        valid_rows(plays(spark, *batches[0], *batches[1]), PLAYS),
        "user_id",
        "played_at",
        "play_id",
    )
    expected = [
        (*session[0][:2], session[-1][1], len({row[2] for row in session}))
        for session in by_hand.sessionize(valid_plays)
    ]
    assert collect_rows(sessions.read()) == expected


def test_extending_multi_day_session_rewrites_only_its_start_date_partition(
    spark, lake
):
    times = (datetime(2026, 3, 1) + timedelta(minutes=30 * n) for n in range(480))
    kiosk_plays = [
        make_play(f"k{n}", user_id="kiosk", played_at=time.isoformat())
        for n, time in enumerate(times)
    ]
    sessions = LiveSessions(lake)
    sessions.apply(
        plays(
            spark, *kiosk_plays, *(make_play(f"p{drop}", drop) for drop in range(1, 11))
        )
    )
    unaffected_mtimes = {
        file: mtime
        for file, mtime in get_file_mtimes(lake.root).items()
        if f"start_date={day(1)}" not in str(file)
    }

    session_end_fields = {"user_id": "kiosk", "played_at": "2026-03-10T23:45:00"}
    sessions.apply(
        plays(
            spark,
            make_play("new", **session_end_fields),
            make_play("k0", **session_end_fields),
        )
    )
    assert unaffected_mtimes.items() < get_file_mtimes(lake.root).items()
    assert collect_rows(sessions.read())[0] == (
        "kiosk",
        parse_timestamp("2026-03-01"),
        parse_timestamp("2026-03-10T23:45"),
        481,
    )


def test_session_merge_counts_shared_play_id_once_after_retry(
    spark, lake, at_either_size, monkeypatch
):
    def make_plays_at(time_of_day, *play_ids):
        return [
            make_play(play_id, played_at=f"2026-03-01T{time_of_day}:00")
            for play_id in play_ids
        ]

    sessions = LiveSessions(lake)
    bridging_plays_df = plays(spark, *make_plays_at("10:30", "c", *map(str, range(30))))
    sessions.apply(
        plays(
            spark,
            *make_plays_at("10:00", "a", "b", "x"),
            *make_plays_at("11:00", "a", "c"),
        )
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(DailyTable, "rewrite", stop)
        sessions.apply(bridging_plays_df)
    sessions.apply(bridging_plays_df)
    assert collect_values(sessions.read(), "plays") == [34]
