"""End-to-end tests for daily ingestion using files on disk."""

from datetime import timedelta
from pathlib import Path

import pytest

from daybook import (
    PLAYS,
    USERS,
    Lake,
    LostColumns,
    MissingDrop,
    ingest,
    ingest_feeds,
    land,
    refine,
    resume,
)
from daybook.feeds import FEEDS
from daybook.plans import ingest as jobs
from tests.helpers import (
    LANDED_AT,
    SimulatedFailure,
    day,
    days,
    make_play,
    collect_rows,
    stop,
    get_file_mtimes,
    user,
    collect_values,
    write_drop,
)


@pytest.fixture(scope="module")
def three_days(tmp_path_factory):
    """Write three days of both feeds with invalid rows, a duplicate ID, late-arriving plays, updates and new users."""
    root = tmp_path_factory.mktemp("source")
    extra_plays = {
        1: [
            make_play("bad", ms_played="-40"),
            make_play("anonymous", user_id=None),
            make_play("1-0", ms_played="2000"),
        ],
        2: [make_play("late", 2, played_at="2026-03-01T22:15:00")],
        3: [
            make_play("later", 3, played_at="2026-03-02T23:05:00"),
            make_play("junk", 3, ms_played="NaN"),
        ],
    }
    user_changes = {
        1: {},
        2: {"u2": {"plan_tier": "family"}, "u6": {"country": "NO"}, "u8": {}},
        3: {"u2": {"country": "IS"}, "u9": {}, "u10": {"email": None}},
    }
    accounts = {f"u{index}": user(f"u{index}") for index in range(8)}
    for drop in (1, 2, 3):
        write_drop(
            root / "plays",
            drop,
            [
                *(make_play(f"{drop}-{index}", drop) for index in range(30)),
                *extra_plays[drop],
            ],
        )
        for user_id, overrides in user_changes[drop].items():
            accounts[user_id] = (
                accounts.get(user_id, user(user_id))
                | overrides
                | {"updated_at": f"{day(drop)}T07:00:00"}
            )
        write_drop(root / "users", drop, [*accounts.values(), accounts["u0"]])
    return str(root)


@pytest.fixture(scope="module")
def loaded_daily(spark, three_days, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    ingest_feeds(lake, FEEDS, three_days, days(1, 2, 3), LANDED_AT)
    return lake


def collect_layers(lake, feed):
    return {layer: collect_rows(df) for layer, df in lake.read_layers(feed).items()}


def count_rows_by(df, column):
    return [count for _, count in collect_rows(df.groupBy(column).count())]


def test_ingested_layers_are_readable_as_plain_parquet(spark, loaded_daily):
    def read_table(table):
        return spark.read.parquet(f"{loaded_daily.root}/{table}")

    assert count_rows_by(read_table("bronze/plays"), "snapshot_date") == [33, 31, 32]
    assert count_rows_by(read_table("quarantine/plays"), "snapshot_date") == [2, 1]
    assert count_rows_by(read_table("silver/plays"), "snapshot_date") == [30, 31, 31]
    assert count_rows_by(read_table("silver/plays"), "event_date") == [31, 31, 30]
    assert count_rows_by(read_table("silver/users"), "is_current") == [3, 10]
    assert collect_values(read_table("quarantine/users"), "reject_reason") == [
        "null email"
    ]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
@pytest.mark.parametrize(
    "runs",
    [[(1, 2, 3)], [(3,), (1, 2), (1,)]],
    ids=["backfill", "out of order and repeated"],
)
def test_ingest_is_idempotent_and_order_independent(
    lake, three_days, loaded_daily, feed, runs
):
    for day_numbers in runs:
        ingest(lake, feed, f"{three_days}/{feed.name}", days(*day_numbers), LANDED_AT)
    assert collect_layers(lake, feed) == collect_layers(loaded_daily, feed)


@pytest.mark.parametrize(
    "wanted, refusal",
    [(days(1, 4), MissingDrop), (["2026-03-01", "yesterday"], ValueError)],
)
def test_missing_drop_or_malformed_date_fails_before_any_write(
    lake, three_days, wanted, refusal
):
    with pytest.raises(refusal):
        ingest(lake, PLAYS, f"{three_days}/plays", wanted)
    with pytest.raises(refusal):
        ingest_feeds(lake, FEEDS, three_days, wanted)
    assert not Path(lake.root).exists()


def test_feed_with_missing_drop_does_not_block_other_feeds(lake, source, caplog):
    write_drop(f"{source}/plays", 1, [make_play()])
    ingest_feeds(lake, FEEDS, source, day(1))
    assert lake.facts(PLAYS).read().count() == 1
    assert "users has no drop for 2026-03-01" in caplog.text


def test_refine_fails_for_day_missing_from_bronze(lake):
    with pytest.raises(MissingDrop, match="has not been landed"):
        refine(lake, PLAYS, day(1))


def test_reingesting_corrected_drop_removes_stale_rows_from_all_layers(lake, source):
    write_drop(source, 1, [make_play("good"), make_play("bad", ms_played="0")])
    ingest(lake, PLAYS, source, day(1))
    write_drop(source, 1, [""])
    ingest(lake, PLAYS, source, day(1))
    assert collect_layers(lake, PLAYS) == {"bronze": [], "silver": [], "quarantine": []}


def test_strict_mode_rejects_drop_with_missing_columns_and_preserves_existing_data(
    lake, source
):
    write_drop(source, 1, [make_play("p1"), make_play("p2", ms_played=None)])
    ingest(lake, PLAYS, source, day(1), strict=True)
    mtimes_before = get_file_mtimes(lake.root)
    write_drop(source, 1, [make_play(user_id=None, ms_played=None, played_at="")])
    with pytest.raises(LostColumns, match="2026-03-01 has no user_id, ms_played"):
        ingest(lake, PLAYS, source, day(1), strict=True)
    assert get_file_mtimes(lake.root) == mtimes_before


def test_rejected_drop_does_not_block_other_drops(lake, source):
    write_drop(source, 1, [make_play("p1", ms_played=None)])
    write_drop(source, 2, [make_play("p2", 2)])
    with pytest.raises(LostColumns, match="2026-03-01 has no ms_played$"):
        ingest(lake, PLAYS, source, days(1, 2), strict=True)
    assert collect_values(lake.facts(PLAYS).read(), "play_id") == ["p2"]
    assert lake.started_days(PLAYS) == lake.bronze(PLAYS).days() == days(2)


def test_resume_reprocesses_only_the_day_whose_rerun_failed(
    lake, three_days, monkeypatch
):
    source = f"{three_days}/plays"
    restarted_at = LANDED_AT + timedelta(days=1)
    ingest(lake, PLAYS, source, days(1, 3), LANDED_AT)
    finished_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(lake.root).items()
        if str(day(1)) in path.parent.name
    }
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(jobs, "store_quarantine", stop)
        ingest(lake, PLAYS, source, day(3))

    assert resume(lake, PLAYS, source, days(1, 3), restarted_at) == days(3)
    assert resume(lake, PLAYS, source, days(1, 3)) == []
    assert finished_mtimes.items() <= get_file_mtimes(lake.root).items()
    for df in lake.read_layers(PLAYS, days(3)).values():
        assert set(collect_values(df, "ingested_at")) == {
            restarted_at.replace(tzinfo=None)
        }


def test_failed_refine_rerun_leaves_day_unfinished(lake, three_days, monkeypatch):
    ingest(lake, PLAYS, f"{three_days}/plays", day(1))
    monkeypatch.setattr(jobs, "store_quarantine", stop)
    with pytest.raises(SimulatedFailure):
        refine(lake, PLAYS, day(1))
    assert not lake.is_finished(PLAYS, str(day(1)))


def test_added_column_reads_as_null_for_previously_ingested_days(lake, source):
    write_drop(source, 1, [user("u1", language="sv")])
    write_drop(source, 2, [user("u2", language="nb")])
    ingest(lake, USERS, source, day(1))
    mtimes_before = get_file_mtimes(lake.bronze(USERS).path)

    evolved_feed = USERS.with_column("language")
    land(lake, evolved_feed, source, day(2))
    refine(lake, evolved_feed, day(2))
    for df in (lake.bronze(evolved_feed).read(), lake.history(evolved_feed).read()):
        assert collect_rows(df, "user_id", "language") == [("u1", None), ("u2", "nb")]
    assert mtimes_before.items() <= get_file_mtimes(lake.bronze(USERS).path).items()
