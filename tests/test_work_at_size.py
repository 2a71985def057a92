"""Scalability tests for how much data jobs sort, join or hold in a single task."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from daybook import PLAYS, USERS, runtime
from daybook.models.recommendations import recommend
from daybook.operators import dedup, facts, history
from daybook.plans.derived import UniquePlays
from daybook.plans.ingest import load
from daybook.plans.warehouse import SegmentedPlays, StarSchema
from daybook.runtime import bounded_tasks, session_settings
from daybook.spec import FactFeed, readable
from daybook.streaming import sessions
from tests.helpers import (
    make_bronze_df,
    day,
    days,
    make_facts_df,
    make_history_df,
    make_play,
    plays,
    collect_rows,
    user,
    users,
    collect_values,
)


@pytest.fixture
def given_to(monkeypatch):
    """Return a helper that spies on a function and records one column's values from its input DataFrames."""

    def install_spy(target, attr_name, column):
        seen_values = set()
        original_func = getattr(target, attr_name)

        def spy(df, *args, **kwargs):
            seen_values.update(collect_values(df, column))
            return original_func(df, *args, **kwargs)

        monkeypatch.setattr(target, attr_name, spy)
        return seen_values

    return install_spy


def test_load_sorts_only_plays_duplicated_within_a_snapshot(
    spark, lake, as_if_large, given_to
):
    ranked_ids = given_to(facts, "earliest_events", "play_id")
    raw_rows = [
        make_play("once"),
        make_play("once", 2),
        make_play("twice"),
        make_play("twice", ms_played="5"),
    ]
    load(lake, PLAYS, plays(spark, *raw_rows), days(1, 2))
    assert collect_rows(lake.facts(PLAYS).read(), "play_id", "ms_played") == [
        ("once", 1000),
        ("once", 1000),
        ("twice", 5),
    ]
    assert ranked_ids == {"twice"}


def test_moving_plays_between_partitions_looks_up_only_moved_plays(
    spark, lake, as_if_large, given_to
):
    segmented_plays = SegmentedPlays(lake)
    unique_plays = UniquePlays(lake)
    lake.history(USERS).rewrite(make_history_df(spark, user("u1")))
    unique_plays.update(
        make_facts_df(
            spark,
            make_play("given"),
            make_play("given", 2),
            make_play("taken", 2),
            make_play("bystander", 2),
        ),
        days(1, 2),
    )
    segmented_plays.update(days(1, 2))
    looked_up_ids = given_to(segmented_plays.plays, "_look_up", "play_id")
    unique_plays.update(make_facts_df(spark, make_play("taken")), days(1))
    segmented_plays.update(days(1))
    expected = [
        ("bystander", day(2), "SE"),
        ("given", day(2), "SE"),
        ("taken", day(1), "SE"),
    ]
    assert (
        collect_rows(segmented_plays.read(), "play_id", "snapshot_date", "country")
        == expected
    )
    assert looked_up_ids == {"given", "taken"}


def test_new_session_joins_only_ids_from_slots_sharing_a_play_id(
    spark, lake, as_if_large, given_to
):
    joined_ids = given_to(sessions, "lookup_join", "play_id")
    live_sessions = sessions.LiveSessions(lake)
    play_times = [
        ("twice", "10:00"),
        ("twice", "10:30"),
        ("a", "11:00"),
        ("b", "11:10"),
        ("c", "15:00"),
    ]
    live_sessions.apply(
        plays(
            spark,
            *(
                make_play(play_id, played_at=f"2026-03-01T{time_of_day}:00")
                for play_id, time_of_day in play_times
            ),
        )
    )
    assert collect_values(live_sessions.read(), "plays") == [1, 3]
    assert joined_ids == {"twice"}


@pytest.fixture
def scan_sizes(spark, monkeypatch):
    """Record the per-task scan limit (maxPartitionBytes) in effect at each subsequent Parquet write."""
    sizes = set()
    original_write = DataFrameWriter.parquet

    def spy(writer, *args, **kwargs):
        sizes.add(
            int(spark.conf.get("spark.sql.files.maxPartitionBytes").removesuffix("b"))
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy)
    return sizes


@pytest.mark.parametrize("own, used", [(1 << 30, 16 << 20), (1 << 20, 1 << 20)])
def test_partition_overwrite_caps_scan_size_and_restores_session_config(
    spark, lake, scan_sizes, own, used
):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": str(own)}):
        load(lake, PLAYS, plays(spark, make_play(), make_play(None, 2)), days(1, 2))
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(own)
    assert scan_sizes == {used}


def test_star_schema_load_sorts_only_users_duplicated_within_an_extract(
    spark, lake, as_if_large, given_to
):
    ranked_ids = given_to(history, "earliest_entities", "user_id")
    star_schema = StarSchema(lake)
    raw_rows = [
        user("twice"),
        user("twice", country="NO"),
        user("once", 2),
        user("once", 3),
    ]
    load(lake, USERS, users(spark, *raw_rows), days(1, 2, 3))
    star_schema.update(days(1, 2, 3))
    expected = [(0, None, None), (1, "twice", "NO"), (2, "once", "SE")]
    assert (
        collect_rows(star_schema.totals(), "user_key", "user_id", "country") == expected
    )
    assert ranked_ids == {"twice"}


def test_recommend_caps_scan_size(spark, scan_sizes):
    facts_df = make_facts_df(
        spark, make_play("p1"), make_play("p2", user_id="u2", content_id="c2")
    )
    assert collect_rows(recommend(facts_df), "user_id", "content_id") == [
        ("u1", "c2"),
        ("u2", "c1"),
    ]
    assert scan_sizes == {16 << 20}


def test_recommend_groups_only_top_candidates_per_user(spark, monkeypatch):
    user_titles = [("u1", f"a{i}") for i in range(9)] + [
        ("u2", f"b{i}") for i in range(9)
    ]
    facts_df = make_facts_df(
        spark,
        *(
            make_play(title, user_id=user_id, content_id=title)
            for user_id, title in user_titles
        ),
    )
    grouped_row_counts = []
    original_group_by = type(facts_df).groupBy

    def spy(df, *cols):
        if "score" in df.columns:
            grouped_row_counts.append(df.count())
        return original_group_by(df, *cols)

    monkeypatch.setattr(type(facts_df), "groupBy", spy)
    expected = [("u1", 1, "b0"), ("u1", 2, "b1"), ("u2", 1, "a0"), ("u2", 2, "a1")]
    assert (
        collect_rows(recommend(facts_df, count=2), "user_id", "slot", "content_id")
        == expected
    )
    assert grouped_row_counts == [6]


def test_load_deduplicates_keys_after_casting_and_caps_scan_size(
    spark, lake, as_if_large, scan_sizes
):
    feed = FactFeed(
        name="lines",
        columns={"basket": "bigint", "line": "int", "at": "timestamp"},
        key=("basket", "line"),
        rules=(readable("basket"), readable("line"), readable("at")),
        event_time="at",
        record_time="at",
    )
    line_items = [("7", "1", 2), ("+07", " 1", 1), ("7", "2", 3)]
    rows = [
        {
            "basket": basket,
            "line": line,
            "at": str(day(event_day)),
            "snapshot_date": day(9),
        }
        for basket, line, event_day in line_items
    ]
    load(lake, feed, make_bronze_df(spark, feed, rows), days(9))
    assert collect_rows(lake.facts(feed).read(), "basket", "line", "event_date") == [
        (7, 1, day(1)),
        (7, 2, day(3)),
    ]
    assert scan_sizes == {16 << 20}


@pytest.fixture
def task_sizes(as_if_large, monkeypatch):
    """Set a target of 50 rows per task and record the key count of each subsequent deduplication task."""
    sizes = []
    original_first_per_key = dedup.first_per_key

    def spy(*args):
        deduplicated_df = original_first_per_key(*args)
        sizes.extend(
            collect_values(
                deduplicated_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        )
        return deduplicated_df

    monkeypatch.setattr(runtime, "SORT_ROWS", 50)
    monkeypatch.setattr(dedup, "first_per_key", spy)
    return sizes


@pytest.mark.parametrize("keys", [200, 800])
def test_more_duplicate_plays_increase_task_count_not_task_size(
    spark, lake, task_sizes, keys
):
    raw_rows = [
        make_play(f"p{i}", ms_played=duration_ms)
        for i in range(keys)
        for duration_ms in ("7", "5")
    ]
    load(lake, PLAYS, plays(spark, *raw_rows), days(1))
    assert collect_values(lake.facts(PLAYS).read(), "ms_played") == [5] * keys
    assert sum(task_sizes) == keys and max(task_sizes) <= 50


def test_user_deduplication_caps_task_size_for_history_and_star_schema(
    spark, lake, task_sizes
):
    raw_rows = [
        user(f"u{i}", country=country) for i in range(200) for country in ("SE", "NO")
    ]
    load(lake, USERS, users(spark, *raw_rows), days(1))
    StarSchema(lake).update(days(1))
    assert collect_values(StarSchema(lake).totals(), "country") == [None] + ["NO"] * 200
    assert sum(task_sizes) == 2 * 200 and max(task_sizes) <= 50


@pytest.mark.parametrize(
    "own, used",
    [((2, 4, 1 << 30), (20, 20, 8 << 20)), ((30, 40, 1 << 20), (30, 40, 1 << 20))],
)
def test_bounded_tasks_applies_strictest_shuffle_settings_and_restores_session_config(
    spark, task_sizes, own, used
):
    config_keys = [
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ]
    with session_settings(spark, dict(zip(config_keys, map(str, own)))):
        with bounded_tasks(spark), bounded_tasks(
            spark, spark.range(1000)
        ), bounded_tasks(spark, spark.range(300)):
            assert tuple(int(spark.conf.get(key)) for key in config_keys) == used
        assert tuple(int(spark.conf.get(key)) for key in config_keys) == own
