"""Tests for transforming raw plays into fact rows and rejected rows."""

import random

from daybook import PLAYS
from daybook.operators.facts import build_facts, deduplicate_events, merge_facts
from daybook.operators.validation import rejected_rows, valid_rows, with_reject_reason
from daybook.sources.schemas import check_schema
from tests.helpers import (
    day,
    make_facts_df,
    parse_timestamp,
    make_play,
    plays,
    collect_rows,
    collect_values,
)


def test_reject_reason_lists_all_failed_rules_in_declared_order(spark):
    cases = [
        ({}, ""),
        ({"play_id": "", "user_id": " "}, ""),
        ({"created_at": "junk", "updated_at": "junk", "device_id": None}, ""),
        ({"play_id": None}, "null play_id"),
        ({"played_at": "junk"}, "invalid played_at"),
        ({"ms_played": None}, "invalid ms_played"),
        ({"ms_played": "0"}, "ms_played <= 0"),
        ({"user_id": None, "ms_played": "NaN"}, "null user_id, invalid ms_played"),
        (
            {"play_id": None, "played_at": None, "ms_played": "-1"},
            "null play_id, invalid played_at, ms_played <= 0",
        ),
    ]
    raw_df = plays(
        spark,
        *(
            make_play(content_id=str(index), **overrides)
            for index, (overrides, _) in enumerate(cases)
        )
    )
    results = collect_rows(
        with_reject_reason(raw_df, PLAYS), "content_id", "reject_reason"
    )
    assert [reason for _, reason in results] == [reason for _, reason in cases]


def test_rejected_rows_preserve_raw_values_and_duplicates(spark):
    raw_df = plays(
        spark,
        make_play("p1"),
        make_play("p2", ms_played=" -5"),
        make_play("p2", ms_played=" -5"),
    )
    assert (
        collect_rows(
            rejected_rows(raw_df, PLAYS), "play_id", "ms_played", "ms_played_c"
        )
        == [("p2", " -5", -5)] * 2
    )
    assert collect_values(valid_rows(raw_df, PLAYS), "play_id") == ["p1"]


def test_facts_have_the_declared_schema(spark):
    check_schema(make_facts_df(spark, make_play()).schema, PLAYS.silver_schema, "facts")


def test_deduplication_keeps_earliest_valid_record(spark):
    facts_df = make_facts_df(
        spark,
        make_play(created_at="2026-03-01T08:00:00", ms_played="0"),
        make_play(created_at="2026-03-01T12:00:00+03:00", ms_played="2"),
        make_play(created_at="2026-03-01T10:00:00", ms_played="1"),
        make_play(created_at=None, ms_played="3"),
    )
    assert collect_rows(facts_df, "created_at", "ms_played") == [
        (parse_timestamp("2026-03-01T09:00:00"), 2)
    ]


def test_deduplication_breaks_ties_deterministically(spark):
    duplicates = [
        make_play(device_id=device, ms_played=ms)
        for device in (None, "2", "10")
        for ms in ("9", "10")
    ]
    for num_partitions in (1, 4):
        random.Random(num_partitions).shuffle(duplicates)
        facts_df = build_facts(
            plays(spark, *duplicates).repartition(num_partitions), PLAYS
        )
        assert collect_rows(facts_df, "device_id", "ms_played") == [("10", 9)]


def test_event_date_is_derived_from_utc_event_time(spark):
    facts_df = make_facts_df(
        spark,
        make_play("late", 9, played_at="2026-03-01T21:30:00"),
        make_play("zoned", 9, played_at="2026-03-09T23:30:00-02:00"),
    )
    assert collect_rows(facts_df, "event_date", "snapshot_date") == [
        (day(1), day(9)),
        (day(10), day(9)),
    ]


def test_play_in_two_drops_yields_two_facts_and_deduplicates_to_earliest_drop(spark):
    facts_df = make_facts_df(
        spark, make_play(drop=1), make_play(drop=2, created_at="2026-02-01T00:00:00")
    )
    assert collect_values(facts_df, "snapshot_date") == [day(1), day(2)]
    assert collect_values(deduplicate_events(facts_df, PLAYS), "snapshot_date") == [
        day(1)
    ]


def test_incremental_merge_matches_full_build(spark):
    first_batch = [make_play("p1"), make_play("p2")]
    second_batch = [
        make_play("p1", created_at="2026-03-01T09:00:00"),
        make_play("p2"),
        make_play("p3"),
    ]
    merged_df = merge_facts(
        make_facts_df(spark, *first_batch), plays(spark, *second_batch), PLAYS
    )
    assert collect_rows(merged_df) == collect_rows(
        make_facts_df(spark, *first_batch, *second_batch)
    )
