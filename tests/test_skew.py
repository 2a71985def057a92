"""Tests that skew-aware operators split hot keys and match the equivalent plain join or window."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from daybook.analytics.listening import with_user_version
from daybook.operators import joins
from daybook.operators.dedup import deduplicate_within_batches
from daybook.operators.joins import (
    KeyFilter,
    lookup_join,
    scan_position,
    join_version_as_of,
)
from daybook.operators.ordered import (
    with_global_row_number,
    with_lead,
    with_running_total,
)
from daybook.runtime import materialize
from tests.helpers import (
    make_facts_df,
    make_df,
    make_history_df,
    parse_timestamp,
    make_play,
    collect_rows,
    user,
    collect_values,
)

KEYS = ["hot"] * 60 + [None] * 20 + ["", "a", "a", "b", "unmatched"]


def get_max_partition_size(df):
    return max(collect_values(df.groupBy(F.spark_partition_id()).count(), "count"))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(spark, at_either_size, how):
    df = make_df(spark, [(key, i) for i, key in enumerate(KEYS)], "key string, n int")
    lookup_df = make_df(
        spark,
        [("hot", 1), ("hot", 2), (None, 3), ("", 4), ("a", 5), ("spare", 6)],
        "key string, v int",
    )
    assert collect_rows(
        lookup_join(df, lookup_df, ["key"], how, ["n"])
    ) == collect_rows(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("spread_by", [[], ["n"]])
def test_key_filter_is_exact_despite_bitmap_collisions(
    spark, at_either_size, monkeypatch, spread_by
):
    monkeypatch.setattr(joins, "BITMAP_WORDS", 1)
    keys = [*KEYS, *map(str, range(200))]
    filter_keys = ["hot", None, "", "absent", *map(str, range(40))]
    df = make_df(spark, list(enumerate(keys)), "n int, key string")
    key_filter = KeyFilter(
        make_df(spark, [(key,) for key in filter_keys * 2], "key string"),
        ["key"],
        materialize,
        spread_by,
    )
    assert collect_rows(key_filter.matching(df)) == [
        row for row in enumerate(keys) if row[1] in filter_keys
    ]
    assert collect_rows(key_filter.others(df)) == [
        row for row in enumerate(keys) if row[1] not in filter_keys
    ]


def test_identical_hot_key_rows_are_spread_across_partitions(spark, as_if_large):
    duplicates_df = make_df(spark, [("hot",)] * 300, "key string")
    joined_df = lookup_join(
        duplicates_df,
        make_df(spark, [("hot", 1)], "key string, v int"),
        ["key"],
        "left",
        [scan_position()],
    )
    assert joined_df.count() == 300
    assert get_max_partition_size(joined_df) < 150


def test_salt_is_deterministic_across_reruns(spark, as_if_large, tmp_path):
    spark.range(200, numPartitions=3).withColumn("key", F.lit("hot")).write.parquet(
        str(tmp_path / "rows")
    )
    lookup_df = make_df(spark, [("hot",)], "key string")

    def collect_partition_assignments():
        joined_df = lookup_join(
            spark.read.parquet(str(tmp_path / "rows")),
            lookup_df,
            ["key"],
            "semi",
            [scan_position()],
        )
        return collect_rows(joined_df, "id", F.spark_partition_id())

    assert collect_partition_assignments() == collect_partition_assignments()


def test_as_of_join_matches_version_valid_at_event_time(spark, at_either_size):
    created_at = parse_timestamp("2026-01-01")
    updated_at = parse_timestamp("2026-02-01")
    versions = [
        ("u1", created_at, updated_at, "free"),
        ("u1", updated_at, None, "premium"),
    ]
    history_df = make_df(
        spark,
        versions,
        "id string, valid_from timestamp, valid_to timestamp, plan string",
    )
    expected = [
        ("U1", updated_at, None),
        ("u1", parse_timestamp("2025-12-31T23:59:59.999999"), None),
        *[("u1", created_at, "free")] * 10,
        ("u1", updated_at, "premium"),
    ]
    events_df = make_df(
        spark, [row[:2] for row in expected], "id string, time timestamp"
    )
    joined_df = join_version_as_of(
        events_df, history_df, ["id"], "time", ["plan"], [scan_position()]
    )
    assert collect_rows(joined_df, "id", "time", "plan") == expected


def test_plays_with_same_user_and_timestamp_are_spread_across_partitions(
    spark, as_if_large
):
    facts_df = make_facts_df(spark, *(make_play(f"p{i}") for i in range(300)))
    assert (
        get_max_partition_size(
            with_user_version(facts_df, make_history_df(spark, user()))
        )
        < 150
    )


def test_with_lead_matches_window_lead_across_slices(spark, as_if_large):
    rng = random.Random(0)
    times = [
        None,
        *(
            parse_timestamp(f"2026-03-01T{time_of_day}")
            for time_of_day in ("10:00", "10:30", "12:00")
        ),
    ]
    rows = [
        (key, rng.choice(times), n, rng.choice([None, n])) for n, key in enumerate(KEYS)
    ]
    df = make_df(spark, rows, "key string, time timestamp, n int, value int")
    expected_df = df.withColumn(
        "next", F.lead("value").over(Window.partitionBy("key").orderBy("time", "n"))
    )
    actual_df = with_lead(df, ["key"], ["time", "n"], {"next": "value"})
    assert collect_rows(actual_df) == collect_rows(expected_df)


def test_running_totals_accumulate_across_slices(spark):
    times = [
        parse_timestamp(f"1969-12-31T{hour}:{minute}:00")
        for hour in (10, 11, 23)
        for minute in ("00", "59")
    ]
    amounts = [3, -1, 4, 0, -5, 9]
    rows = [
        (key, time, amount)
        for key in (None, "a")
        for time, amount in zip(times, amounts)
    ]
    df = make_df(spark, rows, "key string, time timestamp, amount int")
    totals = collect_rows(with_running_total(df, ["key"], "time", "amount", "total"))
    assert [total for *_, total in totals] == list(accumulate(amounts)) * 2


def test_global_row_numbers_are_contiguous_and_rows_are_sorted(spark, as_if_large):
    ids = ["", "Ａ", "\U0001f3b5", *map(str, range(100))]
    numbered_df = with_global_row_number(
        make_df(spark, [(row_id,) for row_id in ids], "id string"), ["id"], "line"
    )
    assert [tuple(row) for row in numbered_df.collect()] == list(
        enumerate(sorted(ids), start=1)
    )
    assert get_max_partition_size(numbered_df) < 60


def test_deduplicate_within_batches_keeps_one_full_row_per_key(spark):
    rows = [(key, i) for i, key in enumerate(KEYS)]
    deduplicated_rows = collect_rows(
        deduplicate_within_batches(
            make_df(spark, rows, "key string, n int").coalesce(1), "key"
        )
    )
    assert set(deduplicated_rows) == {(key, KEYS.index(key)) for key in KEYS}
    assert len(deduplicated_rows) == len(set(KEYS))
