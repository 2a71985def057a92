"""Tests comparing sketches, sampling and drift detection with exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from daybook.analytics import drift, sketches
from daybook.operators.sampling import stratified_sample
from daybook.queries import quality, quality_sql, upkeep, upkeep_sql
from daybook.queries.dataset_sql import (
    FACTS,
    PLAYS_WITH_REJECT_REASON,
    PLAY_COLUMNS,
    select_rejected,
)
from tests.helpers import day, make_df, collect_rows, fetch_sql_rows, collect_values


def about(count):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def assert_quantiles_within_rank_error(estimates, sorted_values):
    count = len(sorted_values)
    rank_tolerance = 0.002 * len(sorted_values) + 1
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance <= quantile * count <= max_rank + rank_tolerance
        )


def test_approx_active_listeners_within_tolerance_on_archive(spark, archive_dir):
    exact_rows = fetch_sql_rows(upkeep_sql.EXACT_ACTIVE_LISTENERS, archive_dir)
    expected = [(event_date, *map(about, counts)) for event_date, *counts in exact_rows]
    assert collect_rows(upkeep.approx_active_listeners(spark, archive_dir)) == expected


def test_estimates_distinct_listeners_per_window_above_sketch_capacity(spark):
    facts_df = spark.range(200_000).selectExpr(
        "string(id % 120000) AS user_id",
        "date_add(DATE'2026-03-01', array(0, 6, 7, 28)[int(id div 50000)]) AS event_date",
        "date_add(DATE'2026-04-01', int(id % 3)) AS snapshot_date",
    )
    counts_in_thousands = {
        1: (50, 50, 50),
        7: (50, 100, 100),
        8: (50, 100, 120),
        29: (50, 50, 120),
    }
    expected = [
        (day(day_number), *(about(1000 * count) for count in counts))
        for day_number, counts in counts_in_thousands.items()
    ]
    assert (
        collect_rows(
            sketches.estimate_rolling_listeners(
                sketches.build_listener_sketches(facts_df)
            )
        )
        == expected
    )


def test_approx_column_profile_within_tolerance_on_archive(spark, archive_dir):
    exact_rows = fetch_sql_rows(quality_sql.EXACT_COLUMN_PROFILE, archive_dir)
    assert collect_rows(quality.approx_column_profile(spark, archive_dir)) == [
        (*row[:-1], about(row[-1])) for row in exact_rows
    ]


def test_approx_play_quantiles_within_rank_error_on_archive(spark, archive_dir):
    values_by_group = defaultdict(list)
    measures_sql = f"SELECT snapshot_date, ms_played, epoch_us(created_at) - epoch_us(played_at) FROM {FACTS}"
    for snapshot_date, ms_played, delay_us in fetch_sql_rows(measures_sql, archive_dir):
        values_by_group[snapshot_date, "ms_played"].append(ms_played)
        if delay_us is not None:
            values_by_group[snapshot_date, "delay_ms"].append(delay_us // 1000)
    result = collect_rows(quality.approx_play_quantiles(spark, archive_dir))
    assert [row[:3] for row in result] == sorted(
        (*group, len(values)) for group, values in values_by_group.items()
    )
    for snapshot_date, measure, _, *estimates in result:
        assert_quantiles_within_rank_error(
            estimates, sorted(values_by_group[snapshot_date, measure])
        )


def test_quantile_estimates_are_input_values_above_sketch_capacity(spark):
    facts_df = spark.range(300_000).selectExpr(
        f"{2**60} + id * 3 AS ms_played",
        "DATE'2026-03-01' AS snapshot_date",
        "timestamp_seconds(id) AS played_at",
        "timestamp(NULL) AS created_at",
    )
    [(_, _, _, *estimates)] = collect_rows(sketches.estimate_play_quantiles(facts_df))
    assert_quantiles_within_rank_error(estimates, range(2**60, 2**60 + 900_000, 3))


def test_finds_frequent_values_in_high_cardinality_column(spark):
    ids_df = spark.range(60_000, numPartitions=4).selectExpr(
        """CASE WHEN id % 3 = 0 THEN '' WHEN id % 3 = 1 THEN NULL
                WHEN id < 180 THEN 'just enough' ELSE string(id) END AS id"""
    )
    assert collect_rows(sketches.find_frequent_values(ids_df, ["id"])) == [
        ("id", "", 20_000),
        ("id", "just enough", 60),
    ]


def test_quarantine_sample_is_stratified_subset_of_archive_rejects(spark, archive_dir):
    quarantine_sql = f"SELECT snapshot_date, reject_reason, {PLAY_COLUMNS} FROM {select_rejected(PLAYS_WITH_REJECT_REASON)}"
    rejected_rows = fetch_sql_rows(quarantine_sql, archive_dir)
    stratum_sizes = Counter(row[:2] for row in rejected_rows)
    sample = collect_rows(quality.sample_quarantine(spark, archive_dir))
    assert Counter(row[:3] for row in sample) == {
        (*stratum, size): min(size, 20) for stratum, size in stratum_sizes.items()
    }
    assert Counter((*row[:2], *row[3:]) for row in sample) <= Counter(rejected_rows)


def test_stratified_sample_is_uniform_and_deterministic_with_duplicates(spark):
    stratum_values = [None] * 6 + ["twin"] * 2 + ["", "single"]
    df = make_df(
        spark,
        [(stratum, text) for stratum in range(1000) for text in stratum_values],
        "stratum int, text string",
    )
    sample_df = stratified_sample(df, ["stratum"], 3)
    expected = {
        text: pytest.approx(300 * count, abs=70)
        for text, count in Counter(stratum_values).items()
    }
    assert Counter(collect_values(sample_df, "text")) == expected
    assert collect_rows(
        stratified_sample(df.orderBy(F.rand(1)).repartition(5), ["stratum"], 3)
    ) == collect_rows(sample_df)


def test_drift_flags_distribution_shifts_but_not_recovery_or_small_sample_noise(spark):
    rng = random.Random(0)
    drop_specs = {
        1: (2000, 0.5),
        2: (2000, 0.5),
        3: (12, 0.5),
        4: (2000, 0.3),
        20: (2000, 0.5),
        21: (2000, 0.5),
    }
    drop_specs |= {22: (2000, 0.0), 23: (2000, 0.5)}
    synthetic_rows = [
        (day(day_number), "free" if rng.random() < free_probability else "paid")
        for day_number, (row_count, free_probability) in drop_specs.items()
        for _ in range(row_count)
    ]
    drifted_df = drift.detect_feature_drift(
        make_df(spark, synthetic_rows, "snapshot_date date, plan string")
    ).filter("drifted")
    assert collect_rows(drifted_df, "snapshot_date", "most_grown") == [
        (day(4), "paid"),
        (day(22), "paid"),
    ]
