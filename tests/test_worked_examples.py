"""Tests for analytics reports using small synthetic datasets and hand-calculated expected results."""

import pytest

from daybook import PLAYS, USERS
from daybook.analytics import versions
from daybook.analytics.arrivals import estimate_final_counts
from daybook.analytics.drift import (
    play_traits,
    find_spelling_variants,
    detect_feature_drift,
)
from daybook.analytics.listening import compute_restatements
from daybook.analytics.networks import compute_title_pagerank
from daybook.analytics.salvage import find_repairable_plays
from daybook.operators.history import kept_rows
from daybook.operators.validation import rejected_rows
from tests import by_hand
from tests.helpers import (
    day,
    days,
    make_facts_df,
    make_history_df,
    parse_timestamp,
    make_play,
    plays,
    collect_rows,
    user,
    users,
)

JOINED = parse_timestamp("2026-01-01T08:00")
MARCH = parse_timestamp("2026-03-02T08:00")
# A plan upgrade, a late-arriving country change that predates it, then an email change with the same updated_at.
SINGLE_ACCOUNT_ROWS = [
    user(drop=1),
    user(drop=2, plan_tier="premium", updated_at="2026-03-02T08:00:00"),
    user(drop=3, country="NO", updated_at="2026-02-01"),
    user(drop=4, country="NO", updated_at="2026-02-01", email="b@example.com"),
    user(drop=5, country="NO", updated_at="2026-02-01", email="b@example.com"),
]


@pytest.fixture
def kept(spark):
    return kept_rows(users(spark, *SINGLE_ACCOUNT_ROWS), USERS)


@pytest.mark.parametrize("titles, of_last", [("ABA", 0.5), ("CABA", 0.05)])
def test_title_pagerank_without_dangling_nodes(spark, at_either_size, titles, of_last):
    facts_df = make_facts_df(
        spark, *(make_play(f"p{i}", content_id=title) for i, title in enumerate(titles))
    )
    ranks = dict(collect_rows(compute_title_pagerank(facts_df)))
    play_rows = collect_rows(
        facts_df, "user_id", "played_at", "play_id", "snapshot_date", "content_id"
    )
    assert ranks == pytest.approx(by_hand.title_ranks(play_rows))
    assert (sum(ranks.values()), ranks[max(titles)]) == pytest.approx((1, of_last))


def test_repairable_plays_list_all_repairs_and_flag_implausible_timestamps(spark):
    rows = [
        make_play("day first", played_at="28/02/2026 10:30", ms_played="3:05"),
        make_play("old epoch", played_at="1769817600"),
        make_play("old but readable", played_at="2020-01-01", ms_played="1,500"),
        make_play("hopeless", played_at="yesterday", ms_played="5ms"),
        make_play("zero", ms_played="0ms"),
    ]
    repairable_df = find_repairable_plays(rejected_rows(plays(spark, *rows), PLAYS))
    assert collect_rows(
        repairable_df,
        "play_id",
        "repaired_played_at",
        "repaired_ms_played",
        "repairs",
        "plausible",
    ) == [
        (
            "day first",
            parse_timestamp("2026-02-28T10:30"),
            185_000,
            "day-first date, minutes and seconds",
            True,
        ),
        (
            "old but readable",
            parse_timestamp("2020-01-01"),
            1_500,
            "thousands separators",
            True,
        ),
        ("old epoch", parse_timestamp("2026-01-31"), 1_000, "epoch seconds", False),
    ]


def test_detects_drift_within_long_delays_and_long_durations(spark):
    baseline_rows = [
        make_play(drop=22, played_at="2026-03-14T10:00:00", ms_played=str(12 * 60_000))
    ] * 200
    shifted_rows = [
        make_play(
            drop=23, played_at="2026-03-02T10:00:00", ms_played=str(minutes * 60_000)
        )
        for minutes in (13, 50)
    ] * 100
    drift_df = detect_feature_drift(
        play_traits(plays(spark, *baseline_rows, *shifted_rows))
    )
    assert collect_rows(drift_df, "trait", "distance", "most_grown", "drifted") == [
        ("days_late", 1.0, "16", True),
        ("hour_of_day", 0.0, None, False),
        ("minutes_played", 0.5, "32", True),
        ("missing_columns", 0.0, None, False),
    ]


def test_spelling_variants_map_to_most_frequent_spelling(spark):
    users_df = users(
        spark,
        *(
            user(country=code)
            for code in ["SE", "SE", "se", " SE", "NO", "no", "DK", None]
        ),
    )
    assert collect_rows(
        find_spelling_variants(users_df, ["country"]), "variant", "usual", "usual_rows"
    ) == [
        (" SE", "SE", 2),
        ("no", "NO", 1),
        ("se", "SE", 2),
    ]


def test_turnover_distinguishes_temporarily_missing_from_deleted_accounts(spark):
    snapshot_days_by_user = {
        "steady": (1, 2, 5),
        "skips": (1, 5),
        "leaves": (1,),
        "new": (2, 2, 5),
        None: (1,),
    }
    users_df = users(
        spark,
        *(
            user(user_id, snapshot_day)
            for user_id, snapshot_days in snapshot_days_by_user.items()
            for snapshot_day in snapshot_days
        ),
    )
    turnover_df = versions.compute_turnover(users_df, USERS, days(1, 2, 5))
    assert collect_rows(
        turnover_df, "snapshot_date", "stayed", "joined", "returned", "skipped", "gone"
    ) == [
        (day(1), 0, 3, 0, 0, 0),
        (day(2), 1, 1, 0, 1, 1),
        (day(5), 2, 0, 1, 0, 0),
    ]


def test_change_feed_flags_silent_updates_and_skips_unchanged_snapshots(kept):
    assert collect_rows(
        versions.build_change_feed(kept, USERS),
        "snapshot_date",
        "change_type",
        "changed_columns",
        "silent",
    ) == [
        (day(1), "insert", None, False),
        (day(2), "update", "plan_tier, valid_from", False),
        (day(3), "update", "country, plan_tier, valid_from", False),
        (day(4), "update", "email", True),
    ]


def test_system_time_history_excludes_late_arriving_older_version(kept):
    assert collect_rows(
        versions.build_system_time_history(kept, USERS),
        "known_from",
        "known_to",
        "valid_from",
        "plan_tier",
    ) == [
        (day(1), day(2), JOINED, "free"),
        (day(2), None, MARCH, "premium"),
    ]


def test_only_plays_loaded_before_a_late_change_are_restated(spark, kept):
    facts_df = make_facts_df(
        spark,
        make_play("p1", 1),
        make_play("p2", 1),
        make_play("p3", 2),
        make_play("p4", 3, played_at="2026-03-01"),
    )
    restatements_df = compute_restatements(
        facts_df, versions.build_change_feed(kept, USERS)
    )
    assert collect_rows(restatements_df) == [
        (day(1), "SE", "free", "NO", "free", 2, 2_000)
    ]


def test_missing_account_is_closed_at_next_snapshot_unless_it_reappears(spark):
    rows = [
        user("gone", 1),
        user("back", 1),
        user("back", 6, email=None),
        user("steady", 4),
        user("steady", 6),
    ]
    history_df = versions.close_deleted_entities(
        make_history_df(spark, *rows), users(spark, *rows), USERS, days(1, 4, 6)
    )
    assert collect_rows(
        history_df, "user_id", "valid_to", "is_current", "deleted_on"
    ) == [
        ("back", None, True, None),
        ("gone", parse_timestamp("2026-03-04"), False, day(4)),
        ("steady", None, True, None),
    ]


def test_daily_population_uses_version_effective_at_end_of_day(spark):
    history_df = make_history_df(
        spark,
        *SINGLE_ACCOUNT_ROWS,
        user("u2", 3, plan_tier="premium", created_at="2026-03-03T23:59:59"),
    )
    assert collect_rows(
        versions.compute_daily_population(
            history_df, ["country", "plan_tier"], days(1, 3)
        )
    ) == [
        (day(1), "NO", "free", 1),
        (day(2), "SE", "premium", 1),
        (day(3), "SE", "premium", 2),
    ]


def test_plan_tenure_is_not_reset_by_changes_to_other_columns(spark):
    transitions_df = versions.summarize_transitions(
        make_history_df(spark, *SINGLE_ACCOUNT_ROWS), USERS, "plan_tier"
    )
    assert collect_rows(transitions_df) == [(day(2), "free", "premium", 1, 1, 60.0)]


def test_recent_counts_are_scaled_by_historical_completeness_at_same_lag(spark):
    arrival_counts = {(1, 1): 2, (1, 2): 1, (1, 3): 1, (2, 2): 5, (2, 3): 1, (3, 3): 3}
    rows = [
        make_play(f"{event_day}-{i}", snapshot_day, played_at=str(day(event_day)))
        for (event_day, snapshot_day), count in arrival_counts.items()
        for i in range(count)
    ]
    estimates_df = estimate_final_counts(
        make_facts_df(spark, *rows), days(1, 2, 3), horizon=2
    )
    assert collect_rows(estimates_df) == [(day(2), 6, 0.75, 8.0), (day(3), 3, 0.5, 6.0)]
