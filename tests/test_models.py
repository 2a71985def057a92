"""Model tests using synthetic listeners and the archive's holdout week."""

from collections import Counter, defaultdict
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import islice
from string import ascii_uppercase

import numpy
import pytest
from pyspark.sql import functions as F

from daybook import PLAYS, USERS
from daybook.models.abuse import score_accounts
from daybook.models.inactivity import score_inactivity
from daybook.models.recommendations import recommend
from daybook.models.rule_mining import propose_rules
from daybook.models.segments import segment_listeners
from daybook.operators.validation import passing_rows, rejected_rows
from daybook.plans.ingest import load
from daybook.queries import learning
from daybook.queries.dataset_sql import FACTS
from tests.by_hand import compute_roc_auc
from tests.helpers import (
    data_dir,
    day,
    days,
    make_facts_df,
    make_history_df,
    make_play,
    plays,
    collect_rows,
    fetch_sql_rows,
    user,
    users,
)

CUTOFF_SQL = "(SELECT max(snapshot_date) - 7 FROM bronze_plays)"


@pytest.fixture(params=["sf0.01", "sf0.1"])
def large_archive(request):
    return data_dir(request.param)


def test_inactivity_scores_match_idle_days_auc_and_beat_constant_baseline(
    spark, large_archive
):
    scored_rows = collect_rows(learning.predict_inactive_users(spark, large_archive))
    labels_sql = f"""
        SELECT user_id, max(snapshot_date) <= {CUTOFF_SQL},
               {CUTOFF_SQL} - max(snapshot_date) FILTER (snapshot_date <= {CUTOFF_SQL}) AS idle_days
        FROM {FACTS} GROUP BY 1 HAVING idle_days IS NOT NULL"""
    assert [row[:3] for row in scored_rows] == fetch_sql_rows(labels_sql, large_archive)

    _, inactive, idle_days, scores = map(numpy.array, zip(*scored_rows))
    assert 0 <= scores.min() <= scores.max() <= 1
    assert (
        compute_roc_auc(inactive, scores) >= compute_roc_auc(inactive, idle_days) - 0.03
    )
    assert ((scores - inactive) ** 2).mean() < inactive.var()


@pytest.mark.parametrize("cutoff", [3, 14], ids=["too early to train", "trained"])
def test_inactivity_scores_ignore_data_after_cutoff(spark, cutoff):
    active_days = {
        "daily": range(1, 22),
        "": range(1, 22, 3),
        "quit": range(1, 3),
        "back": (1, 20),
        "new": (21,),
    }
    facts_df = make_facts_df(
        spark,
        *(
            make_play(user_id, drop, user_id=user_id)
            for user_id, drops in active_days.items()
            for drop in drops
        ),
    )
    train_df = facts_df.filter(F.col("snapshot_date") <= day(cutoff))
    scores = dict(
        collect_rows(score_inactivity(facts_df, str(day(cutoff))), "user_id", "score")
    )
    assert scores == pytest.approx(
        dict(
            collect_rows(
                score_inactivity(train_df, str(day(cutoff))), "user_id", "score"
            )
        )
    )
    assert scores["daily"] < scores["quit"]


def test_inactivity_model_trains_on_all_prior_weeks_and_warns_on_insufficient_data(
    spark, caplog
):
    active_days = {"daily": range(1, 29), "paused once": [1, *range(12, 29)]}
    facts_df = make_facts_df(
        spark,
        *(
            make_play(user_id, drop, user_id=user_id)
            for user_id, drops in active_days.items()
            for drop in drops
        ),
    )
    score_inactivity(facts_df, str(day(28)))
    assert "rest on assumptions" not in caplog.text
    score_inactivity(facts_df, str(day(5)))
    assert "rest on assumptions" in caplog.text


def test_recommendations_distinguish_users_with_colliding_id_hashes(spark):
    ids_df = spark.range(300_000).selectExpr("concat('listener', id) AS name")
    ids_by_hash_df = ids_df.groupBy(F.hash("name")).agg(
        F.collect_list("name").alias("names")
    )
    colliding_ids = ids_by_hash_df.filter("size(names) > 1").first().names
    rows = [
        make_play(f"{user_id}-{title}", user_id=user_id, content_id=f"{genre}{title}")
        for genre, colliding_id in zip(("jazz", "rock"), colliding_ids)
        for user_id, title_count in [
            (colliding_id, 5),
            *((f"{genre} fan {i}", 6) for i in range(10)),
        ]
        for title in range(title_count)
    ]
    recommendations = dict(
        collect_rows(
            recommend(make_facts_df(spark, *rows), count=1, taste_groups=2),
            "user_id",
            "content_id",
        )
    )
    assert [recommendations[colliding_id] for colliding_id in colliding_ids] == [
        "jazz5",
        "rock5",
    ]


def test_recommendations_exclude_played_titles_and_beat_popularity_baseline(
    spark, large_archive
):
    interactions_sql = f"SELECT DISTINCT user_id, content_id, snapshot_date <= {CUTOFF_SQL} FROM {FACTS} WHERE content_id IS NOT NULL"
    played_by_user = defaultdict(set)
    holdout_pairs = set()
    for user_id, title, is_training in fetch_sql_rows(interactions_sql, large_archive):
        if is_training:
            played_by_user[user_id].add(title)
        else:
            holdout_pairs.add((user_id, title))
    listener_counts = Counter(
        title for titles in played_by_user.values() for title in titles
    )
    ranked_titles = sorted(
        listener_counts, key=lambda title: (-listener_counts[title], title)
    )
    baseline_pairs = {
        (user_id, title)
        for user_id, titles in played_by_user.items()
        for title in islice(
            (title for title in ranked_titles if title not in titles), 10
        )
    }

    recs_by_user = defaultdict(list)
    for user_id, *rec in collect_rows(learning.recommend_content(spark, large_archive)):
        recs_by_user[user_id].append(rec)
    assert {user_id: len(recs) for user_id, recs in recs_by_user.items()} == Counter(
        user_id for user_id, _ in baseline_pairs
    )
    for user_id, recs in recs_by_user.items():
        ranks, titles, scores = map(list, zip(*recs))
        assert ranks == list(range(1, len(set(titles)) + 1))
        assert scores == sorted(scores, reverse=True)
        assert all(
            title in listener_counts and title not in played_by_user[user_id]
            for title in titles
        )
    hits = sum(
        (user_id, title) in holdout_pairs
        for user_id, recs in recs_by_user.items()
        for _, title, _ in recs
    )
    assert hits >= 1.2 * len(baseline_pairs & holdout_pairs)


def test_recommends_all_unplayed_titles_when_few_remain(spark):
    played_by_user = {
        "knows all": ["a", "b", ""],
        "": ["a", "a"],
        "u3": ["b", ""],
        "untitled": [None],
    }
    interactions = [
        (user_id, title)
        for user_id, titles in played_by_user.items()
        for title in titles
    ]
    facts_df = make_facts_df(
        spark,
        *(
            make_play(str(n), user_id=user_id, content_id=title)
            for n, (user_id, title) in enumerate(interactions)
        ),
    )
    assert collect_rows(recommend(facts_df), "user_id", "content_id") == [
        ("", ""),
        ("", "b"),
        ("u3", "a"),
    ]


def test_segments_have_lower_inertia_than_favourite_daypart_baseline(
    spark, large_archive
):
    segmented_rows = collect_rows(learning.listener_segments(spark, large_archive))
    shares_sql = ", ".join(
        f"avg((hour(played_at) // 6 = {daypart})::INT)" for daypart in range(4)
    )
    expected = fetch_sql_rows(
        f"SELECT user_id, {shares_sql} FROM {FACTS} GROUP BY 1", large_archive
    )
    assert [row[:5] for row in segmented_rows] == [
        pytest.approx(row) for row in expected
    ]

    points = numpy.array([row[1:5] for row in segmented_rows])
    segments = numpy.array([row[5] for row in segmented_rows])

    def compute_squared_distances(labels):
        """Return each point's squared distance to its assigned centroid and to the nearest centroid."""
        cluster_ids, assignments = numpy.unique(labels, return_inverse=True)
        distances = numpy.array(
            [
                ((points - points[labels == cluster_id].mean(axis=0)) ** 2).sum(axis=1)
                for cluster_id in cluster_ids
            ]
        )
        return distances[assignments, range(len(points))], distances.min(axis=0)

    assigned_distances, nearest_distances = compute_squared_distances(segments)
    assert set(segments) <= set(range(8))
    assert (assigned_distances <= nearest_distances + 1e-12).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.85 * compute_squared_distances(points.argmax(axis=1))[0].sum()
    )


def test_identical_features_share_segment_with_fewer_listeners_than_segments(spark):
    play_times = {"": "05:59:59", "owl": "00:00:00", "lark": "06:00:00"}
    facts_df = make_facts_df(
        spark,
        *(
            make_play(user_id, user_id=user_id, played_at=f"2026-03-01T{time}")
            for user_id, time in play_times.items()
        ),
    )
    segments = dict(collect_rows(segment_listeners(facts_df), "user_id", "segment"))
    assert segments[""] == segments["owl"] != segments["lark"]


def test_flags_play_farm_and_shared_account_but_not_normal_users(spark):
    def make_user_plays(user_id, count, interval_seconds, make_overrides):
        start = datetime(2026, 3, 1, 6)
        times = (
            (start + timedelta(seconds=interval_seconds * n)).isoformat()
            for n in range(count)
        )
        return [
            make_play(
                f"{user_id}-{n}", user_id=user_id, played_at=time, **make_overrides(n)
            )
            for n, time in enumerate(times)
        ]

    def make_varied_fields(n):
        return {"content_id": f"c{n}", "ms_played": str(120_000 + 1_777 * n)}

    normal_user_ids = [f"person{i}" for i in range(30)]
    rows = [
        row
        for user_id in normal_user_ids
        for row in make_user_plays(user_id, 25, 240, make_varied_fields)
    ]
    rows += make_user_plays(
        "farm", 600, 35, lambda n: {"content_id": "c1", "ms_played": "31000"}
    )
    rows += make_user_plays(
        "shared", 200, 20, lambda n: make_varied_fields(n) | {"device_id": f"d{n % 40}"}
    )
    rows += make_user_plays(
        "",
        1,
        1,
        lambda n: {"content_id": None, "device_id": None, "ms_played": str(2**63 - 1)},
    )
    history_df = make_history_df(
        spark, *map(user, [*normal_user_ids, "farm", "shared"])
    )

    scored_df = score_accounts(make_facts_df(spark, *rows), history_df)
    reasons_by_user = dict(
        collect_rows(scored_df.filter("suspicious"), "user_id", "reasons")
    )
    assert reasons_by_user.keys() == {"farm", "shared"}
    assert "stops as soon as a play counts" in reasons_by_user["farm"]
    assert "many devices" in reasons_by_user["shared"]


def test_flags_long_concurrent_plays_and_implausible_durations(spark):
    start_times = [
        datetime(2026, 3, 1, 8) + timedelta(minutes=58 * n) for n in range(8)
    ] * 6
    concurrent_plays = [
        make_play(
            f"s{n}",
            user_id="streams",
            content_id=f"c{n}",
            played_at=start.isoformat(),
            ms_played=str((3480 - n) * 1000),
        )
        for n, start in enumerate(start_times)
    ]
    outlier_plays = [
        make_play(f"e{n}", user_id="endless", ms_played=str(10**9 * n)) for n in (1, 2)
    ]
    scored_df = score_accounts(
        make_facts_df(spark, *concurrent_plays, *outlier_plays),
        make_history_df(spark, user("streams"), user("endless")),
    )
    assert collect_rows(
        scored_df, "user_id", "peak_parallel_plays", "score", "reasons"
    ) == [
        ("endless", 2, pytest.approx(1 - 0.05 / (2 / 22)), "plays of absurd length"),
        ("streams", 6, pytest.approx(1 - 2 / 6), "many plays at once"),
    ]


def test_every_archive_listener_gets_abuse_score(spark, archive_dir):
    scored_rows = collect_rows(
        learning.suspicious_listening(spark, archive_dir), "user_id", "plays", "score"
    )
    deduplicated_sql = f"FROM {FACTS} QUALIFY snapshot_date = min(snapshot_date) OVER (PARTITION BY play_id)"
    assert [row[:2] for row in scored_rows] == fetch_sql_rows(
        f"SELECT user_id, count(*) FROM ({deduplicated_sql}) GROUP BY 1", archive_dir
    )
    assert all(0 <= score <= 1 for *_, score in scored_rows)


def with_proposed_rules(train_df, feed):
    proposals = propose_rules(passing_rows(train_df, feed), feed)
    return replace(
        feed, rules=(*feed.rules, *(proposal.rule for proposal in proposals))
    )


def test_learned_user_rules_catch_new_data_quality_issues(spark):
    # One plan name would break out of a SQL literal if left unescaped.
    plan_tiers = ["free", "premium", "o'${env:HOME}\\"]
    train_df = users(
        spark,
        *(
            user(str(n), email=f"n{n}@example.com", plan_tier=plan_tiers[n % 3])
            for n in range(300)
        ),
    )
    strict_feed = with_proposed_rules(train_df, USERS)
    valid_fields = {"email": "n1@example.com"}
    test_df = users(
        spark,
        user("1", email="nobody"),
        user("2", country="se", **valid_fields),
        user("3", plan_tier=None, **valid_fields),
    )
    assert rejected_rows(train_df, strict_feed).isEmpty()
    assert collect_rows(
        rejected_rows(test_df, strict_feed), "user_id", "reject_reason"
    ) == [
        ("1", "malformed email"),
        ("2", "unknown country"),
        ("3", "null plan_tier"),
    ]


@pytest.mark.parametrize(
    "countries, reason", [(80, "unknown"), (150, "unknown"), (600, "malformed")]
)
def test_learns_allowlist_for_recurring_codes_and_format_rule_for_unique_codes(
    spark, countries, reason
):
    codes = [first + second for first in ascii_uppercase for second in ascii_uppercase][
        :countries
    ]
    train_df = users(
        spark, *(user(str(n), country=codes[n % countries]) for n in range(600))
    )
    strict_feed = with_proposed_rules(train_df, USERS)
    test_df = train_df.union(users(spark, user("0", country="Sweden")))
    assert collect_rows(
        rejected_rows(test_df, strict_feed), "country", "reject_reason"
    ) == [("Sweden", f"{reason} country")]


def test_two_day_lake_learns_rules_from_first_day_and_warns(spark, lake, caplog):
    load(
        lake,
        USERS,
        users(spark, *(user(str(n), drop) for n in range(9) for drop in (1, 2))),
        days(1, 2),
    )
    assert ("unknown country", True) in collect_rows(
        learning.suggest_quality_rules(spark, lake.root), "reason", "holds"
    )
    assert "no week to hold out" in caplog.text


def test_learned_range_and_ordering_rules_generalize_to_later_drops(spark):
    train_rows = (
        make_play(f"p{n}", ms_played=str(1000 + n), created_at="2026-03-01T10:05:00")
        for n in range(200)
    )
    strict_feed = with_proposed_rules(plays(spark, *train_rows), PLAYS)
    test_df = plays(
        spark,
        make_play("p1", 20),
        make_play("p2", 20, ms_played="999999"),
        make_play("p3", 20, played_at="1970-01-01"),
        make_play("p4", 20, played_at="2026-03-20T11:00:00"),
    )
    assert collect_rows(
        rejected_rows(test_df, strict_feed), "play_id", "reject_reason"
    ) == [
        ("p2", "ms_played out of range"),
        ("p3", "played_at out of range"),
        ("p4", "created_at before played_at"),
    ]


def test_most_suggested_rules_pass_on_holdout_week(spark):
    suggestions = collect_rows(
        learning.suggest_quality_rules(spark, data_dir("sf0.01")), "feed", "holds"
    )
    assert {feed for feed, _ in suggestions} == {"plays", "users"}
    assert numpy.mean([holds for _, holds in suggestions]) >= 0.8
