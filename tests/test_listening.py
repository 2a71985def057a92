"""Tests comparing sessionization, concurrency and graph algorithms with reference implementations."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest

from daybook.analytics import listening, networks
from daybook.operators.graph import connected_components
from daybook.queries.dataset_sql import FACTS, HISTORY
from daybook.queries.listening import content_rank, linked_accounts
from tests import by_hand
from tests.helpers import (
    make_facts_df,
    make_df,
    make_history_df,
    make_play,
    generate_random_plays,
    collect_rows,
    fetch_sql_rows,
    user,
)

PAGERANK_INPUT_COLUMNS = (
    "user_id",
    "played_at",
    "play_id",
    "snapshot_date",
    "content_id",
)


def test_sessionization_matches_reference(spark):
    facts_df = make_facts_df(spark, *generate_random_plays(300))
    expected = []
    for session in by_hand.sessionize(
        collect_rows(facts_df, "user_id", "played_at", "ms_played", "device_id")
    ):
        user_ids, start_times, durations, device_ids = zip(*session)
        expected.append(
            (
                user_ids[0],
                start_times[0],
                start_times[-1],
                len(session),
                sum(durations),
                len(set(device_ids) - {None}),
            )
        )
    assert collect_rows(listening.sessionize_plays(facts_df)) == expected


def test_concurrency_counts_all_active_plays(spark):
    max_duration_play = make_play(
        "endless",
        user_id="u2",
        played_at="1970-01-01T00:00:00",
        ms_played=str(2**63 - 1),
    )
    facts_df = make_facts_df(spark, max_duration_play, *generate_random_plays(200))
    plays = collect_rows(facts_df, "user_id", "played_at", "ms_played")
    concurrency = defaultdict(list)
    for user_id, start, _ in plays:
        timings = [
            ((start - other_start) // timedelta(milliseconds=1), ms_played)
            for other_user_id, other_start, ms_played in plays
            if other_user_id == user_id
        ]
        concurrency[user_id, start.date()].append(
            sum(0 <= elapsed_ms < ms_played for elapsed_ms, ms_played in timings)
        )
    expected = [
        (*key, max(counts), sum(n > 1 for n in counts), len(counts))
        for key, counts in concurrency.items()
    ]
    assert collect_rows(listening.compute_daily_concurrency(facts_df)) == expected


def test_connected_components_match_reference_on_chain_star_and_random_graphs(
    spark, as_if_large
):
    rng = random.Random(0)
    edges = [
        *pairwise(range(25)),
        *((100, leaf) for leaf in range(101, 130)),
        (1, 0),
        (0, 0),
    ]
    edges += [tuple(rng.sample(range(200, 240), 2)) for _ in range(18)]
    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(
        connected_components(make_df(spark, edges, "source int, target int"))
    ):
        nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == by_hand.find_connected_components(edges)


def test_links_accounts_by_exact_device_id_or_ascii_case_insensitive_email(spark):
    devices = [
        ("2", "d1"),
        ("10", "d1"),
        ("3", "D1"),
        ("4", ""),
        ("5", ""),
        ("6", None),
        ("7", "b@example.com"),
    ]
    emails = [
        ("2", " A@Example.com"),
        ("8", "a@example.com "),
        ("9", "b@example.com"),
        ("4", " "),
        ("5", ""),
    ]
    emails += [
        ("11", "Å@example.com"),
        ("12", "å@example.com"),
        ("13", "\ta@example.com"),
    ]
    facts_df = make_facts_df(
        spark,
        *(
            make_play(user_id, user_id=user_id, device_id=device_id)
            for user_id, device_id in devices
        ),
    )
    history_df = make_history_df(
        spark, *(user(user_id, email=email) for user_id, email in emails)
    )
    groups = collect_rows(networks.group_linked_accounts(facts_df, history_df))
    assert groups == by_hand.account_groups(devices, emails)
    assert [row for row in groups if row[2] > 1] == [
        ("10", "10", 3),
        ("2", "10", 3),
        ("8", "10", 3),
    ]


def test_title_pagerank_handles_dangling_nodes_and_salted_edges(spark, as_if_large):
    facts_df = make_facts_df(
        spark,
        make_play("alone", user_id="loner", content_id="unlinked"),
        *generate_random_plays(300),
    )
    expected = by_hand.title_ranks(collect_rows(facts_df, *PAGERANK_INPUT_COLUMNS))
    assert dict(
        collect_rows(networks.compute_title_pagerank(facts_df))
    ) == pytest.approx(expected, abs=1e-12)


def test_linked_accounts_match_reference_on_archive(spark, archive_dir):
    devices = fetch_sql_rows(
        f"SELECT DISTINCT user_id, device_id FROM {FACTS}", archive_dir
    )
    emails = fetch_sql_rows(f"SELECT user_id, email FROM {HISTORY}", archive_dir)
    assert collect_rows(linked_accounts(spark, archive_dir)) == by_hand.account_groups(
        devices, emails
    )


def test_content_rank_matches_reference_on_archive(spark, archive_dir):
    expected = by_hand.title_ranks(
        fetch_sql_rows(
            f"SELECT {', '.join(PAGERANK_INPUT_COLUMNS)} FROM {FACTS}", archive_dir
        )
    )
    assert dict(collect_rows(content_rank(spark, archive_dir))) == pytest.approx(
        expected, abs=1e-12
    )
