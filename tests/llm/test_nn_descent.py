"""Tests for NN-Descent graph search, checked against brute-force nearest neighbours."""

import math
import tracemalloc

import numpy
import pytest

from daybook.llm.nn_descent import build_graph, search
from daybook.llm.queries import nearest_neighbours
from daybook.llm.spatial_order import fit_spatial_order
from tests.helpers import data_dir, make_df, collect_rows
from tests.llm.corpus import table, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def find_exact_neighbor_pairs(vectors, queries, k=10):
    ids = numpy.array(list(vectors))
    points = numpy.array(list(vectors.values()))
    for query_id, query in queries.items():
        nearest = ids[numpy.lexsort([ids, numpy.linalg.norm(points - query, axis=1)])]
        yield from (
            (query_id, neighbor_id)
            for neighbor_id in nearest[nearest != query_id][:k].tolist()
        )


def compute_recall(results, expected):
    expected = set(expected)
    return len(
        {(query_id, neighbor_id) for query_id, _, neighbor_id, _ in results} & expected
    ) / len(expected)


def test_query_has_high_recall_and_exact_distances(spark):
    vectors = {row["vec_id"]: row["embedding"] for row in table("sf0.1", "embeddings")}
    queries = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 100 == 0
    }
    results = collect_rows(nearest_neighbours(spark, data_dir("sf0.1")))
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in sorted(queries) for rank in range(1, 11)
    ]
    exact_distances = [
        math.dist(vectors[query_id], vectors[neighbor_id])
        for query_id, _, neighbor_id, _ in results
    ]
    assert [row[3] for row in results] == pytest.approx(exact_distances, rel=1e-12)
    assert compute_recall(results, find_exact_neighbor_pairs(vectors, queries)) >= 0.95


def test_graph_adjacency_lists_contain_most_true_neighbors(spark):
    vectors = dict(
        enumerate(numpy.random.default_rng(0).normal(size=(1_500, 6)).tolist())
    )
    graph = build_graph(make_df(spark, list(vectors.items()), VECTOR_SCHEMA), degree=10)
    ids = dict(collect_rows(graph.ids, "node", "id"))
    edges = {
        (ids[src], ids[dst])
        for src, neighbors in collect_rows(graph.nodes, "node", "members")
        for dst in neighbors
    }
    assert len(
        edges & set(find_exact_neighbor_pairs(vectors, vectors))
    ) >= 0.9 * 10 * len(vectors)


def test_initial_graph_has_high_recall_on_unclustered_data(spark):
    vectors = dict(
        enumerate(numpy.random.default_rng(5).normal(size=(4_000, 32)).tolist())
    )
    graph = build_graph(
        make_df(spark, list(vectors.items()), VECTOR_SCHEMA), degree=10, max_steps=0
    )
    ids = dict(collect_rows(graph.ids, "node", "id"))
    edges = {
        (ids[src], ids[dst])
        for src, neighbors in collect_rows(graph.nodes, "node", "members")
        for dst in neighbors
    }
    expected = set(
        find_exact_neighbor_pairs(
            vectors, {vec_id: vectors[vec_id] for vec_id in range(200)}
        )
    )
    assert len(edges & expected) >= 0.8 * len(expected)


def test_spatial_order_preserves_locality_when_fitted_on_small_sample():
    rng = numpy.random.default_rng(2)
    cluster_ids = rng.integers(500, size=20_000)
    points = 1_000 * rng.normal(size=(500, 16))[cluster_ids] + rng.normal(
        size=(20_000, 16)
    )
    ordered_cluster_ids = cluster_ids[
        numpy.argsort(fit_spatial_order(points[:10] + 500, seed=0).paths(points))
    ]
    assert numpy.count_nonzero(numpy.diff(ordered_cluster_ids)) < 2 * 500


def test_computes_paths_without_copying_all_vectors():
    points = numpy.random.default_rng(3).normal(size=(10_000, 64))
    order = fit_spatial_order(points[:1_000], seed=0)
    tracemalloc.start()
    try:
        paths = order.paths(points)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < points.nbytes / 2
    assert paths[::-7].tolist() == order.paths(points[::-7]).tolist()


def test_unindexed_queries_have_high_recall_on_clustered_data(spark):
    rng = numpy.random.default_rng(1)
    centres = 10 * rng.normal(size=(20, 8))[rng.integers(20, size=1_240)]
    points = (centres + rng.normal(size=centres.shape)).tolist()
    vectors = dict(enumerate(points[:1_200]))
    queries = dict(enumerate(points[1_200:], start=5_000))
    graph = build_graph(make_df(spark, list(vectors.items()), VECTOR_SCHEMA), degree=12)
    results = collect_rows(
        search(graph, make_df(spark, list(queries.items()), VECTOR_SCHEMA))
    )
    assert compute_recall(results, find_exact_neighbor_pairs(vectors, queries)) >= 0.95


def test_search_widens_beam_when_initial_recall_is_low(spark):
    vectors = dict(
        enumerate(
            numpy.random.default_rng(3).choice([-1.0, 1.0], size=(3_000, 64)).tolist()
        )
    )
    queries = dict(
        enumerate(
            numpy.random.default_rng(4).normal(size=(30, 64)).tolist(), start=5_000
        )
    )
    graph = build_graph(
        make_df(spark, list(vectors.items()), VECTOR_SCHEMA), degree=4, max_steps=1
    )
    results = collect_rows(
        search(graph, make_df(spark, list(queries.items()), VECTOR_SCHEMA))
    )
    assert compute_recall(results, find_exact_neighbor_pairs(vectors, queries)) >= 0.95


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *((vec_id, [1.0, 1.0]) for vec_id in range(100, 140)),
        *enumerate(invalid_vectors, start=10),
        (0, [5.0, 5.0]),
        (2, [5.0, 6.0]),
        (1, [6.0, 5.0]),
        (1, [6.0, 5.0]),
        (None, [5.0, 5.1]),
    ]
    vectors_df = with_conflicting_columns(make_df(spark, rows, VECTOR_SCHEMA), "vector")
    result_df = search(
        build_graph(vectors_df),
        vectors_df.filter("vec_id IN (0, 101) OR vec_id BETWEEN 10 AND 16"),
        k=3,
    )
    assert collect_rows(result_df) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 1.0),
        (0, 3, 100, math.sqrt(32)),
        (101, 1, 100, 0.0),
        (101, 2, 102, 0.0),
        (101, 3, 103, 0.0),
    ]


def test_search_matches_only_vectors_of_same_dimension(spark, caplog):
    rows_2d = [(0, [1.0, 1.0]), (1, [1.0, 3.0]), (2, [1.0, 6.0]), (3, [1.0, 20.0])]
    rows_3d = [(10, [1.0, 1.0, 1.0]), (11, [1.0, 1.0, 2.0]), (12, [1.0, 1.0, 5.0])]
    queries = [
        rows_2d[0],
        rows_3d[0],
        (20, [1.0, 18.0]),
        (20, [1.0, 1.0, 6.0]),
        (30, [1.0]),
    ]
    result_df = search(
        build_graph(make_df(spark, rows_2d + rows_3d, VECTOR_SCHEMA)),
        make_df(spark, queries, VECTOR_SCHEMA),
        k=2,
    )
    assert collect_rows(result_df) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 5.0),
        (10, 1, 11, 1.0),
        (10, 2, 12, 4.0),
        (20, 1, 12, 1.0),
        (20, 2, 3, 2.0),
    ]
    assert "these lengths: [1]" in caplog.text


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_search_returns_no_rows_without_candidates(spark, rows):
    vectors_df = make_df(spark, rows, VECTOR_SCHEMA)
    assert search(build_graph(vectors_df), vectors_df).collect() == []
