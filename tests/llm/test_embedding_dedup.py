"""Tests for embedding deduplication on synthetic vectors, checked against a brute-force all-pairs comparison."""

import math

import numpy
import pytest

from daybook.llm import embedding_dedup
from daybook.llm.binary_codes import (
    l2_normalize,
    fit_quantiser,
    fit_index,
    learn_rotation,
)
from daybook.llm.embedding_dedup import find_near_duplicate_embeddings
from daybook.llm.queries import near_duplicate_vectors
from daybook.llm.queries_sql import VECTOR_COMPONENTS_SQL
from tests.helpers import assert_matches_sql, data_dir, make_df, collect_rows
from tests.llm.corpus import (
    preserves_conflicting_columns,
    find_component_ids,
    with_conflicting_columns,
)

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def collect_dedup_results(df, **options):
    return collect_rows(
        find_near_duplicate_embeddings(df, **options),
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    )


def assert_matches_brute_force(spark, vectors, labels):
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    components = find_component_ids(
        range(len(vectors)), numpy.argwhere(adjacency).tolist()
    )
    expected = [
        (i, degree - 1, components[i], components[i] == i)
        for i, degree in enumerate(adjacency.sum(axis=1))
    ]
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    assert collect_dedup_results(make_df(spark, rows, EMBEDDING_SCHEMA)) == expected


def test_learned_rotation_reduces_quantisation_error_and_bits_are_balanced():
    points = numpy.random.default_rng(0).normal(size=(2_000, 16)) * numpy.linspace(
        0.1, 3, 16
    )

    def quantisation_error(steps):
        rotated = points @ learn_rotation(points, numpy.random.default_rng(1), steps)
        return ((rotated - numpy.sign(rotated)) ** 2).sum()

    assert quantisation_error(30) < quantisation_error(1) < quantisation_error(0)
    assert (
        numpy.abs(fit_quantiser(points + 1).bits(points + 1).mean(axis=0) - 0.5).max()
        < 0.1
    )


def test_key_length_scales_with_row_count_and_preserves_recall_at_threshold():
    rng = numpy.random.default_rng(0)
    sample, base, noise = l2_normalize(rng.normal(size=(6_000, 64))).reshape(3, -1, 64)
    rotated = 0.93 * base + math.sqrt(1 - 0.93**2) * l2_normalize(
        noise - (noise * base).sum(1)[:, None] * base
    )
    for row_count, key_length in ((100, 8), (2**25, 20)):
        quantiser, tables = fit_index(sample, row_count, 0.93, 0.999)
        assert tables.key_bits.shape[1] == key_length
        assert (
            tables.keys(quantiser.bits(base)) == tables.keys(quantiser.bits(rotated))
        ).any(axis=1).mean() >= 0.995


@pytest.mark.parametrize("dimensions", [3, 64, 300])
def test_clusters_near_threshold_match_brute_force(spark, dimensions):
    rng = numpy.random.default_rng(dimensions)
    centres = rng.normal(size=(60, dimensions))[rng.integers(60, size=400)]
    assert_matches_brute_force(
        spark,
        centres + 0.27 * rng.normal(size=centres.shape),
        rng.integers(2, size=400),
    )


def test_link_counts_are_exact_for_large_duplicate_cluster(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", 25)
    rng = numpy.random.default_rng(0)
    cluster = rng.normal(size=32) + rng.uniform(0.02, 0.4, (150, 1)) * rng.normal(
        size=(150, 32)
    )
    vectors = numpy.vstack(
        [cluster, cluster[:20], cluster[:5] * 3, rng.normal(size=(250, 32))]
    )
    assert_matches_brute_force(
        spark, vectors, (numpy.arange(len(vectors)) % 5 == 0).astype(int)
    )


def test_invalid_rows_are_unlinked_and_duplicate_rows_are_linked(spark):
    invalid_vectors = [
        None,
        [0.0, 0.0],
        [1.0, None, 1.1],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [],
    ] * 2
    rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors, start=10)
    ]
    rows += [
        (8, [1.0, 1.0], None),
        (9, [1.0, 1.0], None),
        (5, [1.0, 1.0, 0.0], 1),
        (6, [1.0, 1.0], 2),
    ]
    rows += [
        (2, [1e300, 1e300], 1),
        (3, [1e-300, 1e-300], 1),
        (3, [1e-300, 1e-300], 1),
        (None, [1.0, 1.1], 1),
    ]
    result_df = find_near_duplicate_embeddings(
        with_conflicting_columns(
            make_df(spark, rows, EMBEDDING_SCHEMA), "kept", "vector"
        )
    )
    assert collect_rows(result_df, "vec_id", "n_links", "component_id", "kept") == [
        (None, 3, 2, False),
        (2, 3, 2, True),
        *[(3, 3, 2, False)] * 2,
        *((vec_id, 0, vec_id, True) for vec_id in (5, 6, *range(8, 22))),
    ]
    assert preserves_conflicting_columns(result_df)


def test_compares_all_rows_without_label_column(spark):
    df = make_df(
        spark, [(1, [1.0], 1), (2, [2.0], None), (3, [-1.0], 1)], EMBEDDING_SCHEMA
    )
    assert collect_dedup_results(df, label_col=None) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_empty_input_has_no_links(spark):
    assert collect_dedup_results(make_df(spark, [], EMBEDDING_SCHEMA)) == []


def test_query_matches_reference_sql(spark):
    assert_matches_sql(
        near_duplicate_vectors(spark, data_dir("sf0.01")),
        VECTOR_COMPONENTS_SQL,
        data_dir("sf0.01"),
    )
