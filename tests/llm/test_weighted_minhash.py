"""Tests for clustering synthetic near-duplicates, checked against a brute-force all-pairs comparison."""

import math
from collections import Counter
from itertools import combinations

import numpy
import pytest

from daybook.llm import weighted_minhash
from daybook.llm.queries import near_duplicate_documents
from daybook.llm.weighted_minhash import (
    consistent_weighted_samples,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.helpers import data_dir, make_df, collect_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    replace_random_words,
    preserves_conflicting_columns,
    find_component_ids,
    generate_text,
    table,
    with_conflicting_columns,
)


def compute_reference_classes(texts):
    def count_shingles(text):
        words = (text or "").lower().split()
        return Counter(
            tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1))
        )

    counts = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    doc_frequency = Counter(
        shingle for shingles in counts.values() for shingle in shingles
    )
    idf = {
        shingle: 1 + math.log(len(texts) / n_docs, len(texts))
        for shingle, n_docs in doc_frequency.items()
    }
    vectors = {
        doc_id: {term: n.bit_length() * idf[term] for term, n in shingles.items()}
        for doc_id, shingles in counts.items()
    }
    totals = {doc_id: sum(vector.values()) for doc_id, vector in vectors.items()}

    def is_near_duplicate(left, right):
        overlap = sum(
            min(vectors[left][term], vectors[right][term])
            for term in vectors[left].keys() & vectors[right]
        )
        return overlap / (totals[left] + totals[right] - overlap) >= 0.8

    labels = find_component_ids(
        texts, [pair for pair in combinations(texts, 2) if is_near_duplicate(*pair)]
    )
    sizes = Counter(labels.values())
    return sorted(
        (doc_id, label, sizes[label], doc_id == label)
        for doc_id, label in labels.items()
    )


def collect_duplicate_classes(docs):
    return collect_rows(
        cluster_near_duplicates(docs), "doc_id", "class_id", "class_size", "kept"
    )


@pytest.mark.parametrize("size", [3, 40, 3_000])
def test_sample_collision_rate_matches_weighted_jaccard_similarity(size):
    rng = numpy.random.default_rng(size)
    shingles, (weights_a, weights_b) = rng.integers(
        2**63, size=size, dtype=numpy.uint64
    ), rng.gamma(2, 2, (2, size))
    matches = consistent_weighted_samples(
        shingles, weights_a, 1_000
    ) == consistent_weighted_samples(shingles[::-1], weights_b[::-1], 1_000)
    assert matches.mean() == pytest.approx(
        numpy.minimum(weights_a, weights_b).sum()
        / numpy.maximum(weights_a, weights_b).sum(),
        abs=0.05,
    )


def test_query_clusters_match_brute_force(spark):
    texts = {doc["doc_id"]: doc["text"] for doc in table("sf0.001", "documents")}
    assert collect_rows(
        near_duplicate_documents(spark, data_dir("sf0.001"))
    ) == compute_reference_classes(texts)


def test_preserves_links_in_groups_split_across_tasks(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(weighted_minhash, "TILE_SHINGLES", 2_000)
    chain = [generate_text(300, 1)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], 4, 1_000 + step))
    texts = [
        *chain,
        *(
            replace_random_words(chain[seed % 3], 1 + seed % 9, seed)
            for seed in range(70)
        ),
        *[chain[0]] * 30,
    ]
    texts += [generate_text(40, seed) for seed in range(10, 30)]
    expected = compute_reference_classes(dict(enumerate(texts)))
    assert 25 < len({label for _, label, *_ in expected}) < 80
    assert collect_duplicate_classes(documents(spark, texts)) == expected


def test_similarity_uses_shingle_frequency_and_full_text(spark):
    phrase = generate_text(20, 2) + " "
    long_text = generate_text(30_000, 3)
    shared_prefix_text = (
        " ".join(long_text.split()[:20_000]) + " " + generate_text(10_000, 4)
    )
    texts = [
        phrase * 3,
        phrase * 20,
        phrase * 21,
        long_text,
        replace_random_words(long_text, 200, 5),
        shared_prefix_text,
    ]
    assert [
        label for _, label, *_ in collect_duplicate_classes(documents(spark, texts))
    ] == [0, 1, 1, 3, 3, 5]


def test_shared_spam_does_not_cause_false_positives(spark):
    texts = [f"{generate_text(40, seed)} {'buy now ' * 2_000}" for seed in (1, 2)]
    assert collect_duplicate_classes(documents(spark, texts)) == [
        (0, 0, 1, True),
        (1, 1, 1, True),
    ]


def test_clusters_edge_case_rows_and_keeps_one_row_per_cluster(spark):
    rows = [
        (5, "Two words"),
        (4, "two\n WORDS"),
        (4, "two\n WORDS"),
        (None, "two words"),
        (3, "two"),
    ]
    rows += [(2, None), (1, ""), (6, " \n"), (None, "no id")]
    docs = with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA), "kept")
    assert collect_duplicate_classes(docs) == [
        (None, None, 1, True),
        (None, 4, 4, False),
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 3, 1, True),
        *[(4, 4, 4, True)] * 2,
        (5, 4, 4, False),
        (6, 1, 3, False),
    ]
    deduped_df = drop_near_duplicates(docs)
    assert collect_rows(deduped_df, "doc_id", "text") == [
        (None, "no id"),
        (1, ""),
        (3, "two"),
        (4, "two\n WORDS"),
    ]
    assert deduped_df.columns == docs.columns and preserves_conflicting_columns(
        deduped_df
    )


def test_empty_input_has_no_clusters(spark):
    assert collect_duplicate_classes(documents(spark, [])) == []
