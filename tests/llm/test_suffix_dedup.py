"""Tests for passage deduplication on synthetic texts, checked against brute-force sliding-window counts."""

import hashlib
import random

import numpy
import pytest
from hypothesis import given, settings, strategies

from daybook.llm import suffix_dedup
from daybook.llm.queries import repeated_passages
from daybook.llm.suffix_dedup import (
    compute_bucket_pointers,
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.helpers import data_dir, make_df, collect_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    replace_random_words,
    preserves_conflicting_columns,
    generate_text,
    find_repeated_spans,
    table,
    with_conflicting_columns,
)


def collect_duplicate_spans(spark, texts, min_bytes):
    spans_df = find_repeated_passages(documents(spark, texts), min_bytes).select(
        "doc_id", "removed_spans"
    )
    return [[tuple(span) for span in spans] for _, spans in sorted(spans_df.collect())]


@settings(deadline=None)
@given(
    strategies.text("ab\x00ÿ", min_size=1, max_size=60),
    strategies.integers(1, 4),
    strategies.integers(1, 40),
)
def test_bucket_pointers_sort_suffixes_to_given_depth(pattern, repeats, depth):
    content = (pattern * repeats).encode()
    pointers = compute_bucket_pointers(numpy.frombuffer(content, numpy.uint8), depth)
    buckets = sorted(
        {
            (pointers[pos], content[pos : pos + depth])
            for pos in range(len(content) - depth + 1)
        }
    )
    assert len({pointer for pointer, _ in buckets}) == len(buckets)
    assert [prefix for _, prefix in buckets] == sorted(
        {prefix for _, prefix in buckets}
    )


def test_spans_are_exact_for_boundary_cases_self_repeats_and_long_texts(spark):
    passage = generate_text(60, 1, syllables="abcdefgh")
    long_text = generate_text(25_000, 2)
    texts = [
        *(f"{delimiter}{passage[:200]}{delimiter}" for delimiter in "<>"),
        *(f"{delimiter}{passage[::-1][:199]}{delimiter}" for delimiter in "<>"),
        "x" * 200,
        "y" * 201,
        "abc" * 50_000,
        long_text,
        long_text[57_000:60_000],
        replace_random_words(long_text[:5_000], 12, 3),
        passage.upper()[:100],
        passage.upper()[100:],
        passage.upper(),
        None,
        "",
    ]
    spans = collect_duplicate_spans(spark, texts, 200)
    assert spans[:6] == [[(1, 201)], [(1, 201)], [], [], [], [(0, 201)]]
    assert spans == list(find_repeated_spans(texts, 200))


@pytest.mark.parametrize("size", [1, 13])
def test_handles_skewed_anchors_from_small_alphabet(
    spark, as_if_large, monkeypatch, size
):
    monkeypatch.setattr(suffix_dedup, "MAX_ANCHOR_BYTES", 60)
    rng = random.Random(size)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(60)] + [
        "q",
        "a" * 30,
    ]
    assert collect_duplicate_spans(spark, texts + texts[:5], size) == list(
        find_repeated_spans(texts + texts[:5], size)
    )


def test_removes_text_of_duplicate_rows_and_partial_utf8_characters(spark):
    shared_passage = generate_text(30, 4, syllables="abcdefgh")
    rows = [
        (1, "same same"),
        (1, "same same"),
        (None, f"aé{shared_passage}èb"),
        (None, f"c©{shared_passage}êd"),
        (2, None),
        (3, ""),
    ]
    docs = with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA), "n_bytes")
    deduped_df = remove_repeated_passages(docs, min_bytes=9)
    assert collect_rows(deduped_df, "doc_id", "text") == [
        (None, "ab"),
        (None, "cd"),
        (1, ""),
        (1, ""),
        (2, None),
        (3, ""),
    ]
    assert deduped_df.columns == docs.columns and preserves_conflicting_columns(
        deduped_df
    )


def test_empty_input_has_no_duplicate_spans(spark):
    assert collect_duplicate_spans(spark, [], 200) == []


def test_query_reports_removal_stats_and_checksum_per_document(spark):
    docs, expected = table("sf0.001", "documents"), []
    for doc, spans in zip(
        docs, find_repeated_spans([doc["text"] for doc in docs], 200)
    ):
        content = doc["text"].encode()
        boundaries = [0, *(offset for span in spans for offset in span), len(content)]
        remaining = b"".join(
            content[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        stats = len(content), len(content) - len(remaining), len(spans)
        expected.append((doc["doc_id"], *stats, hashlib.sha256(remaining).hexdigest()))
    assert collect_rows(repeated_passages(spark, data_dir("sf0.001"))) == sorted(
        expected
    )
