"""Tests for language identification on two synthetic languages and on held-out documents."""

import math
import zlib
from collections import Counter, defaultdict

import pyarrow
import pytest

from daybook.llm import language_id
from daybook.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from daybook.llm.queries import predicted_languages
from tests.helpers import data_dir, make_df, collect_rows, collect_values
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    table,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"
SH_LANGUAGE_OPTIONS = {"syllables": ("sh", "ssa", "es", "ish")}
TRAINING_ROWS = [
    *((generate_text(60, seed), "ka") for seed in range(3)),
    *((generate_text(60, seed, **SH_LANGUAGE_OPTIONS), "sh") for seed in range(3)),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_df(
            spark,
            [*TRAINING_ROWS, *TRAINING_ROWS, (None, "xx"), ("", "xx"), ("zzz", None)],
            LABELLED_SCHEMA,
        )
    )


def compute_reference_code_length(training_texts, text, order=4):
    """Return the code length in bits, computed byte by byte using PPM escape method C with exclusion."""
    context_counts = defaultdict(Counter)
    for content in (training_text.encode() for training_text in training_texts):
        for pos, byte in enumerate(content):
            for length in range(min(pos, order) + 1):
                context_counts[content[pos - length : pos]][byte] += 1
    bits, content = 0.0, text.encode()
    for pos, byte in enumerate(content):
        excluded = set()
        for length in range(min(pos, order), -1, -1):
            if counts := context_counts[content[pos - length : pos]]:
                total = sum(
                    count for symbol, count in counts.items() if symbol not in excluded
                ) + len(counts)
                bits -= math.log2((counts[byte] or len(counts)) / total)
                if counts[byte]:
                    break
                excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_across_chunk_boundaries(model, monkeypatch):
    monkeypatch.setattr(language_id, "_STRETCH_BYTES", 37)
    texts = [
        generate_text(40, 9),
        "",
        "k",
        generate_text(40, 9, **SH_LANGUAGE_OPTIONS),
        "never seen: 日本語 \x00\x00",
        TRAINING_ROWS[0][0],
    ]
    for column, language in enumerate(model.trees):
        expected = [
            compute_reference_code_length(
                [t for t, lang in TRAINING_ROWS if lang == language], text
            )
            for text in texts
        ]
        assert model.code_lengths(pyarrow.array(texts))[
            :, column
        ].tolist() == pytest.approx(expected)


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    long_text = (
        generate_text(500, 1) + " " + generate_text(400_000, 2, **SH_LANGUAGE_OPTIONS)
    )
    docs = with_conflicting_columns(
        documents(spark, [generate_text(9, 7), long_text, None, "", "12 - 3"]),
        "score",
        "guess",
    )
    predictions_df = identify_languages(docs.union(docs.filter("doc_id = 0")), model)
    assert collect_rows(predictions_df, "doc_id", "lang_pred", "score") == [
        *[(0, "ka", pytest.approx(1))] * 2,
        (1, "sh", 1.0),
        *((doc_id, "und", 0.0) for doc_id in (2, 3, 4)),
    ]
    assert preserves_conflicting_columns(predictions_df.drop("text"))
    filtered_df = filter_by_language_score(docs, model)
    assert (filtered_df.columns, collect_rows(filtered_df, "doc_id", "score")) == (
        docs.columns,
        [(0, "mine"), (1, "mine")],
    )


def test_breaks_ties_by_language_name(spark):
    tied_model = fit_language_model(
        make_df(spark, [("abc", "z"), ("abc", "y")], LABELLED_SCHEMA)
    )
    predictions_df = identify_languages(documents(spark, ["abc"]), tied_model)
    assert collect_rows(predictions_df, "lang_pred", "score") == [
        ("y", pytest.approx(1 / (2 + 24 / 256**3)))
    ]


def test_unknown_script_is_assigned_known_language_but_filtered_out(spark, model):
    unknown_script_df = documents(spark, ["これは学習していない言語です"])
    assert identify_languages(unknown_script_df, model).first().lang_pred in model.trees
    assert filter_by_language_score(unknown_script_df, model).isEmpty()


def test_learns_every_language_with_minimal_sample_and_model_size(spark):
    small_model = fit_language_model(
        make_df(spark, TRAINING_ROWS, LABELLED_SCHEMA), sample_bytes=1, max_grams=60
    )
    docs = documents(
        spark, [generate_text(20, 8), generate_text(20, 8, **SH_LANGUAGE_OPTIONS)]
    )
    assert collect_rows(
        identify_languages(docs, small_model), "doc_id", "lang_pred"
    ) == [(0, "ka"), (1, "sh")]


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark, model):
    empty_model = fit_language_model(make_df(spark, [], LABELLED_SCHEMA))
    docs = documents(spark, ["words", "42"])
    assert collect_values(identify_languages(docs, empty_model), "lang_pred") == [
        "und",
        "und",
    ]
    assert collect_values(filter_by_language_score(docs, empty_model), "text") == [
        "words"
    ]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_accuracy_on_held_out_documents(spark):
    docs_by_id = {row["doc_id"]: row for row in table("sf0.01", "documents")}
    predictions = predicted_languages(spark, data_dir("sf0.01")).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(docs_by_id)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert all(
        (row.lang_pred == "und")
        != any(map(str.isalpha, docs_by_id[row.doc_id]["text"]))
        for row in predictions
    )
    correct = [
        row.lang_pred == docs_by_id[row.doc_id]["lang"]
        for row in predictions
        if row.held_out and row.lang_pred != "und"
    ]
    assert sum(correct) >= 0.98 * len(correct)
