"""Integration tests for the corpus pipeline, using dataset documents plus synthetic edge cases."""

from hashlib import sha256
from itertools import pairwise

import pyarrow
import pytest

import corpus_pipeline
from daybook.llm.byte_bpe import decode_ids
from daybook.llm.queries import load_byte_codec, read_table
from daybook.runtime import materialize
from tests.helpers import data_dir, make_df, collect_rows
from tests.llm.corpus import (
    replace_random_words,
    preserves_conflicting_columns,
    generate_text,
    find_repeated_spans,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark):
    input_dir = data_dir("sf0.001")
    original = generate_text(300, 1)
    passage = generate_text(60, 2)
    injected_texts = {
        1_000: original,
        1_001: replace_random_words(original, 2, 3),
        1_002: f"{generate_text(200, 4)}<{passage}",
        1_003: f"{passage}>{generate_text(200, 5)}",
        1_004: None,
        1_005: "",
        1_006: "12 34",
        1_007: generate_text(20_000, 6),
        None: generate_text(50, 7),
    }
    rows = [
        (doc_id, text, "ka", None, None)
        for doc_id, text in [*injected_texts.items(), (1_000, original)]
    ]
    rows.append((1_006, "ни на одном из известных языков", None, None, None))
    docs = with_conflicting_columns(
        read_table(spark, input_dir, "documents").union(make_df(spark, rows, SCHEMA)),
        "score",
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = materialize(stage(spark, docs, input_dir))
        assert docs.dtypes == input_df.dtypes and preserves_conflicting_columns(docs)
        outputs[name] = collect_rows(docs, "doc_id", "text")

    def get_retained_ids(stage_name):
        return [doc_id for doc_id, _ in outputs[stage_name] if doc_id in injected_texts]

    assert get_retained_ids("language_id") == [
        None,
        1_000,
        1_000,
        1_001,
        1_002,
        1_003,
        1_007,
    ]
    assert get_retained_ids("near_dedup") == [None, 1_000, 1_002, 1_003, 1_007]
    deduped = dict(outputs["passage_dedup"])
    assert (deduped[1_000], deduped[1_002], deduped[1_003]) == (
        original,
        f"{generate_text(200, 4)}<",
        f">{generate_text(200, 5)}",
    )
    assert not any(find_repeated_spans(deduped.values(), 200))
    assert set(outputs["mixing"]) < set(deduped.items()) and len(
        set(outputs["mixing"])
    ) < len(outputs["mixing"])
    assert docs.filter("n_chars <> length(text)").isEmpty()
    decoded_df = decode_ids(
        corpus_pipeline.encode(spark, docs, input_dir), load_byte_codec()
    )
    assert (
        collect_rows(decoded_df.selectExpr("doc_id", "string(decoded)"))
        == outputs["mixing"]
    )


def test_encode_stage_round_trips_text_and_records_token_offsets(spark):
    texts = [generate_text(40, 8), "größer 🙂\n", "", None]
    codec = load_byte_codec()
    docs = make_df(
        spark,
        [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)],
        SCHEMA,
    )
    encoded_rows = (
        corpus_pipeline.encode(spark, docs, data_dir("sf0.001"))
        .orderBy("doc_id")
        .collect()
    )
    for text, row in zip(texts, encoded_rows, strict=True):
        content = (text or "").encode()
        assert row.decoded_sha256 == sha256(content).hexdigest()
        tokens = codec.decode(
            pyarrow.array(
                [[token_id] for token_id in row.ids], pyarrow.list_(pyarrow.int32())
            )
        )
        assert [
            content[start:end] for start, end in pairwise([*row.offsets, len(content)])
        ] == tokens.to_pylist()


@pytest.mark.parametrize(
    "stage, kept", [*zip(dict(corpus_pipeline.STAGES).values(), (0, 1, 0, 2, 2))]
)
def test_each_stage_handles_all_null_rows(spark, stage, kept):
    assert (
        len(
            stage(
                spark, make_df(spark, [(None,) * 5] * 2, SCHEMA), data_dir("sf0.001")
            ).collect()
        )
        == kept
    )


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, data_dir("sf0.001"), name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    expected_columns = [
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "ids",
        "offsets",
        "decoded_sha256",
    ]
    assert (encoded_df.columns, encoded_df.count()) == (expected_columns, 0)
