"""Tests that token stores return the same token IDs as the tokenizers library."""

import zlib
from pathlib import Path

import numpy
import pyarrow
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from daybook.llm.perfect_hash import compute_buckets, find_pilots, compute_slots
from daybook.llm.queries import WORD_TOKENIZER_FILE, token_store_round_trip
from daybook.llm.support.storage import create_file
from daybook.llm.support.tokens import resolve_vocabulary_path
from daybook.llm.token_store import TextEncoder, TokenStore, write_token_store
from tests.helpers import SimulatedFailure, data_dir, make_df, collect_rows, stop
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(resolve_vocabulary_path(WORD_TOKENIZER_FILE), end_id=1)


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(WORD_TOKENIZER_FILE))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("keys", [1, 2, 3, 7, 12, 50_000])
def test_perfect_hash_is_minimal_and_collision_free(keys):
    for seed in range(1 if keys > 100 else 100):
        bucket_hashes, slot_hashes = numpy.random.default_rng(seed).integers(
            2**64, size=(2, keys), dtype=numpy.uint64
        )
        slots = compute_slots(
            slot_hashes,
            find_pilots(bucket_hashes, slot_hashes)[
                compute_buckets(bucket_hashes, keys)
            ],
            keys,
        )
        assert sorted(slots) == list(range(keys))


@settings(max_examples=300, deadline=None)
@given(
    strategies.text()
    | strategies.text(" \n\t\x1c\xa0'sΣİé1.^", max_size=20)
    | strategies.just("a<|endoftext|> b")
)
def test_per_word_encoding_matches_full_text_encoding(encoder, library_ids, text):
    assert encoder.ids(pyarrow.array([text, text]))[0].tolist() == library_ids(text) * 2


def test_shards_store_raw_ids_in_key_order_and_support_key_lookup(
    spark, tmp_path, as_if_large, encoder, library_ids
):
    texts = {key: generate_text(key % 9, key) for key in range(150, -50, -1)} | {
        7: None,
        2**62: generate_text(50_000, 1),
    }
    docs = with_conflicting_columns(
        make_df(spark, list(texts.items()), DOCUMENT_SCHEMA)
    )
    write_token_store(docs, str(tmp_path), encoder)
    shards = sorted(Path(tmp_path).glob("tokens-*.bin"))
    stream = numpy.concatenate(
        [numpy.fromfile(shard, "<u2") for shard in shards]
    ).tolist()
    assert len(shards) > 1 and stream == [
        token for key in sorted(texts) for token in library_ids(texts[key])
    ]

    store = TokenStore(str(tmp_path))
    assert all(
        store.get(key).tolist() == library_ids(text) for key, text in texts.items()
    )
    assert [store.get(key) for key in range(200, 300)] == [None] * 100
    matched_rows = collect_rows(
        store.read(make_df(spark, [(3,), (5,), (5,), (999,)], "key int")),
        "key",
        "start",
        "ids",
    )
    assert [(key, ids) for key, _, ids in matched_rows] == [
        (key, library_ids(texts[key])) for key in (3, 5, 5)
    ]
    assert all(
        stream[start : start + len(ids)] == ids for _, start, ids in matched_rows
    )


def test_stores_duplicate_and_null_keys_across_shards(
    spark, tmp_path, as_if_large, encoder, library_ids
):
    rows = [
        *((1, f"copy {i}") for i in range(60)),
        (0, "a"),
        (0, "a"),
        (None, "b"),
        (None, ""),
    ]
    store = write_token_store(
        make_df(spark, rows, DOCUMENT_SCHEMA), str(tmp_path), encoder
    )
    stored_rows = collect_rows(
        store.read(store.keys(spark)), "start", "key", "occurrence", "ids"
    )
    assert [row[1:3] for row in stored_rows] == [
        (0, 0),
        (0, 1),
        *((1, i) for i in range(60)),
        (None, 0),
        (None, 1),
    ]
    assert sorted(ids for *_, ids in stored_rows) == sorted(
        library_ids(text) for _, text in rows
    )
    assert all(
        store.get(key, occurrence).tolist() == ids
        for _, key, occurrence, ids in stored_rows
    )


def test_supports_whitespace_sensitive_tokenizer_and_ids_above_uint16(spark, tmp_path):
    tokenizer_path = resolve_vocabulary_path("byte_bpe_50k.json")
    text = "two  blanks\n\n<|endoftext|>"
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    docs = make_df(spark, [("a/b", text)], "name string, body string")
    reused_encoder = TextEncoder(tokenizer_path, 70_000, special_as_text=True)
    reused_encoder.ids(pyarrow.array([text]))
    store = write_token_store(docs, str(tmp_path), reused_encoder, "name", "body")
    assert store.get("a/b").tolist() == [
        *tokenizer.encode(text, add_special_tokens=False).ids,
        70_000,
    ]


def test_empty_store_has_no_keys_and_rejects_overwrite(spark, tmp_path, encoder):
    store = write_token_store(documents(spark, []), str(tmp_path), encoder)
    assert (store.get(0), store.read(store.keys(spark)).collect()) == (None, [])
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, ["a"]), str(tmp_path), encoder)


def test_failed_write_preserves_existing_file_and_leaves_no_temp_files(tmp_path):
    with create_file(f"{tmp_path}/shard") as file:
        file.write(b"whole")
    with pytest.raises(SimulatedFailure), create_file(f"{tmp_path}/shard") as file:
        stop(file.write(b"ha"))
    assert [(path.name, path.read_bytes()) for path in tmp_path.iterdir()] == [
        ("shard", b"whole")
    ]


def test_query_offsets_and_checksums_match_reference_tokenizer(spark, library_ids):
    expected, offset = [], 0
    for doc in sorted(table("sf0.01", "documents"), key=lambda doc: doc["doc_id"]):
        ids = numpy.array(library_ids(doc["text"]), "<u4")
        expected.append((doc["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert collect_rows(token_store_round_trip(spark, data_dir("sf0.01"))) == expected
