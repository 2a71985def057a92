"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import hashlib
import pickle
import struct
import sys
import weakref
from base64 import b64decode
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow
import pytest
import regex
import tiktoken
from hypothesis import given, settings, strategies

from daybook.llm.byte_bpe import decode_ids, encode_texts
from daybook.llm.pretokenize import find_piece_bounds, iter_piece_bounds
from daybook.llm.queries import BYTE_RANKS_FILE, bpe_round_trip, load_byte_codec
from daybook.llm.support.arrays import flatten_bytes
from daybook.llm.support.tokens import PieceCache, resolve_vocabulary_path
from tests.helpers import data_dir, collect_rows
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    table,
    with_conflicting_columns,
)

# The pre-tokenization regex that corresponds to the BPE rank file.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def codec():
    return load_byte_codec()


@pytest.fixture(scope="module")
def library():
    lines = map(
        bytes.split,
        Path(resolve_vocabulary_path(BYTE_RANKS_FILE)).read_bytes().splitlines(),
    )
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=1_000, deadline=None)
@given(
    strategies.lists(
        strategies.text("''  \n\xa0srelvtS1½!é語😀", max_size=14),
        min_size=1,
        max_size=4,
    )
)
def test_pretokenizer_matches_reference_regex(texts):
    data, bounds = flatten_bytes(pyarrow.array(texts))
    pieces = [
        data[start:end].tobytes().decode()
        for start, end in pairwise(find_piece_bounds(data, bounds))
    ]
    assert pieces == [
        piece for text in texts for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]


@settings(max_examples=1_000, deadline=None)
@given(
    strategies.lists(strategies.text("''  \n\xa0srelv1!é😀", max_size=30), min_size=1),
    strategies.integers(1, 12),
)
def test_pretokenization_is_independent_of_chunk_size(texts, chunk_size):
    data, bounds = flatten_bytes(pyarrow.array(texts))
    pieces = [
        piece
        for chunk_bounds in iter_piece_bounds(data, bounds, chunk_size)
        for piece in pairwise(chunk_bounds)
    ]
    assert pieces == list(pairwise(find_piece_bounds(data, bounds)))


def test_character_classes_match_tiktoken_for_all_code_points():
    characters = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    for char_class, prefix in ((r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", "\n")):
        matcher = tiktoken.Encoding(
            "test", pat_str=char_class, mergeable_ranks=byte_ranks, special_tokens={}
        )
        data, bounds = flatten_bytes(
            pyarrow.array([prefix + character for character in characters])
        )
        starts = set(find_piece_bounds(data, bounds).tolist())
        matched = "".join(
            character
            for character, offset in zip(characters, bounds.tolist())
            if offset + 1 not in starts
        )
        assert matched == matcher.decode(matcher.encode_ordinary(characters))


@settings(max_examples=300, deadline=None)
@given(
    strategies.lists(
        strategies.text() | strategies.text("aen t", max_size=80),
        min_size=1,
        max_size=3,
    )
)
def test_token_ids_match_tiktoken(codec, library, texts):
    assert codec.encode(pyarrow.array(texts), False).field("ids").to_pylist() == [
        *map(library.encode_ordinary, texts)
    ]


@pytest.mark.parametrize("at_once", [False, True])
@pytest.mark.parametrize("packed", [False, True])
def test_round_trips_edge_cases_and_long_texts(spark, codec, library, packed, at_once):
    texts = [
        "it's 語",
        None,
        "",
        "<|endoftext|>",
        "ab" * 20_000,
        generate_text(300_000, 1),
        "it's 語",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "ids", "encoded", "decoded"
    )
    encoded = encode_texts(docs, codec, packed=packed, decode=at_once)
    result = encoded if at_once else decode_ids(encoded, codec)

    def unpack_ints(value):
        return list(struct.unpack(f"<{len(value) // 4}I", value)) if packed else value

    for text, row in zip(
        texts, result.toArrow().sort_by("doc_id").to_pylist(), strict=True
    ):
        ids = library.encode_ordinary(text or "")
        assert (unpack_ints(row["ids"]), row["n_tokens"], row["decoded"]) == (
            ids,
            len(ids),
            (text or "").encode(),
        )
        assert (
            unpack_ints(row["offsets"])
            == [*accumulate(map(len, library.decode_tokens_bytes(ids)), initial=0)][:-1]
        )
    assert preserves_conflicting_columns(
        result.drop("text", "ids", "offsets", "decoded")
    )


def test_decode_handles_empty_and_null_input_and_rejects_unknown_ids(spark, codec):
    assert decode_ids(encode_texts(documents(spark, []), codec), codec).collect() == []
    assert (
        decode_ids(spark.sql("SELECT cast(NULL AS array<int>) AS ids"), codec)
        .first()
        .decoded
        == b""
    )
    with pytest.raises(IndexError):
        codec.decode(pyarrow.array([[10**6]]))


@pytest.mark.parametrize("slots, encoded_again", [(1, 5), (10_007, 2)])
def test_cache_reencodes_only_evicted_or_oversized_pieces(slots, encoded_again):
    pieces = ["", "a", "a\x00", "ten bytes.", "a", "eleven ids.", "x" * 40]
    miss_counts = []

    def encode_as_bytes(distinct_pieces):
        miss_counts.append(len(distinct_pieces))
        data, bounds = flatten_bytes(distinct_pieces)
        return data.astype("<u4"), bounds

    cache = PieceCache(255, slots)
    for _ in range(2):
        ids, bounds = cache.ids(pyarrow.array(pieces), encode_as_bytes)
        assert [
            bytes(ids[start:end].tolist()).decode() for start, end in pairwise(bounds)
        ] == pieces
    assert miss_counts == [6, encoded_again]


def test_cache_is_not_pickled_and_is_freed_with_codec():
    warm_codec = load_byte_codec()
    warm_codec.encode(pyarrow.array(["some words"]), packed=True)
    assert len(pickle.dumps(warm_codec)) == len(pickle.dumps(load_byte_codec()))
    codec_ref = weakref.ref(warm_codec)
    del warm_codec
    assert codec_ref() is None


def test_round_trip_query_digests_match_tiktoken(spark, library):
    def compute_digests(text):
        ids = library.encode_ordinary(text)
        return len(ids), *(
            hashlib.sha256(b).hexdigest()
            for b in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )

    expected = sorted(
        (doc["doc_id"], *compute_digests(doc["text"]))
        for doc in table("sf0.01", "documents")
    )
    assert collect_rows(bpe_round_trip(spark, data_dir("sf0.01"))) == expected
