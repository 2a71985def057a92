"""Byte-level BPE encoding and decoding of whole texts, with no shuffle."""

from __future__ import annotations

from base64 import b64decode
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from daybook.llm.pretokenize import iter_piece_bounds
from daybook.llm.support.arrays import (
    sizes_to_bounds,
    to_binary_array,
    flatten_bytes,
    flatten_values,
)
from daybook.llm.support.columns import pack_row_struct, unpack_row_struct, to_utf8
from daybook.llm.support.tasks import map_column
from daybook.llm.support.tokens import (
    PACKED_ID_DTYPE,
    PieceCache,
    build_id_column,
    id_type,
)

# Number of bytes of text to pre-tokenize and merge at a time.
CHUNK_BYTES = 9 << 17


class BytePairCodec:
    """A BPE codec over a vocabulary of ranked byte strings. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary must hold every single byte")
        self._ranks = ranks

    @classmethod
    def from_rank_file(cls, path: str) -> BytePairCodec:
        """Load a vocabulary with one base64 token and its rank per line, as in a ``.tiktoken`` file."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls({b64decode(token): int(rank) for token, rank in lines})

    def __getstate__(self) -> dict:
        """Pickle only the vocabulary, so that populated caches are not sent to the workers."""
        return {"_ranks": self._ranks}

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.large_binary(),
        )

    @cached_property
    def _pieces(self) -> PieceCache:
        return PieceCache(max(self._ranks.values()))

    def encode(self, texts: pa.Array, packed: bool, decode: bool = False) -> pa.Array:
        data, text_bounds = flatten_bytes(texts)
        chunks = (
            to_binary_array(data, piece_bounds)
            for piece_bounds in iter_piece_bounds(data, text_bounds, CHUNK_BYTES)
        )
        encoded_chunks = (
            self._pieces.ids(pieces, self._encode_pieces)[0] for pieces in chunks
        )
        ids = np.concatenate([np.empty(0, PACKED_ID_DTYPE), *encoded_chunks])
        token_bounds = sizes_to_bounds(
            pc.binary_length(self._tokens).take(ids).to_numpy()
        )
        row_bounds = np.searchsorted(token_bounds, text_bounds)
        columns = {
            "ids": build_id_column(ids, row_bounds, packed),
            "offsets": build_id_column(
                token_bounds[:-1] - np.repeat(text_bounds[:-1], np.diff(row_bounds)),
                row_bounds,
                packed,
            ),
            "n_tokens": np.diff(row_bounds),
        }
        if decode:
            columns["decoded"] = self.decode(columns["ids"])
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def decode(self, column: pa.Array) -> pa.Array:
        if pa.types.is_list(column.type):
            ids = column.flatten()
            row_bounds = flatten_values(column)[1]
        else:
            data, byte_bounds = flatten_bytes(column)
            ids = data.view(PACKED_ID_DTYPE)
            row_bounds = byte_bounds // PACKED_ID_DTYPE.itemsize
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise IndexError("an id is null or not in the vocabulary")
        data, token_bounds = flatten_bytes(tokens)
        return to_binary_array(data, token_bounds[row_bounds])

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_piece = [
            self._merge_pairs(piece) for piece in pieces.to_numpy(zero_copy_only=False)
        ]
        return np.fromiter(
            chain.from_iterable(ids_per_piece), PACKED_ID_DTYPE
        ), sizes_to_bounds([len(ids) for ids in ids_per_piece])

    def _merge_pairs(self, piece: bytes) -> list[int]:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no pair forms a token.

        Parts are tracked by byte offset and candidate merges are kept in a heap, to avoid quadratic time on long pieces.
        """
        get_rank, size = self._ranks.get, len(piece)
        if (rank := get_rank(piece)) is not None:
            return [rank]
        next_bound = list(range(1, size + 2))
        prev_bound = list(range(-1, size))
        merge_heap = [
            (rank, pos, pos + 2)
            for pos in range(size - 1)
            if (rank := get_rank(piece[pos : pos + 2])) is not None
        ]
        heapify(merge_heap)
        while merge_heap:
            _, start, end = heappop(merge_heap)
            middle = next_bound[start]
            if not middle or next_bound[middle] != end:
                continue
            next_bound[start], next_bound[middle], prev_bound[end] = end, 0, start
            if start and (rank := get_rank(piece[prev_bound[start] : end])) is not None:
                heappush(merge_heap, (rank, prev_bound[start], end))
            if (
                end < size
                and (rank := get_rank(piece[start : next_bound[end]])) is not None
            ):
                heappush(merge_heap, (rank, start, next_bound[end]))
        return [
            get_rank(piece[start:end])
            for start, end in zip(range(size), next_bound)
            if end
        ]


def encode_texts(
    docs_df: DataFrame,
    codec: BytePairCodec,
    text_col: str = "text",
    packed: bool = False,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each text in full, adding its token ``ids``, their starting byte ``offsets``, and ``n_tokens``.

    Ids and offsets are arrays or, if ``packed``, concatenated little-endian unsigned 32-bit integers. There are no
    special tokens. ``decode`` also adds the output of ``decode_ids``, without a second Python worker for each task.

    A null or empty text has no ids, duplicate rows are preserved, and existing columns with the output names are replaced.
    Long texts are processed in chunks, so a task holds little more than the text and its results in memory.
    """
    broadcast_codec = docs_df.sparkSession.sparkContext.broadcast(codec)
    output_types = {
        "ids": id_type(packed),
        "offsets": id_type(packed),
        "n_tokens": "long",
    }
    if decode:
        output_types["decoded"] = "binary"

    def encode_batch(texts: pa.Array) -> pa.Array:
        return broadcast_codec.value.encode(texts, packed, decode)

    encoded = map_column(
        docs_df.sparkSession,
        to_utf8(text_col),
        encode_batch,
        ", ".join(map(" ".join, output_types.items())),
    )
    return unpack_row_struct(
        pack_row_struct(docs_df, encoded=encoded),
        {name: F.col("encoded")[name] for name in output_types},
    )


def decode_ids(df: DataFrame, codec: BytePairCodec, ids_col: str = "ids") -> DataFrame:
    """Decode array or packed token ids to bytes, adding or replacing the ``decoded`` column.

    The result is binary, since a slice of a text's ids can end inside a multi-byte character. Null decodes to
    empty bytes, and an out-of-vocabulary id fails the job.
    """
    broadcast_codec = df.sparkSession.sparkContext.broadcast(codec)
    packed = isinstance(df.select(ids_col).schema[0].dataType, BinaryType)
    ids = F.coalesce(ids_col, F.lit(b"") if packed else F.array())
    decoded = map_column(
        df.sparkSession,
        ids,
        lambda column: broadcast_codec.value.decode(column),
        "binary",
    )
    return df.withColumn("decoded", decoded)
