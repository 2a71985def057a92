"""Shared tokenizer utilities: vocabulary paths, a cache of encoded pieces, and token id columns."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from daybook.llm.support.arrays import (
    sizes_to_bounds,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    mix64,
)

PACKED_ID_DTYPE = np.dtype("<u4")

EncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Each cache slot stores a piece of up to 23 bytes, its length, and up to ten token ids.
_KEY_WORDS = 3
_IDS_PER_SLOT = 10


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def id_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"


def build_id_column(ids: np.ndarray, bounds: np.ndarray, packed: bool) -> pa.Array:
    """Build a column of token id lists or, if ``packed``, of concatenated little-endian uint32 values."""
    return (
        to_binary_array(ids.astype(PACKED_ID_DTYPE), bounds)
        if packed
        else to_list_array(ids.astype(np.int32), bounds)
    )


class PieceCache:
    """A fixed-size, direct-mapped cache of token ids for short text pieces. Inputs are deduplicated before encoding.

    Each piece hashes to one slot and evicts its previous entry. Slots store the piece itself, so a hash collision
    cannot cause a false hit. The cache holds no reference to its tokenizer: a reference cycle would keep both in
    worker memory long after the job ends.
    """

    def __init__(self, max_id: int, slots: int = 1_500_000) -> None:
        self._no_id = max_id + 1
        self._keys = np.zeros((slots, _KEY_WORDS), np.uint64)
        self._ids = np.zeros((slots, _IDS_PER_SLOT), np.min_scalar_type(self._no_id))

    def ids(self, pieces: pa.Array, encode: EncodeFn) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``pieces`` and each piece's bounds, using ``encode`` on cache misses."""
        dict_encoded = pieces.dictionary_encode()
        packed, bounds = flatten_bytes(
            self._look_up(dict_encoded.dictionary, encode).take(dict_encoded.indices)
        )
        return packed.view(PACKED_ID_DTYPE), bounds // PACKED_ID_DTYPE.itemsize

    def _look_up(self, unique_pieces: pa.Array, encode: EncodeFn) -> pa.Array:
        keys, fits_in_key = _slot_keys(unique_pieces)
        slots = (
            reduce(lambda acc, word: mix64(acc + word), keys.T, 0) % len(self._keys)
        ).astype(np.intp)
        is_hit = (self._keys.take(slots, axis=0) == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        cached_ids = self._ids.take(slots[hits], axis=0)
        is_token = cached_ids != self._no_id
        ids, bounds = encode(unique_pieces.take(misses))

        counts = np.diff(bounds)
        cacheable = fits_in_key[misses] & (counts <= _IDS_PER_SLOT)
        target_slots, first = np.unique(slots[misses[cacheable]], return_index=True)
        self._keys[target_slots] = keys[misses[cacheable][first]]
        self._ids[target_slots] = _pad_rows(
            ids,
            bounds[:-1][cacheable][first],
            counts[cacheable][first],
            _IDS_PER_SLOT,
            self._no_id,
        )

        hit_results = to_binary_array(
            cached_ids[is_token].astype(PACKED_ID_DTYPE),
            sizes_to_bounds(is_token.sum(axis=1)),
        )
        results = pa.concat_arrays([hit_results, to_binary_array(ids, bounds)])
        return results.take(np.argsort(np.concatenate([hits, misses]), kind="stable"))


def _slot_keys(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's cache key (a byte prefix plus a nonzero length tag) and whether the whole piece fits."""
    data, bounds = flatten_bytes(pieces)
    width, lengths = 8 * _KEY_WORDS, np.diff(bounds)
    keys = _pad_rows(data, bounds[:-1], lengths, width, 0)
    keys[:, -1] = np.minimum(lengths, width) + 1
    return keys.view(np.uint64), lengths < width


def _pad_rows(
    values: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    width: int,
    fill_value: int,
) -> np.ndarray:
    rows = sliding_window_view(np.pad(values, (0, width)), width)[starts]
    rows[np.arange(width) >= lengths[:, None]] = fill_value
    return rows
