"""Minimal perfect hashing using the hash-and-displace algorithm (Belazzougui et al., 2009).

Each key is represented by two independent 64-bit hashes. The first selects a bucket of about two keys. Each bucket
stores a *pilot* that, hashed with the second, maps its keys to collision-free slots in a table with exactly one slot
per key. A single-key bucket stores its slot directly, encoded as a negative pilot.
"""

from __future__ import annotations

import numpy as np

from daybook.llm.support.arrays import mix64

PILOT_DTYPE = np.dtype("<i4")
_MAX_PILOT = 1 << 16


def bucket_count(num_keys: int) -> int:
    return num_keys // 2 + 1


def compute_buckets(bucket_hashes: np.ndarray, num_keys: int) -> np.ndarray:
    return (bucket_hashes % np.uint64(bucket_count(num_keys))).astype(np.int64)


def compute_slots(
    slot_hashes: np.ndarray, pilots: np.ndarray, num_keys: int
) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. An unknown key maps to the slot of some other key."""
    displaced = (
        mix64(slot_hashes + pilots.astype(np.uint64)) % np.uint64(num_keys)
    ).astype(np.int64)
    return np.where(pilots < 0, -1 - pilots, displaced)


def find_pilots(bucket_hashes: np.ndarray, slot_hashes: np.ndarray) -> np.ndarray:
    """Find a pilot for every bucket, largest buckets first, trying each pilot on all buckets of one size at once."""
    num_keys = len(bucket_hashes)
    buckets = compute_buckets(bucket_hashes, len(bucket_hashes))
    sorted_idx = np.argsort(buckets)
    sizes = np.bincount(buckets)[buckets[sorted_idx]]
    pilots = np.zeros(bucket_count(num_keys), PILOT_DTYPE)
    occupied = np.zeros(num_keys, bool)
    for size in range(sizes.max(initial=0), 1, -1):
        pending = sorted_idx[sizes == size].reshape(-1, size)
        pilot = 0
        while len(pending):
            if pilot == _MAX_PILOT:
                raise ValueError("two keys have the same hashes")
            slots = compute_slots(slot_hashes[pending], np.array([pilot]), num_keys)
            is_first_occurrence = np.zeros(slots.size, bool)
            is_first_occurrence[np.unique(slots, return_index=True)[1]] = True
            collision_free = (
                is_first_occurrence.reshape(slots.shape) & ~occupied[slots]
            ).all(axis=1)
            (
                pilots[buckets[pending[collision_free, 0]]],
                occupied[slots[collision_free]],
            ) = (pilot, True)
            pending = pending[~collision_free]
            pilot = pilot + 1
    pilots[buckets[sorted_idx[sizes == 1]]] = -1 - np.flatnonzero(~occupied)
    return pilots
