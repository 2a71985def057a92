"""Binary codes for vectors by iterative quantisation (Gong and Lazebnik, 2011), and hash tables for Hamming search."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

CODE_BITS = 256
MAX_TABLES = 256

_ROTATION_STEPS = 30
_CALIBRATION_PAIRS = 4_096
_ROWS_PER_BUCKET = 32
_KEY_BITS = range(8, 33)
_RADIUS_MARGIN = 4


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast each vector to float64 and scale it by a power of two to avoid overflow or underflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class Quantiser:
    mean: np.ndarray
    projection: np.ndarray

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        return (l2_normalize(vectors) - self.mean) @ self.projection > 0


def fit_quantiser(sample: np.ndarray) -> Quantiser:
    """Normalise and centre the sample, run PCA, and rotate the components to minimise the quantisation error.

    A rotation gives one bit per component. Low-dimensional vectors use several rotations, each learned from
    a different random initialisation.
    """
    unit_vectors = l2_normalize(sample)
    rng = np.random.default_rng(0)
    mean = unit_vectors.mean(axis=0)
    centred = unit_vectors - mean
    components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -CODE_BITS:]
    rotations = [
        learn_rotation(centred @ components, rng)
        for _ in range(math.ceil(CODE_BITS / components.shape[1]))
    ]
    return Quantiser(mean, (components @ np.hstack(rotations))[:, :CODE_BITS])


def learn_rotation(
    points: np.ndarray, rng: np.random.Generator, num_iterations: int = _ROTATION_STEPS
) -> np.ndarray:
    """Learn a rotation by alternating between sign quantisation and an orthogonal Procrustes update."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2)).Q
    for _ in range(num_iterations):
        u, _, vt = np.linalg.svd(points.T @ np.where(points @ rotation > 0, 1.0, -1.0))
        rotation = u @ vt
    return rotation


@dataclass(frozen=True)
class HammingTables:
    """Hash tables keyed by subsets of a code's bits. Codes that share a key and lie within ``radius`` are candidates."""

    key_bits: np.ndarray
    radius: int

    def keys(self, bits: np.ndarray, tables: int | None = None) -> np.ndarray:
        """Return each code's hash key for every table, or only for the first ``tables`` if given."""
        return bits[:, self.key_bits[:tables]] @ (
            1 << np.arange(self.key_bits.shape[1])
        )


def fit_index(
    sample: np.ndarray, num_rows: int, cosine_threshold: float, target_recall: float
) -> tuple[Quantiser, HammingTables]:
    """Fit a quantiser and enough tables for ``target_recall``, with keys that keep buckets small for ``num_rows`` vectors.

    Recall is measured on calibration pairs exactly at ``cosine_threshold``; closer pairs have higher recall. The pairs
    come from a held-out half of the sample, since a rotation keeps its training points unusually far from every sign
    boundary. If ``MAX_TABLES`` cannot reach the target, the keys are shortened, which adds comparisons but loses no matches.
    """
    quantiser = fit_quantiser(sample[: (len(sample) + 1) // 2])
    return quantiser, _tune_hash_tables(
        quantiser, sample[len(sample) // 2 :], num_rows, cosine_threshold, target_recall
    )


def _tune_hash_tables(
    quantiser: Quantiser,
    sample: np.ndarray,
    num_rows: int,
    cosine_threshold: float,
    target_recall: float,
) -> HammingTables:
    rng = np.random.default_rng(0)
    anchors, neighbours = _generate_calibration_pairs(
        l2_normalize(sample), cosine_threshold, rng
    )
    differing_bits = quantiser.bits(anchors) != quantiser.bits(neighbours)
    radius = int(differing_bits.sum(axis=1).max()) + _RADIUS_MARGIN
    target_key_length = math.ceil(math.log2(num_rows / _ROWS_PER_BUCKET))
    for key_length in range(
        min(max(target_key_length, _KEY_BITS[0]), _KEY_BITS[-1]), 0, -1
    ):
        key_bits = np.array(
            list(islice(_iter_bit_subsets(key_length, rng), MAX_TABLES))
        )
        cumulative_recall = np.logical_or.accumulate(
            ~differing_bits[:, key_bits].any(axis=2), axis=1
        ).mean(axis=0)
        if cumulative_recall[-1] >= target_recall:
            return HammingTables(
                key_bits[
                    : max(
                        np.argmax(cumulative_recall >= target_recall) + 1,
                        CODE_BITS // key_length,
                    )
                ],
                radius,
            )
    return HammingTables(np.zeros((1, 0), int), radius)


def _iter_bit_subsets(
    key_length: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield the bit indices of the code's disjoint substrings, then repeat indefinitely with random permutations."""
    bit_order = np.arange(CODE_BITS)
    while True:
        yield from bit_order[: CODE_BITS - CODE_BITS % key_length].reshape(
            -1, key_length
        )
        bit_order = rng.permutation(CODE_BITS)


def _generate_calibration_pairs(
    points: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled points with copies rotated to the given cosine, mostly along directions in which the data vary."""
    anchors, points_a, points_b = points[
        rng.integers(len(points), size=(3, _CALIBRATION_PAIRS))
    ]
    tangents = points_a - points_b + 0.01 * l2_normalize(rng.normal(size=anchors.shape))
    tangents -= (tangents * anchors).sum(axis=1, keepdims=True) * anchors
    tangents /= np.maximum(
        np.linalg.norm(tangents, axis=1, keepdims=True), np.finfo(float).tiny
    )
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * tangents
