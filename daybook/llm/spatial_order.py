"""Locality-preserving sort orders for vectors.

A vector's sort key, or *path*, encodes its route down a centroid tree, followed by one bit per random hyperplane
through its leaf's centroid. The tree is fitted on a sample; the hyperplanes subdivide even very large leaves.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from daybook.llm.support.arrays import run_bounds

_TREE_DEPTH = 9
_NUM_HYPERPLANES = 40
_SPLIT_STEPS = 4
# Vector components per chunk, sized to stay in the CPU cache for the whole tree traversal.
_CHUNK_VALUES = 1 << 14


@dataclass(frozen=True)
class SpatialOrder:
    """A fitted centroid tree and its random hyperplanes.

    ``centres`` is a binary tree with its root at index 1 and the children of ``n`` at ``2n`` and ``2n + 1``.
    """

    centres: np.ndarray
    planes: np.ndarray

    def paths(self, vectors: np.ndarray) -> np.ndarray:
        """Return the integer sort key of each vector."""
        paths = np.empty(len(vectors), np.int64)
        splits = _compute_split_planes(self.centres)
        chunk_size = max(_CHUNK_VALUES // max(vectors.shape[1], 1), 1)
        for start in range(0, len(vectors), chunk_size):
            chunk = vectors[start : start + chunk_size].astype(np.float64)
            nodes = np.ones(len(chunk), np.int64)
            for _ in range(_TREE_DEPTH):
                nodes = _nearer_child(chunk, *splits, nodes)
            sign_bits = (chunk - self.centres[nodes]) @ self.planes > 0
            paths[start : start + chunk_size] = (
                nodes << _NUM_HYPERPLANES
                | sign_bits @ (1 << np.arange(_NUM_HYPERPLANES))
            )
        return paths


def fit_spatial_order(sample: np.ndarray, seed: int) -> SpatialOrder:
    """Fit the tree by recursively bisecting the sample with 2-means. ``seed`` controls the random initialization."""
    rng = np.random.default_rng(seed)
    sample = sample.astype(np.float64)
    centroids = np.zeros((2 << _TREE_DEPTH, sample.shape[1]))
    nodes = np.ones(len(sample), np.int64)
    for level in range(_TREE_DEPTH):
        # A child with no assigned points keeps its parent's centroid.
        centroids[2 << level : 4 << level] = centroids[1 << level : 2 << level].repeat(
            2, axis=0
        )
        children = 2 * nodes + rng.integers(2, size=len(sample))
        for _ in range(_SPLIT_STEPS):
            order = np.argsort(children)
            runs = run_bounds(children[order])
            centroids[children[order][runs[:-1]]] = (
                np.add.reduceat(sample[order], runs[:-1]) / np.diff(runs)[:, None]
            )
            children = _nearer_child(sample, *_compute_split_planes(centroids), nodes)
        nodes = children
    return SpatialOrder(centroids, rng.normal(size=(sample.shape[1], _NUM_HYPERPLANES)))


def _compute_split_planes(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each parent's split plane as the midpoint of its children and the left-to-right normal vector."""
    left, right = centroids[::2], centroids[1::2]
    return (left + right) / 2, right - left


def _nearer_child(
    vectors: np.ndarray, midpoints: np.ndarray, normals: np.ndarray, parents: np.ndarray
) -> np.ndarray:
    return 2 * parents + (
        np.einsum("nd,nd->n", vectors - midpoints[parents], normals[parents]) > 0
    )
