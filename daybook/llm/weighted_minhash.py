"""Near-duplicate document detection with weighted MinHash.

Each text is a TF-IDF vector of word shingles. Improved consistent weighted sampling (Ioffe, 2010) draws samples that
two texts share with a probability equal to their weighted Jaccard similarity. Texts that match on a whole LSH band
become candidates and are verified on their full vectors. Clusters are the connected components of the verified pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.shingles import compute_shingle_stats, compute_tfidf
from daybook.llm.support.arrays import (
    sizes_to_bounds,
    to_list_array,
    mix64,
    positions_in_row,
    row_indices,
    run_bounds,
)
from daybook.llm.support.columns import (
    pack_row_struct,
    digest,
    unpack_row_struct,
    to_utf8,
    join_results_by_key,
)
from daybook.llm.support.tasks import (
    Columns,
    MaterializeFn,
    map_batches,
    map_groups,
    working_tables,
)
from daybook.llm.support.tiles import CELL_KEY, CellBatch, replicate_to_cells
from daybook.operators.dedup import first_per_key
from daybook.operators.graph import connected_components
from daybook.operators.joins import lookup_join
from daybook.runtime import materialize

# Approximate number of shingles per side of a comparison, and the minimum load assigned to a short text.
TILE_SHINGLES = 1 << 18
_MIN_LOAD = 1 << 9

_POOL_BITS = 12
_SAMPLING_BATCH_ROWS = 1 << 10
_MATRIX_COLUMNS = 1 << 11
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH parameters. With the defaults, a pair at the threshold is missed with probability 0.00007."""

    threshold: float = 0.8
    words_per_shingle: int = 5
    bands: int = 24
    samples_per_band: int = 5


def cluster_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Cluster similar texts transitively, adding ``class_id`` (the cluster's minimum id), ``class_size`` and ``kept``.

    Texts are similar if their weighted Jaccard similarity is at least the threshold. Case and whitespace are ignored,
    so null, empty and blank texts form one cluster; a text shorter than a shingle matches only the same words.
    ``kept`` marks the row with the cluster's id. Null ids sort last, ties are broken by text hash, and rows with the
    same id and text get the same result. All rows are returned; existing columns with the added names are replaced.
    """
    rows = pack_row_struct(docs, id=F.col(id_col), key=digest(to_utf8(text_col)))
    clusters = _build_duplicate_clusters(
        rows.select("id", "key", to_utf8(F.col("row")[text_col]).alias("text")),
        settings,
    )
    labeled = join_results_by_key(rows, clusters, "copies")
    is_singleton = F.col("class_size").isNull()
    results = {
        "class_id": F.coalesce("class_id", "id"),
        "class_size": F.coalesce("class_size", F.lit(1)),
        "kept": is_singleton
        | (F.col("leads") & F.col("id").eqNullSafe(F.col("class_id"))),
    }
    return unpack_row_struct(labeled, results)


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Return exactly one unchanged row per ``cluster_near_duplicates`` cluster, even if that row has duplicates."""
    rows = pack_row_struct(docs, id=F.col(id_col), key=digest(to_utf8(text_col)))
    clusters = _build_duplicate_clusters(
        rows.select("id", "key", to_utf8(F.col("row")[text_col]).alias("text")),
        settings,
    )
    tiebreaker = F.xxhash64(
        F.col("row").withField(f"`{text_col}`", F.lit(0)).cast("string")
    )
    deduplicated = first_per_key(
        rows.withColumn("tie", tiebreaker), ["key"], ["id NULLS LAST", "tie"]
    )
    return unpack_row_struct(
        deduplicated.join(clusters.where("NOT leads"), "key", "anti"), {}
    )


def _build_duplicate_clusters(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return ``key``, ``copies``, ``class_id``, ``class_size`` and ``leads`` per distinct text in a multi-row cluster.

    ``leads`` marks the cluster's representative.
    """
    with working_tables(texts.sparkSession) as persist:
        shingle_stats = compute_shingle_stats(
            texts, settings.words_per_shingle, persist
        )
        # Shingles unique to a document lower its similarity to all others, so most texts are pruned before sampling.
        max_unique_ratio = 1 - settings.threshold + _FLOAT_TOLERANCE
        pruned_texts = shingle_stats.texts.where(
            F.col("lone") > max_unique_ratio * F.col("shingles")
        )
        distinct_texts = texts.groupBy("key").agg(
            F.first("text").alias("text"),
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
        )
        nodes = persist(
            distinct_texts.join(pruned_texts, "key", "anti").withColumn(
                "node", F.monotonically_increasing_id()
            )
        )
        vectors = compute_tfidf(nodes, shingle_stats, settings.words_per_shingle)
        vectors = persist(
            vectors.where(F.col("lone_weight") <= max_unique_ratio * F.col("weight"))
        )
        components = _find_verified_components(
            _build_candidate_stars(vectors, settings, persist),
            vectors,
            settings.threshold,
            persist,
        )

        members = nodes.drop("text").join(components, "node", "left")
        members = persist(
            members.withColumn("component", F.coalesce("component", "node"))
        )
        clusters = members.groupBy("component").agg(
            F.min(F.struct(F.isnull("id"), "id", "key")).alias("leader"),
            F.sum("copies").alias("class_size"),
        )
        clusters = persist(
            clusters.where("class_size > 1").withColumn("class_id", F.col("leader.id"))
        )
        labeled = lookup_join(
            members, clusters, ["component"], "inner", ["node"], key_size="class_size"
        )
        return materialize(
            labeled.selectExpr(
                "key", "copies", "class_id", "class_size", "key = leader.key AS leads"
            )
        )


def _build_candidate_stars(
    vectors: DataFrame, settings: MinHashSettings, persist: MaterializeFn
) -> DataFrame:
    """Return candidate star graphs as ``pivot``, ``node`` and ``load`` rows; each pivot belongs to its own star.

    An LSH bucket's pivot is the member with the lowest unique-shingle weight, most likely the original. Near-duplicates
    collide in many bands, so merging buckets that share a pivot avoids repeated comparisons.
    """

    def assign_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            buckets = to_list_array(
                _band_hashes(batch, settings).ravel(),
                np.arange(len(batch) + 1) * settings.bands,
            )
            yield batch["node"], batch["lone_weight"], batch["weight"], buckets

    banded = map_batches(
        vectors,
        assign_buckets,
        "node long, lone_weight double, weight double, buckets array<long>",
    )
    load = F.greatest(F.ceil("weight"), F.lit(_MIN_LOAD)).alias("load")
    entries = persist(banded).select(
        "node", "lone_weight", load, F.explode("buckets").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min(F.struct("lone_weight", "node"))["node"].alias("pivot"),
        F.count("*").alias("size"),
    )
    candidates = lookup_join(
        entries,
        persist(buckets.where("size > 1")),
        ["bucket"],
        "inner",
        ["node"],
        key_size="size",
    )
    return persist(candidates.select("pivot", "node", "load").distinct())


@cache
def _build_random_pools(samples: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Precompute pools of the sampling variables r, log c and beta, each indexed by different shingle hash bits."""
    rng = np.random.default_rng(0)
    shape = (1 << _POOL_BITS, samples)
    pools = (
        rng.gamma(2, size=shape),
        np.log(rng.gamma(2, size=shape)),
        rng.random(shape),
    )
    return tuple(pool.astype(np.float32) for pool in pools)


def consistent_weighted_samples(
    shingles: np.ndarray, weights: np.ndarray, samples: int
) -> np.ndarray:
    """Return a weighted set's MinHash signature: ``samples`` hashes, each of a shingle and its quantized log weight."""
    min_log_a = np.full(samples, np.inf)
    signature = np.zeros(samples, np.uint64)
    columns = np.arange(samples)
    for start in range(0, len(shingles), _SAMPLING_BATCH_ROWS):
        hashes = mix64(shingles[start : start + _SAMPLING_BATCH_ROWS])
        r, log_c, beta = (
            pool[(hashes.view(np.int64) >> pool_index * _POOL_BITS) % len(pool)]
            for pool_index, pool in enumerate(_build_random_pools(samples))
        )
        steps = np.floor(
            np.log(
                weights[start : start + _SAMPLING_BATCH_ROWS, None], dtype=np.float32
            )
            / r
            + beta
        )
        log_a = log_c - r * (steps - beta + 1)
        min_rows = log_a.argmin(axis=0)
        is_new_min = log_a[min_rows, columns] < min_log_a
        min_log_a[is_new_min] = log_a[min_rows, columns][is_new_min]
        signature[is_new_min] = (
            hashes[min_rows] + steps[min_rows, columns].astype(np.int64).view(np.uint64)
        )[is_new_min]
    return signature


def _unpack_terms(
    vectors: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    shingles, tf, idf = (
        field.to_numpy() for field in vectors["terms"].flatten().flatten()
    )
    return (
        shingles.view(np.uint64),
        tf,
        idf,
        sizes_to_bounds(vectors["terms"].value_lengths().to_numpy()),
    )


def _band_hashes(vectors: pa.RecordBatch, settings: MinHashSettings) -> np.ndarray:
    shingles, tf, idf, bounds = _unpack_terms(vectors)
    samples = settings.bands * settings.samples_per_band
    signatures = np.empty((len(vectors), samples), np.uint64)
    for row, unique_weight in enumerate(vectors["lone_weight"].to_pylist()):
        row_slice = slice(bounds[row], bounds[row + 1])
        elements = shingles[row_slice]
        weights = tf[row_slice] * idf[row_slice]
        if unique_weight:
            # One placeholder with the total weight of a text's unique shingles is sampled as often as they all would be.
            placeholder = np.append(
                elements, np.float64(unique_weight).view(np.uint64)
            ).sum()
            elements = np.append(elements, placeholder)
            weights = np.append(weights, unique_weight)
        signatures[row] = consistent_weighted_samples(elements, weights, samples)
    by_band = mix64(mix64(signatures) + np.arange(samples, dtype=np.uint64)).reshape(
        len(vectors), settings.bands, -1
    )
    return by_band.sum(axis=2).view(np.int64)


def _find_verified_components(
    stars: DataFrame, vectors: DataFrame, threshold: float, persist: MaterializeFn
) -> DataFrame:
    """Verify the candidates and label each matched ``node`` with its connected ``component``.

    A star that fits in one task gets an all-pairs comparison. Members of an oversized star are first compared only
    with its pivot. That connects most of them, leaving only pairs from different components to compare.
    """

    def find_verified_edges(members: DataFrame) -> DataFrame:
        replicated = replicate_to_cells(
            members.select("pivot", "node", "family", "load"),
            ["pivot"],
            TILE_SHINGLES,
            persist,
        )
        cells = replicated.join(vectors.drop("lone_weight"), "node")
        verify = partial(_verify_candidates, threshold=threshold)
        return persist(
            map_groups(cells, ["pivot", *CELL_KEY], verify, "source long, target long")
        )

    sizes = stars.groupBy("pivot").agg(
        F.count("*").alias("crowd"), F.sum("load").alias("total")
    )
    oversized_stars = persist(sizes.where(F.col("total") > TILE_SHINGLES).drop("total"))
    stars = lookup_join(
        stars, oversized_stars, ["pivot"], "left", ["node"], key_size="crowd"
    )
    edges = find_verified_edges(
        stars.withColumn(
            "family", F.expr("if(crowd IS NULL OR node = pivot, node, -1)")
        )
    )
    components = connected_components(edges)
    if oversized_stars.isEmpty():
        return components
    remaining = stars.where("crowd IS NOT NULL AND node <> pivot").join(
        components, "node", "left"
    )
    edges = find_verified_edges(
        persist(remaining.withColumn("family", F.coalesce("component", "node")))
    )
    return connected_components(edges.union(components.select("node", "component")))


def _verify_candidates(
    members: pa.RecordBatch, groups: np.ndarray, threshold: float
) -> Iterator[Columns]:
    """Yield a spanning forest of each cell's similar pairs, with at most one edge per member."""
    cells = CellBatch(members)
    weights = members["weight"].to_numpy()
    sources, targets = [], []
    for start, end in pairwise(groups.tolist()):
        left, right, is_candidate = cells.facing(start, end)
        intersections = _weighted_intersections(
            members[start:end], left - start, right - start
        )
        is_similar = intersections >= (threshold - _FLOAT_TOLERANCE) * (
            weights[left, None] + weights[right] - intersections
        )
        left_matches, right_matches = np.nonzero(is_similar & is_candidate)
        rows, roots = cells.spanning_links(left[left_matches], right[right_matches])
        sources.append(cells.nodes[rows])
        targets.append(roots)
    yield np.concatenate(sources), np.concatenate(targets)


def _weighted_intersections(
    vectors: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the sum of element-wise minimum weights for each pair of rows as a matrix product.

    Each unit of a shingle's term frequency gets its own column, which turns the minimum into a set intersection.
    """
    shingles, tf, idf, bounds = _unpack_terms(vectors)
    tf_bounds = sizes_to_bounds(tf)
    term_indices = row_indices(tf_bounds)
    codes, _ = pd.factorize(
        shingles[term_indices] + positions_in_row(tf_bounds).view(np.uint64)
    )
    is_shared = np.bincount(codes) > 1
    entries = np.flatnonzero(is_shared[codes])
    entries = entries[np.argsort(codes[entries])]
    blocks, columns = np.divmod(
        np.cumsum(is_shared)[codes[entries]] - 1, _MATRIX_COLUMNS
    )
    rows = row_indices(bounds)[term_indices[entries]]
    values = idf[term_indices[entries]]

    intersections = np.zeros((len(left), len(right)))
    for start, end in pairwise(run_bounds(blocks)):
        block = np.zeros((len(vectors), columns[end - 1] + 1))
        block[rows[start:end], columns[start:end]] = values[start:end]
        intersections += block[left] @ np.sign(block[right]).T
    return intersections
