"""Detect near-duplicate embeddings by retrieving candidates with binary codes and verifying the original vectors.

Only the codes are shuffled into the Hamming tables. Full vectors are shuffled only to buckets where they have a
candidate match. Matches are counted in the task that finds them, so the list of pairs is never materialized.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.binary_codes import (
    CODE_BITS,
    HammingTables,
    l2_normalize,
    fit_index,
    rescale_vectors,
)
from daybook.llm.support.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    to_matrix,
    run_bounds,
)
from daybook.llm.support.columns import (
    pack_row_struct,
    is_valid_vector,
    unpack_row_struct,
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
from daybook.operators.dedup import top_per_key
from daybook.operators.graph import connected_components
from daybook.operators.joins import lookup_join
from daybook.runtime import materialize

TILE_VECTORS = 512
MAX_DISTINCT_DIMENSIONS = 64

# Maximum number of oversized buckets searched for a clique, and the number of vectors sampled from each.
_CLIQUE_BUCKETS = 512
_CLIQUE_SAMPLE = 16
_ENCODE_BATCH_ROWS = 1 << 10
_TABLE_SHIFT = 32
_BUCKET_KEY = ["label", "bucket"]
_EDGE_SCHEMA = "source long, target long, links long"


def find_near_duplicate_embeddings(
    rows: DataFrame,
    threshold: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    recall: float = 0.999,
    sample_rows: int = 8_192,
) -> DataFrame:
    """Match vectors with the same label and cosine similarity of at least ``threshold``, adding three columns.

    ``n_links`` is the number of other rows matched directly, ``component_id`` is the lowest id in the connected
    component, and ``kept`` is true if the row has that id. Pairs below the threshold never match. A pair exactly at
    the threshold is found with probability ``recall``, and more similar pairs with higher probability. The binary
    codes are fitted on at most ``sample_rows`` vectors.

    A row has no matches if its label is null, or its vector is null, zero or has a null or non-finite element.
    Vectors of different dimensions are not compared. If ``label_col`` is None, all rows are treated as one label.
    Duplicate rows match each other, null ids are ignored when choosing the lowest id, and existing columns with
    the output names are overwritten.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    label = F.col(label_col).cast("string") if label_col else F.lit("")
    vector = F.col(vector_col)
    key = F.struct(
        F.xxhash64(label, vector).alias("high"),
        F.xxhash64(F.lit(1), vector, label).alias("low"),
    )
    packed = pack_row_struct(
        rows, id=F.col(id_col), label=label, vector=vector, key=key
    )
    is_valid = F.col("label").isNotNull() & is_valid_vector(F.col("vector"))
    valid_rows = packed.filter(is_valid)

    with working_tables(rows.sparkSession) as checkpoint:
        distinct = valid_rows.groupBy("key", "label", "vector").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
        points = checkpoint(
            distinct.withColumns(
                {"node": F.monotonically_increasing_id(), "length": F.size("vector")}
            )
        )
        label_counts = points.groupBy("length", "label").count()
        dimension_stats = (
            label_counts.groupBy("length")
            .agg(F.sum("count"), F.max("count"))
            .take(MAX_DISTINCT_DIMENSIONS + 1)
        )
        if len(dimension_stats) > MAX_DISTINCT_DIMENSIONS:
            raise ValueError(
                f"{vector_col} holds vectors of more than {MAX_DISTINCT_DIMENSIONS} different lengths"
            )
        edges_per_dimension = (
            _build_edges(
                points.filter(F.col("length") == dimension),
                count,
                max_label_size,
                threshold,
                recall,
                sample_rows,
                checkpoint,
            )
            for dimension, count, max_label_size in dimension_stats
        )
        empty_edges = points.selectExpr(
            "node AS source", "node AS target", "copies AS links"
        ).limit(0)
        assignments = _assign_components(
            points,
            checkpoint(reduce(DataFrame.union, edges_per_dimension, empty_edges)),
            checkpoint,
        )

    annotated = join_results_by_key(
        valid_rows.drop("label", "vector"), assignments, "copies"
    )
    annotated = annotated.unionByName(
        packed.filter(~is_valid).select("row", "id"), allowMissingColumns=True
    )
    component_id = F.coalesce("component_id", "id")
    output_columns = {
        "n_links": F.coalesce("n_links", F.lit(0)),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(F.col("id")),
    }
    return unpack_row_struct(annotated, output_columns)


def _build_edges(
    points: DataFrame,
    count: int,
    max_label_size: int,
    threshold: float,
    recall: float,
    sample_rows: int,
    checkpoint: MaterializeFn,
) -> DataFrame:
    """Build spanning edges of the similarity graph, with a partial match count for each ``source`` in ``links``."""
    # Prefilter by hash; otherwise every task would send a full sample of vectors to a single merge step.
    prefiltered = points.filter(
        (F.col("key.high") / 2.0**64 + 0.5) * count < 2 * sample_rows + 20
    )
    sample = prefiltered.orderBy("key").limit(sample_rows).select("vector").toArrow()
    quantizer, tables = fit_index(
        to_matrix(sample["vector"].combine_chunks()), max_label_size, threshold, recall
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in (
            batch[start : start + _ENCODE_BATCH_ROWS]
            for batch in batches
            for start in range(0, len(batch), _ENCODE_BATCH_ROWS)
        ):
            bits = quantizer.bits(to_matrix(chunk["vector"]))
            row_offsets = np.arange(len(chunk) + 1)
            buckets = (
                tables.keys(bits) | np.arange(len(tables.key_bits)) << _TABLE_SHIFT
            )
            codes = to_binary_array(np.packbits(bits), row_offsets * CODE_BITS // 8)
            yield chunk["node"], chunk["label"], codes, to_list_array(
                buckets.ravel(), row_offsets * buckets.shape[1]
            )

    schema = "node long, label string, code binary, buckets array<long>"
    encoded = checkpoint(
        map_batches(points.select("node", "label", "vector"), encode, schema)
    )
    cliques = checkpoint(_find_cliques(points, encoded, threshold))
    members = encoded.join(cliques.select("node", "clique"), "node", "left").select(
        "label",
        F.explode("buckets").alias("bucket"),
        "node",
        F.coalesce("clique", "node").alias("family"),
        F.lit(1).alias("load"),
        "code",
    )
    cell_key = [*_BUCKET_KEY, *CELL_KEY]
    replicated = replicate_to_cells(members, _BUCKET_KEY, TILE_VECTORS, checkpoint)
    retrieved = map_groups(
        replicated,
        cell_key,
        partial(_retrieve_candidates, tables=tables),
        replicated.schema.simpleString(),
    )
    candidates = retrieved.join(points.select("node", "vector", "copies"), "node")
    reranked = map_groups(
        candidates,
        cell_key,
        partial(_rerank_candidates, tables=tables, threshold=threshold),
        _EDGE_SCHEMA,
    )

    clique_sizes = F.broadcast(
        cliques.groupBy("clique").agg(F.sum("copies").alias("size"))
    )
    return reranked.union(
        cliques.join(clique_sizes, "clique").selectExpr(
            "node", "clique", "size - copies"
        )
    )


def _find_cliques(points: DataFrame, encoded: DataFrame, threshold: float) -> DataFrame:
    """Return each ``node`` within half the threshold angle of an oversized bucket's centroid, with its ``copies``.

    All vectors in such a ``clique`` match each other, so large groups of near-duplicates can be counted without
    pairwise comparison. Clique ids are negative. Vectors outside any clique are compared in tiles.
    """
    bucket_entries = encoded.select(
        "node", "label", F.explode("buckets").alias("bucket")
    )
    oversized_buckets = (
        bucket_entries.groupBy(*_BUCKET_KEY)
        .count()
        .filter(F.col("count") > TILE_VECTORS)
    )
    top_buckets = (
        oversized_buckets.orderBy(F.desc("count"), *_BUCKET_KEY)
        .limit(_CLIQUE_BUCKETS)
        .toArrow()
    )
    if not len(top_buckets):
        return points.selectExpr("node", "copies", "node AS clique").limit(0)

    indexed_buckets = points.sparkSession.createDataFrame(
        top_buckets.append_column("number", [np.arange(len(top_buckets))])
    )
    sampled_nodes = top_per_key(
        bucket_entries.join(F.broadcast(indexed_buckets), _BUCKET_KEY),
        ["number"],
        ["node"],
        _CLIQUE_SAMPLE,
        "rank",
    )
    sample = (
        points.join(F.broadcast(sampled_nodes.select("node", "number")), "node")
        .select("number", "vector")
        .toArrow()
    )
    sample = sample.sort_by("number").combine_chunks().to_batches()[0]
    vector_sums = np.add.reduceat(
        l2_normalize(to_matrix(sample["vector"])),
        run_bounds(sample["number"].to_numpy())[:-1],
    )
    centroids = vector_sums / np.maximum(
        np.linalg.norm(vector_sums, axis=1, keepdims=True), 1
    )
    labels = top_buckets["label"].to_numpy()
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-12

    def assign_cliques(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            in_clique = (
                l2_normalize(to_matrix(batch["vector"])) @ centroids.T
                >= half_angle_cosine
            )
            in_clique &= (
                batch["label"].to_numpy(zero_copy_only=False)[:, None] == labels
            )
            rows = np.flatnonzero(in_clique.any(axis=1))
            # Each vector dimension is searched separately, so offset the ids by dimension to keep them unique.
            clique_ids = len(centroids[0]) * _CLIQUE_BUCKETS + in_clique[rows].argmax(
                axis=1
            )
            yield batch["node"].take(rows), batch["copies"].take(rows), -clique_ids

    return map_batches(
        points.drop("key", "id"), assign_cliques, "node long, copies long, clique long"
    )


def _iter_candidate_pairs(
    members: pa.RecordBatch, groups: np.ndarray, tables: HammingTables
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield left indices, right indices and a pair mask for each cell with pairs within the Hamming radius.

    The mask excludes pairs that share a bucket in an earlier table.
    """
    cells = CellBatch(members)
    buckets = members["bucket"].to_numpy()
    bits = np.unpackbits(flatten_bytes(members["code"])[0]).reshape(-1, CODE_BITS)
    signs = bits.astype(np.float32) * 2 - 1
    for start, end in pairwise(groups.tolist()):
        if end - start < 2:
            continue
        left, right, pair_mask = cells.facing(start, end)
        pair_mask &= signs[left] @ signs[right].T >= CODE_BITS - 2 * tables.radius
        if pair_mask.any():
            for keys in tables.keys(bits[start:end], buckets[start] >> _TABLE_SHIFT).T:
                pair_mask &= keys[left - start, None] != keys[right - start]
            yield left, right, pair_mask


def _retrieve_candidates(
    members: pa.RecordBatch, groups: np.ndarray, tables: HammingTables
) -> Iterator[Columns]:
    has_candidate = np.zeros(len(members), bool)
    for left, right, pair_mask in _iter_candidate_pairs(members, groups, tables):
        has_candidate[left[pair_mask.any(axis=1)]] = has_candidate[
            right[pair_mask.any(axis=0)]
        ] = True
    yield members.filter(has_candidate).columns


def _rerank_candidates(
    members: pa.RecordBatch, groups: np.ndarray, tables: HammingTables, threshold: float
) -> Iterator[Columns]:
    cells = CellBatch(members)
    vectors = rescale_vectors(to_matrix(members["vector"]))
    copies = members["copies"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    match_counts = np.zeros(len(members), np.int64)
    targets = cells.nodes.copy()
    for left, right, pair_mask in _iter_candidate_pairs(members, groups, tables):
        pair_mask &= (
            vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            >= threshold
        )
        match_counts[left] += pair_mask @ copies[right]
        match_counts[right] += copies[left] @ pair_mask
        left_matches, right_matches = np.nonzero(pair_mask)
        rows, roots = cells.spanning_links(left[left_matches], right[right_matches])
        targets[rows] = roots
    has_match = match_counts > 0
    yield cells.nodes[has_match], targets[has_match], match_counts[has_match]


def _assign_components(
    points: DataFrame, edges: DataFrame, checkpoint: MaterializeFn
) -> DataFrame:
    """Return ``key``, ``copies``, ``n_links`` and ``component_id`` for each vector with at least one match."""
    match_counts = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("links").alias("links")
    )
    matched = points.join(match_counts, "node", "left").filter(
        "links > 0 OR copies > 1"
    )
    members = matched.join(connected_components(edges), "node", "left").selectExpr(
        "key",
        "id",
        "copies",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(component, node) AS component",
    )
    members = checkpoint(members)
    component_ids = checkpoint(
        members.groupBy("component").agg(
            F.min("id").alias("component_id"), F.count("*").alias("size")
        )
    )
    assignments = lookup_join(
        members, component_ids, ["component"], "inner", ["key"], key_size="size"
    )
    return materialize(assignments.select("key", "copies", "n_links", "component_id"))
