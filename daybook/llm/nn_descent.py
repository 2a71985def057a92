"""Approximate nearest neighbours by Euclidean distance, on a graph built by NN-descent (Dong et al., 2011).

A node's *neighbourhood* is its neighbours plus a sample of its reverse neighbours. Each iteration joins the
neighbourhoods to their members' vectors and compares the members pairwise (the local join), since a neighbour's
neighbour is likely to be near. Queries run a greedy beam search over the finished graph, one join per hop, and the
beam widens until a sample of the queries reaches the target recall.

Work is partitioned into *blocks* of consecutive nodes or queries, which are numbered in a spatial order. During
graph construction, the vectors that one block needs from another are shuffled as a single packed row. During search
they stay in their block, and each query is sent to the blocks that hold its candidates.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.spatial_order import SpatialOrder, fit_spatial_order
from daybook.llm.support.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_values,
    to_list_array,
    to_matrix,
    positions_in_row,
    row_indices,
    run_bounds,
)
from daybook.llm.support.columns import is_valid_vector, uniform
from daybook.llm.support.tasks import (
    Columns,
    MaterializeFn,
    repartition_round_robin,
    map_batches,
    map_column,
    map_cogroups,
    map_groups,
    rolling_table,
    working_tables,
)
from daybook.operators.dedup import top_per_key
from daybook.operators.joins import lookup_join
from daybook.operators.ordered import with_global_row_number
from daybook.runtime import materialize

# Approximate maximum number of vector components per block, and the minimum number of blocks.
BLOCK_VALUES = 1 << 24
MIN_BLOCKS = 16

_CHUNK_VALUES = 1 << 19
_ENTRY_POINTS = 64
# Exclusive end index of the spatial orders used in each pass. A pass only proposes improvements on earlier passes.
_ORDER_PASSES = (2, 6, 16)
_MIN_SEGMENTS = 32
_MAX_SEGMENT_SIZE = 4_096
# Approximate size of a candidate's id and distance, as a fraction of the size of a vector.
_CANDIDATE_SIZE = 1 / 16
_LONG_RANGE_EDGES = 4
_PROPOSAL_SCHEMA = "node long, neighbours array<long>, distances array<double>"
_PACKED_NODES_SCHEMA = "block int, nodes binary, vectors binary, radii binary"
_DISTANCE_REQUEST_SCHEMA = (
    "block int, query long, vector binary, radius double, candidates binary"
)
_DISTANCE_RESULT_SCHEMA = "query long, nodes binary, measured binary"
_SEARCH_STATE_SCHEMA = "query long, vector array<double>, nearest array<long>, distances array<double>, frontier array<long>"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Subgraph:
    """``nodes`` holds each distinct ``vector`` and its adjacency list, ``members``; ``ids`` maps nodes to row ids."""

    nodes: DataFrame
    ids: DataFrame
    size: int
    dimensions: int
    degree: int
    order: SpatialOrder


@dataclass(frozen=True)
class NeighbourGraph:
    """One subgraph per vector length, since distance requires equal lengths. Node ids start at 0 in each subgraph."""

    parts: Sequence[Subgraph]

    @property
    def nodes(self) -> DataFrame:
        return _union(
            part.nodes.withColumn("dimensions", F.lit(part.dimensions))
            for part in self.parts
        )

    @property
    def ids(self) -> DataFrame:
        return _union(
            part.ids.withColumn("dimensions", F.lit(part.dimensions))
            for part in self.parts
        )


def _union(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def _select_valid_points(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return the rows with a non-null id and a valid vector, adding the vector's hash as ``key``."""
    is_float32 = rows.select(vector_col).dtypes[0][1] == "array<float>"
    vector = F.col(vector_col).cast("array<float>" if is_float32 else "array<double>")
    points = rows.select(F.col(id_col).alias("id"), vector.alias("vector"))
    valid_points = points.where(
        F.col("id").isNotNull() & is_valid_vector(F.col("vector"))
    )
    return valid_points.withColumn(
        "key", F.xxhash64(F.col("vector").cast("array<double>"))
    )


def _fit_orders(
    points: DataFrame, num_points: int, dimensions: int, sample_rows: int
) -> list[SpatialOrder]:
    oversampled = points.where(
        uniform("key") * num_points < 2 * sample_rows
    ).dropDuplicates(["key"])
    sample = (
        oversampled.orderBy("key")
        .limit(sample_rows)
        .select("vector")
        .toArrow()["vector"]
        .combine_chunks()
    )
    vectors = flatten_values(sample)[0].reshape(len(sample), dimensions)
    return [fit_spatial_order(vectors, seed) for seed in range(_ORDER_PASSES[-1])]


def _build_nodes(
    points: DataFrame, orders: Sequence[SpatialOrder], persist: MaterializeFn
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct vectors with their ``paths`` and ``node`` (rank in the first order), and the id mapping."""

    def compute_paths(vectors: pa.Array) -> pa.Array:
        paths_by_order = np.column_stack(
            [order.paths(to_matrix(vectors)) for order in orders]
        )
        return to_list_array(
            paths_by_order.ravel(), np.arange(len(vectors) + 1) * len(orders)
        )

    distinct = points.groupBy("key").agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies")
    )
    with_paths = persist(
        distinct.withColumn(
            "paths",
            map_column(
                points.sparkSession, F.col("vector"), compute_paths, "array<long>"
            ),
        )
    )
    nodes = persist(
        with_global_row_number(
            with_paths, [F.col("paths")[0], "key"], "node"
        ).withColumn("node", F.col("node") - 1)
    )
    ids = points.select("key", "id").distinct()
    node_lookup = nodes.select("key", "node", "copies")
    return nodes, lookup_join(
        ids, node_lookup, ["key"], "inner", ["id"], key_size="copies"
    ).drop("copies")


class _BlockPartitioner:
    """Partitions nodes or queries into blocks small enough that the vectors each one needs fit in a single task."""

    def __init__(self, rows: int, vectors_per_row: float, dimensions: int) -> None:
        self._count = max(
            math.ceil(rows * vectors_per_row * max(dimensions, 64) / BLOCK_VALUES),
            MIN_BLOCKS,
        )
        self.rows = max(math.ceil(rows / self._count), 1)

    def of(self, col_name: str) -> Column:
        return F.expr(f"{col_name} div {self.rows}").cast("int").alias("block")

    def map(
        self,
        left: DataFrame,
        right: DataFrame,
        func: Callable[..., Columns],
        schema: str,
    ) -> DataFrame:
        left, right = (
            repartition_round_robin(df, "block", self._count) for df in (left, right)
        )
        return map_cogroups(left, right, "block", func, schema)


def build_graph(
    rows: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    degree: int = 32,
    min_change: float = 0.05,
    max_steps: int = 30,
    sample_rows: int = 8_192,
) -> NeighbourGraph:
    """Build a graph with ``degree`` neighbours per node, iterating until the update rate is at most ``min_change``.

    Rows are skipped if their id is null, or their vector is null, zero, or has a null or non-finite component.
    Each vector length gets its own subgraph. Duplicate rows count once, and other columns are ignored. The spatial
    orders that initialize NN-descent are fitted on at most ``sample_rows`` vectors of each length.
    """
    points = _select_valid_points(rows, id_col, vector_col)
    length_counts = sorted(points.groupBy(F.size("vector")).count().collect()) or [
        (0, 0)
    ]
    return NeighbourGraph(
        [
            _run_nn_descent(
                points, length, count, degree, min_change, max_steps, sample_rows
            )
            for length, count in length_counts
        ]
    )


def _run_nn_descent(
    points: DataFrame,
    dimensions: int,
    num_points: int,
    degree: int,
    min_change: float,
    max_steps: int,
    sample_rows: int,
) -> Subgraph:
    """Build the subgraph of the ``num_points`` points whose vectors have length ``dimensions``."""
    points = points.where(F.size("vector") == dimensions)
    spark = points.sparkSession
    orders = _fit_orders(points, num_points, dimensions, sample_rows)
    with working_tables(spark) as persist, rolling_table(
        spark
    ) as persist_graph, rolling_table(spark) as persist_neighbourhoods:
        nodes, ids = _build_nodes(points, orders, persist)
        num_nodes = nodes.count()
        partitioner = _BlockPartitioner(num_nodes, 2 * degree, dimensions)
        graph = nodes.select("node", "vector").withColumns(
            {
                "neighbours": F.array().cast("array<long>"),
                "distances": F.array().cast("array<double>"),
            }
        )
        node_cols = [
            "node",
            "vector",
            F.coalesce(F.get("distances", degree - 1), F.lit(math.inf)).alias("radius"),
        ]
        segments = persist(_assign_segments(nodes, num_nodes, degree))
        for start, end in pairwise((0, *_ORDER_PASSES)):
            segment_nodes = segments.where(F.col("tree").between(start, end - 1)).join(
                graph.select(*node_cols), "node"
            )
            proposals = map_groups(
                segment_nodes,
                ["tree", "stretch"],
                partial(_propose_initial_neighbours, degree=degree),
                _PROPOSAL_SCHEMA,
            )
            graph = persist_graph(
                _merge_proposals(graph, proposals, partitioner, degree)
            )
        graph = graph.withColumn(
            "fresh", F.array_repeat(F.lit(True), F.size("neighbours"))
        )
        vector_dtype = (
            np.float32 if dict(nodes.dtypes)["vector"] == "array<float>" else np.float64
        )
        for step in range(max_steps):
            neighbourhoods = _build_neighbourhoods(graph, degree).where(
                F.array_contains("fresh", True)
            )
            neighbourhoods = persist_neighbourhoods(
                neighbourhoods.select(partitioner.of("node"), "members", "fresh")
            )
            packed_nodes = _replicate_to_blocks(
                graph.select(*node_cols), neighbourhoods, partitioner
            )
            local_join = partial(_local_join, degree=degree, component=vector_dtype)
            proposals = partitioner.map(
                neighbourhoods, packed_nodes, local_join, _PROPOSAL_SCHEMA
            )
            graph = persist_graph(
                _merge_proposals(graph, proposals, partitioner, degree)
            )
            num_updated = (
                graph.agg(F.sum(F.size(F.array_remove("fresh", False)))).first()[0] or 0
            )
            log.info(
                "step %d renewed %d of %d neighbours",
                step + 1,
                num_updated,
                num_nodes * degree,
            )
            if num_updated <= min_change * num_nodes * degree:
                break
        members = F.array_union("members", _long_range_edges(num_nodes)).alias(
            "members"
        )
        adjacency = materialize(
            _build_neighbourhoods(graph, degree).select("node", "vector", members)
        )
        return Subgraph(
            adjacency, materialize(ids), num_nodes, dimensions, degree, orders[0]
        )


def _long_range_edges(num_nodes: int) -> Column:
    """Return edges at log-uniform offsets in the spatial order, as k-NN edges alone trap a search in a cluster."""
    offsets = (
        (-1) ** i * F.floor(F.pow(F.lit(num_nodes), uniform("node", F.lit(i))))
        for i in range(_LONG_RANGE_EDGES)
    )
    return F.array(
        *(
            F.pmod(F.col("node") + offset, F.lit(max(num_nodes, 1)))
            for offset in offsets
        )
    )


def _assign_segments(nodes: DataFrame, num_nodes: int, degree: int) -> DataFrame:
    """Assign each node to a segment (``stretch``) of each spatial order. Larger segments mean fewer iterations."""
    node_paths = nodes.select("node", F.posexplode("paths").alias("tree", "path"))
    size = max(min(num_nodes // _MIN_SEGMENTS, _MAX_SEGMENT_SIZE), 3 * degree)
    # The last segment of each order includes the remainder, so that no node ends up in a segment by itself.
    segment = F.expr(
        f"least((line - 1 - tree * {num_nodes}L) div {size}, {max(num_nodes // size - 1, 0)})"
    ).alias("stretch")
    return with_global_row_number(node_paths, ["tree", "path", "node"], "line").select(
        "node", "tree", segment
    )


def _propose_initial_neighbours(
    batch: pa.RecordBatch, bounds: np.ndarray, degree: int
) -> Iterator[Columns]:
    """Yield initial proposals: each node's nearest neighbours in its segment that are within its current radius."""
    for segment in (batch[start:end] for start, end in pairwise(bounds)):
        points = to_matrix(segment["vector"]).astype(np.float64)
        points -= points[0].copy()
        sq_norms = np.einsum("nd,nd->n", points, points)
        # left @ right is the squared distance minus the row's squared norm, which preserves the ranking within a row.
        left = np.column_stack([points, np.ones(len(points))])
        right = np.vstack([-2 * points.T, sq_norms])
        thresholds = segment["radius"].to_numpy() - sq_norms
        edges = []
        chunk_size = max(_CHUNK_VALUES // len(points), 1)
        for start in range(0, len(points), chunk_size):
            scores = left[start : start + chunk_size] @ right
            np.fill_diagonal(scores[:, start:], np.inf)
            is_closer = scores < thresholds[start : start + chunk_size, None]
            if np.count_nonzero(is_closer) > degree * len(scores):
                is_top_k = np.zeros_like(is_closer)
                np.put_along_axis(
                    is_top_k, np.argpartition(scores, degree)[:, :degree], True, axis=1
                )
                is_closer &= is_top_k
            src, dst = np.divmod(np.flatnonzero(is_closer), len(points))
            edges.append((start + src, dst, scores[src, dst] + sq_norms[start + src]))
        yield _build_proposals(segment["node"].to_numpy(), edges, degree)


def _build_neighbourhoods(graph: DataFrame, degree: int) -> DataFrame:
    """Return each node's ``members`` and their ``fresh`` flags, sampling at most ``degree`` reverse neighbours."""
    edges = graph.select(
        F.col("node").alias("follower"), F.inline(F.arrays_zip("neighbours", "fresh"))
    )
    sampled_edges = top_per_key(
        edges, ["neighbours"], ["xxhash64(follower, neighbours)"], degree, "rank"
    )
    reverse_neighbours = sampled_edges.groupBy(F.col("neighbours").alias("node")).agg(
        F.collect_list(F.struct("follower", "fresh")).alias("followers")
    )
    return graph.join(reverse_neighbours, "node", "left").select(
        "node",
        "vector",
        F.concat("neighbours", F.coalesce("followers.follower", F.array())).alias(
            "members"
        ),
        F.concat("fresh", F.coalesce("followers.fresh", F.array())).alias("fresh"),
    )


def _replicate_to_blocks(
    nodes: DataFrame, circles: DataFrame, partitioner: _BlockPartitioner
) -> DataFrame:
    """Replicate each node to every ``block`` that lists it in ``members``, packed into one row per pair of blocks."""

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in filter(len, batches):
            target_blocks, node_ids = _distinct_members(
                batch["block"], batch["members"]
            )
            source_blocks = (node_ids // partitioner.rows).astype(np.int32)
            bounds = run_bounds(target_blocks, source_blocks)
            yield source_blocks[bounds[:-1]], target_blocks[bounds[:-1]], to_list_array(
                node_ids, bounds
            )

    def pack_nodes(requests: pa.RecordBatch, block_nodes: pa.RecordBatch) -> Columns:
        target_blocks, node_ids = _distinct_members(
            requests["asker"], requests["members"]
        )
        rows = pd.Index(block_nodes["node"].to_numpy()).get_indexer(node_ids)
        bounds = run_bounds(target_blocks)
        vectors = to_matrix(block_nodes["vector"])[rows]
        radii = block_nodes["radius"].to_numpy()[rows]
        packed_vectors = to_binary_array(vectors.ravel(), bounds * vectors.shape[1])
        return (
            target_blocks[bounds[:-1]],
            to_binary_array(node_ids, bounds),
            packed_vectors,
            to_binary_array(radii, bounds),
        )

    requests = map_batches(
        circles.select("block", "members"),
        build_requests,
        "block int, asker int, members array<long>",
    )
    return partitioner.map(
        requests,
        nodes.select("*", partitioner.of("node")),
        pack_nodes,
        _PACKED_NODES_SCHEMA,
    )


def _distinct_members(
    blocks: pa.Array, members: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (block, member) pairs in ascending order."""
    nodes, bounds = flatten_values(members)
    base = nodes.max(initial=0) + 1
    block_ids, nodes = np.divmod(
        _distinct_sorted(np.repeat(blocks.to_numpy(), np.diff(bounds)) * base + nodes),
        base,
    )
    return block_ids.astype(np.int32), nodes


def _distinct_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_bounds(values)[:-1]]


def _unpack_column(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode a packed binary column into a flat array of ``dtype`` values and the row offsets."""
    data, bounds = flatten_bytes(column)
    return data.view(dtype), bounds // np.dtype(dtype).itemsize


def _local_join(
    circles: pa.RecordBatch, parcels: pa.RecordBatch, degree: int, component: type
) -> Columns:
    """Compare neighbourhood members pairwise and propose each node's nearest candidates within its radius.

    ``circles`` holds the neighbourhoods, ``parcels`` holds their packed nodes, and ``component`` is the vector dtype.
    Pairs in which neither member is new are skipped, as they have already been compared.
    """
    members, bounds = flatten_values(circles["members"])
    if not len(members):
        return [], [], []
    ids = _unpack_column(parcels["nodes"], np.int64)[0]
    radii = _unpack_column(parcels["radii"], np.float64)[0]
    vectors = _unpack_column(parcels["vectors"], component)[0].reshape(len(ids), -1)
    members = pd.Index(ids).get_indexer(members)
    new_flags = flatten_values(circles["fresh"])[0]
    width = np.diff(bounds).max()
    padded_members = np.full((len(bounds) - 1, width), -1, np.int32)
    is_new = np.zeros((len(bounds) - 1, width), bool)
    (
        padded_members[row_indices(bounds), positions_in_row(bounds)],
        is_new[row_indices(bounds), positions_in_row(bounds)],
    ) = (members, new_flags)

    edges = []
    chunk_size = max(_CHUNK_VALUES // (width * max(width, vectors.shape[1])), 1)
    for start in range(0, len(padded_members), chunk_size):
        chunk = padded_members[start : start + chunk_size]
        new_mask = is_new[start : start + chunk_size]
        points = vectors[chunk].astype(np.float64)
        points -= points[:, :1].copy()
        sq_norms = np.einsum("csd,csd->cs", points, points)
        distances = points @ (-2 * points).transpose(0, 2, 1)
        distances += sq_norms[:, :, None]
        distances += sq_norms[:, None, :]
        closer_idx = np.flatnonzero(
            (distances < radii[chunk][:, :, None])
            & (new_mask[:, :, None] | new_mask[:, None, :])
        )
        neighbourhood_idx, src, dst = np.unravel_index(closer_idx, distances.shape)
        src = chunk[neighbourhood_idx, src]
        dst = chunk[neighbourhood_idx, dst]
        is_valid = (src != dst) & (np.minimum(src, dst) >= 0)
        edges.append(
            (src[is_valid], dst[is_valid], distances.ravel()[closer_idx[is_valid]])
        )
    return _build_proposals(ids, edges, degree)


def _build_proposals(ids: np.ndarray, edges: Sequence[Columns], degree: int) -> Columns:
    """Return each node's nearest candidates. ``edges`` holds node and candidate indices into ``ids``, and distances."""
    rows, candidates, distances = map(np.concatenate, zip(*edges))
    top_idx = _top_k_indices(rows, candidates, distances, degree)
    node_bounds = run_bounds(rows[top_idx])
    list_cols = to_list_array(ids[candidates[top_idx]], node_bounds), to_list_array(
        distances[top_idx], node_bounds
    )
    return ids[rows[top_idx][node_bounds[:-1]]], *list_cols


def _top_k_indices(
    rows: np.ndarray, candidates: np.ndarray, distances: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each row's ``k`` nearest distinct candidates, stably sorted by row and distance."""
    rows = rows.astype(np.int64)
    indices = np.flatnonzero(
        ~pd.Index(rows << 32 | pd.factorize(candidates)[0]).duplicated()
    )
    indices = indices[np.argsort(distances[indices], kind="stable")]
    indices = indices[
        np.sort(rows[indices] << 32 | np.arange(len(indices))) & 0xFFFFFFFF
    ]
    return indices[positions_in_row(run_bounds(rows[indices])) < k]


def _merge_proposals(
    graph: DataFrame, proposals: DataFrame, partitioner: _BlockPartitioner, degree: int
) -> DataFrame:
    """Keep the ``degree`` nearest of each node's current and proposed neighbours, flagging new ones as ``fresh``."""

    def merge_block(nodes: pa.RecordBatch, block_proposals: pa.RecordBatch) -> Columns:
        current, current_bounds = flatten_values(nodes["neighbours"])
        proposed, proposed_bounds = flatten_values(block_proposals["neighbours"])
        node_idx = pd.Index(nodes["node"].to_numpy()).get_indexer(
            block_proposals["node"].to_numpy()
        )
        rows = np.concatenate(
            [row_indices(current_bounds), node_idx[row_indices(proposed_bounds)]]
        )
        candidates = np.concatenate([current, proposed])
        distances = np.concatenate(
            [
                flatten_values(batch["distances"])[0]
                for batch in (nodes, block_proposals)
            ]
        )
        top_idx = _top_k_indices(rows, candidates, distances, degree)
        bounds = np.searchsorted(rows[top_idx], np.arange(len(nodes) + 1))
        list_cols = (
            to_list_array(values, bounds)
            for values in (
                candidates[top_idx],
                distances[top_idx],
                top_idx >= len(current),
            )
        )
        return nodes["node"], nodes["vector"], *list_cols

    vector_type = dict(graph.dtypes)["vector"]
    schema = f"node long, vector {vector_type}, neighbours array<long>, distances array<double>, fresh array<boolean>"
    return partitioner.map(
        graph.select("*", partitioner.of("node")),
        proposals.select("*", partitioner.of("node")),
        merge_block,
        schema,
    )


def search(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    beam: int = 128,
    exclude_own_id: bool = True,
    min_recall: float = 0.95,
    probe_rows: int = 256,
) -> DataFrame:
    """Return ``k`` approximate neighbours per query: ``query_id``, 1-based ``rank``, ``neighbour_id``, ``distance``.

    Each query keeps the ``beam`` nearest nodes seen so far and expands their neighbourhoods until no new node enters
    the beam. Entry points are evenly spaced nodes, plus the query's own vector if it is indexed. Distances are exact,
    in double precision, and ties go to the smaller id. Queries with a null id or invalid vector return no rows. Rows
    that share an id are deduplicated by minimum distance. A query is only compared with vectors of the same length;
    if the graph has none, a warning is logged.

    To estimate recall, up to ``probe_rows`` queries of each length, sampled by hash, are also compared with every
    node. While their recall (excluding identical vectors) is below ``min_recall``, all queries continue with twice the
    beam width and twice the entry points. The beam has no upper bound, so at worst the search becomes exhaustive.
    """
    if probe_rows < 1:
        raise ValueError("probe_rows must be at least 1")
    spark = queries.sparkSession
    points = _select_valid_points(queries, id_col, vector_col)
    lengths = {row[0] for row in points.select(F.size("vector")).distinct().collect()}
    if missing := sorted(lengths - {part.dimensions for part in graph.parts}):
        log.warning(
            "no indexed vector is as long as the queries of these lengths: %s", missing
        )
    # If no subgraph matches a query, use any one of them so that the empty result has the right schema.
    parts = [part for part in graph.parts if part.dimensions in lengths] or graph.parts[
        :1
    ]
    pairs = []
    with working_tables(spark) as persist, rolling_table(spark) as persist_states:
        for part in parts:
            query_nodes, query_ids = _build_nodes(
                points.where(F.size("vector") == part.dimensions), [part.order], persist
            )
            ground_truth = _compute_exact_distances(part, query_nodes, k, probe_rows)
            states = _search_with_adaptive_beam(
                part,
                query_nodes,
                max(beam, k + 1),
                ground_truth,
                min_recall,
                persist_states,
            )
            pairs.append(persist(_expand_to_id_pairs(states, query_ids, part, k)))
        return materialize(_rank_neighbours(_union(pairs), k, exclude_own_id))


def _compute_exact_distances(
    graph: Subgraph, query_nodes: DataFrame, k: int, probe_rows: int
) -> dict[int, list[float]]:
    """Compute the ``k`` smallest non-zero squared distances for a sample of the queries by brute force."""
    sample = (
        query_nodes.orderBy("key")
        .limit(probe_rows)
        .select("node", F.col("vector").cast("array<double>"))
        .toArrow()
    )
    if not len(sample):
        return {}
    query_node_ids = sample["node"].to_numpy()
    queries = to_matrix(sample["vector"].combine_chunks())

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        top_distances = [np.empty(0)] * len(queries)
        for batch in filter(len, batches):
            vectors = to_matrix(batch["vector"])
            for i, query in enumerate(queries):
                distances = _squared_distances(vectors, query)
                top_distances[i] = np.sort(
                    np.append(top_distances[i], distances[distances > 0])
                )[:k].copy()
        yield np.repeat(
            query_node_ids, [len(distances) for distances in top_distances]
        ), np.concatenate(top_distances)

    partition_top_k = map_batches(
        graph.nodes.select("vector"), scan_partition, "query long, distance double"
    )
    nearest = top_per_key(partition_top_k, ["query"], ["distance"], k, "rank")
    return dict(nearest.groupBy("query").agg(F.collect_list("distance")).collect())


def _compute_recall(
    states: DataFrame, ground_truth: Mapping[int, list[float]]
) -> float:
    """Return the recall of the sampled queries. Any node at least as near as a true neighbour counts as a hit."""
    if not ground_truth:
        return 1.0
    hits = 0
    sampled_states = states.where(F.col("query").isin(list(ground_truth)))
    top_distances = F.slice(
        F.array_remove("distances", 0.0), 1, max(map(len, ground_truth.values()))
    )
    for query, distances in sampled_states.select("query", top_distances).collect():
        max_distance = max(ground_truth[query]) * (1 + 1e-9)
        hits += sum(distance <= max_distance for distance in distances)
    return hits / sum(map(len, ground_truth.values()))


def _search_with_adaptive_beam(
    graph: Subgraph,
    query_nodes: DataFrame,
    beam: int,
    ground_truth: Mapping[int, list[float]],
    min_recall: float,
    persist_states: MaterializeFn,
) -> DataFrame:
    """Return the ``nearest`` nodes and ``distances`` per ``query``, doubling the beam until ``min_recall`` is met."""
    indexed_nodes = graph.ids.select("key", F.col("node").alias("own")).distinct()
    states = query_nodes.join(indexed_nodes, "key", "left").select(
        F.col("node").alias("query"),
        F.col("vector").cast("array<double>"),
        F.array().cast("array<long>").alias("nearest"),
        F.array().cast("array<double>").alias("distances"),
        F.array_compact(F.array("own")).alias("frontier"),
    )
    num_queries = query_nodes.count()
    stride = graph.size // _ENTRY_POINTS + 1
    while True:
        entry_points = F.sequence(
            F.lit(0).cast("long"), F.lit(max(graph.size - 1, 0)), F.lit(stride)
        )
        states = persist_states(
            states.withColumn("frontier", F.array_union("frontier", entry_points))
        )
        states = _run_beam_search(graph, states, num_queries, beam, persist_states)
        recall = _compute_recall(states, ground_truth)
        log.info(
            "a beam of %d has a recall of %.3f on %d probed queries",
            beam,
            recall,
            len(ground_truth),
        )
        # With a stride of 1 every node is an entry point, so the search was exhaustive.
        if recall >= min_recall or stride == 1:
            return states
        # Expand the nodes in the beam again to recover candidates that the narrower beam pruned.
        states = states.withColumn("frontier", F.col("nearest"))
        beam = 2 * beam
        stride = math.ceil(stride / 2)


def _run_beam_search(
    graph: Subgraph,
    states: DataFrame,
    num_queries: int,
    beam: int,
    persist_states: MaterializeFn,
) -> DataFrame:
    """Advance every query's search state until all frontiers are empty."""
    vectors_per_query = beam * 2 * graph.degree * _CANDIDATE_SIZE
    partitioner = _BlockPartitioner(
        graph.size,
        1 + num_queries * vectors_per_query / max(graph.size, 1),
        graph.dimensions,
    )
    neighbourhoods = graph.nodes.select(
        "node", F.array_append("members", F.col("node")).alias("members")
    )
    vectors = graph.nodes.select("node", "vector", partitioner.of("node"))
    while not (
        frontier := states.select("query", F.explode("frontier").alias("node"))
    ).isEmpty():
        candidates = lookup_join(
            frontier, neighbourhoods, ["node"], "inner", ["query"]
        ).select("query", "members")
        active = (
            states.where(F.size("frontier") > 0)
            .drop("frontier")
            .unionByName(candidates, allowMissingColumns=True)
        )
        requests = map_groups(
            active,
            ["query"],
            partial(_build_distance_requests, beam=beam, block_rows=partitioner.rows),
            _DISTANCE_REQUEST_SCHEMA,
        )
        scored = partitioner.map(
            requests, vectors, _score_candidates, _DISTANCE_RESULT_SCHEMA
        )
        combined = states.drop("frontier").unionByName(scored, allowMissingColumns=True)
        states = persist_states(
            map_groups(
                combined,
                ["query"],
                partial(_advance_searches, beam=beam),
                _SEARCH_STATE_SCHEMA,
            )
        )
    return states


def _squared_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    diffs = vectors - query
    return np.einsum("nd,nd->n", diffs, diffs)


def _iter_search_states(
    rows: pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Iterate over the search state rows, one per query group, as (query, vector, nearest nodes, distances)."""
    states = rows.filter(rows["vector"].is_valid())
    list_cols = (
        flatten_values(states[name]) for name in ("vector", "nearest", "distances")
    )
    return zip(
        states["query"].to_pylist(),
        *(np.split(values, bounds[1:-1]) for values, bounds in list_cols),
    )


def _build_distance_requests(
    rows: pa.RecordBatch, bounds: np.ndarray, beam: int, block_rows: int
) -> Iterator[Columns]:
    """Build one distance request per query and block, listing the candidates that are not already in the beam."""
    members, member_bounds = flatten_values(rows["members"])
    requests = []
    for (query, vector, nearest, distances), (group_start, group_end) in zip(
        _iter_search_states(rows), pairwise(member_bounds[bounds])
    ):
        candidates = np.setdiff1d(
            _distinct_sorted(members[group_start:group_end]),
            nearest,
            assume_unique=True,
        )
        packed_vector = vector.tobytes()
        radius = distances[-1] if len(nearest) >= beam else math.inf
        for start, end in pairwise(run_bounds(candidates // block_rows)):
            requests.append(
                (
                    int(candidates[start]) // block_rows,
                    query,
                    packed_vector,
                    radius,
                    candidates[start:end].tobytes(),
                )
            )
    if requests:
        yield list(zip(*requests))


def _score_candidates(visits: pa.RecordBatch, nodes: pa.RecordBatch) -> Columns:
    """For each distance request in ``visits``, return the candidates within its radius and their squared distances."""
    candidates, bounds = _unpack_column(visits["candidates"], np.int64)
    queries = _unpack_column(visits["vector"], np.float64)[0].reshape(len(visits), -1)
    rows = pd.Index(nodes["node"].to_numpy()).get_indexer(candidates)
    vectors = to_matrix(nodes["vector"])
    distances = np.empty(len(candidates))
    for query, (start, end) in zip(queries, pairwise(bounds)):
        distances[start:end] = _squared_distances(vectors[rows[start:end]], query)
    in_radius_idx = np.flatnonzero(
        distances <= np.repeat(visits["radius"].to_numpy(), np.diff(bounds))
    )
    bounds = np.searchsorted(in_radius_idx, bounds)
    return (
        visits["query"],
        to_binary_array(candidates[in_radius_idx], bounds),
        to_binary_array(distances[in_radius_idx], bounds),
    )


def _advance_searches(
    rows: pa.RecordBatch, bounds: np.ndarray, beam: int
) -> Iterator[Columns]:
    """Merge the scored candidates into each query's beam. Nodes that enter the beam form the next frontier."""
    (nodes, node_bounds), node_distances = (
        _unpack_column(rows["nodes"], np.int64),
        _unpack_column(rows["measured"], np.float64)[0],
    )
    next_states = []
    for (query, vector, nearest, distances), (start, end) in zip(
        _iter_search_states(rows), pairwise(node_bounds[bounds])
    ):
        candidates = np.append(nearest, nodes[start:end])
        distances = np.append(distances, node_distances[start:end])
        top_idx = np.lexsort([candidates, distances])[:beam]
        next_states.append(
            (
                query,
                vector,
                candidates[top_idx],
                distances[top_idx],
                candidates[top_idx[top_idx >= len(nearest)]],
            )
        )
    yield list(zip(*next_states))


def _expand_to_id_pairs(
    states: DataFrame, query_ids: DataFrame, graph: Subgraph, k: int
) -> DataFrame:
    """Expand the nearest nodes into id pairs. Only ``k + 1`` nodes per query and ``k + 1`` ids per node are needed."""
    max_distance = F.coalesce(F.get("distances", k) * (1 + 1e-9), F.lit(math.inf))
    candidates = states.select(
        "query",
        "vector",
        max_distance.alias("far_end"),
        F.inline(F.arrays_zip("nearest", "distances")),
    )
    neighbour_ids = top_per_key(graph.ids, ["node"], ["id"], k + 1, "place").join(
        graph.nodes, "node"
    )
    neighbour_ids = neighbour_ids.selectExpr(
        "node AS nearest", "id AS neighbour_id", "vector AS other"
    )
    neighbours = lookup_join(
        candidates.where("distances <= far_end"),
        neighbour_ids,
        ["nearest"],
        "inner",
        ["query"],
    )
    diffs = F.zip_with("vector", "other", lambda x, y: x - y.cast("double"))
    distance = F.sqrt(
        F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)
    )
    neighbours = neighbours.select("query", "neighbour_id", distance.alias("distance"))
    return lookup_join(
        query_ids.selectExpr("node AS query", "id AS query_id"),
        neighbours,
        ["query"],
        "inner",
        ["query_id"],
    )


def _rank_neighbours(pairs: DataFrame, k: int, exclude_own_id: bool) -> DataFrame:
    if exclude_own_id:
        pairs = pairs.where("neighbour_id <> query_id")
    scored = pairs.groupBy("query_id", "neighbour_id").agg(
        F.min("distance").alias("distance")
    )
    ranked = top_per_key(scored, ["query_id"], ["distance", "neighbour_id"], k, "rank")
    return ranked.select("query_id", "rank", "neighbour_id", "distance")
