"""Tiled pairwise comparison within candidate groups, without materializing the pairs as rows.

A group too large for one task is split into tiles, and a task compares a pair of tiles, a *cell*, as matrices.
Members of the same ``family`` are already known to be in one cluster and are not compared. A group's largest family
gets dedicated tiles that are never paired with each other, so a large cluster of near-duplicates takes linear time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.support.tasks import MaterializeFn
from daybook.operators.joins import lookup_join

CELL_KEY = ["low_tile", "high_tile"]


def replicate_to_cells(
    members: DataFrame,
    group_cols: Sequence[str],
    capacity: int,
    materialize: MaterializeFn,
) -> DataFrame:
    """Replicate each member to every cell it belongs to, adding the ``tile`` and ``CELL_KEY`` columns.

    ``members`` must have ``node``, ``family`` and ``load`` columns; each tile's total load is about ``capacity``.
    Any two members of a group from different families are compared in exactly one cell.
    """
    family_totals = members.groupBy(*group_cols, "family").agg(
        F.sum("load").alias("load"), F.count("*").alias("size")
    )
    group_totals = family_totals.groupBy(*group_cols).agg(
        F.sum("load").alias("load"),
        F.sum("size").alias("size"),
        F.max(F.struct("load", "family")).alias("largest"),
    )
    skewed_groups = group_totals.filter(F.col("load") > capacity).select(
        *group_cols,
        F.col("size").alias("group_size"),
        F.col("largest.family").alias("main_family"),
        F.ceil(F.col("largest.load") / capacity).alias("main_tiles"),
        F.ceil((F.col("load") - F.col("largest.load")) / capacity).alias("other_tiles"),
    )
    with_tile_counts = lookup_join(
        members,
        materialize(skewed_groups),
        group_cols,
        "left",
        ["node"],
        key_size="group_size",
    )

    main_tiles = F.coalesce("main_tiles", F.lit(0))
    other_tiles = F.coalesce("other_tiles", F.lit(1))
    in_main_family = F.col("family") == F.col("main_family")
    node_hash = F.xxhash64("node")
    tiled = with_tile_counts.withColumns(
        {
            "tile": F.when(
                in_main_family, other_tiles + F.pmod(node_hash, main_tiles)
            ).otherwise(F.pmod(node_hash, other_tiles)),
            "faced": F.when(in_main_family, other_tiles).otherwise(
                other_tiles + main_tiles
            ),
        }
    )
    replicated = tiled.filter("faced > 0").withColumn(
        "opposite", F.explode(F.expr("sequence(0, faced - 1)"))
    )
    return replicated.select(
        *members.drop("load").columns,
        "tile",
        F.least("tile", "opposite").alias("low_tile"),
        F.greatest("tile", "opposite").alias("high_tile"),
    )


class CellBatch:
    """Executor-side view of a batch of rows produced by ``replicate_to_cells``."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.nodes = batch["node"].to_numpy()
        self._families = batch["family"].to_numpy()
        self._in_low, self._in_high = (
            batch["tile"].to_numpy() == batch[name].to_numpy() for name in CELL_KEY
        )

    def facing(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices of both tiles in the cell ``start:end`` and a mask of the pairs to compare."""
        left = start + np.flatnonzero(self._in_low[start:end])
        right = start + np.flatnonzero(self._in_high[start:end])
        pair_mask = self._families[left, None] != self._families[right]
        if self._in_low[start] and self._in_high[start]:
            pair_mask &= left[:, None] < right
        return left, right, pair_mask

    def spanning_links(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Reduce the edges ``(left[i], right[i])`` to one per row, linking it to its connected component's root node."""
        rows, edges = np.unique(np.stack([left, right]), return_inverse=True)
        node_order = np.argsort(self.nodes[rows])
        rows = rows[node_order]
        edges = np.argsort(node_order)[edges]
        roots = np.arange(len(rows))
        while (edges := edges[:, edges[0] != edges[1]]).size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while (roots != (grandparents := roots[roots])).any():
                roots = grandparents
            edges = roots[edges]
        return rows, self.nodes[rows[roots]]
