"""Graph algorithms implemented as iterative joins. Intermediate results are written to the shared scratch directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.joins import lookup_join, salt_count
from daybook.runtime import fits_broadcast, materialize, temporary_tables

_CHECKPOINT_INTERVAL = 5
_DANGLING_POOL_ID = -1


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the undirected ``(source, target)`` edges with its ``component``.

    The label is one of the component's nodes. Each iteration contracts every node into the minimum of itself
    and its neighbours, and drops the resulting self-loops. Nodes are ordered by hash, so the graph shrinks
    geometrically even along a chain of consecutive ids, and a star graph contracts in two iterations.
    """
    with temporary_tables(edges.sparkSession) as save_temp:
        edges = save_temp(_simplify_edges(edges))
        contractions: list[DataFrame] = []
        while not contractions or not edges.isEmpty():
            contractions.append(save_temp(_first_neighbours(edges)))
            relabelled = edges.withColumn("edge", F.xxhash64("source", "target"))
            for endpoint in ("source", "target"):
                relabelled = _relabel(
                    relabelled,
                    endpoint,
                    contractions[-1],
                    spread_by="edge",
                    key_size="degree",
                )
            edges = save_temp(_simplify_edges(relabelled))

        labels = contractions.pop().drop("degree")
        while contractions:
            labels = _relabel(
                contractions.pop().drop("degree"), "component", labels, spread_by="node"
            )
            if contractions:
                labels = save_temp(labels)
        return materialize(labels)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    sorted_endpoints = [
        "least(source, target) AS source",
        "greatest(source, target) AS target",
    ]
    return edges.filter("source <> target").selectExpr(*sorted_endpoints).distinct()


def _first_neighbours(edges: DataFrame) -> DataFrame:
    def hash_sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(node_col).alias("hash"), F.col(node_col).alias("node")
        )

    endpoints = edges.select(
        F.explode(F.array("source", "target")).alias("node"),
        F.least(hash_sort_key("source"), hash_sort_key("target")).alias("first"),
    )
    return endpoints.groupBy("node").agg(
        F.min("first")["node"].alias("component"), F.count("*").alias("degree")
    )


def _relabel(
    df: DataFrame,
    node_col: str,
    labels: DataFrame,
    spread_by: str,
    key_size: str | None = None,
) -> DataFrame:
    """Replace the nodes in ``node_col`` with their component labels. Unlabelled nodes are left unchanged."""
    lookup = labels.withColumnRenamed("component", "_label").withColumnRenamed(
        "node", node_col
    )
    labelled = lookup_join(
        df, lookup, [node_col], "left", [spread_by], key_size=key_size
    )
    return labelled.withColumn(node_col, F.coalesce("_label", node_col)).select(
        *df.columns
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of every ``node`` with a fixed number of iterations from uniform scores.

    ``edges`` must be unique on ``(source, target)`` and have a ``weight``; it is scanned twice. A dangling
    node (one with no outgoing edges) distributes its score uniformly over all nodes.
    """
    out_weights = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("out_weight"), salt_count(F.count("*")).alias("salts")
    )
    node_stats = nodes.join(out_weights, "node", "left").fillna({"salts": 1})
    indexed_nodes = materialize(
        node_stats.withColumn("id", F.monotonically_increasing_id())
    )
    transitions = materialize(_build_transitions(indexed_nodes, edges))

    uniform_share = F.expr(f"if(source = {_DANGLING_POOL_ID}, share, 0)")
    contribution = (1 - damping) * uniform_share + damping * F.expr("share * score")
    scores = materialize(_aggregate_scores(transitions, uniform_share))
    can_broadcast = fits_broadcast(scores)
    for iteration in range(1, iterations + 1):
        scores = _aggregate_scores(
            transitions.join(
                F.broadcast(scores) if can_broadcast else scores, ["source", "salt"]
            ),
            contribution,
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    return indexed_nodes.join(scores.filter("salt = 0"), F.expr("id = source")).select(
        "node", "score"
    )


def _build_transitions(indexed_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Build the transition matrix: the ``share`` of each ``source`` id's score that goes to each ``target`` id.

    A virtual pool node receives a copy of every transition into a dangling node, so it holds their total score
    and redistributes it uniformly. Each iteration is then one join and one aggregation, with no driver collect.
    A zero-weight self-loop gives the pool a score row even when there are no dangling nodes. Transitions from
    sources with a high out-degree are split by ``salt``.
    """
    node_count = F.lit(max(indexed_nodes.count(), 1))
    sources = indexed_nodes.selectExpr(
        "node AS source", "id AS source_id", "out_weight", "salts AS source_salts"
    )
    edge_shares = lookup_join(
        edges, sources, ["source"], "inner", spread_by=["target"]
    ).selectExpr(
        "source_id", "source_salts", "target AS node", "weight / out_weight AS share"
    )
    pool_shares = indexed_nodes.withColumns(
        {
            "source_id": F.lit(_DANGLING_POOL_ID),
            "source_salts": salt_count(node_count),
            "share": 1 / node_count,
        }
    )
    shares = lookup_join(
        edge_shares, indexed_nodes, ["node"], "inner", spread_by=["source_id"]
    ).unionByName(pool_shares)
    targets = F.expr(
        f"explode(if(out_weight IS NULL, array(id, {_DANGLING_POOL_ID}), array(id)))"
    )
    transitions = shares.withColumn("target", targets).select(
        F.col("source_id").alias("source"),
        F.pmod(F.xxhash64("id"), "source_salts").alias("salt"),
        "target",
        F.when(F.col("target") == _DANGLING_POOL_ID, salt_count(node_count))
        .otherwise(F.col("salts"))
        .alias("target_salts"),
        "share",
    )
    pool_id, zero = F.lit(_DANGLING_POOL_ID), F.lit(0)
    return transitions.union(
        edges.sparkSession.range(1).select(
            pool_id, zero, pool_id, salt_count(node_count), zero
        )
    )


def _aggregate_scores(transitions: DataFrame, contribution: Column) -> DataFrame:
    """Sum ``contribution`` per target and replicate the total for each salt of that node's outgoing transitions."""
    totals = transitions.groupBy("target", "target_salts").agg(
        F.sum(contribution).alias("score")
    )
    return totals.selectExpr(
        "target AS source", "explode(sequence(0, target_salts - 1)) AS salt", "score"
    )
