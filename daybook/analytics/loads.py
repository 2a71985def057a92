"""What the stored layers hold, to verify a load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.days import Day, day_array


def labelled_union(parts: Mapping[str, DataFrame], label: str) -> DataFrame:
    """All rows of ``parts``, led by a column that names their part. Columns that a part lacks are null."""
    labelled = [
        rows.select(F.lit(name).alias(label), "*") for name, rows in parts.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), labelled
    )


def layer_summary(layers: Mapping[str, DataFrame], days: Sequence[Day]) -> DataFrame:
    """Per drop and layer, the ``row_count`` and latest ``ingested_at``. Each of ``days`` appears, even empty."""
    stored = labelled_union(layers, "layer").selectExpr(
        "snapshot_date", "layer", "ingested_at", "1 AS stored"
    )
    expected = (
        stored.sparkSession.range(1)
        .select(F.explode(day_array(days)).alias("snapshot_date"))
        .withColumn("layer", F.explode(F.lit(list(layers))))
    )
    return (
        stored.unionByName(expected, allowMissingColumns=True)
        .groupBy("snapshot_date", "layer")
        .agg(
            F.count("stored").alias("row_count"),
            F.max("ingested_at").alias("ingested_at"),
        )
    )


def layer_counts(layers: Mapping[str, DataFrame], days: Sequence[Day]) -> DataFrame:
    """One row per drop, with a ``<layer>_rows`` count for each layer."""
    counts = (
        F.expr(f"sum(if(layer = '{name}', row_count, 0)) AS {name}_rows")
        for name in sorted(layers)
    )
    return layer_summary(layers, days).groupBy("snapshot_date").agg(*counts)


def table_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: the sizes of two states of a table, and how many rows only one of them has, repeats included."""
    states = labelled_union({"before": before, "after": after}, "_state")
    per_row = states.groupBy(*before.columns).agg(
        F.expr("count_if(_state = 'before') AS _before"),
        F.expr("count_if(_state = 'after') AS _after"),
    )
    return per_row.selectExpr(
        "sum(_before) AS rows_before",
        "sum(_after) AS rows_after",
        "sum(abs(_before - _after)) AS differing_rows",
    ).fillna(0)
