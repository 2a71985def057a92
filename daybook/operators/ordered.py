"""Skew-resistant window operations that avoid sorting a whole key or table in a single task.

A plain window sends all rows of a key to one task, and one account can make up a third of a table. These
operators split each key's rows into consecutive slices and process them independently. Only the slices'
boundary rows or subtotals are combined per key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.times import HOUR_SECONDS, time_bucket
from daybook.runtime import checkpoint

# Number of low bits in which monotonically_increasing_id() stores the row index within a partition.
_POSITION_BITS = 33


def with_lead(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    lead_cols: Mapping[str, str],
) -> DataFrame:
    """Add columns with values from the next row of the same key, or null on its last row, like ``lead``.

    ``order_by`` is a timestamp column (nulls first) followed by tiebreakers that make the order unique per key.
    ``lead_cols`` maps each output column to its source column. A slice is one hour within a range partition, which
    Spark sizes by sampling, so it stays small even if a stuck clock gives all of a key's rows the same timestamp.
    """
    sliced = df.repartitionByRange(*key, *order_by).withColumns(
        {
            "_range": F.spark_partition_id(),
            "_hour": time_bucket(order_by[0], HOUR_SECONDS),
        }
    )
    slice_window = Window.partitionBy(*key, "_range", "_hour").orderBy(*order_by)
    local_leads = sliced.withColumns(
        {
            "_opens": F.lag(F.lit(True)).over(slice_window).isNull(),
            "_closes": F.lead(F.lit(True)).over(slice_window).isNull(),
            **{name: F.lead(src).over(slice_window) for name, src in lead_cols.items()},
        }
    )
    # The first and last rows of a key's slices share the null window partition, where each slice's last row is
    # followed by the first row of the next slice. Interior rows stay partitioned by slice.
    is_last = F.col("_closes")
    inner_slice = (
        F.expr(f"if(_opens OR _closes, NULL, {name})") for name in ("_range", "_hour")
    )
    edge_window = Window.partitionBy(*key, *inner_slice).orderBy(*order_by)
    lead_exprs = {
        name: F.when(is_last, F.lead(src).over(edge_window)).otherwise(F.col(name))
        for name, src in lead_cols.items()
    }
    return local_leads.withColumns(lead_exprs).drop(
        "_range", "_hour", "_opens", "_closes"
    )


def with_running_total(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    value_col: str,
    total: str,
    slice_seconds: int = HOUR_SECONDS,
) -> DataFrame:
    """Add ``total``, the cumulative sum of ``value_col`` per key up to and including each row's ``time_col``.

    Pre-aggregate the input by key and ``time_col``, so that the timestamp resolution bounds the size of a slice.
    """
    sliced = df.withColumn("_slice", time_bucket(time_col, slice_seconds))
    # Prepend an offset row to each slice with the sum of all earlier slices. Its null timestamp sorts first.
    preceding_window = (
        Window.partitionBy(*key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.groupBy(*key, "_slice")
        .agg(F.sum(value_col).alias(value_col))
        .withColumns(
            {
                value_col: F.sum(value_col).over(preceding_window),
                "_carried": F.lit(True),
            }
        )
    )
    window = Window.partitionBy(*key, "_slice").orderBy(time_col)
    summed = sliced.unionByName(offsets, allowMissingColumns=True).withColumn(
        total, F.sum(value_col).over(window)
    )
    return summed.filter("_carried IS NULL").drop("_slice", "_carried")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort by ``order_by`` and add a 1-based global row number as the first column.

    The sort is range-partitioned. Only partition sizes are collected, to offset each partition's row indexes.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = checkpoint(
        sorted_df.withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _POSITION_BITS)
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset = F.expr(f"array({', '.join(f'{start}L' for start in offsets)})")[
        partition_id.cast("int")
    ]
    local_index = F.col("_id").bitwiseAND(2**_POSITION_BITS - 1)
    return indexed_df.select((offset + local_index + 1).alias(output_col), *df.columns)
