"""Reproducible fixed-size random sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.dedup import top_per_key


def stratified_sample(
    df: DataFrame, strata: Sequence[str], sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` rows per stratum without replacement, adding the stratum's size as ``stratum_rows``.

    Each row gets an exponentially distributed arrival time, and the earliest rows are selected. Times are
    derived from a row hash, so the sample is independent of ordering and partitioning. Duplicate rows share
    a hash but need distinct times: of ``n`` duplicates the first arrives at rate ``n``, the next at rate
    ``n - 1`` after it, and so on (Renyi, 1953). Only the first ``sample_size`` duplicates can be selected.
    """
    columns = df.columns
    row_counts = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    candidates = row_counts.selectExpr(
        "*", f"explode(sequence(0, least(_copies, {sample_size}) - 1)) AS _copy"
    )

    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.to_json(F.struct(*columns)), "_copy", F.lit(seed)), 11
    )
    interarrival = -F.log((random_bits + 1) / 2.0**53) / F.expr("_copies - _copy")
    arrivals = candidates.withColumn(
        "_time", F.sum(interarrival).over(Window.partitionBy(*columns).orderBy("_copy"))
    )
    sampled = top_per_key(arrivals, strata, ["_time"], sample_size, rank="_rank")

    stratum = F.struct(*strata).alias("_stratum")
    sizes = (
        df.groupBy(*strata)
        .count()
        .select(stratum, F.col("count").alias("stratum_rows"))
    )
    other_cols = [name for name in columns if name not in strata]
    return (
        sampled.select(*columns, stratum)
        .join(sizes, "_stratum")
        .select(*strata, "stratum_rows", *other_cols)
    )
