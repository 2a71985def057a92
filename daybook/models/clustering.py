"""Deterministic k-means clustering, independent of input order and partitioning."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.runtime import temporary_tables

_POINTS_PER_TASK = 500_000


def with_cluster(
    df: DataFrame,
    key: str,
    features: Column,
    num_clusters: int,
    output_col: str,
    tolerance: float = 0.002,
) -> DataFrame:
    """Cluster rows by the ``features`` array and add the cluster id as ``output_col``. ``key`` must be unique.

    Identical points are deduplicated and weighted by their count, so they always share a cluster. Fitting
    converges when no centroid moves by more than ``tolerance``.
    """
    vector = array_to_vector(F.col("_point"))
    with temporary_tables(df.sparkSession) as save_temp:
        points = save_temp(
            df.groupBy(features.alias("_point")).agg(
                F.count("*").alias("_weight"), F.min(key).alias(key)
            )
        )
        num_points = points.count()
        if num_points <= num_clusters:
            # MLlib fails with fewer points than centroids, so assign each point its own cluster.
            centroids = F.lit(sorted(row["_point"] for row in points.collect())).cast(
                "array<array<double>>"
            )
            return df.withColumn(
                output_col, (F.array_position(centroids, features) - 1).cast("int")
            )

        sorted_points = points.repartition(
            max(4, num_points // _POINTS_PER_TASK), key
        ).sortWithinPartitions(key)
        kmeans = KMeans(k=num_clusters, tol=tolerance, maxIter=100, initSteps=5, seed=0)
        kmeans.setParams(
            featuresCol="_vector", weightCol="_weight", predictionCol=output_col
        )
        model = kmeans.fit(sorted_points.withColumn("_vector", vector))
    return model.transform(
        df.withColumn("_point", features).withColumn("_vector", vector)
    ).drop("_point", "_vector")
