"""Clustering of demand series by seasonal profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    sqrt,
    when,
    zip_with,
)

from orderlake.forecasting.smoothing import MONTHS_PER_YEAR
from orderlake.functions.amounts import safe_divide, total
from orderlake.sources.workspace import checkpoint


def build_seasonal_profiles(
    series: DataFrame, min_demand_months: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Compute each calendar month's share of demand as `profile`, for series with enough demand months."""
    shares = [
        safe_divide(
            total(when(F.month("month_start") == month, col("quantity"))),
            F.sum("quantity"),
        )
        for month in range(1, MONTHS_PER_YEAR + 1)
    ]
    return (
        series.filter(col("quantity") > 0)
        .groupBy("business_key")
        .agg(
            count("*").cast("int").alias("demand_months"),
            array(*shares).alias("profile"),
        )
        .filter(col("demand_months") >= min_demand_months)
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Assign each profile a k-means `cluster_id` and its Euclidean `distance` to the centroid."""
    features_df = checkpoint(profiles).withColumn(
        "features", array_to_vector("profile")
    )
    has_distinct_profiles = features_df.agg(
        F.min("profile") != F.max("profile")
    ).first()[0]
    if has_distinct_profiles:
        model = KMeans(k=num_clusters, seed=seed, predictionCol="cluster_id").fit(
            features_df
        )
        clustered = model.transform(features_df)
    else:
        clustered = features_df.withColumn("cluster_id", lit(0))

    # Recompute the centroids because the model's centers lag its final assignment by one iteration.
    centroid = array(*(avg(col("profile")[month]) for month in range(MONTHS_PER_YEAR)))
    centroids = clustered.groupBy("cluster_id").agg(centroid.alias("mean"))
    squared_diffs = zip_with("profile", "mean", lambda x, y: (x - y) * (x - y))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered.join(broadcast(centroids), "cluster_id").select(
        "business_key", "demand_months", "cluster_id", distance.alias("distance")
    )
