"""Unsupervised clustering of accounts by photo upload behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    lit,
    log,
    log1p,
    size,
    stddev_pop,
)

from rollcall.functions.photos import burst_count, sorted_times, time_span
from rollcall.functions.times import DAY_S
from rollcall.operators.latest import get_latest_per_account
from rollcall.sources.storage import materialize


def _standardize(value: Column, mean: float, stddev: float) -> Column:
    return (value - mean) / stddev if stddev else lit(0.0)


def photo_habit_clusters(
    users: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster accounts with k-means on photo count, burst ratio and upload time span.

    Count and span are log-transformed, and all three are standardized to mean 0 and variance 1.
    """
    timestamps = F.col("times")
    latest = get_latest_per_account(
        users.withColumn("times", sorted_times(F.col("photos"))),
        array_size(timestamps).alias("photo_count"),
        time_span(timestamps).alias("span_s"),
        (burst_count(timestamps) / size(timestamps)).alias("burst_ratio"),
    )
    photo_stats = materialize(
        latest.where(F.col("photo_count").isNotNull()), "photo-habits"
    )

    features = [
        log("photo_count"),
        F.col("burst_ratio"),
        log1p(F.col("span_s") / DAY_S),
    ]
    moments = photo_stats.agg(
        *(array(avg(col), stddev_pop(col)) for col in features)
    ).first()
    if not any(stddev for _, stddev in moments):
        return photo_stats.withColumn("cluster_no", lit(0))
    scaled = array(
        *(_standardize(col, *moment) for col, moment in zip(features, moments))
    )
    vectorized = photo_stats.withColumn("features", array_to_vector(scaled))
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=0.005, predictionCol="cluster_no"
    )
    return kmeans.fit(vectorized).transform(vectorized).drop("features")
