"""Passenger segmentation by flight frequency, airport diversity and ticket class."""

from __future__ import annotations

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log,
    stddev_pop,
    struct,
    when,
)

from flightmart.sources.scratch import materialize

PREMIUM_TICKETS = ("Business", "First")


def build_travel_profiles(arrivals: DataFrame) -> DataFrame:
    """Compute each passenger's flight count, distinct airport count and share of flights on ``PREMIUM_TICKETS``."""
    return arrivals.groupBy("passenger_id").agg(
        count("*").alias("flights"),
        count_distinct("airport_code").alias("airports"),
        (count_if(col("ticket_type").isin(*PREMIUM_TICKETS)) / count("*")).alias(
            "premium_share"
        ),
    )


def segment_passengers(
    profiles: DataFrame, k: int = 4, max_unexplained: float = 0.5, max_attempts: int = 8
) -> DataFrame:
    """Add ``segment`` (0 to ``k - 1``) to ``build_travel_profiles`` output using k-means on standardised features.

    Many passengers share a profile, so clustering runs on distinct feature vectors weighted by count.
    It tries up to ``max_attempts`` seeds, retrying if a segment is empty despite enough distinct
    vectors or the within-cluster share of variance exceeds ``max_unexplained``. If no attempt
    succeeds, it warns and returns the best result.
    """
    profiles = materialize(profiles)
    features, total_ss = _standardise_features(profiles)
    if not total_ss:
        return profiles.withColumn("segment", lit(0))

    weighted_points = materialize(
        profiles.groupBy(features.alias("point")).count()
    ).select(array_to_vector(col("point")).alias("features"), "count")
    models = {}
    for seed in range(max_attempts):
        model = KMeans(
            k=k, seed=seed, tol=0.01, weightCol="count", predictionCol="segment"
        ).fit(weighted_points)
        sizes = model.summary.clusterSizes
        empty_clusters = min(k, sum(sizes)) - sum(map(bool, sizes))
        unexplained = model.summary.trainingCost / total_ss
        models[empty_clusters, unexplained] = model
        if not empty_clusters and unexplained <= max_unexplained:
            break
    else:
        empty_clusters, unexplained = min(models)
        details = f"{empty_clusters} segments empty and {unexplained:.0%} of the variance unexplained"
        warnings.warn(
            f"the best of {max_attempts} clusterings leaves {details}", stacklevel=2
        )
    return (
        models[min(models)]
        .transform(profiles.withColumn("features", array_to_vector(features)))
        .drop("features")
    )


def _standardise_features(profiles: DataFrame) -> tuple[Column, float]:
    """Return an array of the non-constant features scaled to mean 0 and variance 1, and the total sum of squares."""
    features = [log("flights"), col("airports") / col("flights"), col("premium_share")]
    moments = [
        struct(avg(value), when(F.min(value) < F.max(value), stddev_pop(value)))
        for value in features
    ]
    row_count, *stats = profiles.agg(count("*"), *moments).first()
    scaled_features = [
        (value - mean) / stddev
        for value, (mean, stddev) in zip(features, stats)
        if stddev
    ]
    return array(*scaled_features), row_count * len(scaled_features)
