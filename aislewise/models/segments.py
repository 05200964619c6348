"""Customer segmentation by review count, average rating and review length.

Uses k-means with k-means++ initialisation (Arthur and Vassilvitskii, 2007). Sampling hashes the
reviewer keys and means use decimal sums, so neither depends on how the rows are partitioned. Each
iteration is a single aggregation that returns one row per centroid.
"""

from math import dist

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    ln,
    log,
    log1p,
    max_by,
    shiftrightunsigned,
    stddev_pop,
    struct,
    try_divide,
    xxhash64,
)

from aislewise.functions.sampling import SAMPLE_SEED
from aislewise.sources.scratch import stage

MAX_ITERATIONS = 100
# The fit has converged when no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01
# A feature whose standard deviation is at most this is constant up to floating-point error.
_ZERO_VARIANCE_TOLERANCE = 1e-12
_FEATURE_COLUMNS = ("activity", "generosity", "length")

Centroids = list[list[float]]


def reviewer_segments(
    reviews: DataFrame, num_segments: int = 5, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return each reviewer's statistics and k-means `segment`, numbered from 0 by descending size.

    Expects deduplicated reviews with a `text_length` column.
    """
    reviewers = stage(
        reviews.dropna(subset=["reviewerID", "overall"])
        .groupBy("reviewerID")
        .agg(
            count("*").alias("review_count"),
            avg("overall").alias("avg_rating"),
            avg(coalesce("text_length", lit(0))).alias("avg_length"),
        )
    )
    features = [log("review_count"), col("avg_rating"), log1p("avg_length")]
    moments = [struct(avg(feature), stddev_pop(feature)) for feature in features]
    reviewer_count, *feature_stats = reviewers.agg(count("*"), *moments).first()
    if reviewer_count == 0:
        return reviewers.withColumn("segment", lit(0).cast("bigint"))

    standardised = [
        (feature - mean) / stddev if stddev > _ZERO_VARIANCE_TOLERANCE else lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats)
    ]
    points = reviewers.withColumns(dict(zip(_FEATURE_COLUMNS, standardised)))
    means = array(
        *(
            avg(col(name).cast("decimal(15, 6)")).cast("double")
            for name in _FEATURE_COLUMNS
        )
    )
    next_centroids = _init_centroids(points, num_segments, seed)
    for _ in range(MAX_ITERATIONS):
        centroids = next_centroids
        cluster = _nearest_centroid(centroids)["number"]
        clusters = sorted(points.groupBy(cluster).agg(count("*"), means).collect())
        next_centroids = [mean for _, _, mean in clusters]
        if all(
            dist(centroids[cluster_id], mean) <= TOLERANCE
            for cluster_id, _, mean in clusters
        ):
            break
    ids_by_size = [
        cluster_id for cluster_id, _, _ in sorted(clusters, key=lambda row: -row[1])
    ]
    segment = array_position(lit(ids_by_size), cluster) - 1
    return points.select(*reviewers.columns, segment.alias("segment"))


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the nearest centroid's squared `distance` and its index, `number`."""
    distances = (
        " + ".join(f"pow({a} - ({c!r}D), 2)" for a, c in zip(_FEATURE_COLUMNS, coords))
        for coords in centroids
    )
    structs = (
        f"struct({distance} AS distance, {i} AS number)"
        for i, distance in enumerate(distances)
    )
    return expr(f"array_min(array({', '.join(structs)}))")


def _init_centroids(points: DataFrame, k: int, seed: int) -> Centroids:
    """Sample up to `k` distinct points, weighted by squared distance to the nearest earlier sample."""
    centroids: Centroids = []
    for i in range(k):
        weight = _nearest_centroid(centroids)["distance"] if centroids else lit(1.0)
        key_hash = xxhash64(lit(seed + i), "reviewerID")
        uniform = (shiftrightunsigned(key_hash, 11) + 1) / 2**53
        sampled_point = max_by(
            array(*_FEATURE_COLUMNS), try_divide(ln(uniform), weight)
        )
        if (centroid := points.agg(sampled_point).first()[0]) is None:
            break
        centroids.append(centroid)
    return centroids
