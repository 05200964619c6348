"""Approximate metrics from bounded-size sketches, scanning once and shuffling only the sketches."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from aislewise.functions.dates import has_time, utc_year
from aislewise.functions.text import word_count, words
from aislewise.operators.pairs import category_pairs, pair_name_columns
from aislewise.schema import CATEGORY_KEY

# Distinct-count sketches have 2^15 slots, for a standard error of about 0.6%.
SKETCH_LOG_SIZE = 15
# Percentiles have a rank error of at most 1/2,000 of the group size.
PERCENTILE_ACCURACY = 2_000
PERCENTILES = (25, 50, 75, 90, 99)


def _hash_known_reviewers(reviews: DataFrame) -> DataFrame:
    # Hash the IDs because sketches ignore the empty string, which is a valid key here.
    known_reviewers = reviews.filter(col("reviewerID").isNotNull())
    return known_reviewers.withColumn("reviewer", xxhash64("reviewerID"))


def reviewer_sketches(reviews: DataFrame, log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """Build a HyperLogLog `sketch` of reviewers for each category and year."""
    return (
        _hash_known_reviewers(reviews.filter(has_time()))
        .groupBy("category", utc_year().alias("review_year"))
        .agg(hll_sketch_agg("reviewer", log_size).alias("sketch"))
    )


def market_size_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct reviewers per category and year. Nulls mark subtotals and the grand total.

    Sketches for the same category and year are merged, so sketches of new data can be appended.
    """
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("reviewer_estimate")
    group_cols = ["category", "review_year"]
    grouped_estimates = sketches.groupingSets(
        [group_cols, ["category"], ["review_year"]], *group_cols
    ).agg(estimate)
    # Unlike a cube, a global aggregate returns a grand total row even for empty input.
    return grouped_estimates.unionByName(
        sketches.agg(estimate), allowMissingColumns=True
    )


def approx_reviewer_overlap(
    reviews: DataFrame, log_size: int = SKETCH_LOG_SIZE
) -> DataFrame:
    """Estimate reviewer union and intersection sizes per category pair using Theta sketches."""
    category_sketches = (
        _hash_known_reviewers(reviews)
        .groupBy("category")
        .agg(theta_sketch_agg("reviewer", log_size).alias("sketch"))
    )
    union_size = theta_sketch_estimate(theta_union("a.sketch", "b.sketch", log_size))
    intersection_size = theta_sketch_estimate(
        theta_intersection("a.sketch", "b.sketch")
    )
    return category_pairs(category_sketches).select(
        *pair_name_columns(),
        union_size.alias("union_estimate"),
        least(intersection_size, union_size).alias("shared_estimate"),
    )


def approx_word_count_quantiles(
    reviews: DataFrame,
    by: Sequence[str] = CATEGORY_KEY,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = PERCENTILE_ACCURACY,
) -> DataFrame:
    """Estimate word count percentiles per group. Results are observed values, not interpolated."""
    fractions = [percentile / 100 for percentile in percentiles]
    group_quantiles = (
        reviews.filter(col("reviewText").isNotNull())
        .groupBy(*by)
        .agg(
            lit(list(percentiles)).cast("array<bigint>").alias("percent"),
            count("*").alias("review_count"),
            percentile_approx(word_count(), fractions, accuracy).alias("word_count"),
        )
    )
    exploded = group_quantiles.select(
        *by, "review_count", inline(arrays_zip("percent", "word_count"))
    )
    return exploded.select(*by, "percent", "review_count", "word_count")


def approx_frequent_tokens(
    reviews: DataFrame, min_share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find tokens making up at least `min_share` of a category's text with a frequent-items sketch.

    Counts are off by at most `error` times the category's total token count. Every token at or
    above `min_share` is reported, and none below `min_share - 2 * error`.
    """
    if not 0 < 2 * error < min_share:
        raise ValueError("error must be positive and less than half of min_share")
    # A sketch that tracks M items has a count error below 3.5/M of the stream length.
    max_items_tracked = ceil(3.5 / error)
    k = ceil(1 / (min_share - 2 * error))
    top_tokens = call_function(
        "approx_top_k", col("token"), lit(k), lit(max_items_tracked)
    )
    return (
        reviews.select("category", explode(words()).alias("token"))
        .groupBy("category")
        .agg(top_tokens.alias("top"), count("*").alias("total_tokens"))
        .select(
            "category", inline("top").alias("token", "count_estimate"), "total_tokens"
        )
        .filter(col("count_estimate") >= (min_share - error) * col("total_tokens"))
    )
