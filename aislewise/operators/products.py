"""Product-level metrics within each category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    coalesce,
    col,
    count,
    date_from_unix_date,
    desc,
    first,
    lit,
    try_divide,
    when,
)

from aislewise.functions.dates import has_time, utc_day
from aislewise.functions.votes import is_positive
from aislewise.operators.dedupe import first_per_key, top_per_key
from aislewise.operators.ordering import with_exclusive_prefix_sums
from aislewise.operators.prepare import filter_complete_keys
from aislewise.operators.scorecard import voted_aggregates
from aislewise.schema import CATEGORY_KEY, PRODUCT


def product_scorecard(enriched: DataFrame) -> DataFrame:
    """Compute volume, mean rating, satisfaction and mean review length per product."""
    return (
        enriched.filter(col("asin").isNotNull())
        .groupBy(*PRODUCT)
        .agg(
            count("*").alias("review_count"),
            avg("overall").alias("avg_rating"),
            *voted_aggregates(),
        )
        .drop("positive_count")
    )


def top_products(deduped: DataFrame, n: int = 10) -> DataFrame:
    """Return each category's `n` most-reviewed products with their cumulative share of volume."""
    counts = (
        filter_complete_keys(deduped)
        .groupingSets([PRODUCT, CATEGORY_KEY], *PRODUCT)
        .agg(count("*").alias("review_count"), avg("overall").alias("avg_rating"))
    )
    # The category subtotal has a null `asin` and always ranks first, which avoids a second pass.
    top_rows = top_per_key(
        counts, CATEGORY_KEY, [desc("review_count"), asc_nulls_first("asin")], n + 1
    )
    running_window = Window.partitionBy("category").orderBy("position")
    category_total = first("review_count").over(running_window)
    return top_rows.select(
        "category",
        (col("position") - 1).alias("position"),
        "asin",
        "review_count",
        (
            (F.sum("review_count").over(running_window) - category_total)
            / category_total
        ).alias("cumulative_share"),
        "avg_rating",
    ).filter("position > 0")


def most_helpful_reviews(voted_reviews: DataFrame) -> DataFrame:
    """Return each product's most helpful 'positive' and 'critical' review, labeled in `side`.

    Ties are broken by most votes, then by lowest `review_id` (the earliest collected).
    """
    labeled_reviews = voted_reviews.dropna(
        subset=["asin", "overall", "helpfulness"]
    ).withColumn("side", when(is_positive(), "positive").otherwise("critical"))
    sort_cols = [desc("helpfulness"), desc("total_votes"), "review_id"]
    return first_per_key(labeled_reviews, [*PRODUCT, "side"], sort_cols)


def review_bursts(
    deduped: DataFrame, min_reviews: int = 5, prior_days: int = 30
) -> DataFrame:
    """Find days on which a product's review count spikes.

    The count must be at least `min_reviews` and exceed the total of the preceding `prior_days`.
    The window runs over daily counts, so even a hot product contributes only one row per day.
    """
    daily_counts = (
        filter_complete_keys(deduped)
        .filter(has_time())
        .groupBy(*PRODUCT, utc_day().alias("day"))
        .agg(count("*").alias("day_count"), avg("overall").alias("avg_rating"))
    )
    lookback_window = (
        Window.partitionBy(*PRODUCT).orderBy("day").rangeBetween(-prior_days, -1)
    )
    return daily_counts.select(
        *PRODUCT,
        date_from_unix_date("day").alias("review_date"),
        "day_count",
        coalesce(F.sum("day_count").over(lookback_window), lit(0)).alias("prior_count"),
        "avg_rating",
    ).filter(
        (col("day_count") >= min_reviews) & (col("day_count") > col("prior_count"))
    )


def product_rating_history(deduped: DataFrame) -> DataFrame:
    """Return each dated, rated review with the count and mean of its product's earlier ratings."""
    rated_reviews = filter_complete_keys(deduped).filter(
        has_time() & col("overall").isNotNull()
    )
    history = with_exclusive_prefix_sums(
        rated_reviews.select("review_id", *PRODUCT, "overall", "unixReviewTime"),
        by=PRODUCT,
        order_by="unixReviewTime",
        amounts={"prior_count": lit(1), "prior_sum": "overall"},
        split_ties_by=["review_id"],
    )
    prior_avg_rating = try_divide("prior_sum", "prior_count").alias("prior_avg_rating")
    return history.select(
        "review_id", *PRODUCT, "overall", "prior_count", prior_avg_rating
    )
