"""Category-level metrics and chart series.

The metrics use two different populations, and mixing them up gives plausible but wrong results.
Volume, market size and ratings use all deduplicated reviews (`deduped`). Helpfulness, length and
satisfaction use only reviews above the vote threshold (`features`, from `review_features`).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
)

from aislewise.functions.buckets import (
    BIN_WIDTH,
    LENGTH_LABELS,
    LENGTH_SPLITS,
    bin_center,
)
from aislewise.functions.votes import RATING_THRESHOLD, is_positive, percentage
from aislewise.operators.features import bucketize, label_buckets
from aislewise.schema import CATEGORY_KEY, REVIEWER


def review_count(deduped: DataFrame, by: Sequence[str] = CATEGORY_KEY) -> DataFrame:
    """Count reviews per group, as a proxy for purchase volume."""
    return deduped.groupBy(*by).agg(count("*").alias("review_count"))


def reviewer_count(deduped: DataFrame, by: Sequence[str] = CATEGORY_KEY) -> DataFrame:
    """Count exact distinct non-null reviewers per group, as a proxy for market size."""
    return deduped.groupBy(*by).agg(
        count_distinct("reviewerID").alias("reviewer_count")
    )


def market_size(deduped: DataFrame) -> DataFrame:
    """Count reviews and reviewers per category, plus a grand total row with a null category."""
    per_reviewer = review_count(deduped, by=REVIEWER)
    review_sum = coalesce(F.sum("review_count"), lit(0)).alias("review_count")
    per_category = per_reviewer.groupBy("category").agg(
        review_sum, count("reviewerID").alias("reviewer_count")
    )
    grand_total = per_reviewer.agg(
        review_sum, count_distinct("reviewerID").alias("reviewer_count")
    )
    return per_category.unionByName(grand_total, allowMissingColumns=True)


def rating_distribution(
    deduped: DataFrame, by: Sequence[str] = CATEGORY_KEY
) -> DataFrame:
    """Compute the count and share of each observed rating, including null and out-of-range ones."""
    total = F.sum("review_count").over(Window.partitionBy(*by))
    counts = review_count(deduped, by=[*by, "overall"])
    return counts.withColumn("share", col("review_count") / total)


def ratings_by_frequency(
    deduped: DataFrame, by: Sequence[str] = CATEGORY_KEY
) -> DataFrame:
    """Sort and rank `rating_distribution` by descending count, with lower ratings first on ties."""
    rank_window = Window.partitionBy(*by).orderBy(
        desc("review_count"), asc_nulls_last("overall")
    )
    return (
        rating_distribution(deduped, by)
        .withColumn("position", row_number().over(rank_window).cast("bigint"))
        .orderBy(*by, "position")
    )


def _helpfulness_aggregates() -> list[Column]:
    # Use a mean of ratios, not a ratio of sums, to weight reviews equally regardless of vote count.
    return [
        count("*").alias("review_count"),
        avg("helpfulness").alias("avg_helpfulness"),
    ]


def helpfulness_by_rating(
    features: DataFrame, by: Sequence[str] = CATEGORY_KEY
) -> DataFrame:
    """Compute mean helpfulness for each rating."""
    return features.groupBy(*by, "overall").agg(*_helpfulness_aggregates())


def helpfulness_by_length(
    features: DataFrame,
    by: Sequence[str] = CATEGORY_KEY,
    splits: Sequence[float] = LENGTH_SPLITS,
    labels: Sequence[str] = LENGTH_LABELS,
) -> DataFrame:
    """Compute mean helpfulness for each non-empty length bucket."""
    bucketed = bucketize(features, splits=splits).filter(col("bucket").isNotNull())
    means = label_buckets(
        bucketed.groupBy(*by, "bucket").agg(*_helpfulness_aggregates()), labels
    )
    return means.select(
        *by, "bucket", "bucket_label", "review_count", "avg_helpfulness"
    )


def helpfulness_cube(features: DataFrame) -> DataFrame:
    """Compute mean helpfulness by category, rating and length bucket. Nulls mark subtotals."""
    complete_rows = bucketize(features).dropna(
        subset=["overall", "helpfulness", "bucket"]
    )
    # Pre-aggregate, because the cube expands each input row into eight.
    pre_aggregated = complete_rows.groupBy("category", "overall", "bucket").agg(
        count("*").alias("reviews"), F.sum("helpfulness").alias("helpfulness")
    )
    return pre_aggregated.cube("category", "overall", "bucket").agg(
        F.sum("reviews").alias("review_count"),
        (F.sum("helpfulness") / F.sum("reviews")).alias("avg_helpfulness"),
    )


def mean_word_count(features: DataFrame, by: Sequence[str] = CATEGORY_KEY) -> DataFrame:
    """Compute mean review length in words, ignoring reviews with null text."""
    return features.groupBy(*by).agg(avg("word_count").alias("avg_word_count"))


def word_count_histogram(
    features: DataFrame, width: int = BIN_WIDTH, by: Sequence[str] = CATEGORY_KEY
) -> DataFrame:
    """Count reviews per non-empty length bin, adding the group's mean length as a chart marker."""
    bins = features.groupBy(
        *by, bin_center("word_count", width).alias("bin_center")
    ).agg(count("word_count").alias("review_count"), F.sum("word_count").alias("words"))
    group_window = Window.partitionBy(*by)
    group_mean = F.sum("words").over(group_window) / F.sum("review_count").over(
        group_window
    )
    return (
        bins.filter("review_count > 0")
        .withColumn("avg_word_count", group_mean)
        .drop("words")
    )


def positive_count(
    features: DataFrame,
    by: Sequence[str] = CATEGORY_KEY,
    above: float = RATING_THRESHOLD,
) -> DataFrame:
    """Count reviews rated above the threshold."""
    return satisfaction(features, by, above).select(*by, "positive_count")


def satisfaction(
    features: DataFrame,
    by: Sequence[str] = CATEGORY_KEY,
    above: float = RATING_THRESHOLD,
) -> DataFrame:
    """Compute the percentage of reviews rated above the threshold.

    Unrated reviews are included in the denominator.
    """
    counts = features.groupBy(*by).agg(
        count("*").alias("voted_count"),
        count_if(is_positive(above=above)).alias("positive_count"),
    )
    return counts.withColumn(
        "satisfaction_pct", percentage("positive_count", "voted_count")
    )
