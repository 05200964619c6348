"""Category scorecards, rankings and the market-entry recommendation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from aislewise.functions import ColumnOrName
from aislewise.functions.dates import has_time, utc_year
from aislewise.functions.votes import (
    VOTE_THRESHOLD,
    is_positive,
    exceeds_vote_threshold,
    percentage,
)
from aislewise.operators.features import dedupe_with_features
from aislewise.schema import CATEGORY_KEY

SWEEP_THRESHOLDS = (None, 0, 5, 10, 20, 50, 100)

_RANK_METRICS = {
    "volume_rank": "review_count",
    "market_rank": "reviewer_count",
    "satisfaction_rank": "satisfaction_pct",
    "length_rank": "avg_word_count",
}
# Sales volume takes priority; satisfaction only breaks ties between categories of the same size.
_RECOMMENDATION_METRICS = ("review_count", "reviewer_count", "satisfaction_pct")


def voted_aggregates() -> list[Column]:
    """Return aggregates over the `add_review_features` rows that exceed the vote threshold."""
    voted_count = count_if("voted")
    positive_count = count_if(col("voted") & is_positive())
    return [
        voted_count.alias("voted_count"),
        positive_count.alias("positive_count"),
        percentage(positive_count, voted_count).alias("satisfaction_pct"),
        avg("word_count").alias("avg_word_count"),
    ]


def compute_summary_metrics(
    enriched: DataFrame, by: Sequence[ColumnOrName] = CATEGORY_KEY
) -> DataFrame:
    """Compute volume, market size, satisfaction and mean review length per group.

    Expects deduplicated reviews with the columns from `add_review_features`.
    """
    return enriched.groupBy(*by).agg(
        count("*").alias("review_count"),
        count_distinct("reviewerID").alias("reviewer_count"),
        *voted_aggregates(),
    )


def category_scorecard(
    reviews: DataFrame,
    order_by: Sequence[ColumnOrName] | None = None,
    more_than: int = VOTE_THRESHOLD,
) -> DataFrame:
    """Compute each category's summary metrics from raw reviews in a single scan."""
    return compute_summary_metrics(dedupe_with_features(reviews, more_than, order_by))


def with_recommendation(scorecard: DataFrame) -> DataFrame:
    """Add `recommended`, true for the top category by volume, market size, satisfaction, then name."""
    rank_window = Window.orderBy(
        *map(desc_nulls_last, _RECOMMENDATION_METRICS), "category"
    )
    return scorecard.withColumn("recommended", row_number().over(rank_window) == 1)


def category_recommendation(scorecard: DataFrame) -> DataFrame:
    """Rank categories on each of the four metrics, nulls last, and flag the recommended one."""
    rank_cols = [
        F.rank()
        .over(Window.orderBy(desc_nulls_last(metric)))
        .cast("bigint")
        .alias(rank_name)
        for rank_name, metric in _RANK_METRICS.items()
    ]
    return with_recommendation(scorecard).select("category", *rank_cols, "recommended")


def yearly_scorecard(enriched: DataFrame) -> DataFrame:
    """Compute the scorecard per calendar year, with volume share and year-over-year growth."""
    yearly_metrics = compute_summary_metrics(
        enriched.filter(has_time()), by=["category", utc_year().alias("review_year")]
    )
    volume = col("review_count")
    year_total = F.sum(volume).over(Window.partitionBy("review_year"))
    prior_year_volume = F.sum(volume).over(
        Window.partitionBy("category").orderBy("review_year").rangeBetween(-1, -1)
    )
    return yearly_metrics.select(
        "category",
        "review_year",
        "review_count",
        "reviewer_count",
        "satisfaction_pct",
        (volume / year_total).alias("volume_share"),
        percentage(volume - prior_year_volume, prior_year_volume).alias("growth_pct"),
    )


def vote_threshold_sweep(
    enriched: DataFrame, thresholds: Sequence[int | None] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Compute satisfaction and its rank at each vote threshold in a single pass.

    A threshold of None includes every review.
    """

    def count_at_threshold(more_than: int | None) -> Column:
        is_included = (
            lit(True)
            if more_than is None
            else exceeds_vote_threshold(more_than=more_than)
        )
        return struct(
            lit(more_than).cast("bigint").alias("more_than"),
            count_if(is_included).alias("review_count"),
            count_if(is_included & is_positive()).alias("positive_count"),
        )

    rank = F.rank().over(
        Window.partitionBy("more_than").orderBy(desc_nulls_last("satisfaction_pct"))
    )
    return (
        enriched.groupBy("category")
        .agg(array(*map(count_at_threshold, thresholds)).alias("populations"))
        .select("category", inline("populations"))
        .withColumn("satisfaction_pct", percentage("positive_count", "review_count"))
        .withColumn(
            "satisfaction_rank", when(col("review_count") > 0, rank.cast("bigint"))
        )
    )
