"""Split reviews into training and test sets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, max_by, struct

from aislewise.functions.dates import utc_year
from aislewise.sources.scratch import stage

TEST_FROM_YEAR = 2023
MIN_REVIEWS = 5


def written_before(year: int) -> Column:
    """Return whether the review was written before `year`, or false if it has no timestamp."""
    return (utc_year() < year).eqNullSafe(True)


def hold_out_latest(
    reviews: DataFrame, min_reviews: int = MIN_REVIEWS
) -> tuple[DataFrame, DataFrame]:
    """Return (train, test), holding out the latest review of reviewers with `min_reviews` or more."""
    reviews = stage(reviews)
    latest_review = max_by(
        struct(*reviews.columns), struct("unixReviewTime", "review_id")
    )
    held_out = stage(
        reviews.groupBy("reviewerID")
        .agg(count("*").alias("reviews"), latest_review.alias("latest"))
        .filter(col("reviews") >= min_reviews)
        .select("latest.*")
    )
    return (
        reviews.join(held_out.select("review_id"), "review_id", "left_anti"),
        held_out,
    )
