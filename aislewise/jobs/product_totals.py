"""Per-product totals, updated incrementally from batches of new and edited reviews."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, lit, struct, try_divide

from aislewise.functions.votes import is_positive, exceeds_vote_threshold, total_votes
from aislewise.jobs.running_totals import RunningTotals
from aislewise.operators.prepare import filter_complete_keys
from aislewise.schema import REVIEW_KEY, PRODUCT


class ProductTotals:
    """Review, vote and rating totals for each product, stored under `folder`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._running = RunningTotals(spark, folder, key=REVIEW_KEY, by=PRODUCT)

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self._running.ledger.next_version() > 0

    def add_archive(self, reviews: DataFrame) -> None:
        """Apply raw archived reviews, keeping the earliest duplicate until the feed replaces it."""
        earliest_first = bitwise_not("review_id")
        self._apply(reviews, from_feed=False, time=lit(None), number=earliest_first)

    def add_feed(self, batch: DataFrame) -> None:
        """Apply a batch of feed messages; the latest version of a review supersedes the others."""
        review_time = col("unixReviewTime")
        delivery_id = col("delivery_id")
        self._apply(batch, from_feed=True, time=review_time, number=delivery_id)

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._running.totals.read().select(
            *PRODUCT,
            "review_count",
            "voted_count",
            "positive_count",
            try_divide("rating_sum", "rated_count").alias("avg_rating"),
        )

    def _apply(
        self, reviews: DataFrame, from_feed: bool, time: Column, number: Column
    ) -> None:
        rank = struct(
            lit(from_feed).alias("from_feed"),
            time.cast("bigint").alias("time"),
            number.alias("number"),
        )
        has_enough_votes = exceeds_vote_threshold(total_votes())
        amounts = {
            "review_count": lit(1),
            "voted_count": has_enough_votes.cast("int"),
            "positive_count": (has_enough_votes & is_positive()).cast("int"),
            "rated_count": col("overall").isNotNull().cast("int"),
            "rating_sum": col("overall"),
        }
        self._running.apply(filter_complete_keys(reviews), rank, amounts)
