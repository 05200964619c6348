"""Loaders for the review datasets that the queries use as input."""

from pyspark.sql import Column, DataFrame, SparkSession

from aislewise.functions.votes import mask_below_vote_threshold
from aislewise.operators.dedupe import dedupe_reviews
from aislewise.operators.features import (
    helpfulness_ratio,
    add_review_features,
    review_features,
    unpack_votes,
)
from aislewise.operators.prepare import filter_by_votes
from aislewise.sources.dump import unpack_dump
from aislewise.sources.json_lines import Locations
from aislewise.sources.scratch import new_scratch_dir
from aislewise.sources.tables import load_table

# Deduplication keeps the earliest ingested copy of each archived review.
DEDUPE_ORDER = ("review_id",)


def load_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all archived reviews, including duplicates."""
    return load_table(spark, data_dir, "reviews")


def load_deduped_reviews(
    spark: SparkSession, data_dir: str, **derived_columns: Column
) -> DataFrame:
    """Load and deduplicate the archived reviews.

    `derived_columns` are computed before the shuffle, so their source text need not be shuffled.
    """
    return dedupe_reviews(
        load_archive(spark, data_dir).withColumns(derived_columns),
        order_by=DEDUPE_ORDER,
    )


def load_reviews_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated reviews with votes, helpfulness and, above the vote threshold, word count."""
    return dedupe_reviews(
        add_review_features(load_archive(spark, data_dir)), order_by=DEDUPE_ORDER
    )


def load_voted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated reviews above the vote threshold, with word count instead of text."""
    return review_features(load_archive(spark, data_dir), order_by=DEDUPE_ORDER)


def load_voted_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated reviews above the vote threshold, including their text."""
    reviews_df = load_deduped_reviews(
        spark, data_dir, reviewText=mask_below_vote_threshold("reviewText")
    )
    return filter_by_votes(helpfulness_ratio(unpack_votes(reviews_df)))


def unpack_review_files(spark: SparkSession, data_dir: str) -> Locations:
    """Unpack the raw line dump into one JSON Lines location per category."""
    return unpack_dump(
        load_table(spark, data_dir, "review_lines"), new_scratch_dir(spark, "lines")
    )
