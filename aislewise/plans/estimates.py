"""Approximate queries that trade a small, bounded error for a single scan and minimal shuffle."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators import sketches
from aislewise.plans import inputs
from aislewise.sources.scratch import new_scratch_dir, store


def approx_market_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reviewers per category and year, with totals, from stored sketches only."""
    sketch_df = sketches.reviewer_sketches(inputs.load_archive(spark, data_dir))
    return sketches.market_size_from_sketches(
        store(sketch_df, new_scratch_dir(spark, "sketches"))
    )


def approx_reviewer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the reviewer union and intersection sizes for each pair of categories."""
    return sketches.approx_reviewer_overlap(inputs.load_archive(spark, data_dir))


def approx_word_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate word count percentiles per category and rating."""
    archive = inputs.load_archive(spark, data_dir)
    return sketches.approx_word_count_quantiles(archive, by=["category", "overall"])


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's most frequent tokens without counting its full vocabulary."""
    return sketches.approx_frequent_tokens(inputs.load_archive(spark, data_dir))
