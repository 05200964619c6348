"""Deduplication and top-N selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_last, row_number, struct

from aislewise.functions import ColumnOrName
from aislewise.schema import REVIEW_KEY


def _row_number_per_key(key: Sequence[str], order_by: Sequence[ColumnOrName]) -> Column:
    # Spark sorts fastest when the leading column has high cardinality, so put category last.
    partition_cols = sorted(key, key=lambda name: name == "category")
    return row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))


def top_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based `position` column.

    Spark applies the limit both before and after the shuffle (for `n` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so each task shuffles at most `n` rows per
    key, regardless of skew.
    """
    position = _row_number_per_key(key, order_by)
    top_rows = df.withColumn("_position", position).filter(col("_position") <= n)
    return top_rows.withColumn("position", col("_position").cast("bigint")).drop(
        "_position"
    )


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key, treating null keys as equal.

    As in `top_per_key`, the limit is also applied before the shuffle.
    """
    position = _row_number_per_key(key, order_by)
    return (
        df.withColumn("_position", position).filter("_position = 1").drop("_position")
    )


def sum_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Group by `key` and sum all other columns."""
    sums = (F.sum(name).alias(name) for name in df.columns if name not in key)
    return df.groupBy(*key).agg(*sums)


def dedupe_reviews(
    reviews: DataFrame,
    key: Sequence[str] = REVIEW_KEY,
    order_by: Sequence[ColumnOrName] | None = None,
) -> DataFrame:
    """Deduplicate reviews by category, reviewer and product, keeping the first by `order_by`.

    The default ordering uses all non-key columns, which makes the result independent of
    partitioning but shuffles every column. Pass a narrow sort key, such as an ID, if available.
    """
    if order_by is None:
        order_by = [name for name in reviews.columns if name not in key] or key
    return first_per_key(reviews, key, order_by)


def dedupe_with_counts(
    reviews: DataFrame, key: Sequence[str] = REVIEW_KEY
) -> DataFrame:
    """Deduplicate in the default `dedupe_reviews` order and add each key's row count as `copies`."""
    value_cols = [name for name in reviews.columns if name not in key]
    return (
        reviews.groupBy(*key)
        .agg(F.min(struct(*value_cols)).alias("_kept"), count("*").alias("copies"))
        .select(*key, "_kept.*", "copies")
    )


def get_latest_versions(feed: DataFrame) -> DataFrame:
    """Return each review's latest version by review time (nulls are oldest), then delivery ID."""
    return first_per_key(
        feed, REVIEW_KEY, [desc_nulls_last("unixReviewTime"), desc("delivery_id")]
    )


def get_latest_readings(
    readings: DataFrame, key: Sequence[str] = REVIEW_KEY
) -> DataFrame:
    """Return the latest vote reading per key by `read_at`, breaking ties on `reading_id`."""
    return first_per_key(readings, key, [desc("read_at"), desc("reading_id")])
