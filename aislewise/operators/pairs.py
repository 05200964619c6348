"""Helpers for pairwise category comparisons.

Pairs are generated after aggregation, from arrays with one element per category. The array size is
bounded by the number of categories and does not grow with data volume.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    posexplode,
    sort_array,
    struct,
)


def collect_sorted_categories(*metric_cols: str) -> Column:
    """Collect rows into a struct array sorted by category. Expects at most one row per category."""
    return sort_array(collect_list(struct("category", *metric_cols))).alias(
        "categories"
    )


def explode_pairs(df: DataFrame) -> DataFrame:
    """Explode the sorted `categories` array into one row per element pair, with `a` before `b`."""
    exploded = df.select("*", posexplode("categories").alias("_earlier", "b"))
    preceding_element = explode(F.slice("categories", 1, col("_earlier")))
    return exploded.withColumn("a", preceding_element).drop("categories", "_earlier")


def category_pairs(per_category: DataFrame) -> DataFrame:
    """Return every unordered pair of rows in a per-category table, as structs `a` and `b`."""
    metric_cols = [name for name in per_category.columns if name != "category"]
    return explode_pairs(per_category.agg(collect_sorted_categories(*metric_cols)))


def pair_name_columns() -> list[Column]:
    """Return the `category_a` and `category_b` columns from the structs `a` and `b`."""
    return [
        col("a.category").alias("category_a"),
        col("b.category").alias("category_b"),
    ]
