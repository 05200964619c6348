"""Data quality checks for duplicates, missing values, invalid values and cross-posted text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    lower,
    min_by,
    nullif,
    size,
    struct,
    trim,
    when,
)

from aislewise.functions import ColumnOrName
from aislewise.functions.dates import has_time
from aislewise.functions.text import fingerprint, is_blank
from aislewise.functions.votes import (
    helpful_votes,
    is_positive,
    exceeds_vote_threshold,
    percentage,
    total_votes,
)
from aislewise.operators.dedupe import dedupe_reviews
from aislewise.operators.prepare import filter_complete_keys
from aislewise.schema import CATEGORY_KEY, REVIEW_KEY, REVIEWER


def duplicate_count_aggregates(count_col: ColumnOrName = "copies") -> list[Column]:
    """Return aggregates for the row counts before and after deduplication, given per-key counts."""
    rows_before = coalesce(F.sum(count_col), lit(0))
    rows_after = count("*")
    return [
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        (rows_before - rows_after).alias("duplicates"),
    ]


def duplicate_audit(
    reviews: DataFrame,
    by: Sequence[str] = CATEGORY_KEY,
    key: Sequence[str] = REVIEW_KEY,
) -> DataFrame:
    """Count rows before and after deduplication, in a single scan of the key columns."""
    key_counts = reviews.groupBy(*dict.fromkeys([*by, *key])).count()
    return key_counts.groupBy(*by).agg(*duplicate_count_aggregates("count"))


def missing_audit(
    deduped: DataFrame,
    cols: Sequence[str] = ("helpful",),
    by: Sequence[str] = CATEGORY_KEY,
) -> DataFrame:
    """Count the nulls in each column. Empty strings and short arrays do not count as missing."""
    null_counts = [
        struct(
            lit(name).alias("column_name"),
            count_if(col(name).isNull()).alias("missing_count"),
        )
        for name in cols
    ]
    audited = deduped.groupBy(*by).agg(array(*null_counts).alias("counts"))
    return audited.select(*by, inline("counts"))


def has_missing_key() -> Column:
    """Return whether `reviewerID` or `asin` is null or empty."""
    has_keys = (col("reviewerID") != "") & (col("asin") != "")
    return ~has_keys.eqNullSafe(True)


def has_vote_pair() -> Column:
    """Return whether `helpful` contains exactly two numbers."""
    return (
        helpful_votes().isNotNull() & total_votes().isNotNull() & (size("helpful") == 2)
    )


def has_valid_votes() -> Column:
    """Return whether `helpful` is a pair with helpful votes between 0 and the total."""
    return has_vote_pair() & helpful_votes().between(0, total_votes())


def value_audit(reviews: DataFrame, by: Sequence[str] = CATEGORY_KEY) -> DataFrame:
    """Report the count, share and first ID of the raw reviews that fail each validation check."""
    checks = {
        "missing_key": has_missing_key(),
        "bad_rating": col("overall").isNull() | ~col("overall").isin(1, 2, 3, 4, 5),
        "bad_vote_pair": ~has_vote_pair(),
        "impossible_votes": has_vote_pair() & ~has_valid_votes(),
        "blank_text": col("reviewText").isNull() | is_blank("reviewText"),
    }
    findings = [
        struct(
            lit(name).alias("check_name"),
            count_if(name).alias("failed_count"),
            (count_if(name) / count("*")).alias("failed_share"),
            F.min(when(col(name), col("review_id"))).alias("first_review_id"),
        )
        for name in checks
    ]
    audited = (
        reviews.withColumns(checks).groupBy(*by).agg(array(*findings).alias("findings"))
    )
    return audited.select(*by, inline("findings"))


def duplicate_conflicts(reviews: DataFrame) -> DataFrame:
    """Find keys with conflicting duplicates, and flag whether the row kept affects satisfaction."""
    versions = reviews.groupBy(
        *REVIEW_KEY, "overall", "helpful", fingerprint().alias("text")
    ).agg(F.min("review_id").alias("review_id"), count("*").alias("copies"))
    # Each version's effect on satisfaction: 0 = excluded, 1 = negative, 2 = positive.
    effect = (
        when(~exceeds_vote_threshold(total_votes()), 0)
        .when(~is_positive(), 1)
        .otherwise(2)
    )
    key_stats = versions.groupBy(*REVIEW_KEY).agg(
        F.min("review_id").alias("kept_review_id"),
        F.sum("copies").alias("row_count"),
        count("*").alias("version_count"),
        (F.min(effect) != F.max(effect)).alias("changes_satisfaction"),
    )
    return key_stats.filter("version_count > 1").select(
        "kept_review_id",
        *REVIEW_KEY,
        "row_count",
        "version_count",
        "changes_satisfaction"
    )


def crossposted_reviews(reviews: DataFrame) -> DataFrame:
    """Find texts that a reviewer posted with the same timestamp on several products in a category.

    Expects raw reviews, so that each text is reduced to its fingerprint before any shuffle.
    """
    text_fingerprint = fingerprint(nullif("reviewText", lit("")))
    fingerprinted = filter_complete_keys(reviews).withColumn("text", text_fingerprint)
    deduped = dedupe_reviews(fingerprinted, order_by=["review_id"])
    postings = (
        deduped.filter(col("text").isNotNull() & has_time())
        .groupBy(*REVIEWER, "unixReviewTime", "text")
        .agg(
            F.min("review_id").alias("first_review_id"),
            min_by("asin", "review_id").alias("first_asin"),
            count("*").alias("product_count"),
        )
    )
    return postings.filter("product_count > 1").select(
        "first_review_id", *REVIEWER, "first_asin", "product_count"
    )


def key_variant_audit(reviews: DataFrame) -> DataFrame:
    """Measure how much keys that differ only in case or surrounding spaces inflate distinct counts.

    Keys are compared exactly everywhere else, so "u1 " and "U1" count as two customers.
    """
    distinct_keys = (
        reviews.unpivot("category", ["reviewerID", "asin"], "column_name", "key")
        .filter(col("key").isNotNull())
        .distinct()
    )
    counts = distinct_keys.groupBy("category", "column_name").agg(
        count("*").alias("exact_count"),
        count_distinct(lower(trim("key"))).alias("folded_count"),
    )
    overcount = col("exact_count") - col("folded_count")
    return counts.withColumn("inflation_pct", percentage(overcount, "folded_count"))
