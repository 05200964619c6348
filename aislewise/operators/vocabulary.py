"""Token statistics for review text.

Token counts are partially aggregated before the shuffle, so common words do not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    broadcast,
    col,
    concat,
    count_if,
    explode,
    posexplode_outer,
    when,
)

from aislewise.functions.text import words
from aislewise.functions.votes import is_positive
from aislewise.operators.dedupe import top_per_key


def token_frequencies(deduped: DataFrame) -> DataFrame:
    """Count each token's occurrences and the reviews that contain it, per category."""
    tokenized = deduped.select("category", words().alias("words"))
    # Append each review's distinct tokens to its full token list, so both counts are plain sums
    # and no (review, token) pairs have to be shuffled for a distinct count.
    exploded = tokenized.select(
        "category",
        array_size("words").alias("length"),
        concat("words", array_distinct("words")).alias("entries"),
    ).select("category", "length", posexplode_outer("entries").alias("index", "token"))
    is_occurrence = col("index") < col("length")
    return (
        exploded.filter(col("token").isNotNull())
        .groupBy("category", "token")
        .agg(
            count_if(is_occurrence).alias("token_count"),
            count_if(~is_occurrence).alias("review_count"),
        )
    )


def praise_complaint_terms(deduped: DataFrame, n: int = 20) -> DataFrame:
    """Return the top `n` distinguishing tokens of positive and of critical reviews per category.

    `gap` is the share of positive reviews containing the token minus the share of critical reviews
    containing it.
    """
    rated = deduped.dropna(subset=["overall", "reviewText"])
    positive = count_if(is_positive())
    critical = count_if(~is_positive())
    totals = rated.groupBy("category").agg(
        positive.alias("positives"), critical.alias("criticals")
    )
    token_counts = (
        rated.select(
            "category", "overall", explode(array_distinct(words())).alias("token")
        )
        .groupBy("category", "token")
        .agg(positive.alias("positive_reviews"), critical.alias("critical_reviews"))
    )

    def multiply(left: str, right: str) -> Column:
        return col(left).cast("decimal(18,0)") * col(right).cast("decimal(18,0)")

    # Rank by the gap's integer numerator so that equal gaps tie exactly.
    numerator = multiply("positive_reviews", "criticals") - multiply(
        "critical_reviews", "positives"
    )
    scored = (
        token_counts.join(broadcast(totals), "category")
        .withColumn("lead", numerator)
        .filter(col("lead") != 0)
        .withColumn("side", when(col("lead") > 0, "praise").otherwise("complaint"))
    )
    gap = col("lead").cast("double") / multiply("positives", "criticals").cast("double")
    return top_per_key(
        scored, ["category", "side"], [F.abs("lead").desc(), "token"], n
    ).select(
        "category",
        "side",
        "position",
        "token",
        "positive_reviews",
        "critical_reviews",
        gap.alias("gap"),
    )
