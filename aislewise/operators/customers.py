"""Customer-level behaviour metrics across categories."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    isnotnull,
    lag,
    min_by,
    struct,
    try_divide,
    when,
)

from aislewise.functions.dates import SECONDS_PER_DAY, has_time, utc_date, utc_year
from aislewise.functions.votes import is_positive
from aislewise.operators.ordering import with_previous
from aislewise.operators.prepare import filter_complete_keys
from aislewise.operators.skew import salted_join
from aislewise.schema import REVIEW_KEY, PRODUCT, REVIEWER
from aislewise.sources.scratch import stage

SESSION_GAP_SECONDS = 1_800


def reviewer_profiles(reviews: DataFrame) -> DataFrame:
    """Return one row per customer: activity, main category, ratings, helpfulness and active dates."""
    helpfulness = when(col("voted"), col("helpfulness"))
    date = when(has_time(), utc_date())
    per_category = (
        reviews.filter(col("reviewerID").isNotNull())
        .groupBy(*REVIEWER)
        .agg(
            count("*").alias("reviews"),
            F.sum("overall").alias("rating_sum"),
            count("overall").alias("ratings"),
            count_if("voted").alias("voted"),
            F.sum(helpfulness).alias("ratio_sum"),
            count(helpfulness).alias("ratios"),
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
        )
    )
    return per_category.groupBy("reviewerID").agg(
        F.sum("reviews").alias("review_count"),
        count("*").alias("category_count"),
        min_by("category", struct(-col("reviews"), "category")).alias("main_category"),
        try_divide(F.sum("rating_sum"), F.sum("ratings")).alias("avg_rating"),
        F.sum("voted").alias("voted_count"),
        try_divide(F.sum("ratio_sum"), F.sum("ratios")).alias("avg_helpfulness"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def next_purchase_flow(deduped: DataFrame) -> DataFrame:
    """Count category transitions between each customer's consecutive reviews, with share and mean gap."""
    purchases = deduped.filter(has_time() & col("reviewerID").isNotNull()).select(
        "reviewerID", "unixReviewTime", "review_id", "category"
    )
    transitions = with_previous(
        purchases,
        by=["reviewerID"],
        order_by=["unixReviewTime", "review_id"],
        columns=["category", "unixReviewTime"],
    ).filter(col("previous").isNotNull())
    gap = col("unixReviewTime") - col("previous.unixReviewTime")
    flows = transitions.groupBy(
        col("previous.category").alias("from_category"),
        col("category").alias("to_category"),
    ).agg(
        count("*").alias("move_count"),
        (avg(gap) / SECONDS_PER_DAY).alias("avg_gap_days"),
    )
    total_outgoing = F.sum("move_count").over(Window.partitionBy("from_category"))
    share = (col("move_count") / total_outgoing).alias("share")
    return flows.select(
        "from_category", "to_category", "move_count", share, "avg_gap_days"
    )


def first_purchase_effect(
    deduped: DataFrame, days: int = 365, before_year: int = 2024
) -> DataFrame:
    """Compare repeat purchases within `days` of a positive or negative first review, per category.

    Customers are stratified by the product and year of their first review. Only strata with both
    cohorts are included, and both means weight each stratum by its total customers. Customers are
    excluded if their first review is unrated, or is from `before_year` or later, which leaves too
    short an observation window.
    """
    review_time = col("unixReviewTime")
    is_satisfied = is_positive()
    purchases = col("purchases")
    timestamped = filter_complete_keys(deduped).filter(has_time())
    reviews = stage(
        timestamped.select(*REVIEW_KEY, "unixReviewTime", "review_id", "overall")
    )
    first_review = F.min(
        struct(review_time.alias("began"), "review_id", "asin", "overall")
    )
    customers = (
        reviews.groupBy(*REVIEWER)
        .agg(first_review.alias("first"))
        .select(*REVIEWER, "first.began", "first.asin", "first.overall")
        .filter(isnotnull("overall") & (utc_year("began") < before_year))
    )
    cohorts = {"happy": is_satisfied, "unhappy": ~is_satisfied}
    strata = (
        salted_join(reviews.drop("asin", "overall"), customers, REVIEWER)
        .groupBy(*customers.columns)
        .agg(
            count_if(
                (review_time - col("began")).between(1, days * SECONDS_PER_DAY)
            ).alias("purchases")
        )
        .groupBy(*PRODUCT, utc_year("began"))
        .agg(
            *(
                count_if(condition).alias(f"{cohort}_customers")
                for cohort, condition in cohorts.items()
            ),
            *(
                avg(when(condition, purchases)).alias(f"{cohort}_mean")
                for cohort, condition in cohorts.items()
            ),
        )
        .filter("happy_customers > 0 AND unhappy_customers > 0")
    )
    stratum_size = expr("happy_customers + unhappy_customers")
    means = {
        cohort: F.sum(stratum_size * col(f"{cohort}_mean")) / F.sum(stratum_size)
        for cohort in cohorts
    }
    return strata.groupBy("category").agg(
        count("*").alias("group_count"),
        *(
            F.sum(f"{cohort}_customers").alias(f"{cohort}_customers")
            for cohort in cohorts
        ),
        *(mean.alias(f"{cohort}_purchases") for cohort, mean in means.items()),
    )


def reviewer_sessions(
    messages: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Group each customer's timestamped messages into sessions, split at gaps over `gap_seconds`.

    Messages in the same `gap_seconds`-wide time bucket always share a session, so sessions are built
    from buckets. A customer's window partition then has at most one row per bucket, regardless of
    message volume.
    """
    review_time = col("unixReviewTime")
    bucketed = messages.withColumn("slot", floor(review_time / gap_seconds))
    buckets = bucketed.groupBy("reviewerID", "slot").agg(
        F.min(review_time).alias("first"), F.max(review_time).alias("last")
    )
    reviewer_window = Window.partitionBy("reviewerID").orderBy("slot")
    gap = col("first") - lag("last").over(reviewer_window)
    session_starts = buckets.withColumn(
        "opening", when(gap.isNull() | (gap > gap_seconds), col("first"))
    ).select(
        "reviewerID", "slot", F.max("opening").over(reviewer_window).alias("start_time")
    )
    return (
        salted_join(bucketed, session_starts, ["reviewerID", "slot"])
        .groupBy("reviewerID", "start_time")
        .agg(
            F.max(review_time).alias("end_time"),
            count("*").alias("message_count"),
            count_distinct("asin").alias("product_count"),
            count_distinct("category").alias("category_count"),
        )
    )
