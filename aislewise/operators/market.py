"""Market metrics per category: growth, overlap, concentration and retention."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    nullif,
    posexplode,
    product,
    sort_array,
    struct,
    when,
)

from aislewise.functions.dates import (
    has_time,
    month_number,
    month_start,
    utc_day,
    utc_year,
)
from aislewise.operators.dedupe import top_per_key
from aislewise.operators.pairs import (
    collect_sorted_categories,
    category_pairs,
    explode_pairs,
    pair_name_columns,
)
from aislewise.operators.prepare import filter_complete_keys
from aislewise.schema import REVIEWER

HORIZON_DAYS = (30, 90, 180, 365, 730)

# Floating-point tolerance for treating two mean ratings as equal.
_RATING_TOLERANCE = 1e-9


def _collect_active_periods(deduped: DataFrame, period: Column) -> DataFrame:
    """Collect the sorted, distinct active `periods` per category and reviewer.

    The array size is bounded by the number of calendar periods in the data.
    """
    dated_reviews = deduped.filter(has_time() & col("reviewerID").isNotNull())
    return dated_reviews.groupBy(*REVIEWER).agg(
        sort_array(collect_set(period)).alias("periods")
    )


def rolling_market_size(deduped: DataFrame, months: int = 12) -> DataFrame:
    """Count exact distinct reviewers per month, over the trailing `months`, and cumulatively.

    Each active month opens an interval that ends at the reviewer's next active month or after
    `months`, whichever is earlier. A reviewer's intervals never overlap, so a running sum of start
    (+1) and end (-1) events gives the distinct count.
    """
    active_months = _collect_active_periods(deduped, month_number()).select(
        "category", "periods", posexplode("periods").alias("index", "month")
    )
    interval_end = least(col("month") + months, get("periods", col("index") + 1))

    def make_event(month: Column, delta: int, is_first: Column) -> Column:
        return struct(
            month.alias("month"), lit(delta).alias("change"), is_first.alias("first")
        )

    events = array(
        make_event(col("month"), 1, col("index") == 0),
        make_event(interval_end, -1, lit(False)),
    )
    monthly_counts = (
        active_months.select("category", inline(events))
        .groupBy("category", "month")
        .agg(
            count_if(col("change") > 0).alias("month_reviewers"),
            F.sum("change").alias("change"),
            count_if("first").alias("newcomers"),
        )
    )
    running_window = Window.partitionBy("category").orderBy("month")
    return monthly_counts.select(
        "category",
        month_start("month").alias("month_start"),
        "month_reviewers",
        F.sum("change").over(running_window).alias("trailing_reviewers"),
        F.sum("newcomers").over(running_window).alias("total_reviewers"),
    ).filter("month_reviewers > 0")


def cohort_retention(deduped: DataFrame) -> DataFrame:
    """Compute yearly retention per category, with cohorts defined by the year of first review."""
    active_years = _collect_active_periods(deduped, utc_year()).select(
        "category",
        get("periods", 0).alias("cohort_year"),
        explode("periods").alias("year"),
    )
    cohort_counts = active_years.groupBy(
        "category",
        "cohort_year",
        (col("year") - col("cohort_year")).alias("years_since"),
    ).agg(count("*").alias("active_reviewers"))
    cohort_size = F.max("active_reviewers").over(
        Window.partitionBy("category", "cohort_year")
    )
    return cohort_counts.withColumn("retention", col("active_reviewers") / cohort_size)


def repeat_purchase_curve(
    deduped: DataFrame, horizons: Sequence[int] = HORIZON_DAYS
) -> DataFrame:
    """Estimate the share of a category's customers who buy again on a later day, per horizon.

    Recent customers have had little time to return, which would bias a growing category's rate
    downward. The Kaplan-Meier estimator corrects for this by right-censoring customers at the last
    date in the dataset. Each window partition has one row per distinct duration in days.
    """
    dated_reviews = deduped.filter(has_time() & col("reviewerID").isNotNull())
    active_days = dated_reviews.select(*REVIEWER, utc_day().alias("day")).distinct()
    customers = (
        top_per_key(active_days, REVIEWER, ["day"], 2)
        .groupBy(*REVIEWER)
        .agg(
            F.min("day").alias("first"),
            nullif(F.max("day"), F.min("day")).alias("second"),
        )
    )
    observation_end = coalesce("second", active_days.agg(F.max("day")).scalar())
    duration_counts = (
        customers.withColumn("wait", observation_end - col("first"))
        .groupBy("category", "wait")
        .agg(count("*").alias("customers"), count("second").alias("returns"))
    )
    at_risk = F.sum("customers").over(
        Window.partitionBy("category").orderBy(desc("wait"))
    )
    repeat_count = when(col("wait") <= col("within_days"), col("returns")).otherwise(0)
    return (
        duration_counts.withColumn("waiting", at_risk)
        .withColumn("within_days", explode(lit(list(horizons)).cast("array<bigint>")))
        .groupBy("category", "within_days")
        .agg(
            F.sum("customers").alias("reviewer_count"),
            F.sum(repeat_count).alias("returned_count"),
            (100 * (1 - product(1 - repeat_count / col("waiting")))).alias(
                "return_pct"
            ),
        )
    )


def reviewer_overlap(reviews: DataFrame) -> DataFrame:
    """Compute the shared reviewer count and Jaccard index for each pair of categories.

    Reviewers are pre-aggregated by their set of categories, so pairs are generated once per
    distinct set rather than once per reviewer.
    """
    category_sets = (
        reviews.filter(col("reviewerID").isNotNull())
        .groupBy("reviewerID")
        .agg(sort_array(collect_set("category")).alias("categories"))
        .groupBy("categories")
        .count()
    )
    market_sizes = (
        category_sets.select(explode("categories").alias("category"), "count")
        .groupBy("category")
        .agg(F.sum("count").alias("reviewers"))
    )
    shared_counts = (
        explode_pairs(category_sets)
        .groupBy(col("a").alias("category_a"), col("b").alias("category_b"))
        .agg(F.sum("count").alias("shared_reviewers"))
    )
    pairs = category_pairs(market_sizes).select(
        *pair_name_columns(),
        col("a.reviewers").alias("reviewers_a"),
        col("b.reviewers").alias("reviewers_b"),
    )
    union_size = col("reviewers_a") + col("reviewers_b") - col("shared_reviewers")
    return (
        pairs.join(shared_counts, ["category_a", "category_b"], "left")
        .fillna(0, ["shared_reviewers"])
        .withColumn("jaccard", col("shared_reviewers") / union_size)
    )


def shared_reviewer_ratings(deduped: DataFrame) -> DataFrame:
    """Compare shared reviewers' mean ratings per category pair, weighting reviewers equally."""
    mean_ratings = (
        deduped.dropna(subset=["reviewerID", "overall"])
        .groupBy(*REVIEWER)
        .agg(avg("overall").alias("rating"))
    )
    rating_diff = col("a.rating") - col("b.rating")
    return (
        explode_pairs(
            mean_ratings.groupBy("reviewerID").agg(collect_sorted_categories("rating"))
        )
        .groupBy(*pair_name_columns())
        .agg(
            count("*").alias("shared_reviewers"),
            avg("a.rating").alias("avg_rating_a"),
            avg("b.rating").alias("avg_rating_b"),
            count_if(rating_diff > _RATING_TOLERANCE).alias("prefer_a"),
            count_if(rating_diff < -_RATING_TOLERANCE).alias("prefer_b"),
        )
    )


def demand_concentration(deduped: DataFrame) -> DataFrame:
    """Compute the Gini index and top-1% volume share for each category's products and reviewers.

    Products or reviewers with equal volume are aggregated into one row. N reviews have at most
    sqrt(2N) distinct volumes, which bounds the window partition size.
    """
    review_keys = filter_complete_keys(deduped).select(
        "category", col("asin").alias("product"), col("reviewerID").alias("reviewer")
    )
    volume_histogram = (
        review_keys.unpivot("category", ["product", "reviewer"], "side", "member")
        .groupBy("category", "side", "member")
        .agg(count("*").alias("volume"))
        .groupBy("category", "side", "volume")
        .agg(count("*").alias("members"))
    )
    side_window = Window.partitionBy("category", "side")
    members = col("members")
    volume = col("volume").cast("double")
    ranked_volumes = volume_histogram.withColumns(
        {
            "everyone": F.sum(members).over(side_window),
            "larger": F.sum(members).over(side_window.orderBy(desc("volume")))
            - members,
        }
    )
    num_larger = col("larger")
    num_smaller = col("everyone") - num_larger - members
    remaining_top_slots = greatest(ceil(col("everyone") / 100) - num_larger, lit(0))
    total_volume = F.sum(volume * members)
    return ranked_volumes.groupBy("category", "side").agg(
        F.sum(members).alias("member_count"),
        F.max("volume").alias("max_volume"),
        (F.sum(volume * least(members, remaining_top_slots)) / total_volume).alias(
            "top_share"
        ),
        (
            F.sum(volume * members * (num_smaller - num_larger))
            / (F.sum(members) * total_volume)
        ).alias("gini"),
    )
