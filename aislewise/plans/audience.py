"""Queries on customer behaviour and market size."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators import customers, market
from aislewise.plans import inputs, sql

_DATED = f"""{sql.ARCHIVE_CTES}, dated AS (
    SELECT * FROM kept WHERE review_date IS NOT NULL AND reviewerID IS NOT NULL
)"""


def rolling_market_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly, trailing 12-month and cumulative distinct reviewers per category."""
    return market.rolling_market_size(inputs.load_deduped_reviews(spark, data_dir))


ROLLING_MARKET_SIZE_SQL = f"""WITH {_DATED}, active AS (
    SELECT DISTINCT category, reviewerID, date_trunc('month', review_date)::DATE AS month FROM dated
), months AS (SELECT DISTINCT category, month AS month_start FROM active)
SELECT m.category, month_start,
    count(DISTINCT reviewerID) FILTER (month = month_start) AS month_reviewers,
    count(DISTINCT reviewerID) FILTER (date_diff('month', month, month_start) < 12)
        AS trailing_reviewers,
    count(DISTINCT reviewerID) AS total_reviewers
FROM months m JOIN active a ON a.category = m.category AND month <= month_start GROUP BY ALL"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly retention per category, with reviewers in cohorts by first review year."""
    return market.cohort_retention(inputs.load_deduped_reviews(spark, data_dir))


COHORT_RETENTION_SQL = f"""WITH {_DATED}, years AS (
    SELECT category, reviewerID, year(review_date) AS year,
        min(year(review_date)) OVER (PARTITION BY category, reviewerID) AS cohort_year
    FROM dated
), active AS (
    SELECT category, cohort_year, year - cohort_year AS years_since,
        count(DISTINCT reviewerID) AS active_reviewers
    FROM years GROUP BY ALL
)
SELECT *, active_reviewers / first(active_reviewers) OVER (
    PARTITION BY category, cohort_year ORDER BY years_since) AS retention
FROM active"""


def repeat_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's Kaplan-Meier repeat purchase curve, allowing for right-censoring."""
    return market.repeat_purchase_curve(inputs.load_deduped_reviews(spark, data_dir))


REPEAT_PURCHASE_CURVE_SQL = f"""WITH {_DATED}, customers AS (
    SELECT category, list_sort(list(DISTINCT review_date)) AS days, len(days) > 1 AS returned,
        coalesce(days[2], max(max(review_date)) OVER ()) - days[1] AS wait
    FROM dated GROUP BY category, reviewerID
), waits AS (
    SELECT category, wait, count(*) FILTER (returned) AS comebacks,
        (SELECT count(*) FROM customers o WHERE o.category = c.category AND o.wait >= c.wait)
            AS waiting,
        unnest([30, 90, 180, 365, 730])::BIGINT AS within_days
    FROM customers c GROUP BY category, wait
)
SELECT category, within_days, max(waiting) AS reviewer_count,
    coalesce(sum(comebacks) FILTER (wait <= within_days), 0)::BIGINT AS returned_count,
    100 - 100 * coalesce(product(1 - comebacks / waiting) FILTER (wait <= within_days), 1)
        AS return_pct
FROM waits GROUP BY category, within_days"""


def reviewer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shared reviewer count and Jaccard similarity for each pair of categories."""
    return market.reviewer_overlap(inputs.load_archive(spark, data_dir))


REVIEWER_OVERLAP_SQL = """WITH markets AS (
    SELECT category, list(DISTINCT reviewerID) AS people
    FROM reviews WHERE reviewerID IS NOT NULL GROUP BY category
)
SELECT a.category AS category_a, b.category AS category_b, len(a.people) AS reviewers_a,
    len(b.people) AS reviewers_b, len(list_intersect(a.people, b.people)) AS shared_reviewers,
    shared_reviewers / len(list_distinct(a.people || b.people)) AS jaccard
FROM markets a JOIN markets b ON a.category < b.category"""


def shared_reviewer_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ratings for each pair of categories among reviewers who rated in both."""
    return market.shared_reviewer_ratings(inputs.load_deduped_reviews(spark, data_dir))


SHARED_REVIEWER_RATINGS_SQL = f"""WITH {sql.ARCHIVE_CTES}, means AS (
    SELECT category, reviewerID, avg(overall) AS rating
    FROM kept WHERE overall IS NOT NULL GROUP BY ALL
)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS shared_reviewers,
    avg(a.rating) AS avg_rating_a, avg(b.rating) AS avg_rating_b,
    count(*) FILTER (a.rating - b.rating > 1e-9) AS prefer_a,
    count(*) FILTER (b.rating - a.rating > 1e-9) AS prefer_b
FROM means a JOIN means b ON a.reviewerID = b.reviewerID AND a.category < b.category GROUP BY ALL"""


def demand_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's top 1% volume share and Gini coefficient by product and reviewer."""
    return market.demand_concentration(inputs.load_deduped_reviews(spark, data_dir))


DEMAND_CONCENTRATION_SQL = f"""WITH {sql.ARCHIVE_CTES}, members AS (
    SELECT category, 'product' AS side, count(*) AS volume FROM identified GROUP BY category, asin
    UNION ALL
    SELECT category, 'reviewer', count(*) FROM identified GROUP BY category, reviewerID
), placed AS (
    SELECT *, count(*) OVER (PARTITION BY category, side) AS n,
        row_number() OVER (PARTITION BY category, side ORDER BY volume DESC) AS place
    FROM members
)
SELECT category, side, count(*) AS member_count, max(volume) AS max_volume,
    sum(volume) FILTER (place <= ceil(n / 100)) / sum(volume) AS top_share,
    sum((n + 1 - 2 * place) * volume) / (count(*) * sum(volume)) AS gini
FROM placed GROUP BY category, side"""


def next_purchase_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category transitions between consecutive purchases and their mean gap in days."""
    return customers.next_purchase_flow(inputs.load_deduped_reviews(spark, data_dir))


NEXT_PURCHASE_FLOW_SQL = f"""WITH {_DATED}, moves AS (
    SELECT lag(category) OVER history AS from_category, category AS to_category,
        unixReviewTime - lag(unixReviewTime) OVER history AS gap
    FROM dated WINDOW history AS (PARTITION BY reviewerID ORDER BY unixReviewTime, review_id)
)
SELECT from_category, to_category, count(*) AS move_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_category) AS share,
    avg(gap) / 86400 AS avg_gap_days
FROM moves WHERE from_category IS NOT NULL GROUP BY from_category, to_category"""


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per reviewer with activity, main category, rating and helpfulness metrics."""
    return customers.reviewer_profiles(
        inputs.load_reviews_with_features(spark, data_dir)
    )


REVIEWER_PROFILES_SQL = f"""WITH {sql.ARCHIVE_CTES}, weighed AS (
    SELECT *, count(*) OVER (PARTITION BY reviewerID, category) AS in_category
    FROM kept WHERE reviewerID IS NOT NULL
)
SELECT reviewerID, count(*) AS review_count, count(DISTINCT category) AS category_count,
    first(category ORDER BY in_category DESC, category) AS main_category,
    avg(overall) AS avg_rating, count(*) FILTER (voted) AS voted_count,
    avg(helpfulness) FILTER (voted) AS avg_helpfulness,
    min(review_date) AS first_date, max(review_date) AS last_date
FROM weighed GROUP BY reviewerID"""


def first_purchase_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare follow-up purchases of customers with a positive versus a critical first review."""
    return customers.first_purchase_effect(inputs.load_deduped_reviews(spark, data_dir))


FIRST_PURCHASE_EFFECT_SQL = f"""WITH {_DATED}, firsts AS (
    SELECT category, asin, year(review_date) AS year, overall > 3 AS happy,
        count(*) OVER (customer ORDER BY unixReviewTime
            RANGE BETWEEN 1 FOLLOWING AND 365 * 86400 FOLLOWING) AS purchases
    FROM dated WHERE asin IS NOT NULL WINDOW customer AS (PARTITION BY category, reviewerID)
    QUALIFY row_number() OVER (customer ORDER BY unixReviewTime, review_id) = 1
), alike AS (
    SELECT category, count(happy) AS size, count(*) FILTER (happy) AS glad,
        avg(purchases) FILTER (happy) AS if_happy, avg(purchases) FILTER (NOT happy) AS if_unhappy
    FROM firsts WHERE year < 2024 GROUP BY category, asin, year HAVING glad > 0 AND glad < size
)
SELECT category, count(*) AS group_count, sum(glad)::BIGINT AS happy_customers,
    sum(size - glad)::BIGINT AS unhappy_customers,
    sum(size * if_happy) / sum(size) AS happy_purchases,
    sum(size * if_unhappy) / sum(size) AS unhappy_purchases
FROM alike GROUP BY category"""
