"""Queries on products and review vocabulary."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators import products, vocabulary
from aislewise.plans import inputs, sql
from aislewise.schema import PRODUCT


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, rating, satisfaction and review length per product."""
    return products.product_scorecard(
        inputs.load_reviews_with_features(spark, data_dir)
    )


PRODUCT_SCORECARD_SQL = f"""WITH {sql.ARCHIVE_CTES}, figures AS (
    SELECT category, asin, avg(overall) AS avg_rating, {sql.SUMMARY_METRICS}
    FROM kept WHERE asin IS NOT NULL GROUP BY category, asin
)
SELECT category, asin, review_count, avg_rating, voted_count, satisfaction_pct, avg_word_count
FROM figures"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-reviewed products per category with their cumulative share of volume."""
    return products.top_products(inputs.load_deduped_reviews(spark, data_dir))


TOP_PRODUCTS_SQL = f"""WITH {sql.ARCHIVE_CTES}
SELECT category, row_number() OVER best AS position, asin, count(*) AS review_count,
    sum(count(*)) OVER best / sum(count(*)) OVER (PARTITION BY category) AS cumulative_share,
    avg(overall) AS avg_rating
FROM identified GROUP BY category, asin
WINDOW best AS (PARTITION BY category ORDER BY count(*) DESC, asin) QUALIFY position <= 10"""


def most_helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's most helpful positive review and most helpful critical review."""
    return products.most_helpful_reviews(
        inputs.load_voted_reviews(spark, data_dir)
    ).select(
        *PRODUCT,
        "side",
        "review_id",
        "overall",
        "total_votes",
        "helpfulness",
        "reviewText",
    )


MOST_HELPFUL_REVIEWS_SQL = f"""WITH {sql.ARCHIVE_CTES}
SELECT category, asin, CASE WHEN overall > 3 THEN 'positive' ELSE 'critical' END AS side,
    review_id, overall, total_votes, helpfulness, reviewText
FROM features WHERE asin IS NOT NULL AND overall IS NOT NULL AND helpfulness IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY category, asin, overall > 3
    ORDER BY helpfulness DESC, total_votes DESC, review_id) = 1"""


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily spikes in a product's review count, which can distort it as a sales proxy."""
    return products.review_bursts(inputs.load_deduped_reviews(spark, data_dir))


REVIEW_BURSTS_SQL = f"""WITH {sql.ARCHIVE_CTES}, days AS (
    SELECT category, asin, review_date, count(*) AS day_count, avg(overall) AS avg_rating
    FROM identified WHERE review_date IS NOT NULL GROUP BY ALL
)
SELECT d.category, d.asin, d.review_date, d.day_count,
    coalesce(sum(p.day_count), 0)::BIGINT AS prior_count, d.avg_rating
FROM days d LEFT JOIN days p ON p.category = d.category AND p.asin = d.asin
    AND d.review_date - p.review_date BETWEEN 1 AND 30
WHERE d.day_count >= 5 GROUP BY ALL HAVING d.day_count > prior_count"""


def product_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review with the count and mean rating of its product's earlier reviews."""
    return products.product_rating_history(inputs.load_deduped_reviews(spark, data_dir))


PRODUCT_RATING_HISTORY_SQL = f"""WITH {sql.ARCHIVE_CTES}
SELECT review_id, category, asin, overall, count(*) OVER earlier AS prior_count,
    avg(overall) OVER earlier AS prior_avg_rating
FROM identified WHERE unixReviewTime > 0 AND overall IS NOT NULL
WINDOW earlier AS (PARTITION BY category, asin ORDER BY unixReviewTime
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def token_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each token's occurrences and the reviews that contain it, per category."""
    return vocabulary.token_frequencies(inputs.load_deduped_reviews(spark, data_dir))


TOKEN_FREQUENCIES_SQL = f"""WITH {sql.ARCHIVE_CTES}
SELECT category, token, count(*) AS token_count, count(DISTINCT review_id) AS review_count
FROM (SELECT category, review_id, unnest(tokens) AS token FROM kept)
WHERE token <> '' GROUP BY ALL"""


def praise_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens that best distinguish positive from critical reviews in each category."""
    return vocabulary.praise_complaint_terms(
        inputs.load_deduped_reviews(spark, data_dir)
    )


PRAISE_COMPLAINT_TERMS_SQL = f"""WITH {sql.ARCHIVE_CTES}, rated AS (
    SELECT category, overall > 3 AS positive, tokens,
        count(*) FILTER (overall > 3) OVER (PARTITION BY category) AS positives,
        count(*) FILTER (overall <= 3) OVER (PARTITION BY category) AS criticals
    FROM kept WHERE overall IS NOT NULL AND reviewText IS NOT NULL
), counts AS (
    SELECT category, token, positives, criticals, count(*) FILTER (positive) AS positive_reviews,
        count(*) FILTER (NOT positive) AS critical_reviews,
        positive_reviews::HUGEINT * criticals - critical_reviews::HUGEINT * positives AS margin
    FROM (SELECT * EXCLUDE (tokens), unnest(list_distinct(tokens)) AS token FROM rated)
    WHERE token <> '' AND positives > 0 AND criticals > 0
    GROUP BY category, token, positives, criticals
)
SELECT category, CASE WHEN margin > 0 THEN 'praise' ELSE 'complaint' END AS side,
    row_number() OVER (PARTITION BY category, margin > 0 ORDER BY abs(margin) DESC, token)
        AS position,
    token, positive_reviews, critical_reviews,
    positive_reviews / positives - critical_reviews / criticals AS gap
FROM counts WHERE margin <> 0 QUALIFY position <= 20"""
