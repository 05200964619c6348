"""Queries that describe and compare the categories."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators import metrics, scorecard
from aislewise.plans import inputs, sql


def category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase volume, market size, satisfaction and review length per category."""
    return scorecard.category_scorecard(
        inputs.load_archive(spark, data_dir), inputs.DEDUPE_ORDER
    )


CATEGORY_SCORECARD_SQL = f"""WITH {sql.ARCHIVE_CTES}
SELECT category, {sql.SUMMARY_METRICS} FROM kept GROUP BY category"""


def category_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the categories on each criterion and flag the one recommended for market entry."""
    return scorecard.category_recommendation(category_scorecard(spark, data_dir))


CATEGORY_RECOMMENDATION_SQL = f"""
SELECT category, rank() OVER (ORDER BY review_count DESC) AS volume_rank,
    rank() OVER (ORDER BY reviewer_count DESC) AS market_rank,
    rank() OVER (ORDER BY satisfaction_pct DESC NULLS LAST) AS satisfaction_rank,
    rank() OVER (ORDER BY avg_word_count DESC NULLS LAST) AS length_rank, {sql.RECOMMENDED}
FROM ({CATEGORY_SCORECARD_SQL})"""


def yearly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category metrics per year, with volume share and year-over-year growth."""
    return scorecard.yearly_scorecard(
        inputs.load_reviews_with_features(spark, data_dir)
    )


YEARLY_SCORECARD_SQL = f"""WITH {sql.ARCHIVE_CTES}, years AS (
    SELECT category, year(review_date) AS review_year, {sql.SUMMARY_METRICS}
    FROM kept WHERE review_date IS NOT NULL GROUP BY category, review_year
)
SELECT y.category, y.review_year, y.review_count, y.reviewer_count, y.satisfaction_pct,
    y.review_count / sum(y.review_count) OVER (PARTITION BY y.review_year) AS volume_share,
    100 * (y.review_count - p.review_count) / p.review_count AS growth_pct
FROM years y LEFT JOIN years p ON p.category = y.category AND p.review_year = y.review_year - 1"""


def review_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per category as a proxy for purchase volume."""
    return metrics.review_count(inputs.load_deduped_reviews(spark, data_dir))


REVIEW_COUNT_SQL = f"""WITH {sql.ARCHIVE_CTES}
SELECT category, count(*) AS review_count FROM kept GROUP BY category"""


def reviewer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct reviewers per category as a market size proxy; unaffected by duplicates."""
    return metrics.reviewer_count(inputs.load_archive(spark, data_dir))


REVIEWER_COUNT_SQL = f"""WITH {sql.ARCHIVE_CTES}
SELECT category, count(DISTINCT reviewerID) AS reviewer_count FROM kept GROUP BY category"""


def market_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews and distinct reviewers per category, with a grand total."""
    return metrics.market_size(inputs.load_deduped_reviews(spark, data_dir))


MARKET_SIZE_SQL = f"""WITH {sql.ARCHIVE_CTES}
SELECT category, count(*) AS review_count, count(DISTINCT reviewerID) AS reviewer_count
FROM kept GROUP BY ROLLUP (category)"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's review count and share per star rating, ranked by frequency."""
    return metrics.ratings_by_frequency(inputs.load_deduped_reviews(spark, data_dir))


RATING_DISTRIBUTION_SQL = f"""WITH {sql.ARCHIVE_CTES}
SELECT category, overall, count(*) AS review_count,
    count(*) / sum(count(*)) OVER (PARTITION BY category) AS share,
    row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, overall NULLS LAST) AS position
FROM kept GROUP BY category, overall"""


def ratings_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank star ratings by frequency across all categories."""
    return metrics.ratings_by_frequency(
        inputs.load_deduped_reviews(spark, data_dir), by=()
    )


RATINGS_BY_FREQUENCY_SQL = f"""WITH {sql.ARCHIVE_CTES}
SELECT overall, count(*) AS review_count, count(*) / sum(count(*)) OVER () AS share,
    row_number() OVER (ORDER BY count(*) DESC, overall NULLS LAST) AS position
FROM kept GROUP BY overall"""


def helpfulness_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean helpfulness per star rating for reviews above the vote threshold."""
    return metrics.helpfulness_by_rating(inputs.load_voted_features(spark, data_dir))


HELPFULNESS_BY_RATING_SQL = f"""WITH {sql.ARCHIVE_CTES}
SELECT category, overall, count(*) AS review_count, avg(helpfulness) AS avg_helpfulness
FROM features GROUP BY ALL"""


def helpfulness_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean helpfulness per length bucket for reviews above the vote threshold."""
    return metrics.helpfulness_by_length(inputs.load_voted_features(spark, data_dir))


HELPFULNESS_BY_LENGTH_SQL = f"""WITH {sql.ARCHIVE_CTES}
SELECT category, bucket, {sql.BUCKET_LABEL} AS bucket_label, count(*) AS review_count,
    avg(helpfulness) AS avg_helpfulness
FROM features WHERE bucket IS NOT NULL GROUP BY category, bucket"""


def helpfulness_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a helpfulness cube over category, rating and length to separate their effects."""
    return metrics.helpfulness_cube(inputs.load_voted_features(spark, data_dir))


HELPFULNESS_CUBE_SQL = f"""WITH {sql.ARCHIVE_CTES}
SELECT category, overall, bucket, count(*) AS review_count, avg(helpfulness) AS avg_helpfulness
FROM features WHERE overall IS NOT NULL AND helpfulness IS NOT NULL AND bucket IS NOT NULL
GROUP BY CUBE (category, overall, bucket) HAVING count(*) > 0"""


def mean_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean word count per category for reviews above the vote threshold."""
    return metrics.mean_word_count(inputs.load_voted_features(spark, data_dir))


MEAN_WORD_COUNT_SQL = f"""WITH {sql.ARCHIVE_CTES}
SELECT category, avg(word_count) AS avg_word_count FROM features GROUP BY category"""


def word_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews above the vote threshold in 200-word bins, with the category's mean length."""
    return metrics.word_count_histogram(inputs.load_voted_features(spark, data_dir))


WORD_COUNT_HISTOGRAM_SQL = f"""WITH {sql.ARCHIVE_CTES}, binned AS (
    SELECT category, (word_count + 99) // 200 * 200 AS bin_center,
        avg(word_count) OVER (PARTITION BY category) AS avg_word_count
    FROM features WHERE word_count IS NOT NULL
)
SELECT category, bin_center, count(*) AS review_count, avg_word_count FROM binned GROUP BY ALL"""


def positive_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each category's reviews above the vote threshold that have more than three stars."""
    return metrics.positive_count(inputs.load_voted_features(spark, data_dir))


POSITIVE_COUNT_SQL = f"""WITH {sql.ARCHIVE_CTES}
SELECT category, count(*) FILTER (overall > 3) AS positive_count FROM features GROUP BY category"""


def satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's percentage of reviews above the vote threshold rated over 3 stars."""
    return metrics.satisfaction(inputs.load_voted_features(spark, data_dir))


SATISFACTION_SQL = f"""WITH {sql.ARCHIVE_CTES}
SELECT category, count(*) AS voted_count, count(*) FILTER (overall > 3) AS positive_count,
    100 * positive_count / voted_count AS satisfaction_pct
FROM features GROUP BY category"""
