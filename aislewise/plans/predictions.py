"""Queries that train a model on the review archive and apply it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from aislewise.functions.text import word_count
from aislewise.models import (
    forecast,
    helpfulness,
    loyalty,
    ratings,
    recommend,
    segments,
    sentiment,
    topics,
)
from aislewise.plans import inputs, sql


def leniency_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product ratings adjusted for reviewer bias and regularized for small samples."""
    return ratings.leniency_adjusted_ratings(
        inputs.load_deduped_reviews(spark, data_dir)
    )


LENIENCY_ADJUSTED_RATINGS_SQL = f"""WITH RECURSIVE {sql.ARCHIVE_CTES}, fits AS (
    SELECT 0 AS step, category, asin, reviewerID, overall, avg(overall) OVER () AS mean,
        0::DOUBLE AS product, 0::DOUBLE AS reviewer
    FROM identified WHERE overall BETWEEN 1 AND 5
    UNION ALL
    SELECT *, sum(overall - mean - product) OVER person / (count(*) OVER person + 5) FROM (
        SELECT step + 1, category, asin, reviewerID, overall, mean,
            sum(overall - mean - reviewer) OVER item / (count(*) OVER item + 5) AS product
        FROM fits WHERE step < 10 WINDOW item AS (PARTITION BY category, asin)
    ) WINDOW person AS (PARTITION BY reviewerID)
)
SELECT category, asin, count(*) AS review_count, avg(overall) AS avg_rating,
    max(mean + product) AS adjusted_rating
FROM fits WHERE step = 10 GROUP BY category, asin"""


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each frequent reviewer's latest rating and predict it from the remaining ratings."""
    return ratings.predict_ratings(inputs.load_deduped_reviews(spark, data_dir))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per frequent reviewer, using reviews as a proxy for purchases."""
    return recommend.recommend_products(inputs.load_deduped_reviews(spark, data_dir))


def predict_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on older reviews above the vote threshold and predict helpfulness for all others."""
    return helpfulness.predict_helpfulness(
        inputs.load_deduped_reviews(spark, data_dir, word_count=word_count())
    )


def classify_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent or unrated review is positive from its text."""
    return sentiment.classify_satisfaction(inputs.load_deduped_reviews(spark, data_dir))


def reviewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reviewers into five segments by activity, rating leniency and review length."""
    reviews_df = inputs.load_deduped_reviews(
        spark, data_dir, text_length=length("reviewText")
    )
    return segments.reviewer_segments(reviews_df)


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each category's review topics and compute satisfaction per topic."""
    return topics.review_topics(inputs.load_deduped_reviews(spark, data_dir))


def forecast_review_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's monthly volume for 2024 from earlier years, alongside actuals."""
    return forecast.forecast_review_volume(inputs.load_deduped_reviews(spark, data_dir))


def predict_repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict 2024 repeat purchase probability per customer and category, alongside actuals."""
    return loyalty.predict_repeat_buyers(inputs.load_deduped_reviews(spark, data_dir))
