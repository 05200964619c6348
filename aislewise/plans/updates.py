"""Queries that build a stored table from the archive and update it incrementally from the feed."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.jobs.product_totals import ProductTotals
from aislewise.jobs.upsert import ReviewStore
from aislewise.operators.features import unpack_votes
from aislewise.plans import inputs, sql
from aislewise.schema import REVIEW_KEY
from aislewise.sources.scratch import new_scratch_dir
from aislewise.sources.tables import load_table
from aislewise.streaming.replay import split_batches

_VERSIONS = f"""{sql.ARCHIVE_CTES}, {sql.FEED_CTES}, versions AS (
    SELECT *, false AS from_feed FROM kept
    UNION ALL BY NAME
    SELECT *, true AS from_feed FROM latest WHERE reviewerID IS NOT NULL AND asin IS NOT NULL
)"""


def upsert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored reviews and return each review with its merge action."""
    review_store = ReviewStore(spark, new_scratch_dir(spark, "reviews"))
    review_store.create(inputs.load_deduped_reviews(spark, data_dir))
    review_store.merge(load_table(spark, data_dir, "review_feed"))
    return unpack_votes(review_store.read()).select(
        *REVIEW_KEY,
        "overall",
        "helpful_votes",
        "total_votes",
        "reviewText",
        "unixReviewTime",
        "action",
    )


UPSERT_REVIEWS_SQL = f"""WITH {_VERSIONS}
SELECT category, reviewerID, asin, overall, helpful_votes, total_votes, reviewText, unixReviewTime,
    CASE WHEN NOT from_feed THEN 'kept' WHEN count(*) OVER review = 1 THEN 'inserted'
        ELSE 'updated' END AS action
FROM versions WINDOW review AS (PARTITION BY category, reviewerID, asin)
QUALIFY row_number() OVER (review ORDER BY unixReviewTime DESC NULLS LAST, from_feed DESC) = 1"""


def refresh_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store per-product totals from the archive, then refresh them from the feed in batches."""
    totals = ProductTotals(spark, new_scratch_dir(spark, "totals"))
    totals.add_archive(inputs.load_archive(spark, data_dir))
    for batch_df in split_batches(
        load_table(spark, data_dir, "review_feed"), "received_at", 3
    ):
        totals.add_feed(batch_df)
    return totals.read()


REFRESH_PRODUCT_TOTALS_SQL = f"""WITH {_VERSIONS}, winners AS (
    SELECT * FROM versions WHERE reviewerID IS NOT NULL AND asin IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY category, reviewerID, asin ORDER BY from_feed DESC) = 1
)
SELECT category, asin, count(*) AS review_count, count(*) FILTER (voted) AS voted_count,
    count(*) FILTER (voted AND overall > 3) AS positive_count, avg(overall) AS avg_rating
FROM winners GROUP BY category, asin"""
