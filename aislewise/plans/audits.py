"""Data quality queries for the review archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from aislewise.operators import audit
from aislewise.plans import inputs, sql
from aislewise.schema import REVIEW_SCHEMA


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per category before and after deduplication."""
    return audit.duplicate_audit(inputs.load_archive(spark, data_dir))


DUPLICATE_AUDIT_SQL = """
SELECT category, count(*) AS rows_before, count(DISTINCT (reviewerID, asin)) AS rows_after,
    rows_before - rows_after AS duplicates
FROM reviews GROUP BY category"""


def missing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null values in each input column, per category."""
    # Replace the text with its length, which preserves nulls and is much cheaper to shuffle.
    reviews = inputs.load_deduped_reviews(
        spark, data_dir, reviewText=octet_length("reviewText")
    )
    return audit.missing_audit(reviews, REVIEW_SCHEMA.names)


MISSING_AUDIT_SQL = f"""WITH {sql.ARCHIVE_CTES}, cells AS (
    SELECT category,
        unnest(['helpful', 'overall', 'reviewText', 'reviewerID', 'asin']) AS column_name,
        unnest([helpful IS NULL, overall IS NULL, reviewText IS NULL, reviewerID IS NULL,
            asin IS NULL]) AS missing
    FROM kept
)
SELECT category, column_name, count(*) FILTER (missing) AS missing_count FROM cells GROUP BY ALL"""


def value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw reviews that fail validation checks on keys, ratings, votes and text."""
    return audit.value_audit(inputs.load_archive(spark, data_dir))


VALUE_AUDIT_SQL = f"""WITH paired AS (
    SELECT *, coalesce(len(helpful) = 2 AND list_count(helpful) = 2, false) AS is_pair FROM reviews
), checks AS (
    SELECT category, review_id,
        unnest(['missing_key', 'bad_rating', 'bad_vote_pair', 'impossible_votes', 'blank_text'])
            AS check_name,
        unnest([
            coalesce(reviewerID, '') = '' OR coalesce(asin, '') = '',
            coalesce(overall, 0) NOT IN (1, 2, 3, 4, 5),
            NOT is_pair,
            is_pair AND (list_min(helpful) < 0 OR helpful[1] > helpful[2]),
            regexp_full_match(coalesce(reviewText, ''), '{sql.WHITESPACE}*')]) AS failed
    FROM paired
)
SELECT category, check_name, count(*) FILTER (failed) AS failed_count,
    avg(failed::INT) AS failed_share, min(review_id) FILTER (failed) AS first_review_id
FROM checks GROUP BY ALL"""


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate reviews with conflicting values and flag those that affect satisfaction."""
    return audit.duplicate_conflicts(inputs.load_archive(spark, data_dir))


DUPLICATE_CONFLICTS_SQL = """
SELECT min(review_id) AS kept_review_id, category, reviewerID, asin, count(*) AS row_count,
    count(DISTINCT (overall, helpful, reviewText)) AS version_count,
    count(DISTINCT CASE WHEN helpful[2] > 10 AND overall > 3 THEN 'for'
        WHEN helpful[2] > 10 THEN 'against' ELSE 'out' END) > 1 AS changes_satisfaction
FROM reviews GROUP BY category, reviewerID, asin HAVING version_count > 1"""


def crossposted_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews posted on multiple products, which survive deduplication and inflate volume."""
    return audit.crossposted_reviews(inputs.load_archive(spark, data_dir))


CROSSPOSTED_REVIEWS_SQL = f"""WITH {sql.ARCHIVE_CTES}
SELECT min(review_id) AS first_review_id, category, reviewerID,
    arg_min(asin, review_id) AS first_asin, count(*) AS product_count
FROM identified WHERE reviewText <> '' AND unixReviewTime > 0
GROUP BY category, reviewerID, unixReviewTime, reviewText HAVING count(*) > 1"""


def key_variant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much case and padding variants inflate distinct reviewer and product counts."""
    return audit.key_variant_audit(inputs.load_archive(spark, data_dir))


KEY_VARIANT_AUDIT_SQL = """WITH spellings AS (
    SELECT category, unnest(['reviewerID', 'asin']) AS column_name,
        unnest([reviewerID, asin]) AS spelling
    FROM reviews
)
SELECT category, column_name, count(DISTINCT spelling) AS exact_count,
    count(DISTINCT lower(trim(spelling, ' '))) AS folded_count,
    100 * (exact_count - folded_count) / folded_count AS inflation_pct
FROM spellings WHERE spelling IS NOT NULL GROUP BY category, column_name"""
