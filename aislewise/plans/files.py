"""Queries that read raw JSON review files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from aislewise.jobs.load import ReviewLoader
from aislewise.jobs.study import run_report, run_study
from aislewise.operators.features import unpack_votes
from aislewise.plans import inputs, sql
from aislewise.schema import REVIEW_KEY
from aislewise.sources import json_lines
from aislewise.sources.scratch import new_scratch_dir

_KEPT_LINES = f"""{sql.LINES_CTES}, kept AS (
    SELECT *, {sql.VOTE_FEATURES}, {sql.TEXT_FEATURES} FROM parsed WHERE NOT blank
    QUALIFY row_number() OVER (PARTITION BY category, reviewerID, asin
        ORDER BY overall NULLS FIRST,
            [coalesce(vote::HUGEINT, -1e30::HUGEINT) FOR vote IN helpful] NULLS FIRST,
            reviewText NULLS FIRST) = 1
), scorecard AS (SELECT category, {sql.SUMMARY_METRICS} FROM kept GROUP BY category)"""


def category_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare categories by volume, market size and satisfaction, and recommend one to enter."""
    study = run_study(
        spark,
        inputs.unpack_review_files(spark, data_dir),
        new_scratch_dir(spark, "study"),
    )
    return study.comparison.drop("positive_count")


CATEGORY_STUDY_SQL = f"""WITH {_KEPT_LINES}
SELECT * EXCLUDE (positive_count), {sql.RECOMMENDED} FROM scorecard"""


def category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's metrics and chart data as one long-format table."""
    return run_report(
        spark,
        inputs.unpack_review_files(spark, data_dir),
        new_scratch_dir(spark, "report"),
    )


CATEGORY_REPORT_SQL = f"""WITH {_KEPT_LINES}, points (category, metric, item, value) AS (
    SELECT category, 'review_count', NULL, review_count FROM scorecard
    UNION ALL SELECT category, 'reviewer_count', NULL, reviewer_count FROM scorecard
    UNION ALL SELECT category, 'satisfaction_pct', NULL, satisfaction_pct FROM scorecard
    UNION ALL SELECT category, 'avg_word_count', NULL, avg_word_count FROM scorecard
    UNION ALL SELECT category, 'missing_votes', NULL, count(*) - count(helpful)
        FROM kept GROUP BY ALL
    UNION ALL SELECT category, 'rating_count', overall, count(*) FROM kept GROUP BY ALL
    UNION ALL SELECT category, 'length_histogram', (word_count + 99) // 200 * 200, count(*)
        FROM kept WHERE voted AND word_count IS NOT NULL GROUP BY ALL
    UNION ALL SELECT category, 'helpfulness_by_rating', overall, avg(helpfulness)
        FROM kept WHERE voted GROUP BY ALL
    UNION ALL SELECT category, 'helpfulness_by_length', {sql.BUCKET}, avg(helpfulness)
        FROM kept WHERE voted AND word_count > 0 GROUP BY ALL
)
SELECT category, metric, item::DOUBLE AS item, value::DOUBLE AS value
FROM points WHERE value IS NOT NULL"""


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the review files of all categories into one DataFrame using the declared schema."""
    reviews_df = json_lines.read_reviews(
        spark, inputs.unpack_review_files(spark, data_dir)
    )
    helpful_size = array_size("helpful").cast("bigint").alias("helpful_size")
    return unpack_votes(reviews_df).select(
        *REVIEW_KEY,
        "overall",
        helpful_size,
        "helpful_votes",
        "total_votes",
        "reviewText",
    )


READ_REVIEWS_SQL = f"""WITH {sql.LINES_CTES}
SELECT category, reviewerID, asin, overall, len(helpful) AS helpful_size,
    helpful[1] AS helpful_votes, helpful[2] AS total_votes, reviewText
FROM parsed WHERE NOT blank"""


def infer_review_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields and types in each category's files to detect schema drift before analysis."""
    return json_lines.describe_fields(
        spark, inputs.unpack_review_files(spark, data_dir)
    )


INFER_REVIEW_SCHEMA_SQL = f"""WITH {sql.LINES_CTES}, fields AS (
    SELECT category, unnest(json_keys(record)) AS field_name,
        unnest(json_type(record, '$.*')) AS json_type
    FROM records
), kinds AS (
    SELECT *, CASE json_type WHEN 'UBIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string'
        WHEN 'OBJECT' THEN 'struct' WHEN 'NULL' THEN NULL ELSE lower(json_type) END AS kind
    FROM fields
)
SELECT category, field_name,
    CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
        WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double' ELSE 'string' END AS field_type,
    count(kind) AS filled_count
FROM kinds GROUP BY category, field_name"""


def load_valid_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated valid reviews, quarantine the other lines, and return counts by status."""
    loader = ReviewLoader(spark, new_scratch_dir(spark, "load"))
    loader.load(inputs.unpack_review_files(spark, data_dir))
    return loader.summary()


LOAD_VALID_REVIEWS_SQL = f"""WITH {sql.LINES_CTES}, checked AS (
    SELECT *, CASE WHEN blank THEN 'blank' WHEN record IS NULL THEN 'malformed'
        WHEN coalesce(reviewerID, '') = '' OR coalesce(asin, '') = '' THEN 'missing_key'
        WHEN (overall BETWEEN 1 AND 5) IS NOT TRUE THEN 'bad_rating'
        WHEN (len(helpful) = 2 AND helpful[1] BETWEEN 0 AND helpful[2]) IS NOT TRUE THEN 'bad_votes'
        END AS fault
    FROM parsed
), judged AS (
    SELECT category, overall, coalesce(fault, CASE row_number() OVER (
            PARTITION BY category, reviewerID, asin, fault
            ORDER BY overall, helpful, reviewText NULLS FIRST)
        WHEN 1 THEN 'loaded' ELSE 'repeat' END) AS status
    FROM checked
)
SELECT category, status, count(*) AS line_count,
    avg(overall) FILTER (status = 'loaded') AS avg_rating
FROM judged GROUP BY category, status"""
