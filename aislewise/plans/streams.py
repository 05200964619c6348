"""Queries that backfill a streaming job from the stored feed and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators.features import unpack_votes
from aislewise.plans import inputs, sql
from aislewise.schema import REVIEW_KEY
from aislewise.sources.scratch import new_scratch_dir
from aislewise.sources.tables import load_table
from aislewise.streaming.intake import FileIngestion, ReviewDeduplicator
from aislewise.streaming.market import (
    DailyVolume,
    LiveScorecard,
    NewReviewers,
    TrendingProducts,
)
from aislewise.streaming.replay import replay, replay_dump
from aislewise.streaming.sessions import ReviewerSessions
from aislewise.streaming.votes import EarlyVotes, VoteThreshold


def _load_feed_source(
    spark: SparkSession, data_dir: str, order: str = "received_at"
) -> tuple[DataFrame, str]:
    return load_table(spark, data_dir, "review_feed"), order


def _load_readings_source(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    return load_table(spark, data_dir, "vote_readings"), "read_at"


def stream_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track volume and market size as review files arrive in each category's directory."""
    job = FileIngestion(spark, new_scratch_dir(spark, "intake"))
    return replay_dump(job, load_table(spark, data_dir, "review_lines"))


STREAM_REVIEW_FILES_SQL = f"""WITH {sql.LINES_CTES}
SELECT category, count(*) AS line_count, count(*) - count(record) AS malformed_count,
    count(DISTINCT (reviewerID, asin)) FILTER (record IS NOT NULL) AS review_count,
    count(DISTINCT reviewerID) AS reviewer_count
FROM parsed WHERE NOT blank GROUP BY category"""


def stream_dedupe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, keeping the first message per category, reviewer and product."""
    job = ReviewDeduplicator(spark, new_scratch_dir(spark, "first-reviews"))
    deduped_df = replay(job, _load_feed_source(spark, data_dir, order="delivery_id"))
    return unpack_votes(deduped_df).select(
        "delivery_id",
        *REVIEW_KEY,
        "overall",
        "helpful_votes",
        "total_votes",
        "reviewText",
    )


STREAM_DEDUPE_REVIEWS_SQL = f"""WITH {sql.FEED_CTES}
SELECT delivery_id, category, reviewerID, asin, overall, helpful_votes, total_votes, reviewText
FROM messages
QUALIFY row_number() OVER (PARTITION BY category, reviewerID, asin ORDER BY delivery_id) = 1"""


def stream_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the category scorecard over a feed in which edits replace earlier versions."""
    return replay(
        LiveScorecard(spark, new_scratch_dir(spark, "scorecard")),
        _load_feed_source(spark, data_dir),
    )


STREAM_SCORECARD_SQL = f"""WITH {sql.FEED_CTES}
SELECT category, {sql.SUMMARY_METRICS} FROM latest GROUP BY category"""


def stream_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per category and review date, with those over two days late counted separately."""
    return replay(
        DailyVolume(spark, new_scratch_dir(spark, "daily-volume")),
        _load_feed_source(spark, data_dir),
    )


STREAM_DAILY_VOLUME_SQL = f"""WITH {sql.FEED_CTES}, judged AS (
    SELECT *, epoch_us(received_at) > (unixReviewTime + 48 * 3600) * 1000000 AS late
    FROM messages WHERE unixReviewTime > 0
)
SELECT category, review_date, count(*) FILTER (NOT late) AS on_time_count,
    count(*) FILTER (late) AS late_count, avg(overall) FILTER (NOT late) AS avg_rating
FROM judged GROUP BY ALL"""


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top five products by distinct reviewers over a 7-day sliding window."""
    return replay(
        TrendingProducts(spark, new_scratch_dir(spark, "trending")),
        _load_feed_source(spark, data_dir),
    )


STREAM_TRENDING_PRODUCTS_SQL = f"""WITH {sql.FEED_CTES}, windows AS (
    SELECT category, reviewerID, asin, review_date - unnest(range(7))::INT AS window_start
    FROM messages WHERE reviewerID IS NOT NULL AND asin IS NOT NULL AND unixReviewTime > 0
)
SELECT category, window_start, row_number() OVER (PARTITION BY category, window_start
        ORDER BY count(DISTINCT reviewerID) DESC, asin) AS position,
    asin, count(DISTINCT reviewerID) AS reviewer_count
FROM windows GROUP BY category, window_start, asin QUALIFY position <= 5"""


def stream_new_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily market growth by counting the feed's first-time reviewers in each category."""
    job = NewReviewers(
        spark,
        new_scratch_dir(spark, "new-reviewers"),
        inputs.load_archive(spark, data_dir),
    )
    return replay(job, _load_feed_source(spark, data_dir))


STREAM_NEW_REVIEWERS_SQL = """WITH arrivals AS (
    SELECT category, make_timestamp(epoch_us(min(received_at)))::DATE AS arrival_date
    FROM review_feed ANTI JOIN reviews USING (category, reviewerID)
    WHERE reviewerID IS NOT NULL GROUP BY category, reviewerID
)
SELECT category, arrival_date, count(*) AS new_reviewers,
    (SELECT count(DISTINCT reviewerID) FROM reviews r WHERE r.category = a.category)
        + (sum(count(*)) OVER (PARTITION BY category ORDER BY arrival_date))::BIGINT AS market_size
FROM arrivals a GROUP BY category, arrival_date"""


def stream_reviewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each reviewer's messages into sessions, as a proxy for shopping baskets."""
    return replay(
        ReviewerSessions(spark, new_scratch_dir(spark, "sessions")),
        _load_feed_source(spark, data_dir),
    )


STREAM_REVIEWER_SESSIONS_SQL = f"""WITH {sql.FEED_CTES}, paced AS (
    SELECT *, unixReviewTime - lag(unixReviewTime) OVER (
        PARTITION BY reviewerID ORDER BY unixReviewTime) AS pause
    FROM messages WHERE reviewerID IS NOT NULL AND unixReviewTime > 0
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (
        PARTITION BY reviewerID ORDER BY unixReviewTime) AS sitting
    FROM paced
)
SELECT reviewerID, min(unixReviewTime) AS start_time, max(unixReviewTime) AS end_time,
    count(*) AS message_count, count(DISTINCT asin) AS product_count,
    count(DISTINCT category) AS category_count
FROM numbered GROUP BY reviewerID, sitting"""


def stream_vote_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each review first exceeded ten votes, along with its latest helpfulness."""
    return replay(
        VoteThreshold(spark, new_scratch_dir(spark, "crossings")),
        _load_readings_source(spark, data_dir),
    )


STREAM_VOTE_THRESHOLD_SQL = f"""WITH {sql.READINGS_CTE}
SELECT category, reviewerID, asin,
    first(reading_id ORDER BY read_at, reading_id) FILTER (voted) AS crossed_reading_id,
    make_timestamp(epoch_us(min(read_at) FILTER (voted))) AS crossed_at,
    last(total_votes ORDER BY read_at, reading_id) AS total_votes,
    last(helpfulness ORDER BY read_at, reading_id) AS helpfulness
FROM readings
WHERE reviewerID IS NOT NULL AND asin IS NOT NULL
    AND helpful[1] IS NOT NULL AND helpful[2] IS NOT NULL
GROUP BY category, reviewerID, asin HAVING bool_or(voted)"""


def stream_early_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each feed message with the vote readings from its first week."""
    job = EarlyVotes(spark, new_scratch_dir(spark, "early-votes"))
    return replay(
        job, _load_feed_source(spark, data_dir), _load_readings_source(spark, data_dir)
    )


STREAM_EARLY_VOTES_SQL = f"""WITH {sql.FEED_CTES}, {sql.READINGS_CTE}
SELECT delivery_id, reading_id, category, overall, r.total_votes, r.helpfulness
FROM messages JOIN readings r USING (category, reviewerID, asin)
WHERE epoch_us(read_at) - epoch_us(received_at) BETWEEN 0 AND 168 * 3600 * 1000000::BIGINT"""
