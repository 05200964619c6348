"""Queries that expose the individual review preprocessing steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, broadcast

from aislewise.functions.text import word_count
from aislewise.functions.votes import mask_below_vote_threshold
from aislewise.jobs import working_tables
from aislewise.operators import dedupe, features, joins, metrics, ordering, prepare
from aislewise.plans import inputs, sql
from aislewise.schema import CATEGORY_KEY, REVIEW_KEY
from aislewise.sources import named
from aislewise.sources.tables import load_table

_ID = ("review_id", "category")
_VOTES = ("helpful_votes", "total_votes")
_PACKED_KEY = ("review_key",)


def dedupe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews by category, reviewer and product, keeping the earliest ingested."""
    reviews_df = features.unpack_votes(inputs.load_deduped_reviews(spark, data_dir))
    return reviews_df.select("review_id", *REVIEW_KEY, "overall", *_VOTES, "reviewText")


DEDUPE_REVIEWS_SQL = f"""WITH {sql.ARCHIVE_CTES}
SELECT review_id, category, reviewerID, asin, overall, helpful_votes, total_votes, reviewText
FROM kept"""


def project_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the archive to the columns that the analysis needs after deduplication."""
    reviews_df = features.unpack_votes(inputs.load_archive(spark, data_dir))
    return prepare.project_reviews(
        reviews_df, keep=[*_ID, "overall", *_VOTES, "reviewText"]
    )


PROJECT_REVIEWS_SQL = """
SELECT review_id, category, overall, helpful[1] AS helpful_votes, helpful[2] AS total_votes,
    reviewText
FROM reviews"""


def materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the deduplicated reviewer-product ratings as the `ratings` table."""
    ratings_df = inputs.load_deduped_reviews(spark, data_dir).select(
        "review_id", *REVIEW_KEY, "overall"
    )
    return named.materialize(ratings_df, "ratings")


MATERIALIZE_SQL = f"""WITH {sql.ARCHIVE_CTES}
SELECT review_id, category, reviewerID, asin, overall FROM kept"""


def unpack_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each archived review's `helpful` array into helpful and total vote columns."""
    return features.unpack_votes(inputs.load_archive(spark, data_dir)).select(
        *_ID, *_VOTES
    )


UNPACK_VOTES_SQL = """
SELECT review_id, category, helpful[1] AS helpful_votes, helpful[2] AS total_votes FROM reviews"""


def helpfulness_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's vote counts and helpfulness ratio, which is 0 if it has no votes."""
    return inputs.load_reviews_with_features(spark, data_dir).select(
        *_ID, *_VOTES, "helpfulness"
    )


HELPFULNESS_RATIO_SQL = f"""WITH {sql.ARCHIVE_CTES}
SELECT review_id, category, helpful_votes, total_votes, helpfulness FROM kept"""


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the count columns of reviews above the vote threshold to double for Spark ML."""
    count_columns = [*_VOTES, "word_count"]
    return prepare.cast_numeric(
        inputs.load_voted_features(spark, data_dir), count_columns
    ).select(*_ID, *count_columns)


CAST_NUMERIC_SQL = f"""WITH {sql.ARCHIVE_CTES}
SELECT review_id, category, helpful_votes::DOUBLE AS helpful_votes,
    total_votes::DOUBLE AS total_votes, word_count::DOUBLE AS word_count
FROM features"""


def filter_by_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews with more than ten votes."""
    voted_df = prepare.filter_by_votes(
        inputs.load_reviews_with_features(spark, data_dir)
    )
    return voted_df.select("review_id", *REVIEW_KEY, "total_votes")


FILTER_BY_VOTES_SQL = f"""WITH {sql.ARCHIVE_CTES}
SELECT review_id, category, reviewerID, asin, total_votes FROM kept WHERE total_votes > 10"""


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positively rated reviews above the vote threshold."""
    positive_df = prepare.filter_positive(inputs.load_voted_features(spark, data_dir))
    return positive_df.select("review_id", *REVIEW_KEY, "overall")


FILTER_POSITIVE_SQL = f"""WITH {sql.ARCHIVE_CTES}
SELECT review_id, category, reviewerID, asin, overall FROM features WHERE overall > 3"""


def voted_reviews_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the `voted_reviews` table in stages and read it back."""
    reviews_df = inputs.load_deduped_reviews(spark, data_dir).select(
        *_ID, "overall", "helpful", "reviewText"
    )
    voted_df = working_tables.build_voted_table(reviews_df, "voted_reviews")
    return voted_df.select(*_ID, "overall", *_VOTES, "helpfulness", "reviewText")


VOTED_REVIEWS_TABLE_SQL = f"""WITH {sql.ARCHIVE_CTES}
SELECT review_id, category, overall, helpful_votes, total_votes, helpfulness, reviewText
FROM features"""


def review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the features of reviews above the vote threshold as `review_features`."""
    features_df = inputs.load_voted_features(spark, data_dir).select(
        "review_id", *REVIEW_KEY, "overall", *_VOTES, "helpfulness", "word_count"
    )
    return named.materialize(features_df, "review_features")


REVIEW_FEATURES_SQL = f"""WITH {sql.ARCHIVE_CTES}
SELECT review_id, category, reviewerID, asin, overall, helpful_votes, total_votes, helpfulness,
    word_count
FROM features"""


def with_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a consecutive 1-based row index within each category, in ingestion order."""
    return ordering.with_row_index(
        inputs.load_deduped_reviews(spark, data_dir).select(*_ID), ["review_id"]
    )


WITH_ROW_INDEX_SQL = f"""WITH {sql.ARCHIVE_CTES}
SELECT review_id, category,
    row_number() OVER (PARTITION BY category ORDER BY review_id) AS row_index
FROM kept"""


def attach_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each tracked review to the vote counts and helpfulness of its latest vote reading."""
    archive_df = joins.with_packed_key(inputs.load_archive(spark, data_dir))
    reviews_df = dedupe.dedupe_reviews(archive_df, _PACKED_KEY, inputs.DEDUPE_ORDER)
    readings_df = joins.with_packed_key(load_table(spark, data_dir, "vote_readings"))
    latest_df = dedupe.get_latest_readings(
        features.unpack_votes(readings_df), _PACKED_KEY
    )
    votes_df = features.helpfulness_ratio(
        latest_df.select(*_PACKED_KEY, "reading_id", *_VOTES)
    )
    joined_df = joins.attach_helpfulness(reviews_df, votes_df, on=_PACKED_KEY)
    return joined_df.select(*_ID, "overall", "reading_id", *_VOTES, "helpfulness")


ATTACH_HELPFULNESS_SQL = f"""WITH {sql.ARCHIVE_CTES}, {sql.READINGS_CTE}
SELECT k.review_id, k.category, k.overall, r.reading_id, r.helpful_votes, r.total_votes,
    r.helpfulness
FROM kept k JOIN readings r ON k.category = r.category
    AND k.reviewerID IS NOT DISTINCT FROM r.reviewerID AND k.asin IS NOT DISTINCT FROM r.asin
QUALIFY row_number() OVER (PARTITION BY k.review_id ORDER BY read_at DESC, reading_id DESC) = 1"""


def attach_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize `word_counts` for reviews above the vote threshold and join it to all reviews."""
    archive_df = joins.with_packed_key(
        features.add_review_features(inputs.load_archive(spark, data_dir))
    )
    reviews_df = dedupe.dedupe_reviews(archive_df, _PACKED_KEY, inputs.DEDUPE_ORDER)
    word_counts_df = reviews_df.filter("voted").select(
        *_PACKED_KEY, *REVIEW_KEY, "word_count"
    )
    joined_df = joins.attach_word_counts(
        reviews_df, named.materialize(word_counts_df, "word_counts"), on=_PACKED_KEY
    )
    return joined_df.select(*_ID, "overall", "counted", "word_count")


ATTACH_WORD_COUNTS_SQL = f"""WITH {sql.ARCHIVE_CTES}
SELECT review_id, category, overall, voted AS counted,
    CASE WHEN voted THEN word_count END AS word_count
FROM kept"""


def sample_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw deterministic, nested 0.1% and 10% samples of the archive."""
    reviews_df = inputs.load_archive(spark, data_dir).select(
        "review_id", *REVIEW_KEY, "overall"
    )
    return prepare.nested_samples(
        reviews_df, working_tables.TRIAL_PER_MILLE, "review_id"
    )


SAMPLE_REVIEWS_SQL = f"""
SELECT per_mille, review_id, category, reviewerID, asin, overall
FROM (SELECT *, unnest([1, 100])::BIGINT AS per_mille FROM reviews)
WHERE {sql.SAMPLE_HASH} < per_mille / 1000"""


def word_count_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the word count on samples of reviews above the vote threshold before the full run."""
    return working_tables.word_count_trial(inputs.load_archive(spark, data_dir))


WORD_COUNT_TRIAL_SQL = f"""WITH {sql.ARCHIVE_CTES}, draws AS (
    SELECT *, {sql.SAMPLE_HASH} < per_mille / 1000 AS drawn
    FROM (SELECT *, unnest([1, 100])::BIGINT AS per_mille FROM features)
)
SELECT category, per_mille, count(*) AS voted_count, count(*) FILTER (drawn) AS sampled_count,
    coalesce(sum(word_count) FILTER (drawn), 0)::BIGINT AS sampled_words
FROM draws GROUP BY category, per_mille"""


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six archive records in ingestion order."""
    reviews_df = inputs.load_archive(spark, data_dir).select(
        "review_id", *REVIEW_KEY, "overall", "summary"
    )
    return prepare.preview(reviews_df, order_by=["review_id"])


PREVIEW_SQL = """
SELECT review_id, category, reviewerID, asin, overall, summary
FROM reviews ORDER BY review_id LIMIT 6"""


def preview_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six preprocessed reviews of each category as a spot check."""
    deduped_df = inputs.load_deduped_reviews(spark, data_dir)
    preview_df = prepare.preview(deduped_df, order_by=["review_id"], by=CATEGORY_KEY)
    # Shuffle only the IDs, then fetch the text for six rows per category with a broadcast join.
    preview_ids_df = broadcast(preview_df.select("review_id", "position"))
    reviews_df = features.unpack_votes(inputs.load_archive(spark, data_dir)).join(
        preview_ids_df, "review_id"
    )
    return reviews_df.select(
        "category", "position", "review_id", "overall", *_VOTES, "reviewText"
    )


PREVIEW_REVIEWS_SQL = f"""WITH {sql.ARCHIVE_CTES}
SELECT category, row_number() OVER (PARTITION BY category ORDER BY review_id) AS position,
    review_id, overall, helpful_votes, total_votes, reviewText
FROM kept QUALIFY position <= 6"""


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each review's `summary` into lowercase tokens, one per row."""
    tokenized_df = features.tokenize(
        inputs.load_deduped_reviews(spark, data_dir), "summary"
    )
    return features.explode_tokens(tokenized_df, key=_ID)


TOKENIZE_SQL = f"""WITH {sql.ARCHIVE_CTES}, headlines AS (
    SELECT review_id, category, {sql.TOKENS} AS tokens
    FROM (SELECT review_id, category, summary AS reviewText FROM kept)
)
SELECT review_id, category, generate_subscripts(tokens, 1) AS position, unnest(tokens) AS token
FROM headlines"""


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token count and space-joined lowercase tokens of reviews above the vote threshold."""
    return features.tokenize(inputs.load_voted_reviews(spark, data_dir)).select(
        *_ID,
        array_size("tokens").cast("bigint").alias("token_count"),
        array_join("tokens", " ").alias("joined_tokens"),
    )


TOKENIZE_REVIEWS_SQL = f"""WITH {sql.ARCHIVE_CTES}
SELECT review_id, category, word_count AS token_count,
    CASE WHEN word_count = 0 THEN '' ELSE array_to_string(tokens, ' ') END AS joined_tokens
FROM features"""


def explode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each review above the vote threshold into one row per token."""
    tokens_df = features.explode_tokens(
        features.tokenize(inputs.load_voted_reviews(spark, data_dir)), key=_ID
    )
    return tokens_df.select("review_id", "position", "category", "token")


EXPLODE_TOKENS_SQL = f"""WITH {sql.ARCHIVE_CTES}
SELECT review_id, generate_subscripts(tokens, 1) AS position, category, unnest(tokens) AS token
FROM features"""


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each review above the vote threshold."""
    reviews_df = inputs.load_archive(spark, data_dir).withColumn(
        "reviewText", mask_below_vote_threshold("reviewText")
    )
    word_counts_df = features.word_counts(
        features.unpack_votes(reviews_df), ["review_id", *REVIEW_KEY, *_VOTES]
    )
    deduped_df = dedupe.dedupe_reviews(word_counts_df, order_by=inputs.DEDUPE_ORDER)
    return prepare.filter_by_votes(deduped_df).select(*REVIEW_KEY, "word_count")


WORD_COUNTS_SQL = f"""WITH {sql.ARCHIVE_CTES}
SELECT category, reviewerID, asin, word_count FROM features"""


def bucketize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every review to a length bucket, regardless of vote count."""
    word_counts_df = inputs.load_deduped_reviews(
        spark, data_dir, word_count=word_count()
    )
    return features.bucketize(word_counts_df).select(*_ID, "word_count", "bucket")


BUCKETIZE_SQL = f"""WITH {sql.ARCHIVE_CTES}
SELECT review_id, category, word_count, {sql.BUCKET} AS bucket FROM kept"""


def label_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews in each labelled length bucket, regardless of vote count."""
    bucket_counts_df = metrics.review_count(
        bucketize(spark, data_dir), by=["category", "bucket"]
    )
    return features.label_buckets(bucket_counts_df)


LABEL_BUCKETS_SQL = f"""
SELECT category, bucket, count(*) AS review_count, {sql.BUCKET_LABEL} AS bucket_label
FROM ({BUCKETIZE_SQL}) GROUP BY category, bucket"""


def length_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each review above the vote threshold to one of ten labelled length buckets."""
    word_counts_df = prepare.cast_numeric(
        inputs.load_voted_features(spark, data_dir), ["word_count"]
    )
    labelled_df = features.label_buckets(features.bucketize(word_counts_df))
    return labelled_df.select(*_ID, "word_count", "bucket", "bucket_label")


LENGTH_BUCKETS_SQL = f"""WITH {sql.ARCHIVE_CTES}
SELECT review_id, category, word_count::DOUBLE AS word_count, bucket,
    {sql.BUCKET_LABEL} AS bucket_label
FROM features"""
