"""Per-review features: votes, helpfulness, tokens, word counts and length buckets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode_outer, when

from aislewise.functions import ColumnOrName, buckets, text, votes
from aislewise.operators.dedupe import dedupe_reviews
from aislewise.operators.prepare import filter_by_votes, project_reviews
from aislewise.schema import REVIEW_KEY


def unpack_votes(df: DataFrame) -> DataFrame:
    """Add `helpful_votes` and `total_votes` from the `helpful` pair, or null where missing."""
    return df.withColumns(
        {"helpful_votes": votes.helpful_votes(), "total_votes": votes.total_votes()}
    )


def helpfulness_ratio(df: DataFrame) -> DataFrame:
    """Add `helpfulness`, the ratio of `helpful_votes` to `total_votes` (0 if there are no votes)."""
    return df.withColumn("helpfulness", votes.helpfulness())


def tokenize(df: DataFrame, col: ColumnOrName = "reviewText") -> DataFrame:
    """Add `tokens`, an array of the lowercase tokens in the text column."""
    return df.withColumn("tokens", text.tokens(col))


def explode_tokens(df: DataFrame, key: Sequence[str] = REVIEW_KEY) -> DataFrame:
    """Explode `tokens` into one row per token with a 1-based `position`, dropping empty arrays."""
    # Spark adds an empty-array filter before a non-outer explode, which would tokenize twice more.
    exploded = df.select(*key, posexplode_outer("tokens").alias("position", "token"))
    position = F.col("position")
    return exploded.filter(position.isNotNull()).withColumn(
        "position", position.cast("bigint") + 1
    )


def word_counts(df: DataFrame, key: Sequence[str] = REVIEW_KEY) -> DataFrame:
    """Return the token count of each review, computed per row without a shuffle."""
    return df.select(*key, text.word_count().alias("word_count"))


def bucketize(
    df: DataFrame,
    col: ColumnOrName = "word_count",
    splits: Sequence[float] = buckets.LENGTH_SPLITS,
) -> DataFrame:
    """Add `bucket`, the index of the interval containing the value, or null if out of range."""
    return df.withColumn("bucket", buckets.bucket(col, splits))


def label_buckets(
    df: DataFrame, labels: Sequence[str] = buckets.LENGTH_LABELS
) -> DataFrame:
    """Add `bucket_label` by bucket index, regardless of which buckets appear in the data."""
    return df.withColumn("bucket_label", buckets.bucket_label("bucket", labels))


def add_review_features(
    reviews: DataFrame, more_than: int = votes.VOTE_THRESHOLD
) -> DataFrame:
    """Add the vote counts, `helpfulness`, `voted` and `word_count`.

    `voted` flags reviews above the vote threshold. `word_count` is null for all other reviews.
    """
    return helpfulness_ratio(unpack_votes(reviews)).withColumns(
        {
            "voted": votes.exceeds_vote_threshold(more_than=more_than),
            "word_count": votes.mask_below_vote_threshold(text.word_count(), more_than),
        }
    )


def dedupe_with_features(
    reviews: DataFrame,
    more_than: int = votes.VOTE_THRESHOLD,
    order_by: Sequence[ColumnOrName] | None = None,
) -> DataFrame:
    """Apply `add_review_features`, deduplicate and drop the review text.

    Words are counted before deduplication, so a narrow `order_by` avoids shuffling the text.
    The default ordering only compares text for reviews above the vote threshold, since no metric
    uses the text of the others.
    """
    enriched = add_review_features(reviews, more_than)
    if order_by is None:
        enriched = enriched.withColumn(
            "reviewText", when(F.col("voted"), F.col("reviewText"))
        )
    return dedupe_reviews(enriched, order_by=order_by).drop("reviewText")


def review_features(
    reviews: DataFrame,
    more_than: int = votes.VOTE_THRESHOLD,
    order_by: Sequence[ColumnOrName] | None = None,
) -> DataFrame:
    """Return deduplicated reviews above the vote threshold.

    Numeric features replace the `helpful` pair and the review text.
    """
    voted_reviews = filter_by_votes(
        dedupe_with_features(reviews, more_than, order_by), more_than
    )
    return project_reviews(voted_reviews, drop=["helpful", "voted"])
