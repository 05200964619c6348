"""Streaming ingestion of review files and deduplication of the review feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from aislewise.concurrency import run_concurrently
from aislewise.functions.text import is_blank
from aislewise.operators.dedupe import sum_per_key
from aislewise.schema import REVIEW_KEY, REVIEW_SCHEMA
from aislewise.sources.json_lines import parse_lines
from aislewise.sources.scratch import staged
from aislewise.sources.versioned import VersionedTable
from aislewise.streaming.runtime import (
    ChangeLog,
    StreamJob,
    streaming_distinct,
    select_new_rows,
    with_new_key_markers,
)

# Maps each `FileIngestion` metric to the `kind` values that it counts.
_INTAKE_COUNTS = {
    "line_count": ["parsed", "malformed"],
    "malformed_count": ["malformed"],
    "review_count": ["new_review"],
    "reviewer_count": ["new_reviewer"],
}


class FileIngestion(StreamJob):
    """Ingests review files as they arrive and maintains volume and market size metrics.

    Parsed lines are appended to `reviews` and malformed ones to `quarantine`. The streaming state
    holds only the keys seen so far.
    """

    def __init__(
        self, spark: SparkSession, folder: str, interval: str | None = None
    ) -> None:
        super().__init__(spark, folder, interval)
        self.reviews = VersionedTable(spark, f"{folder}/reviews")
        self.quarantine = VersionedTable(spark, f"{folder}/quarantine")
        self._counts = ChangeLog(
            spark, f"{folder}/counts", partial(sum_per_key, key=["category"])
        )

    def start(self, lines_df: DataFrame) -> StreamingQuery:
        """Start the query on a stream from `watch_lines`."""
        parsed_df = parse_lines(lines_df.filter(~is_blank("line")))
        is_malformed = col("malformed")
        records_df = parsed_df.select(
            when(is_malformed, "malformed").otherwise("parsed").alias("kind"),
            "category",
            when(is_malformed, col("line")).alias("line"),
            *REVIEW_SCHEMA.names,
        )
        key_kinds = array(
            when(~is_malformed, "new_review"),
            when(col("reviewerID").isNotNull(), "new_reviewer"),
        )
        keys_df = parsed_df.select(
            *REVIEW_KEY, explode(array_compact(key_kinds)).alias("kind")
        ).withColumn("asin", when(col("kind") == "new_review", col("asin")))
        stream_df = records_df.unionByName(
            streaming_distinct(keys_df), allowMissingColumns=True
        )
        return self._launch(
            stream_df, self._store, [self.reviews, self.quarantine, self._counts]
        )

    def _store(self, batch_id: int, batch_df: DataFrame) -> None:
        kind = col("kind")
        count_cols = [
            count_if(kind.isin(kinds)).alias(name)
            for name, kinds in _INTAKE_COUNTS.items()
        ]
        with staged(batch_df) as staged_df:
            reviews_df = staged_df.filter(kind == "parsed").select(
                "category", *REVIEW_SCHEMA.names
            )
            malformed_df = staged_df.filter(kind == "malformed").select(
                "category", "line"
            )
            run_concurrently(
                self.spark,
                partial(self.reviews.append, batch_id, reviews_df),
                partial(self.quarantine.append, batch_id, malformed_df),
                partial(
                    self._counts.add,
                    batch_id,
                    staged_df.groupBy("category").agg(*count_cols),
                ),
            )

    def result(self) -> DataFrame:
        """Return per-category counts of non-blank and malformed lines, distinct reviews and reviewers."""
        if self._counts.next_version() == 0:
            count_cols = [col("id").alias(name) for name in _INTAKE_COUNTS]
            return self.spark.range(0).select(lit("").alias("category"), *count_cols)
        return self._counts.current()


class ReviewDeduplicator(StreamJob):
    """Keeps the first message per category, reviewer and product, however late duplicates arrive.

    Within a micro-batch, the message with the lowest `delivery_id` is kept. The streaming state
    holds only keys, never review text.
    """

    def __init__(
        self, spark: SparkSession, folder: str, interval: str | None = None
    ) -> None:
        super().__init__(spark, folder, interval)
        self._reviews = VersionedTable(spark, f"{folder}/reviews")

    def start(self, feed_df: DataFrame) -> StreamingQuery:
        """Start the query on a stream of feed messages."""
        return self._launch(
            with_new_key_markers(feed_df, REVIEW_KEY), self._store, [self._reviews]
        )

    def _store(self, batch_id: int, batch_df: DataFrame) -> None:
        self._reviews.append(
            batch_id, select_new_rows(batch_df, first_by="delivery_id")
        )

    def result(self) -> DataFrame:
        """Return the first message for each review key."""
        return self._reviews.read()
