"""Validate review files, load the valid reviews and quarantine all other lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    when,
)

from aislewise.functions.text import is_blank
from aislewise.operators.audit import has_valid_votes, has_missing_key
from aislewise.operators.dedupe import dedupe_reviews
from aislewise.schema import REVIEW_SCHEMA
from aislewise.sources.json_lines import Locations, parse_lines, read_lines
from aislewise.sources.scratch import staged
from aislewise.sources.versioned import CategoryTable, CompanionTable


def _validation_error() -> Column:
    """Return the first validation error for a parsed line, or null if it is a valid review."""
    return (
        when(is_blank("line"), "blank")
        .when(col("malformed"), "malformed")
        .when(has_missing_key(), "missing_key")
        .when(col("overall").isNull() | ~col("overall").between(1, 5), "bad_rating")
        .when(~has_valid_votes(), "bad_votes")
    )


class ReviewLoader:
    """Maintains the `reviews` and `quarantine` tables under `folder`, partitioned by category."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.reviews = CategoryTable(spark, f"{folder}/reviews")
        self.quarantine = CompanionTable(self.reviews, f"{folder}/quarantine")

    def load(self, locations: Locations) -> None:
        """Overwrite the given category partitions from their files, leaving the others unchanged.

        Among valid duplicates, the first in ascending order of rating, votes and text is loaded.
        The rest are found by an anti-join on line ID, so a heavily duplicated review is never
        shuffled to a single task. Both tables are committed atomically, so together they always
        contain every input line.
        """
        version = self.reviews.next_version()
        categories = sorted(locations)
        validated = parse_lines(read_lines(self.spark, locations)).withColumns(
            {"fault": _validation_error(), "line_id": monotonically_increasing_id()}
        )
        with staged(validated) as lines:
            valid = lines.filter(col("fault").isNull())
            deduped = dedupe_reviews(
                valid, order_by=["overall", "helpful", "reviewText", "line_id"]
            )
            columns = ["category", *REVIEW_SCHEMA.names, "line_id"]
            reviews_draft = self.reviews.draft(
                version, deduped.select(*columns), partitions=categories
            )
            rejected = lines.join(
                self.reviews.rows_of(reviews_draft), "line_id", "left_anti"
            ).select(
                "category", coalesce("fault", lit("repeat")).alias("status"), "line"
            )
            quarantine_draft = self.quarantine.draft(
                version, rejected, partitions=categories
            )
        self.quarantine.publish_with(version, quarantine_draft, reviews_draft)

    def summary(self) -> DataFrame:
        """Return line counts by category and status, with the mean rating of loaded reviews."""
        loaded = self.reviews.read().withColumn("status", lit("loaded"))
        return (
            loaded.unionByName(self.quarantine.read(), allowMissingColumns=True)
            .groupBy("category", "status")
            .agg(count("*").alias("line_count"), avg("overall").alias("avg_rating"))
        )
