"""Upsert new and edited reviews into the stored review table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lead, lit, row_number, when

from aislewise.concurrency import run_concurrently
from aislewise.operators.dedupe import get_latest_versions
from aislewise.operators.prepare import filter_complete_keys
from aislewise.schema import REVIEW_KEY, STORED_REVIEW_COLUMNS
from aislewise.sources.versioned import BucketedTable, VersionedTable


class ReviewStore:
    """A review table with one row per category, reviewer and product, stored under `folder`.

    A merge reads and rewrites only the hash buckets that the feed touches. It is atomic and
    idempotent: merging the same feed again leaves the reviews unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._reviews = BucketedTable(spark, f"{folder}/reviews", REVIEW_KEY)
        self._rejected = VersionedTable(spark, f"{folder}/rejected")

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._reviews.next_version() > 0

    def create(self, deduped: DataFrame) -> None:
        """Initialise the table from a deduplicated archive, unless it already exists."""
        self._reviews.merge(0, _to_stored_rows(deduped, 0), _get_latest_records)

    def merge(self, feed: DataFrame) -> None:
        """Upsert the latest feed version of each review, unless the stored version is newer."""
        version = self._reviews.next_version()
        changes = _to_stored_rows(
            get_latest_versions(filter_complete_keys(feed)), version
        )
        rejected = feed.filter(col("reviewerID").isNull() | col("asin").isNull())
        run_concurrently(
            self.spark,
            partial(self._rejected.append, self._rejected.next_version(), rejected),
            partial(self._reviews.merge, version, changes, _get_latest_records),
        )

    def read(self) -> DataFrame:
        """Return the reviews with the last merge's `action`: 'inserted', 'updated' or 'kept'."""
        latest_version = self._reviews.next_version() - 1
        is_unchanged = (col("step") < latest_version) | (latest_version == 0)
        action = (
            when(is_unchanged, "kept")
            .when(col("replaces"), "updated")
            .otherwise("inserted")
        )
        return self._reviews.read(latest_version).select(
            *STORED_REVIEW_COLUMNS, action.alias("action")
        )

    def rejected(self) -> DataFrame:
        """Return the deduplicated feed messages rejected for a null `reviewerID` or `asin`."""
        return self._rejected.read().dropDuplicates(["delivery_id"])


def _to_stored_rows(reviews: DataFrame, step: int) -> DataFrame:
    """Select the stored columns and add the `step` that wrote each row and its `replaces` flag."""
    metadata_cols = {"step": lit(step), "replaces": lit(False)}
    return reviews.select(*STORED_REVIEW_COLUMNS).withColumns(metadata_cols)


def _get_latest_records(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest record per key, preferring the feed on ties. Null times count as oldest."""
    newest_first = Window.partitionBy(*key).orderBy(
        desc("unixReviewTime"), desc("step")
    )
    replaces = lead("step").over(newest_first).isNotNull()
    ranked = rows.withColumns(
        {"replaces": replaces, "place": row_number().over(newest_first)}
    )
    return ranked.filter("place = 1").drop("place")
