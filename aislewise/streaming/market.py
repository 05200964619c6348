"""Streaming market metrics: category scorecard, daily volume, trending products, new reviewers."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    count,
    count_if,
    current_timestamp,
    date_sub,
    desc,
    explode,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import (
    StatefulProcessor,
    StatefulProcessorHandle,
    StreamingQuery,
)
from pyspark.sql.types import LongType, StructField, StructType

from aislewise.concurrency import run_concurrently
from aislewise.functions.dates import SECONDS_PER_HOUR, has_time, utc_date
from aislewise.functions.votes import is_positive, percentage
from aislewise.operators.dedupe import first_per_key, sum_per_key, top_per_key
from aislewise.operators.features import add_review_features
from aislewise.operators.prepare import filter_complete_keys
from aislewise.schema import CATEGORY_KEY, REVIEW_KEY, REVIEWER
from aislewise.sources.scratch import staged
from aislewise.sources.versioned import VersionedTable
from aislewise.streaming.runtime import (
    ChangeLog,
    StreamJob,
    streaming_distinct,
    select_new_rows,
    dedupe_within_partitions,
    with_new_key_markers,
    with_keyed_state,
)

_VERSION_ORDER = ("written", "delivery_id")
_SUM_COLUMNS = ("review_count", "voted_count", "positive_count", "texts", "words")
_NULL_TIME_SENTINEL = -(2**63)
_WINDOW_KEY = ("category", "window_start")


class _ReviewDeltaProcessor(StatefulProcessor):
    """Stores the metrics of a review's latest version and emits deltas when a newer one arrives."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        fields = [
            StructField(name, LongType()) for name in (*_VERSION_ORDER, *_SUM_COLUMNS)
        ]
        self.state = handle.getValueState("version", StructType(fields))

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues
    ) -> Iterator[Row]:
        latest = max(
            tuple(row[name] for name in (*_VERSION_ORDER, *_SUM_COLUMNS))
            for row in rows
        )
        previous = tuple(self.state.get() or ())
        if latest > previous:
            self.state.update(latest)
            deltas = (
                [new - old for new, old in zip(latest, previous)]
                if previous
                else latest
            )
            yield Row("category", *_SUM_COLUMNS)(key[0], *deltas[len(_VERSION_ORDER) :])


class LiveScorecard(StreamJob):
    """Publishes the category scorecard after each micro-batch, treating review edits as upserts.

    A streaming aggregation cannot retract an earlier version's contribution, so each review's
    metrics are kept in keyed state and a batch adds only the deltas to the totals. Every published
    version remains readable in `scorecard`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, interval: str | None = None
    ) -> None:
        super().__init__(spark, folder, interval)
        self.scorecard = VersionedTable(spark, f"{folder}/scorecard")
        self._sums = ChangeLog(
            spark, f"{folder}/sums", partial(sum_per_key, key=CATEGORY_KEY)
        )

    def start(self, feed: DataFrame) -> StreamingQuery:
        """Start the query on a stream of feed messages."""
        voted = F.col("voted")
        word_count = F.col("word_count")
        metrics = (
            lit(1),
            voted,
            voted & is_positive(),
            word_count.isNotNull(),
            word_count,
        )
        versions = add_review_features(feed).select(
            *REVIEW_KEY,
            coalesce("unixReviewTime", lit(_NULL_TIME_SENTINEL)).alias("written"),
            "delivery_id",
            *(
                zeroifnull(col.cast("long")).alias(name)
                for name, col in zip(_SUM_COLUMNS, metrics)
            ),
        )
        schema = versions.select("category", *_SUM_COLUMNS).schema.toNullable()
        latest = dedupe_within_partitions(versions, REVIEW_KEY, greatest=_VERSION_ORDER)
        deltas = with_keyed_state(latest, REVIEW_KEY, _ReviewDeltaProcessor(), schema)
        new_reviewers = streaming_distinct(feed.select(*REVIEWER).dropna())
        new_reviewers = new_reviewers.select("category", lit(1).alias("reviewer_count"))
        stream = deltas.unionByName(new_reviewers, allowMissingColumns=True).fillna(0)
        return self._launch(stream, self._store, [self._sums, self.scorecard])

    def _store(self, batch_id: int, batch_df: DataFrame) -> None:
        self._sums.add(batch_id, sum_per_key(batch_df, CATEGORY_KEY))
        scorecard = self._sums.current().select(
            "category",
            "review_count",
            "reviewer_count",
            "voted_count",
            "positive_count",
            percentage("positive_count", "voted_count").alias("satisfaction_pct"),
            try_divide("words", "texts").alias("avg_word_count"),
        )
        self.scorecard.replace(batch_id, scorecard)

    def result(self) -> DataFrame:
        """Return the most recently published scorecard."""
        return self.scorecard.read()


class DailyVolume(StreamJob):
    """Counts messages per category and review date, routing late messages to the `late` table.

    A message is late if it was received more than `grace_hours` after it was written, so a day's
    on-time metrics are final once the grace period has passed. Results do not depend on file order
    or batch size: the id of every counted message is kept in state, with no watermark to evict it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        grace_hours: int = 48,
    ) -> None:
        super().__init__(spark, folder, interval)
        self.grace_hours = grace_hours
        self.late = VersionedTable(spark, f"{folder}/late")
        sum_per_day = partial(sum_per_key, key=["category", "review_date"])
        self._days = ChangeLog(spark, f"{folder}/days", sum_per_day)

    def start(self, feed: DataFrame) -> StreamingQuery:
        """Start the query on a stream of feed messages."""
        deadline = timestamp_seconds(
            F.col("unixReviewTime") + self.grace_hours * SECONDS_PER_HOUR
        )
        # Only late messages are persisted, so only they need to carry the full payload.
        late_payload = when(F.col("received_at") > deadline, struct("*")).alias(
            "if_late"
        )
        messages = feed.filter(has_time()).select(
            "delivery_id", "category", "overall", "unixReviewTime", late_payload
        )
        stream = with_new_key_markers(messages, ["delivery_id"])
        return self._launch(stream, self._store, [self.late, self._days])

    def _store(self, batch_id: int, batch_df: DataFrame) -> None:
        is_late = F.col("if_late").isNotNull()
        on_time_rating = when(~is_late, F.col("overall"))
        with staged(select_new_rows(batch_df)) as messages:
            daily_totals = messages.groupBy(
                "category", utc_date().alias("review_date")
            ).agg(
                count_if(~is_late).alias("on_time_count"),
                count_if(is_late).alias("late_count"),
                F.sum(on_time_rating).alias("rating_sum"),
                count(on_time_rating).alias("ratings"),
            )
            run_concurrently(
                self.spark,
                partial(
                    self.late.append,
                    batch_id,
                    messages.filter(is_late).select("if_late.*"),
                ),
                partial(self._days.add, batch_id, daily_totals),
            )

    def result(self) -> DataFrame:
        """Return daily on-time and late counts and the mean on-time rating, including open days."""
        daily = self._days.current().withColumn(
            "avg_rating", try_divide("rating_sum", "ratings")
        )
        return daily.drop("rating_sum", "ratings")


class TrendingProducts(StreamJob):
    """Ranks products by distinct reviewers in sliding windows that start at each UTC midnight.

    A reviewer is counted once per product and window, no matter how late the review arrives.
    State holds one small entry per review and window.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        days: int = 7,
    ) -> None:
        super().__init__(spark, folder, interval)
        self.days = days
        sum_per_product = partial(sum_per_key, key=[*_WINDOW_KEY, "asin"])
        self._counts = ChangeLog(spark, f"{folder}/counts", sum_per_product)

    def start(self, feed: DataFrame) -> StreamingQuery:
        """Start the query on a stream of feed messages."""
        window_start = explode(
            sequence(date_sub(utc_date(), self.days - 1), utc_date())
        )
        valid_df = filter_complete_keys(feed).filter(has_time())
        stream = streaming_distinct(
            valid_df.select(*REVIEW_KEY, window_start.alias("window_start"))
        )
        return self._launch(stream, self._store, [self._counts])

    def _store(self, batch_id: int, batch_df: DataFrame) -> None:
        counts = batch_df.groupBy(*_WINDOW_KEY, "asin").agg(
            count("*").alias("reviewer_count")
        )
        self._counts.add(batch_id, counts)

    def result(self, n: int = 5) -> DataFrame:
        """Return the top `n` products per category and window."""
        top = top_per_key(
            self._counts.current(), _WINDOW_KEY, [desc("reviewer_count"), "asin"], n
        )
        return top.select(*_WINDOW_KEY, "position", "asin", "reviewer_count")


class NewReviewers(StreamJob):
    """Tracks market growth by counting feed reviewers who are not in the category's archive.

    Archived reviewers seed the state in the first batch, with a null arrival date that sorts before
    any real one. Each batch emits only the reviewers whose earliest arrival date changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        archive: DataFrame,
        interval: str | None = None,
    ) -> None:
        super().__init__(spark, folder, interval)
        self._archive = archive
        self._known = VersionedTable(spark, f"{folder}/known")
        keep_earliest = partial(first_per_key, key=REVIEWER, order_by=["arrival_date"])
        self._arrivals = ChangeLog(spark, f"{folder}/arrivals", keep_earliest)

    def start(self, feed: DataFrame) -> StreamingQuery:
        """Start the query on a stream of feed messages. Only the first start reads the archive."""
        self._known.append(0, self._archive.select(*REVIEWER).dropna().distinct())
        arrivals = feed.select(
            *REVIEWER, utc_date(unix_seconds("received_at")).alias("date")
        )
        stream = (
            arrivals.dropna()
            .unionByName(self._known.watch(0), allowMissingColumns=True)
            .withColumn("seen", current_timestamp())
            .groupBy(*REVIEWER)
            .agg(
                F.min(struct("date", "seen")).alias("first"),
                F.max("seen").alias("seen"),
            )
            .filter("first.date IS NOT NULL AND first.seen = seen")
            .selectExpr(*REVIEWER, "first.date AS arrival_date")
        )
        return self._launch(stream, self._arrivals.add, [self._arrivals])

    def result(self) -> DataFrame:
        """Return the new reviewer count and cumulative market size per category and day."""
        # Archived reviewers have a null arrival date, which sorts first and seeds the running total.
        running_window = Window.partitionBy("category").orderBy(
            asc_nulls_first("arrival_date")
        )
        return (
            self._arrivals.current()
            .unionByName(self._known.read(), allowMissingColumns=True)
            .groupBy("category", "arrival_date")
            .agg(count("*").alias("new_reviewers"))
            .withColumn("market_size", F.sum("new_reviewers").over(running_window))
            .filter(F.col("arrival_date").isNotNull())
        )
