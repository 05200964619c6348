"""Streaming jobs that track the votes reviews receive after publication."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from aislewise.functions.dates import SECONDS_PER_HOUR, MICROS_PER_SECOND
from aislewise.functions.votes import VOTE_THRESHOLD, exceeds_vote_threshold
from aislewise.operators.dedupe import first_per_key
from aislewise.operators.features import helpfulness_ratio, unpack_votes
from aislewise.operators.prepare import filter_complete_keys
from aislewise.schema import REVIEW_KEY
from aislewise.sources.versioned import VersionedTable
from aislewise.streaming.runtime import ChangeLog, StreamJob, dedupe_within_partitions

# The join key includes a time bucket this many join windows wide, to skip a review's old rows.
_SPANS_PER_PERIOD = 8


class VoteThreshold(StreamJob):
    """Reports when each review first exceeded the vote threshold, along with its latest votes.

    Both are min/max aggregates over reading order, so state holds two readings per review, and
    duplicate or late readings need no special handling.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        more_than: int = VOTE_THRESHOLD,
    ) -> None:
        super().__init__(spark, folder, interval)
        self.more_than = more_than
        keep_latest = partial(first_per_key, key=REVIEW_KEY, order_by=[desc("batch")])
        self._crossings = ChangeLog(spark, f"{folder}/crossings", keep_latest)

    def start(self, readings: DataFrame) -> StreamingQuery:
        """Start the query on a stream of vote readings."""
        votes = helpfulness_ratio(unpack_votes(filter_complete_keys(readings)))
        above_threshold = when(
            exceeds_vote_threshold(more_than=self.more_than),
            struct("read_at", "reading_id"),
        )
        crossings = (
            votes.dropna(subset=["helpful_votes", "total_votes"])
            .groupBy(*REVIEW_KEY)
            .agg(
                F.min(above_threshold).alias("crossed"),
                F.max(
                    struct("read_at", "reading_id", "total_votes", "helpfulness")
                ).alias("now"),
            )
            .filter(col("crossed").isNotNull())
            .select(
                *REVIEW_KEY,
                col("crossed.reading_id").alias("crossed_reading_id"),
                col("crossed.read_at").alias("crossed_at"),
                "now.total_votes",
                "now.helpfulness",
            )
        )
        return self._launch(crossings, self._store, [self._crossings])

    def _store(self, batch_id: int, batch_df: DataFrame) -> None:
        self._crossings.add(batch_id, batch_df.withColumn("batch", lit(batch_id)))

    def result(self) -> DataFrame:
        """Return one row per review that has ever exceeded the threshold."""
        return self._crossings.current().drop("batch")


class EarlyVotes(StreamJob):
    """Joins each feed message with the vote readings taken within `hours` of its arrival.

    Both sides are buffered in stream-stream join state, so rows match however late they arrive.
    Setting `max_delay`, such as "30 days", adds a watermark that drops later rows and evicts state.

    Hot keys are not known in advance, so every review is salted: messages are hashed into
    `message_salt_buckets` and readings into `reading_salt_buckets`, and each side is replicated
    across the other's buckets. More buckets reduce skew at the cost of more state. The bucket
    counts must not change across restarts of a job.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        hours: int = 168,
        max_delay: str | None = None,
        message_salt_buckets: int = 2,
        reading_salt_buckets: int = 8,
    ) -> None:
        super().__init__(spark, folder, interval)
        self.max_delay = max_delay
        self.hours = hours
        self.message_parts = message_salt_buckets
        self.reading_parts = reading_salt_buckets
        self._matches = VersionedTable(spark, f"{folder}/matches")

    def start(self, feed: DataFrame, readings: DataFrame) -> StreamingQuery:
        """Start the query on a stream of feed messages and a stream of vote readings."""
        window_us = self.hours * SECONDS_PER_HOUR * MICROS_PER_SECOND
        received_us = unix_micros("received_at")
        read_us = unix_micros("read_at")

        def time_bucket(time_us: Column) -> Column:
            return floor(time_us / (_SPANS_PER_PERIOD * window_us + 1))

        def hash_salt(num_buckets: int, id_col: str) -> Column:
            return pmod(F.hash(id_col), lit(num_buckets))

        def explode_salts(num_buckets: int) -> Column:
            return explode(lit(list(range(num_buckets))))

        messages = (
            self._once(feed, "delivery_id", "received_at", "overall")
            .withColumn(
                "period",
                explode(
                    sequence(
                        time_bucket(received_us), time_bucket(received_us + window_us)
                    )
                ),
            )
            .withColumn("message_part", hash_salt(self.message_parts, "delivery_id"))
            .withColumn("reading_part", explode_salts(self.reading_parts))
        )
        enriched_readings = helpfulness_ratio(unpack_votes(readings))
        votes = (
            self._once(
                enriched_readings, "reading_id", "read_at", "total_votes", "helpfulness"
            )
            .withColumn("period", time_bucket(read_us))
            .withColumn("message_part", explode_salts(self.message_parts))
            .withColumn("reading_part", hash_salt(self.reading_parts, "reading_id"))
        )
        # Spark evicts state by this interval. It depends on the session time zone, so it is padded.
        upper_bound = expr(f"received_at + INTERVAL {self.hours + 25} HOURS")
        early_votes = messages.join(
            votes, [*REVIEW_KEY, "period", "message_part", "reading_part"]
        ).filter(
            col("read_at").between(col("received_at"), upper_bound)
            & (read_us - received_us <= window_us)
        )
        matches = early_votes.select(
            "delivery_id",
            "reading_id",
            "category",
            "overall",
            "total_votes",
            "helpfulness",
        )
        return self._launch(
            matches, self._matches.append, [self._matches], mode="append"
        )

    def _once(
        self, stream: DataFrame, id_col: str, time_col: str, *columns: str
    ) -> DataFrame:
        """Drop rows with an incomplete review key and deduplicate redelivered rows."""
        df = dedupe_within_partitions(
            filter_complete_keys(stream).select(
                id_col, time_col, *REVIEW_KEY, *columns
            ),
            [id_col],
        )
        if self.max_delay:
            df = df.withWatermark(time_col, self.max_delay)
        return df.dropDuplicates([id_col, time_col])

    def result(self) -> DataFrame:
        """Return one row per matched pair of message and early reading."""
        return self._matches.read()
