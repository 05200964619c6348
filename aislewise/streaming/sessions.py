"""Sessionize each reviewer's messages, as a proxy for shopping baskets."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_first, isnotnull
from pyspark.sql.streaming import (
    StatefulProcessor,
    StatefulProcessorHandle,
    StreamingQuery,
)
from pyspark.sql.types import StructType

from aislewise.concurrency import run_concurrently
from aislewise.functions.dates import SECONDS_PER_DAY, has_time, utc_day
from aislewise.operators.customers import SESSION_GAP_SECONDS, reviewer_sessions
from aislewise.sources.scratch import staged
from aislewise.streaming.runtime import (
    ChangeLog,
    StreamJob,
    dedupe_within_partitions,
    with_keyed_state,
)

MAX_BUFFERED_MESSAGES = 256

_MESSAGE = Row("delivery_id", "unixReviewTime", "category", "asin")
_MESSAGE_TYPE = (
    "struct<delivery_id: long, unixReviewTime: long, category: string, asin: string>"
)
_SESSION = Row(
    "start_time", "end_time", "message_count", "product_count", "category_count"
)
_SESSION_TYPE = "struct<{}>".format(", ".join(f"{name}: long" for name in _SESSION))


class _Session(NamedTuple):
    """One reviewer's session within a day. `messages` is empty once they have been spilled."""

    start: int
    end: int
    messages: frozenset[Row]

    def figures(self) -> Row:
        products = {message.asin for message in self.messages} - {None}
        categories = {message.category for message in self.messages}
        counts = (
            map(len, (self.messages, products, categories))
            if self.messages
            else [None] * 3
        )
        return _SESSION(self.start, self.end, *counts)


class _DailySessionProcessor(StatefulProcessor):
    """Emits the changed sessions for a reviewer and day, and spills messages it cannot buffer."""

    def __init__(self, gap_seconds: int, max_held: int) -> None:
        self.gap, self.max_held = gap_seconds, max_held
        session_type = (
            f"struct<start: long, end: long, messages: array<{_MESSAGE_TYPE}>>"
        )
        self.state_schema = StructType.fromDDL(f"sessions array<{session_type}>")

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("sessions", self.state_schema)

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues
    ) -> Iterator[Row]:
        reviewer_id, day = key
        make_row = partial(Row("reviewerID", "session", "message"), reviewer_id)
        (stored,) = self.state.get() or ([],)
        previous = {
            _Session(start, end, frozenset(_MESSAGE(*message) for message in messages))
            for start, end, messages in stored
        }
        sessions = set(previous)
        for row in rows:
            event_time = row.unixReviewTime
            overlapping = {
                s
                for s in sessions
                if s.start - self.gap <= event_time <= s.end + self.gap
            }
            new = _Session(
                event_time,
                event_time,
                frozenset([_MESSAGE(*(row[name] for name in _MESSAGE))]),
            )
            starts, ends, messages = zip(new, *overlapping)
            merged = _Session(min(starts), max(ends), frozenset().union(*messages))
            if not all(messages) or not self._can_hold(merged, day):
                yield from (make_row(None, message) for message in merged.messages)
                merged = merged._replace(messages=frozenset())
            sessions = sessions - overlapping | {merged}
        if sessions != previous:
            self.state.update(
                ([(*s[:2], list(map(tuple, s.messages))) for s in sessions],)
            )
            yield from (
                make_row(session.figures(), None) for session in sessions - previous
            )

    def _can_hold(self, session: _Session, day: int) -> bool:
        padded_bounds = (session.start - self.gap, session.end + self.gap)
        within_day = all(bound // SECONDS_PER_DAY == day for bound in padded_bounds)
        return within_day and len(session.messages) <= self.max_held


class ReviewerSessions(StreamJob):
    """Incrementally maintains every reviewer's sessions, including open ones.

    Spark's `session_window` either emits a session only after the watermark has finalized it, or
    rewrites all sessions in every batch. This job keeps sessions in keyed state instead, so a late
    message can still merge two old sessions.

    State is keyed by reviewer and day to spread very active reviewers across tasks, and a session
    buffers at most `max_held` messages. Sessions that exceed this limit or may cross midnight spill
    their messages to a table, from which `result` computes exact counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        gap_seconds: int = SESSION_GAP_SECONDS,
        max_held: int = MAX_BUFFERED_MESSAGES,
    ) -> None:
        super().__init__(spark, folder, interval)
        self.gap_seconds = gap_seconds
        self.max_held = max_held
        self._sessions = ChangeLog(
            spark, f"{folder}/sessions", _drop_superseded_sessions
        )
        self._messages = ChangeLog(spark, f"{folder}/messages", DataFrame.distinct)

    def start(self, feed: DataFrame) -> StreamingQuery:
        """Start the query on a stream of feed messages."""
        valid_df = feed.filter(has_time() & col("reviewerID").isNotNull())
        changes = with_keyed_state(
            dedupe_within_partitions(
                valid_df.select("reviewerID", utc_day().alias("day"), *_MESSAGE),
                ["delivery_id"],
            ),
            ["reviewerID", "day"],
            _DailySessionProcessor(self.gap_seconds, self.max_held),
            f"reviewerID string, session {_SESSION_TYPE}, message {_MESSAGE_TYPE}",
        )
        return self._launch(changes, self._store, [self._sessions, self._messages])

    def _store(self, batch_id: int, batch_df: DataFrame) -> None:
        def write_changes(log: ChangeLog, column: str) -> None:
            log.add(
                batch_id,
                changes.filter(isnotnull(column)).select("reviewerID", f"{column}.*"),
            )

        with staged(batch_df) as changes:
            run_concurrently(
                self.spark,
                partial(write_changes, self._sessions, "session"),
                partial(write_changes, self._messages, "message"),
            )

    def result(self) -> DataFrame:
        """Return one row per session."""
        buffered = self._sessions.current().filter(isnotnull("message_count"))
        return buffered.unionByName(
            reviewer_sessions(self._messages.current(), self.gap_seconds)
        )


def _drop_superseded_sessions(sessions: DataFrame) -> DataFrame:
    """Drop outdated versions of each session.

    Sessions only grow and merge, so a row is outdated exactly when another covers its time range.
    """
    window = Window.partitionBy("reviewerID", utc_day("start_time")).orderBy(
        "start_time", desc("end_time"), desc_nulls_first("message_count")
    )
    max_prior_end = F.max("end_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = sessions.withColumn("covered", col("end_time") <= max_prior_end)
    return flagged_df.filter("covered IS NOT TRUE").drop("covered")
