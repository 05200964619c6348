"""Tests for streaming jobs under crashes, restarts and out-of-order data."""

from datetime import date, timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline

from aislewise.operators.customers import reviewer_sessions
from aislewise.sources.json_lines import watch_lines
from aislewise.sources.tables import load_table, watch_table
from aislewise.streaming.intake import FileIngestion, ReviewDeduplicator
from aislewise.streaming.market import (
    DailyVolume,
    LiveScorecard,
    NewReviewers,
    TrendingProducts,
)
from aislewise.streaming.replay import split_batches
from aislewise.streaming.runtime import (
    COMPACTION_INTERVAL,
    STREAM_DEFAULTS,
    dedupe_within_partitions,
)
from aislewise.streaming.sessions import ReviewerSessions
from aislewise.streaming.votes import EarlyVotes, VoteThreshold
from tests.compare import assert_rows, rows_of
from tests.made_up import (
    SECONDS_PER_DAY,
    NEW_YEAR,
    NEW_YEAR_SECONDS,
    make_review,
    table,
    write_json_lines,
)

HOUR = timedelta(hours=1)
INSTANT = timedelta(microseconds=1)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def land(spark, tmp_path):
    """Append rows to a table's landing directory and return a stream that reads from it."""

    def append_rows(*rows, name="review_feed"):
        batch_df = table(spark, name, rows)
        batch_df.write.mode("append").parquet(str(tmp_path / name))
        return spark.readStream.schema(batch_df.schema).parquet(str(tmp_path / name))

    return append_rows


def make_review_message(
    number, reviewer="u", product="p", overall=5.0, second=0, **overrides
):
    review_time = NEW_YEAR_SECONDS + second
    return make_review(
        reviewer,
        product,
        overall,
        delivery_id=number,
        unixReviewTime=review_time,
        **overrides,
    )


def make_vote_reading(number, helpful, offset):
    return make_review(
        "u", "p", reading_id=number, helpful=helpful, read_at=NEW_YEAR + offset
    )


def assert_job_crashes(job, *streams):
    with pytest.raises(StreamingQueryException, match="simulated"):
        job.run(*streams)


def test_split_batches_are_ordered_and_contain_each_row_once(spark):
    def collect_batch_keys(offset):
        df = spark.range(300).select("id", (col("id") % 50 + offset).alias("order"))
        batches = [rows_of(batch) for batch in split_batches(df, "order", 3)]
        assert sorted(row_id for batch in batches for row_id, _ in batch) == list(
            range(300)
        )
        return [[sort_key for _, sort_key in batch] for batch in batches]

    first, second, third = collect_batch_keys(2**40)
    assert max(first) < min(second) <= max(second) < min(third)
    # Batch boundaries are doubles, so keys this large give uneven but complete, ordered batches.
    sort_keys = [
        sort_key for batch in collect_batch_keys(2**60) for sort_key in sorted(batch)
    ]
    assert sort_keys == sorted(sort_keys)


def test_files_are_ingested_exactly_once_after_crash(
    spark, tmp_path, folder, crash_before
):
    input_dir = tmp_path / "films"
    write_json_lines(
        input_dir / "1.json",
        make_review("u1", "p1"),
        make_review("u1", "p1"),
        "not JSON",
        "",
    )
    lines = watch_lines(spark, {"films": str(input_dir)})
    FileIngestion(spark, folder).run(lines)

    write_json_lines(
        input_dir / "2.json",
        make_review("u1", "p1"),
        make_review("u1", "p2"),
        make_review(None, None),
    )
    crash_before("counts/1")
    assert_job_crashes(FileIngestion(spark, folder), lines)

    write_json_lines(
        input_dir / "3.json", make_review("u2", "p2"), make_review("u1", "p2"), "{"
    )
    job = FileIngestion(spark, folder)
    job.run(lines)
    assert_rows(job.result(), [("films", 9, 2, 4, 2)])
    assert job.reviews.read().count() == 7
    assert_rows(job.quarantine.read(), [("films", "not JSON"), ("films", "{")])


def test_replaying_a_written_batch_is_idempotent(spark, folder, land):
    class CrashAfterWriteDeduplicator(ReviewDeduplicator):
        def _store(self, number, batch_df):
            super()._store(number, batch_df)
            raise OSError("simulated crash before Spark records the batch as done")

    assert_job_crashes(
        CrashAfterWriteDeduplicator(spark, folder),
        land(
            make_review_message(2), make_review_message(1), make_review_message(3, None)
        ),
    )
    job = ReviewDeduplicator(spark, folder)
    job.run(
        land(
            make_review_message(1),
            make_review_message(4),
            make_review_message(5, None),
            make_review_message(6, "U"),
        )
    )
    assert_rows(
        job.result().select("delivery_id", "reviewerID"),
        [(1, "u"), (3, None), (6, "U")],
    )


def test_review_edits_retract_previous_version_from_scorecard(
    spark, folder, land, crash_before
):
    voted_fields = {"helpful": [1, 11], "reviewText": "two words"}
    LiveScorecard(spark, folder).run(
        land(
            make_review_message(1, **voted_fields),
            make_review_message(2, "v", second=9, **voted_fields),
        )
    )
    feed = land(
        make_review_message(3, second=1),
        make_review_message(4, "v", overall=1, second=8),
        make_review_message(5, "v", "q"),
    )
    crash_before("scorecard/1")
    assert_job_crashes(LiveScorecard(spark, folder), feed)
    job = LiveScorecard(spark, folder)
    job.run(feed)
    assert_rows(job.scorecard.read(as_of=0), [("a", 2, 2, 2, 2, 100.0, 2.0)])
    assert_rows(job.result(), [("a", 3, 2, 1, 1, 100.0, 2.0)])


def test_messages_past_grace_period_are_written_to_late_table_once(
    spark, folder, land, crash_before
):
    at_cutoff = make_review_message(2, overall=1, received_at=NEW_YEAR + 48 * HOUR)
    past_cutoff = make_review_message(
        3, reviewText="kept whole", received_at=NEW_YEAR + 48 * HOUR + INSTANT
    )
    early = make_review_message(1, overall=4, received_at=NEW_YEAR - HOUR)
    DailyVolume(spark, folder).run(land(early, at_cutoff))
    feed = land(early, at_cutoff, past_cutoff, past_cutoff)
    crash_before("days/1")
    assert_job_crashes(DailyVolume(spark, folder), feed)
    job = DailyVolume(spark, folder)
    job.run(feed)
    assert_rows(job.result(), [("a", date(2025, 1, 1), 2, 1, 2.5)])
    assert_rows(job.late.read(), rows_of(table(spark, "review_feed", [past_cutoff])))


def test_running_job_counts_late_reviewers_once_per_window(spark, folder, land):
    job = TrendingProducts(spark, folder, interval="0 seconds", days=2)
    query = job.start(
        land(
            make_review_message(1, second=SECONDS_PER_DAY),
            make_review_message(2, product="o", second=SECONDS_PER_DAY),
        )
    )
    try:
        assert all(spark.conf.get(key, None) is None for key in STREAM_DEFAULTS)
        query.processAllAvailable()
        land(
            make_review_message(3, second=SECONDS_PER_DAY - 1),
            make_review_message(4, "v"),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        job.result(n=1).select("window_start", "asin", "reviewer_count"),
        [
            (date(2024, 12, 31), "p", 2),
            (date(2025, 1, 1), "p", 2),
            (date(2025, 1, 2), "o", 1),
        ],
    )


def test_out_of_order_message_updates_reviewer_first_seen_date(spark, folder, land):
    archive_df = table(
        spark,
        "reviews",
        [make_review("known", "p"), make_review("u", "p", category="b")],
    )
    next_day = {"received_at": NEW_YEAR + 24 * HOUR}
    NewReviewers(spark, folder, archive_df).run(
        land(
            make_review_message(1, **next_day), make_review_message(2, "v", **next_day)
        )
    )
    job = NewReviewers(spark, folder, archive_df)
    job.run(
        land(
            make_review_message(3),
            make_review_message(4, "known"),
            make_review_message(5, None),
        )
    )
    assert_rows(
        job.result(), [("a", date(2025, 1, 1), 1, 2), ("a", date(2025, 1, 2), 1, 3)]
    )


def test_compaction_preserves_results_of_multi_batch_backlog(spark, tmp_path, folder):
    num_batches = COMPACTION_INTERVAL + 2
    rows = [
        make_review_message(n, f"u{n % 3}", "p", n % 5, second=n, helpful=[0, n])
        for n in range(num_batches)
    ]
    feed = table(spark, "review_feed", rows)
    feed.write.option("maxRecordsPerFile", 1).parquet(
        str(tmp_path / "review_feed.parquet")
    )
    job = LiveScorecard(spark, folder)
    job.run(watch_table(spark, str(tmp_path), "review_feed", batch_bytes=1))
    assert job.scorecard.next_version() == num_batches
    assert_rows(job.result(), [("a", 3, 3, 3, 0, 0.0, None)])


def test_late_message_merges_two_sessions(spark, folder, land):
    job = ReviewerSessions(spark, folder)
    start = NEW_YEAR_SECONDS
    job.run(
        land(
            make_review_message(1),
            make_review_message(2, second=3600),
            make_review_message(3, second=5401),
            make_review_message(4, "v"),
        )
    )
    assert job.result().count() == 4
    job.run(
        land(
            make_review_message(1),
            make_review_message(5, product=None, second=1800, category="b"),
        )
    )
    assert_rows(
        job.result(),
        [
            ("u", start, start + 3600, 3, 1, 2),
            ("u", start + 5401, start + 5401, 1, 1, 1),
            ("v", start, start, 1, 1, 1),
        ],
    )


def test_late_reading_updates_first_threshold_crossing(spark, folder, land):
    job = VoteThreshold(spark, folder)
    job.run(
        land(
            make_vote_reading(1, [6, 12], 2 * HOUR),
            make_vote_reading(2, [1, 4], 3 * HOUR),
            name="vote_readings",
        )
    )
    job.run(
        land(
            make_vote_reading(3, [0, 11], HOUR),
            make_vote_reading(4, [None, 30], 4 * HOUR),
            name="vote_readings",
        )
    )
    crossed_at = (NEW_YEAR + HOUR).replace(tzinfo=None)
    assert_rows(job.result(), [("a", "u", "p", 3, crossed_at, 4, 0.25)])


@pytest.mark.parametrize("max_delay", [None, "30 days"])
def test_interval_join_buffers_readings_and_has_inclusive_bounds(
    spark, folder, land, max_delay
):
    offsets = [-INSTANT, 0 * HOUR, 168 * HOUR, 168 * HOUR + INSTANT]
    readings = [
        make_vote_reading(reading_id, [1, 2], offset)
        for reading_id, offset in enumerate(offsets)
    ]
    job = EarlyVotes(spark, folder, max_delay=max_delay)
    job.run(
        land(make_review_message(9, "someone else")),
        land(*readings, name="vote_readings"),
    )
    job.run(
        land(make_review_message(1), make_review_message(1)),
        land(readings[1], name="vote_readings"),
    )
    assert_rows(job.result(), [(1, 1, "a", 5.0, 2, 0.5), (1, 2, "a", 5.0, 2, 0.5)])


def test_watermarks_evict_expired_state(spark, folder, land):
    job = EarlyVotes(spark, folder, max_delay="1 day")
    for month in range(3):
        offset = month * 720 * HOUR
        feed = land(make_review_message(month, received_at=NEW_YEAR + offset))
        query = job.start(
            feed, land(make_vote_reading(month, [1, 2], offset), name="vote_readings")
        )
        query.awaitTermination()
    operators = query.lastProgress.stateOperators
    assert [operator.numRowsRemoved > 0 for operator in operators] == [True] * 3


def test_daily_volume_is_independent_of_batching_and_row_order(
    spark, medium_dir, tmp_path
):
    feed = load_table(spark, medium_dir, "review_feed")
    feed.repartition(4).write.parquet(str(tmp_path / "review_feed.parquet"))
    single_batch_job, multi_batch_job = (
        DailyVolume(spark, str(tmp_path / name)) for name in ("one", "four")
    )
    single_batch_job.run(watch_table(spark, str(tmp_path), "review_feed"))
    multi_batch_job.run(watch_table(spark, str(tmp_path), "review_feed", batch_bytes=1))
    assert (
        single_batch_job.late.next_version(),
        multi_batch_job.late.next_version(),
    ) == (1, 4)
    assert_rows(multi_batch_job.result(), rows_of(single_batch_job.result()))
    assert_rows(multi_batch_job.late.read(), rows_of(single_batch_job.late.read()))

    total_count = (
        multi_batch_job.result()
        .agg(F.sum(expr("on_time_count + late_count")))
        .first()[0]
    )
    assert (
        total_count
        == feed.filter("unixReviewTime > 0").select("delivery_id").distinct().count()
    )
    state_df = spark.read.format("statestore").load(
        f"{multi_batch_job.folder}/checkpoint"
    )
    assert "string" not in state_df.schema.simpleString()


def test_multi_day_session_is_extended_after_crash(spark, folder, land, crash_before):
    job = ReviewerSessions(spark, folder)
    start = NEW_YEAR_SECONDS
    three_day_session = [make_review_message(n, second=1800 * n) for n in range(144)]
    job.run(
        land(
            *three_day_session,
            make_review_message(200, second=9 * SECONDS_PER_DAY),
            make_review_message(201, "v", second=-9 * SECONDS_PER_DAY),
        )
    )
    feed = land(make_review_message(202, product="q", second=3 * SECONDS_PER_DAY))
    crash_before("sessions/1")
    assert_job_crashes(job, feed)
    job.run(feed)
    assert_rows(
        job.result(),
        [
            ("u", start, start + 3 * SECONDS_PER_DAY, 145, 2, 1),
            ("u", start + 9 * SECONDS_PER_DAY, start + 9 * SECONDS_PER_DAY, 1, 1, 1),
            ("v", start - 9 * SECONDS_PER_DAY, start - 9 * SECONDS_PER_DAY, 1, 1, 1),
        ],
    )


def test_stateful_sessionization_matches_batch_result(spark, folder, land):
    rng = Random(1)
    job = ReviewerSessions(spark, folder, max_held=4)
    rows = [
        make_review_message(
            n,
            f"u{n % 3}",
            rng.choice(["p", "q", None]),
            second=900 * rng.randrange(200),
        )
        | {"category": rng.choice("ab")}
        for n in range(240)
    ]
    for batch in (rows[:100], rows[80:180], rows[170:] + rows[:9]):
        job.run(land(*batch))
    assert_rows(
        job.result(), rows_of(reviewer_sessions(table(spark, "review_feed", rows)))
    )
    state_df = spark.read.load(
        f"{folder}/checkpoint", "statestore", stateVarName="sessions"
    )
    buffer_sizes_df = (
        state_df.select(inline("value.sessions")).select(F.size("messages")).distinct()
    )
    assert_rows(buffer_sizes_df, [(size,) for size in range(5)])


def test_dedupe_within_partitions_keeps_latest_row_per_key(spark):
    df = spark.range(9_000, numPartitions=3).selectExpr(
        "nullif(id % 2, 0) k", "nullif(id, 4) n"
    )
    expected = [
        (n % 2 or None, n) for end in (3_000, 6_000, 9_000) for n in (end - 2, end - 1)
    ]
    assert_rows(dedupe_within_partitions(df, ["k"], greatest=["n"]), expected)


def test_join_matches_are_written_exactly_once_after_crash(
    spark, folder, land, crash_before
):
    job = EarlyVotes(spark, folder)
    reading = make_vote_reading(1, [1, 2], HOUR)
    streams = land(make_review_message(1)), land(reading, name="vote_readings")
    crash_before("matches/0")
    assert_job_crashes(job, *streams)
    job.run(
        land(make_review_message(1), make_review_message(2)),
        land(reading, name="vote_readings"),
    )
    assert_rows(job.result().select("delivery_id", "reading_id"), [(1, 1), (2, 1)])


def test_readings_with_skewed_join_key_are_distributed_across_tasks(
    strained, tmp_path, folder
):
    readings = [
        make_vote_reading(n, [1, 2], HOUR) | {"asin": f"p{n % 3 and n}"}
        for n in range(600)
    ]
    messages = [make_review_message(n, product=f"p{n}") for n in range(600)]
    streams = []
    for name, rows in (("review_feed", messages), ("vote_readings", readings * 2)):
        table(strained, name, rows).write.parquet(str(tmp_path / f"{name}.parquet"))
        streams.append(watch_table(strained, str(tmp_path), name))
    job = EarlyVotes(strained, folder)
    job.run(*streams)
    assert job.result().count() == 600
    hot_key_counts_df = (
        job.result().filter("delivery_id = 0").groupBy("_metadata.file_name").count()
    )
    assert max(count for _, count in rows_of(hot_key_counts_df)) < 100


def test_lost_checkpoint_raises_instead_of_skipping_data(spark, folder, land):
    job = LiveScorecard(spark, folder)
    for version in range(2):
        job.scorecard.replace(version, spark.range(1))
    with pytest.raises(StreamingQueryException, match="older than its tables"):
        job.run(land(make_review_message(1)))
