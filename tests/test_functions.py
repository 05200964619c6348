"""Test column expressions against Spark ML transformers and plain Python equivalents."""

import hashlib
from datetime import UTC, date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import Bucketizer, Tokenizer
from pyspark.sql.functions import col

from aislewise.functions import buckets, dates, sampling, text, votes
from tests.compare import rows_of
from tests.made_up import create_df, epoch_seconds

batch_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate_columns(spark, data_type, values, *columns):
    """Load `values` into column `x` and return the evaluated expressions in input order."""
    rows = rows_of(
        create_df(spark, [(value,) for value in values], f"x {data_type}").select(
            *columns
        )
    )
    return rows if len(columns) > 1 else [value for (value,) in rows]


def test_tokens_drop_only_trailing_empty_strings(spark):
    cases = {
        "Hi, there!": ["hi,", "there!"],
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "a  ": ["a"],
        "a\tb\nc\x0bd\fe\rf\r\n": list("abcdef"),
        "a\xa0b c\x85d\x1ce ": ["a\xa0b c\x85d\x1ce "],
        "": [""],
        " \t ": [],
        None: None,
    }
    actual = evaluate_columns(
        spark, "string", cases, text.tokens("x"), text.word_count("x")
    )
    assert actual == [(t, None if t is None else len(t)) for t in cases.values()]


@batch_settings
@given(st.lists(st.text(" \t\n\x0b\f\r\xa0 \x00aB.ÉЖİß😀", max_size=12), min_size=40))
def test_tokens_match_ml_tokenizer(spark, texts):
    reviews = create_df(spark, [(value,) for value in texts], "x string")
    tokenized_df = Tokenizer(inputCol="x", outputCol="expected").transform(reviews)
    for expected, tokens, count, words in rows_of(
        tokenized_df.select(
            "expected", text.tokens("x"), text.word_count("x"), text.words("x")
        )
    ):
        assert (tokens, count, words) == (
            expected,
            len(expected),
            [t for t in expected if t],
        )


def test_terms_are_lowercased_and_drop_punctuation(spark):
    actual = evaluate_columns(
        spark, "string", ["Great!  GREAT, très-bien 2", "...", None], text.terms("x")
    )
    assert actual == [["great", "great", "très", "bien", "2"], [], None]


def test_helpfulness_is_zero_without_votes_and_not_clamped_or_imputed(spark):
    cases = [
        ([3, 4], 0.75),
        ([0, 0], 0.0),
        ([None, 0], 0.0),
        ([6, 4, 9], 1.5),
        ([1, -2], -0.5),
        ([None, 4], None),
        ([3], None),
        ([], None),
        (None, None),
    ]
    ratio = votes.helpfulness(votes.helpful_votes("x"), votes.total_votes("x"))
    actual = evaluate_columns(
        spark, "array<bigint>", [pair for pair, _ in cases], ratio
    )
    assert actual == [expected for _, expected in cases]


def test_thresholds_are_exclusive_and_false_for_null(spark):
    assert evaluate_columns(
        spark, "bigint", [10, 11, None], votes.exceeds_vote_threshold("x")
    ) == [False, True, False]
    assert evaluate_columns(
        spark, "double", [3, 3.5, None], votes.is_positive("x")
    ) == [False, True, False]


def test_buckets_match_ml_bucketizer(spark):
    counts = spark.range(1, 2_500).select(col("id").cast("double").alias("x"))
    splits = [float(edge) for edge in buckets.LENGTH_SPLITS]
    bucketized_df = Bucketizer(
        splits=splits, inputCol="x", outputCol="expected"
    ).transform(counts)
    assert bucketized_df.filter(
        ~buckets.bucket("x").eqNullSafe(col("expected"))
    ).isEmpty()


def test_out_of_range_values_have_null_bucket_and_label(spark):
    bucket_index = buckets.bucket("x", [1, 3, 5])
    label = buckets.bucket_label(bucket_index, ["short", "long"])
    assert evaluate_columns(
        spark, "double", [None, 0, 1, 3, 5, 6], bucket_index, label
    ) == [
        (None, None),
        (None, None),
        (0, "short"),
        (1, "long"),
        (1, "long"),
        (None, None),
    ]


@pytest.mark.parametrize("splits", [[], [1], [1, 1], [2, 1, 3]])
def test_splits_must_be_strictly_increasing(spark, splits):
    with pytest.raises(ValueError, match="rising"):
        buckets.bucket("x", splits)


def test_histogram_bins_are_centered_and_right_closed(spark):
    actual = evaluate_columns(
        spark, "bigint", [0, 100, 101, 300, 301, None], buckets.bin_center("x")
    )
    assert actual == [0, 0, 200, 200, 400, None]


def test_date_fields_use_utc_regardless_of_session_time_zone(strained):
    timestamps = [
        1,
        epoch_seconds(2024) - 1,
        epoch_seconds(2024),
        epoch_seconds(2024, 3) - 1,
        epoch_seconds(2099, 12, 31),
    ]
    month = dates.month_start(dates.month_number("x"))
    days = [datetime.fromtimestamp(ts, UTC).date() for ts in timestamps]
    actual = evaluate_columns(
        strained, "bigint", timestamps, dates.utc_date("x"), dates.utc_year("x"), month
    )
    assert actual == [(day, day.year, day.replace(day=1)) for day in days]


def test_next_monday_is_strictly_later(strained):
    monday = datetime(2025, 1, 6, tzinfo=UTC)
    timestamps = [
        monday - timedelta(microseconds=1),
        monday,
        datetime(1969, 12, 28, 23, tzinfo=UTC),
    ]
    actual = evaluate_columns(strained, "timestamp", timestamps, dates.next_monday("x"))
    assert actual == [date(2025, 1, 6), date(2025, 1, 13), date(1969, 12, 29)]


def test_sampling_hash_is_reproducible_outside_spark(spark):
    keys = [-3, 0, 17, 2**40]
    expected = [
        int(hashlib.md5(f"5:{key}".encode()).hexdigest()[:8], 16) / 2**32
        for key in keys
    ]
    assert (
        evaluate_columns(spark, "bigint", keys, sampling.sampling_hash("x", seed=5))
        == expected
    )
