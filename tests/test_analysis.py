"""Test the analysis steps on 14 synthetic reviews against hand-computed results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, nullif

from aislewise.operators import audit, features, joins, metrics, prepare, scorecard
from aislewise.operators.dedupe import dedupe_with_counts, dedupe_reviews
from aislewise.schema import REVIEW_KEY
from tests.compare import assert_rows, rows_of
from tests.made_up import create_df, words

SCHEMA = """review_id bigint, category string, reviewerID string, asin string, overall double,
    helpful array<bigint>, reviewText string"""
REVIEWS = [
    (1, "a", "U1", "P1", 5, [9, 12], "Great Movie"),
    (2, "a", "U1", "P1", 1, [0, 20], "later copy"),
    (3, "a", "U1", "P2", 4, [0, 0], "no votes"),
    (4, "a", "U2", "P1", 5, [10, 10], "ten votes"),
    (5, "a", "U2", "P2", 3, [11, 11], words(200)),
    (6, "a", "U3", "P1", 4, [5, 20], words(201)),
    (7, "a", "U3", "P2", 1, [0, 16], ""),
    (8, "a", "U4", "P1", 5, None, "null votes"),
    (9, "b", "U1", "P1", 5, [20, 40], words(1801)),
    (10, "b", "U5", "P3", 2, [3, 12], "   "),
    (11, "b", "U6", "P3", 4, [12, 12], None),
    (12, "b", "U7", "P3", 5, [3], "short array"),
    (13, "c", "U8", "P4", 5, [1, 2], "first"),
    (14, "c", "U8", "P4", 5, [30, 30], "voted copy"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return create_df(spark, REVIEWS, SCHEMA)


@pytest.fixture(scope="module")
def deduped(raw):
    return dedupe_reviews(raw, order_by=["review_id"])


@pytest.fixture(scope="module")
def voted(raw):
    return features.review_features(raw, order_by=["review_id"])


def ids(df):
    return sorted(review_id for (review_id,) in rows_of(df.select("review_id")))


def test_dedupe_is_idempotent(deduped):
    assert ids(deduped) == [1, *range(3, 14)]
    assert_rows(dedupe_reviews(deduped), rows_of(deduped))


def test_dedupe_keeps_smallest_row_by_default_regardless_of_partitioning(raw):
    no_id_df = raw.drop("review_id")
    expected = [row[1:] for row in REVIEWS if row[0] not in (1, 14)]
    assert_rows(dedupe_reviews(no_id_df.repartition(7)), expected)
    assert_rows(dedupe_reviews(no_id_df.orderBy(desc("overall")).coalesce(1)), expected)
    counted_df = dedupe_with_counts(no_id_df)
    assert_rows(counted_df.drop("copies"), expected)
    assert_rows(counted_df.agg(F.sum("copies")), [(14,)])


def test_duplicate_and_missing_value_audits(raw, deduped):
    assert_rows(
        audit.duplicate_audit(raw), [("a", 8, 7, 1), ("b", 4, 4, 0), ("c", 2, 1, 1)]
    )
    assert_rows(
        audit.missing_audit(deduped),
        [("a", "helpful", 1), ("b", "helpful", 0), ("c", "helpful", 0)],
    )


def test_features_exclude_high_vote_duplicates_and_reviews_at_vote_threshold(voted):
    assert_rows(
        voted.select("review_id", "helpfulness", "word_count"),
        [
            (1, 0.75, 2),
            (5, 1.0, 200),
            (6, 0.25, 201),
            (7, 0.0, 1),
            (9, 0.5, 1801),
            (10, 0.25, 0),
            (11, 1.0, None),
        ],
    )


def test_word_counts_match_exploded_token_counts(deduped):
    expected_df = (
        features.explode_tokens(features.tokenize(deduped)).groupBy(*REVIEW_KEY).count()
    )
    assert_rows(
        features.word_counts(deduped).filter("word_count > 0"), rows_of(expected_df)
    )


def test_feature_tables_are_joined_by_key_not_row_order(deduped):
    reviews = deduped.withColumn("reviewerID", nullif("reviewerID", lit("U1")))
    ratios = features.helpfulness_ratio(features.unpack_votes(reviews))
    votes = ratios.select(*REVIEW_KEY, "total_votes", "helpfulness").orderBy(
        desc("asin")
    )
    filtered_df = prepare.filter_by_votes(joins.attach_helpfulness(reviews, votes))
    joined_df = joins.attach_word_counts(
        filtered_df, features.word_counts(reviews).repartition(3)
    )
    columns = ["review_id", "helpfulness", "word_count"]
    assert_rows(
        joined_df.select(columns),
        rows_of(features.review_features(reviews).select(columns)),
    )


def test_ratings_are_sorted_by_descending_frequency(deduped):
    ratings = metrics.ratings_by_frequency(deduped.filter("category = 'a'"), by=())
    assert rows_of(ratings) == [
        (5.0, 3, 3 / 7, 1),
        (4.0, 2, 2 / 7, 2),
        (1.0, 1, 1 / 7, 3),
        (3.0, 1, 1 / 7, 4),
    ]


def test_chart_series(voted):
    assert_rows(
        metrics.helpfulness_by_rating(voted, by=()),
        [
            (1.0, 1, 0.0),
            (2.0, 1, 0.25),
            (3.0, 1, 1.0),
            (4.0, 2, 0.625),
            (5.0, 2, 0.625),
        ],
    )
    assert_rows(
        metrics.word_count_histogram(voted),
        [
            ("a", 0, 2, 101.0),
            ("a", 200, 2, 101.0),
            ("b", 0, 1, 900.5),
            ("b", 1800, 1, 900.5),
        ],
    )
    assert_rows(
        metrics.helpfulness_by_length(voted),
        [
            ("a", 0, "0-200", 3, 1.75 / 3),
            ("a", 1, "200-400", 1, 0.25),
            ("b", 9, "1800-Inf", 1, 0.5),
        ],
    )


def test_ungrouped_metrics(raw, deduped, voted):
    assert_rows(audit.duplicate_audit(raw, by=()), [(14, 12, 2)])
    assert_rows(
        audit.missing_audit(deduped, ["reviewText"], by=()), [("reviewText", 1)]
    )
    assert_rows(metrics.review_count(deduped, by=()), [(12,)])
    assert_rows(metrics.reviewer_count(deduped, by=()), [(8,)])
    assert_rows(metrics.mean_word_count(voted, by=()), [(2205 / 6,)])
    assert_rows(metrics.positive_count(voted, by=()), [(4,)])
    assert_rows(metrics.satisfaction(voted, by=()), [(7, 4, 400 / 7)])
    assert_rows(metrics.satisfaction(voted.limit(0), by=()), [(0, 0, None)])


def test_thresholds_are_configurable(raw, voted):
    assert ids(features.review_features(raw, more_than=16, order_by=["review_id"])) == [
        6,
        9,
    ]
    assert ids(prepare.filter_positive(voted, above=4)) == [1, 9]
    assert_rows(
        metrics.word_count_histogram(voted, width=1000, by=()),
        [(0, 5, 367.5), (2000, 1, 367.5)],
    )


def test_scorecard_keeps_category_with_no_reviews_above_vote_threshold(raw):
    assert_rows(
        scorecard.category_scorecard(raw, order_by=["review_id"]),
        [
            ("a", 7, 4, 4, 2, 50.0, 101.0),
            ("b", 4, 4, 3, 2, 200 / 3, 900.5),
            ("c", 1, 1, 0, 0, None, None),
        ],
    )


def test_recommendation_prioritizes_sales_over_satisfaction_and_ranks_nulls_last(spark):
    schema = """category string, review_count bigint, reviewer_count bigint,
        satisfaction_pct double, avg_word_count double"""
    rows = [
        ("books", 980, 68, 65.0, 207.0),
        ("drama", 1700, 124, None, None),
        ("films", 1700, 124, 55.0, 296.0),
        ("games", 1700, 124, 55.0, 300.0),
    ]
    assert_rows(
        scorecard.category_recommendation(create_df(spark, rows, schema)),
        [
            ("books", 4, 4, 1, 3, False),
            ("drama", 1, 1, 4, 4, False),
            ("films", 1, 1, 2, 2, True),
            ("games", 1, 1, 2, 1, False),
        ],
    )


def test_projection_cast_and_preview(raw):
    assert prepare.project_reviews(
        raw, keep=REVIEW_KEY, drop=["category"]
    ).columns == list(REVIEW_KEY[1:])
    assert "helpful" not in prepare.project_reviews(raw, drop=["helpful"]).columns
    cast_df = prepare.cast_numeric(raw.filter("review_id = 1"), ["review_id", "asin"])
    assert_rows(cast_df.select("review_id", "asin"), [(1.0, None)])
    assert prepare.preview(raw).count() == 6
    assert ids(prepare.preview(raw, 2, [desc("review_id")])) == [13, 14]
    assert ids(prepare.preview(raw, 1, ["review_id"], by=["category"])) == [1, 9, 13]


def test_keyed_sample_is_independent_of_partitioning_and_other_rows(spark):
    reviews = spark.range(4_000).toDF("review_id")
    sampled_ids = ids(prepare.sample_reviews(reviews, 0.1, key="review_id"))
    assert 340 < len(sampled_ids) < 460
    subset_df = reviews.filter("review_id >= 1000").repartition(5)
    subset_sampled_ids = ids(prepare.sample_reviews(subset_df, 0.1, key="review_id"))
    assert subset_sampled_ids == [
        review_id for review_id in sampled_ids if review_id >= 1000
    ]


def test_unkeyed_sample_is_reproducible_and_without_replacement(spark):
    reviews = spark.range(4_000).toDF("review_id")
    sampled_ids = ids(prepare.sample_reviews(reviews, 0.1))
    assert 340 < len(set(sampled_ids)) == len(sampled_ids) < 460
    assert ids(prepare.sample_reviews(reviews, 0.1)) == sampled_ids
    with pytest.raises(ValueError, match="fraction"):
        prepare.sample_reviews(reviews, 1.5)
