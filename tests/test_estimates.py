"""Test sketch and bootstrap estimates against exact results."""

import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from aislewise.operators import sketches
from aislewise.operators.bootstrap import satisfaction_bootstrap
from aislewise.operators.statistics import helpfulness_regression
from aislewise.plans import estimates, sql
from aislewise.plans.audience import REVIEWER_OVERLAP_SQL
from tests.compare import assert_rows, connect, rows_of
from tests.made_up import create_df, make_review, epoch_seconds, table


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_query(data_dir, query):
    with connect(data_dir) as conn:
        return conn.sql(query).fetchall()


def test_market_size_estimates_are_within_five_percent(spark, data_dir):
    query = f"""SELECT category, year(review_date), count(DISTINCT reviewerID)
        FROM (SELECT *, {sql.REVIEW_DATE} FROM reviews)
        WHERE reviewerID IS NOT NULL AND unixReviewTime > 0 GROUP BY CUBE (1, 2)"""
    expected = {
        (category, year): size
        for category, year, size in run_reference_query(data_dir, query)
    }
    actual = rows_of(estimates.approx_market_size(spark, data_dir))
    assert {(category, year): size for category, year, size in actual} == pytest.approx(
        expected, 0.05
    )


def test_overlap_estimates_are_exact_for_small_markets(spark, data_dir):
    expected = [
        (a, b, size_a + size_b - shared, shared)
        for a, b, size_a, size_b, shared, _ in run_reference_query(
            data_dir, REVIEWER_OVERLAP_SQL
        )
    ]
    assert_rows(estimates.approx_reviewer_overlap(spark, data_dir), expected)


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    def make_market_df(category, start, end):
        return spark.range(start, end).select(
            lit(category).alias("category"),
            col("id").cast("string").alias("reviewerID"),
            lit(epoch_seconds(2020)).alias("unixReviewTime"),
        )

    a_df = make_market_df("a", 0, 500_000)
    b_df = make_market_df("b", 400_000, 700_000)
    sketch_df = sketches.reviewer_sketches(a_df).union(
        sketches.reviewer_sketches(a_df.union(b_df))
    )
    assert sketch_df.agg(F.max(length("sketch"))).first()[0] < 40_000
    totals = sketches.market_size_from_sketches(sketch_df).filter("review_year IS NULL")
    sizes = {category: size for category, _, size in rows_of(totals)}
    assert sizes == pytest.approx({"a": 500_000, "b": 300_000, None: 700_000}, 0.03)
    [(_, _, *overlap)] = rows_of(sketches.approx_reviewer_overlap(a_df.union(b_df)))
    assert overlap == pytest.approx([700_000, 100_000], abs=0.03 * 700_000)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    query = f"""SELECT category, overall, list_sort(list(len({sql.TOKENS})))
        FROM reviews WHERE reviewText IS NOT NULL GROUP BY ALL"""
    groups = {row[:2]: row[2] for row in run_reference_query(data_dir, query)}
    actual = rows_of(estimates.approx_word_count_quantiles(spark, data_dir))
    assert len(actual) == 5 * len(groups)
    for category, overall, percentile, size, estimate in actual:
        word_counts = groups[category, overall]
        ranks = [rank for rank, value in enumerate(word_counts, 1) if value == estimate]
        assert size == len(word_counts)
        assert (
            min(abs(rank - size * percentile / 100) for rank in ranks)
            <= 0.005 * size + 1
        )


def assert_frequent_tokens(actual_df, texts):
    counts = defaultdict(Counter)
    for category, text in texts:
        counts[category].update(re.findall(r"\S+", (text or "").lower(), re.ASCII))
    reported = set()
    for category, token, estimate, total in rows_of(actual_df):
        reported.add((category, token))
        assert total == counts[category].total()
        assert counts[category][token] >= 0.004 * total
        assert abs(estimate - counts[category][token]) <= 0.001 * total
    for category, tokens in counts.items():
        min_count = 0.005 * tokens.total()
        assert {
            (category, token) for token, count in tokens.items() if count >= min_count
        } <= reported


def test_frequent_tokens_are_within_error_bounds(spark, data_dir):
    texts = run_reference_query(data_dir, "SELECT category, reviewText FROM reviews")
    assert_frequent_tokens(estimates.approx_frequent_tokens(spark, data_dir), texts)


def test_frequent_tokens_when_vocabulary_exceeds_sketch_capacity(spark):
    tokens = [f"rare{n}" for n in range(150_000)] + [f"low{n}" for n in range(10)] * 799
    tokens += [f"high{n}" for n in range(42)] * 1_000
    Random(1).shuffle(tokens)
    texts = [
        ("a", " ".join(tokens[start : start + 100]))
        for start in range(0, len(tokens), 100)
    ]
    reviews = create_df(spark, texts, "category string, reviewText string").repartition(
        6
    )
    assert_frequent_tokens(sketches.approx_frequent_tokens(reviews), texts)


def test_bootstrap_matches_direct_resampling_of_reviewers(spark):
    rng = np.random.default_rng(0)
    review_counts = rng.geometric(0.2, 400)
    positives = rng.binomial(review_counts, rng.choice([0.1, 0.9], 400))
    rows = [
        make_review(f"u{reviewer}", f"p{n}", 5 if n < positives[reviewer] else None)
        for reviewer in range(400)
        for n in range(review_counts[reviewer])
    ]
    rows += [make_review(None, "p0"), make_review("alone", "p0", category="b")]
    rows += [
        make_review("pleased", "p0", 5, category="c"),
        make_review("vexed", "p0", 1, category="c"),
    ]
    indices = rng.integers(400, size=(20_000, 400))
    resampled = (
        100 * positives[indices].sum(axis=1) / review_counts[indices].sum(axis=1)
    )

    reviews = table(spark, "reviews", rows)
    actual = sorted(rows_of(satisfaction_bootstrap(reviews)))
    assert actual[0][:3] == (
        "a",
        400,
        pytest.approx(100 * positives.sum() / review_counts.sum()),
    )
    interval = np.percentile(resampled, [2.5, 97.5])
    assert actual[0][3:] == pytest.approx(interval, abs=0.3 * resampled.std())
    assert actual[1:] == [("b", 1, 100.0, 100.0, 100.0), ("c", 2, 50.0, 0.0, 100.0)]
    assert sorted(rows_of(satisfaction_bootstrap(reviews.repartition(7)))) == actual


def test_regression_matches_least_squares_and_returns_null_when_collinear(spark):
    rng = np.random.default_rng(0)
    design = np.column_stack(
        [np.ones(50), rng.integers(1, 6, 50), rng.integers(0, 900, 50)]
    )
    target = design @ [0.2, 0.1, 0.0003] + rng.normal(0, 0.05, 50)
    coefficients, [residual], *_ = np.linalg.lstsq(design, target)
    rows = [
        ("noisy", rating, word_count, y)
        for (_, rating, word_count), y in zip(design, target)
    ]
    rows += [("collinear", n / 10, 7 * n + 3, n % 3) for n in range(30)]
    rows += [
        ("flat", 1, 5, 0.1),
        ("flat", 2, 9, 0.1),
        ("flat", 3, 2, 0.1),
        ("flat", None, 1, 9),
    ]
    schema = "category string, overall double, word_count double, helpfulness double"
    assert_rows(
        helpfulness_regression(create_df(spark, rows, schema)),
        [
            ("noisy", 50, *coefficients, 1 - residual / (50 * target.var())),
            ("collinear", 30, None, None, None, None),
            ("flat", 3, 0.1, 0.0, 0.0, None),
        ],
    )
