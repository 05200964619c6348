"""Test query edge cases on small synthetic datasets against hand-computed results."""

from datetime import UTC, date, datetime, timedelta
from math import sqrt

import pytest

from aislewise.plans.index import QUERIES
from tests.compare import assert_rows
from tests.made_up import (
    SECONDS_PER_DAY,
    make_review,
    epoch_seconds,
    words,
    write_tables,
)

VOTE_FIELDS = {"helpful": [1, 11]}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, *reviews, **tables):
        return QUERIES[name].run(
            spark, write_tables(tmp_path, reviews=reviews, **tables)
        )

    return run_query


def make_review_on_day(day, reviewer, product, overall=5.0, **fields):
    return make_review(
        reviewer, product, overall, unixReviewTime=day * SECONDS_PER_DAY, **fields
    )


def make_review_in_month(year, month, reviewer, overall=5.0, **fields):
    return make_review(
        reviewer,
        f"{year}-{month}",
        overall,
        unixReviewTime=epoch_seconds(year, month),
        **fields,
    )


def test_value_audit_counts_every_violation_per_row(run):
    actual_df = run(
        "value_audit",
        make_review("u", "p", 1, helpful=[2, 2], reviewText="\u00a0"),
        make_review("", "p", 4.5, helpful=[3, 2], reviewText="x"),
        make_review("u", None, None, helpful=[3, 2, 1], reviewText="x"),
        make_review("u", "p", 5, helpful=[None, 2], reviewText="x"),
    )
    assert_rows(
        actual_df.drop("category"),
        [
            ("missing_key", 2, 0.5, 2),
            ("bad_rating", 2, 0.5, 2),
            ("bad_vote_pair", 2, 0.5, 3),
            ("impossible_votes", 1, 0.25, 2),
            ("blank_text", 0, 0.0, None),
        ],
    )


def test_duplicate_conflicts_are_flagged_only_across_vote_or_rating_threshold(run):
    actual_df = run(
        "duplicate_conflicts",
        *[make_review("same", "p")] * 2,
        *[make_review(None, "p", rating, helpful=[0, 10]) for rating in (1, 5, 5)],
        *[make_review("u", "p", rating, **VOTE_FIELDS) for rating in (3, 4)],
        *[make_review("v", "p", rating, **VOTE_FIELDS) for rating in (3, None)],
    )
    assert_rows(
        actual_df.drop("category", "asin"),
        [(3, None, 3, 2, False), (6, "u", 2, 2, True), (8, "v", 2, 2, False)],
    )


def test_crosspost_requires_identical_text_and_valid_timestamp(run):
    posts = [
        (1, "z", "Hi"),
        (1, "y", "Hi"),
        (1, "y", "Hi"),
        (1, "x", "hi"),
        (2, "w", "Hi"),
    ]
    posts += [(0, "a", "Hi"), (0, "b", "Hi"), (1, "c", ""), (1, "d", "")]
    rows = [
        make_review_on_day(day, "u", product, reviewText=text)
        for day, product, text in posts
    ]
    assert_rows(run("crossposted_reviews", *rows), [(1, "a", "u", "z", 2)])


def test_key_variant_audit_normalizes_case_and_whitespace(run):
    rows = [make_review(reviewer, "p") for reviewer in ("u", "U", "u ", "v", None)]
    assert_rows(
        run("key_variant_audit", *rows),
        [("a", "reviewerID", 4, 2, 100.0), ("a", "asin", 1, 1, 0.0)],
    )


def test_growth_is_relative_to_previous_calendar_year(run):
    actual_df = run(
        "yearly_scorecard",
        make_review("u", "p", 4, unixReviewTime=epoch_seconds(2021) - 1, **VOTE_FIELDS),
        make_review_in_month(2021, 1, "u", None, **VOTE_FIELDS),
        make_review_in_month(2021, 2, None),
        make_review_in_month(2023, 1, "u"),
        make_review_in_month(2023, 1, "u", category="b"),
        make_review_on_day(0, "v", "p"),
    )
    assert_rows(
        actual_df,
        [
            ("a", 2020, 1, 1, 100.0, 1.0, None),
            ("a", 2021, 2, 1, 0.0, 1.0, 100.0),
            ("a", 2023, 1, 1, None, 0.5, None),
            ("b", 2023, 1, 1, None, 0.5, None),
        ],
    )


def test_cube_subtotals_average_over_reviews_not_cells(run):
    cases = [(5, 0, 200), (5, 10, 200), (5, 20, 201), (None, 20, 1), (5, None, 1)]
    rows = [
        make_review(
            "u", f"p{n}", rating, helpful=[helpful, 20], reviewText=words(length)
        )
        for n, (rating, helpful, length) in enumerate(cases)
    ]
    cells = [(0, 2, 0.25), (1, 1, 1.0), (None, 3, 0.5)]
    assert_rows(
        run("helpfulness_cube", *rows),
        [
            (category, rating, *cell)
            for category in ("a", None)
            for rating in (5.0, None)
            for cell in cells
        ],
    )


def test_threshold_sweep_keeps_empty_groups_and_ranks_ties_equally(run):
    actual_df = run(
        "vote_threshold_sweep",
        make_review("u", "p", 4, helpful=[0, 10]),
        make_review("v", "p", 3),
        make_review("u", "p", 5, helpful=[0, 11], category="b"),
    )
    tied = [
        (category, threshold, 1, 1, 100.0, 1)
        for category in "ab"
        for threshold in (0, 5)
    ]
    empty = [
        (category, threshold, 0, 0, None, None)
        for category in "ab"
        for threshold in (20, 50, 100)
    ]
    at_boundary = [("a", 10, 0, 0, None, None), ("b", 10, 1, 1, 100.0, 1)]
    unfiltered = [("a", None, 2, 1, 50.0, 2), ("b", None, 1, 1, 100.0, 1)]
    assert_rows(actual_df, tied + empty + at_boundary + unfiltered)


def test_satisfaction_gap_uses_pooled_proportion(run):
    ratings = {"a": [5, 5, 4, 4], "b": [3, 1, None, 2], "c": [5]}
    rows = [
        make_review(f"u{n}", "p", rating, category=category, **VOTE_FIELDS)
        for category in ratings
        for n, rating in enumerate(ratings[category])
    ]
    assert_rows(
        run("satisfaction_gap_test", *rows),
        [
            ("a", "b", 4, 4, 100.0, sqrt(8), True),
            ("a", "c", 4, 1, 0.0, None, False),
            ("b", "c", 4, 1, -100.0, -sqrt(5), True),
        ],
    )


def test_vote_reading_at_monday_midnight_applies_to_next_weekly_snapshot(run):
    monday = datetime(2025, 1, 6, tzinfo=UTC)
    readings = [
        make_review(
            "u", "p", helpful=[0, 11], read_at=monday - timedelta(microseconds=1)
        ),
        make_review("v", "p", helpful=[0, 50], read_at=monday),
        make_review("v", "p", helpful=None, read_at=monday),
    ]
    rows = [make_review("u", "p", 5), make_review("v", "p", 1, **VOTE_FIELDS)]
    assert_rows(
        run("satisfaction_as_of", *rows, vote_readings=readings),
        [("a", date(2025, 1, 6), 2, 1, 50.0), ("a", date(2025, 1, 13), 1, 1, 100.0)],
    )


def test_rank_correlation_uses_average_rank_for_ties(run):
    cases = [("a", 1, 0), ("a", 1, 10), ("a", 4, 50), ("b", 1, 0), ("b", 1, 10)]
    rows = [
        make_review(
            "u",
            f"p{n}",
            category=category,
            helpful=[helpful, 100],
            reviewText=words(length),
        )
        for n, (category, length, helpful) in enumerate(cases)
    ]
    assert_rows(
        run("length_helpfulness_correlation", *rows),
        [("a", 3, 9 / sqrt(6 * 14), sqrt(3) / 2), ("b", 2, None, None)],
    )


def test_word_count_quantiles_are_not_interpolated(run):
    rows = [make_review("u", f"p{n}", reviewText=words(n)) for n in (1, 2, 10, 50)]
    quantiles = {25: 1, 50: 2, 75: 10, 90: 50, 99: 50, 100: 50}
    assert_rows(
        run("word_count_quantiles", *rows, make_review("v", "p", **VOTE_FIELDS)),
        [("a", False, percentile, 4, count) for percentile, count in quantiles.items()],
    )


def test_market_size_total_counts_multi_category_reviewer_once(run):
    rows = [
        make_review("u", "p"),
        make_review("u", "p"),
        make_review("U", "p"),
        make_review("u", "p", category="b"),
    ]
    actual_df = run("market_size", *rows, make_review(None, None, category="c"))
    assert_rows(actual_df, [("a", 2, 2), ("b", 1, 1), ("c", 1, 0), (None, 4, 2)])


def test_approx_market_size_returns_grand_total_when_all_rows_are_filtered_out(run):
    actual_df = run(
        "approx_market_size", make_review("u", "p"), make_review_on_day(1, None, "p")
    )
    assert_rows(actual_df, [(None, None, 0)])


def test_rolling_window_drops_reviewer_after_twelve_months(run):
    events = [(2020, 1, "u"), (2020, 12, "v"), (2021, 1, "v"), (2022, 1, "u")]
    assert_rows(
        run(
            "rolling_market_size", *(make_review_in_month(*event) for event in events)
        ).drop("category"),
        [
            (date(2020, 1, 1), 1, 1, 1),
            (date(2020, 12, 1), 1, 2, 2),
            (date(2021, 1, 1), 1, 1, 2),
            (date(2022, 1, 1), 1, 1, 2),
        ],
    )


def test_cohort_retention_handles_inactive_years(run):
    events = [
        (2020, 12, "u"),
        (2020, 1, "v"),
        (2022, 1, "u"),
        (2022, 2, "u"),
        (2022, 1, "w"),
    ]
    assert_rows(
        run(
            "cohort_retention", *(make_review_in_month(*event) for event in events)
        ).drop("category"),
        [(2020, 0, 2, 1.0), (2020, 2, 1, 0.5), (2022, 0, 1, 1.0)],
    )


def test_right_censored_customer_does_not_lower_repeat_purchase_rate(run):
    events = [(1, "u"), (31, "u"), (1, "v"), (32, "v"), (1, "w"), (1, "w"), (40, "new")]
    rows = [
        make_review_on_day(day, reviewer, f"p{n}")
        for n, (day, reviewer) in enumerate(events)
    ]
    assert_rows(
        run("repeat_purchase_curve", *rows).filter("within_days <= 90"),
        [("a", 30, 4, 1, 100 / 3), ("a", 90, 4, 2, 200 / 3)],
    )


def test_reviewer_overlap_keeps_disjoint_category_pairs(run):
    markets = {"a": ["u", "v", "v"], "b": ["v", "w"], "C": ["x"], "d": [None]}
    rows = [
        make_review(reviewer, "p", category=category)
        for category in markets
        for reviewer in markets[category]
    ]
    assert_rows(
        run("reviewer_overlap", *rows),
        [
            ("a", "b", 2, 2, 1, 1 / 3),
            ("C", "a", 1, 2, 0, 0.0),
            ("C", "b", 1, 2, 0, 0.0),
        ],
    )


def test_shared_reviewers_are_weighted_equally(run):
    rows_a = [
        make_review("u", "p", 5),
        make_review("u", "q", 3),
        make_review("v", "p", 1),
        make_review("w", "p", 5),
    ]
    rows_b = [
        make_review(reviewer, "p", rating, category="b")
        for reviewer, rating in zip("uvw", (4, 2, None))
    ]
    assert_rows(
        run("shared_reviewer_ratings", *rows_a, *rows_b),
        [("a", "b", 2, 2.5, 3.0, 0, 1)],
    )


def test_concentration_is_zero_for_uniform_distribution(run):
    rows = [make_review(reviewer, product) for reviewer, product in zip("uvwx", "pppq")]
    assert_rows(
        run("demand_concentration", *rows, make_review(None, "q")),
        [("a", "product", 2, 3, 0.75, 0.25), ("a", "reviewer", 4, 1, 0.25, 0.0)],
    )


def test_main_category_ties_are_broken_by_code_point(run):
    actual_df = run(
        "reviewer_profiles",
        make_review_on_day(3, "u", "p", 4, helpful=[30, 20]),
        make_review_on_day(0, "u", "p", None, helpful=[None, 11], category="B"),
        make_review("v", "p", None, helpful=[10, 10]),
    )
    review_date = date(1970, 1, 4)
    assert_rows(
        actual_df,
        [
            ("u", 2, 2, "B", 4.0, 2, 1.5, review_date, review_date),
            ("v", 1, 1, "a", None, 0, None, None, None),
        ],
    )


def test_scorecard_keeps_product_with_no_reviews_above_vote_threshold(run):
    actual_df = run(
        "product_scorecard",
        make_review("u", "p", 4, reviewText="a  b ", **VOTE_FIELDS),
        make_review(None, "p", None, **VOTE_FIELDS),
        make_review("v", "p", 1, reviewText=words(99)),
        make_review("u", "q", None),
        make_review("u", None),
    )
    assert_rows(
        actual_df,
        [("a", "p", 3, 2.5, 2, 50.0, 3.0), ("a", "q", 1, None, 0, None, None)],
    )


def test_top_ten_cumulative_share_is_relative_to_all_products(run):
    rows = [make_review("u", product) for product in "abcdefghijk"] + [
        make_review("v", "k", 2)
    ]
    tied_rows = [
        ("a", n, product, 1, (n + 1) / 12, 5.0)
        for n, product in enumerate("abcdefghi", 2)
    ]
    assert_rows(run("top_products", *rows), [("a", 1, "k", 2, 2 / 12, 3.5), *tied_rows])


def test_helpfulness_ties_are_broken_by_votes_then_review_id(run):
    cases = [(4, [6, 12]), (5, [10, 20]), (5, [10, 20]), (5, [10, 10]), (3, [0, 11])]
    rows = [
        make_review(f"u{n}", "p", rating, helpful=votes, reviewText=f" {n}")
        for n, (rating, votes) in enumerate(cases, 1)
    ]
    assert_rows(
        run("most_helpful_reviews", *rows).drop("category", "asin"),
        [("positive", 2, 5.0, 20, 0.5, " 2"), ("critical", 5, 3.0, 11, 0.0, " 5")],
    )


def test_burst_lookback_window_is_exactly_thirty_days(run):
    product_days = [(1, "p"), (31, "p"), (1, "q"), (32, "q")]
    rows = [
        make_review_on_day(day, f"u{day}-{n}", product)
        for day, product in product_days
        for n in range(5)
    ]
    assert_rows(
        run("review_bursts", *rows).select(
            "asin", "review_date", "day_count", "prior_count"
        ),
        [
            (product, date(1970, month, 2), 5, 0)
            for product, month in [("p", 1), ("q", 1), ("q", 2)]
        ],
    )


def test_terms_count_once_per_review_and_neutral_terms_are_excluded(run):
    texts = [(4, "Good good the"), (5, "the odd"), (3, "the odd bad!"), (None, "good")]
    rows = [
        make_review(f"u{n}", "p", rating, reviewText=text)
        for n, (rating, text) in enumerate(texts)
    ]
    assert_rows(
        run(
            "praise_complaint_terms",
            *rows,
            make_review("u", "p", reviewText="x", category="b"),
        ),
        [
            ("a", "praise", 1, "good", 1, 0, 0.5),
            ("a", "complaint", 1, "bad!", 0, 1, -1.0),
            ("a", "complaint", 2, "odd", 1, 1, -0.5),
        ],
    )


def test_single_rating_deviation_is_split_between_product_and_reviewer_bias(run):
    # Both bias terms converge to the solution of 6x = 2 - x.
    rows = [
        make_review("u", "p", 5),
        make_review("v", "q", 1),
        make_review("w", "q", 10),
    ]
    assert_rows(
        run("leniency_adjusted_ratings", *rows),
        [("a", "p", 1, 5.0, 3 + 2 / 7), ("a", "q", 1, 1.0, 3 - 2 / 7)],
    )


def test_same_day_purchases_are_ordered_by_review_id(run):
    events = [(4, "a"), (1, "a"), (1, "b"), (6, "a"), (0, "b")]
    rows = [
        make_review_on_day(day, "u", f"p{n}", category=category)
        for n, (day, category) in enumerate(events)
    ]
    assert_rows(
        run("next_purchase_flow", *rows, make_review_on_day(2, "v", "p")),
        [("a", "b", 1, 0.5, 0.0), ("b", "a", 1, 1.0, 3.0), ("a", "a", 1, 0.5, 2.0)],
    )


def test_rating_history_excludes_reviews_with_same_timestamp(run):
    ratings = [(1, 1), (2, 10), (2, 4), (3, 5), (1, None), (0, 5)]
    rows = [
        make_review_on_day(day, f"u{n}", "p", rating)
        for n, (day, rating) in enumerate(ratings)
    ]
    assert_rows(
        run("product_rating_history", *rows).select(
            "review_id", "prior_count", "prior_avg_rating"
        ),
        [(1, 0, None), (2, 1, 1.0), (3, 1, 1.0), (4, 3, 5.0)],
    )


def test_tokens_are_lowercased_and_keep_punctuation(run):
    texts = [("u", " É é\tb!"), ("v", "é a\u00a0b"), ("v", "a repeat"), ("w", None)]
    rows = [make_review(reviewer, "p", reviewText=text) for reviewer, text in texts]
    assert_rows(
        run("token_frequencies", *rows).drop("category"),
        [("é", 3, 2), ("b!", 1, 1), ("a\u00a0b", 1, 1)],
    )


def test_first_purchase_effect_is_stratified_by_product_and_year(run):
    actual_df = run(
        "first_purchase_effect",
        *(
            make_review_on_day(day, "keen", f"p{n}")
            for n, day in enumerate([10, 10, 11, 375, 376])
        ),
        make_review_on_day(20, "content", "p0", 4),
        make_review_on_day(30, "put off", "p0", 3),
        make_review_on_day(40, "unrated", "p0", None),
        make_review_on_day(10, "pleased", "q"),
        *(
            make_review_on_day(day, "forgiving", product, 1)
            for day, product in [(10, "q"), (50, "r")]
        ),
        make_review_on_day(400, "alone in that year", "q", 1),
        *(
            make_review_in_month(2024, 1, f"too new {rating}", rating)
            for rating in (1, 5)
        ),
    )
    assert_rows(actual_df, [("a", 2, 3, 2, 3 / 5, 2 / 5)])
