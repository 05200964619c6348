"""Tests for model accuracy on held-out reviews, data leakage and reproducibility."""

from collections import Counter
from datetime import date
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    array_sort,
    bit_xor,
    col,
    expr,
    left,
    lit,
    split,
    translate,
    when,
)

from aislewise.functions.text import terms, word_count
from aislewise.models import ratings, recommend, sentiment, topics
from aislewise.models.forecast import forecast_review_volume
from aislewise.models.helpfulness import predict_helpfulness
from aislewise.models.holdout import hold_out_latest
from aislewise.models.loyalty import predict_repeat_buyers
from aislewise.models.ratings import predict_ratings
from aislewise.models.recommend import recommend_for_customers, recommend_products
from aislewise.models.segments import reviewer_segments
from aislewise.models.sentiment import classify_satisfaction
from aislewise.models.topics import review_topics, telling_terms
from aislewise.plans import inputs, sql
from tests.compare import assert_rows, connect, rows_of
from tests.made_up import make_review, epoch_seconds, table, words


def to_pandas_by_id(df):
    return df.toPandas().set_index("review_id").sort_index()


def rmse(errors) -> float:
    return float(np.sqrt((errors**2).mean()))


def is_recent():
    return col("unixReviewTime") >= epoch_seconds(2023)


def reference_train_test_split(data_dir, condition="true"):
    """Return (train, test) reviews, holding out the latest of each reviewer with 5+ reviews."""
    with connect(data_dir) as conn:
        reviews = conn.sql(f"""WITH {sql.ARCHIVE_CTES}
            SELECT review_id, reviewerID, asin, category || '|' || asin AS item, overall,
                count(*) OVER (PARTITION BY reviewerID) >= 5 AND row_number() OVER (
                    PARTITION BY reviewerID ORDER BY unixReviewTime DESC NULLS LAST, review_id DESC
                ) = 1 AS held
            FROM identified WHERE {condition}""").df()
    return reviews[~reviews.held], reviews[reviews.held]


def test_holds_out_latest_review_per_eligible_reviewer(spark):
    times = {"u": [5, 9, 9, None], "v": [None, None, None], "w": [1, 2]}
    rows = [
        make_review(user, "p", unixReviewTime=time)
        for user in times
        for time in times[user]
    ]
    train_df, test_df = hold_out_latest(table(spark, "reviews", rows), min_reviews=3)
    assert_rows(test_df.select("review_id"), [(3,), (7,)])
    assert train_df.count() == 7


def test_helpfulness_beats_mean_baseline_without_label_leakage(spark, medium_dir):
    reviews = inputs.load_deduped_reviews(spark, medium_dir, word_count=word_count())
    result = to_pandas_by_id(predict_helpfulness(reviews))
    train_df = to_pandas_by_id(reviews.select("review_id", "helpful")).drop(
        result.index
    )
    mean = np.mean([votes[0] / votes[1] for votes in train_df.helpful])
    assert len(train_df) >= 500 and result.predicted.between(0, 1).all()
    assert rmse(result.predicted - result.helpfulness) <= 0.97 * rmse(
        mean - result.helpfulness
    )

    altered_votes = when(is_recent(), lit([0, 99])).otherwise(col("helpful"))
    rerun = to_pandas_by_id(
        predict_helpfulness(reviews.withColumn("helpful", altered_votes).repartition(3))
    )
    assert rerun.predicted.equals(result.predicted)


def test_helpfulness_learns_synthetic_rating_and_length_effects(spark):
    rows = [
        make_review(
            "u",
            "p",
            stars,
            helpful=[int(100 * stars + 60 * np.log1p(length)), 1_000],
            reviewText=words(length),
            unixReviewTime=epoch_seconds(2022 + length % 2),
        )
        for stars in range(1, 6)
        for length in range(1, 80)
    ]
    rows += [
        make_review(None, None, None),
        make_review("u", "p", 10, reviewText=words(20_000), helpful=[1]),
    ]
    reviews = table(spark, "reviews", rows).withColumn("word_count", word_count())
    result = to_pandas_by_id(predict_helpfulness(reviews))
    assert len(result) == 202 and result.predicted.between(0, 1).all()
    assert rmse(result.predicted - result.helpfulness) < 0.1 * result.helpfulness.std()


def test_helpfulness_prediction_is_null_only_without_training_data(spark):
    def predict(*rows):
        reviews = table(spark, "reviews", rows).withColumn("word_count", word_count())
        return predict_helpfulness(reviews).select("helpfulness", "predicted")

    undated_review = make_review("u", "p", None, helpful=[3, 12], category="unseen")
    invalid_review = make_review("v", "p", helpful=[13, 12], unixReviewTime=1)
    assert_rows(predict(undated_review, invalid_review), [(0.25, None), (None, None)])
    training_review = make_review("w", "p", helpful=[6, 12], unixReviewTime=0)
    assert_rows(predict(undated_review, training_review), [(0.25, 0.5)])


def test_satisfaction_is_predicted_from_text_only(spark, medium_dir):
    reviews = inputs.load_deduped_reviews(spark, medium_dir)
    result = to_pandas_by_id(classify_satisfaction(reviews))
    rated = result.dropna(subset="positive").astype({"positive": bool})
    pairwise_diffs = np.subtract.outer(
        rated.probability[rated.positive].to_numpy(),
        rated.probability[~rated.positive].to_numpy(),
    )
    assert result.probability.between(0, 1).all()
    assert (np.sign(pairwise_diffs).mean() + 1) / 2 >= 0.8

    letters = "abcdefghijklmnopqrstuvwxyz"
    altered_df = reviews.withColumns(
        {
            "overall": when(is_recent(), 1.0).otherwise(col("overall")),
            "reviewText": translate("reviewText", letters, letters.upper()),
        }
    )
    rerun = to_pandas_by_id(classify_satisfaction(altered_df.repartition(3)))
    assert rerun.probability.equals(result.probability)


def test_satisfaction_detects_sentiment_terms_at_end_of_long_text(spark):
    rng = Random(8)
    rows = []
    for i in range(300):
        stars, sentiment_terms = [(5, ["Superb!", "lovely"]), (3, ["DULL.", "awful"])][
            i % 2
        ]
        filler = rng.choices([f"word{n}" for n in range(40)], k=rng.choice([3, 2_000]))
        text = " ".join([*filler, rng.choice(sentiment_terms)])
        year = 2022 if i < 200 else 2023
        rows.append(
            make_review(
                "u", "p", stars, reviewText=text, unixReviewTime=epoch_seconds(year)
            )
        )
    rows += [
        make_review("u", "p", None, reviewText=text) for text in (None, "", "\t", "👍")
    ]
    result = to_pandas_by_id(classify_satisfaction(table(spark, "reviews", rows)))
    scores = result.groupby("positive").probability
    assert len(result) == 103 and result.probability.between(0, 1).all()
    assert scores.max()[False] < 0.5 < scores.min()[True]


def test_satisfaction_requires_both_classes_in_training_data(spark):
    rows = [
        make_review("u", "p", 5, reviewText="good", unixReviewTime=1),
        make_review("v", "p", None, reviewText=" ", unixReviewTime=1),
        make_review("w", "p", 1, reviewText="GOOD!"),
        make_review("x", "p", 1, reviewText=None, unixReviewTime=1),
    ]
    single_class_result = classify_satisfaction(table(spark, "reviews", rows))
    assert_rows(single_class_result, [(2, "a", None, None), (3, "a", False, None)])
    rows.append(make_review("y", "p", 3, reviewText="bad", unixReviewTime=1))
    probability = to_pandas_by_id(
        classify_satisfaction(table(spark, "reviews", rows))
    ).probability
    assert probability[3] > probability[2] == pytest.approx(0.5)


def test_predicted_ratings_beat_mean_baseline_without_label_leakage(spark, medium_dir):
    train_df, test_df = reference_train_test_split(
        medium_dir, "overall BETWEEN 1 AND 5"
    )
    reviews = inputs.load_deduped_reviews(spark, medium_dir)
    result = to_pandas_by_id(predict_ratings(reviews))
    assert list(result.index) == sorted(test_df.review_id)
    assert result.predicted.between(1, 5).all()
    baseline = rmse(result.overall - train_df.overall.mean())
    assert rmse(result.overall - result.predicted) <= 0.95 * baseline

    altered_ratings = when(col("review_id").isin(result.index.tolist()), 1.0).otherwise(
        col("overall")
    )
    rerun = to_pandas_by_id(
        predict_ratings(reviews.withColumn("overall", altered_ratings).repartition(3))
    )
    assert rerun.predicted.equals(result.predicted)


def test_predicted_ratings_match_reference_bias_model(strained, awkward_dir):
    train_df, test_df = reference_train_test_split(
        awkward_dir, "overall BETWEEN 1 AND 5"
    )
    mean = train_df.overall.mean()
    item_bias, user_bias = {}, {}

    def fit_bias(key_col, other_col, other_bias):
        residuals = (
            train_df.overall - mean - train_df[other_col].map(other_bias).fillna(0)
        )
        groups = residuals.groupby(train_df[key_col])
        return groups.sum() / (groups.size() + 5)

    history = [(np.inf,)]
    for _ in range(40):
        item_bias = fit_bias("item", "reviewerID", user_bias)
        user_bias = fit_bias("reviewerID", "item", item_bias)
        fitted = (
            mean + train_df["item"].map(item_bias) + train_df.reviewerID.map(user_bias)
        )
        l2_penalty = 5 * (item_bias @ item_bias + user_bias @ user_bias)
        history.append(
            (
                ((train_df.overall - fitted) ** 2).sum() + l2_penalty,
                item_bias,
                user_bias,
            )
        )
    improvements = [before[0] / after[0] - 1 for before, after in pairwise(history)]
    final_iter = next(
        i
        for i, improvement in enumerate(improvements, 1)
        if improvement <= ratings.TOLERANCE
    )
    assert final_iter > 2 and improvements[final_iter] < ratings.TOLERANCE
    _, item_bias, user_bias = history[final_iter]
    estimate = (
        mean
        + test_df["item"].map(item_bias).fillna(0)
        + test_df.reviewerID.map(user_bias)
    )
    result = to_pandas_by_id(
        predict_ratings(inputs.load_deduped_reviews(strained, awkward_dir))
    )
    expected = dict(zip(test_df.review_id, estimate.clip(1, 5)))
    assert result.predicted.to_dict() == pytest.approx(expected, abs=1e-6)


def test_recommendations_match_synthetic_genre_preferences(spark):
    rng = Random(9)
    rows = [make_review(None, "jazz0"), make_review("jazz fan 0", None)]
    for genre in ("jazz", "rock", "folk"):
        for i in range(20):
            purchases = rng.sample(range(12), 6)
            rows += [
                make_review(f"{genre} fan {i}", f"{genre}{product}")
                for product in purchases
            ]
    result = rows_of(recommend_products(table(spark, "reviews", rows)))
    # Each user's training data has five of their genre's twelve products, so the other seven
    # (including the held-out one) must rank highest.
    assert len(result) == 600
    assert all(
        (user[:4] == product[:4]) == (rank <= 7) for user, rank, product in result
    )


def test_sequel_outranks_bestsellers_only_immediately_after_first_part(spark):
    rng = Random(3)
    bestsellers = [f"hit{i}" for i in range(15)]
    histories = {f"u{i}": rng.sample(bestsellers, 6) for i in range(60)}
    histories |= {
        f"fan{n}": [*rng.sample(bestsellers, 3), "first", "sequel", "x"]
        for n in range(4)
    }
    histories["just now"] = [*bestsellers[:4], "first", "held out"]
    histories["long ago"] = ["first", *bestsellers[:4], "held out"]
    rows = [
        make_review(user, product, unixReviewTime=day)
        for user, history in histories.items()
        for day, product in reversed(list(enumerate(history, 1)))
    ]
    result = rows_of(recommend_products(table(spark, "reviews", rows), n=1))
    assert [user for user, _, product in result if product == "sequel"] == ["just now"]


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, medium_dir
):
    train_df, test_df = reference_train_test_split(medium_dir)
    reviews = inputs.load_deduped_reviews(spark, medium_dir)
    result = (
        recommend_products(reviews).toPandas().sort_values(["reviewerID", "position"])
    )
    recommended = result.groupby("reviewerID").asin.agg(set)
    purchased = train_df.groupby("reviewerID").asin.agg(set)
    sales = Counter(train_df.asin)
    bestsellers = sorted(sales, key=lambda product: (-sales[product], product))

    assert list(result.position) == list(range(1, 11)) * len(test_df)
    hits = baseline_hits = 0
    for user, target_asin in zip(test_df.reviewerID, test_df.asin):
        assert (
            len(recommended[user]) == 10
            and recommended[user] <= set(sales) - purchased[user]
        )
        hits += target_asin in recommended[user]
        baseline_hits += (
            target_asin in [p for p in bestsellers if p not in purchased[user]][:10]
        )
    assert hits > 1.5 * baseline_hits
    assert_rows(
        recommend_products(reviews.repartition(3)), result.itertuples(index=False)
    )


def test_recommends_all_remaining_products_when_few_candidates_exist(strained):
    rows = [
        make_review(user, f"p{n}", unixReviewTime=1)
        for user in ("u", "v")
        for n in range(40)
    ]
    rows += [
        make_review("u", "seen last", unixReviewTime=2),
        make_review("v", "p0", category="b"),
    ]
    rows += [make_review("w", "niche"), make_review(None, "anonymous")]
    result = recommend_products(table(strained, "reviews", rows))
    assert_rows(result, [("u", 1, "niche"), ("v", 1, "p39"), ("v", 2, "niche")])


def test_candidate_lookup_is_paginated_and_results_are_independent_of_page_size(
    spark, monkeypatch
):
    def spy_join(rows, lookup, key):
        if key[0] == "shelf":
            request_counts.append(rows.count())
        return original_join(rows, lookup, key)

    rng = Random(8)
    rows = [
        make_review(f"u{i}", f"p{i % 2 * 80 + product}", unixReviewTime=day)
        for i in range(20)
        for day, product in enumerate(rng.sample(range(90), 40), 1)
    ]
    original_join = recommend.salted_join
    request_counts = []
    monkeypatch.setattr(recommend, "salted_join", spy_join)
    paginated_result = rows_of(recommend_products(table(spark, "reviews", rows)))
    # Each user needs the top 49 entries of three candidate lists, which is two pages per list.
    assert len(paginated_result) == 200 and max(request_counts) == 20 * 3 * 2

    monkeypatch.setattr(recommend, "PAGE_SIZE", 1)
    monkeypatch.setattr(recommend, "rows_per_task", lambda _: 48)
    assert_rows(recommend_products(table(spark, "reviews", rows)), paginated_result)


def test_segments_are_compact_ordered_by_size_and_deterministic(spark, medium_dir):
    reviews = inputs.load_deduped_reviews(
        spark, medium_dir, text_length=F.length("reviewText")
    )
    segments = reviewer_segments(reviews)
    with connect(medium_dir) as conn:
        expected_features = conn.sql(
            f"""WITH {sql.ARCHIVE_CTES}
            SELECT reviewerID, count(*), avg(overall), avg(coalesce(length(reviewText), 0))
            FROM kept WHERE reviewerID IS NOT NULL AND overall IS NOT NULL GROUP BY ALL"""
        ).fetchall()
    assert_rows(segments.drop("segment"), expected_features)

    result = segments.toPandas()
    points = np.column_stack(
        [np.log(result.review_count), result.avg_rating, np.log1p(result.avg_length)]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array([points[result.segment == i].mean(axis=0) for i in range(5)])
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert result.segment.value_counts().sort_index().is_monotonic_decreasing
    assert (nearest == result.segment).mean() >= 0.95
    assert ((points - centroids[result.segment]) ** 2).sum() <= 0.5 * (points**2).sum()
    assert_rows(reviewer_segments(reviews.repartition(3)), rows_of(segments))


def test_segments_recover_five_synthetic_clusters(spark):
    profiles = [(1, 5, 10), (1, 1, 10), (1, 5, 5_000), (12, 5, 200), (12, 1, 200)]
    rows = [make_review(None, "p"), make_review("0-0", "p", None)]
    for cluster, (count, stars, length) in enumerate(profiles):
        for user in range(30 - 5 * cluster):
            text = "é" * (length + user % 3)
            rows += [
                make_review(f"{cluster}-{user}", "p", stars, reviewText=text)
            ] * count
    reviews = table(spark, "reviews", rows).withColumn(
        "text_length", F.length("reviewText")
    )
    sizes = (
        reviewer_segments(reviews)
        .groupBy(left("reviewerID", lit(1)), "segment")
        .count()
    )
    assert_rows(
        sizes, [(str(cluster), cluster, 30 - 5 * cluster) for cluster in range(5)]
    )


@pytest.mark.parametrize("ratings", [[4.1], [4.1] * 7, [4.1, 4.1, 1.0]])
def test_segments_handle_fewer_distinct_points_than_clusters(spark, ratings):
    rows = [make_review(f"u{i}", "p", stars) for i, stars in enumerate(ratings)]
    reviews = table(spark, "reviews", rows).withColumn(
        "text_length", F.length("reviewText")
    )
    expected = [
        (f"u{n}", 1, stars, 0.0, int(stars == 1)) for n, stars in enumerate(ratings)
    ]
    assert_rows(reviewer_segments(reviews), expected)


def test_recovers_synthetic_topics_and_ignores_boilerplate(spark):
    rng = Random(6)
    topic_terms = {
        5: "dragon wizard quest spell castle sword throne rune".split(),
        1: "recipe oven flour butter spice dough whisk simmer".split(),
    }
    rows = [
        make_review("u", "p", None, reviewText=text)
        for text in (None, " ", "Honestly.")
    ]
    rows.append(make_review("u", None, None, reviewText="dragon", category="tiny"))
    for i in range(400):
        stars = [5, 1][i % 2]
        text = f"Honestly, arrived quickly. The {' and '.join(rng.sample(topic_terms[stars], 4))}!"
        rows.append(
            make_review("u", f"p{i % 20}", stars, reviewText=text, helpful=[0, 11])
        )

    result = review_topics(table(spark, "reviews", rows))
    sorted_top_terms = array_sort(split("top_terms", " "))
    assert_rows(
        result.select("category", sorted_top_terms, "review_count", "satisfaction_pct"),
        [
            ("a", sorted(topic_terms[5]), 200, 100.0),
            ("a", sorted(topic_terms[1]), 200, 0.0),
            ("a", None, 3, None),
            ("tiny", None, 1, None),
        ],
    )


def test_forecast_captures_trend_and_seasonality_without_leakage(spark):
    def get_volume(year, month):
        return (100 + 36 * (year - 2020) + 3 * month) * (2 if month == 12 else 1)

    rows = [
        make_review("u", "p", unixReviewTime=epoch_seconds(year, month))
        for year in range(2020, 2025)
        for month in range(1, 13)
        for _ in range(get_volume(year, month))
    ]
    rows += [
        make_review("u", "p", category="dormant", unixReviewTime=epoch_seconds(1999)),
        make_review("u", "p", category="young", unixReviewTime=epoch_seconds(2024) - 1),
        make_review("u", "p", category="too young", unixReviewTime=epoch_seconds(2024)),
        make_review("u", "p", category="undated", unixReviewTime=0),
    ]
    reviews = table(spark, "reviews", rows)
    result = forecast_review_volume(reviews)
    monthly_counts = {row[:2]: row[2:] for row in rows_of(result)}
    assert len(monthly_counts) == 36
    for month in range(1, 13):
        start = date(2024, month, 1)
        actual = get_volume(2024, month)
        assert monthly_counts["a", start] == (actual, pytest.approx(actual, rel=0.1))
        assert monthly_counts["dormant", start] == (0, 0.0)
        assert monthly_counts["young", start] == (0, 1.0)

    history_only_result = forecast_review_volume(
        reviews.where(col("unixReviewTime") < epoch_seconds(2024))
    )
    assert_rows(
        history_only_result.drop("actual_count"), rows_of(result.drop("actual_count"))
    )


def test_satisfaction_model_converges_within_tolerance(spark, medium_dir):
    rated_df = inputs.load_deduped_reviews(spark, medium_dir).dropna(
        subset=["overall", "reviewText"]
    )
    labelled_df = rated_df.select(
        terms().alias("terms"), expr("double(overall > 3) AS label")
    )
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=2**14, binary=True
    )
    default_summary, strict_summary = (
        sentiment.fit_logistic_regression(
            hasher.transform(labelled_df), rated_df.count(), tolerance
        ).summary
        for tolerance in (sentiment.TOLERANCE, 1e-12)
    )
    assert default_summary.totalIterations < strict_summary.totalIterations
    expected = pytest.approx(
        strict_summary.objectiveHistory[-1], rel=sentiment.TOLERANCE
    )
    assert default_summary.objectiveHistory[-1] == expected


def test_recommendations_do_not_truncate_long_purchase_history(spark):
    all_pairs = spark.range(12_000).selectExpr(
        "'a' AS category",
        "explode(array('u', 'v', 'w')) AS reviewerID",
        "string(id) AS asin",
    )
    purchases = all_pairs.where("NOT (asin = '9999' AND reviewerID <> 'v')").where(
        "NOT (asin IN ('10000', '11999') AND reviewerID = 'u')"
    )
    result = recommend_for_customers(
        purchases, spark.range(1).selectExpr("'u' AS reviewerID")
    )
    assert_rows(result, [("u", 1, "10000"), ("u", 2, "11999"), ("u", 3, "9999")])


def test_finds_topic_of_product_with_one_third_of_all_reviews(spark):
    action = "ambush chase duel heist villain stunt sniper getaway".split()
    cooking = "recipe oven flour butter spice dough whisk simmer".split()
    documents = [("hit", action)] * 300 + [(f"a{n % 10}", action) for n in range(400)]
    documents += [(f"c{n % 5}", cooking) for n in range(200)]
    rows = [
        make_review("u", asin, reviewText=f"Honestly, {' '.join(tokens)}")
        for asin, tokens in documents
    ]
    result = review_topics(table(spark, "reviews", rows))
    assert_rows(
        result.select(array_sort(split("top_terms", " ")), "review_count"),
        [(sorted(action), 700), (sorted(cooking), 200)],
    )


def test_term_selection_rejects_noise_and_retains_large_vocabulary(spark):
    rng = Random(7)
    noise = [f"w{n}" for n in range(3_000)]
    frequencies = [1 / n for n in range(1, 3_001)]
    rows = []
    for num_products in (4, 50, 800):
        for product in rng.choices(
            range(num_products), frequencies[:num_products], k=1_500
        ):
            text = " ".join(rng.choices(noise, frequencies, k=20))
            rows.append(
                make_review(
                    "u", f"p{product}", reviewText=text, category=str(num_products)
                )
            )
    for i in range(300):
        text = " ".join(f"t{i % 3}x{n}" for n in range(400))
        rows.append(make_review("u", f"p{i % 15}", reviewText=text))
    reviews = table(spark, "reviews", rows).withColumn("terms", array_distinct(terms()))
    assert_rows(telling_terms(reviews).groupBy("category").count(), [("a", 1_200)])


def test_term_counts_are_exact_for_small_and_large_products(strained):
    rng = Random(5)
    documents = [
        ("wordless", []),
        ("one word", ["é"]),
        ("at the bound", ["x", "y z", ""] * 4),
    ]
    documents += [("beyond it", ["x"] * 13)]
    documents += [
        (f"p{n}", rng.sample("abcdefg", 3)) for n in range(9) for _ in range(n)
    ]
    df = strained.createDataFrame(documents, "asin string, terms array<string>")
    df = df.withColumn("category", lit("a"))
    sizes = df.groupBy("category", "asin").agg(F.sum(array_size("terms")).alias("size"))
    totals = Counter(asin for asin, tokens in documents for _ in tokens)
    counts = Counter((asin, term) for asin, tokens in documents for term in tokens)
    assert_rows(
        topics._count_product_terms(df, sizes).select("asin", "size", "term", "count"),
        [(asin, totals[asin], term, count) for (asin, term), count in counts.items()],
    )


def test_predicts_repeat_buyers_without_target_year_or_vote_leakage(spark, medium_dir):
    reviews = inputs.load_deduped_reviews(spark, medium_dir)
    predictions = predict_repeat_buyers(reviews)
    with connect(medium_dir) as conn:
        expected = conn.sql(f"""WITH {sql.ARCHIVE_CTES}
            SELECT category, reviewerID, count(*) FILTER (year(review_date) < 2024) AS earlier,
                bool_or(year(review_date) = 2024)
            FROM identified GROUP BY ALL HAVING earlier > 0""").fetchall()
    assert_rows(predictions.drop("probability"), expected)
    result = predictions.toPandas().astype({"came_back": float})
    assert rmse(
        result.probability - result.came_back
    ) ** 2 <= 0.9 * result.came_back.var(ddof=0)

    history_df = (
        reviews.where(col("unixReviewTime") < epoch_seconds(2024))
        .drop("helpful")
        .repartition(3)
    )
    assert_rows(
        predict_repeat_buyers(history_df).drop("came_back"),
        rows_of(predictions.drop("came_back")),
    )


def test_selects_discriminative_terms_of_one_or_multiple_products(spark):
    product_terms = ["solo", "duet", "duet", "trio", "trio", "trio", *["crowd"] * 14]
    rows = [
        make_review("u", f"p{n}", reviewText=f"honestly {term}")
        for n, term in enumerate(product_terms)
    ]
    reviews = table(spark, "reviews", rows * 100).withColumn(
        "terms", array_distinct(terms())
    )
    assert_rows(
        telling_terms(reviews).select("term"), [(term,) for term in set(product_terms)]
    )


def test_forecast_slope_increases_smoothly_with_history_length(spark):
    lengths = [6, 12, 23, 24, 25, 60]
    rows = [
        make_review(
            "u",
            "p",
            category=str(length),
            unixReviewTime=epoch_seconds(2024 + t // 12, t % 12 + 1),
        )
        for length in lengths
        for t in range(-length, 0)
        for _ in range(61 + t)
    ]
    by_category = forecast_review_volume(table(spark, "reviews", rows)).groupBy(
        "category"
    )
    means = dict(rows_of(by_category.avg("forecast_count")))
    *short_history_means, mean_23m, mean_24m, mean_25m, mean_60m = (
        means[str(length)] for length in lengths
    )
    assert max(short_history_means) < 60 < mean_23m < mean_24m < mean_25m < mean_23m + 2
    assert mean_60m == pytest.approx(66.5, abs=0.1)


@pytest.mark.parametrize("people", [99_000, 101_000])
def test_segments_are_independent_of_partitioning(spark, strained, people):
    def compute_checksums(session, num_partitions):
        reviews = session.range(people, numPartitions=num_partitions).selectExpr(
            "string(id) reviewerID",
            "id % 5 + 1D overall",
            "id % 5 * 90 + id % 7 text_length",
        )
        by_segment = reviewer_segments(reviews).groupBy("segment")
        return sorted(
            rows_of(by_segment.agg(F.count("*"), bit_xor(F.hash("reviewerID"))))
        )

    assert compute_checksums(spark, 1) == compute_checksums(strained, 7)
