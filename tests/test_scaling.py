"""Scalability tests for large, skewed tables: group splitting, salted joins and column pruning."""

import re
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    desc,
    lag,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from aislewise.operators import ordering
from aislewise.operators.features import review_features
from aislewise.operators.joins import broadcast_if_small
from aislewise.operators.scorecard import category_scorecard
from aislewise.operators.skew import HotKeys, two_sided_salted_join, salted_join
from aislewise.plans.index import QUERIES
from aislewise.sources.scratch import stage
from tests.compare import assert_rows, get_query_plan, rows_of, shuffled_columns
from tests.made_up import create_df, make_review, table


@pytest.fixture(scope="module")
def skewed(strained):
    """Return a DataFrame with most rows in one group, and most of those tied on `time`."""
    rng = Random(3)
    groups = ["hot"] * 12 + [None, "a", "z"]
    rows = [
        (
            n * 2**31,
            rng.choice(groups),
            rng.choice([5, 5, 5, n % 11]),
            rng.randint(1, 5),
        )
        for n in range(-300, 300)
    ]
    rng.shuffle(rows)
    return create_df(
        strained, rows, "id bigint, name string, time bigint, amount bigint"
    )


@pytest.mark.parametrize("by", [["name"], []])
def test_row_index_matches_window_row_number(skewed, by):
    expected = row_number().over(Window.partitionBy(*by).orderBy(desc("id")))
    result = ordering.with_row_index(skewed, [desc("id")], by)
    assert_rows(result, rows_of(skewed.withColumn("n", expected)))


def test_previous_row_matches_window_lag(skewed):
    window = Window.partitionBy("name").orderBy("time", "id")
    expected = lag(struct("id", "amount")).over(window)
    result = ordering.with_previous(skewed, ["name"], ["time", "id"], ["id", "amount"])
    assert_rows(result, rows_of(skewed.withColumn("previous", expected)))


@pytest.mark.parametrize("split_ties_by", [["id"], []])
def test_exclusive_prefix_sums_match_window_even_when_ties_span_partitions(
    skewed, split_ties_by
):
    window = (
        Window.partitionBy("name")
        .orderBy("time")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.select(
        "*", count("*").over(window), coalesce(F.sum("amount").over(window), lit(0))
    )
    amounts = {"rows": lit(1), "total": "amount"}
    result = ordering.with_exclusive_prefix_sums(
        skewed, ["name"], "time", amounts, split_ties_by
    )
    assert_rows(result, rows_of(expected))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained, skewed, how):
    lookup_df = create_df(
        strained, [(5, "x"), (5, "y"), (7, "z"), (None, "n")], "time int, value string"
    )
    expected = rows_of(skewed.join(lookup_df, "time", how))
    assert_rows(salted_join(skewed, lookup_df, ["time"], how), expected)


def test_salted_join_distributes_hot_key_across_partitions(skewed):
    joined_df = salted_join(skewed, skewed.groupBy("name").count(), ["name"], "left")
    partition_ids = [pid for (pid,) in rows_of(joined_df.select(spark_partition_id()))]
    assert len(partition_ids) == 600
    assert max(map(partition_ids.count, set(partition_ids))) < 300


@pytest.mark.parametrize(
    ("session", "shuffled"), [("spark", False), ("strained", True)]
)
def test_keys_are_broadcast_only_within_threshold(request, session, shuffled):
    spark = request.getfixturevalue(session)
    stored_df = spark.range(10**9).selectExpr(
        "string(id) AS key", "string(-id) AS text"
    )
    changed_keys = (
        spark.range(10**7).filter("id % 1000000 = 0").selectExpr("string(id) AS key")
    )
    joined_df = stored_df.join(
        broadcast_if_small(changed_keys).distinct(), "key", "left_semi"
    )
    assert ("text" in shuffled_columns(joined_df)) == shuffled


def test_no_salting_without_hot_keys(skewed):
    assert HotKeys.find(skewed, ["id"]) == HotKeys()


@pytest.mark.parametrize(
    "name",
    [
        "category_scorecard",
        "crossposted_reviews",
        "duplicate_conflicts",
        "helpfulness_by_length",
        "preview_reviews",
        "product_scorecard",
        "word_count_histogram",
        "word_count_quantiles",
    ],
)
def test_raw_review_text_is_not_shuffled(strained, small_dir, name):
    columns = shuffled_columns(QUERIES[name].run(strained, small_dir))
    assert "category" in columns
    assert "reviewText" not in columns


@pytest.mark.parametrize(
    "name", ["satisfaction", "market_size", "helpfulness_by_rating", "yearly_scorecard"]
)
def test_review_text_is_pruned_when_unused(spark, small_dir, name):
    assert "reviewText" not in get_query_plan(QUERIES[name].run(spark, small_dir))


def test_scorecard_scans_once_and_partially_deduplicates_before_shuffle(
    spark, small_dir
):
    plan = get_query_plan(QUERIES["category_scorecard"].run(spark, small_dir))
    assert plan.count("ReadSchema") == 1
    assert "row_number(), 1, Partial" in plan


def test_attach_helpfulness_reuses_deduplication_partitioning(strained, small_dir):
    assert (
        get_query_plan(QUERIES["attach_helpfulness"].run(strained, small_dir)).count(
            ") Exchange"
        )
        == 2
    )


def test_attach_word_counts_shuffles_only_for_deduplication(strained, small_dir):
    plan = get_query_plan(QUERIES["attach_word_counts"].run(strained, small_dir))
    assert (
        plan.count("hashpartitioning(") == plan.count("hashpartitioning(review_key") > 0
    )


def test_indexed_rows_are_not_reshuffled(skewed):
    df = skewed.withColumnRenamed("name", "category")
    assert "amount" not in shuffled_columns(ordering.with_row_index(df, ["id"]))


@pytest.mark.parametrize("analysis", [category_scorecard, review_features])
def test_default_ordering_does_not_shuffle_text_of_unvoted_reviews(spark, analysis):
    rows = [
        make_review("u", "p", helpful=[1, 11], reviewText="a b"),
        make_review("v", "p", reviewText="c"),
    ]
    plan = get_query_plan(analysis(stage(table(spark, "reviews", rows))))
    masked_col = re.search(r"THEN reviewText#\d+ END AS (reviewText#\d+)", plan)[1]
    shuffle_inputs = " ".join(re.findall(r"\) Exchange\n(.*)", plan))
    assert re.findall(r"reviewText#\d+", shuffle_inputs) == [masked_col]


def test_salt_count_scales_with_key_frequency_and_cold_keys_are_not_replicated(
    strained,
):
    key_counts = {"huge": 300, "large": 20, "cold": 12}
    df = create_df(
        strained,
        [(k, i) for k, n in key_counts.items() for i in range(n)],
        "k string, i int",
    )
    _, replicated_df = HotKeys.find(df, ["k"]).salt(
        df, df.select("k").distinct(), ["k"], "part"
    )
    assert_rows(
        replicated_df.groupBy("k").count(), [("huge", 32), ("large", 2), ("cold", 1)]
    )


def test_two_sided_salted_join_matches_unsalted_join_when_both_sides_are_skewed(skewed):
    right_df = skewed.filter("amount = 1").selectExpr("time", "id AS other")
    assert_rows(
        two_sided_salted_join(skewed, right_df, ["time"]),
        rows_of(skewed.join(right_df, "time")),
    )
