"""Test graph jobs against brute-force Python implementations on synthetic edge-case graphs."""

from collections import Counter, defaultdict
from itertools import permutations
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import numpy as np
import pytest

from aislewise.graph import co_review, core, rings
from aislewise.graph.assortment import assortment_reach
from aislewise.graph.centrality import product_centrality
from aislewise.graph.co_review import co_reviewed_products
from aislewise.graph.communities import (
    TOLERANCE,
    find_communities,
    summarize_communities,
)
from aislewise.graph.components import find_product_components
from aislewise.graph.core import find_k_core
from aislewise.graph.links import (
    PRODUCT_KEY,
    REVIEWER_KEY,
    Graph,
    Links,
    distinct_links,
)
from aislewise.graph.rings import reviewer_rings
from aislewise.operators.features import add_review_features
from aislewise.plans.index import QUERIES
from aislewise.sources.scratch import get_scratch_root, stage
from tests.compare import assert_matches_sql, assert_rows, rows_of, shuffled_columns
from tests.made_up import make_review, table, write_tables


def create_reviews_df(spark, edges):
    return table(
        spark,
        "reviews",
        [make_review(reviewer, product) for reviewer, product in edges],
    )


def generate_skewed_edges(seed: int) -> list[tuple[str, str]]:
    """Generate edges with Zipf-distributed degrees: the nth reviewer covers 1/n of the products."""
    rng = Random(seed)
    products = [f"p{i}" for i in range(160)]
    return [
        (f"u{rank}", product)
        for rank in range(1, 90)
        for product in rng.sample(products, len(products) // rank)
    ]


@pytest.mark.parametrize(
    ("prolific", "head_size", "min_shared", "n", "block_size"),
    [
        (128, 32, 2, 5, 1024),
        (1, 90, 2, 5, 50),
        (10, 3, 2, 5, 8),
        (1, 1, 2, 2, 1024),
        (5, 6, 3, 1, 16),
    ],
)
def test_co_reviewed_products_match_brute_force_on_skewed_graph(
    strained, prolific, head_size, min_shared, n, block_size
):
    edges = generate_skewed_edges(seed=head_size)
    reviewers = defaultdict(set)
    for reviewer, product in edges:
        reviewers[product].add(reviewer)
    expected = []
    for product, ids in reviewers.items():
        shared = {
            other: len(ids & reviewers[other])
            for other in reviewers
            if other != product
        }
        top_n = sorted(shared, key=lambda other: (-shared[other], other))[:n]
        expected += [
            (
                "a",
                product,
                rank,
                other,
                shared[other],
                shared[other] / len(ids | reviewers[other]),
            )
            for rank, other in enumerate(top_n, 1)
            if shared[other] >= min_shared
        ]
    reviews_df = create_reviews_df(strained, edges)
    result_df = co_reviewed_products(
        reviews_df, n, min_shared, prolific, head_size, block_size
    )
    assert_rows(result_df, expected)


def test_co_reviewed_products_scale_when_reviewers_cover_all_products(spark):
    num_products = 60_000
    reviews_df = spark.range(num_products).selectExpr(
        "'a' AS category",
        "explode(array('u1', 'u2')) AS reviewerID",
        "string(id) AS asin",
    )
    pair_counts_df = (
        co_reviewed_products(reviews_df).groupBy("shared_reviewers").count()
    )
    assert_rows(pair_counts_df, [(2, 5 * num_products)])


def test_co_reviewed_products_scale_with_many_high_degree_reviewers(spark):
    num_products = 300_000
    reviews_df = spark.range(num_products).selectExpr(
        "'a' AS category",
        "explode(array(concat('u', id % 100), concat('v', id div 100 % 100))) AS reviewerID",
        "string(id) AS asin",
    )
    pair_counts_df = (
        co_reviewed_products(reviews_df, n=1).groupBy("shared_reviewers").count()
    )
    assert_rows(pair_counts_df, [(2, num_products)])


def test_k_core_prunes_chain_and_is_idempotent(strained):
    cycle = [(reviewer, product) for reviewer in ("u", "v") for product in ("p0", "q")]
    chain = [(f"c{n}", f"p{n + offset}") for n in range(12) for offset in (0, 1)]
    core_df = find_k_core(
        create_reviews_df(strained, cycle + chain + [(None, "p12")]), k=2
    )
    expected = [
        (review_id, "a", *edge, 2, 2) for review_id, edge in enumerate(cycle, 1)
    ]
    assert_rows(core_df, expected)
    assert_rows(find_k_core(core_df, k=2), expected)


def test_k_core_prunes_long_chain_and_retains_ring(spark):
    chain = [(f"b{n}", f"p{n + offset}") for n in range(2_000) for offset in range(5)]
    ring = [
        (f"r{n}", f"q{(n + offset) % 50}") for n in range(50) for offset in range(5)
    ]
    core_df = find_k_core(
        create_reviews_df(spark, ring + chain + [("passer-by", "q0")])
    )
    assert_rows(
        core_df,
        [(review_id, "a", *edge, 5, 5) for review_id, edge in enumerate(ring, 1)],
    )


def test_connected_components_handle_chain_star_and_id_collisions(spark):
    products = [f"p{i:04}" for i in range(1_500)]
    Random(2).shuffle(products)
    chain = [
        (f"c{n}", products[n + offset])
        for n in range(len(products) - 1)
        for offset in (0, 1)
    ]
    star = [("hub", f"s{i}") for i in range(300)]
    id_collisions = [("x", "y"), ("y", "x"), ("y", "x"), (None, "x"), (None, "y")]
    assert_rows(
        find_product_components(create_reviews_df(spark, chain + star + id_collisions)),
        [(product, "p0000", 1_500, 1_499) for product in products]
        + [(product, "s0", 300, 1) for _, product in star]
        + [("x", "x", 1, 1), ("y", "y", 1, 1)],
    )


@pytest.mark.parametrize("iterations", [0, 3, 6])
def test_centrality_matches_synchronous_pagerank(strained, iterations):
    edges = generate_skewed_edges(seed=5)
    directed_edges = edges + [(product, reviewer) for reviewer, product in edges]
    degree = Counter(source for source, _ in directed_edges)
    scores = dict.fromkeys(degree, 1 / len(degree))
    for _ in range(iterations):
        contributions = Counter()
        for source, target in directed_edges:
            contributions[target] += scores[source] / degree[source]
        scores = {
            node: 0.15 / len(degree) + 0.85 * contributions[node] for node in degree
        }
    expected = [
        ("a", node, degree[node], scores[node]) for node in degree if node[0] == "p"
    ]
    assert_rows(
        product_centrality(create_reviews_df(strained, edges), iterations), expected
    )


def test_bucketed_join_does_not_shuffle_edges(strained):
    graph = Graph(
        distinct_links(create_reviews_df(strained, generate_skewed_edges(seed=6)))
    )
    nodes_by_key = {REVIEWER_KEY: graph.reviewers, PRODUCT_KEY: graph.products}
    unbucketed_joins = [
        graph.join(nodes_df, key) for key, nodes_df in nodes_by_key.items()
    ]
    graph.bucket_sides()
    bucketed_joins = [
        graph.join(nodes_df, key) for key, nodes_df in nodes_by_key.items()
    ]
    for before_df, after_df in zip(unbucketed_joins, bucketed_joins):
        plans = [
            df._jdf.queryExecution().executedPlan().toString()
            for df in (before_df, after_df)
        ]
        assert [plan.count("Exchange") for plan in plans] == [2, 1]
        assert_rows(after_df, rows_of(before_df))


def test_recovers_planted_communities_despite_hub_product(spark):
    rng = Random(4)
    rows = [
        make_review("loner", "rarity", helpful=[0, 0]),
        make_review(None, "jazz0"),
        make_review("u0", None),
    ]
    for i in range(450):
        genre, rating = [("jazz", 5), ("rock", 1), ("folk", 4)][i % 3]
        for product in rng.sample(range(25), 5):
            rows.append(
                make_review(f"u{i}", f"{genre}{product}", rating, helpful=[1, 11])
            )
        rows.append(make_review(f"u{i}", "bestseller", helpful=[0, 0]))

    communities_df = summarize_communities(
        add_review_features(table(spark, "reviews", rows))
    )
    actual = rows_of(
        communities_df.select("product_count", "voted_count", "satisfaction_pct")
    )
    assert sorted(product_count for product_count, _, _ in actual) == [1, 25, 25, 26]
    assert Counter(row[1:] for row in actual) == {
        (750, 100.0): 2,
        (750, 0.0): 1,
        (0, None): 1,
    }


def test_community_detection_converges_or_warns_at_max_sweeps(spark, caplog):
    graph = Graph(
        distinct_links(create_reviews_df(spark, generate_skewed_edges(seed=3)))
    )
    *previous, final = find_communities(graph).modularity
    assert (
        max(previous) > previous[0]
        and final - max(previous) < TOLERANCE
        and not caplog.messages
    )
    find_communities(graph, max_sweeps=1)
    assert "not settled" in caplog.text


def test_sweeps_use_bucketed_joins_and_clean_up_intermediate_data(
    spark, strained, monkeypatch
):
    def detect_communities(session):
        graph = Graph(
            distinct_links(create_reviews_df(session, generate_skewed_edges(seed=3)))
        )
        scratch_dir = Path(urlparse(get_scratch_root(session)).path)
        paths_before = set(scratch_dir.iterdir())
        members_df = find_communities(graph, max_sweeps=2).members
        assert len(set(scratch_dir.iterdir()) - paths_before) == 1
        return members_df.select("category", "asin", "community")

    def spy_join(self, values, side, how="inner", rows=None):
        joined_df = Links.join(self, values, side, how, rows)
        if rows is None and "all_links" in self.table.columns:
            plan = (
                joined_df._jdf.queryExecution()
                .executedPlan()
                .toString()
                .partition("FileScan")
            )
            used_bucketing.append(
                "Exchange" not in plan[0] and "Bucketed: true" in plan[2]
            )
        return joined_df

    expected = rows_of(detect_communities(spark))
    used_bucketing = []
    monkeypatch.setattr(Graph, "join", spy_join)
    assert_rows(detect_communities(strained), expected)
    assert used_bucketing == [True] * 4


@pytest.mark.parametrize(("broadcast_bytes", "crossings"), [(2**20, 0), (0, 1)])
def test_sweep_shuffles_edges_once_unless_products_are_broadcast(
    spark, monkeypatch, broadcast_bytes, crossings
):
    def detect_communities(session):
        graph = Graph(
            distinct_links(create_reviews_df(session, generate_skewed_edges(seed=3)))
        )
        return find_communities(graph, max_sweeps=2).members.select("asin", "community")

    def spy_stage(df):
        if df.columns == ["product", "community", "links"]:
            shuffle_counts.append(shuffled_columns(df).count("degree"))
        return stage(df)

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.aislewise.rowsPerTask", "200")
    session.conf.set("spark.aislewise.broadcastBytes", str(broadcast_bytes))
    expected = rows_of(detect_communities(spark))
    shuffle_counts = []
    monkeypatch.setattr("aislewise.graph.communities.stage", spy_stage)
    assert_rows(detect_communities(session), expected)
    assert shuffle_counts == [crossings] * 2


def track_row_counts(monkeypatch, module, *func_names: str) -> list[int]:
    """Patch the named functions and return a list that records each call's output row count."""
    row_counts = []

    def with_row_count(func):
        def wrapper(*args):
            df = func(*args)
            row_counts.append(df.count())
            return df

        return wrapper

    for name in func_names:
        monkeypatch.setattr(module, name, with_row_count(getattr(module, name)))
    return row_counts


def test_blocks_emit_only_top_pairs_on_dense_graph(spark, monkeypatch):
    num_products = 1_000
    pair_counts = track_row_counts(monkeypatch, co_review, "best_overlaps")
    adjacency = np.random.default_rng(1).random((100, num_products)) < 0.8
    edges = [
        (f"u{reviewer}", f"p{product:04}")
        for reviewer, product in np.argwhere(adjacency)
    ]
    cooccurrence = (
        adjacency.T.astype(int) @ adjacency * (1 - np.eye(num_products, dtype=int))
    )
    expected = [
        (f"p{product:04}", rank, f"p{other:04}", int(cooccurrence[product, other]))
        for product, top_n in enumerate(np.argsort(-cooccurrence, kind="stable")[:, :5])
        for rank, other in enumerate(top_n, 1)
    ]
    result_df = co_reviewed_products(create_reviews_df(spark, edges))
    assert_rows(result_df.drop("category", "jaccard"), expected)
    assert sum(pair_counts) <= 2 * 6 * num_products


def test_pair_count_is_linear_in_products_on_complete_bipartite_graph(
    spark, monkeypatch
):
    func_names = ("_ordinary_pairs", "best_overlaps", "_offers")
    num_products = 20_000
    pair_counts = track_row_counts(monkeypatch, co_review, *func_names)
    reviews_df = spark.range(40 * num_products).selectExpr(
        "'a' AS category", "string(id % 40) AS reviewerID", "string(id div 40) AS asin"
    )
    pair_counts_df = (
        co_reviewed_products(reviews_df).groupBy("shared_reviewers").count()
    )
    assert_rows(pair_counts_df, [(40, 5 * num_products)])
    assert sum(pair_counts) < 7 * num_products


def test_k_core_prunes_chain_with_degree_above_k_in_few_iterations(spark, monkeypatch):
    chain = [(f"b{n}", f"p{n + offset}") for n in range(1_000) for offset in range(6)]
    ring = [
        (f"r{n}", f"q{(n + offset) % 50}") for n in range(50) for offset in range(6)
    ]
    iterations = iter(range(1, 15))
    monkeypatch.setattr(core, "count", lambda _: iterations)
    core_df = find_k_core(create_reviews_df(spark, ring + chain + [("b500", "q0")]))
    assert_rows(
        core_df,
        [(review_id, "a", *edge, 6, 6) for review_id, edge in enumerate(ring, 1)],
    )


@pytest.mark.parametrize(("shortlist", "n"), [(2, 6), (16, 99)])
def test_assortment_matches_greedy_max_coverage(spark, shortlist, n):
    edges = generate_skewed_edges(seed=6)
    reviewers, covered, expected = defaultdict(set), set(), []
    for reviewer, product in edges:
        reviewers[product].add(reviewer)
    while len(expected) < n and len(covered) < 89:
        best = min(
            reviewers, key=lambda product: (-len(reviewers[product] - covered), product)
        )
        gain = len(reviewers[best] - covered)
        covered |= reviewers[best]
        expected.append(
            (
                "a",
                len(expected) + 1,
                best,
                len(reviewers[best]),
                gain,
                len(covered) / 89,
            )
        )
    assert_rows(
        assortment_reach(create_reviews_df(spark, edges * 2), n, shortlist), expected
    )


def test_rings_are_transitive_and_group_identical_accounts(spark):
    baskets = {f"c{n}": range(3 * n, 3 * n + 9) for n in range(4)}
    baskets |= {
        "just short": range(12, 22),
        "pair": range(50, 55),
        "of two": range(50, 55),
    }
    baskets |= {f"four only {n}": range(60, 64) for n in range(3)}
    baskets |= {f"bot{n:05}": range(70, 75) for n in range(30_000)}
    edges = [
        (reviewer, f"p{product}")
        for reviewer, basket in baskets.items()
        for product in basket
    ]
    chain_rows = [
        (f"c{n}", "c0", 4, degree, 9, 5.0) for n, degree in enumerate([1, 2, 2, 1])
    ]
    bot_rows = [
        (f"bot{n:05}", "bot00000", 30_000, 29_999, 5, 5.0) for n in range(30_000)
    ]
    assert_rows(reviewer_rings(create_reviews_df(spark, edges)), chain_rows + bot_rows)


def test_rings_match_sql_with_many_similar_reviewers(strained, tmp_path):
    rng = Random(7)
    rows = [
        make_review(f"u{n}", f"p{product}", category=rng.choice("ab"))
        for n in range(150)
        for product in rng.choices(
            range(n % 5 * 10, n % 5 * 10 + 18), k=rng.randint(5, 20)
        )
    ]
    query = QUERIES["reviewer_rings"]
    data_dir = write_tables(tmp_path, reviews=rows)
    result_df = query.run(strained, data_dir)
    assert 30 < result_df.count() < 140
    assert_matches_sql(result_df, query.sql, data_dir)


def test_random_baskets_from_small_catalog_produce_few_ring_candidates(
    spark, monkeypatch
):
    rng = Random(8)
    candidate_counts = track_row_counts(monkeypatch, rings, "_candidates")
    edges = [
        (f"u{n}", f"p{item}")
        for n in range(8_000)
        for item in rng.sample(range(500), 12)
    ]
    assert reviewer_rings(create_reviews_df(spark, edges)).count() == 0
    assert candidate_counts[0] < 8_000


@pytest.mark.parametrize(("min_shared", "min_jaccard"), [(5, 0.5), (2, 0.35)])
def test_rings_find_all_similar_pairs_across_basket_sizes(
    spark, min_shared, min_jaccard
):
    rng, baskets = Random(9), {}
    for n in range(240):
        pool_size = [9, 16, 30, 70, 150, 300][n % 6]
        baskets[f"u{n}"] = set(
            rng.sample(range(pool_size), rng.randint(pool_size // 4, pool_size))
        )
    edges = [
        (reviewer, f"p{product}")
        for reviewer, basket in baskets.items()
        for product in basket
    ]
    similar_counts = Counter(
        reviewer
        for (reviewer, left), (_, right) in permutations(baskets.items(), 2)
        if len(left & right) >= min_shared
        and len(left & right) / len(left | right) >= min_jaccard
    )
    result_df = reviewer_rings(
        create_reviews_df(spark, edges), min_shared, min_jaccard, min_members=2
    )
    assert_rows(result_df.select("reviewerID", "alike_count"), similar_counts.items())
