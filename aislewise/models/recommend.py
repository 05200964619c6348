"""Product recommendations from a customer's long-term preferences and latest purchase.

Community detection runs on all purchases, and each customer is assigned a primary community. Each
community has a candidate list, keyed by the `shelf` column: every product its customers bought,
ranked by purchase count plus a global popularity prior that smooths small communities. Each product
also has a candidate list: every product bought directly before or after it. These lists form a
Markov chain with one transition per purchase.

A product's score is its highest probability across the lists for the customer's primary community
and latest purchase, with global popularity as a fallback. A list has the same order for every
customer, so one who owns k products needs only the first n + k of each, and their top n is exact
without scoring the full catalogue. Candidates are joined to customers in pages, and only the
requested lists are ranked.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    expr,
    flatten,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    max_by,
    median,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from aislewise.graph.communities import find_communities
from aislewise.graph.links import Graph, Links, degrees, distinct_links
from aislewise.models.holdout import MIN_REVIEWS, hold_out_latest
from aislewise.operators.dedupe import top_per_key
from aislewise.operators.ordering import with_previous, with_row_index
from aislewise.operators.prepare import filter_complete_keys
from aislewise.operators.skew import lookup_join, rows_per_task, salted_join
from aislewise.schema import REVIEW_KEY, PRODUCT
from aislewise.sources.scratch import stage

# Weight of the global popularity prior in each community's candidate list, in purchases.
SHOP_PRIOR = 20
# Number of consecutive candidates packed into one row for the join. Does not affect results.
PAGE_SIZE = 32

_WHOLE_SHOP = "shop"
_PERSON = ("reviewerID",)


def recommend_products(
    deduped: DataFrame, n: int = 10, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Recommend `n` products per reviewer with at least `min_reviews` reviews, holding out the latest."""
    purchases = deduped.select("review_id", *REVIEW_KEY, "unixReviewTime")
    training, held_out = hold_out_latest(filter_complete_keys(purchases), min_reviews)
    customers = held_out.select("reviewerID")
    return recommend_for_customers(
        training, customers, n, order_by=["unixReviewTime", "review_id"]
    )


def recommend_for_customers(
    purchases: DataFrame,
    customers: DataFrame,
    n: int = 10,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return each customer's top `n` unpurchased products, or fewer if candidates run out.

    `order_by` must order each reviewer's purchases without ties. If empty, transitions are not used.
    """
    purchases = stage(filter_complete_keys(purchases).select(*REVIEW_KEY, *order_by))
    links = Links(distinct_links(purchases), [_PERSON])
    assignments = stage(_assign_primary_communities(links))
    profiles = _build_reviewer_profiles(purchases, assignments, order_by).join(
        customers, "reviewerID", "left_semi"
    )
    profiles = stage(profiles)

    requested_lists = array(
        struct("shelf", "weight"),
        struct(lit(_WHOLE_SHOP).alias("shelf"), "weight"),
        struct(_candidate_list_key("product", col("latest")), lit(1.0).alias("weight")),
    )
    depth = (col("purchases") + n).alias("depth")
    requests = profiles.select("reviewerID", depth, inline(requested_lists))
    depths = stage(requests.groupBy("shelf").agg(F.max("depth").alias("depth")))
    candidates = lookup_join(
        _build_community_candidates(links.join(assignments, _PERSON)), depths, ["shelf"]
    )
    if order_by:
        candidates = candidates.unionByName(
            _build_transition_candidates(purchases, order_by, depths)
        )

    candidate_pages = _offers(requests, stage(candidates))
    purchased = links.join(profiles.select("reviewerID"), _PERSON).select(
        "reviewerID", "asin"
    )
    max_depth = depths.agg(F.max("depth")).first()[0] or 0
    select_top_n = (
        _top_n_from_arrays
        if max_depth <= rows_per_task(depths.sparkSession)
        else _top_n_from_rows
    )
    return select_top_n(
        candidate_pages.unionByName(purchased, allowMissingColumns=True), n
    )


def _top_n_from_arrays(entries: DataFrame, n: int) -> DataFrame:
    """Return each customer's top `n` products from `offered`, excluding every purchased `asin`."""
    ranking = sort_array(flatten(collect_list("offered")))["asin"]
    # array_except also deduplicates, keeping each product's first (highest-scoring) occurrence.
    unpurchased = array_except(ranking, collect_list("asin"))
    return (
        entries.groupBy("reviewerID")
        .agg(F.slice(unpurchased, 1, n).alias("best"))
        .select("reviewerID", posexplode_outer("best").alias("place", "asin"))
        .dropna(subset=["place"])
        .selectExpr("reviewerID", "bigint(place + 1) AS position", "asin")
    )


def _top_n_from_rows(entries: DataFrame, n: int) -> DataFrame:
    """Like `_top_n_from_arrays`, but with one row per candidate to spread long histories across tasks."""
    # Purchased products have a null cost, so the is_new filter excludes them.
    candidates = (
        entries.select(
            "reviewerID", col("asin").alias("owned"), inline_outer("offered")
        )
        .groupBy("reviewerID", coalesce("asin", "owned").alias("asin"))
        .agg(
            F.min("cost").alias("cost"),
            (F.count("cost") == F.count("*")).alias("is_new"),
        )
        .filter("is_new")
    )
    top_n = top_per_key(candidates, ["reviewerID"], ["cost", "asin"], n)
    return top_n.select("reviewerID", "position", "asin")


def _candidate_list_key(kind: str, name: Column) -> Column:
    # Put the name first: Spark sorts fastest when keys differ in their leading bytes.
    return concat(name.cast("string"), lit(f" {kind}")).alias("shelf")


def _offers(requests: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the top `depth` candidates of each requested list, as one `offered` array per page.

    A product's `cost` is its negated weighted score, so that the best candidates sort first.
    """
    ranked = with_row_index(candidates, [desc("score"), "asin"], by=["shelf"])
    pages = (
        ranked.filter("row_index <= depth")
        .groupBy("shelf", expr(f"(row_index - 1) DIV {PAGE_SIZE}").alias("page"))
        .agg(
            sort_array(collect_list(struct("row_index", "asin", "score"))).alias(
                "places"
            )
        )
    )
    page_requests = requests.withColumn(
        "page", expr(f"explode(sequence(0, (depth - 1) DIV {PAGE_SIZE}))")
    )
    within_depth = expr(
        f"slice(places, 1, least(depth - page * {PAGE_SIZE}, {PAGE_SIZE}))"
    )
    weighted_candidates = transform(
        within_depth,
        lambda item: struct(
            (-item.score * col("weight")).alias("cost"), item.asin.alias("asin")
        ),
    )
    joined = salted_join(page_requests, pages, ["shelf", "page"])
    return joined.select("reviewerID", weighted_candidates.alias("offered"))


def _assign_primary_communities(links: Links) -> DataFrame:
    """Return each reviewer's `purchases` count and the `shelf` key of the community they buy from most."""
    product_communities = find_communities(Graph(links.table)).members.select(
        *PRODUCT, "community"
    )
    community_links = links.gathered(
        _PERSON, lookup_join(links.table, product_communities, PRODUCT)
    )
    purchase_counts = degrees(community_links, (*_PERSON, "community"), "visits")
    primary_community = max_by("community", struct("visits", "community"))
    return purchase_counts.groupBy("reviewerID").agg(
        _candidate_list_key("taste", primary_community),
        F.sum("visits").alias("purchases"),
    )


def _build_reviewer_profiles(
    purchases: DataFrame, assignments: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Add the community's per-purchase `weight` and the reviewer's `latest` product to each assignment."""
    weights = assignments.groupBy("shelf").agg(
        (1 / (F.sum("purchases") + SHOP_PRIOR)).alias("weight")
    )
    latest = max_by("asin", struct(*order_by)) if order_by else lit(None).cast("string")
    return lookup_join(assignments, stage(weights), ["shelf"]).join(
        purchases.groupBy("reviewerID").agg(latest.alias("latest")), "reviewerID"
    )


def _build_community_candidates(community_links: DataFrame) -> DataFrame:
    """Score products by sales plus prior in each community, and by prior alone in the global list."""
    sales = stage(degrees(community_links, ("shelf", "asin"), "sales"))
    prior = F.sum("sales") * SHOP_PRIOR / (sales.agg(F.sum("sales")).first()[0] or 1)
    global_scores = stage(sales.groupBy("asin").agg(prior.alias("score")))
    sales_with_prior = lookup_join(sales, global_scores, ["asin"])
    return sales_with_prior.selectExpr(
        "shelf", "asin", "score + sales AS score"
    ).unionByName(global_scores.withColumn("shelf", lit(_WHOLE_SHOP)))


def _build_transition_candidates(
    purchases: DataFrame, order_by: Sequence[str], depths: DataFrame
) -> DataFrame:
    """Score each `asin` by its transition probability from each product with a list in `depths`.

    A transition seen only once is mostly noise, so all counts are discounted by the leave-one-out
    estimate of Ney, Essen and Kneser (1994). Estimates from few transitions are unreliable, so the
    median product's total is added to each denominator. Both values are estimated from `purchases`.
    """
    current_asin = col("asin")
    prev_asin = col("previous.asin")
    ordered = with_previous(purchases.drop("category"), _PERSON, order_by, ["asin"])
    transitions = ordered.filter(current_asin != prev_asin).select(
        least(current_asin, prev_asin).alias("one"),
        greatest(current_asin, prev_asin).alias("other"),
    )
    # Transitions are symmetric, so count each product pair once and then emit both directions.
    pair_counts = stage(degrees(transitions, ("one", "other"), "steps"))
    both_directions = [
        struct(_candidate_list_key("product", col(src)), col(dst).alias("asin"))
        for src, dst in (("one", "other"), ("other", "one"))
    ]
    directed_counts = pair_counts.select(inline(array(*both_directions)), "steps")
    totals = stage(directed_counts.groupBy("shelf").agg(F.sum("steps").alias("total")))
    seen_once, seen_twice = pair_counts.agg(
        *(count_if(col("steps") == count) for count in (1, 2))
    ).first()
    median_total = totals.agg(zeroifnull(median("total"))).first()[0]
    probability = (col("steps") - seen_once / max(seen_once + 2 * seen_twice, 1)) / (
        col("total") + median_total
    )
    requested = lookup_join(
        directed_counts, stage(totals.join(depths, "shelf")), ["shelf"]
    )
    return requested.select("shelf", "asin", probability.alias("score"), "depth")
