"""Connected components of the reviewer-product graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from aislewise.graph.links import Links
from aislewise.operators.prepare import filter_complete_keys
from aislewise.operators.skew import HotKeys, salted_join
from aislewise.sources.scratch import discard, stage

_REVIEWER_KEY = ("reviewerID",)


def find_product_components(reviews: DataFrame) -> DataFrame:
    """Return each product's connected component, labelled by its minimum `asin`, and its size.

    Each reviewer's products are linked to one anchor product rather than pairwise. This preserves
    connectivity with one edge per review and keeps reviewer nodes out of the iteration.
    """
    links = Links(
        filter_complete_keys(reviews).select("reviewerID", "asin").distinct(),
        [_REVIEWER_KEY],
    )
    anchors = links.table.groupBy("reviewerID").agg(F.min("asin").alias("anchor"))
    anchor_edges = stage(
        links.join(anchors, _REVIEWER_KEY).groupBy("asin", "anchor").count()
    )
    discard(links.table)

    # Count reviewers only at their anchor product, so each is counted once per component.
    reviewer_count = F.sum(when(col("asin") == col("anchor"), col("count")))
    labels = find_connected_components(
        anchor_edges.select("asin", "anchor")
    ).withColumnRenamed("node", "asin")
    products = stage(
        anchor_edges.groupBy("asin")
        .agg(reviewer_count.alias("reviewers"))
        .join(labels, "asin", "left")
        .withColumn("group", coalesce("group", "asin"))
    )
    components = products.groupBy("group").agg(
        F.min("asin").alias("component"),
        count("*").alias("product_count"),
        F.sum("reviewers").alias("reviewer_count"),
    )
    return salted_join(products.select("asin", "group"), components, ["group"]).drop(
        "group"
    )


def find_connected_components(
    edges: DataFrame, max_levels: int | None = None
) -> DataFrame:
    """Return the component label (`group`) of each non-isolated `node` in two-column `edges`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node merges into the node
    with the minimum hash within two hops, which shrinks even a long chain by a constant factor.
    The number of levels is therefore logarithmic in the graph's size, regardless of its diameter.
    If `max_levels` stops the contraction early, the groups are connected subsets of the components.
    """
    arcs = stage(_symmetrize_edges(edges))
    labels = arcs.select("node", col("node").alias("group")).limit(0)
    levels = []
    while len(levels) != max_levels and not arcs.isEmpty():
        hot_keys = HotKeys.find(arcs, ["node"])
        levels.append(stage(_choose_representatives(arcs, hot_keys, seed=len(levels))))
        contracted = stage(_contract_edges(arcs, levels[-1], hot_keys))
        discard(arcs)
        arcs = contracted

    if levels:
        labels = levels.pop()
    for level in reversed(levels):
        final_labels = labels.select(
            col("node").alias("group"), col("group").alias("final")
        )
        labels = salted_join(level, final_labels, ["group"], "left").select(
            "node", coalesce("final", "group").alias("group")
        )
    return labels


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return distinct (`node`, `other`) arcs in both directions, excluding self-loops."""
    a, b = (col(name) for name in edges.columns)
    directions = [
        struct(src.alias("node"), dst.alias("other")) for src, dst in ((a, b), (b, a))
    ]
    return edges.filter(a != b).select(inline(array(*directions))).distinct()


def _contract_edges(arcs: DataFrame, labels: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Replace each endpoint with its group and return the arcs between different groups."""
    edges = hot_keys.join(arcs.filter(col("node") < col("other")), labels, ["node"])
    # Keep the first endpoint so that salting still spreads a hub's edges in the second join.
    reversed_edges = edges.selectExpr(
        "other AS node", "node AS other", "group AS other_group"
    )
    return _symmetrize_edges(
        hot_keys.join(reversed_edges, labels, ["node"]).select("group", "other_group")
    )


def _choose_representatives(arcs: DataFrame, hot_keys: HotKeys, seed: int) -> DataFrame:
    """Map each node to the node with the minimum hash within two hops."""

    def hash_rank(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("hash"), col(column).alias("name")
        )

    one_hop_min = arcs.groupBy("node").agg(
        least(hash_rank("node"), F.min(hash_rank("other"))).alias("least")
    )
    return (
        hot_keys.join(arcs, one_hop_min, ["node"])
        .groupBy(col("other").alias("node"))
        .agg(F.min("least")["name"].alias("group"))
    )
