"""The k-core of each category's reviewer-product graph."""

from collections import defaultdict
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    col,
    count_if,
    pmod,
    xxhash64,
    zeroifnull,
)

from aislewise.graph.components import find_connected_components
from aislewise.graph.links import PRODUCT_KEY, REVIEWER_KEY, Graph, degrees
from aislewise.operators.joins import broadcast_if_small
from aislewise.operators.prepare import filter_complete_keys
from aislewise.operators.skew import rows_per_task, salted_join
from aislewise.schema import REVIEW_KEY
from aislewise.sources.scratch import discard, stage

# Most graphs converge in fewer passes. Needing more means removals are cascading along chains.
PASSES_BEFORE_PATCHES = 6
# Contraction levels that yield patches (connected subgraphs) of a few thousand nodes on a chain.
_PATCH_LEVELS = 5
# Nodes whose degree is at least this multiple of k are not treated as part of a chain.
_STURDY = 4


def find_k_core(deduped: DataFrame, k: int = 5) -> DataFrame:
    """Return the largest set of reviews where each reviewer and product has `k`+ per category.

    Degrees are tracked in a node table. Each pass removes the nodes with degree below `k` and uses
    only their edges to decrement their neighbours' degrees, until no node is removed. The edge
    table is rewritten only once half of its edges have been removed.
    """
    graph = Graph(
        filter_complete_keys(deduped).select("review_id", *REVIEW_KEY),
        keep=["review_id"],
    )
    # Map products to negative IDs so that both sides can share one node table.
    reviewer = col("reviewer")
    product = bitwise_not("product")
    reviewers = graph.reviewers.withColumn("node", reviewer)
    products = graph.products.withColumn("node", product)
    arcs = graph.table.select(reviewer, product).union(
        graph.table.select(product, reviewer)
    )
    nodes = reviewers.select("node", "degree").union(products.select("node", "degree"))
    core = _prune_low_degree_nodes(stage(nodes), stage(arcs.toDF("node", "other")), k)

    reviewers = reviewers.drop("degree").join(
        core.toDF("node", "reviewer_reviews"), "node"
    )
    products = products.drop("degree").join(
        core.toDF("node", "product_reviews"), "node"
    )
    core_reviews = graph.join(reviewers.drop("node"), REVIEWER_KEY)
    core_reviews = graph.join(
        products.drop("node", "category"), PRODUCT_KEY, rows=core_reviews
    )
    return core_reviews.select(
        "review_id", *REVIEW_KEY, "reviewer_reviews", "product_reviews"
    )


def _prune_low_degree_nodes(nodes: DataFrame, arcs: DataFrame, k: int) -> DataFrame:
    """Return `node` and `degree` for the k-core. `arcs` must hold each edge in both directions."""
    stored_arc_count, patches = arcs.count(), None
    for iteration in count(1):
        low_degree_count, live_arc_count = nodes.agg(
            count_if(col("degree") < k), F.sum("degree")
        ).first()
        if not low_degree_count:
            return nodes
        if 2 * live_arc_count < stored_arc_count:
            stale = arcs
            arcs = stage(_filter_arcs_to_members(arcs, nodes))
            stored_arc_count = live_arc_count
            discard(stale)
        if iteration == PASSES_BEFORE_PATCHES:
            patches = _partition_arcs(
                _filter_arcs_to_members(arcs, nodes.filter(col("degree") < _STURDY * k))
            )

        removed = nodes.filter(col("degree") < k).select("node")
        if patches is not None:
            removed = stage(removed.union(_find_cascading_removals(patches, nodes, k)))
        frontier = broadcast_if_small(removed)
        decrements = arcs.join(frontier, "node", "left_semi").selectExpr(
            "other AS node"
        )
        remaining = (
            nodes.join(frontier, "node", "left_anti")
            .join(degrees(decrements, ("node",), "lost"), "node", "left")
            .select("node", (col("degree") - zeroifnull("lost")).alias("degree"))
        )
        stale, nodes = nodes, stage(remaining)
        discard(stale)


def _filter_arcs_to_members(arcs: DataFrame, nodes: DataFrame) -> DataFrame:
    node_ids = nodes.select("node")
    induced_arcs = arcs.join(node_ids, "node", "left_semi").join(
        node_ids.toDF("other"), "other", "left_semi"
    )
    return induced_arcs.select("node", "other")


def _partition_arcs(arcs: DataFrame) -> DataFrame:
    """Label each arc with its node's `patch`: a connected subgraph, split to fit in one task."""
    arcs = stage(arcs)
    grouped = stage(arcs.join(find_connected_components(arcs, _PATCH_LEVELS), "node"))
    num_splits = ceil(col("size") / rows_per_task(arcs.sparkSession))
    patch = xxhash64("group", pmod(F.hash("node"), num_splits)).alias("patch")
    with_sizes = salted_join(grouped, degrees(grouped, ("group",), "size"), ["group"])
    return stage(with_sizes.select("node", "other", patch))


def _find_cascading_removals(patches: DataFrame, nodes: DataFrame, k: int) -> DataFrame:
    """Return the nodes removed by pruning each patch locally, following cascades of any length."""

    def prune_patch(arcs: pa.Table) -> pa.Table:
        sources, targets, source_degrees = (
            arcs[name].to_pylist() for name in ("node", "other", "degree")
        )
        degree_by_node = dict(zip(sources, source_degrees))
        neighbours = defaultdict(list)
        for node, other in zip(sources, targets):
            if other in degree_by_node:
                neighbours[node].append(other)
        removed = [node for node, degree in degree_by_node.items() if degree < k]
        for node in removed:
            for other in neighbours[node]:
                degree_by_node[other] -= 1
                if degree_by_node[other] == k - 1:
                    removed.append(other)
        return pa.table({"node": pa.array(removed, pa.int64())})

    low_degree_nodes = broadcast_if_small(
        nodes.filter(col("degree") < k).select("node")
    )
    affected_patches = patches.join(
        patches.join(low_degree_nodes, "node").select("patch").distinct(), "patch"
    )
    return (
        affected_patches.join(nodes, "node")
        .groupBy("patch")
        .applyInArrow(prune_patch, "node long")
    )
