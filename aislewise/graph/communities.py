"""Community detection: find sub-markets of products that share reviewers within a category.

The search maximizes bipartite modularity (Barber and Clark, 2009): links count towards a community
only in excess of the number expected by chance, so a bestseller does not absorb its whole category.
Moving single vertices stalls at a local optimum of many small communities, so after each sweep
every community may also merge into a larger one. All categories are processed together.

Links are bucketed once by reviewer, and each sweep broadcasts the product assignments to them, so
only vertices and partial counts are shuffled. If the products are too many to broadcast, links are
also bucketed by product and shuffled by reviewer once per sweep. The shared scratch directory holds
only the best and the latest assignments, regardless of the number of sweeps.
"""

import logging
from math import inf
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    least,
    max_by,
    min_by,
    struct,
    xxhash64,
)

from aislewise.graph.links import PRODUCT_KEY, REVIEWER_KEY, Graph, Side, degrees
from aislewise.operators.joins import fits_broadcast
from aislewise.operators.prepare import filter_complete_keys
from aislewise.operators.scorecard import voted_aggregates
from aislewise.operators.skew import HotKeys
from aislewise.schema import REVIEW_KEY, PRODUCT
from aislewise.sources.scratch import discard, stage, tidying

# The search has converged when a sweep adds less than this to the modularity summed over categories.
TOLERANCE = 0.005
# Safety limit; reaching it logs a warning.
MAX_SWEEPS = 200

_COMMUNITY_KEY = ("community",)
_log = logging.getLogger(__name__)


class Communities(NamedTuple):
    """The graph's products with their `community`, and the modularity after each sweep."""

    members: DataFrame
    modularity: list[float]


def find_communities(
    graph: Graph, tolerance: float = TOLERANCE, max_sweeps: int = MAX_SWEEPS
) -> Communities:
    """Assign communities, iterating until neither merges nor vertex moves gain `tolerance`."""
    singletons = graph.products.withColumn("community", xxhash64(*PRODUCT))
    with tidying(singletons.sparkSession) as retain:
        assignments, modularity = _CommunitySearch(graph).run(
            singletons, tolerance, max_sweeps
        )
        members = singletons.join(
            assignments.selectExpr("product", "community AS found"), "product", "left"
        )
        members = members.withColumn("community", coalesce("found", "community")).drop(
            "found"
        )
        return Communities(retain(stage(members)), modularity)


def summarize_communities(
    reviews: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return size and satisfaction metrics per community, labelled by its most-reviewed product.

    Each product is in exactly one community, so their review counts sum to the category total.
    """
    metric_cols = ["overall", "voted", "word_count"]
    graph = Graph(
        filter_complete_keys(reviews).select(*REVIEW_KEY, *metric_cols),
        keep=metric_cols,
    )
    members = find_communities(graph, tolerance).members
    product_stats = members.groupBy("category", "community").agg(
        min_by("asin", struct(-col("degree"), "asin")).alias("top_asin"),
        count("*").alias("product_count"),
    )
    review_stats = (
        graph.join(members, PRODUCT_KEY)
        .groupBy("category", "community")
        .agg(
            count("*").alias("review_count"),
            count_distinct("reviewer").alias("reviewer_count"),
            *voted_aggregates(),
        )
    )
    return product_stats.join(review_stats, ["category", "community"]).drop(
        "community", "positive_count"
    )


def _community_volumes(members: DataFrame, output_col: str = "volume") -> DataFrame:
    return members.groupBy("community").agg(
        F.sum("links").cast("double").alias(output_col)
    )


def _select_best_communities(candidates: DataFrame, vertex_key: Side) -> DataFrame:
    """Select the candidate community with the highest modularity gain for each vertex."""
    gain = col("links") - col("degree") * col("volume") / col("all_links")
    return candidates.groupBy(*vertex_key).agg(
        max_by("community", struct(gain, "community")).alias("community"),
        F.max(gain / col("all_links")).alias("modularity"),
        F.max("degree").alias("links"),
        F.max("all_links").alias("all_links"),
    )


class _CommunitySearch:
    """Modularity search. Rows carry their own `links` count and the category total, `all_links`."""

    def __init__(self, graph: Graph) -> None:
        self.graph = graph
        self.large = HotKeys()
        self.few_communities = graph.few_products
        # Single-product reviewers carry no information about which products belong together.
        repeat_reviewers = graph.reviewers.filter("degree > 1")
        category_totals = repeat_reviewers.groupBy("category").agg(
            F.sum("degree").alias("all_links")
        )
        edges = graph.detailed.filter("degree > 1").join(
            broadcast(category_totals), "category"
        )
        self.edges = graph.subset(
            edges.select("reviewer", "product", "degree", "all_links")
        )
        bucket_keys = (
            [REVIEWER_KEY] if graph.few_products else [REVIEWER_KEY, PRODUCT_KEY]
        )
        self.edges.bucket_sides(*bucket_keys)

    def run(
        self, initial_assignments: DataFrame, tolerance: float, max_sweeps: int
    ) -> Communities:
        """Return the best assignments found for products that share a reviewer with another.

        Simultaneous merges can overshoot. Once they stop improving modularity, the search resumes
        from the best assignments with vertex moves only.
        """
        product_degrees = degrees(self.edges.table, ("product", "all_links"), "links")
        products = best = stage(
            product_degrees.join(
                initial_assignments.select("product", "community"), "product"
            )
        )
        history, merging = [], True
        for _ in range(max_sweeps):
            reviewer_counts = stage(self._audiences(products))
            volumes = self._measure(reviewer_counts)
            reassigned = stage(self._move_products(products, reviewer_counts, volumes))
            modularity = reassigned.agg(F.sum("modularity")).first()[0] or 0.0
            gain = modularity - max(history, default=-inf)
            history.append(modularity)
            staged_dfs = {reviewer_counts, volumes, reassigned, products, best}
            best = reassigned if gain > 0 else best
            if gain < tolerance and not merging:
                break
            merging = merging and gain >= tolerance
            products = (
                stage(self._merge(reassigned, reviewer_counts, volumes))
                if merging
                else best
            )
            discard(*staged_dfs - {products, best})
        else:
            _log.warning("communities have not settled after %d sweeps", max_sweeps)
        return Communities(best, history)

    def _measure(self, reviewer_counts: DataFrame) -> DataFrame:
        """Stage each community's reviewer-side `volume` and choose the community join strategy."""
        volume = F.sum("links").cast("double").alias("volume")
        size = count("*").alias("size")
        volumes = stage(reviewer_counts.groupBy("community").agg(volume, size))
        if not self.graph.few_products:
            self.large = HotKeys.among(volumes, _COMMUNITY_KEY)
            self.few_communities = fits_broadcast(volumes)
        return volumes

    def _join(
        self, df: DataFrame, community_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join on `community`, whose values must be among those seen by the last `_measure`."""
        if self.few_communities:
            return df.join(broadcast(community_df), "community", how)
        return self.large.join(df, community_df, _COMMUNITY_KEY, how)

    def _audiences(self, products: DataFrame) -> DataFrame:
        """Reassign the reviewers, then count each product's reviewers per community."""
        assignments = products.select("product", "community")
        volumes = _community_volumes(products)
        if self.graph.few_products:
            with_volumes = assignments.join(broadcast(volumes), "community")
            labelled_edges = self.graph.with_products(
                with_volumes, self.edges.gathered(REVIEWER_KEY)
            )
        else:
            with_volumes = self.large.join(assignments, volumes, _COMMUNITY_KEY)
            labelled_edges = self.edges.gathered(
                REVIEWER_KEY, self.edges.join(with_volumes, PRODUCT_KEY)
            )
        candidates = degrees(
            labelled_edges,
            ("reviewer", "community", "degree", "volume", "all_links"),
            "links",
        )
        reviewer_communities = _select_best_communities(
            candidates, REVIEWER_KEY
        ).select("reviewer", "community")
        # Force a sort-merge join: the links compress so well that Spark would broadcast them.
        reassigned_edges = self.edges.join(
            reviewer_communities.hint("merge"), REVIEWER_KEY
        )
        return degrees(reassigned_edges, ("product", "community"), "links")

    def _move_products(
        self, products: DataFrame, reviewer_counts: DataFrame, volumes: DataFrame
    ) -> DataFrame:
        candidates = self._join(reviewer_counts, volumes.drop("size"))
        product_degrees = products.select(
            "product", col("links").alias("degree"), "all_links"
        )
        return _select_best_communities(
            self.graph.with_products(product_degrees, candidates), PRODUCT_KEY
        )

    def _merge(
        self, products: DataFrame, reviewer_counts: DataFrame, volumes: DataFrame
    ) -> DataFrame:
        """Merge each community into the larger one with the highest positive modularity gain."""
        sizes = (
            _community_volumes(products, "products")
            .join(volumes.selectExpr("community", "volume AS reviewers"), "community")
            .select(
                "community", struct("products", "reviewers", "community").alias("size")
            )
        )
        product_communities = products.selectExpr(
            "product", "all_links", "community AS other"
        )
        community_pairs = (
            self.graph.with_products(product_communities, reviewer_counts)
            .filter("community <> other")
            .groupBy(
                least("community", "other").alias("community"),
                greatest("community", "other").alias("other"),
                "all_links",
            )
            .agg(F.sum("links").alias("links"))
        )
        swapped_pairs = self._join(community_pairs, sizes).selectExpr(
            "other AS community", "size AS other", "all_links", "links"
        )
        small, large = col("small"), col("large")
        cross_volume = (
            small.products * large.reviewers + large.products * small.reviewers
        )
        merge_targets = (
            self._join(swapped_pairs, sizes)
            .withColumns(
                {"small": least("size", "other"), "large": greatest("size", "other")}
            )
            .withColumn("gain", col("links") - cross_volume / col("all_links"))
            .filter("gain > 0")
            .groupBy(small.community.alias("community"))
            .agg(max_by(large.community, struct("gain", large)).alias("target"))
        )
        return self._join(products, merge_targets, "left").select(
            "product",
            "links",
            "all_links",
            coalesce("target", "community").alias("community"),
        )
