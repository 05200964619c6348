"""PageRank of the products within each category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from aislewise.graph.links import (
    JOINS_PER_STAGE,
    PRODUCT_KEY,
    REVIEWER_KEY,
    Graph,
    distinct_links,
)
from aislewise.schema import PRODUCT
from aislewise.sources.scratch import stage


def product_centrality(
    reviews: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank in its category's reviewer-product graph.

    The graph is bipartite, so the final product scores depend only on the reviewer scores from the
    previous iteration, those on the product scores before that, and so on. Only this chain is
    computed: one side per iteration, which halves the usual work.
    """
    graph = Graph(distinct_links(reviews))
    graph.bucket_sides()
    source_key = PRODUCT_KEY
    target_key = REVIEWER_KEY
    vertices = graph.products
    if iterations % 2:
        source_key, target_key, vertices = target_key, source_key, graph.reviewers
    # Scores are scaled by N, the category's vertex count, so N is only needed to normalize them.
    scores = vertices.withColumn("score", lit(1.0))
    for iteration in range(1, iterations + 1):
        contributions = scores.select(
            *source_key, (col("score") / col("degree")).alias("share")
        )
        scores = (
            graph.join(contributions, source_key)
            .groupBy(*target_key)
            .agg(
                count("*").alias("degree"),
                (1 - damping + damping * F.sum("share")).alias("score"),
            )
        )
        source_key, target_key = target_key, source_key
        if iteration % JOINS_PER_STAGE == 0:
            scores = stage(scores)

    all_vertices = graph.products.select("category").union(
        graph.reviewers.select("category")
    )
    vertex_counts = all_vertices.groupBy("category").agg(count("*").alias("members"))
    products = graph.products.join(scores.select("product", "score"), "product")
    return products.join(broadcast(vertex_counts), "category").select(
        *PRODUCT,
        col("degree").alias("reviewer_count"),
        (col("score") / col("members")).alias("score"),
    )
