"""Select a launch assortment per category by repeatedly adding the product with most new reviewers.

This is the greedy algorithm for maximum coverage, computed without approximation. A product's
marginal gain can only decrease as others are selected. Each pass therefore counts reviewers by the
subset of shortlisted products they reviewed, then selects from those counts for as long as the pick
beats the gain that the best non-shortlisted product had at the start of the pass.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_distinct,
    desc,
    expr,
    lit,
    sort_array,
    struct,
)

from aislewise.graph.links import Links, degrees, distinct_links
from aislewise.operators.dedupe import top_per_key
from aislewise.schema import CATEGORY_KEY, PRODUCT, REVIEWER
from aislewise.sources.scratch import stage

# Each category's task receives one row per subset of shortlisted products: at most 65,536.
SHORTLIST_SIZE = 16
_PICKS_SCHEMA = "category string, position bigint, asin string, added_reviewers bigint"


def assortment_reach(
    reviews: DataFrame, n: int = 25, shortlist_size: int = SHORTLIST_SIZE
) -> DataFrame:
    """Select up to `n` products per category, with the cumulative share of reviewers covered.

    Ties are broken by lowest `asin`. `shortlist_size` affects the number of passes, not the result.
    """
    links = Links(distinct_links(reviews), [REVIEWER])
    uncovered_links = links.table.withColumn("picked", lit(0))
    pick_batches = []
    while not pick_batches or not uncovered_links.isEmpty():
        pick_batches.append(
            stage(_select_next_picks(uncovered_links, n, shortlist_size))
        )
        covered_links = uncovered_links.join(broadcast(pick_batches[-1]), list(PRODUCT))
        covered_reviewers = covered_links.select(*REVIEWER).distinct()
        pick_counts = (
            pick_batches[-1].groupBy("category").agg(F.max("position").alias("picked"))
        )
        pending_categories = broadcast(pick_counts.where(col("picked") < n))
        pending_links = uncovered_links.drop("picked").join(
            pending_categories, "category"
        )
        uncovered_links = stage(
            links.join(covered_reviewers, REVIEWER, "left_anti", rows=pending_links)
        )

    picks = reduce(DataFrame.unionByName, pick_batches)
    market_sizes = links.table.groupBy("category").agg(
        count_distinct("reviewerID").alias("market")
    )
    cumulative_reach = F.sum("added_reviewers").over(
        Window.partitionBy("category").orderBy("position")
    )
    picked_links = links.table.join(broadcast(picks), list(PRODUCT))
    return (
        degrees(picked_links, tuple(picks.columns), "reviewer_count")
        .join(broadcast(market_sizes), "category")
        .select(
            "category",
            "position",
            "asin",
            "reviewer_count",
            "added_reviewers",
            (cumulative_reach / col("market")).alias("reached_share"),
        )
    )


def _select_next_picks(
    uncovered_links: DataFrame, n: int, shortlist_size: int
) -> DataFrame:
    """Select at least one more product per category, with positions continuing from `picked`."""
    gains = degrees(uncovered_links, PRODUCT, "gain")
    top_products = stage(
        top_per_key(gains, CATEGORY_KEY, [desc("gain"), "asin"], shortlist_size + 1)
    )
    sorted_candidates = sort_array(collect_list(struct("position", "asin", "gain")))
    candidates_by_category = dict(
        top_products.groupBy("category").agg(sorted_candidates).collect()
    )

    def select_greedily(key: tuple, mask_counts: pd.DataFrame) -> pd.DataFrame:
        category, num_picked = key
        masks, counts = mask_counts["mask"].to_numpy(), mask_counts["count"].to_numpy()
        candidates = candidates_by_category[category]
        picks = []
        for position in range(num_picked + 1, n + 1):
            scored_candidates = [
                (
                    (
                        -counts[masks >> i & 1 == 1].sum()
                        if i < shortlist_size
                        else -row.gain
                    ),
                    row.asin,
                    i,
                )
                for i, row in enumerate(candidates)
            ]
            negated_gain, asin, best_index = min(scored_candidates)
            if best_index == shortlist_size or not negated_gain:
                break
            picks.append((category, position, asin, -negated_gain))
            counts = np.where(masks >> best_index & 1, 0, counts)
        return pd.DataFrame(picks)

    return (
        uncovered_links.join(
            broadcast(top_products.where(col("position") <= shortlist_size)),
            list(PRODUCT),
        )
        .groupBy(*REVIEWER, "picked")
        .agg(expr("bit_or(shiftleft(1L, int(position - 1)))").alias("mask"))
        .groupBy("category", "picked", "mask")
        .count()
        .groupBy("category", "picked")
        .applyInPandas(select_greedily, _PICKS_SCHEMA)
    )
