"""Find the exact top co-reviewed products for each product, ranked by shared reviewers.

Generating a reviewer's product pairs is quadratic in their degree, so it is done only for
low-degree (*ordinary*) reviewers. Overlap in high-degree (*prolific*) reviewers is found as follows.

* Products with the same set of prolific reviewers form a *family*, and only families are compared.
  Apart from pairs generated by ordinary reviewers, all members have the same top n + 1 candidates.
* A category's highest-degree reviewers are encoded as a 64-bit mask, each family's `head`. Families
  that share no other reviewers are compared by bitmask alone, with identical masks deduplicated.
* Both comparisons run in blocks (`best_overlaps`) and keep only the top matches from each block.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    isnull,
    min_by,
    struct,
    zeroifnull,
)

from aislewise.concurrency import run_concurrently
from aislewise.graph.links import (
    PRODUCT_KEY,
    REVIEWER_KEY,
    Graph,
    degrees,
    distinct_links,
    set_signature,
)
from aislewise.graph.overlaps import BLOCK_SIZE, best_overlaps
from aislewise.operators.dedupe import top_per_key
from aislewise.operators.ordering import with_row_index
from aislewise.operators.skew import salted_join, get_shuffle_partitions
from aislewise.schema import CATEGORY_KEY, PRODUCT
from aislewise.sources.scratch import stage

# Degree threshold: a reviewer with more products than this is treated as prolific.
PROLIFIC = 128
HEAD_SIZE = 64


def co_reviewed_products(
    reviews: DataFrame,
    n: int = 5,
    min_shared: int = 2,
    prolific_threshold: int = PROLIFIC,
    head_size: int = HEAD_SIZE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each product's top `n` matches in its category, by shared reviewers and then `asin`.

    `prolific_threshold`, `head_size` and `block_size` affect performance only, not the result.
    """
    if min_shared < 2:
        raise ValueError(
            f"partners must share at least two reviewers, got {min_shared!r}"
        )
    graph = Graph(distinct_links(reviews))
    ordinary_links, prolific_links = (
        graph.join(
            graph.reviewers.filter(degree_filter).select("reviewer"), REVIEWER_KEY
        )
        for degree_filter in (
            col("degree").between(2, prolific_threshold),
            col("degree") > prolific_threshold,
        )
    )
    products, families, links = _build_product_families(
        graph, stage(prolific_links), min_shared, head_size
    )

    def with_product_attributes(pairs: DataFrame) -> DataFrame:
        other_products = products.select(
            col("product").alias("other"), struct("*").alias("partner")
        )
        return pairs.join(products, "product").join(other_products, "other")

    family_pair_key = ["family", "other_family"]
    shared = col("shared")
    product_pairs = stage(
        with_product_attributes(stage(_ordinary_pairs(ordinary_links))).selectExpr(
            "product",
            "other",
            "ordinary",
            "family",
            "partner.family AS other_family",
            "bit_count(head & partner.head) AS in_heads",
        )
    )
    required_pairs = product_pairs.select(family_pair_key).dropna().distinct()
    family_overlaps, head_overlaps = run_concurrently(
        reviews.sparkSession,
        lambda: best_overlaps(links, required_pairs, n + 1, min_shared, block_size),
        lambda: _top_candidates_by_head_overlap(families, n, min_shared, block_size),
    )
    shared_prolific = zeroifnull(coalesce("shared", "in_heads"))
    members = products.select("product", "family", "asin").dropna()
    # A candidate from `_offers` may undercount shared reviewers, but never for a pair in the top n.
    candidates = stage(
        product_pairs.join(family_overlaps, family_pair_key, "left")
        .select("product", "other", (col("ordinary") + shared_prolific).alias("shared"))
        .union(_offers(family_overlaps.union(head_overlaps), members, n))
        .filter((shared >= min_shared) & (col("product") != col("other")))
        .groupBy("product", "other")
        .agg(F.max("shared").alias("shared"))
    )
    sort_order = [desc("shared"), col("partner.asin")]
    return top_per_key(
        with_product_attributes(candidates), ["product"], sort_order, n
    ).select(
        *PRODUCT,
        "position",
        col("partner.asin").alias("other_asin"),
        shared.alias("shared_reviewers"),
        (shared / (col("degree") + col("partner.degree") - shared)).alias("jaccard"),
    )


def _build_product_families(
    graph: Graph, prolific_links: DataFrame, min_shared: int, head_size: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return products and families, each with `family` and `head`, and the links not in `head`.

    Family IDs follow the order of each family's lowest `asin`. A product without prolific reviewers
    has a null family.
    """
    signatures = prolific_links.groupBy("product").agg(
        set_signature("reviewer").alias("signature")
    )
    eligible_products = graph.products.filter(col("degree") >= min_shared)
    product_signatures = stage(eligible_products.join(signatures, "product"))
    representatives = product_signatures.groupBy("category", "signature").agg(
        min_by("product", "asin").alias("product"), F.min("asin").alias("asin")
    )
    representatives = stage(
        with_row_index(representatives, PRODUCT, by=()).withColumnRenamed(
            "row_index", "family"
        )
    )

    family_links = stage(
        graph.join(
            representatives.drop("signature", "asin"), PRODUCT_KEY, rows=prolific_links
        )
    )
    reviewer_degrees = degrees(family_links, ("category", "reviewer"), "reach")
    top_reviewers = top_per_key(
        reviewer_degrees, CATEGORY_KEY, [desc("reach"), "reviewer"], min(head_size, 64)
    )
    reviewer_bits = top_reviewers.selectExpr(
        "reviewer", "shiftleft(1L, int(position) - 1) AS bit"
    )
    family_links = family_links.join(broadcast(reviewer_bits), "reviewer", "left")
    head_mask = zeroifnull(bit_or("bit")).alias("head")
    families = stage(family_links.groupBy("category", "family").agg(head_mask))
    family_masks = families.drop("category")

    family_lookup = representatives.select("signature", "family").join(
        family_masks, "family"
    )
    members = salted_join(
        product_signatures.select("product", "signature"), family_lookup, ["signature"]
    )
    products = stage(
        eligible_products.join(members.drop("signature"), "product", "left")
    )
    return (
        products,
        families,
        family_links.filter(isnull("bit")).join(family_masks, "family"),
    )


def _ordinary_pairs(links: DataFrame) -> DataFrame:
    """Count the low-degree reviewers shared by each product pair, in the `ordinary` column."""
    # Set the partition count explicitly: the rows explode, so sizing by input would give too few.
    baskets = links.repartition(
        get_shuffle_partitions(links.sparkSession), "reviewer"
    ).groupBy("reviewer")
    pairs = (
        baskets.agg(collect_list("product").alias("basket"))
        .withColumn("product", explode("basket"))
        .select("product", explode("basket").alias("other"))
    )
    return degrees(pairs.filter("product <> other"), ("product", "other"), "ordinary")


def _top_candidates_by_head_overlap(
    families: DataFrame, n: int, min_shared: int, block_size: int
) -> DataFrame:
    """For each family, return the n + 1 families whose `head` bitmasks overlap most with its own."""
    mask_key = ["category", "head"]
    distinct_masks = families.filter(bit_count("head") >= min_shared).groupBy(*mask_key)
    distinct_masks = stage(distinct_masks.agg(F.min("family").alias("first")))
    # A dummy reviewer per category makes all its masks overlap; it is subtracted again below.
    links = distinct_masks.selectExpr("category AS reviewer", "first AS family", "head")
    empty_pairs = links.selectExpr("family", "family AS other_family").limit(0)
    overlaps = best_overlaps(links, empty_pairs, n + 1, min_shared + 1, block_size)
    members = stage(salted_join(families, distinct_masks, mask_key)).select(
        "family", "first", "family"
    )
    return _offers(overlaps.withColumn("shared", col("shared") - 1), members, n)


def _offers(overlaps: DataFrame, members: DataFrame, n: int) -> DataFrame:
    """Expand group-level overlaps into the top n + 1 candidate matches for each group member.

    `overlaps` has rows of (group, other group, shared), and `members` of (member, group, name).
    Group IDs must follow the order of each group's lowest member name.
    """
    overlaps = overlaps.toDF("group", "rival", "shared")
    members = members.toDF("one", "group", "name")
    overlaps = overlaps.groupBy("group", "rival").agg(F.max("shared").alias("shared"))
    overlaps = stage(top_per_key(overlaps, ["group"], [desc("shared"), "rival"], n + 1))
    top_members = top_per_key(members, ["group"], ["name"], n + 1)
    candidates = salted_join(
        overlaps, top_members.selectExpr("group rival", "one other", "name"), ["rival"]
    )
    top_candidates = top_per_key(candidates, ["group"], [desc("shared"), "name"], n + 1)
    return salted_join(members.drop("name"), top_candidates, ["group"]).select(
        "one", "other", "shared"
    )
