"""Detect rings of accounts that review mostly the same products, inflating volume and market size.

This is an exact set-similarity join that avoids comparing all reviewers of a popular product.
Accounts with identical product sets are collapsed into one *team*. With each team's products sorted
rarest first, similar teams must share several products near the start of both lists (the prefix and
position filters of Xiao, Wang, Lin and Yu, 2008). Teams are therefore joined only on *signatures*
of three such products, which ordinary buyers rarely share. Each candidate pair is then verified
by counting its full overlap.

Enumerating all triples of a long list is too expensive, so products are hashed into classes (more
for longer lists) and triples are formed within a class: of any 2c + 1 shared products, three fall
in the same one of c classes (Wang et al., 2016). Lists are banded by length, and each pair uses the
band of its shorter list.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from aislewise.graph.components import find_connected_components
from aislewise.graph.links import Links, degrees, set_signature
from aislewise.operators.ordering import with_row_index
from aislewise.operators.prepare import filter_complete_keys
from aislewise.operators.skew import two_sided_salted_join, salted_join
from aislewise.sources.scratch import stage

SIGNATURE_SIZE = 3

_PRODUCTS_PER_CLASS = 4
_PERSON = ("reviewerID",)
_ITEM = ("asin",)
_TEAM = ("team",)


def reviewer_rings(
    deduped: DataFrame,
    min_shared: int = 5,
    min_jaccard: float = 0.5,
    min_members: int = 3,
) -> DataFrame:
    """Return the members of each ring: a connected component of `min_members`+ similar reviewers.

    Two reviewers are similar if they share at least `min_shared` products across all categories and
    their Jaccard similarity is at least `min_jaccard`. Each ring is labelled by its minimum
    `reviewerID`.
    """
    reviews = stage(
        filter_complete_keys(deduped).select("reviewerID", "asin", "overall")
    )
    links = Links(reviews.select("reviewerID", "asin").distinct(), [_PERSON])
    reviewer_signatures = stage(
        links.table.groupBy("reviewerID")
        .agg(set_signature("asin").alias("signature"), count("*").alias("size"))
        .filter(col("size") >= min_shared)
    )
    teams = stage(
        reviewer_signatures.groupBy("signature", "size").agg(
            F.min("reviewerID").alias("team"), count("*").alias("accounts")
        )
    )
    team_products = links.join(
        teams.selectExpr("team AS reviewerID", "team", "size"), _PERSON
    )
    similar_pairs = stage(
        _find_similar_teams(team_products.drop("reviewerID"), min_shared, min_jaccard)
    )

    neighbour_counts = (
        similar_pairs.union(similar_pairs.select("other", "team"))
        .join(teams.selectExpr("team AS other", "accounts"), "other")
        .groupBy("team")
        .agg(F.sum("accounts").alias("nearby"))
    )
    labelled_teams = stage(
        teams.join(
            find_connected_components(similar_pairs).withColumnRenamed("node", "team"),
            "team",
            "left",
        )
        .join(neighbour_counts, "team", "left")
        .withColumn("group", coalesce("group", "team"))
    )
    rings = (
        labelled_teams.groupBy("group")
        .agg(F.min("team").alias("ring"), F.sum("accounts").alias("member_count"))
        .filter(col("member_count") >= min_members)
    )
    ring_teams = salted_join(labelled_teams.drop("size"), rings, ["group"])
    reviewer_stats = reviews.groupBy("reviewerID").agg(
        count("*").alias("review_count"), avg("overall").alias("avg_rating")
    )
    alike_count = (col("accounts") - 1 + zeroifnull("nearby")).alias("alike_count")
    return (
        salted_join(reviewer_signatures, ring_teams, ["signature"])
        .join(reviewer_stats, "reviewerID")
        .select(
            "reviewerID",
            "ring",
            "member_count",
            alike_count,
            "review_count",
            "avg_rating",
        )
    )


def _find_similar_teams(
    team_products: DataFrame, min_shared: int, min_jaccard: float
) -> DataFrame:
    """Return each pair of similar teams once, as (`team`, `other`)."""

    def is_similar(intersection_size: Column, union_size: Column) -> Column:
        return (intersection_size >= min_shared) & (
            intersection_size / union_size >= min_jaccard
        )

    links = Links(team_products, [_TEAM, _ITEM])
    candidates = stage(
        _candidates(
            _build_prefix_signatures(links, min_shared, min_jaccard), is_similar
        )
    )
    shared = col("count")
    size = col("size")
    other_size = col("other_size")
    return (
        two_sided_salted_join(candidates, links.table.select("team", "asin"), _TEAM)
        .join(
            links.table.selectExpr("team AS other", "asin"),
            ["other", "asin"],
            "left_semi",
        )
        .groupBy(*candidates.columns)
        .count()
        .filter(is_similar(shared, size + other_size - shared))
        .select("team", "other")
    )


def _size_band(size: Column) -> Column:
    """Return floor(log2(size))."""
    return length(F.bin(size)) - 1


def _build_prefix_signatures(
    links: Links, min_shared: int, min_jaccard: float
) -> DataFrame:
    """Build each team's signatures for every `band` that a match of at most its size could be in.

    `reach` is an upper bound on two teams' overlap when the signature is among their first shared
    products.
    """
    signature_size = min(SIGNATURE_SIZE, min_shared)

    def get_num_classes(size: int) -> int:
        min_overlap = max(min_shared, int(2 * size * min_jaccard / (1 + min_jaccard)))
        return max(
            min(
                size // _PRODUCTS_PER_CLASS,
                (min_overlap - 1) // max(signature_size - 1, 1),
            ),
            1,
        )

    size = col("size")
    num_classes = lit([get_num_classes(2**band) for band in range(32)])[col("band")]
    min_match_size = greatest(floor(min_jaccard * size), lit(min_shared))
    suffix_length = size - col("row_index") + 1
    with_degrees = links.join(degrees(links.table, _ITEM), _ITEM)
    signatures = (
        with_row_index(with_degrees, ["degree", "asin"], by=_TEAM)
        .filter("degree > 1")
        .withColumn(
            "band", explode(sequence(_size_band(min_match_size), _size_band(size)))
        )
        .withColumn("reach", suffix_length + num_classes * (signature_size - 1))
        .filter((col("reach") >= min_shared) & (col("reach") / size >= min_jaccard))
        .groupBy(
            "team", "size", "band", pmod(F.hash("asin"), num_classes).alias("class")
        )
        .agg(sort_array(collect_list(struct("reach", "asin"))).alias("left"))
        .withColumns({"reach": size, "signature": col("band")})
    )
    for _ in range(signature_size):
        signatures = signatures.select("*", posexplode("left")).select(
            "team",
            "size",
            "band",
            least("reach", "col.reach").alias("reach"),
            xxhash64("signature", "col.asin").alias("signature"),
            F.slice("left", col("pos") + 2, F.size("left")).alias("left"),
        )
    return stage(signatures.drop("left"))


def _candidates(
    signatures: DataFrame, is_similar: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return distinct (`team`, larger `other`) pairs that pass the prefix and position filters."""
    size = col("size")
    other_size = col("other_size")
    reach = col("reach")
    smaller = signatures.filter(
        (col("band") == _size_band(size)) & is_similar(reach, 2 * size - reach)
    )
    larger = signatures.drop("band").toDF(
        "other", "other_size", "other_reach", "signature"
    )
    max_overlap = least(reach, col("other_reach"))
    return (
        two_sided_salted_join(smaller, larger, ["signature"])
        .filter(expr("(size, team) < (other_size, other)"))
        .filter(is_similar(max_overlap, size + other_size - max_overlap))
        .select("team", "other", "size", "other_size")
        .distinct()
    )
