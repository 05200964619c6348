"""Queries on the bipartite reviewer-product graph."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.graph import (
    assortment,
    centrality,
    co_review,
    communities,
    components,
    core,
    rings,
)
from aislewise.plans import inputs, sql

_LINKS = """links AS (
    SELECT DISTINCT category, reviewerID, asin FROM reviews
    WHERE reviewerID IS NOT NULL AND asin IS NOT NULL
)"""


def five_core_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's 5-core, where every reviewer and product has at least five reviews."""
    return core.find_k_core(inputs.load_deduped_reviews(spark, data_dir), k=5)


FIVE_CORE_REVIEWS_SQL = f"""WITH RECURSIVE {sql.ARCHIVE_CTES}, passes AS (
    SELECT review_id, category, reviewerID, asin, 5::BIGINT AS reviewer_reviews,
        5::BIGINT AS product_reviews, false AS settled
    FROM identified
    UNION ALL
    SELECT *, min(least(reviewer_reviews, product_reviews)) OVER () >= 5 FROM (
        SELECT review_id, category, reviewerID, asin,
            count(*) OVER (PARTITION BY category, reviewerID) AS reviewer_reviews,
            count(*) OVER (PARTITION BY category, asin) AS product_reviews
        FROM passes p WHERE NOT settled AND least(p.reviewer_reviews, p.product_reviews) >= 5
    )
)
SELECT * EXCLUDE (settled) FROM passes WHERE settled"""


def audience_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the graph's connected components, which separate the main audience from niches."""
    return components.find_product_components(inputs.load_archive(spark, data_dir))


AUDIENCE_COMPONENTS_SQL = f"""WITH RECURSIVE {_LINKS}, passes AS (
    SELECT reviewerID, asin, asin AS component, false AS settled FROM links
    UNION ALL
    SELECT reviewerID, asin, reached, bool_and(reached = component) OVER () FROM (
        SELECT *, min(nearest) OVER (PARTITION BY asin) AS reached FROM (
            SELECT *, min(component) OVER (PARTITION BY reviewerID) AS nearest
            FROM passes WHERE NOT settled
        )
    )
)
SELECT unnest(list(DISTINCT asin)) AS asin, component, count(DISTINCT asin) AS product_count,
    count(DISTINCT reviewerID) AS reviewer_count
FROM passes WHERE settled GROUP BY component"""


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank within its category to help choose a launch assortment."""
    return centrality.product_centrality(inputs.load_archive(spark, data_dir))


PRODUCT_CENTRALITY_SQL = f"""WITH RECURSIVE {_LINKS}, arcs AS (
    SELECT *, count(*) OVER (PARTITION BY category, source) AS degree,
        count(DISTINCT source) OVER (PARTITION BY category) AS members
    FROM (
        SELECT category, 'r' || reviewerID AS source, 'p' || asin AS target FROM links
        UNION ALL SELECT category, 'p' || asin, 'r' || reviewerID FROM links
    )
), scores AS (
    SELECT DISTINCT 0 AS step, category, source AS node, degree, 1 / members AS score FROM arcs
    UNION ALL
    SELECT step + 1, a.category, target, count(*), 0.15 / members + 0.85 * sum(score / a.degree)
    FROM scores s JOIN arcs a ON a.category = s.category AND a.source = s.node
    WHERE step < 20 GROUP BY step, a.category, target, members
)
SELECT category, node[2:] AS asin, degree AS reviewer_count, score
FROM scores WHERE step = 20 AND node LIKE 'p%'"""


def co_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five same-category products by number of shared reviewers."""
    return co_review.co_reviewed_products(inputs.load_archive(spark, data_dir))


CO_REVIEWED_PRODUCTS_SQL = f"""WITH {_LINKS}, sized AS (
    SELECT *, count(*) OVER (PARTITION BY category, asin) AS audience FROM links
)
SELECT a.category, a.asin,
    row_number() OVER (PARTITION BY a.category, a.asin ORDER BY count(*) DESC, b.asin) AS position,
    b.asin AS other_asin, count(*) AS shared_reviewers,
    count(*) / (a.audience + b.audience - count(*)) AS jaccard
FROM sized a JOIN sized b
    ON a.category = b.category AND a.reviewerID = b.reviewerID AND a.asin <> b.asin
GROUP BY a.category, a.asin, b.asin, a.audience, b.audience
HAVING count(*) >= 2 QUALIFY position <= 5"""


def taste_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities (sub-markets) in each category and report their size and satisfaction."""
    return communities.summarize_communities(
        inputs.load_reviews_with_features(spark, data_dir)
    )


def assortment_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select 25 launch products per category, maximizing incremental customer reach."""
    return assortment.assortment_reach(inputs.load_archive(spark, data_dir))


def reviewer_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of three or more accounts that review largely the same products."""
    return rings.reviewer_rings(inputs.load_deduped_reviews(spark, data_dir))


REVIEWER_RINGS_SQL = f"""WITH RECURSIVE {sql.ARCHIVE_CTES}, baskets AS (
    SELECT *, count(*) OVER (PARTITION BY reviewerID) AS size
    FROM (SELECT DISTINCT reviewerID, asin FROM identified)
), alike AS (
    SELECT a.reviewerID, b.reviewerID AS other
    FROM baskets a JOIN baskets b ON a.asin = b.asin AND a.reviewerID <> b.reviewerID
    GROUP BY a.reviewerID, b.reviewerID, a.size, b.size
    HAVING count(*) >= 5 AND 3 * count(*) >= a.size + b.size
), reached AS (
    SELECT * FROM alike
    UNION SELECT r.reviewerID, a.other FROM reached r JOIN alike a ON r.other = a.reviewerID
)
SELECT * FROM (
    SELECT reviewerID, min(other) AS ring, count(*) AS member_count FROM reached GROUP BY ALL
) JOIN (SELECT reviewerID, count(*) AS alike_count FROM alike GROUP BY ALL) USING (reviewerID)
JOIN (
    SELECT reviewerID, count(*) AS review_count, avg(overall) AS avg_rating
    FROM identified GROUP BY ALL
) USING (reviewerID)
WHERE member_count >= 3"""
