"""Topic extraction from the review text of each category.

Reviews are full of generic phrases that stop word lists do not cover, so the vocabulary is selected
from the data: the terms that discriminate between a category's products, such as "dragon" but not
"honestly". A topic is a community of co-occurring terms in the bipartite review-term graph.

All reviews and discriminative terms are used, all categories are processed together, and the number
of topics is inferred from the data. A category with no discriminative terms has no topics.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    flatten,
    get,
    inline,
    lit,
    max_by,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
)

from aislewise.functions.text import terms
from aislewise.functions.votes import (
    is_positive,
    exceeds_vote_threshold,
    percentage,
    total_votes,
)
from aislewise.graph.communities import find_communities
from aislewise.graph.links import Graph
from aislewise.operators.dedupe import top_per_key
from aislewise.operators.ordering import with_row_index
from aislewise.operators.skew import lookup_join, rows_per_task
from aislewise.schema import PRODUCT
from aislewise.sources.scratch import discard, stage

# The per-term false positive rate is about exp(-SIGNIFICANCE_THRESHOLD).
SIGNIFICANCE_THRESHOLD = 12
NUM_TOP_TERMS = 8

_TERM_KEY = ["category", "term"]
_TOPIC_KEY = ["category", "community"]


def review_topics(deduped: DataFrame) -> DataFrame:
    """Return each category's topics with their top terms, review counts and satisfaction.

    `topic` is numbered from 0 by descending usage. Each review is counted once, under the topic it
    shares the most terms with, or under a null topic if it contains no discriminative term.
    """
    reviews = stage(
        deduped.select(
            "review_id",
            *PRODUCT,
            "overall",
            exceeds_vote_threshold(total_votes()).alias("voted"),
            _remove_stop_words(coalesce(array_distinct(terms()), array())),
        )
    )
    review_terms = reviews.select(
        "review_id", "category", explode("terms").alias("term")
    )
    # Reuse the reviewer-product graph, with reviews as reviewers and terms as products.
    links = lookup_join(review_terms, telling_terms(reviews), _TERM_KEY).selectExpr(
        "category", "review_id AS reviewerID", "term AS asin", "review_id"
    )
    graph = Graph(links, keep=["review_id"])
    vocabulary = find_communities(graph).members
    dominant_topics = (
        graph.with_products(vocabulary.select("product", "community"), graph.table)
        .groupBy("review_id", "community")
        .count()
        .groupBy("review_id")
        .agg(max_by("community", struct("count", "community")).alias("community"))
    )
    voted_count = count_if("voted")
    topic_stats = (
        reviews.join(dominant_topics, "review_id", "left")
        .groupBy(*_TOPIC_KEY)
        .agg(
            F.count("*").alias("review_count"),
            avg("overall").alias("avg_rating"),
            voted_count.alias("voted_count"),
            percentage(count_if(col("voted") & is_positive()), voted_count).alias(
                "satisfaction_pct"
            ),
        )
    )
    labelled = topic_stats.join(_summarize_topics(vocabulary), _TOPIC_KEY, "left")
    return labelled.select("category", "topic", "top_terms", *topic_stats.columns[2:])


def telling_terms(reviews: DataFrame) -> DataFrame:
    """Return each `category` and `term` whose frequency differs significantly between products.

    The test statistic sums squared deviations from a uniform usage rate, minus the contribution of
    sampling noise (Zelterman, 1987). Its threshold depends on the category's degrees of freedom
    (Laurent and Massart, 2000), with a correction for the discrete counts of rare terms.
    """
    review_terms = reviews.dropna(subset=["asin"]).select(
        *PRODUCT, _remove_stop_words(col("terms"))
    )
    count = col("count").cast("double")
    size = col("size")
    weight = col("weight")
    total_terms = F.sum(array_size("terms")).cast("double")
    product_sizes = stage(
        review_terms.groupBy(*PRODUCT).agg(total_terms.alias("size")).filter(size > 0)
    )
    # Weight small products less than a chi-square would, so that noise in one is not significant.
    avg_sizes = product_sizes.groupBy("category").agg(avg(size).alias("typical"))
    products, term_counts = (
        df.join(broadcast(avg_sizes), "category").withColumn(
            "weight", 1 / (size + col("typical"))
        )
        for df in (product_sizes, _count_product_terms(review_terms, product_sizes))
    )
    category_stats = products.groupBy("category", "typical").agg(
        F.sum(weight * size**2).alias("exposure"),
        F.sum((weight * size) ** 2).alias("freedom"),
        F.max(weight * size).alias("heaviest"),
    )
    term_stats = (
        term_counts.groupBy(*_TERM_KEY)
        .agg(
            F.sum(weight * size * count).alias("uses"),
            F.sum(weight * count * (count - 1)).alias("coincidences"),
        )
        .join(broadcast(category_stats), "category")
    )
    # This form of the statistic needs only the non-zero cells of the product-term table.
    rate = col("uses") / col("exposure")
    statistic = col("coincidences") - rate * col("uses")
    tail_bound = sqrt(
        SIGNIFICANCE_THRESHOLD * col("freedom")
    ) + SIGNIFICANCE_THRESHOLD * col("heaviest")
    critical_value = 2 * rate * tail_bound + SIGNIFICANCE_THRESHOLD / col("typical")
    significant_terms = stage(
        term_stats.filter(statistic >= critical_value).select(*_TERM_KEY)
    )
    discard(product_sizes)
    return significant_terms


def _remove_stop_words(words: Column) -> Column:
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    return F.filter(words, lambda word: ~word.isin(stop_words)).alias("terms")


def _count_product_terms(
    review_terms: DataFrame, product_sizes: DataFrame
) -> DataFrame:
    """Return the `count` of each `term` in each product's reviews, along with the product's `size`.

    A small product's terms rarely repeat within a task, so exploding them would mostly shuffle
    copies of the product key. They are shuffled as arrays instead, then sorted and run-length
    encoded. A product too large for one array repeats terms often, so it uses map-side aggregation.
    """
    size = col("size")
    words = col("terms")
    run_ends = col("ends")
    large_products = product_sizes.filter(
        size > rows_per_task(review_terms.sparkSession)
    )
    joined = lookup_join(review_terms, large_products, PRODUCT, "left")
    large_product_counts = (
        joined.filter(size.isNotNull())
        .select(*PRODUCT, size, explode(words).alias("term"))
        .groupBy(*PRODUCT, "size", "term")
        .count()
    )

    def is_run_end(position: Column) -> Column:
        return ~get(words, position - 1).eqNullSafe(get(words, position))

    def encode_run(end: Column, run_index: Column) -> Column:
        start = coalesce(get(run_ends, run_index - 1), lit(0))
        return struct(get(words, start).alias("term"), (end - start).alias("count"))

    small_product_counts = (
        joined.filter(size.isNull())
        .groupBy(*PRODUCT)
        .agg(sort_array(flatten(collect_list(words))).alias("terms"))
        .withColumn("size", array_size(words))
        .withColumn("ends", F.filter(sequence(lit(1), size), is_run_end))
        .select(*PRODUCT, size, inline(transform(run_ends, encode_run)))
    )
    return large_product_counts.unionByName(small_product_counts)


def _summarize_topics(vocabulary: DataFrame) -> DataFrame:
    """Return the `topic` number and `top_terms` of each term community."""
    ranked_terms = sort_array(collect_list(struct("position", "asin")))["asin"]
    labels = (
        top_per_key(vocabulary, _TOPIC_KEY, [desc("degree"), "asin"], NUM_TOP_TERMS)
        .groupBy(*_TOPIC_KEY)
        .agg(
            array_join(ranked_terms, " ").alias("top_terms"),
            F.sum("degree").alias("uses"),
        )
    )
    numbered = with_row_index(labels, [desc("uses"), "top_terms"])
    return numbered.select(
        *_TOPIC_KEY, (col("row_index") - 1).alias("topic"), "top_terms"
    )
