"""Rating model: the global mean plus a product bias and a reviewer bias.

The biases are fitted by alternating least squares and regularised, so that estimates based on few
ratings shrink towards the mean (the baseline predictor of Koren, 2009).
"""

from math import inf
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, zeroifnull

from aislewise.graph.links import (
    JOINS_PER_STAGE,
    PRODUCT_KEY,
    REVIEWER_KEY,
    Graph,
    Side,
)
from aislewise.models import DECIMALS
from aislewise.models.holdout import MIN_REVIEWS, hold_out_latest
from aislewise.operators.prepare import filter_complete_keys
from aislewise.operators.skew import HotKeys, salted_join
from aislewise.schema import REVIEW_KEY, PRODUCT
from aislewise.sources.scratch import stage

LOWEST_RATING, HIGHEST_RATING = 1.0, 5.0
DAMPING = 5.0
# The fit has converged when an iteration's relative improvement in the objective is below this.
TOLERANCE = 1e-4

_REVIEWER_KEY = ("reviewerID",)


class RatingBiases(NamedTuple):
    """The global mean, and per-product and per-reviewer `offset` (bias), `review_count` and `avg_rating`."""

    mean: float
    products: DataFrame
    reviewers: DataFrame


def _filter_valid_ratings(deduped: DataFrame) -> DataFrame:
    return filter_complete_keys(deduped).filter(
        col("overall").between(LOWEST_RATING, HIGHEST_RATING)
    )


class _BiasFitter:
    """Alternating least squares updates for the biases on a bipartite reviewer-product graph."""

    def __init__(self, ratings: DataFrame, damping: float) -> None:
        self.graph = Graph(
            ratings.select(*REVIEW_KEY, "overall"),
            reviewer_key=_REVIEWER_KEY,
            keep=["overall"],
        )
        self.graph.bucket_sides()
        self.mean = self.graph.table.agg(avg("overall")).first()[0]
        self.damping = damping

    def refit(self, side: Side, fixed_biases: DataFrame | None) -> DataFrame:
        """Fit one side's biases with the other side fixed; `loss` is the regularised squared error."""
        reviews = self.graph.table.withColumn("offset", lit(0.0))
        if fixed_biases is not None:
            other_side = REVIEWER_KEY if side == PRODUCT_KEY else PRODUCT_KEY
            reviews = self.graph.join(
                fixed_biases.select(*other_side, "offset"), other_side
            )
        residual = col("overall") - lit(self.mean) - col("offset")
        bias = F.sum(residual) / (count("*") + self.damping)
        return reviews.groupBy(*side).agg(
            bias.alias("offset"),
            (F.sum(residual * residual) - bias * F.sum(residual)).alias("loss"),
            count("*").alias("review_count"),
            avg("overall").alias("avg_rating"),
        )

    def named(
        self, product_biases: DataFrame, reviewer_biases: DataFrame
    ) -> RatingBiases:
        return RatingBiases(
            self.mean,
            self.graph.products.join(product_biases, "product"),
            self.graph.reviewers.join(reviewer_biases, "reviewer"),
        )


def fit_biases(
    ratings: DataFrame, iterations: int, damping: float = DAMPING
) -> RatingBiases:
    """Starting from zero, update the product biases and then the reviewer biases, `iterations` times."""
    if iterations < 1:
        raise ValueError(f"there must be at least one iteration, got {iterations!r}")
    fitter = _BiasFitter(ratings, damping)
    reviewer_biases = None
    for iteration in range(iterations):
        if iteration and iteration % (JOINS_PER_STAGE // 2) == 0:
            reviewer_biases = stage(reviewer_biases)
        product_biases = fitter.refit(PRODUCT_KEY, reviewer_biases)
        reviewer_biases = fitter.refit(REVIEWER_KEY, product_biases)
    return fitter.named(product_biases, reviewer_biases)


def fit_biases_until_converged(
    ratings: DataFrame, tolerance: float = TOLERANCE, damping: float = DAMPING
) -> RatingBiases:
    """Iterate as in `fit_biases` until the regularised loss improves by at most `tolerance` (relative)."""
    fitter = _BiasFitter(ratings, damping)
    reviewer_biases = None
    objective = inf
    while True:
        product_biases = stage(fitter.refit(PRODUCT_KEY, reviewer_biases))
        reviewer_biases = stage(fitter.refit(REVIEWER_KEY, product_biases))
        losses = reviewer_biases.select("loss").union(
            product_biases.select(damping * col("offset") ** 2)
        )
        prev_objective = objective
        objective = losses.agg(F.sum("loss")).first()[0] or 0.0
        if prev_objective - objective <= tolerance * objective:
            return fitter.named(product_biases, reviewer_biases)


def leniency_adjusted_ratings(
    deduped: DataFrame, iterations: int = 10, damping: float = DAMPING
) -> DataFrame:
    """Return each product's rating, corrected for reviewer bias and shrunk towards the global mean."""
    biases = fit_biases(_filter_valid_ratings(deduped), iterations, damping)
    adjusted_rating = (lit(biases.mean) + col("offset")).alias("adjusted_rating")
    return biases.products.select(
        *PRODUCT, "review_count", "avg_rating", adjusted_rating
    )


def score_ratings(biases: RatingBiases, pairs: DataFrame) -> DataFrame:
    """Add a `predicted` rating to each reviewer-product pair; unseen keys get a bias of zero."""
    product_biases = biases.products.select(*PRODUCT, col("offset").alias("_product"))
    reviewer_biases = biases.reviewers.select(
        "reviewerID", col("offset").alias("_reviewer")
    )
    joined = salted_join(pairs, product_biases, PRODUCT, "left")
    joined = HotKeys.find(pairs, _REVIEWER_KEY).join(
        joined, reviewer_biases, _REVIEWER_KEY, "left"
    )
    estimate = lit(biases.mean) + zeroifnull("_product") + zeroifnull("_reviewer")
    clamped = least(greatest(estimate, lit(LOWEST_RATING)), lit(HIGHEST_RATING))
    return joined.select(*pairs.columns, F.round(clamped, DECIMALS).alias("predicted"))


def predict_ratings(
    deduped: DataFrame, min_reviews: int = MIN_REVIEWS, tolerance: float = TOLERANCE
) -> DataFrame:
    """Predict the held-out latest rating of each reviewer with at least `min_reviews` ratings."""
    ratings = _filter_valid_ratings(deduped).select(
        "review_id", *REVIEW_KEY, "overall", "unixReviewTime"
    )
    training, held_out = hold_out_latest(ratings, min_reviews)
    return score_ratings(
        fit_biases_until_converged(training, tolerance), held_out.drop("unixReviewTime")
    )
