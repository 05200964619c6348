"""Significance tests, correlation, regression and exact percentiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    explode,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from aislewise.operators.metrics import satisfaction
from aislewise.operators.ordering import with_exclusive_prefix_sums
from aislewise.operators.pairs import category_pairs, pair_name_columns
from aislewise.schema import CATEGORY_KEY
from aislewise.sources.scratch import stage

# Two-sided critical value of the standard normal distribution at the 5% significance level.
CRITICAL_Z = 1.96
PERCENTILES = (25, 50, 75, 90, 99, 100)

# Predictors whose squared correlation is this close to 1 are collinear up to floating-point error.
_COLLINEARITY_TOLERANCE = 1e-12


def satisfaction_gap_test(
    features: DataFrame, critical_z: float = CRITICAL_Z
) -> DataFrame:
    """Run a pooled two-proportion z-test on satisfaction for each pair of categories."""
    voted_a = col("a.voted_count")
    voted_b = col("b.voted_count")
    positive_a = col("a.positive_count")
    positive_b = col("b.positive_count")
    gap = positive_a / voted_a - positive_b / voted_b
    pooled = (positive_a + positive_b) / (voted_a + voted_b)
    z_score = try_divide(gap, sqrt(pooled * (1 - pooled) * (1 / voted_a + 1 / voted_b)))
    return category_pairs(satisfaction(features)).select(
        *pair_name_columns(),
        voted_a.alias("voted_a"),
        voted_b.alias("voted_b"),
        (100 * gap).alias("gap_points"),
        z_score.alias("z_score"),
        (F.abs(z_score) > critical_z).eqNullSafe(True).alias("significant"),
    )


def _has_variance(column: str) -> Column:
    return F.min(column) < F.max(column)


def length_helpfulness_correlation(features: DataFrame) -> DataFrame:
    """Compute the Pearson and Spearman correlations of word count and helpfulness per category.

    Reviews are pre-aggregated by distinct value pair; ranks and sums use the counts as weights.
    """
    variables = ["word_count", "helpfulness"]
    joint_counts = stage(
        features.dropna(subset=variables)
        .groupBy(
            "category", *[col(name).cast("double").alias(name) for name in variables]
        )
        .agg(count("*").alias("reviews"))
    )
    counts = (
        joint_counts.unpivot(["category", "reviews"], variables, "quantity", "value")
        .groupBy("category", "quantity", "value")
        .agg(F.sum("reviews").alias("tied"))
    )
    ranks = with_exclusive_prefix_sums(
        counts, ["category", "quantity"], "value", {"below": "tied"}
    )
    midrank = col("below") + (col("tied") + 1) / 2

    weight = col("reviews")
    means = joint_counts.groupBy("category").agg(
        ((F.sum(weight) + 1) / 2).alias("mean_rank"),
        *[
            (F.sum(weight * col(c)) / F.sum(weight)).alias(f"mean_{c}")
            for c in variables
        ],
    )
    ranked = joint_counts.join(broadcast(means), "category")
    for name in variables:
        variable_ranks = ranks.filter(col("quantity") == name).select(
            "category", col("value").alias(name), midrank.alias(f"rank_{name}")
        )
        ranked = ranked.join(variable_ranks, ["category", name])

    def weighted_corr(x: Column, y: Column) -> Column:
        denominator = sqrt(F.sum(weight * x * x) * F.sum(weight * y * y))
        is_defined = _has_variance("word_count") & _has_variance("helpfulness")
        return when(is_defined, try_divide(F.sum(weight * x * y), denominator))

    centred_values = [col(name) - col(f"mean_{name}") for name in variables]
    centred_ranks = [col(f"rank_{name}") - col("mean_rank") for name in variables]
    return ranked.groupBy("category").agg(
        F.sum(weight).alias("review_count"),
        weighted_corr(*centred_values).alias("pearson"),
        weighted_corr(*centred_ranks).alias("spearman"),
    )


def helpfulness_regression(
    features: DataFrame, by: Sequence[str] = CATEGORY_KEY
) -> DataFrame:
    """Fit an OLS regression of helpfulness on rating and word count; null if the fit is not unique.

    With two predictors the normal equations have a closed form, so one aggregation fits all groups.
    """
    complete_rows = features.dropna(subset=["overall", "word_count", "helpfulness"])
    rating_var = var_pop("overall")
    words_var = var_pop("word_count")
    predictor_cov = covar_pop("overall", "word_count")
    rating_cov = covar_pop("overall", "helpfulness")
    words_cov = covar_pop("word_count", "helpfulness")

    determinant = rating_var * words_var - predictor_cov * predictor_cov
    is_full_rank = (
        _has_variance("overall")
        & _has_variance("word_count")
        & (determinant > _COLLINEARITY_TOLERANCE * rating_var * words_var)
    )
    divisor = when(is_full_rank, determinant)
    rating_slope = (rating_cov * words_var - words_cov * predictor_cov) / divisor
    words_slope = (words_cov * rating_var - rating_cov * predictor_cov) / divisor
    intercept = (
        avg("helpfulness")
        - rating_slope * avg("overall")
        - words_slope * avg("word_count")
    )
    explained_var = rating_slope * rating_cov + words_slope * words_cov
    total_var = when(_has_variance("helpfulness"), var_pop("helpfulness"))
    return complete_rows.groupBy(*by).agg(
        count("*").alias("review_count"),
        intercept.alias("intercept"),
        rating_slope.alias("rating_slope"),
        words_slope.alias("words_slope"),
        try_divide(explained_var, total_var).alias("r_squared"),
    )


def word_count_quantiles(
    reviews: DataFrame,
    by: Sequence[str] = CATEGORY_KEY,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute exact nearest-rank percentiles (1 to 100) of `word_count`.

    Uses a histogram with one row per distinct word count, which avoids sorting the reviews and
    bounds each window partition by the group's maximum word count.
    """
    histogram = reviews.dropna(subset=["word_count"]).groupBy(*by, "word_count").count()
    group_window = Window.partitionBy(*by)
    cumulative = histogram.withColumns(
        {
            "review_count": F.sum("count").over(group_window),
            "through": F.sum("count").over(group_window.orderBy("word_count")),
        }
    )
    target = col("percent") * col("review_count")
    cum_count = col("through")
    prev_cum_count = col("through") - col("count")
    return (
        cumulative.withColumn(
            "percent", explode(lit(list(percentiles)).cast("array<bigint>"))
        )
        .filter((prev_cum_count * 100 < target) & (target <= cum_count * 100))
        .select(*by, "percent", "review_count", "word_count")
    )
