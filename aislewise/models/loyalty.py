"""Predict which customers will make a repeat purchase in a category within a year."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_diff,
    explode,
    expr,
    lit,
    log1p,
    make_date,
    struct,
    when,
)

from aislewise.functions.dates import has_time, utc_date, utc_year
from aislewise.models import DECIMALS
from aislewise.models.forecast import FORECAST_YEAR
from aislewise.operators.prepare import filter_complete_keys
from aislewise.schema import REVIEWER
from aislewise.sources.scratch import stage

L2_PENALTY = 1e-3


def predict_repeat_buyers(deduped: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """Predict the probability that each prior reviewer in a category reviews there again in `year`.

    A logistic regression is trained on the previous year's outcomes, so no data from `year` leaks
    into the model; `came_back` holds the actual outcome. Features are purchase frequency and
    recency, both within the category and across all categories. If the training set lacks either
    class, every customer gets the Laplace-smoothed repeat rate.
    """
    dated_reviews = filter_complete_keys(deduped).filter(has_time())
    customers = stage(_build_history_features(dated_reviews, [year - 1, year]))
    customers = customers.withColumn(
        "features", array_to_vector(array(*_feature_columns()))
    )
    train_df = customers.filter(col("year") < year).withColumn(
        "label", expr("double(came_back)")
    )
    scoring_df = customers.filter(col("year") == year)

    train_count, repeat_count = train_df.agg(count("*"), count_if("came_back")).first()
    probability = lit((repeat_count + 1) / (train_count + 2))
    if 0 < repeat_count < train_count:
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=L2_PENALTY, maxIter=100
        )
        scoring_df = estimator.fit(train_df).transform(scoring_df)
        probability = col("prediction")
    return scoring_df.select(
        *REVIEWER,
        col("own.reviews").alias("prior_reviews"),
        "came_back",
        F.round(probability, DECIMALS).alias("probability"),
    )


def _build_history_features(dated_reviews: DataFrame, years: list[int]) -> DataFrame:
    """Aggregate history as of the start of each `year`, per category (`own`) and overall (`anywhere`)."""
    age_days = date_diff(make_date("year", lit(1), lit(1)), utc_date())
    lookbacks = {
        "reviews": age_days > 0,
        "last_year": age_days.between(1, 365),
        "lately": age_days.between(1, 1095),
    }
    category_stats = struct(
        *(count_if(condition).alias(name) for name, condition in lookbacks.items()),
        F.min(when(age_days > 0, age_days)).alias("days_away"),
    )
    category_history = (
        dated_reviews.withColumn("year", explode(lit(years)))
        .groupBy("year", *REVIEWER)
        .agg(
            category_stats.alias("own"),
            bool_or(utc_year() == col("year")).alias("came_back"),
        )
        .filter(col("own.reviews") > 0)
    )
    overall_stats = struct(
        *(F.sum(f"own.{name}").alias(name) for name in lookbacks),
        F.min("own.days_away").alias("days_away"),
    )
    overall_history = category_history.groupBy("year", "reviewerID").agg(
        overall_stats.alias("anywhere")
    )
    return category_history.join(overall_history, ["year", "reviewerID"])


def _feature_columns() -> list[Column]:
    metrics = ("reviews", "last_year", "lately", "days_away")
    return [
        log1p(f"{scope}.{metric}")
        for scope in ("own", "anywhere")
        for metric in metrics
    ]
