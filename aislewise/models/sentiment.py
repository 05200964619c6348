"""Sentiment classification of customer satisfaction from review text."""

import logging
from math import sqrt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from aislewise.functions.text import terms
from aislewise.functions.votes import RATING_THRESHOLD
from aislewise.models import DECIMALS
from aislewise.models.holdout import TEST_FROM_YEAR, written_before
from aislewise.sources.scratch import stage

# Terms are hashed into a fixed number of features, so the model does not grow with the vocabulary.
NUM_HASH_FEATURES = 2**16
# The fit has converged when an iteration's relative improvement in the objective is below this.
TOLERANCE = 1e-6
# Safety limit only; reaching it logs a warning.
MAX_ITERATIONS = 1_000
# L2 penalty on standardised weights, which keeps the problem well conditioned. Like the standard
# error, it shrinks with the square root of the training set size.
L2_PENALTY = 10.0

_log = logging.getLogger(__name__)


def fit_logistic_regression(
    training: DataFrame, row_count: int, tolerance: float
) -> LogisticRegressionModel:
    """Fit a model predicting `label` from `features` on `row_count` reviews; warn if it does not converge."""
    estimator = LogisticRegression(
        maxIter=MAX_ITERATIONS, tol=tolerance, regParam=L2_PENALTY / sqrt(row_count)
    )
    model = estimator.fit(training)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        _log.warning(
            "the satisfaction model has not settled after %d passes", MAX_ITERATIONS
        )
    return model


def classify_satisfaction(
    deduped: DataFrame,
    test_from: int = TEST_FROM_YEAR,
    num_features: int = NUM_HASH_FEATURES,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Train on rated reviews written before `test_from` and score all other reviews that have text.

    `probability` comes from a logistic regression on binary term features. It is null unless the
    training set contains both positive and negative reviews.
    """
    tokenised = deduped.filter(col("reviewText").isNotNull()).select(
        "review_id",
        "category",
        (col("overall") > RATING_THRESHOLD).alias("positive"),
        (col("overall").isNotNull() & written_before(test_from)).alias("trains"),
        terms().alias("terms"),
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    )
    reviews = stage(hashing_tf.transform(tokenised).drop("terms"))
    training = reviews.filter("trains").withColumn(
        "label", col("positive").cast("double")
    )
    held_out = reviews.filter("NOT trains")

    row_count, positive_count = training.agg(count("*"), count_if("positive")).first()
    probability = lit(None).cast("double")
    if 0 < positive_count < row_count:
        held_out = fit_logistic_regression(training, row_count, tolerance).transform(
            held_out
        )
        probability = F.round(vector_to_array("probability")[1], DECIMALS)
    return held_out.select(
        "review_id", "category", "positive", probability.alias("probability")
    )
