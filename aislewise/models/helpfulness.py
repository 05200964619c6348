"""Predict the helpfulness of reviews that have too few votes to measure it directly."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, greatest, least, lit, log1p, when

from aislewise.functions.votes import helpful_votes, exceeds_vote_threshold, total_votes
from aislewise.models import DECIMALS
from aislewise.models.holdout import TEST_FROM_YEAR, written_before
from aislewise.sources.scratch import stage

RIDGE_PENALTY = 0.01


def _predictors() -> dict[str, Column]:
    """Return one-hot star rating features, plus linear and quadratic terms in log word count."""
    stars = F.round("overall")
    log_length = log1p(coalesce("word_count", lit(0)))
    star_indicators = {
        f"stars_{n}": stars.eqNullSafe(n).cast("double") for n in range(1, 6)
    }
    return {
        **star_indicators,
        "length": log_length,
        "length_squared": log_length * log_length,
    }


def predict_helpfulness(
    reviews_with_word_count: DataFrame, test_from: int = TEST_FROM_YEAR
) -> DataFrame:
    """Train on reviews with enough votes written before `test_from`, and score all the others.

    Expects deduplicated reviews with a `word_count` column. The model is a ridge regression on
    rating, length and category, solved in one pass. Votes are used only for the label, never as a
    feature.
    """
    has_label = exceeds_vote_threshold(total_votes()) & helpful_votes().between(
        0, total_votes()
    )
    label = when(has_label, helpful_votes() / total_votes())
    predictors = _predictors()
    reviews = stage(
        reviews_with_word_count.select(
            "review_id",
            "category",
            "overall",
            "word_count",
            label.alias("helpfulness"),
            (label.isNotNull() & written_before(test_from)).alias("trains"),
        )
    ).withColumns({**predictors, "name": concat(lit("category "), "category")})
    train_df = reviews.filter("trains")
    scoring_df = reviews.filter("NOT trains")

    prediction = lit(None).cast("double")
    if not train_df.isEmpty():
        stages = [
            # Categories unseen in training get the last index, which is encoded as all zeros.
            StringIndexer(inputCol="name", outputCol="code", handleInvalid="keep"),
            OneHotEncoder(inputCol="code", outputCol="slot"),
            VectorAssembler(inputCols=[*predictors, "slot"], outputCol="features"),
            LinearRegression(
                labelCol="helpfulness", regParam=RIDGE_PENALTY, solver="normal"
            ),
        ]
        scoring_df = Pipeline(stages=stages).fit(train_df).transform(scoring_df)
        prediction = F.round(
            least(greatest("prediction", lit(0.0)), lit(1.0)), DECIMALS
        )
    return scoring_df.select(
        "review_id", "category", "helpfulness", prediction.alias("predicted")
    )
