"""Point-in-time satisfaction, computed from timestamped vote count readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_set,
    explode,
    first,
    lag,
    lead,
)

from aislewise.functions.dates import next_monday
from aislewise.functions.votes import (
    is_positive,
    exceeds_vote_threshold,
    percentage,
    total_votes,
)
from aislewise.operators.dedupe import get_latest_readings
from aislewise.operators.prepare import filter_complete_keys
from aislewise.schema import REVIEW_KEY


def satisfaction_as_of(deduped: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute satisfaction per category as of each Monday 00:00 UTC that ends a week with readings.

    Avoids materializing a snapshot of every review for each week. The archive provides baseline
    counts, a review contributes +1 or -1 in the weeks when it crosses the vote threshold, and a
    running sum gives the totals. Every window partition and array has at most one row per week.
    """
    voted_flag = exceeds_vote_threshold(total_votes()).cast("int")
    dated_readings = readings.withColumn("as_of", next_monday("read_at"))
    weekly = get_latest_readings(
        filter_complete_keys(dated_readings), [*REVIEW_KEY, "as_of"]
    )
    baseline = filter_complete_keys(deduped).select(
        *REVIEW_KEY,
        voted_flag.alias("voted"),
        is_positive().cast("int").alias("positive")
    )
    # Baseline rows have a null `as_of`, so they sort first in both the review and category windows.
    history = baseline.unionByName(
        weekly.select(*REVIEW_KEY, "as_of", voted_flag.alias("voted")),
        allowMissingColumns=True,
    )
    review_window = Window.partitionBy(*REVIEW_KEY).orderBy(asc_nulls_first("as_of"))
    deltas = (
        history.select(
            "category",
            "as_of",
            (col("voted") - lag("voted", default=0).over(review_window)).alias(
                "change"
            ),
            first("positive").over(review_window).alias("positive"),
        )
        .filter(col("positive").isNotNull())
        .groupBy("category", "as_of")
        .agg(
            F.sum("change").alias("voted"),
            F.sum(col("change") * col("positive")).alias("positive"),
        )
    )

    category_window = Window.partitionBy("category").orderBy(asc_nulls_first("as_of"))
    intervals = deltas.select(
        "category",
        col("as_of").alias("since"),
        lead("as_of").over(category_window).alias("until"),
        F.sum("voted").over(category_window).alias("voted_count"),
        F.sum("positive").over(category_window).alias("positive_count"),
    ).withColumn("mondays", dated_readings.agg(collect_set("as_of")).scalar())
    since, until = col("since"), col("until")
    dates_in_interval = F.filter(
        "mondays",
        lambda day: (since.isNull() | (since <= day))
        & (until.isNull() | (day < until)),
    )
    return intervals.select(
        "category",
        explode(dates_in_interval).alias("as_of"),
        "voted_count",
        "positive_count",
        percentage("positive_count", "voted_count").alias("satisfaction_pct"),
    )
