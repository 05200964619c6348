"""Forecast monthly purchase volume a year ahead as a linear trend times a seasonal index.

Both components are fitted on the full history with exponentially decaying weights.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    when,
    zeroifnull,
)

from aislewise.functions.dates import has_time, month_number, month_start
from aislewise.models import DECIMALS

FORECAST_YEAR = 2024
HALF_LIFE_MONTHS = 24
# A short history cannot separate trend from seasonality, so the slope is shrunk toward zero. It is
# scaled by 1/2 with this many months of history, about 1/12 with one year and 6/7 with two.
MONTHS_FOR_HALF_SLOPE = 18
# Pseudo-count added to the seasonal index's numerator and denominator, which keeps the index near 1
# for small categories.
SEASON_PRIOR = 50.0


def forecast_review_volume(
    deduped: DataFrame, year: int = FORECAST_YEAR, half_life: float = HALF_LIFE_MONTHS
) -> DataFrame:
    """Forecast each month of `year` from prior years, returning forecast and actual counts.

    All categories are fitted at once using window functions over one row per calendar month.
    """
    month_offset = col("time")
    count = col("actual_count")
    weight = col("weight")
    category_window = Window.partitionBy("category")
    season_window = Window.partitionBy("category", pmod(month_offset, lit(12)))

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value).over(category_window) / F.sum(weight).over(
            category_window
        )

    centred = col("centred")
    shrinkage = 1 / (
        1 + (MONTHS_FOR_HALF_SLOPE / F.min(month_offset).over(category_window)) ** 6
    )
    # Floor the variance: with a single month of history it is zero up to floating-point error.
    slope = (
        shrinkage
        * weighted_mean(centred * count)
        / greatest(weighted_mean(centred * centred), lit(1e-3))
    )
    observed = F.sum(weight * count).over(season_window) + SEASON_PRIOR
    expected = F.sum(weight * col("trend")).over(season_window) + SEASON_PRIOR
    return (
        _monthly_counts(deduped, year)
        .withColumn(
            "weight",
            when(month_offset < 0, F.pow(2.0, month_offset / half_life)).otherwise(0),
        )
        .withColumn("centred", month_offset - weighted_mean(month_offset))
        .withColumn("trend", greatest(weighted_mean(count) + slope * centred, lit(0.0)))
        .withColumn(
            "forecast_count", F.round(col("trend") * observed / expected, DECIMALS)
        )
        .filter(month_offset >= 0)
        .withColumn("month_start", month_start(month_offset + year * 12))
        .select("category", "month_start", "actual_count", "forecast_count")
    )


def _monthly_counts(deduped: DataFrame, year: int) -> DataFrame:
    """Return zero-filled monthly counts from each category's first month to the end of `year`.

    `time` is the month offset from January of `year`. Categories with no reviews before `year` are
    excluded.
    """
    month_offset = (month_number() - year * 12).alias("time")
    return (
        deduped.filter(has_time())
        .groupBy("category", month_offset)
        .count()
        .groupBy("category")
        .agg(
            F.min("time").alias("first"),
            map_from_entries(collect_list(struct("time", "count"))).alias("counts"),
        )
        .filter(col("first") < 0)
        .withColumn("time", explode(sequence("first", lit(11))))
        .select(
            "category", "time", zeroifnull(expr("counts[time]")).alias("actual_count")
        )
    )
