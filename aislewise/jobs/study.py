"""End-to-end analysis, from JSON review files to a recommendation of which category to enter.

The input is parsed once and shuffled once. Review text is shuffled only for reviews above the vote
threshold and is never stored: all metrics come from two narrow intermediate tables.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from aislewise.concurrency import run_concurrently
from aislewise.functions.votes import VOTE_THRESHOLD, mask_below_vote_threshold
from aislewise.operators import metrics
from aislewise.operators.audit import duplicate_count_aggregates
from aislewise.operators.dedupe import dedupe_with_counts
from aislewise.operators.features import add_review_features
from aislewise.operators.scorecard import compute_summary_metrics, with_recommendation
from aislewise.schema import REVIEW_KEY
from aislewise.sources.files import count_files
from aislewise.sources.json_lines import Locations, read_reviews
from aislewise.sources.named import TempTables
from aislewise.sources.scratch import staged, store

logger = logging.getLogger(__name__)


class Study(NamedTuple):
    """Output tables: the category comparison, the input audit, and the data for four charts."""

    comparison: DataFrame
    audit: DataFrame
    ratings: DataFrame
    helpfulness_by_rating: DataFrame
    length_histogram: DataFrame
    helpfulness_by_length: DataFrame


# Maps each metric in the long-format report to its (Study table, item column, value column).
_REPORT_METRICS = {
    "review_count": ("comparison", None, "review_count"),
    "reviewer_count": ("comparison", None, "reviewer_count"),
    "satisfaction_pct": ("comparison", None, "satisfaction_pct"),
    "avg_word_count": ("comparison", None, "avg_word_count"),
    "missing_votes": ("audit", None, "missing_votes"),
    "rating_count": ("ratings", "overall", "review_count"),
    "helpfulness_by_rating": ("helpfulness_by_rating", "overall", "avg_helpfulness"),
    "length_histogram": ("length_histogram", "bin_center", "review_count"),
    "helpfulness_by_length": ("helpfulness_by_length", "bucket", "avg_helpfulness"),
}


def run_study(
    spark: SparkSession,
    locations: Locations,
    output: str,
    more_than: int = VOTE_THRESHOLD,
) -> Study:
    """Analyse any number of categories and write each table of the `Study` to a new folder."""
    _require_empty_output(spark, output)
    with _open_study(spark, locations, more_than) as study:
        writes = [
            partial(store, df, f"{output}/{name}")
            for name, df in study._asdict().items()
        ]
        saved = Study(*run_concurrently(spark, *writes))
    _log_audit(saved.audit)
    return saved


def run_report(
    spark: SparkSession,
    locations: Locations,
    output: str,
    more_than: int = VOTE_THRESHOLD,
) -> DataFrame:
    """Return all metrics and chart data in long format: (category, metric, item, value).

    Writes the report to `<output>/report` and the input audit to `<output>/audit`.
    """
    _require_empty_output(spark, output)
    with _open_study(spark, locations, more_than) as study:
        report, audit = run_concurrently(
            spark,
            partial(store, _to_long_format(study), f"{output}/report"),
            partial(store, study.audit, f"{output}/audit"),
        )
    _log_audit(audit)
    return report


def _require_empty_output(spark: SparkSession, output: str) -> None:
    """Fail fast if the output folder is not empty, before any input is read."""
    if count_files(spark, f"{output}/*"):
        raise FileExistsError(
            f"{output} is not empty, and results are never overwritten"
        )


@contextmanager
def _open_study(
    spark: SparkSession, locations: Locations, more_than: int
) -> Iterator[Study]:
    """Yield a `Study` of lazy DataFrames, backed by intermediate tables dropped on exit."""
    # Duplicates that tie on rating and votes are on the same side of the vote threshold, so
    # masking the text affects neither which above-threshold duplicate is kept nor any metric.
    raw = read_reviews(spark, locations).select(
        *REVIEW_KEY,
        "overall",
        "helpful",
        mask_below_vote_threshold("reviewText", more_than).alias("reviewText"),
    )
    feature_cols = ["category", "overall", "helpfulness", "word_count"]
    enriched = add_review_features(dedupe_with_counts(raw), more_than).select(
        *feature_cols,
        "reviewerID",
        "voted",
        "copies",
        col("helpful").isNull().alias("no_pair"),
    )
    with staged(enriched) as reviews, TempTables(spark) as tables:
        features = tables.keep(
            reviews.filter("voted").select(*feature_cols), "study_features"
        )
        missing_votes = count_if("no_pair").alias("missing_votes")
        yield Study(
            comparison=with_recommendation(compute_summary_metrics(reviews)),
            audit=reviews.groupBy("category").agg(
                *duplicate_count_aggregates(), missing_votes
            ),
            ratings=metrics.ratings_by_frequency(reviews),
            helpfulness_by_rating=metrics.helpfulness_by_rating(features),
            length_histogram=metrics.word_count_histogram(features),
            helpfulness_by_length=metrics.helpfulness_by_length(features),
        )


def _to_long_format(study: Study) -> DataFrame:
    long_dfs = []
    for name, table in study._asdict().items():
        metric_structs = [
            struct(
                lit(metric).alias("metric"),
                (col(item_col) if item_col else lit(None)).cast("double").alias("item"),
                col(value_col).cast("double").alias("value"),
            )
            for metric, (source, item_col, value_col) in _REPORT_METRICS.items()
            if source == name
        ]
        long_dfs.append(table.select("category", inline(array(*metric_structs))))
    return reduce(DataFrame.unionByName, long_dfs).filter(col("value").isNotNull())


def _log_audit(audit: DataFrame) -> None:
    for row in audit.collect():
        logger.info(
            "%(category)s: %(rows_before)d rows, %(rows_after)d after removing repeats, "
            "%(missing_votes)d without a vote pair",
            row.asDict(),
        )
