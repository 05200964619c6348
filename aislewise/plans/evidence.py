"""Statistical robustness checks for the satisfaction, review length and helpfulness results."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.functions.text import word_count
from aislewise.functions.votes import exceeds_vote_threshold, total_votes
from aislewise.operators import bootstrap, scorecard, statistics, vote_history
from aislewise.plans import inputs, sql
from aislewise.sources.tables import load_table


def vote_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's satisfaction and rank across a range of vote thresholds."""
    return scorecard.vote_threshold_sweep(
        inputs.load_reviews_with_features(spark, data_dir)
    )


VOTE_THRESHOLD_SWEEP_SQL = f"""WITH {sql.ARCHIVE_CTES}, swept AS (
    SELECT *, more_than IS NULL OR total_votes > more_than AS admitted
    FROM (SELECT *, unnest([NULL, 0, 5, 10, 20, 50, 100])::BIGINT AS more_than FROM kept)
), counts AS (
    SELECT category, more_than, count(*) FILTER (admitted) AS review_count,
        count(*) FILTER (admitted AND overall > 3) AS positive_count,
        100 * positive_count / nullif(review_count, 0) AS satisfaction_pct
    FROM swept GROUP BY category, more_than
)
SELECT *, CASE WHEN review_count > 0 THEN rank() OVER (
    PARTITION BY more_than ORDER BY satisfaction_pct DESC NULLS LAST) END AS satisfaction_rank
FROM counts"""


def satisfaction_gap_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-proportion z-test on satisfaction for each pair of categories."""
    return statistics.satisfaction_gap_test(inputs.load_voted_features(spark, data_dir))


SATISFACTION_GAP_TEST_SQL = f"""WITH {sql.ARCHIVE_CTES}, shares AS (
    SELECT category, count(*) AS n, count(*) FILTER (overall > 3) AS x FROM features GROUP BY ALL
), pairs AS (
    SELECT a.category AS category_a, b.category AS category_b, a.n AS voted_a, b.n AS voted_b,
        a.x / a.n - b.x / b.n AS gap, (a.x + b.x) / (a.n + b.n) AS q
    FROM shares a JOIN shares b ON a.category < b.category
)
SELECT category_a, category_b, voted_a, voted_b, 100 * gap AS gap_points,
    gap / nullif(sqrt(q * (1 - q) * (1 / voted_a + 1 / voted_b)), 0) AS z_score,
    coalesce(abs(z_score) > 1.96, false) AS significant
FROM pairs"""


def satisfaction_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for satisfaction, clustered by reviewer."""
    return bootstrap.satisfaction_bootstrap(inputs.load_voted_features(spark, data_dir))


def satisfaction_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time satisfaction for each Monday from the votes known by then."""
    readings_df = load_table(spark, data_dir, "vote_readings")
    return vote_history.satisfaction_as_of(
        inputs.load_deduped_reviews(spark, data_dir), readings_df
    )


SATISFACTION_AS_OF_SQL = f"""WITH {sql.ARCHIVE_CTES}, {sql.READINGS_CTE}, timed AS (
    SELECT *, make_timestamp(epoch_us(read_at)) AS utc FROM readings
), moments AS (
    SELECT *, unnest((SELECT list(DISTINCT date_trunc('week', utc)::DATE + 7) FROM timed)) AS as_of
    FROM identified
), states AS (
    SELECT m.category, m.as_of, m.overall, coalesce(r.voted, m.voted) AS voted
    FROM moments m LEFT JOIN timed r ON r.category = m.category AND r.reviewerID = m.reviewerID
        AND r.asin = m.asin AND r.utc < m.as_of
    QUALIFY row_number() OVER (
        PARTITION BY m.review_id, m.as_of ORDER BY r.utc DESC, r.reading_id DESC) = 1
)
SELECT category, as_of, count(*) FILTER (voted) AS voted_count,
    count(*) FILTER (voted AND overall > 3) AS positive_count,
    100 * positive_count / nullif(voted_count, 0) AS satisfaction_pct
FROM states GROUP BY category, as_of"""


def length_helpfulness_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson and Spearman correlations between review length and helpfulness."""
    return statistics.length_helpfulness_correlation(
        inputs.load_voted_features(spark, data_dir)
    )


LENGTH_HELPFULNESS_CORRELATION_SQL = f"""WITH {sql.ARCHIVE_CTES}, ranked AS (
    SELECT category, word_count AS x, helpfulness AS y,
        rank() OVER (PARTITION BY category ORDER BY word_count)
            + (count(*) OVER (PARTITION BY category, word_count) - 1) / 2 AS rank_x,
        rank() OVER (PARTITION BY category ORDER BY helpfulness)
            + (count(*) OVER (PARTITION BY category, helpfulness) - 1) / 2 AS rank_y
    FROM features WHERE word_count IS NOT NULL AND helpfulness IS NOT NULL
)
SELECT category, count(*) AS review_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rank_x, rank_y) END AS spearman
FROM ranked GROUP BY category"""


def helpfulness_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress helpfulness on rating and review length to isolate the effect of length."""
    return statistics.helpfulness_regression(
        inputs.load_voted_features(spark, data_dir)
    )


HELPFULNESS_REGRESSION_SQL = f"""WITH {sql.ARCHIVE_CTES}, points AS (
    SELECT category, overall, word_count, helpfulness,
        word_count - regr_intercept(word_count, overall) OVER own
            - overall * regr_slope(word_count, overall) OVER own AS extra_words
    FROM features WHERE overall IS NOT NULL AND word_count IS NOT NULL AND helpfulness IS NOT NULL
    WINDOW own AS (PARTITION BY category)
), slopes AS (
    SELECT category, CASE WHEN min(overall) < max(overall) AND min(word_count) < max(word_count)
            AND regr_r2(word_count, overall) < 1 - 1e-12
        THEN sum(helpfulness * extra_words) / sum(extra_words ** 2) END AS words_slope
    FROM points GROUP BY category
), remainders AS (
    SELECT *, helpfulness - words_slope * word_count AS rest
    FROM points JOIN slopes USING (category)
)
SELECT category, count(*) AS review_count, regr_intercept(rest, overall) AS intercept,
    regr_slope(rest, overall) AS rating_slope, words_slope,
    CASE WHEN min(helpfulness) < max(helpfulness)
        THEN 1 - (var_pop(rest) - rating_slope ** 2 * var_pop(overall)) / var_pop(helpfulness)
        END AS r_squared
FROM remainders GROUP BY category, words_slope"""


def word_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact word count percentiles for reviews above the vote threshold and the shorter rest."""
    word_counts_df = inputs.load_deduped_reviews(
        spark,
        data_dir,
        word_count=word_count(),
        voted=exceeds_vote_threshold(total_votes()),
    )
    return statistics.word_count_quantiles(word_counts_df, by=["category", "voted"])


WORD_COUNT_QUANTILES_SQL = f"""WITH {sql.ARCHIVE_CTES}, groups AS (
    SELECT category, voted, list(word_count ORDER BY word_count) AS counts,
        unnest([25, 50, 75, 90, 99, 100])::BIGINT AS percent
    FROM kept WHERE word_count IS NOT NULL GROUP BY category, voted
)
SELECT category, voted, percent, len(counts) AS review_count,
    counts[(len(counts) * percent + 99) // 100] AS word_count
FROM groups"""
