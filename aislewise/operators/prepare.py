"""Projections, filters, samples and previews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from aislewise.functions import ColumnOrName
from aislewise.functions.sampling import SAMPLE_FRACTION, SAMPLE_SEED, sampling_hash
from aislewise.functions.votes import (
    RATING_THRESHOLD,
    VOTE_THRESHOLD,
    is_positive,
    exceeds_vote_threshold,
)
from aislewise.operators.dedupe import top_per_key

PREVIEW_ROWS = 6


def project_reviews(
    df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()
) -> DataFrame:
    """Select the columns in `keep` (all by default), excluding those in `drop`."""
    return (df if keep is None else df.select(*keep)).drop(*drop)


def cast_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cast columns to double. Non-numeric values become null."""
    return df.withColumns({name: col(name).try_cast("double") for name in cols})


def filter_by_votes(df: DataFrame, more_than: int = VOTE_THRESHOLD) -> DataFrame:
    """Keep reviews whose `total_votes` is strictly above the threshold.

    Deduplicate first, or a duplicate above the threshold may replace the review that should be kept.
    """
    return df.filter(exceeds_vote_threshold(more_than=more_than))


def filter_positive(df: DataFrame, above: float = RATING_THRESHOLD) -> DataFrame:
    """Keep reviews rated strictly above the threshold (four and five stars by default)."""
    return df.filter(is_positive(above=above))


def filter_complete_keys(df: DataFrame) -> DataFrame:
    """Keep rows where both `reviewerID` and `asin` are non-null."""
    return df.filter(col("reviewerID").isNotNull() & col("asin").isNotNull())


def sample_reviews(
    df: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
    key: ColumnOrName | None = None,
) -> DataFrame:
    """Return a seeded sample without replacement.

    With a unique `key`, the sample is deterministic across runs. Without one, it is reproducible
    only if the partitioning is unchanged.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie from 0 to 1, got {fraction!r}")
    if key is None:
        return df.sample(withReplacement=False, fraction=float(fraction), seed=seed)
    return df.filter(sampling_hash(key, seed) < fraction)


def nested_samples(
    df: DataFrame, per_mille: Sequence[int], key: ColumnOrName, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Draw hash-based samples at several rates in a single scan.

    Each row is emitted once for every `per_mille` rate whose sample includes it.
    """
    largest_sample = sample_reviews(df, max(per_mille) / 1000, seed, key)
    sample_rates = explode(lit(list(per_mille)).cast("array<bigint>")).alias(
        "per_mille"
    )
    return largest_sample.select(sample_rates, "*").filter(
        sampling_hash(key, seed) < col("per_mille") / 1000
    )


def preview(
    df: DataFrame,
    n: int = PREVIEW_ROWS,
    order_by: Sequence[ColumnOrName] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the first `n` rows or, if `by` is set, the first `n` per group with their `position`."""
    if by and not order_by:
        raise ValueError("a preview per group needs an order")
    if by:
        return top_per_key(df, by, order_by, n)
    return (df.orderBy(*order_by) if order_by else df).limit(n)
