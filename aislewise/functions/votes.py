"""Vote counts, helpfulness, and the vote and rating thresholds for customer satisfaction."""

from pyspark.sql import Column
from pyspark.sql.functions import get, try_divide, when

from aislewise.functions import ColumnOrName, as_column

# Both thresholds are exclusive: a review needs over 10 votes, and is positive above 3 stars.
VOTE_THRESHOLD = 10
RATING_THRESHOLD = 3


def helpful_votes(vote_pair: ColumnOrName = "helpful") -> Column:
    """Return the first element of [helpful, total], or null if the array is null or empty."""
    return get(vote_pair, 0)


def total_votes(vote_pair: ColumnOrName = "helpful") -> Column:
    """Return the second element of [helpful, total], or null if the array is null or too short."""
    return get(vote_pair, 1)


def helpfulness(
    helpful: ColumnOrName = "helpful_votes", total: ColumnOrName = "total_votes"
) -> Column:
    """Return the unclamped ratio of helpful to total votes. Zero total votes gives 0, not null."""
    return when(as_column(total) == 0, 0.0).otherwise(try_divide(helpful, total))


def exceeds_vote_threshold(
    total: ColumnOrName = "total_votes", more_than: int = VOTE_THRESHOLD
) -> Column:
    """Check whether the vote total is strictly above the threshold; false if it is null."""
    total = as_column(total)
    return total.isNotNull() & (total > more_than)


def is_positive(
    rating: ColumnOrName = "overall", above: float = RATING_THRESHOLD
) -> Column:
    """Check whether the rating is strictly above the threshold; false if it is null."""
    rating = as_column(rating)
    return rating.isNotNull() & (rating > above)


def mask_below_vote_threshold(
    value: ColumnOrName, more_than: int = VOTE_THRESHOLD
) -> Column:
    """Return the value if the total votes in `helpful` exceed the threshold, otherwise null.

    Deduplication must run before the vote filter. Masking a wide or expensive column this way
    still keeps most of its data out of the deduplication shuffle.
    """
    return when(exceeds_vote_threshold(total_votes(), more_than), as_column(value))


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return 100 * numerator / denominator, or null if the denominator is 0."""
    return try_divide(as_column(numerator) * 100.0, denominator)
