"""Length buckets and histogram bins. Their edges differ: buckets start at 1, bins centre on 0."""

from collections.abc import Sequence
from itertools import pairwise
from math import inf

from pyspark.sql import Column
from pyspark.sql.functions import ceil, get, lit, when

from aislewise.functions import ColumnOrName, as_column

# Boundaries (in words) and labels of the ten review-length buckets, and the histogram bin width.
LENGTH_SPLITS = (1, 201, 401, 601, 801, 1001, 1201, 1401, 1601, 1801, inf)
LENGTH_LABELS = (
    "0-200",
    "200-400",
    "400-600",
    "600-800",
    "800-1000",
    "1000-1200",
    "1200-1400",
    "1400-1600",
    "1600-1800",
    "1800-Inf",
)
BIN_WIDTH = 200


def bucket(value: ColumnOrName, splits: Sequence[float] = LENGTH_SPLITS) -> Column:
    """Return the zero-based index of the bucket containing the value, or null if out of range.

    As in `pyspark.ml.feature.Bucketizer`, intervals are closed on the left, and the last one is
    closed on both sides.
    """
    if len(splits) < 2 or any(low >= high for low, high in pairwise(splits)):
        raise ValueError(f"splits must be two or more rising numbers, got {splits!r}")
    value = as_column(value)
    bucket_expr = when(value.isNull() | ~value.between(splits[0], splits[-1]), None)
    for index, upper in enumerate(splits[1:-1]):
        bucket_expr = bucket_expr.when(value < upper, index)
    return bucket_expr.otherwise(len(splits) - 2).cast("bigint")


def bucket_label(
    bucket_index: ColumnOrName, labels: Sequence[str] = LENGTH_LABELS
) -> Column:
    """Return the label for a bucket index, or null if the index is null or out of range."""
    return get(lit(list(labels)), as_column(bucket_index).cast("int"))


def bin_center(value: ColumnOrName, width: int = BIN_WIDTH) -> Column:
    """Round the value to the nearest multiple of `width`, with ties rounded down."""
    if width <= 0:
        raise ValueError(f"width must be positive, got {width!r}")
    return ceil((as_column(value) - width / 2) / width) * width
