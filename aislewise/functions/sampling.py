"""Deterministic hash-based sampling by key, independent of row order and partitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring

from aislewise.functions import ColumnOrName, as_column

# Default fraction and seed for the trial sample.
SAMPLE_FRACTION = 0.001
SAMPLE_SEED = 20000229


def sampling_hash(key: ColumnOrName, seed: int = SAMPLE_SEED) -> Column:
    """Hash the key to a value in [0, 1) using the first 32 bits of MD5("seed:key").

    A sample of fraction f keeps rows that hash below f, so smaller samples are subsets of larger.
    """
    digest = md5(concat(lit(f"{seed}:"), as_column(key).cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") / float(2**32)
