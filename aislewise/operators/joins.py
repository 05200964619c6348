"""Join helpers for enriching reviews with columns from other tables.

Rows are always joined by key, never by position: Spark does not guarantee order after a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    equal_null,
    lit,
    octet_length,
    struct,
)

from aislewise.schema import REVIEW_KEY

BROADCAST_BYTES_SETTING = "spark.aislewise.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20
# Approximate hash table overhead for a row of a few strings, excluding the string data itself.
_ROW_OVERHEAD_BYTES = 96


def join_on_key(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join. Null keys match, as they do in deduplication."""
    aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        (
            equal_null(name, alias)
            if left.schema[name].nullable
            else col(name) == col(alias)
        )
        for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the broadcast limit.

    Triggers a Spark job. The estimate assumes columns of short strings and numbers.
    """
    max_bytes = int(
        table.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    row_bytes = octet_length(concat_ws("", *table.columns)) + _ROW_OVERHEAD_BYTES
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a key table if its measured size fits; otherwise it is shuffled.

    Spark estimates the size of a narrow projection from whole files, including the text. Without
    the hint, it would shuffle a large stored table to join keys that are small enough to broadcast.
    """
    return broadcast(keys) if fits_broadcast(keys) else keys


def with_packed_key(df: DataFrame) -> DataFrame:
    """Add the natural key as a single struct column, `review_key`.

    The struct is never null, even if its fields are. Tables deduplicated on it are therefore already
    partitioned for a join on it, whereas a null-safe join on the three columns shuffles again.
    """
    return df.withColumn("review_key", struct(*REVIEW_KEY))


def attach_helpfulness(
    reviews: DataFrame, votes: DataFrame, on: Sequence[str] = REVIEW_KEY
) -> DataFrame:
    """Inner join reviews with `votes`, whose columns overwrite review columns of the same name.

    Both inputs must be unique on the join key.
    """
    vote_cols = [name for name in votes.columns if name not in on]
    return join_on_key(reviews.drop(*vote_cols), votes, on)


def attach_word_counts(
    reviews: DataFrame, counts: DataFrame, on: Sequence[str] = REVIEW_KEY
) -> DataFrame:
    """Left join `word_count` from `counts` onto reviews, flagging matched rows in `counted`."""
    flagged_counts = counts.select(*on, lit(True).alias("counted"), "word_count")
    joined = join_on_key(
        reviews.drop("counted", "word_count"), flagged_counts, on, "left"
    )
    return joined.withColumn("counted", col("counted").isNotNull())
