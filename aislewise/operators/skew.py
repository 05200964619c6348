"""Salted joins for skewed join keys.

Spark's adaptive skew join optimization does not apply when the other side comes directly from an
aggregation on the join key, which is the common case here, so hot keys are salted explicitly.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import ceil, log2
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from aislewise.operators.joins import fits_broadcast

ROWS_PER_TASK_SETTING = "spark.aislewise.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 200_000

# Any key outside the 1,000 largest holds less than 0.1% of the rows and is joined unsalted.
MAX_HOT_KEYS = 1_000
MAX_SALTS = 4_096


def rows_per_task(spark: SparkSession) -> int:
    """Return the per-key row count above which a key is salted across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before adaptive coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """Hashes of a table's hot keys, grouped by the number of salt buckets each key needs.

    A hash collision only salts a non-skewed key unnecessarily; join results do not depend on which
    keys are listed.
    """

    hashes_by_parts: Mapping[int, Sequence[int]] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.hashes_by_parts)

    @classmethod
    def find(cls, rows: DataFrame, key: Sequence[str]) -> Self:
        """Detect hot keys in a single pass that shuffles only key hashes and partial counts."""
        key_counts = rows.groupBy(xxhash64(*key).alias("hash")).agg(
            F.count("*").alias("size")
        )
        return cls._largest(key_counts)

    @classmethod
    def among(cls, key_counts: DataFrame, key: Sequence[str]) -> Self:
        """Detect hot keys from precomputed per-key row counts in the `size` column."""
        return cls._largest(key_counts.select(xxhash64(*key).alias("hash"), "size"))

    @classmethod
    def _largest(cls, key_counts: DataFrame) -> Self:
        limit = rows_per_task(key_counts.sparkSession)
        hot = (
            key_counts.filter(col("size") > limit)
            .orderBy(desc("size"))
            .take(MAX_HOT_KEYS)
        )
        hashes_by_parts = defaultdict(list)
        for row in hot:
            # Round the salt count up to a power of two so a few CASE branches cover all keys.
            hashes_by_parts[min(2 ** ceil(log2(row.size / limit)), MAX_SALTS)].append(
                row.hash
            )
        return cls(dict(hashes_by_parts))

    def join(
        self, rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Inner- or left-join distinct `rows` to a `lookup` that has few rows per key.

        Hot-key rows are salted with a hash of their content, so the salt is deterministic across
        task retries. The matching lookup rows are replicated for each salt value.
        """
        if not self.hashes_by_parts:
            return rows.join(lookup, list(key), how)
        salted_rows, replicated_lookup = self.salt(rows, lookup, key, "_salt")
        return salted_rows.join(replicated_lookup, [*key, "_salt"], how).drop("_salt")

    def salt(
        self, rows: DataFrame, lookup: DataFrame, key: Sequence[str], salt_column: str
    ) -> tuple[DataFrame, DataFrame]:
        """Add `salt_column` to both sides, salting `rows` and replicating `lookup` per salt."""
        num_salts = lit(1)
        for count, hashes in self.hashes_by_parts.items():
            num_salts = when(xxhash64(*key).isin(*hashes), count).otherwise(num_salts)
        lookup = lookup.withColumns(
            {c: col(c).cast(rows.schema[c].dataType) for c in key}
        )
        return (
            rows.withColumn(salt_column, pmod(F.hash(*rows.columns), num_salts)),
            lookup.withColumn(salt_column, explode(sequence(lit(0), num_salts - 1))),
        )


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Detect and salt hot keys, then join. Scans `rows` twice, so stage expensive inputs first."""
    return HotKeys.find(rows, key).join(rows, lookup, key, how)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast-join a staged `lookup` if it is small enough; otherwise use `salted_join`."""
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(key), how)
    return salted_join(rows, lookup, key, how)


def two_sided_salted_join(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Inner-join two staged tables whose join key may be skewed on either or both sides."""
    hot_left = HotKeys.find(left, key)
    hot_right = HotKeys.find(right, key)
    left, right = hot_left.salt(left, right, key, "_across")
    right, left = hot_right.salt(right, left, key, "_down")
    return left.join(right, [*key, "_across", "_down"]).drop("_across", "_down")
