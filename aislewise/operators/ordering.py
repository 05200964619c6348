"""Skew-resistant row numbers, prefix sums and lag values.

A window function processes each group in a single task, which fails when one category, product or
reviewer accounts for a large part of the table. These operators instead range-partition the table
evenly, compute within each partition, and carry state across partition boundaries.

Only the last group in a partition can continue into the next, so each boundary table has at most
one row per shuffle partition and is safe to broadcast. The partitioned data is staged because Spark
picks range bounds by sampling, so recomputing it could produce different boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from aislewise.functions import ColumnOrName, as_column
from aislewise.operators.joins import broadcast_if_small, join_on_key
from aislewise.schema import CATEGORY_KEY
from aislewise.sources.scratch import stage


def _range_partition(df: DataFrame, sort_cols: Sequence[ColumnOrName]) -> DataFrame:
    return df.repartitionByRange(*sort_cols).withColumn("_slice", spark_partition_id())


def _last_row_per_partition(
    partitioned: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the lexicographic maximum of `columns` in each partition."""
    last_row = F.max(struct(*dict.fromkeys(columns))).alias("_last")
    return partitioned.groupBy("_slice").agg(last_row).select("_slice", "_last.*")


def _join_partition_boundaries(
    partitioned: DataFrame, boundaries: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Left join each partition's single boundary row to the same group in the next partition."""
    shifted = boundaries.withColumn(
        "_slice", lead("_slice").over(Window.orderBy("_slice"))
    )
    return join_on_key(partitioned, broadcast(shifted), ["_slice", *by], "left")


def with_row_index(
    df: DataFrame, order_by: Sequence[ColumnOrName], by: Sequence[str] = CATEGORY_KEY
) -> DataFrame:
    """Add `row_index`, a consecutive 1-based row number within each group, ordered by `order_by`."""
    sort_cols = [*by, *order_by]
    # Generated IDs are consecutive within a partition, so no row-level window is needed.
    numbered = stage(
        _range_partition(df, sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_serial", monotonically_increasing_id())
    )
    partition_stats = numbered.groupBy("_slice", *by).agg(
        count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    running_count = F.sum("_rows").over(Window.partitionBy(*by).orderBy("_slice"))
    offsets = partition_stats.select(
        "_slice", *by, (running_count - col("_last")).alias("_shift")
    )
    # One row per partition and group: small for categories, but up to the input size for other keys.
    is_low_cardinality = set(by) <= set(CATEGORY_KEY)
    offsets = (
        broadcast(offsets) if is_low_cardinality else broadcast_if_small(stage(offsets))
    )
    return join_on_key(numbered, offsets, ["_slice", *by]).select(
        *df.columns, (col("_serial") + col("_shift")).alias("row_index")
    )


def with_previous(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the group's preceding row (null for the first).

    `order_by` is ascending and must be unique within a group.
    """
    partitioned = stage(_range_partition(df, [*by, *order_by]))
    values = struct(*columns)
    boundaries = _last_row_per_partition(partitioned, [*by, *order_by, *columns])
    local_lag = lag(values).over(Window.partitionBy("_slice", *by).orderBy(*order_by))
    joined = _join_partition_boundaries(
        partitioned.withColumn("_within", local_lag),
        boundaries.select("_slice", *by, values.alias("_end")),
        by,
    )
    return joined.select(*df.columns, coalesce("_within", "_end").alias("previous"))


def with_exclusive_prefix_sums(
    df: DataFrame,
    by: Sequence[str],
    order_by: str,
    amounts: Mapping[str, ColumnOrName],
    split_ties_by: Sequence[str] = (),
) -> DataFrame:
    """Add a column per entry in `amounts`, summing the group's rows with strictly lower `order_by`.

    Tied rows are excluded from each other's sums. If many rows may tie, pass a tiebreaker column in
    `split_ties_by` to spread them across partitions. `order_by` and `amounts` must be non-null.
    """
    partitioned = stage(_range_partition(df, [*by, order_by, *split_ties_by]))
    boundaries = _last_row_per_partition(
        partitioned, [*by, order_by]
    ).withColumnRenamed(order_by, "_end")
    is_at_boundary = col(order_by) == col("_end")
    amounts = {name: as_column(amount) for name, amount in amounts.items()}

    # For each partition's last group, compute its running total and the part tied at the boundary.
    carry_window = Window.partitionBy(*by).orderBy("_slice")
    tie_carry_window = Window.partitionBy(*by, "_end").orderBy("_slice")
    carry_exprs = []
    for name, amount in amounts.items():
        carry_exprs.append(
            F.sum(F.sum(amount)).over(carry_window).alias(f"_all_{name}")
        )
        carry_exprs.append(
            F.sum(F.sum(when(is_at_boundary, amount)))
            .over(tie_carry_window)
            .alias(f"_tie_{name}")
        )
    last_group_rows = join_on_key(partitioned, broadcast(boundaries), ["_slice", *by])
    carry_totals = last_group_rows.groupBy("_slice", *by, "_end").agg(*carry_exprs)

    running_window = Window.partitionBy("_slice", *by).orderBy(order_by)
    tie_window = Window.partitionBy("_slice", *by, order_by)
    local_sums = partitioned.withColumns(
        {
            name: F.sum(amount).over(running_window) - F.sum(amount).over(tie_window)
            for name, amount in amounts.items()
        }
    )
    prefix_sums = []
    for name in amounts:
        carry = col(f"_all_{name}") - when(
            is_at_boundary, col(f"_tie_{name}")
        ).otherwise(0)
        prefix_sums.append((col(name) + coalesce(carry, lit(0))).alias(name))
    return _join_partition_boundaries(local_sums, carry_totals, by).select(
        *df.columns, *prefix_sums
    )
