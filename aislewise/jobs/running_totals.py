"""Incrementally maintained sums over the latest version of each record."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lead, lit, row_number, struct, zeroifnull

from aislewise.operators.dedupe import first_per_key, sum_per_key
from aislewise.sources.versioned import BucketedTable


class RunningTotals:
    """Totals, grouped on `by`, of versioned records identified by `key`.

    A narrow ledger table stores each record's current contribution. Each batch is first committed
    to the ledger with its deltas, which are then applied to the totals one step at a time. Versions
    that do not outrank the stored one are ignored, so batches are idempotent and may arrive out of
    order. A job that fails between the two commits catches up when it resumes.
    """

    def __init__(
        self, spark: SparkSession, folder: str, key: Sequence[str], by: Sequence[str]
    ) -> None:
        self.ledger = BucketedTable(spark, f"{folder}/ledger", key)
        self.totals = BucketedTable(spark, f"{folder}/totals", by)

    def apply(
        self, batch: DataFrame, rank: Column, amounts: Mapping[str, Column]
    ) -> None:
        """Update totals with the `amounts` of each record's top-ranked version so far; null is 0."""
        step = self.ledger.next_version()

        def resolve_versions(df: DataFrame, key: Sequence[str]) -> DataFrame:
            rank_window = Window.partitionBy(*key).orderBy(desc("rank"), "step")
            new = col("amounts")
            old = lead("amounts").over(rank_window)
            delta = struct(
                *((new[name] - zeroifnull(old[name])).alias(name) for name in amounts)
            )
            return (
                df.withColumns(
                    {"change": delta, "place": row_number().over(rank_window)}
                )
                .filter("place = 1")
                .drop("place")
            )

        filled_amounts = struct(
            *(zeroifnull(amount).alias(name) for name, amount in amounts.items())
        )
        versions = batch.select(
            *self.ledger.key, rank.alias("rank"), filled_amounts.alias("amounts")
        )
        latest = first_per_key(versions, self.ledger.key, [desc("rank")])
        entries = latest.withColumns({"change": col("amounts"), "step": lit(step)})
        self.ledger.merge(step, entries, resolve_versions)
        self.catch_up()

    def catch_up(self) -> None:
        """Apply all pending ledger steps to the totals."""
        for step in range(self.totals.next_version(), self.ledger.next_version()):
            accepted = self.ledger.step(step).filter(col("step") == step)
            deltas = sum_per_key(
                accepted.select(*self.totals.key, "change.*"), self.totals.key
            )
            self.totals.merge(step, deltas, sum_per_key)
