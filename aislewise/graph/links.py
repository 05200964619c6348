"""Reviewer-product edge tables, optimised for repeated joins in iterative graph algorithms."""

from collections.abc import Sequence
from copy import copy
from functools import partial
from math import ceil
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from aislewise.concurrency import run_concurrently
from aislewise.operators.joins import fits_broadcast
from aislewise.operators.prepare import filter_complete_keys
from aislewise.operators.skew import HotKeys, rows_per_task, get_shuffle_partitions
from aislewise.schema import REVIEW_KEY, PRODUCT, REVIEWER
from aislewise.sources import bucketed
from aislewise.sources.scratch import discard, new_scratch_dir, stage

Side = tuple[str, ...]
REVIEWER_KEY: Side = ("reviewer",)
PRODUCT_KEY: Side = ("product",)

# Iterative jobs stage results after this many joins to limit recomputation if an executor is lost.
JOINS_PER_STAGE = 5


def distinct_links(reviews: DataFrame) -> DataFrame:
    """Return the distinct (category, reviewerID, asin) keys that contain no nulls."""
    return filter_complete_keys(reviews).select(*REVIEW_KEY).distinct()


def degrees(links: DataFrame, side: Side, name: str = "degree") -> DataFrame:
    """Count the links of each node on the given side."""
    return links.groupBy(*side).agg(count("*").alias(name))


def set_signature(column: str) -> Column:
    """Aggregate distinct values into an order-independent signature: count and 128-bit hash."""
    hashes = (
        bit_xor(xxhash64(lit(name), column)).alias(name) for name in ("high", "low")
    )
    return struct(count("*").alias("size"), *hashes)


class Links:
    """A staged table of distinct links, with skew handling for high-degree products and reviewers.

    A side is identified by its key columns. Hot keys are detected once and salted in every join.
    """

    def __init__(
        self, links: DataFrame, sides: Sequence[Side] = (REVIEWER, PRODUCT)
    ) -> None:
        self.table = stage(links)
        hot_key_jobs = [partial(HotKeys.find, self.table, side) for side in sides]
        self._hot = dict(
            zip(sides, run_concurrently(links.sparkSession, *hot_key_jobs))
        )
        self._bucketed: dict[Side, DataFrame] = {}

    def subset(self, links: DataFrame) -> Self:
        """Stage a subset of these links, with any extra columns, reusing the detected hot keys."""
        result = copy(self)
        result.table, result._bucketed = stage(links), {}
        return result

    def bucket_sides(self, *sides: Side) -> None:
        """Bucket the links by each given side (default: all) so joins shuffle only the values.

        Writing once avoids a shuffle in every iteration. Skipped if the links fit in one task.
        """
        spark = self.table.sparkSession
        num_buckets = min(
            ceil(self.table.count() / rows_per_task(spark)),
            get_shuffle_partitions(spark),
        )

        def write_bucketed(side: Side) -> DataFrame:
            df, bucket_cols = self.table, list(side)
            if self._hot[side]:
                df, _ = self._hot[side].salt(df, df, side, "_salt")
                bucket_cols.append("_salt")
            path = new_scratch_dir(spark, "links")
            bucketed.write(df, path, num_buckets, bucket_cols)
            return bucketed.read(spark, path, df.schema, num_buckets, bucket_cols)

        if num_buckets > 1:
            self._bucketed = {side: write_bucketed(side) for side in sides or self._hot}

    def join(
        self,
        values: DataFrame,
        side: Side,
        how: str = "inner",
        rows: DataFrame | None = None,
    ) -> DataFrame:
        """Join the links, or `rows` derived from them, to `values` on the key columns of `side`."""
        if rows is None and side in self._bucketed and self._hot[side]:
            _, salted_values = self._hot[side].salt(self.table, values, side, "_salt")
            return (
                self._bucketed[side]
                .join(salted_values, [*side, "_salt"], how)
                .drop("_salt")
            )
        if rows is None:
            rows = self._bucketed.get(side, self.table)
        return self._hot[side].join(rows, values, side, how)

    def gathered(self, side: Side, rows: DataFrame | None = None) -> DataFrame:
        """Partition the links, or derived `rows`, by `side` so per-node groupings share a shuffle.

        A side with hot keys is not repartitioned, so partial aggregation can reduce them first.
        """
        if rows is None and side in self._bucketed and not self._hot[side]:
            return self._bucketed[side]
        rows = self.table if rows is None else rows
        return rows if self._hot[side] else rows.repartition(*side)


class Graph(Links):
    """Links encoded as integer `reviewer` and `product` IDs, plus the columns in `keep`.

    Encoding costs two joins and makes each later join about four times cheaper than on string keys.
    `reviewers` and `products` map the IDs back to the original keys and hold each node's `degree`.
    The IDs differ between runs, so results must not depend on their order.

    `detailed` is the link table extended with `category` and the reviewer's `degree`.
    `few_products` is true if a table with one row per product is small enough to broadcast.
    """

    def __init__(
        self, links: DataFrame, reviewer_key: Side = REVIEWER, keep: Sequence[str] = ()
    ) -> None:
        raw_links = stage(links)

        def build_node_table(key: Side, id_key: Side) -> DataFrame:
            node_degrees = degrees(raw_links, key)
            return stage(
                node_degrees.withColumn(*id_key, monotonically_increasing_id())
            )

        self.reviewers, self.products = run_concurrently(
            links.sparkSession,
            partial(build_node_table, reviewer_key, REVIEWER_KEY),
            partial(build_node_table, PRODUCT, PRODUCT_KEY),
        )
        self.few_products, hot_reviewers, hot_products, *hot_ids = run_concurrently(
            links.sparkSession,
            partial(fits_broadcast, self.products),
            partial(_find_hot_keys, self.reviewers, reviewer_key),
            partial(_find_hot_keys, self.products, PRODUCT),
            partial(_find_hot_keys, self.reviewers, REVIEWER_KEY),
            partial(_find_hot_keys, self.products, PRODUCT_KEY),
        )
        product_ids = self.products.drop("degree")
        if self.few_products:
            edges = raw_links.join(broadcast(product_ids), list(PRODUCT))
        else:
            edges = hot_products.join(raw_links, product_ids, PRODUCT)
        edges = hot_reviewers.join(edges, self.reviewers, reviewer_key)
        self.detailed = stage(
            edges.select("reviewer", "product", "category", "degree", *keep)
        )
        self.table = self.detailed.drop("category", "degree")
        self._hot = dict(zip([REVIEWER_KEY, PRODUCT_KEY], hot_ids))
        self._bucketed = {}
        discard(raw_links)

    def with_products(self, values: DataFrame, rows: DataFrame) -> DataFrame:
        """Join link-derived `rows` to per-product `values`, which must be narrow to broadcast."""
        if self.few_products:
            return rows.join(broadcast(values), "product")
        return self.join(values, PRODUCT_KEY, rows=rows)


def _find_hot_keys(members: DataFrame, key: Side) -> HotKeys:
    return HotKeys.among(members.withColumnRenamed("degree", "size"), key)
