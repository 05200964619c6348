"""Blockwise counting of the reviewers shared between product families.

Families are numbered sequentially and split into blocks. A pair of blocks, or *tile*, is compared
only if they share a reviewer, who is shuffled to it as two family lists rather than as every family
pair. Sparse tiles count their pairs directly. Dense tiles intersect the families' reviewer bitsets
and prune to each family's top-k within the task, before emitting any rows.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_count,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    floor,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from aislewise.operators.skew import get_shuffle_partitions
from aislewise.sources.scratch import stage, staged

BLOCK_SIZE = 1024

_TILE_KEY = ["block", "other_block"]
_PAIR_KEY = ["family", "other_family"]
_LISTS_PER_BATCH = 16


def best_overlaps(
    links: DataFrame,
    requested_pairs: DataFrame,
    top_k: int,
    min_shared: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return (`family`, `other_family`) pairs with their exact count of `shared` reviewers.

    `links` has `family`, `reviewer` and `head`, a 64-bit bitset of the family's other reviewers.
    Among pairs connected through `links`, the result includes at least the `requested_pairs` and
    each family's `top_k` overlaps that reach `min_shared`, including its self-pair. Ties are broken
    by the lower family ID.
    """
    blocks = [
        floor(col(name) / block_size).alias(block)
        for name, block in zip(_PAIR_KEY, _TILE_KEY)
    ]
    members = collect_list(struct("family", "head")).alias("members")
    num_batches = ceil(
        count("*").over(Window.partitionBy("reviewer")) / _LISTS_PER_BATCH
    )
    num_partitions = get_shuffle_partitions(links.sparkSession)

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare_bitsets(tile, top_k, min_shared)

    with staged(
        links.groupBy("reviewer", blocks[0]).agg(members, num_batches.alias("parts"))
    ) as family_lists:
        other_lists = family_lists.selectExpr(
            "reviewer",
            "block % parts AS part",
            "block AS other_block",
            "members AS others",
        )
        pair_count = F.sum(array_size("members") * array_size("others"))
        tiles = (
            family_lists.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
            .repartition(num_partitions, "reviewer", "part")
            .join(other_lists, ["reviewer", "part"])
            .select(*_TILE_KEY, "members", "others")
            .unionByName(
                requested_pairs.select(*blocks, *_PAIR_KEY), allowMissingColumns=True
            )
            .repartition(num_partitions, *_TILE_KEY)
            .withColumn(
                "dense",
                pair_count.over(Window.partitionBy(*_TILE_KEY)) > top_k * block_size,
            )
        )
        schema = "family long, other_family long, shared long"
        dense_overlaps = (
            tiles.filter("dense").groupBy(*_TILE_KEY).applyInArrow(compare_tile, schema)
        )
        return stage(
            _count_pairs(tiles.filter("NOT dense"), min_shared).unionByName(
                dense_overlaps
            )
        )


def _count_pairs(tiles: DataFrame, min_shared: int) -> DataFrame:
    """Count overlaps in sparse tiles. Each input row is a reviewer's lists or a requested pair."""
    head_overlap = bit_count(col("one.head").bitwiseAND(col("other.head")))
    return (
        tiles.withColumn("one", explode_outer("members"))
        .withColumn("other", explode_outer("others"))
        .groupBy(
            *_TILE_KEY,
            coalesce("one.family", "family").alias("family"),
            coalesce("other.family", "other_family").alias("other_family"),
        )
        .agg(
            (count("one") + F.max(head_overlap)).alias("shared"),
            bool_or(isnull("one")).alias("asked"),
        )
        .filter(col("shared") >= when(col("asked"), 1).otherwise(min_shared))
        .select(*_PAIR_KEY, "shared")
    )


def _build_bitsets(family_lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the family IDs and their reviewer bitsets, one row per word with `head` in row 0."""
    family_lists = family_lists.drop_null().combine_chunks()
    word_idx, bit_idx = np.divmod(pc.list_parent_indices(family_lists).to_numpy(), 64)
    family_ids, heads = (field.to_numpy() for field in family_lists.flatten().flatten())
    families, col_idx = np.unique(family_ids, return_inverse=True)
    words = np.zeros((word_idx[-1] + 2, len(families)), np.int64)
    words[0, col_idx] = heads
    np.bitwise_or.at(words, (word_idx + 1, col_idx), 1 << bit_idx)
    return families, words.view(np.uint64)


def _compare_bitsets(tile: pa.Table, top_k: int, min_shared: int) -> pa.Table:
    (families, words), (others, other_words) = _build_bitsets(
        tile["members"]
    ), _build_bitsets(tile["others"])
    shared = np.zeros((len(families), len(others)), np.int64)
    for word, other_word in zip(words, other_words):
        rows = np.flatnonzero(word)
        columns = np.flatnonzero(other_word)
        shared[np.ix_(rows, columns)] += np.bitwise_count(
            word[rows, None] & other_word[columns]
        )

    scores = shared * len(others) - np.arange(len(others))
    cutoff_idx = max(len(others) - top_k, 0)
    selected = (scores >= np.partition(scores, cutoff_idx)[:, [cutoff_idx]]) & (
        shared >= min_shared
    )
    requested, requested_others = (
        tile[name].drop_null().to_numpy() for name in _PAIR_KEY
    )
    in_tile = np.isin(requested, families) & np.isin(requested_others, others)
    selected[
        families.searchsorted(requested[in_tile]),
        others.searchsorted(requested_others[in_tile]),
    ] = True
    rows, columns = np.nonzero(selected)
    return pa.table(
        [families[rows], others[columns], shared[selected]], [*_PAIR_KEY, "shared"]
    )
