"""Vocabulary divergence between the sources of each language, and their most distinctive terms.

A *group* is a (language, source) pair. It assigns each term in its language's vocabulary a smoothed
probability, `share`, in integer parts per billion. All terms absent from the group have the same
share, its `floor`. The distance between groups a and b is the L1 distance: the sum of
|share_a - share_b| over all terms. Absent terms are never materialized, because that sum equals

      sum |share_a - floor_b| + sum |share_b - floor_a| - terms * |floor_a - floor_b|
    + a correction for each term present in both groups.

The first line needs only each group's histogram of shares. For the corrections, each term becomes a
sparse row of counts sorted by source. Identical rows are merged, and each task inserts its rows
into frequent-pattern trees (FP-trees). A (node, ancestor) pair then represents all terms on a
shared path, so its correction is computed once and multiplied by the node's weight.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    first,
    greatest,
    isnotnull,
    lit,
    nullifzero,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from aislewise.llm.batches import (
    unflatten_bytes,
    slice_by_size,
    flatten,
    rebatch_by_bytes,
    flatten_bytes,
)
from aislewise.llm.pattern_tree import PatternTree
from aislewise.llm.tables import stage_low_footprint
from aislewise.llm.text import or_empty
from aislewise.operators.dedupe import top_per_key
from aislewise.operators.joins import broadcast_if_small
from aislewise.operators.skew import get_shuffle_partitions
from aislewise.sources.scratch import discard

SCALE = 10**9

_GROUP = ["lang", "source"]
_PAIR = [*_GROUP, "other"]
_BLOCK_BYTES = 2**23
_CELLS_PER_TREE = 2**19
_PARTNERS_AT_ONCE = 64
# Byte lookup table that lowercases ASCII letters and maps term delimiters to spaces.
_IN_TERM = np.frombuffer(
    bytes(
        byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
    ).lower(),
    np.uint8,
)


@dataclass(frozen=True)
class SourceProfiles:
    """The term distributions of all groups.

    `groups` holds each group's `floor`, its language's vocabulary size (`terms`), and the number of
    those terms absent from the group (`lacks`). `cells` holds the `count`, `share` and
    `language_share` of each term present in a group.
    """

    groups: DataFrame
    cells: DataFrame

    @classmethod
    def of(
        cls, docs_df: DataFrame, min_documents: int = 30, smoothing: int = 5
    ) -> Self:
        """Build profiles from the term counts of each document's full text.

        A term is a run of ASCII letters and non-ASCII characters. Only A-Z are lowercased. A
        language's vocabulary is the terms found in at least `min_documents` of its rows, and
        `smoothing` is added to each count. All arithmetic is exact.

        A null text, language or source is treated as the empty string. Duplicate rows are counted
        separately, and ids are not read. Groups without terms are still included. A very long text
        is not split and needs about 10x its size in memory.
        """
        if smoothing < 1:
            raise ValueError(f"smoothing must be at least 1, got {smoothing!r}")
        texts_df = docs_df.select(
            *(or_empty(name).alias(name) for name in (*_GROUP, "text"))
        )
        counts_df = stage_low_footprint(_kept_counts(texts_df, min_documents))

        def smoothed_share(count: Column, size_col: str) -> Column:
            numerator = (count + smoothing).cast("decimal(20, 0)") * SCALE
            denominator = nullifzero(col(size_col) + smoothing * col("terms"))
            return 1 + zeroifnull(call_function("div", numerator, denominator))

        sizes_df = counts_df.groupBy(*_GROUP).agg(
            F.sum("count").alias("size"), F.count("*").alias("own")
        )
        languages_df = counts_df.groupBy("lang").agg(
            F.sum("count").alias("language_size"), count_if("is_first").alias("terms")
        )
        groups_df = stage_low_footprint(
            texts_df.select(*_GROUP)
            .distinct()
            .join(sizes_df, _GROUP, "left")
            .join(languages_df, "lang", "left")
            .fillna(0)
            .withColumns(
                {"floor": smoothed_share(lit(0), "size"), "lacks": expr("terms - own")}
            )
        )
        cells_df = stage_low_footprint(
            counts_df.join(broadcast_if_small(groups_df), _GROUP).select(
                *_GROUP,
                "term",
                "count",
                "floor",
                smoothed_share(col("count"), "size").alias("share"),
                smoothed_share(col("language_count"), "language_size").alias(
                    "language_share"
                ),
            )
        )
        discard(counts_df)
        return cls(groups_df, cells_df)

    def distances(self) -> DataFrame:
        """Return the `distance` and `rank` of each `other` source in each group's language.

        Sources are ranked by descending distance, with ties broken by name. All distances are 0
        if the vocabulary is empty.
        """
        partials_df = self._against_floors().unionByName(self._corrections())
        both_directions = expr(
            "inline(array(struct(source, other), struct(other source, source other)))"
        )
        rank_window = Window.partitionBy(*_GROUP).orderBy(desc("distance"), "other")
        return (
            partials_df.select("lang", both_directions, "amount")
            .groupBy(*_PAIR)
            .agg(F.sum("amount").alias("distance"))
            .withColumn("rank", row_number().over(rank_window))
        )

    def telling_terms(self, n: int = 50) -> DataFrame:
        """Return each group's top `n` terms by `excess` over their language-wide share.

        `rank` starts at 1, with ties broken by the terms' byte order.
        """
        excess = (col("share") - col("language_share")).alias("excess")
        excess_df = self.cells.select(*_GROUP, "term", excess).filter(col("excess") > 0)
        top_df = top_per_key(excess_df, _GROUP, [desc("excess"), "term"], n)
        return top_df.select(
            *excess_df.columns, col("position").cast("int").alias("rank")
        )

    def _against_floors(self) -> DataFrame:
        """Compute each group's contribution to its pairwise distances, assuming no shared terms."""
        histogram_df = (
            self.cells.groupBy(*_GROUP, "share")
            .agg(F.count("*").alias("times"))
            .unionByName(
                self.groups.selectExpr(*_GROUP, "floor AS share", "lacks AS times")
            )
        )
        group_window = Window.partitionBy(*_GROUP)
        running_window = group_window.orderBy("share").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

        def above_minus_below(amount: Column) -> Column:
            return F.sum(amount).over(group_window) - 2 * zeroifnull(
                F.sum(amount).over(running_window)
            )

        # Sort the other sources' floors together with the group's shares, so that running sums
        # give the total absolute difference from each floor.
        share, frequency = col("share"), col("times")
        abs_diff_sum = above_minus_below(frequency * share) - share * above_minus_below(
            frequency
        )
        double_counted = col("terms") * greatest(col("floor") - share, lit(0))
        return (
            histogram_df.unionByName(self._other_floors(), allowMissingColumns=True)
            .select(*_PAIR, (abs_diff_sum - double_counted).alias("amount"))
            .filter(isnotnull("other"))
        )

    def _other_floors(self) -> DataFrame:
        """Return one row per ordered source pair, with the `other` source's floor as `share`."""
        source_count = F.count("*").over(Window.partitionBy("lang"))
        groups_df = self.groups.withColumn(
            "blocks", ceil(source_count / _PARTNERS_AT_ONCE)
        )
        others_df = groups_df.selectExpr(
            "lang",
            "pmod(hash(source), blocks) AS block",
            "source AS other",
            "floor AS share",
        )
        return (
            groups_df.withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
            .repartition(
                get_shuffle_partitions(groups_df.sparkSession), "lang", "block"
            )
            .join(others_df, ["lang", "block"])
            .filter(col("source") != col("other"))
            .select(*_PAIR, "share", "floor", "terms")
        )

    def _corrections(self) -> DataFrame:
        """Compute partial sums of the distance corrections for terms shared by two groups."""
        cell = struct("source", "count", "share", "floor")
        return (
            self.cells.groupBy("lang", "term")
            .agg(sort_array(collect_list(cell)).alias("cells"))
            .filter(size("cells") > 1)
            .groupBy("lang", "cells")
            .agg(F.count("*").alias("multiplicity"))
            .sortWithinPartitions("lang", "cells")
            .mapInArrow(
                _compute_corrections,
                "lang string, source string, other string, amount long",
            )
        )


def _kept_counts(rows: DataFrame, min_documents: int) -> DataFrame:
    """Return the per-group `count` and the `language_count` of terms that meet `min_documents`.

    `is_first` is true for exactly one row per language and term.
    """
    schema = "lang string, term string, source string, count long, documents long"
    term_window = Window.partitionBy("term", "lang")
    return (
        rows.mapInArrow(_count_terms, schema)
        # Counts are pre-aggregated per block, so one shuffle serves both aggregation levels.
        .repartition(get_shuffle_partitions(rows.sparkSession), "term", "lang")
        .groupBy("term", *_GROUP)
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
        .withColumns(
            {
                "language_count": F.sum("count").over(term_window),
                "language_documents": F.sum("documents").over(term_window),
                "is_first": col("source") == first("source").over(term_window),
            }
        )
        .filter(col("language_documents") >= min_documents)
        .drop("documents", "language_documents")
    )


def _factorize_rows(*columns: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the first row index of each distinct value combination, and each row's code."""
    codes = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        composite_keys = (
            codes * len(column) + column.dictionary_encode().indices.to_numpy()
        )
        _, first_idx, codes = np.unique(
            composite_keys, return_index=True, return_inverse=True
        )
    return first_idx, codes


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield term frequency (`count`) and document frequency (`documents`) per block and group."""
    for block in rebatch_by_bytes(batches, "text", _BLOCK_BYTES):
        block = block.sort_by([(name, "ascending") for name in _GROUP])
        data, starts = flatten_bytes(block["text"])
        normalized = unflatten_bytes(_IN_TERM[data], starts).view(pa.large_string())
        row_idx, terms = flatten(pc.ascii_split_whitespace(normalized))
        terms = terms.dictionary_encode()
        term_doc_keys = terms.indices.to_numpy().astype(np.int64) * len(block) + row_idx
        term_doc_keys, counts = np.unique(term_doc_keys, return_counts=True)
        term_ids, doc_idx = np.divmod(term_doc_keys, len(block))
        _, group_ids = _factorize_rows(block["lang"], block["source"])
        run_starts = np.flatnonzero(
            np.diff(term_ids * len(block) + group_ids[doc_idx], prepend=-1)
        )
        term_counts = pa.record_batch(
            {
                "lang": block["lang"].take(doc_idx[run_starts]),
                "term": terms.dictionary.cast(pa.string()).take(term_ids[run_starts]),
                "source": block["source"].take(doc_idx[run_starts]),
                "count": np.add.reduceat(counts, run_starts),
                "documents": np.diff(run_starts, append=len(counts)),
            }
        )
        yield term_counts.filter(pc.not_equal(term_counts["term"], ""))


def _compute_corrections(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch["cells"]).to_numpy()
        for row_slice in slice_by_size(lengths, _CELLS_PER_TREE):
            yield from _compute_tree_corrections(batch[row_slice], lengths[row_slice])


def _compute_tree_corrections(
    rows: pa.RecordBatch, lengths: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Build an FP-tree from term rows and sum its corrections for each pair of groups."""
    row_idx, cells = flatten(rows["cells"])
    langs, (sources, counts, shares, floors) = (
        rows["lang"].take(row_idx),
        cells.flatten(),
    )
    first_idx, group_ids = _factorize_rows(langs, sources)
    _, item_ids = _factorize_rows(pa.array(group_ids), counts)
    tree = PatternTree.of(item_ids, lengths, rows["multiplicity"].to_numpy())
    group, share, floor = (
        np.asarray(values)[tree.places] for values in (group_ids, shares, floors)
    )

    def compute_pair_corrections(node: np.ndarray, ancestor: np.ndarray) -> pa.Table:
        baseline = abs(share[node] - floor[ancestor]) + abs(
            share[ancestor] - floor[node]
        )
        correction = (
            abs(share[node] - share[ancestor])
            - baseline
            + abs(floor[node] - floor[ancestor])
        )
        amount = tree.weights[node] * correction
        return pa.table(
            {"one": group[ancestor], "other": group[node], "amount": amount}
        )

    for sums in _sum_by_pair(
        compute_pair_corrections(*lineage) for lineage in tree.lineages()
    ):
        source_idx, other_idx = (
            first_idx[sums[side].to_numpy()] for side in ("one", "other")
        )
        yield pa.record_batch(
            {
                "lang": langs.take(source_idx),
                "source": sources.take(source_idx),
                "other": sources.take(other_idx),
                "amount": sums["amount_sum"].to_numpy(),
            }
        )


def _sum_by_pair(tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """Yield partial sums of `amount` by group pair, aggregating in chunks to bound memory use."""
    for buffered in tables:
        while len(buffered) < 8 * _CELLS_PER_TREE and (
            next_table := next(tables, None)
        ):
            buffered = pa.concat_tables([buffered, next_table])
        yield buffered.group_by(["one", "other"], use_threads=False).aggregate(
            [("amount", "sum")]
        )
