"""Text scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The root is a unigram model of the full vocabulary with add-one smoothing. Every other state is a
context: the last few words. A context is a candidate if it meets a minimum count, and is retained
if its next-word distribution diverges from its suffix's. That distribution is smoothed towards the
suffix's (Witten and Bell, 1991), and each token is scored in its longest retained context.

Below the root, words too rare to be contexts map to one symbol and split its probability in the
same proportions as at the root. A token's log probability is then the root's, plus a `backoff` for
each retained suffix, plus a `bonus` if that suffix has seen the symbol. A text's score is therefore
a sum of lookups.

The full model stays distributed, in shards of a few megabytes whose partitioning `Trunk` defines.
For training, each block of texts sends its distinct n-grams and their counts to the shards. For
scoring, it sends its n-grams, and each shard returns one payload of per-document sums.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from math import ceil, log10
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from aislewise.llm.batches import flatten, lookup_indices
from aislewise.llm.branches import Branch, SymbolProbabilities
from aislewise.llm.parcels import (
    PARCELS,
    RECORDS_PER_ROW,
    Batches,
    to_numpy_columns,
    scatter_to_shards,
    gather_shards,
    iter_rows,
    shard_size,
    iter_shards,
    stage_payloads,
    sum_by_key,
    deserialize_table,
    serialize_table,
)
from aislewise.llm.symbols import Alphabet, Blocks, Vocabulary
from aislewise.llm.tables import stage_low_footprint
from aislewise.llm.trunk import Trunk, iter_ngrams
from aislewise.operators.skew import MAX_HOT_KEYS, HotKeys
from aislewise.sources.scratch import discard, tidying

# Shuffle the shards in separate passes so that the n-grams are never all on disk at once.
_NUM_PASSES = 2
_SYMBOL_COUNTS_SCHEMA = (
    f"{PARCELS}, kinds long, frequent array<struct<symbol: int, count: long>>"
)
_EMPTY_COUNTS = pa.schema({"symbol": pa.int32(), "count": pa.int64()}).empty_table()
_MODEL_SHARD_SCHEMA = "shard long, gain double, contexts binary, entries binary"
_DOCUMENT_TOTALS_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, log_counts double, lift double"
)


@dataclass(frozen=True)
class SuffixTreeSettings:
    """Depth and pruning thresholds for fitting a suffix tree.

    A word gets its own symbol, and a context of up to `max_depth` words is a candidate, if it occurs
    at least `min_count` times. A context is retained, along with its suffixes, if its count times
    its Kullback-Leibler divergence from its suffix is at least `min_gain` nats.

    `min_share` does not affect scores. It limits the trunk, which every task holds in memory, to
    1 / `min_share` contexts of each length. The default keeps the shard size constant up to eight
    trillion tokens.
    """

    max_depth: int = 3
    min_count: int = 5
    min_gain: float = 3.0
    min_share: float = 1e-7

    def __post_init__(self) -> None:
        if self.max_depth < 1 or self.min_count < 2:
            raise ValueError("max_depth must be at least 1, and min_count at least 2")


@dataclass(frozen=True)
class SuffixTree:
    """A fitted tree. `shards` has one `Branch` per row, and `live` is a mask of the retained shards."""

    vocabulary: Vocabulary
    trunk: Trunk
    shards: DataFrame
    live: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, **settings) -> Self:
        """Fit on the full `text` of every row, including duplicates. Null text is treated as empty."""
        texts = docs.select(lit(0).alias("doc_id"), "text")
        tree, encoded = cls._fit(texts, lit(True), SuffixTreeSettings(**settings))
        discard(encoded.table)
        return tree

    @classmethod
    def fit_and_score(
        cls, docs: DataFrame, learn: Column, **settings
    ) -> tuple[Self, DataFrame]:
        """Fit on the rows where `learn` is true and score all rows, reading the texts only once."""
        tree, encoded = cls._fit(docs, learn, SuffixTreeSettings(**settings))
        return tree, tree._score(encoded)

    @property
    def train_tokens(self) -> int:
        return self.vocabulary.alphabet.tokens

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row.

        The scores are log10 probabilities of the whole text, under the root and the full tree
        respectively. A null or empty text is a single end token. Rows are scored independently, so
        ids may be null or duplicated. A tree fitted on no data contains only the unknown word and
        scores every text 0. Even a very long text is tokenized in one piece, which takes about ten
        times its size in memory.
        """
        blocks = Blocks.split(docs, lit(False))
        encoded = self.vocabulary.encode(blocks)
        discard(blocks.table)
        return self._score(encoded)

    @classmethod
    def _fit(
        cls, docs: DataFrame, learn: Column, settings: SuffixTreeSettings
    ) -> tuple[Self, Blocks]:
        blocks = Blocks.split(docs, learn)
        vocabulary = Vocabulary.of(blocks, settings.min_count)
        encoded = vocabulary.encode(blocks)
        discard(blocks.table)

        with tidying(docs.sparkSession) as keep:
            trunk, count_tables = _build_trunk(encoded, vocabulary.alphabet, settings)
            shard_dfs = [
                keep(df)
                for df in _build_model_shards(encoded, trunk, count_tables, settings)
            ]
        shards = reduce(DataFrame.union, shard_dfs)
        return (
            cls(
                vocabulary,
                trunk,
                shards,
                _find_retained_shards(shards, trunk, settings.min_gain),
            ),
            encoded,
        )

    def _score(self, encoded: Blocks) -> DataFrame:
        """Score the encoded blocks, then discard them. Hot shards are replicated to handle skew."""
        trunk, blocks = self.trunk, encoded.table
        request_counts = blocks.mapInArrow(
            partial(_count_shard_requests, trunk, self.live), "shard long, size long"
        )
        # Shards are at most twice their usual size if the texts resemble the training data.
        size = (F.sum("size") / (2 * RECORDS_PER_ROW)).alias("size")
        hot_keys = HotKeys.among(request_counts.groupBy("shard").agg(size), ["shard"])

        def compute_lifts(shard_range: range) -> DataFrame:
            requests = scatter_to_shards(
                blocks,
                partial(
                    _emit_scoring_requests, trunk, self.live & trunk.mask(shard_range)
                ),
                len(shard_range),
            )
            model_shards = self.shards.where(_in_shard_range(shard_range))
            look_up = partial(_look_up, trunk.alphabet.width)
            responses = scatter_to_shards(
                gather_shards(requests, len(shard_range), model_shards, hot_keys),
                look_up,
                encoded.count,
            )
            return stage_payloads(
                gather_shards(responses, encoded.count).mapInArrow(_sum_lifts, PARCELS)
            )

        lift_dfs = [
            compute_lifts(shard_range)
            for shard_range in _split_into_passes(range(len(self.live)))
        ]
        blocks_with_lifts = gather_shards(
            reduce(DataFrame.union, lift_dfs), encoded.count, blocks.drop("symbols")
        )
        base_score = col("log_counts") - col("n_tokens") * log10(
            trunk.alphabet.total_mass
        )
        scores = stage_low_footprint(
            blocks_with_lifts.mapInArrow(_emit_document_totals, _DOCUMENT_TOTALS_SCHEMA)
            .withColumns({"base_score": base_score, "score": base_score + col("lift")})
            .drop("log_counts", "lift")
        )
        discard(blocks, *lift_dfs)
        return scores


def _split_into_passes(shards: range) -> list[range]:
    size = ceil(len(shards) / _NUM_PASSES)
    return [shards[start : start + size] for start in range(0, len(shards), size)]


def _in_shard_range(shards: range) -> Column:
    return col("shard").between(shards[0], shards[-1])


def _build_trunk(
    encoded: Blocks, alphabet: Alphabet, settings: SuffixTreeSettings
) -> tuple[Trunk, DataFrame]:
    """Return the trunk of frequent contexts and their count tables.

    The counts for each context length determine the frequent contexts of the next length.
    """
    spark = encoded.table.sparkSession
    threshold = max(
        settings.min_count,
        ceil(settings.min_share * alphabet.tokens),
        shard_size(spark),
    )
    trunk = Trunk.of(alphabet, threshold, settings.max_depth)
    levels = []
    num_counted = 0
    empty_shards = np.zeros(0, np.int64)
    while new_shards := trunk.tables[num_counted:]:
        symbol_counts = _count_symbols(encoded, trunk, new_shards)
        levels.append(symbol_counts.select("shard", "parcel"))
        shard_stats = symbol_counts.drop("parcel").toArrow().sort_by("shard")
        shards, distinct_counts = to_numpy_columns(shard_stats, "shard", "kinds")
        states = trunk.owner(shards)
        num_counted = new_shards.stop
        empty_shards = np.append(empty_shards, np.setdiff1d(new_shards, shards))
        distinct_counts = np.bincount(states, distinct_counts, len(trunk.kinds)).astype(
            np.int64
        )
        trunk = replace(trunk, kinds=trunk.kinds + distinct_counts)
        if len(levels) < settings.max_depth:
            row_indices, frequent = flatten(shard_stats["frequent"].combine_chunks())
            trunk = trunk.extended(
                states[row_indices], *(field.to_numpy() for field in frequent.flatten())
            )
    # A shard that received no symbols must still exist, to supply its context's backoff.
    empty_df = spark.createDataFrame(pa.table({"shard": empty_shards}))
    return trunk, reduce(
        DataFrame.union,
        levels,
        empty_df.withColumn("parcel", lit(serialize_table(_EMPTY_COUNTS))),
    )


def _count_symbols(encoded: Blocks, trunk: Trunk, shards: range) -> DataFrame:
    """Count the symbols routed to the given shards, returning one payload per shard."""
    partial_counts = scatter_to_shards(
        encoded.table,
        partial(_emit_symbol_counts, trunk, trunk.mask(shards)),
        len(shards),
    )
    merge_counts = partial(_merge_symbol_counts, trunk.shard_size)
    return stage_payloads(
        gather_shards(partial_counts, len(shards)).mapInArrow(
            merge_counts, _SYMBOL_COUNTS_SCHEMA
        )
    )


def _inherited_counts(
    encoded: Blocks, trunk: Trunk, count_tables: DataFrame
) -> DataFrame:
    """For each shard under a frequent context, look up its symbols in its ancestors' count tables."""
    nested_branches = trunk.branches[
        np.count_nonzero(trunk.owner(trunk.branches) == 0) :
    ]
    requesters = count_tables.union(
        _count_symbols(encoded, trunk, nested_branches).select(count_tables.columns)
    )
    requests = scatter_to_shards(
        requesters, partial(_request_ancestor_counts, trunk), len(trunk.tables)
    )
    lookup_tables = count_tables.withColumnRenamed("parcel", "table")
    num_requesters = len(trunk.tables) + len(nested_branches)
    responses = scatter_to_shards(
        gather_shards(requests, len(trunk.tables), lookup_tables),
        _serve_ancestor_counts,
        num_requesters,
    )
    return stage_payloads(
        gather_shards(responses, num_requesters).mapInArrow(
            _pack_inherited_counts, "shard long, inherited binary"
        )
    )


def _build_model_shards(
    encoded: Blocks, trunk: Trunk, count_tables: DataFrame, settings: SuffixTreeSettings
) -> Iterator[DataFrame]:
    """Yield the staged model shards: the count table shards first, then the branches pass by pass."""
    inherited = (
        _inherited_counts(encoded, trunk, count_tables) if trunk.tables else None
    )

    def fit_shard_range(ngram_counts: DataFrame, shards: range) -> DataFrame:
        ancestor_counts = (
            inherited.where(_in_shard_range(shards)) if trunk.tables else None
        )
        gathered = gather_shards(ngram_counts, len(shards), ancestor_counts)
        return stage_payloads(
            gathered.mapInArrow(
                partial(_fit_shards, trunk, settings), _MODEL_SHARD_SCHEMA
            )
        )

    if trunk.tables:
        yield fit_shard_range(count_tables, trunk.tables)
    for shard_range in _split_into_passes(trunk.branches):
        emit_counts = partial(_emit_ngram_counts, trunk, trunk.mask(shard_range))
        yield fit_shard_range(
            scatter_to_shards(encoded.table, emit_counts, len(shard_range)), shard_range
        )


def _find_retained_shards(
    shards: DataFrame, trunk: Trunk, min_gain: float
) -> np.ndarray:
    """Return a mask of the shards that survive pruning.

    These are the non-empty branches, the count tables that reach `min_gain`, and their ancestors.
    """
    shard_ids, gains = to_numpy_columns(
        shards.select("shard", "gain").toArrow(), "shard", "gain"
    )
    states = trunk.owner(shard_ids)
    retained = np.bincount(states, gains, len(trunk.seen)) >= min_gain
    retained[states[shard_ids >= trunk.branches.start]] = True
    for _ in range(trunk.depth):
        retained[trunk.suffixes[retained]] = True
    live = np.zeros(trunk.branches.stop, bool)
    live[shard_ids] = retained[states]
    return live


def _route_ngrams(
    trunk: Trunk, due: np.ndarray, symbols: np.ndarray
) -> Iterator[pa.Table]:
    """Yield each token's `shard`, position (`place`) and n-gram, for the shards in the `due` mask."""
    column_names = [
        "shard",
        "place",
        "symbol",
        *(f"symbol_{lag + 1}" for lag in range(trunk.depth)),
    ]
    for start, ngrams in iter_ngrams(symbols, trunk.depth):
        for positions, shards, routed in trunk.route(ngrams, due):
            yield pa.table([shards, start + positions, *routed], column_names)


def _ngram_columns(records: pa.Table) -> list[np.ndarray]:
    return to_numpy_columns(
        records, *(name for name in records.column_names if name.startswith("symbol"))
    )


def _symbols(row: dict) -> np.ndarray:
    return deserialize_table(row["symbols"])["symbol"].to_numpy()


def _iter_training_ngrams(
    trunk: Trunk, due: np.ndarray, block: dict
) -> Iterator[pa.Table]:
    is_training, lengths = to_numpy_columns(
        deserialize_table(block["documents"]), "learn", "n_tokens"
    )
    return filter(
        len, _route_ngrams(trunk, due, _symbols(block)[np.repeat(is_training, lengths)])
    )


def _emit_ngram_counts(
    trunk: Trunk, due: np.ndarray, batches: Batches
) -> Iterator[pa.Table]:
    for block in iter_rows(batches):
        for ngrams in _iter_training_ngrams(trunk, due, block):
            ones = pa.array(np.ones(len(ngrams), np.int64))
            counts = sum_by_key(
                [ngrams.drop_columns("place").append_column("count", ones)], "count"
            )
            yield counts.drop_columns("count").append_column(
                "count", counts["count"].cast("i4")
            )


def _emit_symbol_counts(
    trunk: Trunk, due: np.ndarray, batches: Batches
) -> Iterator[pa.Table]:
    for block in iter_rows(batches):
        if tables := [
            ngrams.select(["shard", "symbol"])
            for ngrams in _iter_training_ngrams(trunk, due, block)
        ]:
            groups = pa.concat_tables(tables).group_by(
                ["shard", "symbol"], use_threads=False
            )
            yield groups.aggregate([([], "count_all")]).rename_columns(
                {"count_all": "count"}
            )


def _merge_symbol_counts(
    frequent_from: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for shard in iter_shards(batches):
        table = sum_by_key(shard.records, "count").sort_by("symbol")
        frequent = table.filter(
            pc.greater_equal(table["count"], frequent_from)
        ).to_pylist()
        yield pa.record_batch(
            {
                "shard": [shard.number],
                "parcel": [serialize_table(table)],
                "kinds": [len(table)],
                "frequent": pa.array([frequent], pa.list_(pa.struct(table.schema))),
            }
        )


def _request_ancestor_counts(trunk: Trunk, batches: Batches) -> Iterator[pa.Table]:
    for row in iter_rows(batches):
        for state in trunk.above(row["shard"]):
            symbols = deserialize_table(row["parcel"])["symbol"].to_numpy()
            requester_ids, states = (
                np.full_like(symbols, value) for value in (row["shard"], state)
            )
            columns = [trunk.table_of(state, symbols), requester_ids, states, symbols]
            yield pa.table(columns, ["shard", "asker", "state", "symbol"])


def _serve_ancestor_counts(batches: Batches) -> Iterator[pa.Table]:
    for shard in iter_shards(batches):
        for requests in shard.records:
            counts = _lookup_counts(
                requests["symbol"].to_numpy(), deserialize_table(shard.held["table"])
            )
            yield requests.rename_columns({"asker": "shard"}).append_column(
                "count", pa.array(counts)
            )


def _pack_inherited_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
    for shard_id, _, records in iter_shards(batches):
        yield pa.record_batch(
            {
                "shard": [shard_id],
                "inherited": [serialize_table(pa.concat_tables(records))],
            }
        )


def _lookup_counts(symbols: np.ndarray, table: pa.Table) -> np.ndarray:
    """Return the count of each symbol in `table`.

    Lookups never miss, because a symbol that follows a context also follows its suffixes.
    """
    return table["count"].to_numpy()[
        lookup_indices(symbols, table["symbol"].combine_chunks())
    ]


def _fit_shards(
    trunk: Trunk, settings: SuffixTreeSettings, batches: Batches
) -> Iterator[pa.RecordBatch]:
    alphabet = trunk.alphabet
    for shard_id, inherited_row, records in iter_shards(batches):
        ngram_counts = pa.concat_tables(
            list(records) or [_EMPTY_COUNTS]
        ).combine_chunks()
        ngrams = _ngram_columns(ngram_counts)
        counts = ngram_counts["count"].to_numpy()
        codes, symbols = pd.factorize(ngrams[0])
        probabilities = SymbolProbabilities.at_root(
            alphabet.mass(symbols), alphabet.total_mass
        )
        for state in trunk.above(shard_id) if inherited_row else ():
            inherited = deserialize_table(inherited_row["inherited"])
            ancestor_counts = _lookup_counts(
                symbols, inherited.filter(pc.equal(inherited["state"], state))
            )
            probabilities = probabilities.refined(
                ancestor_counts, trunk.seen[state], trunk.kinds[state]
            )

        common_args = counts, probabilities.take(codes), alphabet.width
        if shard_id in trunk.tables:
            state = trunk.owner(shard_id)
            branch, gain = Branch.of_table(
                ngrams[0], *common_args, trunk.seen[state], trunk.kinds[state]
            )
        else:
            branch = Branch.grow(
                ngrams, *common_args, settings.min_count, settings.min_gain
            )
            gain = 0.0
        if len(branch.states):
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard_id, "gain": gain, **branch.as_row()}]
            )


def _count_shard_requests(
    trunk: Trunk, live: np.ndarray, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Count the n-grams that a partition sends to each of its most requested shards."""
    request_counts = np.zeros(len(live), np.int64)
    for block in iter_rows(batches):
        for ngrams in _route_ngrams(trunk, live, _symbols(block)):
            np.add.at(request_counts, ngrams["shard"].to_numpy(), 1)
    top_shards = np.argsort(request_counts)[-MAX_HOT_KEYS:]
    yield pa.record_batch({"shard": top_shards, "size": request_counts[top_shards]})


def _emit_scoring_requests(
    trunk: Trunk, due: np.ndarray, batches: Batches
) -> Iterator[pa.Table]:
    """Yield n-grams with their `block` and `document`, which repeat in runs and so compress well."""
    for block in iter_rows(batches):
        lengths = deserialize_table(block["documents"])["n_tokens"].to_numpy()
        doc_indices = pa.array(
            np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        )
        for ngrams in _route_ngrams(trunk, due, _symbols(block)):
            ngrams = ngrams.append_column(
                "block", pa.array(np.full(len(ngrams), block["shard"]))
            )
            yield ngrams.append_column(
                "document", doc_indices.take(ngrams["place"])
            ).drop_columns("place")


def _look_up(width: int, batches: Batches) -> Iterator[pa.Table]:
    for shard in iter_shards(batches):
        scorer = Branch.of_row(shard.held).scorer(width)
        for requests in shard.records:
            lifts = scorer(_ngram_columns(requests))
            block_ids, doc_indices = to_numpy_columns(requests, "block", "document")
            is_boundary = (block_ids[1:] != block_ids[:-1]) | (
                doc_indices[1:] != doc_indices[:-1]
            )
            run_starts = np.flatnonzero(np.append(True, is_boundary))
            columns = [
                block_ids[run_starts],
                doc_indices[run_starts],
                np.add.reduceat(lifts, run_starts),
            ]
            yield pa.table(columns, ["shard", "document", "lift"]).filter(
                columns[-1] != 0
            )


def _sum_lifts(batches: Batches) -> Iterator[pa.RecordBatch]:
    for block in iter_shards(batches):
        payload = serialize_table(sum_by_key(block.records, "lift"))
        yield pa.record_batch({"shard": [block.number], "parcel": [payload]})


def _emit_document_totals(batches: Batches) -> Iterator[pa.RecordBatch]:
    for block in iter_shards(batches):
        documents = deserialize_table(block.held["documents"]).drop_columns("learn")
        lifts = np.zeros(len(documents))
        for partial_sums in block.records:
            np.add.at(lifts, *to_numpy_columns(partial_sums, "document", "lift"))
        yield from documents.append_column("lift", pa.array(lifts)).to_batches()
