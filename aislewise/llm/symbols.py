"""Encoding of a corpus as blocks of integer symbols, with a vocabulary of any size.

Tokens are ASCII-lowercased words, plus one end token per text. Texts are tokenized once, into
dictionary-encoded blocks of a few megabytes. Only the dictionaries are shuffled for counting and
lookups, so a frequent word costs no more than a rare one.

Symbols are numbered by descending count. A symbol's count can therefore be looked up in a table
with one row per distinct count, which has at most sqrt(2 n) rows for n tokens. Only that table, the
`Alphabet`, is collected to the driver and sent to the tasks.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple, Self
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    least,
    length,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
    zeroifnull,
)

from aislewise.llm.batches import (
    flatten,
    rebatch_by_bytes,
    lookup_indices,
    concat_ranges,
)
from aislewise.llm.parcels import (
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
from aislewise.llm.tables import stage_low_footprint
from aislewise.llm.text import or_empty
from aislewise.operators.ordering import with_row_index
from aislewise.sources.scratch import tidying

# Reserved symbols: no symbol, any word too rare to have its own symbol, and end of text.
NONE, RARE, END, _FIRST_WORD = range(4)

_BLOCK_BYTES = 2**23


class Blocks(NamedTuple):
    """A staged `table` of `count` blocks, whose dictionaries have `words` entries in total.

    Each block has a random id as its `shard`, and a `documents` payload with one record per
    document. Its tokens are `codes` into its own `words` dictionary, or `symbols` once encoded.
    """

    table: DataFrame
    count: int
    words: int

    @classmethod
    def split(cls, docs: DataFrame, learn: Column) -> Self:
        """Tokenize every text, and count the words in the rows where `learn` is true."""
        texts = docs.select(
            col("doc_id").cast("long"),
            learn.eqNullSafe(True).alias("learn"),
            or_empty("text").alias("text"),
        )
        blocks = texts.mapInArrow(
            _tokenize_blocks, "documents binary, codes binary, words binary, size long"
        )
        # xxhash64 is collision-free on 64-bit integers, so the ids stay unique.
        block_id = xxhash64(monotonically_increasing_id())
        table = stage_payloads(blocks.withColumn("shard", block_id))
        return cls(table, *table.agg(F.count("*"), zeroifnull(F.sum("size"))).first())


class Alphabet(NamedTuple):
    """Run-length encoded symbol `counts` and add-one smoothed `masses`. Runs start at `firsts`."""

    firsts: np.ndarray
    counts: np.ndarray
    masses: np.ndarray
    tokens: int
    distinct: int

    @classmethod
    def of(cls, vocabulary: DataFrame) -> Self:
        kind = least("symbol", lit(_FIRST_WORD)).alias("kind")
        runs = (
            vocabulary.groupBy(kind, "count").agg(F.count("*").alias("words")).toArrow()
        )
        kinds, counts, num_words = to_numpy_columns(
            runs.sort_by([("count", "descending")]), *runs.column_names
        )
        num_tokens = counts * num_words
        has_own_symbol = kinds == _FIRST_WORD
        symbol_counts = np.append(
            [num_tokens[kinds == RARE].sum(), num_tokens[kinds == END].sum()],
            counts[has_own_symbol],
        )
        masses = symbol_counts + 1
        masses[0] += num_words[kinds == RARE].sum()
        run_starts = np.cumsum(np.append([RARE, 1, 1], num_words[has_own_symbol]))
        return cls(
            run_starts,
            symbol_counts,
            masses,
            int(num_tokens.sum()),
            int(num_words.sum()),
        )

    @property
    def width(self) -> int:
        return int(self.firsts[-1])

    @property
    def total_mass(self) -> int:
        """The smoothed count of all words plus the unknown word, which is treated as rare."""
        return self.tokens + self.distinct + 1

    def mass(self, symbols: np.ndarray) -> np.ndarray:
        return self.masses[np.searchsorted(self.firsts, symbols, side="right") - 1]

    def frequent(self, min_count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbols that occur at least `min_count` times, and their counts."""
        run_lengths = np.diff(self.firsts) * (self.counts >= min_count)
        return concat_ranges(self.firsts[:-1], run_lengths), np.repeat(
            self.counts, run_lengths
        )


class Vocabulary(NamedTuple):
    """A staged `table` of `word`, `count` and `symbol`. The end token is the empty string."""

    table: DataFrame
    alphabet: Alphabet

    @classmethod
    def of(cls, blocks: Blocks, min_count: int) -> Self:
        """Build the vocabulary of training words. Those that reach `min_count` get their own symbol."""
        spark = blocks.table.sparkSession
        num_shards = ceil((blocks.words + 1) / shard_size(spark))
        partial_counts = scatter_to_shards(
            blocks.table.select("words"),
            partial(_emit_word_counts, shards=num_shards),
            num_shards,
        )
        is_end = length("word") == 0
        has_own_symbol = (col("count") >= min_count) & ~is_end
        with tidying(spark) as keep:
            counts = stage_low_footprint(
                gather_shards(partial_counts, num_shards).mapInArrow(
                    _sum_word_counts, "word binary, count long"
                )
            )
            frequent_words = with_row_index(
                counts.filter(has_own_symbol), [desc("count"), "word"], by=()
            )
            frequent_words = frequent_words.selectExpr(
                "word", "count", f"int(row_index + {END}) AS symbol"
            )
            other_words = counts.filter(~has_own_symbol).withColumn(
                "symbol", when(is_end, END).otherwise(RARE)
            )
            table = keep(stage_low_footprint(frequent_words.unionByName(other_words)))
        return cls(table, Alphabet.of(table))

    def encode(self, blocks: Blocks) -> Blocks:
        """Encode the blocks as symbols, adding `n_known` and summed `log_counts` to each document."""

        def pack_shard(words: pa.Table) -> pa.Table:
            payload = serialize_table(words.drop_columns("shard"))
            return pa.table({"shard": words["shard"][:1], "known": [payload]})

        words_per_shard = shard_size(self.table.sparkSession)
        num_shards = ceil((blocks.words + self.alphabet.distinct + 1) / words_per_shard)
        vocabulary_shards = (
            self.table.withColumn("shard", F.crc32("word") % num_shards)
            .groupBy("shard")
            .applyInArrow(pack_shard, "shard long, known binary")
        )
        requests = scatter_to_shards(
            blocks.table.select("shard", "words"),
            partial(_request_word_symbols, shards=num_shards),
            num_shards,
        )
        responses = scatter_to_shards(
            gather_shards(requests, num_shards, vocabulary_shards),
            _serve_word_symbols,
            blocks.count,
        )
        blocks_with_responses = gather_shards(
            responses, blocks.count, blocks.table.drop("words")
        )
        encoded = blocks_with_responses.mapInArrow(
            _encode_blocks, "shard long, documents binary, symbols binary"
        )
        return blocks._replace(table=stage_payloads(encoded))


def _tokenize_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_bytes(batches, "text", _BLOCK_BYTES):
        # Append a space so that splitting leaves a trailing empty string, which is the end token.
        terminated = pc.ascii_ltrim_whitespace(
            pc.binary_join_element_wise(block["text"], "", " ")
        )
        doc_indices, tokens = flatten(
            pc.ascii_split_whitespace(pc.ascii_lower(terminated))
        )
        tokens = tokens.cast(pa.binary()).dictionary_encode()
        codes = tokens.indices.to_numpy()
        words = tokens.dictionary
        training_codes = codes[
            block["learn"].to_numpy(zero_copy_only=False)[doc_indices]
        ]
        lengths = pa.array(np.bincount(doc_indices))
        payloads = {
            "documents": block.drop_columns("text").append_column("n_tokens", lengths),
            "codes": {"code": codes},
            "words": {
                "word": words,
                "count": np.bincount(training_codes, minlength=len(words)),
            },
        }
        serialized = {
            name: [serialize_table(pa.table(columns))]
            for name, columns in payloads.items()
        }
        yield pa.record_batch({**serialized, "size": [len(words)]})


def _with_shard_column(words: pa.Table, shards: int) -> pa.Table:
    hashes = np.fromiter(map(crc32, words["word"].to_numpy()), np.int64, len(words))
    return words.append_column("shard", pa.array(hashes % shards))


def _emit_word_counts(batches: Batches, shards: int) -> Iterator[pa.Table]:
    for block in iter_rows(batches):
        words = deserialize_table(block["words"])
        yield _with_shard_column(words.filter(pc.greater(words["count"], 0)), shards)


def _sum_word_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
    for shard in iter_shards(batches):
        yield from sum_by_key(shard.records, "count").to_batches()


def _request_word_symbols(batches: Batches, shards: int) -> Iterator[pa.Table]:
    for block in iter_rows(batches):
        words = deserialize_table(block["words"])["word"]
        block_ids = np.full(len(words), block["shard"])
        positions = np.arange(len(words), dtype=np.int32)
        yield _with_shard_column(
            pa.table({"word": words, "block": block_ids, "place": positions}), shards
        )


def _serve_word_symbols(batches: Batches) -> Iterator[pa.Table]:
    """Send the count and symbol of each in-vocabulary word back to the block that requested it."""
    for shard in iter_shards(batches):
        if shard.held:
            vocabulary = deserialize_table(shard.held["known"])
            for requests in shard.records:
                indices = lookup_indices(
                    requests["word"], vocabulary["word"].combine_chunks()
                )
                destinations = requests.select(["block", "place"]).filter(indices >= 0)
                matches = vocabulary.select(["count", "symbol"]).take(
                    indices[indices >= 0]
                )
                yield pa.table(
                    destinations.columns + matches.columns,
                    ["shard", "place", "count", "symbol"],
                )


def _encode_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    for block_id, block, responses in iter_shards(batches):
        symbols = np.full(block["size"], RARE, np.int32)
        counts = np.zeros(block["size"], np.int64)
        for response in responses:
            positions = response["place"].to_numpy()
            symbols[positions], counts[positions] = to_numpy_columns(
                response, "symbol", "count"
            )
        documents = deserialize_table(block["documents"])
        codes = deserialize_table(block["codes"])["code"].to_numpy()
        lengths = documents["n_tokens"].to_numpy()
        for name, word_values in (
            ("n_known", counts > 0),
            ("log_counts", np.log10(counts + 1)),
        ):
            sums = np.add.reduceat(word_values[codes], np.cumsum(lengths) - lengths)
            documents = documents.append_column(name, pa.array(sums))
        payloads = (
            [serialize_table(documents)],
            [serialize_table(pa.table({"symbol": symbols[codes]}))],
        )
        yield pa.record_batch(
            [[block_id], *payloads], ["shard", "documents", "symbols"]
        )
