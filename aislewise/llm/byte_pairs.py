"""Byte-level BPE encoding and decoding, producing the same ids as the `tokenizers` library.

Each task pre-tokenizes its partition in blocks of a few megabytes and applies merges to all the
distinct words of a block in one `PairIndex`, so merge cost is independent of word frequency. The
vocabulary is loaded once and serialized with the tasks. No shuffle is required.

A text is never split across blocks. A very long text needs about 15x its size in memory, and up to
50x if none of its words repeat.
"""

import json
import os
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8

from aislewise.llm.batches import (
    unflatten_bytes,
    slice_by_size,
    rebatch_by_bytes,
    flatten_bytes,
    lookup_indices,
)
from aislewise.llm.byte_words import split_words
from aislewise.llm.pair_index import Merges, PairIndex
from aislewise.llm.text import or_empty

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_BLOCK_BYTES = 2**22
_DECODE_BATCH_SIZE = 2**20
# Printable bytes, which a tokenizer file stores as is. The rest map to code points from U+0100 up.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class BytePairCodec:
    """A byte-level BPE tokenizer: id-to-bytes and byte-to-id tables, merges and added tokens."""

    spellings: pa.Array
    byte_ids: np.ndarray
    merges: Merges
    added: Mapping[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a tokenizer file, by default `$TOKENIZER_DIR/byte_bpe_50k.json`.

        Truncation, padding and template settings are ignored. Any other setting that would change
        the token ids raises `ValueError`.
        """
        tokenizer_path = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        settings = json.loads(tokenizer_path.read_bytes())
        _validate_tokenizer_settings(settings)
        unprintable_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
        byte_decoder = dict(enumerate(unprintable_bytes, 0x100))
        vocab = settings["model"]["vocab"]
        merges = settings["model"]["merges"]
        added_tokens = {
            token["content"].encode(): token["id"] for token in settings["added_tokens"]
        }
        token_to_id = {
            text.translate(byte_decoder).encode("latin-1"): i
            for text, i in vocab.items()
        }
        if any(bytes([byte]) not in token_to_id for byte in range(256)):
            raise ValueError("unsupported tokenizer: some bytes have no id")
        id_to_token = {
            i: token for token, i in [*token_to_id.items(), *added_tokens.items()]
        }
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in merges)
        merge_rules = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        return cls(
            pa.array(
                [id_to_token.get(i, b"") for i in range(max(id_to_token) + 2)],
                pa.binary(),
            ),
            np.array([token_to_id[bytes([byte])] for byte in range(256)], np.int32),
            Merges(np.array(merge_rules, np.int32).reshape(-1, 3)),
            added_tokens,
        )

    def encode(self, docs_df: DataFrame, match_added: bool = True) -> DataFrame:
        """Tokenize the full text of each row, returning `doc_id` and `token_ids`.

        Null and empty texts produce no tokens, and invalid UTF-8 is replaced with U+FFFD. Rows are
        processed independently, so `doc_id` may be null or duplicated. With `match_added`, each
        occurrence of an added token such as "<|endoftext|>" maps to that token's id; otherwise it
        is tokenized as ordinary text.
        """
        encode_batches = partial(self._encode_blocks, match_added=match_added)
        return _select_texts(docs_df).mapInArrow(
            encode_batches, "doc_id long, token_ids array<int>"
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode each row's `token_ids`, including added tokens, returning `doc_id` and `text`.

        A null list is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is
        replaced with U+FFFD.
        """

        def decode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lengths = pc.list_value_length(batch["token_ids"]).to_numpy()
                for row_slice in slice_by_size(lengths, _DECODE_BATCH_SIZE):
                    texts = self.decode_ids(batch["token_ids"][row_slice])
                    yield pa.record_batch(
                        {"doc_id": batch["doc_id"][row_slice], "text": texts}
                    )

        ids = coalesce(col("token_ids").cast("array<int>"), array()).alias("token_ids")
        input_df = encoded_df.select(col("doc_id").cast("long"), ids)
        return input_df.mapInArrow(decode_batches, "doc_id long, text string")

    def round_trip(self, docs_df: DataFrame, match_added: bool = True) -> DataFrame:
        """Encode and decode each text in the same worker.

        Returns `doc_id`, `n_tokens`, `packed_ids` and `decoded`. The ids are packed as
        little-endian 32-bit integers, matching the training shard format.
        """

        def round_trip_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for encoded in self._encode_blocks(batches, match_added):
                ids = encoded["token_ids"]
                data = ids.values.to_numpy().astype("<u4").view(np.uint8)
                offsets = ids.offsets.to_numpy().astype(np.int64)
                yield pa.record_batch(
                    {
                        "doc_id": encoded["doc_id"],
                        "n_tokens": np.diff(offsets),
                        "packed_ids": unflatten_bytes(data, 4 * offsets[:-1]).cast(
                            pa.binary()
                        ),
                        "decoded": self.decode_ids(ids),
                    }
                )

        schema = "doc_id long, n_tokens long, packed_ids binary, decoded string"
        return _select_texts(docs_df).mapInArrow(round_trip_batches, schema)

    def encode_texts(self, texts: pa.Array, match_added: bool = True) -> pa.ListArray:
        """Encode one block of texts into lists of token ids."""
        added_tokens = self.added if match_added else {}
        word_lists = split_words(texts, added_tokens)
        words = word_lists.values.dictionary_encode()
        data, starts = flatten_bytes(words.dictionary)
        merged_ids = PairIndex(self.merges, self.byte_ids[data], starts).merge_all()

        added_ids = pa.array(
            [[token_id] for token_id in added_tokens.values()], merged_ids.type
        )
        added_idx = lookup_indices(
            words.dictionary, pa.array(list(added_tokens), pa.large_binary())
        )
        lookup_idx = np.where(
            added_idx < 0, len(added_ids) + np.arange(len(merged_ids)), added_idx
        )
        ids = (
            pa.concat_arrays([added_ids, merged_ids])
            .take(lookup_idx)
            .take(words.indices)
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_lists.offsets), ids.values
        )

    def decode_ids(self, ids: pa.ListArray) -> pa.Array:
        """Decode one batch of token id lists into strings."""
        # Viewed as unsigned, all out-of-range ids clamp to the last entry, which is an empty token.
        unsigned_ids = ids.flatten().fill_null(-1).to_numpy().view(np.uint32)
        tokens = self.spellings.take(np.minimum(unsigned_ids, len(self.spellings) - 1))
        token_lists = pa.ListArray.from_arrays(
            pc.subtract(ids.offsets, ids.offsets[0]), tokens
        )
        texts = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_blocks(
        self, batches: Iterable[pa.RecordBatch], match_added: bool
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_bytes(batches, "text", _BLOCK_BYTES):
            ids = self.encode_texts(block["text"], match_added)
            yield pa.record_batch({"doc_id": block["doc_id"], "token_ids": ids})


def _select_texts(docs_df: DataFrame) -> DataFrame:
    text = make_valid_utf8(or_empty("text")).alias("text")
    return docs_df.select(col("doc_id").cast("long"), text)


def _validate_tokenizer_settings(settings: dict) -> None:
    model = settings["model"]
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = {
        "a model other than BPE": model.get("type", "BPE") != "BPE",
        "a normaliser": settings.get("normalizer"),
        "words cut in another way": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "a space put before texts": pre_tokenizer.get("add_prefix_space"),
        "added tokens that depend on their neighbours": any(
            token.get(flag)
            for token in settings["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
        **{option: model.get(option) for option in options},
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"unsupported tokenizer: {', '.join(reasons)}")
