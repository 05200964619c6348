"""Encode texts as SentencePiece ids and decode them, using the `tokenizers` library as the backend.

The model file is read once and serialised with the tasks, so executors need no access to it. Each
worker builds the tokenizer once, and encodes batches of bounded size on two threads, or as many as
`RAYON_NUM_THREADS` specifies. No shuffle is needed.

If no piece of the model spans a space, a text's ids are the concatenated ids of its words. Each
worker therefore caches ids per word and encodes only the cache misses.

Both libraries need about a hundred bytes of memory per byte of input processed at once. A long text
is therefore encoded, decoded and verified in chunks that cover all of it. Chunks and words are split
by different rules, and SentencePiece checks each chunk boundary, so any incorrect split is detected.
"""

import os
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import chain
from operator import eq
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col
from pyspark.sql.types import StructType

from aislewise.llm.batches import (
    split_batches_by_bytes,
    slice_by_size,
    flatten_bytes,
    lookup_indices,
)
from aislewise.llm.piece_model import SPACE_MARKER, NORMAL, PieceModel
from aislewise.llm.text import or_empty

DEFAULT_MODEL = "piece_bpe_32k.model"

_BATCH_BYTES = 2**22
_REMEMBERED_BYTES = 2**25
_AT_ONCE = 2**16
_STRETCH_CHARS = 2**14
_SEAM_CHARS = 64
_WORDS_PER_PHRASE = 128
_SPACE = ord(" ")
_NEVER_IN_UTF8 = 0xFF
_WORDS = pa.schema({"word": pa.large_binary(), "ids": pa.list_(pa.int32())})


class PieceCodec:
    """A model's converted tokenizer, with the reference SentencePiece processor for validation."""

    def __init__(self, content: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = PieceModel.parse(content)
        self._tokenizer = self.model.tokenizer()
        self._original = SentencePieceProcessor(model_proto=content)
        self._splits = self.model.splits_at_spaces()
        self._joined_pairs = self.model.joined_pairs()
        self._spellings = pa.array(
            [piece.spelling() for piece in self.model.pieces], pa.binary()
        )
        self._opens_word = np.array(
            [piece.text.startswith(SPACE_MARKER) for piece in self.model.pieces]
        )
        self._marks_words = (
            self._splits
            and SPACE_MARKER in self.model.ids_of(NORMAL)
            and not self.model.character_map
        )
        self._remembered = pa.RecordBatch.from_pylist([], _WORDS)
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._encode_by_words(pa.array(texts, pa.string())).to_pylist()

    def encode_checked(
        self, texts: list[str]
    ) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Encode texts of any length, returning ids, round-trip flags and SentencePiece parity flags."""
        chunks_per_text = [list(self._stretches(text)) for text in texts]
        chunks = [chunk for text_chunks in chunks_per_text for chunk in text_chunks]
        text_offsets = np.cumsum([0, *map(len, chunks_per_text)])
        ids, round_trip, parity = [], [], []
        for batch_slice in slice_by_size(np.array([*map(len, chunks)]), _BATCH_BYTES):
            for results, batch_results in zip(
                (ids, round_trip, parity), self._check(chunks[batch_slice])
            ):
                results.extend(batch_results)
        for i in np.setdiff1d(np.arange(len(chunks)), text_offsets):
            tail = chunks[i - 1][-_SEAM_CHARS:]
            head = chunks[i][:_SEAM_CHARS]
            tail_ids, overlap_ids, head_ids = map(
                self._original.encode, (tail, head[0], head)
            )
            ids[i] = ids[i][len(overlap_ids) :]
            parity[i] &= self.agrees(
                tail + head[1:], tail_ids + head_ids[len(overlap_ids) :]
            )
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)[text_offsets]
        text_flags = (
            np.logical_and.reduceat(flags, text_offsets[:-1])
            for flags in (round_trip, parity)
        )
        return pa.ListArray.from_arrays(offsets, np.concatenate(ids)), *text_flags

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to UTF-8 bytes, like `decode` but without a string per id."""
        pieces = pa.ListArray.from_arrays(ids.offsets, self._spellings.take(ids.values))
        prefix = b" " * self.model.adds_prefix
        texts = pc.binary_join(pieces, b"").to_pylist()
        return pa.array([text.removeprefix(prefix) for text in texts], pa.binary())

    def decode(self, ids: list[list[int]]) -> list[str]:
        return [
            self._tokenizer.decode(token_ids, skip_special_tokens=False)
            for token_ids in ids
        ]

    def agrees(self, text: str, ids: list[int]) -> bool:
        """Return whether SentencePiece encodes `text` to the same ids."""
        return self._original.encode(text) == ids

    def verify(self) -> None:
        """Raise unless both libraries agree on every piece, on runs of spaces and on edge cases."""
        pieces = [text.replace(SPACE_MARKER, " ") for text in self.model.ids_of(NORMAL)]
        samples = [" ".join(pieces[i : i + 16]) for i in range(0, len(pieces), 16)]
        samples += [" " * n + "a" + " " * n for n in range(40)]
        samples += ["", "<s></s><unk><0x41>", "\t\r\n\x00 ", "\U0010fffd\U0010fffd"]
        for text, ids in zip(samples, self.encode(samples)):
            if not self.agrees(text, ids):
                raise ValueError(
                    f"the rebuilt tokenizer differs from SentencePiece on {text!r}"
                )

    def _stretches(self, text: str) -> Iterator[str]:
        """Split the text into chunks that overlap by one character."""
        start = 0
        while True:
            candidate_ends = range(start + _STRETCH_CHARS, len(text))
            end = next(
                (i for i in candidate_ends if self._can_part(text[i - 1], text[i])),
                None,
            )
            yield text[start:end]
            if end is None:
                return
            start = end - 1

    def _can_part(self, left: str, right: str) -> bool:
        """Return whether it is safe to split between two characters, as no piece can span them."""
        if left in (" ", SPACE_MARKER):
            return False
        if self.model.character_map or not self.model.byte_fallback:
            return self._splits and right == " "
        return (left, right.replace(" ", SPACE_MARKER)) not in self._joined_pairs

    def _check(
        self, chunks: list[str]
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Encode each chunk, then check round trip and SentencePiece parity on the whole chunk."""
        texts = pa.array(chunks, pa.string())
        ids = self._encode_by_words(texts)
        parity = np.ones(len(texts), bool)
        bytes_match = pc.equal(self.spell(ids), texts.cast(pa.binary()))
        round_trip = bytes_match.to_numpy(zero_copy_only=False)
        offsets = ids.offsets.to_numpy()
        ids_per_chunk = np.split(ids.values.to_numpy(), offsets[1:-1])
        for batch_slice in slice_by_size(np.diff(offsets), _AT_ONCE):
            id_lists = [chunk_ids.tolist() for chunk_ids in ids_per_chunk[batch_slice]]
            round_trip[batch_slice] &= list(
                map(eq, self.decode(id_lists), chunks[batch_slice])
            )
            parity[batch_slice] &= list(map(self.agrees, chunks[batch_slice], id_lists))
        return ids_per_chunk, round_trip, parity

    def _encode_by_words(self, texts: pa.Array) -> pa.ListArray:
        word_lists = self._words(texts.cast(pa.binary()))
        words = word_lists.flatten().dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_lists.offsets), ids.values
        )

    def _words(self, texts: pa.Array) -> pa.ListArray:
        """Split the texts at single spaces. Each word's prefix marker replaces the dropped space."""
        data, starts = flatten_bytes(texts)
        is_separator = np.zeros(len(data) + 1, bool)
        if self._splits:
            ends_word = (data[:-2] > _SPACE) & (data[:-2] != SPACE_MARKER.encode()[-1])
            is_separator[1:-2] = (
                ends_word & (data[1:-1] == _SPACE) & (data[2:] > _SPACE)
            )
            is_separator[starts] = is_separator[starts - 1] = False
        delimited_data = np.where(is_separator[:-1], _NEVER_IN_UTF8, data)
        buffers = [
            None,
            pa.py_buffer(np.append(starts, len(data))),
            pa.py_buffer(delimited_data),
        ]
        delimited_texts = pa.Array.from_buffers(pa.large_binary(), len(texts), buffers)
        return pc.split_pattern(delimited_texts, bytes([_NEVER_IN_UTF8]))

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the ids of distinct words. A full cache evicts its least frequently used half."""
        word_indices = lookup_indices(self._remembered["word"], words)
        cache_hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[cache_hits]] = cache_hits
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(word_indices) + np.arange(
            len(uncached_words)
        )

        cache = pa.concat_batches(
            [self._remembered, *self._encode_words(uncached_words)]
        )
        use_counts = np.append(
            self._uses + (word_indices >= 0), np.ones(len(uncached_words), np.int64)
        )
        ids = cache["ids"].take(cache_indices)
        while cache.nbytes > _REMEMBERED_BYTES:
            most_used = np.argsort(-use_counts, kind="stable")[: len(use_counts) // 2]
            cache = cache.take(most_used)
            use_counts = use_counts[most_used]
        self._remembered, self._uses = cache, use_counts
        return ids

    def _encode_words(self, words: pa.Array) -> Iterator[pa.RecordBatch]:
        for batch_slice in slice_by_size(pc.binary_length(words).to_numpy(), _AT_ONCE):
            texts = words[batch_slice].cast(pa.string())
            is_single_word = pc.match_substring_regex(texts, f"^[^ {SPACE_MARKER}]+$")
            is_joinable = (
                is_single_word.to_numpy(zero_copy_only=False) & self._marks_words
            )
            text_array = texts.to_numpy(zero_copy_only=False)
            joinable_ids = self._encode_as_phrases(text_array[is_joinable].tolist())
            other_ids = pa.array(
                self._encode_batch(text_array[~is_joinable].tolist()), joinable_ids.type
            )
            original_order = np.argsort(np.argsort(is_joinable, kind="stable"))
            ids = pa.concat_arrays([other_ids, joinable_ids]).take(original_order)
            yield pa.record_batch([words[batch_slice], ids], _WORDS)

    def _encode_as_phrases(self, words: list[str]) -> pa.ListArray:
        """Encode words joined into phrases, which is twice as fast, and split the ids at markers."""
        starts = range(0, len(words), _WORDS_PER_PHRASE)
        phrases = [
            " ".join(words[start : start + _WORDS_PER_PHRASE]) for start in starts
        ]
        ids = np.fromiter(chain.from_iterable(self._encode_batch(phrases)), np.int32)
        word_offsets = np.append(np.flatnonzero(self._opens_word[ids]), len(ids))
        return pa.ListArray.from_arrays(word_offsets.astype(np.int32), ids)

    def _encode_batch(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


@lru_cache(maxsize=2)
def _codec(content: bytes) -> PieceCodec:
    # By default, every worker would start one thread per core of the whole machine.
    os.environ.setdefault("RAYON_NUM_THREADS", "2")
    return PieceCodec(content)


def encode_documents(
    docs: DataFrame, model_path: str | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """Tokenize each row into `doc_id`, `token_ids`, `n_tokens`, `round_trip` and `parity`.

    Columns named in `carry` are passed through. Texts are encoded without truncation or BOS/EOS
    ids. `round_trip` is true if both the tokenizer's decoder and the pieces' raw bytes reproduce the
    text; they cannot if the model normalises it or it contains the space marker.

    The tokenizer is verified against SentencePiece on its whole vocabulary before the job starts.
    `parity` reports the same comparison over the full length of every text.

    Null and empty texts have no tokens. Rows are independent, so ids may be null or duplicated. A
    long text takes about ten times its size in memory. Only a run with no safe split point, such as
    one letter repeated, is processed as a single chunk regardless of its length.
    `model_path` defaults to `piece_bpe_32k.model` in the `TOKENIZER_DIR` directory.
    """
    texts = docs.select(
        col("doc_id").cast("long"), or_empty("text").alias("text"), *carry
    )
    schema = "doc_id long, token_ids array<int>, n_tokens long, round_trip boolean, parity boolean"
    fields = [*StructType.fromDDL(schema), *texts.schema[2:]]
    encode = partial(_encode_batches, content=_read_verified_model(model_path))
    return texts.mapInArrow(encode, StructType(fields))


def decode_documents(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's `token_ids`, returning `doc_id` and `text`.

    A null list is treated as empty. Null and out-of-vocabulary ids are skipped.
    """
    ids = coalesce(F.filter("token_ids", lambda i: i >= 0), array()).cast("array<int>")
    return encoded.select(
        col("doc_id").cast("long"), ids.alias("token_ids")
    ).mapInArrow(
        partial(_decode_batches, content=_read_verified_model(model_path)),
        "doc_id long, text string",
    )


def _read_verified_model(path: str | None) -> bytes:
    content = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    PieceCodec(content).verify()
    return content


def _encode_batches(
    batches: Iterable[pa.RecordBatch], content: bytes
) -> Iterator[pa.RecordBatch]:
    codec = _codec(content)
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        ids, round_trip, parity = codec.encode_checked(batch["text"].to_pylist())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "token_ids": ids,
                "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
                "round_trip": round_trip,
                "parity": parity,
                **{name: batch[name] for name in batch.column_names[2:]},
            }
        )


def _decode_batches(
    batches: Iterable[pa.RecordBatch], content: bytes
) -> Iterator[pa.RecordBatch]:
    codec = _codec(content)
    for batch in batches:
        for batch_slice in slice_by_size(
            pc.list_value_length(batch["token_ids"]).to_numpy(), _AT_ONCE
        ):
            texts = pa.array(
                codec.decode(batch["token_ids"][batch_slice].to_pylist()), pa.string()
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][batch_slice], "text": texts}
            )
