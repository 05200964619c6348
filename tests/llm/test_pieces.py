import os
import re
import struct
import sys
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from tokenizers import decoders, normalizers

from aislewise.llm import piece_model, pieces, queries
from tests.compare import assert_rows, rows_of
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.made_up import create_df

UNIGRAM_FLAGS = [(True, True, True), (False, True, False), (True, False, True)]


@pytest.fixture(scope="module")
def content() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def codec(content) -> pieces.PieceCodec:
    return pieces.PieceCodec(content)


def field(field_number: int, value: int | float | bytes) -> bytes:
    def encode_varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def build_unigram_model(
    byte_fallback: bool,
    add_dummy_prefix: bool,
    remove_extra_whitespaces: bool,
    model_type: int = 1,
    character_map: bytes = b"",
) -> bytes:
    """Build a serialized SentencePiece model with synthetic pieces and scores."""
    rng = Random(1)
    texts = [*"▁abc<>s0x41", "ab", "bc", "abc", "▁a", "▁ab", "ca", "▁cab"]
    vocab = [("<unk>", 0.0, piece_model.UNKNOWN), ("<s>", 0.0, piece_model.CONTROL)]
    vocab += [
        (f"<0x{n:02X}>", 0.0, piece_model.BYTE) for n in range(256 * byte_fallback)
    ]
    vocab += [(text, rng.uniform(-9, -2), piece_model.NORMAL) for text in texts]
    messages = [
        field(1, piece.encode()) + field(2, score) + field(3, piece_type)
        for piece, score, piece_type in vocab
    ]
    return (
        b"".join(field(1, message) for message in messages)
        + field(2, field(3, model_type) + field(35, byte_fallback))
        + field(
            3,
            field(2, character_map)
            + field(3, add_dummy_prefix)
            + field(4, remove_extra_whitespaces),
        )
    )


def test_query_token_ids_match_sentencepiece(spark, medium_dir, content):
    reference = SentencePieceProcessor(model_proto=content)
    encoded_df = queries.piece_encoding(spark, medium_dir)
    assert_rows(
        encoded_df.drop("parity"),
        [
            (doc_id, ids := reference.encode(text), len(ids), True)
            for doc_id, text in read_rows(medium_dir, "documents", "doc_id", "text")
        ],
    )


def test_edge_cases_match_reference_and_round_trip(spark):
    docs_df = with_conflicting_columns(documents(spark, edge_case_rows()))
    encoded_df = pieces.encode_documents(docs_df)
    assert set(rows_of(encoded_df.select("round_trip", "parity"))) == {(True, True)}
    assert_rows(
        pieces.decode_documents(encoded_df),
        [(row[0], row[1] or "") for row in edge_case_rows()],
    )


def test_literal_whitespace_marker_does_not_round_trip(spark):
    encoded_df = pieces.encode_documents(documents(spark, [(1, "a▁b")]))
    assert_rows(encoded_df.select("round_trip", "parity"), [(False, True)])


def test_decode_skips_null_and_unknown_ids(spark, codec):
    (ids,) = codec.encode(["the end"])
    rows = [(1, None), (2, [None, -1, *ids, 10**6])]
    encoded_df = create_df(spark, rows, "doc_id long, token_ids array<int>")
    assert_rows(pieces.decode_documents(encoded_df), [(1, ""), (2, "the end")])


@settings(deadline=None)
@given(
    st.lists(
        st.text(max_size=8) | st.sampled_from([" " * 15, " ", "▁", "<s>", "<0x0A>"])
    )
)
def test_arbitrary_text_matches_sentencepiece(codec, fragments):
    texts = [*fragments, "".join(fragments)]
    ids, _, parity = codec.encode_checked(texts)
    assert parity.all() and all(map(codec.agrees, texts, ids.to_pylist()))
    detokenized = codec.spell(ids).cast(pa.string()).to_pylist()
    assert (
        codec.decode(ids.to_pylist())
        == detokenized
        == [text.replace("▁", " ") for text in texts]
    )


def test_words_evicted_from_cache_are_reencoded(content, monkeypatch):
    monkeypatch.setattr(pieces, "_REMEMBERED_BYTES", 3_000)
    codec = pieces.PieceCodec(content)
    for seed in [1, 2, 1, 3, 1]:
        text = generate_text(seed, 60)
        assert codec.agrees(text, *codec.encode([text]))
        assert 0 < codec._remembered.nbytes <= 3_000


def test_misencoded_word_fails_parity_in_every_text_containing_it(content):
    codec = pieces.PieceCodec(content)
    # Inject a fault: the rebuilt tokenizer replaces one letter with another.
    steps = [normalizers.Replace("q", "k"), codec.model.tokenizer().normalizer]
    codec._tokenizer.normalizer = normalizers.Sequence(steps)
    texts = ["the quick fox", "the fox", "", "the " * 5_000 + "quick"]
    for _ in range(2):
        assert codec.encode_checked(texts)[2].tolist() == [False, True, True, False]


def test_faulty_word_split_or_decoder_is_detected_in_every_text(
    spark, content, monkeypatch
):
    codec = pieces.PieceCodec(content)
    # Inject faults: texts are split on hyphens, and the decoder keeps the whitespace markers.
    codec._words = lambda texts: pc.split_pattern(texts.cast(pa.large_binary()), b"-")
    codec._tokenizer.decoder = decoders.Fuse()
    docs_df = documents(spark, [(i, f"a well-known fact {i}") for i in range(64)])

    def map_in_arrow_on_driver(df, func, schema):
        return pa.Table.from_batches(func(df.toArrow().to_batches())).to_pydict()

    monkeypatch.setattr(pieces, "_codec", lambda _: codec)
    monkeypatch.setattr(type(docs_df), "mapInArrow", map_in_arrow_on_driver)
    encoded = pieces.encode_documents(docs_df)
    assert encoded["parity"].count(False) == encoded["round_trip"].count(False) == 64


@pytest.mark.parametrize("flags", [None, *UNIGRAM_FLAGS])
def test_chunked_encoding_matches_whole_text_encoding(content, monkeypatch, flags):
    monkeypatch.setattr(pieces, "_STRETCH_CHARS", 5)
    codec = pieces.PieceCodec(build_unigram_model(*flags) if flags else content)
    rng = Random(4)
    fragments = [*"abc   \né日🙂▁", "the", "aaaaaaaa"]
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(200)]
    ids, _, parity = codec.encode_checked(texts)
    assert parity.all() and all(map(codec.agrees, texts, ids.to_pylist()))
    assert len(list(codec._stretches(texts[-1]))) > 10


def test_invalid_chunk_boundary_fails_parity(content, monkeypatch):
    codec = pieces.PieceCodec(content)
    texts = ["something " * 2_000, "something"]
    assert codec.encode_checked(texts)[2].tolist() == [True, True]
    # Inject a fault: chunks end in the middle of a piece.
    monkeypatch.setattr(codec, "_can_part", lambda *_: True)
    assert codec.encode_checked(texts)[2].tolist() == [False, True]


def checked_with_peak_megabytes(content: bytes) -> tuple[int, bool, bool, int]:
    line = generate_text(1, 3_000)
    text = f"{line} " * 1_000 + "".join(line.split()) * 1_300
    batch = pa.record_batch({"doc_id": [1], "text": [text]})
    (row,) = pieces._encode_batches([batch], content)
    peak_rss_match = re.search(r"VmHWM:\s+(\d+)", Path("/proc/self/status").read_text())
    return (
        batch.nbytes,
        row["round_trip"][0].as_py(),
        row["parity"][0].as_py(),
        int(peak_rss_match[1]) >> 10,
    )


@pytest.mark.skipif(sys.platform != "linux", reason="reads the peak memory from /proc")
def test_validating_40mb_text_uses_under_1gb_of_memory(content):
    with ProcessPoolExecutor(1, get_context("spawn")) as executor:
        size, round_trip, parity, peak_mb = executor.submit(
            checked_with_peak_megabytes, content
        ).result()
    assert size > 40e6 and round_trip and parity and peak_mb < 1_000


@pytest.mark.parametrize("flags", UNIGRAM_FLAGS)
def test_unigram_models_match_sentencepiece(flags):
    codec = pieces.PieceCodec(build_unigram_model(*flags))
    rng = Random(2)
    codec.verify()
    fragments = [*"abc  é", "<s>", "<0x41>"]
    texts = ["".join(rng.choices(fragments, k=n)) for n in [*range(200), 5_000]]
    assert all(map(codec.agrees, texts, codec.encode(texts)))


def test_character_map_normalisation_matches_sentencepiece():
    normalizer_proto = SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_model_proto()
    unk_piece = field(1, field(1, b"<unk>") + field(3, piece_model.UNKNOWN))
    character_map = piece_model.PieceModel.parse(
        unk_piece + normalizer_proto
    ).character_map
    codec = pieces.PieceCodec(
        build_unigram_model(True, True, True, character_map=character_map)
    )
    codec.verify()
    rng = Random(3)
    fragments = [*"abc  \t\nａﬁ①é日\u00a0\u3000\u200b\x01\x7f", "e\u0301"]
    texts = ["".join(rng.choices(fragments, k=n)) for n in [*range(200), 20_000]]
    assert all(map(codec.agrees, texts, codec.encode(texts)))
    assert codec.decode(codec.encode(["ａｂ\u00a0 ﬁ"])) == ["ab fi"]


@pytest.mark.parametrize(
    "broken", [b"", b"\x0a\x7fcut", build_unigram_model(True, True, True, 3)]
)
def test_rejects_malformed_or_unsupported_model(broken):
    with pytest.raises(ValueError, match="SentencePiece model"):
        piece_model.PieceModel.parse(broken)
