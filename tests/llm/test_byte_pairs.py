import json
import os
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, repeat, sha2
from tokenizers import Tokenizer

from aislewise.llm import queries
from aislewise.llm.byte_pairs import DEFAULT_TOKENIZER, BytePairCodec
from aislewise.llm.byte_words import split_words
from aislewise.llm.pair_index import Merges, PairIndex
from tests.compare import assert_rows, get_query_plan
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.made_up import create_df

END_OF_TEXT = "<|endoftext|>"
FRAGMENTS = [*" \n\t 　\x1c\x85'!a1sé²", "  ", "'ll", "'re", "'S", "aaa", END_OF_TEXT]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=12).map(
    "".join
)


def tokenizer_file(name: str = DEFAULT_TOKENIZER) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec.load()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file()))


def ids_of(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_query_digests_match_reference_tokenizer(spark, medium_dir, library):
    expected = []
    for doc_id, text in read_rows(medium_dir, "documents", "doc_id", "text"):
        ids = ids_of(library, text)
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        digests = (sha256(data).hexdigest() for data in (np.array(ids, "<u4"), decoded))
        expected.append((doc_id, len(ids), *digests))
    encoded_df = queries.byte_pair_encoding(spark, medium_dir)
    assert_rows(encoded_df, expected)
    assert "Exchange" not in get_query_plan(encoded_df)


def test_edge_cases_match_reference_and_round_trip(spark, codec, library):
    rows = [
        *edge_case_rows(),
        (10, f"a {END_OF_TEXT}'s"),
        (11, END_OF_TEXT[:6]),
        (12, END_OF_TEXT[6:]),
    ]
    encoded_df = codec.encode(
        with_conflicting_columns(documents(spark, rows)).coalesce(1)
    )
    assert_rows(encoded_df, [(row[0], ids_of(library, row[1])) for row in rows])
    assert_rows(codec.decode(encoded_df), [(row[0], row[1] or "") for row in rows])


@settings(deadline=None, max_examples=500)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_arbitrary_text_matches_reference_words_and_ids(codec, library, texts):
    words = split_words(pa.array(texts)).to_pylist()
    expected = [library.pre_tokenizer.pre_tokenize_str(text) for text in texts]
    assert [list(map(len, row)) for row in words] == [
        [len(w) for w, _ in row] for row in expected
    ]
    ids = codec.encode_texts(pa.array(texts))
    assert ids.to_pylist() == [ids_of(library, text) for text in texts]
    assert codec.decode_ids(ids[1:]).to_pylist() == texts[1:]


def test_text_longer_than_block_size_is_fully_encoded(spark, codec, library):
    line = f"{generate_text(1, 2_000)}\n"
    repeats = 700
    docs_df = spark.range(1).select(
        col("id").alias("doc_id"), repeat(lit(line), repeats)
    )
    digest_df = codec.round_trip(docs_df.toDF("doc_id", "text")).select(
        sha2("packed_ids", 256)
    )
    assert_rows(
        digest_df,
        [(sha256(np.array(ids_of(library, line) * repeats, "<u4")).hexdigest(),)],
    )


def test_merges_apply_in_rank_order_from_left_to_right():
    a, b, c, bc, ab, aa, aaaa = range(7)
    merges = Merges(np.array([(b, c, bc), (a, b, ab), (a, a, aa), (aa, aa, aaaa)]))
    words = [[a, b, c], [a] * 7, [a], [b], [a, a, b]]
    starts = np.cumsum([0, *map(len, words[:-1])])
    merged = PairIndex(merges, np.concatenate(words), starts).merge_all()
    assert merged.to_pylist() == [[a, bc], [aaaa, aa, a], [a], [b], [a, ab]]
    with pytest.raises(ValueError, match="later"):
        Merges(np.array([(aa, aa, aaaa), (a, a, aa)]))


def test_added_tokens_can_be_encoded_as_plain_text(codec):
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    tokenizer.encode_special_tokens = True
    ids = codec.encode_texts(pa.array([f"a{END_OF_TEXT}"]), match_added=False)
    assert ids.to_pylist() == [ids_of(tokenizer, f"a{END_OF_TEXT}")]


def test_handles_invalid_ids_and_malformed_utf8(spark, codec, library):
    partial_char_ids = ids_of(library, "🙂")[:1]
    rows = [
        (1, None),
        (2, [None, -7, *ids_of(library, "the end"), 10**6]),
        (3, partial_char_ids),
    ]
    encoded_df = create_df(spark, rows, "doc_id long, token_ids array<int>")
    expected = [(1, ""), (2, "the end"), (3, library.decode(partial_char_ids))]
    assert_rows(codec.decode(encoded_df), expected)

    # Synthetic input containing invalid UTF-8.
    corrupt_df = spark.sql("SELECT 1 AS doc_id, string(x'61ff62') AS text")
    assert_rows(codec.encode(corrupt_df), [(1, ids_of(library, "a�b"))])


def test_load_ignores_truncation_and_rejects_unsupported_tokenizers(library, tmp_path):
    config = json.loads(tokenizer_file().read_bytes()) | {
        "truncation": {"max_length": 2}
    }
    config["model"]["merges"] = [" ".join(pair) for pair in config["model"]["merges"]]
    (tmp_path / "older.json").write_text(json.dumps(config))
    ids = BytePairCodec.load(str(tmp_path / "older.json")).encode_texts(
        pa.array([generate_text(1, 20)])
    )
    assert ids.to_pylist() == [ids_of(library, generate_text(1, 20))]
    with pytest.raises(ValueError, match="normaliser.*end_of_word_suffix"):
        BytePairCodec.load(str(tokenizer_file("word_bpe_49k.json")))
