"""Test that processing a text in chunks gives the same results as processing it whole."""

import re
from collections import Counter
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    explode,
    flatten,
    format_string,
    lit,
    sequence,
    split,
    transform,
)

from aislewise.llm import quality, simhash, text
from tests.compare import assert_rows, get_query_plan
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_simhash import compute_simhash

SIGNALS = """n_words word_chars n_symbols n_capitals n_stutters n_lines n_dup_lines
    n_repeat_words""".split()


@pytest.fixture
def rows(monkeypatch: pytest.MonkeyPatch) -> list[tuple]:
    """Return repetitive synthetic texts and shrink the chunk size to force many chunk boundaries."""
    monkeypatch.setattr(text, "STRETCH_CHARS", 7)
    rng = Random(1)
    fragments = [
        "a ",
        "a ",
        "B\n",
        "B\n",
        "é🙂 ",
        "#",
        " " * 9,
        "\n\n",
        "Überlangeswort\t",
    ]
    texts = ["".join(rng.choices(fragments[: 3 + n % 7], k=n)) for n in range(150)]
    texts += [
        " " * 30,
        f"{' ' * 30}a b",
        f"{' ' * 30}a b{' ' * 30}c",
        f"a{' ' * 30}b{' ' * 30}",
    ]
    return [*(row[:2] for row in edge_case_rows()), *enumerate(texts, 100)]


def compute_signals(body: str | None) -> tuple:
    words = split_words(body)
    lines = [line for line in (body or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    chars = "".join(words)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    return (
        len(words),
        len(chars),
        sum(char in "#*$%&|<>" for char in chars),
        sum(map(str.isupper, chars)),
        sum(prev_word == word for prev_word, word in pairwise(words)),
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_chunks_cover_text_without_splitting_words_or_lines(spark, rows):
    chunks = text.split_word_chunks("text")["own"]
    lines = flatten(
        transform(text.split_line_chunks("text"), lambda chunk: split(chunk, "\n"))
    )
    result_df = documents(spark, rows).select(
        array_join(chunks, ""), text.word_count("text"), array_remove(lines, "")
    )
    bodies = [body or "" for _, body in rows]
    assert_rows(
        result_df, [(b, len(split_words(b)), re.findall("[^\n]+", b)) for b in bodies]
    )


def test_first_words_truncates_at_any_word_boundary(spark, rows):
    counts = explode(sequence(lit(1), text.word_count("text"))).alias("count")
    rows = [row for row in rows if 0 < len(split_words(row[1])) < 40]
    input_df = documents(spark, rows).select("text", counts)
    expected = [
        (body[: word.end()],)
        for _, body in rows
        for word in re.finditer(text.WORD, body)
    ]
    assert_rows(input_df.select(text.first_words("text", col("count"))), expected)


def test_shingles_spanning_chunk_boundaries_are_counted_once(spark, rows):
    result_df = simhash.compute_fingerprints(documents(spark, rows))
    expected = [(doc_id, f"{compute_simhash(body):016x}") for doc_id, body in rows]
    assert_rows(
        result_df.select("doc_id", format_string("%016x", "fingerprint")), expected
    )


@pytest.mark.parametrize("bytes_in_one_row", [0, quality.MAX_SINGLE_ROW_BYTES])
def test_quality_signals_match_for_single_row_and_multi_row_paths(
    spark, rows, bytes_in_one_row
):
    docs_df = with_conflicting_columns(documents(spark, rows))
    result_df = quality.quality_signals(docs_df, bytes_in_one_row=bytes_in_one_row)
    assert_rows(
        result_df.select("doc_id", *SIGNALS),
        [(i, *compute_signals(body)) for i, body in rows],
    )
    assert "Exchange" not in get_query_plan(result_df)


def test_counts_passage_repeated_megabytes_apart(spark):
    body = f"{generate_text(1, 50)}\n{generate_text(2, 120_000, letters=33)}\n{generate_text(1, 50)}"
    assert len(body.encode()) > quality.MAX_SINGLE_ROW_BYTES
    result_df = quality.evaluate_quality(documents(spark, [(1, body)]))
    assert compute_signals(body)[-2:] == (5, 100)
    assert_rows(result_df.select(*SIGNALS, "kept"), [(*compute_signals(body), True)])
