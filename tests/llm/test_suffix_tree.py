from collections import Counter, defaultdict
from math import log, log10
from random import Random
from zlib import crc32

import pytest

from aislewise.llm import parcels, queries
from aislewise.llm.branches import Branch
from aislewise.llm.suffix_tree import SuffixTree
from aislewise.llm.symbols import RARE
from tests.compare import assert_rows, rows_of
from tests.llm.corpora import (
    documents,
    split_lowercase_words,
    edge_case_rows,
    read_rows,
    with_conflicting_columns,
)


class ReferenceSuffixTree:
    """Pure-Python reference implementation of SuffixTree that processes one token at a time."""

    def __init__(self, texts: list[str | None]) -> None:
        self.counts = Counter(
            token for text in texts for token in [*split_lowercase_words(text), ""]
        )
        self.total = self.counts.total() + len(self.counts) + 1
        self.mass = {w: n + 1 for w, n in self.counts.items() if n >= 5 or w == ""}
        self.mass[None] = self.total - sum(self.mass.values())
        next_counts = defaultdict(Counter)
        for text in texts:
            for _, symbol, contexts in self.steps(text):
                for context in contexts:
                    next_counts[context][symbol] += 1
        self.after = {
            context: counts
            for context, counts in next_counts.items()
            if counts.total() >= 5
        }
        self.sizes = {context: counts.total() for context, counts in self.after.items()}
        informative = [context for context in self.after if self.gain(context) >= 3]
        self.retained = {
            (),
            *(context[i:] for context in informative for i in range(len(context))),
        }

    def steps(self, text: str | None):
        history = ("",)
        for token in [*split_lowercase_words(text), ""]:
            symbol = token if token in self.mass else None
            yield token, symbol, [history[i:] for i in range(len(history))]
            history = (*history, symbol)[-3:]

    def chance(self, context: tuple, symbol: str | None, leave_out: int = 0) -> float:
        if not context:
            return (self.mass[symbol] - leave_out) / (self.total - leave_out)
        count = self.after[context][symbol]
        n_distinct = len(self.after[context]) - (leave_out == count == 1)
        backoff_mass = n_distinct * self.chance(context[1:], symbol, leave_out)
        return (count - leave_out + backoff_mass) / (
            self.sizes[context] - leave_out + n_distinct
        )

    def gain(self, context: tuple) -> float:
        return sum(
            count
            * log(self.chance(context, symbol, 1) / self.chance(context[1:], symbol, 1))
            for symbol, count in self.after[context].items()
        )

    def score(self, text: str | None) -> tuple:
        n_tokens = n_known = unigram_score = score = 0
        for token, symbol, contexts in self.steps(text):
            longest = next(
                (context for context in contexts if context in self.retained), ()
            )
            smoothed_count = self.counts[token] + 1
            n_tokens = n_tokens + 1
            n_known = n_known + (smoothed_count > 1)
            unigram_score = unigram_score + log10(smoothed_count / self.total)
            score += log10(
                self.chance(longest, symbol) * smoothed_count / self.mass[symbol]
            )
        return n_tokens, n_known, unigram_score, score


def get_retained_contexts(tree: SuffixTree) -> set[tuple]:
    """Return the retained contexts as word tuples. None is any rare word; "" marks the start of a text."""
    trunk, width, contexts = tree.trunk, tree.trunk.alphabet.width, {()}
    for row in tree.shards.toArrow().to_pylist():
        if tree.live[row["shard"]]:
            phrases = {
                0: tuple(filter(None, trunk.phrases[trunk.owner(row["shard"])][::-1]))
            }
            if row["shard"] in trunk.branches:
                branch = Branch.of_row(row)
                for state, key in zip(branch.states, branch.spelled):
                    phrases[state] = (key % width, *phrases[key // width])
            contexts |= set(phrases.values())
    vocabulary_rows = rows_of(tree.vocabulary.table.select("symbol", "word"))
    word_by_symbol = {
        symbol: word.decode() for symbol, word in vocabulary_rows if symbol != RARE
    }
    return {tuple(map(word_by_symbol.get, phrase)) for phrase in contexts}


def test_query_matches_brute_force_and_beats_unigrams_on_held_out_texts(
    spark, small_dir
):
    rows = read_rows(small_dir, "documents", "doc_id", "text")
    held_out = {doc_id: crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows}
    reference = ReferenceSuffixTree(
        [text for doc_id, text in rows if not held_out[doc_id]]
    )
    expected = [
        (
            doc_id,
            held_out[doc_id],
            n_tokens,
            n_known,
            reference.counts.total(),
            unigram_score,
            score,
        )
        for doc_id, text in rows
        for n_tokens, n_known, unigram_score, score in [reference.score(text)]
    ]
    assert_rows(queries.language_model_scores(spark, small_dir), expected)
    assert (
        sum(
            score - unigram_score
            for _, is_held_out, *_, unigram_score, score in expected
            if is_held_out
        )
        > 0
    )
    longest = max(reference.retained, key=len)
    assert sum(
        reference.chance(longest, symbol) for symbol in reference.mass
    ) == pytest.approx(1)


def test_prunes_uninformative_contexts_and_scores_with_join_fallback(strained):
    rng = Random(1)
    phrases = ["a x y b", "c x y d", "p q"]
    rows = [
        (i, " ".join(rng.choices(phrases, k=20))) for i in range(100, 160)
    ] + edge_case_rows()
    docs = with_conflicting_columns(documents(strained, rows))
    tree = SuffixTree.fit(docs)
    reference = ReferenceSuffixTree([row[1] for row in rows])
    contexts = get_retained_contexts(tree)
    assert contexts == reference.retained
    assert {("a", "x", "y"), ("x", "y"), ("p",)} <= contexts and (
        "b",
        "p",
    ) not in contexts

    rows.append((200, "never seen x y b"))
    expected = [(row[0], *reference.score(row[1])) for row in rows]
    assert_rows(tree.score(documents(strained, rows)), expected)


@pytest.mark.parametrize("share", [0.02, 1.0])
def test_words_and_contexts_below_min_share_match_reference(strained, share):
    rng = Random(2)
    phrases = [f"a{n} of the b{n}" for n in range(30)] + [
        f"c{n} d e{n}" for n in range(10)
    ]
    rows = [(i, " ".join(rng.choices(phrases, k=8)) + f" once{i}") for i in range(60)]
    tree = SuffixTree.fit(documents(strained, rows), min_share=share)
    reference = ReferenceSuffixTree([text for _, text in rows])
    assert (
        get_retained_contexts(tree)
        == reference.retained
        > {("a1", "of", "the"), ("c1", "d")}
    )
    assert len(tree.trunk.seen) <= 3 / share

    rows += [(100, "a1 of the b1"), (101, "a1 of the b2 unseen"), (102, None)]
    expected = [(doc_id, *reference.score(text)) for doc_id, text in rows]
    assert_rows(tree.score(documents(strained, rows)), expected)


def test_shard_size_is_bounded_on_skewed_corpus(strained, monkeypatch):
    monkeypatch.setattr(parcels, "FAN_OUT", 16)
    rng = Random(3)
    phrases = ["of the same kind"] * 10 + [f"a{n} of b{n % 4} the" for n in range(20)]
    rows = [(i, " ".join(rng.choices(phrases, k=6))) for i in range(90)]
    docs = documents(strained, rows).repartition(3)
    tree, scores = SuffixTree.fit_and_score(docs, docs.doc_id % 3 > 0)
    reference = ReferenceSuffixTree([text for doc_id, text in rows if doc_id % 3])
    assert_rows(scores, [(doc_id, *reference.score(text)) for doc_id, text in rows])
    assert len(tree.trunk.tables) > 16 and (tree.trunk.phrases[:, -1] > 0).any()
    shard_sizes = [
        len(Branch.of_row(row).keys) for row in tree.shards.toArrow().to_pylist()
    ]
    assert max(shard_sizes) <= 2 * tree.trunk.shard_size


def test_handles_multi_chunk_text_and_empty_training_set(spark):
    rows = [(1, "a b c a b d e " * 40_000), (2, "a b d")]
    docs = documents(spark, rows)
    reference = ReferenceSuffixTree([rows[0][1]])
    _, scores = SuffixTree.fit_and_score(docs, docs.doc_id == 1)
    assert_rows(scores, [(doc_id, *reference.score(text)) for doc_id, text in rows])
    _, scores = SuffixTree.fit_and_score(docs, docs.doc_id == 0)
    assert_rows(scores, [(1, 280_001, 0, 0.0, 0.0), (2, 4, 0, 0.0, 0.0)])
