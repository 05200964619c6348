import re
from collections import Counter, defaultdict
from random import Random

import numpy as np

from aislewise.llm import divergence, queries
from aislewise.llm.divergence import SourceProfiles
from aislewise.llm.pattern_tree import PatternTree
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpora import documents, edge_case_rows, with_conflicting_columns
from tests.made_up import create_df


def smoothed_frequencies(counts: Counter, vocabulary: list[str]) -> dict[str, int]:
    total = sum(counts[term] + 5 for term in vocabulary)
    return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocabulary}


def rank_items(group_key: tuple, scores: dict[str, int]) -> list[tuple]:
    ranked = sorted(scores, key=lambda item: (-scores[item], item.encode()))
    return [
        (*group_key, item, scores[item], rank) for rank, item in enumerate(ranked, 1)
    ]


def assert_matches_brute_force(
    spark, rows: list[tuple], min_documents: int, n: int
) -> None:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        lowered = (text or "").encode().lower().decode()
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    expected_distances, expected_terms = [], []
    for lang, source_counts in term_counts.items():
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        baseline = smoothed_frequencies(
            sum(source_counts.values(), Counter()), vocabulary
        )
        profiles = {
            source: smoothed_frequencies(counts, vocabulary)
            for source, counts in source_counts.items()
        }
        for source, p in profiles.items():
            l1_distances = {
                other: sum(abs(p[t] - q[t]) for t in vocabulary)
                for other, q in profiles.items()
            }
            del l1_distances[source]
            expected_distances += rank_items((lang, source), l1_distances)
            excess = {
                t: p[t] - baseline[t]
                for t in vocabulary
                if source_counts[source][t] and p[t] > baseline[t]
            }
            expected_terms += rank_items((lang, source), excess)[:n]
    actual = SourceProfiles.of(
        with_conflicting_columns(documents(spark, rows)), min_documents
    )
    assert_rows(actual.distances(), expected_distances)
    assert_rows(actual.telling_terms(n), expected_terms)


def test_query_matches_sql(spark, medium_dir):
    result_df = queries.source_divergence(spark, medium_dir)
    assert_matches_sql(result_df, queries.SOURCE_DIVERGENCE_SQL, medium_dir)


def test_handles_edge_cases_empty_groups_and_ties(strained):
    rows = [
        *edge_case_rows(),
        (10, "rare", "ja", "x"),
        (11, "same ｚ 𝐳 Twin_twin9É", "fr", "ｚ"),
        (12, "same ｚ 𝐳 Twin_twin9É", "fr", "𝐳"),
        (13, "same same é", "fr", ""),
        (14, "same é " * 300_000, "fr", None),
    ]
    assert_matches_brute_force(strained, rows, min_documents=2, n=3)


def test_handles_many_sources_with_skew(spark):
    rng = Random(1)
    terms = ["".join(rng.choices("abcdef", k=4)) for _ in range(300)]
    weights = [1 / rank for rank in range(1, 301)]
    rows = [
        (
            i,
            " ".join(rng.choices(terms, weights, k=i % 17)),
            "en",
            f"s{i % 3 and i % 140}",
        )
        for i in range(900)
    ]
    assert_matches_brute_force(spark, rows, min_documents=3, n=50)


def test_counts_in_the_trillions_stay_exact(spark, monkeypatch):
    source_counts = {
        "a": Counter(x=7 * 10**12 + 1, y=3),
        "b": Counter(x=11, y=2 * 10**12),
    }
    totals = source_counts["a"] + source_counts["b"]
    rows = [
        (t, "en", s, counts[t], totals[t], s == "a")
        for s, counts in source_counts.items()
        for t in counts
    ]
    schema = """term string, lang string, source string, count long, language_count long,
        is_first boolean"""
    monkeypatch.setattr(
        divergence, "_kept_counts", lambda *_: create_df(spark, rows, schema)
    )
    actual = SourceProfiles.of(
        documents(spark, [(1, "", "en", "a"), (2, "", "en", "b")])
    )
    p, q = (
        smoothed_frequencies(counts, ["x", "y"]) for counts in source_counts.values()
    )
    assert_rows(
        actual.distances().select("distance"), [(sum(abs(p[t] - q[t]) for t in p),)] * 2
    )


def test_shared_prefix_is_visited_once_with_summed_weight():
    row_weights = {(0, 1, 2): 5, (0, 1, 3): 2, (0, 1): 1, (1, 2): 4, (3,): 9}
    items = np.concatenate(list(row_weights))
    tree = PatternTree.of(
        items, np.array([*map(len, row_weights)]), np.array([*row_weights.values()])
    )
    node_items = items[tree.places]
    visits = [
        (node_items[ancestor], node_items[node], tree.weights[node])
        for lineage in tree.lineages()
        for node, ancestor in zip(*lineage)
    ]
    assert sorted(visits) == [
        (0, 1, 8),
        (0, 2, 5),
        (0, 3, 2),
        (1, 2, 4),
        (1, 2, 5),
        (1, 3, 2),
    ]
