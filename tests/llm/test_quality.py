from collections import defaultdict
from math import sqrt

import numpy as np
import pytest

from aislewise.llm import quality, queries
from tests.compare import assert_rows, rows_of
from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def exact_tail_quantiles(values: dict[tuple, list[float]]) -> dict[tuple, np.ndarray]:
    """Compute the tail quantiles of each (lang, source) from raw values instead of sketches."""

    def smoothed_quantiles(
        sample: list[float], prior: np.ndarray, probs: np.ndarray
    ) -> np.ndarray:
        weights = [30] * len(sample) + [max(30 - len(sample), 0)] * len(prior)
        order = np.argsort([*sample, *prior])
        ranks = np.cumsum(np.array(weights)[order])
        return np.array([*sample, *prior])[order][
            np.searchsorted(ranks, probs * ranks[-1])
        ]

    grid_probs = (np.arange(30) + 0.5) / 30
    tail_probs = np.array([0.15, 1 - 0.15])
    corpus_quantiles = smoothed_quantiles(sum(values.values(), []), [], grid_probs)
    result = {}
    for group, group_values in values.items():
        lang_values = [
            value for other in values if other[0] == group[0] for value in values[other]
        ]
        result[group] = smoothed_quantiles(
            group_values,
            smoothed_quantiles(lang_values, corpus_quantiles, grid_probs),
            tail_probs,
        )
    return result


def brute_force_passing_ids(signals: list[dict], relative_error: float) -> set[int]:
    """Return the IDs that pass when each quantile is shifted outwards (inwards if the error is negative)."""
    groups = defaultdict(list)
    for row in signals:
        if not row["base_failed"]:
            groups[row["lang"], row["source"]].append(row)
    lengths = exact_tail_quantiles(
        {key: [row["n_words"] for row in rows] for key, rows in groups.items()}
    )
    passing_ids = {row["doc_id"] for rows in groups.values() for row in rows}
    for _, numerator, denominator, unit, two_sided in quality.RULES:
        tails = exact_tail_quantiles(
            {
                key: [r[numerator] / r[denominator] for r in group_rows]
                for key, group_rows in groups.items()
            }
        )
        for key, rows in groups.items():
            lower, upper = tails[key] * [1 - relative_error, 1 + relative_error]
            margin = 4 * max(
                upper - lower, unit / (lengths[key][1] * (1 - relative_error))
            )
            for row in rows:
                sqrt_count = sqrt(row[numerator] / unit)
                too_high = (
                    unit * max(sqrt_count - 2, 0) ** 2
                    > (upper + margin) * row[denominator]
                )
                too_low = (
                    unit * (sqrt_count + 2) ** 2 < (lower - margin) * row[denominator]
                )
                if too_high or two_sided and too_low:
                    passing_ids.discard(row["doc_id"])
    return passing_ids


def test_signals_match_hand_computed_values(spark):
    numbers = " ".join(f"{n:02}" for n in range(40))
    cases = [
        ("a b c d e", 5, 5, 0, 0, 0, True),
        ("a a a a a a", 6, 6, 0, 0, 6, True),
        ("x\n \nx\n \nx \nx", 4, 4, 0, 2, 0, True),
        ("#* $% &| <> 🙂é a\u00a0b c d e f", 10, 17, 8, 0, 0, False),
        (f"a b c d e {numbers} a\tb c\nd  e", 50, 90, 0, 0, 10, False),
        (f"a b c d e {numbers[3:]} a b c d e", 49, 88, 0, 0, 10, True),
        (None, 0, 0, 0, 0, 0, True),
    ]
    docs = documents(spark, [(i, case[0]) for i, case in enumerate(cases)])
    expected = [(i, *case[1:]) for i, case in enumerate(cases)]
    assert_rows(quality.quality_signals(docs).select("doc_id", *BASE_COLUMNS), expected)


def test_query_matches_sql_and_agrees_with_labels(spark, medium_dir):
    verdicts = queries.quality_verdicts(spark, medium_dir)
    expected = corpora.run_duckdb_query(
        queries.QUALITY_SIGNALS_SQL, medium_dir, "documents"
    )
    assert_rows(verdicts.select("doc_id", *BASE_COLUMNS), expected)

    labelled = verdicts.join(queries.read_table(spark, medium_dir, "labels"), "doc_id")
    outcomes = rows_of(labelled.filter("NOT base_failed").select("quality", "kept"))
    assert np.mean([kept for is_good, kept in outcomes if is_good]) > 0.99
    assert np.mean([kept for is_good, kept in outcomes if not is_good]) < 0.1


def test_verdicts_match_exact_quantiles_within_sketch_error(spark, medium_dir):
    verdicts = quality.evaluate_quality(
        queries.read_table(spark, medium_dir, "documents")
    )
    rows = verdicts.toArrow().to_pylist()
    strict, lenient = (
        brute_force_passing_ids(rows, sign * quality.SKETCH_ERROR) for sign in (-1, 1)
    )
    assert strict <= {row["doc_id"] for row in rows if row["kept"]} <= lenient
    assert len(lenient - strict) <= len(rows) // 500


def test_sparse_signals_use_per_group_thresholds(spark):
    def with_symbols(seed: int) -> str:
        return generate_text(seed, 150).replace("\n", " # $ ")

    def with_duplicate_lines(seed: int, copies: int) -> str:
        return generate_text(seed, 22 * 12).replace("\n", "\nrefrain\n", copies)

    generators = {"plain": lambda i: generate_text(i, 150), "code": with_symbols}
    generators["songs"] = lambda i: with_duplicate_lines(i, 8 + i % 6)
    rows = [
        (i, generate(i), "en", source)
        for source, generate in generators.items()
        for i in range(40)
    ]
    probes = [
        with_symbols(100),
        with_duplicate_lines(101, 13),
        with_duplicate_lines(102, 3),
    ]
    rows += [
        (i, text, "en", source)
        for source in generators
        for i, text in enumerate(probes, 100)
    ]
    # A group one document below the minimum size still gets its thresholds mostly from its own sketch.
    rows += [(i, with_symbols(i), "de", "small") for i in range(28)]
    rows.append((101, probes[1], "de", "small"))
    verdicts = quality.evaluate_quality(documents(spark, rows))
    assert_rows(
        verdicts.filter("NOT kept").select("doc_id", "source", "broken"),
        [
            (100, "plain", ["symbols"]),
            (100, "songs", ["symbols"]),
            (101, "plain", ["duplicate_lines"]),
            (101, "code", ["duplicate_lines"]),
            (101, "small", ["duplicate_lines"]),
        ],
    )
    thresholds = quality.group_thresholds(quality.sketch_signals(verdicts))
    cutoffs = dict(rows_of(thresholds.select("source", "fences.symbols.high")))
    assert cutoffs["songs"] < cutoffs["plain"] < 0.03 < 0.14 < cutoffs["code"]


def test_thresholds_are_per_group_and_small_groups_fall_back_to_language(strained):
    long_words = generate_text(0, 150, letters=12)
    short_words = generate_text(0, 150)
    rows = [(i, generate_text(i, 150), "en", "a") for i in range(100)]
    rows += [
        (i, generate_text(i, 150, letters=12), "de", None) for i in range(100, 130)
    ]
    rows += [
        (200, long_words, "en", "a"),
        (201, long_words, "de", None),
        (202, short_words, "de", None),
        (203, long_words, "de", "tiny"),
        (204, short_words, "de", "tiny"),
        (205, short_words.upper(), "xx", "tiny"),
        (206, f"{short_words} R&D", "en", "a"),
        (207, short_words.replace(" ", " | "), "en", "a"),
    ]
    verdicts = quality.evaluate_quality(documents(strained, rows)).filter("NOT kept")
    rejected = dict(rows_of(verdicts.select("doc_id", "broken")))
    assert "symbols" in rejected.pop(207) and rejected.pop(205) == ["capitals"]
    assert rejected == dict.fromkeys([200, 202, 204], ["word_length"])


def test_merged_sketches_give_quartiles_across_batches(spark):
    texts = [generate_text(i, 20, letters=3 + i % 9) for i in range(120)]
    signals = quality.quality_signals(documents(spark, enumerate(texts)))
    first, second = (
        quality.sketch_signals(signals.filter(f"doc_id {op} 25")) for op in ("<", ">=")
    )
    quartiles = quality.group_quantiles(
        first.union(second), quality.QualityPolicy(tail=0.25)
    )
    actual = quartiles.filter("rule = 'word_length'").first()
    lengths = [np.mean([len(word) for word in text.split()]) for text in texts]
    expected = np.quantile(lengths, [0.25, 0.75], method="inverted_cdf")
    assert [actual.lower, actual.upper] == pytest.approx(
        expected, rel=quality.SKETCH_ERROR
    )


def test_filter_returns_passing_edge_case_rows_unchanged(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    expected_df = with_conflicting_columns(
        documents(spark, [*edge_case_rows()[:6], edge_case_rows()[-2]])
    )
    assert_rows(quality.filter_by_quality(docs), rows_of(expected_df))
