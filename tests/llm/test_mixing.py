from bisect import bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate, islice
from math import isqrt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when
from xxhash import xxh64_intdigest

from aislewise.llm import mixing, queries
from tests.compare import assert_rows, rows_of
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
    split_words,
)

PLAN_COLUMNS = [
    "doc_id",
    "size",
    "source_size",
    "target",
    "taken",
    "source",
    "first_slot",
    "last_slot",
]


def sizes_by_source(rows: list[tuple]) -> Counter:
    sizes = Counter()
    for text, source in rows:
        sizes[source] += len(split_words(text))
    return sizes


def redistribute_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sources)}
    targets = {}
    while True:
        rate = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * rate > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * rate for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def spark_hash(*parts: bytes) -> int:
    digest = 42
    for part in parts:
        digest = xxh64_intdigest(part, digest)
    return digest


def shuffle_key(doc_id: int | None, text: str) -> int:
    parts = [] if doc_id is None else [doc_id.to_bytes(8, "little", signed=True)]
    return (
        spark_hash(bytes(4), spark_hash(*parts, text.encode()).to_bytes(8, "little"))
        ^ 2**63
    )


def reference_mix(
    rows: list[tuple], block_words: int
) -> tuple[list[tuple], list[tuple]]:
    """Return each (id, text, source) row's plan and the scheduled (id, word count) per document epoch."""
    sizes = sizes_by_source([row[1:] for row in rows])
    targets = redistribute_targets(sizes)
    sources = sorted(targets, key=lambda source: (source is not None, source))
    cum_targets = list(accumulate(int(targets[source] + 0.5) for source in sources))
    shuffled = sorted(
        range(len(rows)), key=lambda i: shuffle_key(rows[i][0], rows[i][1] or "")
    )
    word_streams = {}
    for source in sources:
        row_indices = [
            i for i in shuffled if rows[i][2] == source for _ in split_words(rows[i][1])
        ]
        word_streams[source] = iter(
            [(i, epoch) for epoch in range(3) for i in row_indices]
        )

    golden_fraction = (isqrt(5 * 10**60) - 10**30) // 2
    slots_by_row = defaultdict(list)
    epoch_word_counts = Counter()
    for slot in range((cum_targets[-1] + block_words // 2) // block_words):
        slot_source = sources[
            bisect_right(
                cum_targets, slot * golden_fraction % 10**30 * cum_targets[-1] // 10**30
            )
        ]
        for i, epoch in islice(word_streams[slot_source], block_words):
            slots_by_row[i].append(slot)
            epoch_word_counts[i, epoch] += 1
    plan = [
        (
            doc_id,
            len(split_words(text)),
            sizes[source],
            float(targets[source]),
            len(slots),
            source,
        )
        + (min(slots, default=None), max(slots, default=None))
        for i, (doc_id, text, source) in enumerate(rows)
        for slots in [slots_by_row[i]]
    ]
    return plan, [
        (rows[i][0], n_words) for (i, _), n_words in epoch_word_counts.items()
    ]


def test_query_matches_reference_regardless_of_partitioning(spark, strained, small_dir):
    rows = read_rows(small_dir, "documents", "doc_id", "text", "source")
    targets = redistribute_targets(sizes_by_source([row[1:] for row in rows]))
    plan, _ = reference_mix(rows, max(int(min(targets.values())) // 1024, 1))
    assert_rows(queries.source_mix(spark, small_dir), plan)
    assert_rows(queries.source_mix(strained, small_dir), plan)
    assert all(taken <= 3 * size for _, size, _, _, taken, *_ in plan)
    for source, target in targets.items():
        assert sum(row[4] for row in plan if row[5] == source) == pytest.approx(
            target, rel=0.005
        )


@pytest.mark.parametrize("block_words", [None, 50])
def test_edge_cases_materialize_with_exact_word_counts_in_slot_order(
    spark, block_words
):
    docs_df = with_conflicting_columns(documents(spark, edge_case_rows()))
    mix = mixing.mix_sources(
        docs_df, mixing.round_robin_weights([1, 2, 3]), block_words=block_words
    )
    rows = [(doc_id, text, source) for doc_id, text, _, source in edge_case_rows()]
    plan, expected_word_counts = reference_mix(rows, mix.block_words)
    assert_rows(mix.documents.select(*PLAN_COLUMNS), plan)

    mixed_df = mixing.materialize_mix(docs_df, mix)
    assert mixed_df.dtypes == docs_df.dtypes
    mixed_rows = rows_of(mixed_df.select("doc_id", "text", "n_chars"))
    assert all(len(text) == n_chars for _, text, n_chars in mixed_rows)
    assert [
        (doc_id, len(split_words(text))) for doc_id, text, _ in mixed_rows
    ] == expected_word_counts


def test_sampling_sequence_determines_selected_documents(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_GOLDEN_FRACTION", Decimal("0.5"))
    docs_df = documents(
        spark, [(i, generate_text(i, 10), "en", "abc"[i % 3]) for i in range(60)]
    )
    mix = mixing.mix_sources(docs_df, mixing.round_robin_weights([1, 2, 3]))
    assert_rows(
        mix.documents.groupBy("source").sum("taken"), [("a", 300), ("b", 0), ("c", 300)]
    )


def test_blocks_are_full_and_every_prefix_matches_source_weights(spark):
    rows = [(i, generate_text(i, 5 + i % 40), "en", "abc"[i % 3]) for i in range(600)]
    weight = mixing.round_robin_weights([1, 2, 5])
    segments_df = mixing.mix_sources(
        documents(spark, rows), weight, block_words=16
    ).pieces
    slots = segments_df.groupBy("slot", "source").agg(
        F.sum("words"), F.max(expr("offset + words"))
    )
    slots = sorted(rows_of(slots))
    assert len({slot for slot, *_ in slots}) == len(slots) > 900
    assert all(words == end for *_, words, end in slots)
    assert sum(words != 16 for *_, words, _ in slots) <= 3
    for source, share in {"a": 1 / 8, "b": 2 / 8, "c": 5 / 8}.items():
        running_counts = accumulate(slot[1] == source for slot in slots)
        assert (
            max(abs(count - share * n) for n, count in enumerate(running_counts, 1)) < 4
        )


def test_skips_unweighted_sources_and_respects_max_epochs(spark):
    docs_df = documents(spark, [(1, "a b", "en", "x"), (2, "c d e", "en", "y")])
    mix = mixing.mix_sources(
        docs_df, when(col("source") == "x", 1), share=10, max_epochs=2
    )
    assert_rows(
        mix.documents.select("doc_id", "target", "taken"), [(1, 4.0, 4), (2, 0.0, 0)]
    )
