from collections.abc import Iterable
from itertools import combinations
from random import Random

import numpy as np
from xxhash import xxh64_intdigest

from aislewise.llm import queries, simhash
from tests.compare import assert_rows, rows_of
from tests.llm.corpora import (
    documents,
    split_lowercase_words,
    edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.made_up import create_df


def compute_simhash(text: str | None) -> int:
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints: Iterable[int]) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= 3
    ]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def brute_force_simhash(rows: list[tuple]) -> list[tuple]:
    fingerprints = [compute_simhash(row[1]) for row in rows]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    min_ids = {}
    for row, fingerprint in zip(rows, fingerprints):
        if row[0] is not None:
            min_ids[components[fingerprint]] = min(
                row[0], min_ids.get(components[fingerprint], row[0])
            )
    return [
        (row[0], f"{fingerprint:016x}", min_ids.get(components[fingerprint]))
        for row, fingerprint in zip(rows, fingerprints)
    ]


def test_query_matches_brute_force(spark, medium_dir):
    expected = brute_force_simhash(read_rows(medium_dir, "documents", "doc_id", "text"))
    assert_rows(queries.simhash_components(spark, medium_dir), expected)


def test_handles_edge_cases_and_large_duplicate_clusters(strained):
    rows = [
        *edge_case_rows(),
        (None, "all alone"),
        (9, "oNE"),
        *((i, "a b c d") for i in range(20, 70)),
    ]
    rows += [
        (100 + i, f"{generate_text(7, 1_000)} {generate_text(8, 3 * i)}")
        for i in range(60)
    ]
    expected = brute_force_simhash(rows)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 10
    actual = simhash.find_near_duplicates(
        with_conflicting_columns(documents(strained, rows))
    )
    actual = actual.selectExpr(
        "doc_id", "format_string('%016x', fingerprint)", "component_id"
    )
    assert_rows(actual, expected)


def test_splitting_oversized_buckets_preserves_components(spark):
    rng = Random(1)

    def flip_bits(value: int, positions: range, count: int) -> int:
        value ^= sum(1 << position for position in rng.sample(positions, count))
        return (value + 2**63) % 2**64 - 2**63

    centre = rng.getrandbits(64)
    fingerprints = {
        flip_bits(centre, range(0, 64, 3), rng.randint(0, 10)) for _ in range(900)
    }
    for distance in (3, 4) * 100:
        base = rng.getrandbits(63)
        fingerprints |= {base, flip_bits(base, range(64), distance)}
    fingerprints_df = create_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = rows_of(simhash.find_near_duplicate_edges(fingerprints_df, bucket_size=16))
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )


def test_deduplication_keeps_one_row_per_component(spark):
    rows = edge_case_rows()
    expected_rows = [rows[i] for i in (0, 3, 4, 7, 10, 11, 12, 13)]
    deduplicated = simhash.drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    assert_rows(
        deduplicated, rows_of(with_conflicting_columns(documents(spark, expected_rows)))
    )
