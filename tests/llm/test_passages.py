from hashlib import sha256
from itertools import groupby, pairwise
from os.path import commonprefix
from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from aislewise.llm import key_filter, passages, queries
from aislewise.llm.suffix_array import common_prefix_lengths, suffix_array
from tests.compare import assert_rows, rows_of
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
)


def brute_force(rows: list[tuple], length: int = 100) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda r: (r[0] is None, r[0] or 0)
    ):
        data = (text or "").encode()
        removed = [False] * len(data)
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removed[start : start + length] = [True] * length
            seen.add(window)
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(data)), removed.__getitem__)
            if is_removed
        )
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        deduped = bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
        results[doc_id, text] = (doc_id, len(data), spans, deduped)
    return [results[row[:2]] for row in rows]


@given(
    st.lists(st.sampled_from(b"\x00ab\xff"), min_size=1, max_size=200),
    st.integers(1, 30),
)
def test_suffix_array_is_sorted_with_correct_lcp_lengths(values, depth):
    data = bytes(values)
    text = np.array(values, np.uint8)
    suffixes = suffix_array(text, depth)
    prefixes = [data[start : start + depth] for start in suffixes]
    padded = [prefix.ljust(depth, b"\x00") for prefix in prefixes]
    assert sorted(suffixes) == list(range(len(data))) and padded == sorted(padded)
    expected = [0, *(len(commonprefix(pair)) for pair in pairwise(prefixes))]
    assert common_prefix_lengths(text, suffixes, depth).tolist() == expected


def test_query_matches_brute_force(spark, small_dir):
    expected = [
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped).hexdigest())
        for doc_id, size, spans, deduped in brute_force(
            read_rows(small_dir, "documents", "doc_id", "text")
        )
    ]
    assert_rows(queries.passage_dedup(spark, small_dir), expected)


def test_handles_edge_cases_and_match_boundaries(strained):
    shared_passage = generate_text(20, 40).encode("ascii", "ignore").decode()[:100]
    rows = [
        *edge_case_rows(),
        (10, f"<{shared_passage}>"),
        (11, f"[{shared_passage[:99]}]"),
        (12, f"({shared_passage})"),
        (13, generate_text(21, 30) + shared_passage[:50]),
        (14, shared_passage[50:] + generate_text(22, 30)),
        (15, generate_text(9, 30_000)[3_000:13_000]),
    ]
    docs_df = with_conflicting_columns(documents(strained, rows))
    assert_rows(passages.find_repeated_passages(docs_df), brute_force(rows))


def test_frequent_passages_are_split_across_shards_without_losing_matches(
    spark, monkeypatch
):
    rng = Random(1)
    rows = [
        (
            i,
            f"{generate_text(i, 3)} {generate_text(0, 8)} {generate_text(-i - 1000, 3)}",
        )
        for i in range(1, 200)
    ]
    rows += [(i, generate_text(1, 15)) for i in range(200, 400)]
    rows += [(i, "".join(rng.choices("ab", k=400))) for i in range(400, 430)]
    original_shards = passages._shards
    max_shard_sizes = []

    def spy_shards(*args):
        shards_df = original_shards(*args)
        sizes_df = shards_df.groupBy("shard").agg(F.sum(F.length("data")).alias("size"))
        max_shard_sizes.append(sizes_df.agg(F.max("size")).first()[0])
        return shards_df

    monkeypatch.setattr(passages, "_shards", spy_shards)
    result_df = passages.find_repeated_passages(
        documents(spark, rows), length=18, shard_bytes=2_000
    )
    assert_rows(result_df, brute_force(rows, 18))
    assert len(max_shard_sizes) > 1 and max(max_shard_sizes) < 4_000


def test_text_without_duplicates_is_not_shuffled(strained, monkeypatch):
    rows = [(i, generate_text(i, 100)) for i in range(1_000)] + [
        (1_000, f"again {generate_text(5, 100)}")
    ]
    docs_df = documents(strained, rows)
    join_input_counts = []
    original_join = type(docs_df).join

    def spy_join(left, right, *args):
        join_input_counts.extend(
            side.count() for side in (left, right) if {"data", "row"} & {*side.columns}
        )
        return original_join(left, right, *args)

    monkeypatch.setattr(type(docs_df), "join", spy_join)
    deduped_df = passages.remove_repeated_passages(docs_df)
    assert_rows(deduped_df.select("doc_id", "text"), [*rows[:-1], (1_000, "again ")])
    assert len(join_input_counts) == 2 and max(join_input_counts) < 20


def test_saturated_filter_has_more_false_positives_but_no_false_negatives(
    spark, monkeypatch
):
    keys_df = spark.range(0, 20_000, 10)
    probe_df = spark.range(20_000)
    match_counts = []
    for max_bytes in (2**20, 2**10, 2**4):
        monkeypatch.setattr(key_filter, "MAX_FILTER_BYTES", max_bytes)
        matched_df = probe_df.filter(key_filter.may_match(keys_df))
        match_counts.append(
            matched_df.agg(count_if(col("id") % 10 == 0), count("*")).first()
        )
    assert [true_positives for true_positives, _ in match_counts] == [2_000] * 3
    assert (
        match_counts[0][1] < 2_200 < match_counts[1][1] < match_counts[2][1] == 20_000
    )


def test_passage_removal_preserves_schema_and_valid_utf8(spark):
    shared_passage = generate_text(1, 40)
    rows = [
        (1, f"{shared_passage}é"),
        (2, f"x{shared_passage}èy"),
        (3, shared_passage),
        (4, None),
        (None, "short"),
    ]
    deduped_df = passages.remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows))
    )
    expected_df = documents(spark, [rows[0], (2, "xy"), (3, ""), *rows[3:]])
    expected_df = with_conflicting_columns(
        expected_df.withColumn("n_chars", F.length("text").cast("long"))
    )
    assert deduped_df.dtypes == expected_df.dtypes
    assert_rows(deduped_df, rows_of(expected_df))
