import pytest

import corpus_pipeline
from aislewise.llm import pieces, queries
from aislewise.sources import scratch
from aislewise.sources.scratch import stage
from tests.compare import assert_rows, rows_of
from tests.llm.corpora import (
    write_tables,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

TABLES = ("documents", "embeddings", "labels", "pages")


def test_each_stage_processes_previous_stage_output(spark):
    passage = generate_text(100, 60)
    rows = [
        *edge_case_rows(),
        (20, generate_text(20, 5_000)),
        (21, f"{generate_text(20, 5_000)} more"),
        (22, f"{generate_text(22, 200)} {passage}", "en", "b"),
        (23, f"{generate_text(23, 200)} {passage}", "en", "b"),
        (24, generate_text(24, 200).replace(" ", "### ")),
    ]
    stage_dfs = [with_conflicting_columns(documents(spark, rows))]
    for _, transform in corpus_pipeline.STAGES:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], "")))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    filtered, doc_deduped, passage_deduped, mixed = (
        rows_of(df.select("doc_id", "text")) for df in stage_dfs[1:5]
    )

    assert {4, 5, 6, 7, 24}.isdisjoint(dict(filtered)) and {
        1,
        2,
        20,
        21,
        22,
        23,
    } <= set(dict(filtered))
    assert sorted(doc_id for doc_id, _ in doc_deduped) == [
        -(2**40),
        1,
        3,
        3,
        20,
        22,
        23,
    ]
    assert len(passage_deduped) == len(doc_deduped) and {
        doc_id for doc_id, _ in set(doc_deduped) - set(passage_deduped)
    } == {23}
    assert (
        passage in dict(passage_deduped)[22]
        and passage not in dict(passage_deduped)[23]
    )
    assert mixed.count((23, dict(passage_deduped)[23])) == 3
    assert_rows(pieces.decode_documents(stage_dfs[-1]), mixed)
    scheduled = rows_of(
        corpus_pipeline.mix_sources(spark, stage_dfs[3], "").select("doc_id")
    )
    expected_positions = [
        (position, doc_id) for position, (doc_id,) in enumerate(scheduled)
    ]
    assert_rows(stage_dfs[-1].select("position", "doc_id"), expected_positions)


def test_encode_stage_accepts_in_memory_input(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(7, "a"), (None, None), (3, "")])
    )
    encoded_df = corpus_pipeline.encode(
        spark, docs_df.selectExpr("*", "1 _metadata", "9 position"), ""
    )
    assert_rows(encoded_df.select("position", "doc_id"), [(0, 7), (1, None), (2, 3)])


def test_end_to_end_run_round_trips_and_cleans_up_intermediate_output(spark, small_dir):
    dirs_before = set(scratch._created_dirs)
    encoded_rows = corpus_pipeline.run(spark, small_dir).drop("token_ids").collect()
    assert len(encoded_rows) > 100 and len(scratch._created_dirs - dirs_before) == 1
    assert sorted(row.position for row in encoded_rows) == list(
        range(len(encoded_rows))
    )
    assert all(
        row.round_trip and row.parity is not False and row.n_tokens
        for row in encoded_rows
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, small_dir, tmp_path_factory) -> str:
    empty_tables = {
        name: queries.read_table(spark, small_dir, name).limit(0) for name in TABLES
    }
    return write_tables(tmp_path_factory.mktemp("empty-corpus"), **empty_tables)


@pytest.mark.parametrize(
    "query",
    [
        queries.passage_dedup,
        queries.piece_encoding,
        queries.nearest_neighbours,
        queries.source_mix,
        queries.quality_verdicts,
        queries.toxicity_scores,
        queries.simhash_components,
        queries.archived_pages,
        queries.language_model_scores,
        queries.url_verdicts,
        queries.byte_pair_encoding,
        queries.infilling_examples,
        queries.source_divergence,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
