import re
from hashlib import sha256

import numpy as np
import pytest

from aislewise.llm import infilling, queries
from aislewise.llm.boundaries import (
    CHUNK_SIZE,
    ArrayContainer,
    BitmapContainer,
    BoundarySet,
    RunContainer,
)
from tests.compare import assert_matches_sql, assert_rows, get_query_plan
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

PATTERNS = {
    "character": r"(?s).",
    "word": r"(?a)\S+\s*|\s+",
    "line": r"[^\n]*\n|[^\n]+",
}


def brute_force(doc_id: int | None, text: str | None, unit: str) -> tuple:
    text = text or ""
    units = re.findall(PATTERNS[unit], text)
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if draws[3] % 100 < 20:
        fim_format = "spm"
        output = f"<S>{suffix}<P>{prefix}<M>{middle}"
    else:
        fim_format = "psm"
        output = f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), fim_format, len(prefix), len(middle), output, text


def test_rank_and_select_match_reference_for_all_container_types():
    rng = np.random.default_rng(1)
    densities = [0.01, 0.5, 0.999, 0, 1, 0.1, 0.95]
    mask = np.concatenate([rng.random(CHUNK_SIZE) < density for density in densities])[
        :-77
    ]
    mask[2 * CHUNK_SIZE : 2 * CHUNK_SIZE + 9] = mask[CHUNK_SIZE : CHUNK_SIZE + 200] = (
        False
    )
    boundaries = BoundarySet.of(mask)
    positions = np.flatnonzero(mask)
    expected_types = [
        ArrayContainer,
        BitmapContainer,
        RunContainer,
        ArrayContainer,
        RunContainer,
    ]
    assert list(map(type, boundaries.containers[:5])) == expected_types
    assert (boundaries.select(np.arange(len(positions))[::-1]) == positions[::-1]).all()
    assert (boundaries.rank(np.arange(len(mask))) == np.cumsum(mask) - mask).all()


def test_query_matches_sql_without_shuffle(spark, medium_dir):
    examples_df = queries.infilling_examples(spark, medium_dir)
    assert_matches_sql(examples_df, queries.INFILLING_EXAMPLES_SQL, medium_dir)
    assert (
        "Exchange" not in get_query_plan(examples_df)
        and get_query_plan(examples_df).count("find_cuts(") == 1
    )


@pytest.mark.parametrize("unit", infilling.UNITS)
def test_edge_cases_match_brute_force_and_round_trip(spark, unit):
    rows = [row[:2] for row in edge_case_rows()]
    rows += [(10, "a <P> b"), (11, "<S>"), (12, "a<M>"), (13, "日本語 🙂é\n" * 200_000)]
    rows += [(i, "<<SP>><M<P S>"[i % 5 :]) for i in range(100, 200)]
    rows += [(i, generate_text(i, i % 30)) for i in range(200, 300)]
    result_df = infilling.fill_in_middle(
        with_conflicting_columns(documents(spark, rows)), unit=unit
    )
    expected = [brute_force(*row, unit) for row in rows]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert_rows(
        result_df.withColumn("text", infilling.restore_original_text()), expected
    )


def test_supports_custom_sentinels_and_rates(spark):
    sentinels = infilling.Sentinels("«pre»", "«suf»", "«mid»")
    docs_df = documents(spark, [(i, "keeps <P> and «") for i in range(20)])
    result_df = infilling.fill_in_middle(
        docs_df, percent=100, spm_percent=100, seed=7, sentinels=sentinels
    )
    result_df = result_df.select(
        result_df.output.startswith("«suf»"),
        infilling.restore_original_text(sentinels=sentinels),
    )
    assert_rows(result_df, [(True, "keeps <P> and «")] * 20)


@pytest.mark.parametrize("prefix", ["", "<S>", "##", "x<", "<M>x"])
def test_rejects_ambiguous_sentinels(prefix):
    with pytest.raises(ValueError, match="overlap"):
        infilling.Sentinels(prefix)
