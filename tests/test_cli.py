"""End-to-end CLI tests covering argument parsing, printed output and written files."""

import pytest

from aislewise.cli import main
from tests.made_up import make_review, table, write_json_lines, write_tables


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a command with a per-test output directory and return its stdout with spaces removed."""

    def run_command(*arguments):
        main([*map(str, arguments), "--output", str(tmp_path / "out")])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.mark.parametrize(
    ("command", "row"),
    [
        (["study"], "|films|1|1|0|0|NULL|NULL|true|"),
        (["study", "--more-than", "1"], "|films|1|1|1|1|100.0|2.0|true|"),
        (["report"], "|films|rating_count|4.0|1.0|"),
        (["load"], "|films|repeat|1|NULL|"),
        (["watch"], "|films|2|0|1|1|"),
    ],
)
def test_commands_on_review_files(run, tmp_path, command, row):
    review = make_review("u", "p", 4, helpful=[1, 2], reviewText="two words")
    write_json_lines(tmp_path / "films" / "1.json", review, review)
    assert row in run(*command, f"films={tmp_path / 'films'}")


@pytest.mark.parametrize(
    ("command", "first", "second"),
    [
        ("merge", "|a|inserted|1|", "|a|updated|1|"),
        ("totals", "|2|0|0|3.0|", "|2|0|0|2.0|"),
    ],
)
def test_incremental_runs_require_only_new_feed(
    spark, run, tmp_path, command, first, second
):
    write_tables(
        tmp_path,
        reviews=[make_review("u", "p", 5)],
        review_feed=[make_review("v", "p", 1)],
    )
    assert first in run(command, tmp_path)
    update_df = table(spark, "review_feed", [make_review("u", "p", 3)])
    update_df.write.parquet(str(tmp_path / "next" / "review_feed.parquet"))
    assert second in run(command, tmp_path / "next")


def test_follow_processes_new_feed_files(spark, run, tmp_path):
    def append_reviews(table_name, *reviewers):
        df = table(
            spark, table_name, [make_review(reviewer, "p") for reviewer in reviewers]
        )
        df.write.mode("append").parquet(str(tmp_path / f"{table_name}.parquet"))

    append_reviews("reviews", "u")
    append_reviews("review_feed", "u", "v")
    assert "|a|2025-01-01|1|2|" in run("follow", "new-reviewers", tmp_path)
    append_reviews("review_feed", "v", "w")
    assert "|a|2025-01-01|2|3|" in run("follow", "new-reviewers", tmp_path)


def test_query_writes_all_rows_regardless_of_show_limit(spark, run, tmp_path):
    write_tables(tmp_path, reviews=[make_review("u", f"p{n}") for n in range(5)])
    assert "showingtop1row" in run("query", "with_row_index", tmp_path, "--show", 1)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert "market size" in descriptions["category_scorecard"]


@pytest.mark.parametrize("arguments", [["no-address"], ["a=one", "a=two"]])
def test_rejects_invalid_input_locations(run, arguments):
    with pytest.raises(SystemExit):
        run("study", *arguments)
