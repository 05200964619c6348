"""Test the JSON Lines review reader against Python's JSON parser. Corrupt lines are synthetic."""

import gzip
import json
from random import Random

from pyspark.sql.types import StructType

from aislewise.sources.dump import unpack_dump
from aislewise.sources.json_lines import (
    describe_fields,
    parse_lines,
    read_lines,
    read_reviews,
)
from aislewise.sources.tables import load_table
from tests.compare import assert_rows, rows_of
from tests.made_up import create_df, make_review, write_json_lines

NULL_FIELDS = (None,) * 5


def parse_in_python(line: str) -> tuple:
    """Parse a JSON line into (malformed, reviewerID, asin, overall, helpful, reviewText)."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        record = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return True, *NULL_FIELDS
    overall = record.get("overall")
    helpful = record.get("helpful")
    has_valid_votes = isinstance(helpful, list) and all(
        vote is None or (type(vote) is int and -(2**63) <= vote < 2**63)
        for vote in helpful
    )
    return (
        False,
        record.get("reviewerID"),
        record.get("asin"),
        float(overall) if type(overall) in (int, float) else None,
        helpful if has_valid_votes else None,
        record.get("reviewText"),
    )


def test_parsing_matches_python_on_mistyped_truncated_and_padded_lines(spark):
    rng = Random(1)
    ratings = [
        "5",
        "4.5",
        "0.1",
        "3e0",
        "-1",
        '"5"',
        '"NaN"',
        "NaN",
        "true",
        "null",
        "[5]",
        "{}",
    ]
    votes = [
        "[1,2]",
        "[]",
        "[null]",
        "[null,3]",
        "[1.0,2]",
        '["1",2]',
        "[[1],2]",
        "[true]",
        "7",
    ]
    votes += [
        '{"0":1}',
        '"[1,2]"',
        f"[{2**63 - 1},{-(2**63)}]",
        f"[{2**63},1]",
        "[1,2,]",
    ]
    texts = ['"plain"', r'"é😀\n\"}"', '"é😀"', '""', "null", '"\t"', r'"\q"', "'x'"]
    suffixes = [""] * 8 + [
        " ",
        "\t",
        "}",
        "]",
        ",",
        ",1",
        ",1]",
        " x",
        "{}",
        ",{}",
        "] {}",
        "// c",
    ]
    lines = []
    for _ in range(4_000):
        fields = [
            '"reviewerID": "u"',
            '"asin": " P "',
            '"Overall": 1',
            '"extra": {"asin": "inner", "overall": 2}',
            f'"overall": {rng.choice(ratings)}',
            f'"helpful": {rng.choice(votes)}',
            f'"reviewText": {rng.choice(texts)}',
        ]
        body = "{" + ", ".join(rng.sample(fields, rng.randint(0, 7))) + "}"
        line = rng.choice(["", "", "", " ", "["]) + body + rng.choice(suffixes)
        lines.append(rng.choice([line, line, line, line[: rng.randrange(len(line))]]))

    parsed_df = parse_lines(
        create_df(spark, [(line,) for line in lines], "line string")
    )
    assert_rows(parsed_df, [(line, *parse_in_python(line)) for line in lines])


def test_skips_blank_lines_and_returns_null_fields_for_malformed_lines(spark, tmp_path):
    valid_review = make_review("u", "p", 4, helpful=[1, 2], reviewText="ok")
    path = write_json_lines(
        tmp_path / "books.json", valid_review, "", "  ", '{"asin": "cut', valid_review
    )
    row = ("books", "u", "p", 4.0, [1, 2], "ok")
    assert_rows(
        read_reviews(spark, {"books": path}), [row, row, ("books", *NULL_FIELDS)]
    )


def test_reads_uri_directory_glob_and_gzip_locations(spark, tmp_path):
    write_json_lines(tmp_path / "many" / "1.json", make_review("u", "p1"))
    write_json_lines(tmp_path / "many" / "2.json", make_review("u", "p2"))
    (tmp_path / "packed.json.gz").write_bytes(gzip.compress(b'{"asin": "p3"}\r\n'))
    locations = {
        "address": (tmp_path / "many" / "1.json").as_uri(),
        "folder": str(tmp_path / "many"),
        "pattern": str(tmp_path / "m*" / "2.*"),
        "gzip": str(tmp_path / "packed.json.gz"),
    }
    assert_rows(
        read_reviews(spark, locations).select("category", "asin"),
        [
            ("address", "p1"),
            ("folder", "p1"),
            ("folder", "p2"),
            ("pattern", "p2"),
            ("gzip", "p3"),
        ],
    )


def test_supports_explicit_and_inferred_schemas(spark, tmp_path):
    record = {"asin": "p", "verified": True, "edition": {"disc count": 2}, "a.b": 1}
    locations = {"a": write_json_lines(tmp_path / "a.json", record, "not JSON")}
    inferred_df = read_reviews(spark, locations, schema=None)
    assert inferred_df.columns == ["category", "a.b", "asin", "edition", "verified"]
    assert_rows(
        inferred_df,
        [("a", 1, "p", {"disc count": 2}, True), ("a", None, None, None, None)],
    )
    explicit_df = read_reviews(spark, locations, StructType.fromDDL("verified boolean"))
    assert_rows(explicit_df, [("a", True), ("a", None)])


def test_schema_inference_handles_field_names_differing_only_by_case(spark, tmp_path):
    record = {
        "asin": "p",
        "ASIN": "q",
        "Category": 1,
        "inner": {"a": 1, "A": 2},
        "overall": 5,
    }
    locations = {
        "a": write_json_lines(tmp_path / "a.json", record, {"overall": 4.5, "ASIN": 7})
    }
    inferred_df = read_reviews(spark, locations, schema=None)
    assert inferred_df.columns == [
        "category",
        "ASIN_",
        "Category_",
        "asin",
        "inner",
        "overall",
    ]
    assert_rows(
        inferred_df,
        [("a", "q", 1, "p", '{"A":2,"a":1}', 5.0), ("a", "7", None, None, None, 4.5)],
    )
    assert read_reviews(spark, {}, schema=None).columns == ["category"]


def test_single_record_can_widen_inferred_field_type(spark, tmp_path):
    path = write_json_lines(
        tmp_path / "a.json",
        '{"whole": 1, "fraction": 1, "exponent": 1, "huge": 1, "mixed": 1, "void": null}',
        '{"whole": -2, "fraction": 1.0, "exponent": 1e2, "huge": 9223372036854775808}',
        '{"mixed": true, "Whole": [], "nested": {"whole": "x"}, "flag": false}',
        '{"whole": "ignored, as the line is cut',
        '[{"whole": "ignored, as the line is no object"}]',
    )
    expected = [
        ("whole", "bigint", 2),
        ("fraction", "double", 2),
        ("exponent", "double", 2),
        ("huge", "double", 2),
        ("mixed", "string", 2),
        ("void", "string", 0),
        ("Whole", "array", 1),
        ("nested", "struct", 1),
        ("flag", "boolean", 1),
    ]
    assert_rows(describe_fields(spark, {"a": path}).drop("category"), expected)


def test_dump_round_trips_through_files(spark, awkward_dir, tmp_path):
    dump_df = load_table(spark, awkward_dir, "review_lines")
    assert_rows(
        read_lines(spark, unpack_dump(dump_df, str(tmp_path))), rows_of(dump_df)
    )
