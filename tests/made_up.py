"""Review test data and helpers. All names, texts and malformed lines are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aislewise.schema import REVIEW_KEY, TABLE_SCHEMAS

SECONDS_PER_DAY = 86_400
NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)
NEW_YEAR_SECONDS = int(NEW_YEAR.timestamp())


def words(count: int) -> str:
    return " ".join(["w"] * count)


def epoch_seconds(year: int, month: int = 1, day: int = 1) -> int:
    return int(datetime(year, month, day, tzinfo=UTC).timestamp())


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _to_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build one of the four tables in Arrow. Rows default to sequential IDs and category 'a'."""
    schema = TABLE_SCHEMAS[name]
    defaults = {"category": "a", "received_at": NEW_YEAR, "read_at": NEW_YEAR}
    records = [
        {schema.names[0]: row_id, **defaults, **row}
        for row_id, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write each table to `folder` as Parquet and return its path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_review(
    reviewer: str | None, product: str | None, overall: float | None = 5.0, **fields
) -> dict:
    return {"reviewerID": reviewer, "asin": product, "overall": overall, **fields}


def write_json_lines(path: Path, *lines: dict | str) -> str:
    """Write a JSON Lines file, serializing dicts and writing strings verbatim."""
    path.parent.mkdir(parents=True, exist_ok=True)
    texts = [line if isinstance(line, str) else json.dumps(line) for line in lines]
    path.write_text("".join(f"{text}\n" for text in texts), encoding="utf-8")
    return str(path)


_CATEGORIES = ["a"] * 6 + ["A", "A", "b/c *?", "b/c *?", "", "é"]
_REVIEWERS = [None, "", "u1 ", "U1", "p1", "😀", "Ａ", *[f"u{n}" for n in range(14)]]
_PRODUCTS = [None, "", "p1 ", "P1", "u1", "😀", "Ａ", *[f"p{n}" for n in range(22)]]
_RATINGS = [None, -1.0, 0.0, 1.0, 2.0, 3.0, 3.5, 4.0, 4.1, 5.0, 5.0, 5.0, 10.0]
_EDGE_CASE_VOTES = [
    None,
    [],
    [3],
    [None, 12],
    [4, None],
    [5, 12, 7],
    [-2, 20],
    [3, -4],
    [30, 11],
    [2, 0],
]
_TEXTS = [
    None,
    "",
    "   ",
    "\t\n",
    " leading",
    "Trailing \x0b\f\r",
    "double  space",
    "no\xa0break wide gap",
    "ÉLÉGANT, ОЧЕНЬ 👍",
    "great Great GREAT!",
    "dull and <br /> bad",
    *map(words, (100, 101, 200, 201, 300, 301, 1800, 1801)),
]
_TIMESTAMPS = [
    None,
    0,
    1,
    SECONDS_PER_DAY,
    epoch_seconds(2022) - 1,
    epoch_seconds(2023),
    epoch_seconds(2024, 2, 29),
    epoch_seconds(2099),
]
_MALFORMED_LINES = [
    "",
    " \t",
    "# not JSON",
    "null",
    "17",
    '"text"',
    "[]",
    "{}",
    '[{"reviewerID": "u1", "asin": "p1"}]',
    '{"reviewerID": "u1", "asin": "p1"} and more',
    '{"reviewerID": "u1"}{"asin": "p1"}',
    "{'reviewerID': 'u1'}",
    '{"ReviewerID": "u1", "ASIN": "p1", "a.b": 1, "verified": "yes", "nothing": null}',
    '{"reviewerID": "u1", "asin": "p2", "overall": "5", "helpful": [1, 2]}',
    '{"reviewerID": "u1", "asin": "p3", "overall": true, "helpful": "1 of 2"}',
    '{"helpful": [1.5, 20], "reviewerID": "u1", "asin": "p4", "overall": 4}',
    '{"helpful": [[1], {"n": 2}], "reviewerID": "u1", "asin": "p5", "overall": 4e0}',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate small versions of all four tables with ties, duplicates, hot keys, nulls and boundary values."""
    rng = Random(seed)

    def random_review() -> dict:
        total_votes = rng.choice([0, 1, 5, 10, 11, 11, 12, 20, 21, 60, 101, 2**40])
        votes = [rng.randint(0, total_votes), total_votes]
        review = make_review(
            rng.choice(_REVIEWERS + ["prolific"] * 8),
            rng.choice(_PRODUCTS + ["bestseller"] * 8),
            rng.choice(_RATINGS),
            category=rng.choice(_CATEGORIES),
            helpful=rng.choice([votes, votes, rng.choice(_EDGE_CASE_VOTES)]),
            reviewText=rng.choice(_TEXTS),
            summary=rng.choice(_TEXTS[:8]),
            unixReviewTime=rng.choice(
                [
                    rng.choice(_TIMESTAMPS),
                    epoch_seconds(2022),
                    epoch_seconds(2020) + rng.randrange(1800) * SECONDS_PER_DAY,
                ]
            ),
        )
        null_keys = {"category": "a", "reviewerID": None, "asin": None}
        return review | rng.choice([{}] * 9 + [null_keys])

    def random_timestamp() -> datetime:
        hours = rng.choice([0, 1, 48, 120, 168, 169, 288, 700])
        return NEW_YEAR + timedelta(
            hours=hours, microseconds=rng.choice([0, 0, 0, -1, 1])
        )

    def assign_ids(rows: list[dict], id_column: str) -> list[dict]:
        ids = rng.sample(range(-50, 5_000), len(rows))
        return [
            row | {id_column: n if n % 2 else n * 2**33} for row, n in zip(rows, ids)
        ]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=30) + [rows[0]] * 40

    reviews = [random_review() for _ in range(900)] + [
        make_review(None, None, None, category="anonymous"),
        make_review(
            "loner", "rarity", category="single", helpful=[11, 11], reviewText="one"
        ),
        *[
            make_review(f"c{n // 2}", f"chain{(n + 1) // 2}", category="chain")
            for n in range(24)
        ],
    ]
    review_times = [
        None,
        0,
        1,
        *[
            NEW_YEAR_SECONDS + s
            for s in (0, 900, 1800, 3601, 5401, 9 * SECONDS_PER_DAY)
        ],
    ]
    feed = [
        random_review()
        | {
            "unixReviewTime": rng.choice(review_times),
            "received_at": random_timestamp(),
        }
        for _ in range(300)
    ] + [make_review("newcomer", "novelty", category="new")]
    review_keys = [
        {name: row.get(name) for name in REVIEW_KEY} for row in reviews[:60] + feed[:60]
    ]
    readings = [
        rng.choice(review_keys)
        | {"helpful": random_review()["helpful"], "read_at": random_timestamp()}
        for _ in range(400)
    ] + [{"category": "unknown", "read_at": NEW_YEAR + timedelta(days=90)}]

    def random_line() -> dict:
        record = random_review()
        category = record.pop("category")
        fields = rng.sample(sorted(record), rng.choice([len(record)] * 3 + [4]))
        ensure_ascii = rng.random() < 0.5
        line = json.dumps(
            {name: record[name] for name in fields}, ensure_ascii=ensure_ascii
        )
        truncated = line[: rng.randrange(len(line))]
        variants = [line] * 7 + [f"  {line} ", truncated, rng.choice(_MALFORMED_LINES)]
        return {"category": category, "line": rng.choice(variants)}

    lines = [random_line() for _ in range(500)] + [
        {"line": line} for line in _MALFORMED_LINES
    ]
    lines += [
        {"category": "only blank", "line": " "},
        {"category": "only broken", "line": "{"},
    ]
    return {
        "reviews": assign_ids(reviews, "review_id"),
        "review_lines": add_duplicates(lines),
        "review_feed": add_duplicates(assign_ids(feed, "delivery_id")),
        "vote_readings": add_duplicates(assign_ids(readings, "reading_id")),
    }
