"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
import re
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.read_parquet(str(path)).create_view(path.stem)
    return conn


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps as naive UTC regardless of the system time zone."""

    def to_naive_utc(value):
        if isinstance(value, datetime):
            return (value - value.utcoffset()).replace(tzinfo=None)
        return value

    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [tuple(map(to_naive_utc, row)) for row in zip(*columns)]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance."""
    actual_rows = sorted(rows_of(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match a DuckDB query over the `data_dir` tables."""
    with connect(data_dir) as conn:
        expected = conn.sql(query)
        types = [
            DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, types))
        assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
        assert_rows(actual, expected.fetchall())


def get_query_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
            "formatted"
        )
    )


def shuffled_columns(df: DataFrame) -> list[str]:
    """Return the names of shuffled columns, once for each shuffle they pass through."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", get_query_plan(df))
    return re.findall(r"(\w+)#", " ".join(inputs))


def list_table_names(spark: SparkSession) -> set[str]:
    """Return the names of the session's temporary views."""
    names = spark._jsparkSession.sessionState().catalog().getTempViewNames()
    return set(names.mkString(" ").split())


def get_cached_ids(spark: SparkSession) -> set[int]:
    """Return the ids of all persisted RDDs."""
    return set(spark.sparkContext._jsc.getPersistentRDDs())
