"""Run every registered query on typical, edge-case and empty data, against any reference SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from aislewise.plans.index import QUERIES
from tests.compare import assert_matches_sql, rows_of

# Maps each dataset to its Spark session and data directory fixtures.
DATASET_FIXTURES = {
    "ordinary": ("spark", "medium_dir"),
    "awkward": ("strained", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module", autouse=True)
def guarded_writes() -> Iterator[None]:
    """Patch Parquet writes to also check the plan of every DataFrame a query stages or stores."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        assert_scalable_plan(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


def check(spark, data_dir: str, name: str) -> None:
    query = QUERIES[name]
    result = query.run(spark, data_dir)
    assert_scalable_plan(result)
    if query.sql:
        assert_matches_sql(result, query.sql, data_dir)
    else:
        rows = rows_of(result)
        assert len(set(rows)) == len(rows)
        assert all(value == value for row in rows for value in row), "a result is NaN"


@pytest.fixture(scope="module", params=DATASET_FIXTURES)
def checks(request: pytest.FixtureRequest) -> Iterator[dict[str, Future]]:
    """Run the selected checks on one dataset concurrently, as a single query leaves cores idle."""
    spark, data_dir = map(request.getfixturevalue, DATASET_FIXTURES[request.param])
    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["checks"] == request.param
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(check, spark, data_dir, name) for name in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(checks: dict[str, Future], name: str) -> None:
    checks[name].result()
