import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from aislewise.session import get_session
from aislewise.sources import files
from aislewise.sources.scratch import clear_scratch
from tests import made_up


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    clear_scratch(session)


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session that runs large-table code paths on small data, in a time zone far from UTC.

    Automatic broadcasts and partition coalescing are disabled, and a few rows make a key hot.
    """
    session = spark.newSession()
    settings = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.aislewise.rowsPerTask": "12",
        "spark.aislewise.broadcastBytes": "0",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def crash_before(monkeypatch: pytest.MonkeyPatch) -> Callable[[str], None]:
    """Return a function that injects a one-time failure just before a commit such as "totals/1"."""

    def inject_failure(commit: str) -> None:
        table, version = commit.split("/")
        pending = [f"/{table}/_commits/{version}.json"]
        original_publish = files.publish_text

        def publish_or_crash(spark: SparkSession, path: str, text: str) -> None:
            if pending and path.endswith(pending[0]):
                raise OSError(f"simulated crash at {pending.pop()}")
            original_publish(spark, path, text)

        monkeypatch.setattr(files, "publish_text", publish_or_crash)

    return inject_failure
