"""SparkSession setup for the CLI. Library functions use whichever session they are given."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression makes building a plan much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterations and micro-batches repeat the same plans. Their generated code is compiled once if
    # the cache is large enough and sessions share a class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def with_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Apply `defaults` to any unset session config keys for the duration of a `with` block."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the SparkSession. Master and memory settings are left to `spark-submit`."""
    builder = SparkSession.builder.appName("aislewise")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
