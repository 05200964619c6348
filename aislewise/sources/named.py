"""Cached temp views: computed once and readable by name from SQL or `spark.table`.

Caching preserves lineage, so blocks lost with an executor are recomputed.
"""

from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_cached_tables: dict[tuple[SparkSession, str], DataFrame] = {}


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Eagerly cache the DataFrame, register it as a temp view, and return it.

    A view may be replaced by one derived from it: the new rows are computed from the old cache,
    which is then unpersisted.
    """
    previous_df = _cached_tables.pop((df.sparkSession, name), None)
    if previous_df is not None and previous_df.sameSemantics(df):
        previous_df.unpersist()
        previous_df = None
    # Replacing a view drops every cache whose plan references it, so replace it before persisting.
    df.createOrReplaceTempView(name)
    _cached_tables[df.sparkSession, name] = df.persist()
    try:
        df.count()
    finally:
        if previous_df is not None:
            previous_df.unpersist()
    return df


def release(spark: SparkSession, name: str) -> None:
    """Drop a temp view and free its cache."""
    _cached_tables.pop((spark, name), None)
    spark.catalog.dropTempView(name)


class TempTables:
    """Context manager for cached temp views that are dropped on exit, even after an error.

    View names get a unique suffix to avoid collisions between jobs that share a session.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._suffix = uuid4().hex[:8]
        self._names: list[str] = []

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize the DataFrame and keep it cached until the context exits."""
        self._names.append(f"{name}_{self._suffix}")
        return materialize(df, self._names[-1])

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for name in reversed(self._names):
            release(self._spark, name)
