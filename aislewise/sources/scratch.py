"""Working files in the cluster's shared folder, `spark.checkpoint.dir`.

A staged table outlives any executor, cuts the lineage, and gives the planner its true size.
Only folders handed out by this module, in this process, are ever removed.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from aislewise.session import is_local
from aislewise.sources.files import resolve_hadoop_path

_created_dirs: set[str] = set()
_staging_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# The directories created in each of the current thread's active `tidying` scopes.
_active_scopes: ContextVar[tuple[set[str], ...]] = ContextVar("open_blocks", default=())


def get_scratch_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="aislewise-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique directory path under the scratch root and register it for cleanup."""
    scratch_dir = f"{get_scratch_root(spark)}/aislewise-{label}-{uuid4().hex}"
    for tracked_dirs in (_created_dirs, *_active_scopes.get()):
        tracked_dirs.add(scratch_dir)
    return scratch_dir


def store(df: DataFrame, address: str) -> DataFrame:
    """Write the DataFrame as Parquet to a path that must not exist yet, and read it back."""
    df.write.parquet(address)
    return df.sparkSession.read.schema(df.schema).parquet(address)


def stage(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to a new scratch directory and read it back."""
    staging_dir = new_scratch_dir(df.sparkSession, "stage")
    staged_df = store(df, staging_dir)
    _staging_dirs[staged_df] = staging_dir
    return staged_df


def discard(*staged_dfs: DataFrame) -> None:
    """Delete the files of DataFrames returned by `stage`. They must not be read afterwards."""
    for staged_df in staged_dfs:
        _delete_directory(staged_df.sparkSession, _staging_dirs.pop(staged_df))


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Stage the DataFrame for the duration of a `with` block."""
    staged_df = stage(df)
    try:
        yield staged_df
    finally:
        discard(staged_df)


@contextmanager
def tidying(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the scratch directories that this thread created in the `with` block.

    Yields a `keep` function that excludes a staged DataFrame from this cleanup and returns it.
    """
    scope_dirs: set[str] = set()

    def keep(staged_df: DataFrame) -> DataFrame:
        scope_dirs.discard(_staging_dirs[staged_df])
        return staged_df

    token = _active_scopes.set((*_active_scopes.get(), scope_dirs))
    try:
        yield keep
    finally:
        _active_scopes.reset(token)
        for scratch_dir in scope_dirs & _created_dirs:
            _delete_directory(spark, scratch_dir)


def clear_scratch(spark: SparkSession) -> None:
    """Delete every scratch directory created by this process. Call after all results are saved."""
    for scratch_dir in list(_created_dirs):
        _delete_directory(spark, scratch_dir)


def _delete_directory(spark: SparkSession, scratch_dir: str) -> None:
    _created_dirs.remove(scratch_dir)
    fs, path = resolve_hadoop_path(spark, scratch_dir)
    fs.delete(path, True)
