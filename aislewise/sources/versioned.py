"""Versioned Parquet tables with atomic commits.

Each version writes its rows to a new directory, then publishes a small commit record pointing to it.
Readers only follow commit records, so a job that fails midway leaves the table unchanged.
Writing an already committed version is a no-op, which makes retries and replayed micro-batches
idempotent. Files are never overwritten or deleted. A table supports one writer at a time.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from aislewise.operators.skew import get_shuffle_partitions
from aislewise.sources import files
from aislewise.sources.scratch import staged


@dataclass(frozen=True)
class Commit:
    """Metadata for one version: where its data is stored and how it relates to earlier versions.

    A `full` commit is a snapshot of the whole table; other commits may overwrite some `partitions`.
    `companion` is the commit of a second table that is updated atomically with this one.
    """

    folder: str
    schema: dict
    full: bool = False
    partitions: Sequence[str | int] = ()
    companion: dict | None = None


class VersionedTable:
    """A table in which each version either appends rows or overwrites the whole table."""

    partition_by: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._commits: dict[int, Commit] = {}

    def next_version(self) -> int:
        """Return the next version number. Versions are numbered consecutively from 0."""
        return files.count_files(self.spark, f"{self.root}/_commits/*.json")

    def append(self, version: int, df: DataFrame) -> None:
        """Append `df` to the table and commit it as `version`."""
        if self._is_due(version):
            self.publish(version, self.draft(version, df))

    def replace(self, version: int, df: DataFrame) -> None:
        """Overwrite the table with `df` and commit it as `version`."""
        if self._is_due(version):
            self.publish(version, self.draft(version, df, full=True))

    def step(self, version: int) -> DataFrame:
        """Read only the rows written by `version`."""
        return self._scan([version])

    def watch(self, version: int) -> DataFrame:
        """Read the rows written by `version` as a stream."""
        reader = self.spark.readStream.schema(self.step(version).schema)
        return reader.parquet(f"{self.root}/{self._commit(version).folder}")

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table as of version `as_of`, which defaults to the latest."""
        return self._scan(self._live_versions(as_of))

    def draft(self, version: int, df: DataFrame, **commit_fields) -> Commit:
        """Write a version's data files and return a pending commit, not yet visible to readers."""
        commit = Commit(
            f"step-{version}-{uuid4().hex[:12]}", df.schema.jsonValue(), **commit_fields
        )
        df.write.parquet(
            f"{self.root}/{commit.folder}", partitionBy=list(self.partition_by)
        )
        return commit

    def publish(self, version: int, commit: Commit) -> None:
        """Publish a pending commit as `version`."""
        commit_json = json.dumps(asdict(commit))
        files.publish_text(
            self.spark, f"{self.root}/_commits/{version}.json", commit_json
        )
        self._commits[version] = commit

    def rows_of(self, *commits: Commit) -> DataFrame:
        """Read the data files of the given commits, whether published or pending."""
        schema = StructType.fromJson(commits[-1].schema)
        paths = [f"{self.root}/{commit.folder}" for commit in commits]
        read_parquet = self.spark.read.schema(schema).parquet
        # Spark's partition discovery only works on one base directory at a time.
        dfs = map(read_parquet, paths) if self.partition_by else [read_parquet(*paths)]
        return reduce(DataFrame.unionByName, dfs).select(*schema.names)

    def _is_due(self, version: int) -> bool:
        """Return whether `version` is the next version rather than a retry of a committed one."""
        expected_version = self.next_version()
        if version > expected_version:
            raise ValueError(
                f"{self.root} needs step {expected_version} before step {version}"
            )
        return version == expected_version

    def _live_versions(self, as_of: int | None) -> list[int]:
        """Return the versions that make up the table at `as_of`, oldest first."""
        num_commits = self.next_version()
        version = num_commits - 1 if as_of is None else as_of
        if not 0 <= version < num_commits:
            raise FileNotFoundError(
                f"step {max(version, 0)} of {self.root} is not committed"
            )
        base_version = next(
            (v for v in range(version, 0, -1) if self._commit(v).full), 0
        )
        return list(range(base_version, version + 1))

    def _commit(self, version: int) -> Commit:
        if version not in self._commits:
            commit_json = files.read_text(
                self.spark, f"{self.root}/_commits/{version}.json"
            )
            self._commits[version] = Commit(**json.loads(commit_json))
        return self._commits[version]

    def _scan(self, versions: Sequence[int]) -> DataFrame:
        return self.rows_of(*map(self._commit, versions))


class PartitionedTable(VersionedTable):
    """A table partitioned by one column, in which each version overwrites selected partitions."""

    def replace_partitions(
        self,
        version: int,
        partitions: Sequence[str | int],
        df: DataFrame,
        full: bool = False,
    ) -> None:
        """Overwrite `partitions` with `df`. A listed partition with no rows in `df` becomes empty."""
        if self._is_due(version):
            pending_commit = self.draft(
                version, df, full=full, partitions=sorted(partitions)
            )
            self.publish(version, pending_commit)

    def read(self, as_of: int | None = None) -> DataFrame:
        dfs, seen_partitions = [], set()
        for version in reversed(self._live_versions(as_of)):
            current_partitions = set(self._commit(version).partitions) - seen_partitions
            seen_partitions |= current_partitions
            if current_partitions or not dfs:
                is_current = col(*self.partition_by).isin(sorted(current_partitions))
                dfs.append(self.step(version).filter(is_current))
        return reduce(DataFrame.unionByName, dfs)


class BucketedTable(PartitionedTable):
    """A table with one row per key, hash-partitioned by key on `bucket`. Key matching is null-safe.

    The bucket count is the number of shuffle partitions in the session that created the table.
    """

    partition_by = ("bucket",)

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str]) -> None:
        super().__init__(spark, root)
        self.key = tuple(key)

    def merge(
        self,
        version: int,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, list[str]], DataFrame],
    ) -> None:
        """Upsert `updates_df`, one row per key, as `version`. Only affected buckets are rewritten.

        `merge_fn(df, key)` reduces the existing and incoming rows for each key to a single row.
        """
        if not self._is_due(version):
            return
        num_buckets = (
            len(self._commit(0).partitions)
            if version
            else get_shuffle_partitions(self.spark)
        )
        bucket = pmod(xxhash64(*self.key), lit(num_buckets)).cast("int")
        updates_df = updates_df.withColumn("bucket", bucket)
        if version == 0:
            self.replace_partitions(
                0, range(num_buckets), updates_df.repartitionById(num_buckets, "bucket")
            )
            return
        with staged(updates_df) as staged_df:
            affected_buckets = staged_df.agg(collect_set("bucket")).first()[0]
            union_df = (
                self.read()
                .filter(col("bucket").isin(affected_buckets))
                .unionByName(staged_df)
            )
            merged_df = merge_fn(
                union_df.repartitionById(num_buckets, "bucket"), ["bucket", *self.key]
            )
            self.replace_partitions(
                version,
                affected_buckets,
                merged_df,
                full=len(affected_buckets) == num_buckets,
            )


class CategoryTable(PartitionedTable):
    """A table partitioned by category."""

    partition_by = ("category",)

    def step(self, version: int) -> DataFrame:
        # Spark writes empty strings to the null partition. Categories are never null, so restore "".
        return super().step(version).fillna("", ["category"])


class CompanionTable(CategoryTable):
    """A category table whose commits are embedded in a main table's, so both update atomically."""

    def __init__(self, main_table: CategoryTable, root: str) -> None:
        super().__init__(main_table.spark, root)
        self.main = main_table

    def next_version(self) -> int:
        return self.main.next_version()

    def publish_with(
        self, version: int, companion_commit: Commit, main_commit: Commit
    ) -> None:
        """Atomically publish the pending commits of both tables as `version`."""
        self.main.publish(
            version, replace(main_commit, companion=asdict(companion_commit))
        )

    def _commit(self, version: int) -> Commit:
        return Commit(**self.main._commit(version).companion)
