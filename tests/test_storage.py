"""Tests for scratch directories, named tables and versioned tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import java_method, lit

from aislewise.operators.dedupe import sum_per_key
from aislewise.sources import scratch
from aislewise.sources.named import TempTables, materialize, release
from aislewise.sources.versioned import BucketedTable, CategoryTable, VersionedTable
from tests.compare import (
    assert_rows,
    get_cached_ids,
    shuffled_columns,
    list_table_names,
)
from tests.made_up import create_df


def create_amounts_df(spark, *rows):
    return create_df(spark, rows, "category string, amount bigint")


def test_stage_writes_to_session_scratch_root(spark):
    staged_df = scratch.stage(spark.range(3))
    files = [Path(uri.removeprefix("file://")) for uri in staged_df.inputFiles()]
    scratch_root = scratch.get_scratch_root(spark).removeprefix("file:")
    assert files and all(
        file.is_relative_to(scratch_root) and file.exists() for file in files
    )
    scratch.discard(staged_df)
    assert not any(file.exists() for file in files)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work/"}, sparkContext=context
    )
    assert scratch.get_scratch_root(session) == "hdfs:///work"


def test_caller_provided_path_is_not_overwritten_or_deleted(spark, tmp_path):
    stored_df = scratch.store(spark.range(3), str(tmp_path / "table"))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        scratch.store(spark.range(5), str(tmp_path / "table"))
    with pytest.raises(KeyError):
        scratch.discard(stored_df)
    assert stored_df.count() == 3


def test_materialized_table_is_computed_once_and_uncached_when_replaced(spark):
    initial_cached_ids = get_cached_ids(spark)
    random_uuid = java_method(lit("java.util.UUID"), lit("randomUUID"))
    original_df = materialize(spark.range(6).withColumn("token", random_uuid), "staged")
    tokens = dict(original_df.collect())
    materialize(original_df.filter("id < 2"), "staged")
    assert dict(spark.sql("SELECT * FROM staged").collect()) == {
        0: tokens[0],
        1: tokens[1],
    }
    assert len(get_cached_ids(spark) - initial_cached_ids) == 1
    release(spark, "staged")
    assert not get_cached_ids(spark) - initial_cached_ids


def test_rematerializing_same_plan_keeps_table_cached(spark):
    for _ in range(2):
        materialize(spark.range(6).filter("id > 1"), "again")
        assert spark.catalog.isCached("again")
    release(spark, "again")


def test_temp_tables_are_dropped_on_failure(spark):
    initial_names = list_table_names(spark)
    initial_cached_ids = get_cached_ids(spark)
    with pytest.raises(ZeroDivisionError), TempTables(spark) as tables:
        tables.keep(spark.range(4), "numbers")
        assert len(list_table_names(spark) - initial_names) == 1
        raise ZeroDivisionError
    assert list_table_names(spark) == initial_names
    assert not get_cached_ids(spark) - initial_cached_ids


def test_versioned_table_supports_append_replace_and_time_travel(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(0, create_amounts_df(spark, ("a", 1)))
    table.append(1, create_amounts_df(spark, ("a", 2)))
    table.append(1, create_amounts_df(spark, ("a retry is ignored", 0)))
    table.replace(2, create_amounts_df(spark, ("b", 3)))
    with pytest.raises(ValueError, match="step 3"):
        table.append(4, create_amounts_df(spark))

    reopened = VersionedTable(spark, str(tmp_path))
    assert_rows(reopened.read(as_of=1), [("a", 1), ("a", 2)])
    assert_rows(reopened.read(), [("b", 3)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.append(0, spark.range(2))
    with pytest.raises(Exception, match="stopped midway"):
        table.replace(
            1, spark.range(100).filter("assert_true(id < 99, 'stopped midway') IS NULL")
        )
    assert_rows(table.read(), [(0,), (1,)])
    table.replace(1, spark.range(1))
    assert_rows(table.read(), [(0,)])


def test_merge_combines_new_and_existing_rows_by_key(spark, strained, tmp_path):
    batches = [
        [("a", 5), (None, 4)],
        [("a", -2), ("b", 1)],
        [],
        [("b", 1), (None, 3)],
        [("a", 10)],
    ]
    for step, rows in enumerate(batches):
        # The sessions use different partition counts; the table keeps the first session's count.
        session = strained if step % 2 else spark
        table = BucketedTable(session, str(tmp_path / "it's a table"), ["category"])
        table.merge(step, create_amounts_df(session, *rows), sum_per_key)
    table.merge(4, create_amounts_df(spark, ("a retry is ignored", 0)), sum_per_key)
    assert_rows(
        table.read().select("category", "amount"), [("a", 13), ("b", 2), (None, 7)]
    )
    assert_rows(
        table.read(as_of=1).select("category", "amount"),
        [("a", 3), ("b", 1), (None, 4)],
    )


def test_category_names_round_trip_through_partition_paths(spark, tmp_path):
    rows = [("007", 1), ("7", 2), ("", 3), ("a/b=c%", 4), ("2024-01-01", 5)]
    table = CategoryTable(spark, str(tmp_path))
    table.replace_partitions(
        0, [name for name, _ in rows], create_amounts_df(spark, *rows)
    )
    table.replace_partitions(1, ["7"], create_amounts_df(spark))
    assert_rows(table.read(), [row for row in rows if row[0] != "7"])


def test_merge_reads_only_affected_buckets_and_shuffles_once(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), ["category"])
    merge_shuffle_cols = []
    table.merge(
        0,
        create_amounts_df(spark, *[(str(n), n) for n in range(100)], (None, -1)),
        sum_per_key,
    )
    target_bucket = f"bucket={table.read().filter('amount = -1').first().bucket}"
    other_files = {
        f: f.read_bytes()
        for f in tmp_path.glob("*/*/*.parquet")
        if f.parent.name != target_bucket
    }
    assert len(other_files) == 7

    def combine(rows, key):
        merge_shuffle_cols.append(shuffled_columns(sum_per_key(rows, key)))
        return sum_per_key(rows, key)

    for file in other_files:
        file.write_text("damaged on purpose, so that reading it would fail")
    table.merge(1, create_amounts_df(spark, (None, 101)), combine)
    for file, content in other_files.items():
        file.write_bytes(content)
    assert_rows(table.read().select("amount"), [(n,) for n in range(101)])
    assert [file.parent.name for file in tmp_path.glob("step-1-*/*/*.parquet")] == [
        target_bucket
    ]
    assert merge_shuffle_cols[0].count("category") == 1


def test_cleanup_context_deletes_its_staged_tables_unless_retained(spark):
    def exists(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    preexisting_df = scratch.stage(spark.range(1))
    with scratch.tidying(spark) as retain_outer:
        with scratch.tidying(spark) as retain_inner:
            intermediate_df, result_df = (
                retain_inner(scratch.stage(spark.range(1))) for _ in range(2)
            )
            dropped_df = scratch.stage(spark.range(1))
        assert exists(intermediate_df) and not exists(dropped_df)
        retain_outer(result_df)
    assert exists(preexisting_df) and exists(result_df) and not exists(intermediate_df)
