"""Bucketed Parquet directories, which Spark can join on the bucket columns without a shuffle.

Spark reads bucketing metadata only from its catalog, so each directory is temporarily registered
as an external table. Dropping the table affects neither the files nor DataFrames that read them.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aislewise.sources.files import qualify_path


def write(rows: DataFrame, address: str, num_buckets: int, by: Sequence[str]) -> None:
    """Write one file per bucket to a new directory."""
    spark = rows.sparkSession
    writer = rows.repartition(num_buckets, *by).write.bucketBy(num_buckets, *by)
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(table_name, "parquet", path=qualify_path(spark, address))


def read(
    spark: SparkSession,
    address: str,
    schema: StructType,
    num_buckets: int,
    by: Sequence[str],
) -> DataFrame:
    location = qualify_path(spark, address).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({', '.join(by)}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"aislewise_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
