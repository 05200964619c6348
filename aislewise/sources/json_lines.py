"""Readers for JSON Lines review files, with one location per category.

A location is anything Spark can read: a file, a directory or a glob pattern, plain or compressed,
on a local disk or in an object store.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, lit, schema_of_variant_agg, when
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from aislewise.functions import json_values
from aislewise.functions.text import is_blank
from aislewise.schema import REVIEW_SCHEMA
from aislewise.sources.tables import BATCH_BYTES

Locations = Mapping[str, str]


def read_lines(spark: SparkSession, locations: Locations) -> DataFrame:
    """Read the raw lines from all locations as (`category`, `line`) rows."""
    if not locations:
        return spark.range(0).select(lit("").alias("category"), lit("").alias("line"))
    return _read_lines_with_category(spark.read, locations)


def watch_lines(
    spark: SparkSession, locations: Locations, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream raw lines, like `read_lines`, as files arrive in each category's directory.

    A checkpoint is tied to its set of locations, so use a separate job for any additional category.
    """
    if not locations:
        raise ValueError("there must be at least one folder to watch")
    return _read_lines_with_category(
        spark.readStream.option("maxBytesPerTrigger", batch_bytes), locations
    )


def _read_lines_with_category(
    reader: DataFrameReader | DataStreamReader, locations: Locations
) -> DataFrame:
    category_dfs = [
        reader.text(location).select(
            lit(category).alias("category"), col("value").alias("line")
        )
        for category, location in sorted(locations.items())
    ]
    return reduce(DataFrame.unionByName, category_dfs)


def _with_variant_record(lines_df: DataFrame) -> DataFrame:
    """Add `record`, the line parsed as a VARIANT, or null if it is not exactly one JSON object."""
    is_single_object = json_values.is_single_json_object("line", "envelope")
    return (
        lines_df.withColumn("envelope", json_values.parse_json_envelope("line"))
        .withColumn(
            "record", when(is_single_object, json_values.unwrap_envelope("envelope"))
        )
        .drop("envelope")
    )


def parse_lines(lines_df: DataFrame, schema: StructType = REVIEW_SCHEMA) -> DataFrame:
    """Add a `malformed` flag and the schema's fields to a batch or streaming DataFrame of lines.

    A missing or mistyped field becomes null without affecting the other fields. All fields are null
    for a malformed line.
    """
    field_cols = [
        json_values.typed_field("record", field).alias(field.name) for field in schema
    ]
    is_malformed = col("record").isNull().alias("malformed")
    return _with_variant_record(lines_df).select(
        *lines_df.columns, is_malformed, *field_cols
    )


def read_reviews(
    spark: SparkSession, locations: Locations, schema: StructType | None = REVIEW_SCHEMA
) -> DataFrame:
    """Read the reviews of all categories into one DataFrame with a `category` column.

    Blank lines are skipped, and a malformed line becomes an all-null review that the audits then
    count. With `schema=None` the schema is inferred, at the cost of an extra pass over the files.
    If names differ only in case, such as `asin` and `ASIN`, the nonstandard one becomes `ASIN_`.
    """
    if schema is None:
        schema = infer_schema(spark, locations)
    lines_df = read_lines(spark, locations).filter(~is_blank("line"))
    field_cols = [json_values.typed_field("record", field) for field in schema]
    return (
        _with_variant_record(lines_df)
        .select("category", *field_cols)
        .toDF("category", *_disambiguate_column_names(schema))
    )


def infer_schema(spark: SparkSession, locations: Locations) -> StructType:
    """Infer the schema of all well-formed lines, sorted by field name and excluding `category`."""
    records_df = _with_variant_record(read_lines(spark, locations))
    inferred_schema = json_values.infer_object_schema(
        records_df.agg(schema_of_variant_agg("record")).first()[0]
    )
    return StructType([field for field in inferred_schema if field.name != "category"])


def _disambiguate_column_names(schema: StructType) -> list[str]:
    """Return the field names, appending underscores to resolve case-insensitive collisions.

    Fields in `REVIEW_SCHEMA` take priority and keep their names.
    """
    used_names, column_names = {"category"}, {}
    for name in sorted(schema.names, key=lambda name: name not in REVIEW_SCHEMA.names):
        column_names[name] = name
        while column_names[name].lower() in used_names:
            column_names[name] += "_"
        used_names.add(column_names[name].lower())
    return [column_names[name] for name in schema.names]


def describe_fields(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return the type and non-null count of each top-level field in each category's files.

    Scans all categories in one pass. A mix of integers and floats widens to 'double'; any other
    mix, or a field that is always null, is reported as 'string'.
    """
    records_df = _with_variant_record(read_lines(spark, locations))
    fields_df = records_df.lateralJoin(spark.tvf.variant_explode(col("record").outer()))
    type_counts_df = fields_df.groupBy(
        "category",
        col("key").alias("field_name"),
        json_values.json_type_name("value").alias("kind"),
    ).count()
    json_type = col("kind")
    field_type = (
        when(count(json_type) == 1, F.min(json_type))
        .when(bool_and(json_type.isin("bigint", "double")), "double")
        .otherwise("string")
    )
    return type_counts_df.groupBy("category", "field_name").agg(
        field_type.alias("field_type"),
        F.sum(when(json_type.isNotNull(), col("count")).otherwise(0)).alias(
            "filled_count"
        ),
    )
