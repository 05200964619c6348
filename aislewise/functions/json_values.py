"""Strict JSON Lines parsing using Spark's VARIANT type.

Spark's JSON source is lenient in ways that would change the counts: it expands a top-level array
into multiple rows, accepts single quotes, reads the string "NaN" as a number and ignores trailing
content after the first value. These expressions accept exactly one JSON object per line.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    map_from_arrays,
    regexp_extract,
    schema_of_variant,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from aislewise.functions import ColumnOrName, as_column

# Types that `schema_of_variant` reports for JSON numbers. Only 64-bit integers are BIGINT.
_NUMERIC_TYPE_PATTERN = r"BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)"


def parse_json_envelope(line: ColumnOrName) -> Column:
    """Wrap the line in a JSON array, `[line, hash(line)]`, and parse it as a VARIANT.

    The parser stops after one value, so `is_single_json_object` uses the hash to detect trailing
    content: it is the second element only if the whole line was consumed as one value.
    """
    checksum = xxhash64(line).cast("string")
    return try_parse_json(concat(lit("["), line, lit(","), checksum, lit("]")))


def is_single_json_object(line: ColumnOrName, envelope: ColumnOrName) -> Column:
    """Check that the line is exactly one JSON object, given its `parse_json_envelope` result."""
    checksum_matches = try_variant_get(envelope, "$[1]", "bigint").eqNullSafe(
        xxhash64(line)
    )
    return checksum_matches & as_column(line).rlike(r"^\s*\{")


def unwrap_envelope(envelope: ColumnOrName) -> Column:
    """Extract the JSON value from a `parse_json_envelope` result."""
    return try_variant_get(envelope, "$[0]", "variant")


def _accepted_type_pattern(data_type: DataType) -> str | None:
    """Return a regex for the JSON types readable as `data_type`, or None if any is accepted."""
    if isinstance(data_type, IntegralType):
        return "BIGINT"
    if isinstance(data_type, FractionalType):
        return _NUMERIC_TYPE_PATTERN
    if isinstance(data_type, BooleanType):
        return "BOOLEAN"
    if isinstance(data_type, ArrayType):
        return f"ARRAY<(VOID|{_accepted_type_pattern(data_type.elementType) or '.*'})>"
    return None


def typed_field(record: ColumnOrName, field: StructField) -> Column:
    """Extract a JSON field, or null if it is missing or mistyped (such as "5" for a number)."""
    path = f'$["{field.name}"]'
    value = try_variant_get(record, path, field.dataType.json())
    type_pattern = _accepted_type_pattern(field.dataType)
    if type_pattern is None:
        return value
    actual_type = schema_of_variant(try_variant_get(record, path, "variant"))
    return when(actual_type.rlike(f"^({type_pattern})$"), value)


def infer_object_schema(variant_schema: str) -> StructType:
    """Convert the `schema_of_variant_agg` output for JSON objects to a StructType.

    Fractional types become doubles. Values with no suitable column type remain JSON strings: mixed
    types, all-null fields, and nested objects that are empty or whose fields differ only in case.
    """

    def normalize_struct(struct: StructType) -> StructType:
        return StructType(
            [
                StructField(field.name, normalize_type(field.dataType))
                for field in struct
            ]
        )

    def normalize_type(data_type: DataType) -> DataType:
        if isinstance(data_type, StructType):
            unique_names = {name.lower() for name in data_type.names}
            return (
                normalize_struct(data_type)
                if 0 < len(unique_names) == len(data_type)
                else StringType()
            )
        if isinstance(data_type, ArrayType):
            return ArrayType(normalize_type(data_type.elementType))
        if isinstance(data_type, FractionalType):
            return DoubleType()
        return (
            data_type
            if isinstance(data_type, (IntegralType, BooleanType))
            else StringType()
        )

    ddl = re.sub(
        r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", variant_schema
    )
    return (
        StructType()
        if variant_schema == "VOID"
        else normalize_struct(DataType.fromDDL(ddl))
    )


def json_type_name(value: ColumnOrName) -> Column:
    """Return 'bigint', 'double', 'boolean', 'string', 'array' or 'struct'; null for JSON null."""
    type_names = {
        "BIGINT": "bigint",
        "DECIMAL": "double",
        "DOUBLE": "double",
        "BOOLEAN": "boolean",
        "STRING": "string",
        "ARRAY": "array",
        "OBJECT": "struct",
    }
    lookup = map_from_arrays(lit(list(type_names)), lit(list(type_names.values())))
    return try_element_at(
        lookup, regexp_extract(schema_of_variant(value), "^[A-Z]+", 0)
    )
