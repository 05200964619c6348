"""Helpers for staging intermediate tables in corpus jobs and joining them back to their documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    length,
    lit,
    struct,
    when,
    xxhash64,
)

from aislewise.session import with_defaults
from aislewise.sources.scratch import stage

DOCUMENT_KEY_COLUMNS = ("doc", "doc_hash")
_MAX_ID = 2**63 - 1

LOW_FOOTPRINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def stage_low_footprint(df: DataFrame) -> DataFrame:
    """Stage a corpus-sized DataFrame using small Arrow batches and eager shuffle file cleanup.

    Spark otherwise keeps shuffle files until the next garbage collection, so they accumulate
    across steps.
    """
    with with_defaults(df.sparkSession, LOW_FOOTPRINT_SETTINGS):
        return stage(df)


def with_storage_position(df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` and each row's zero-based `position` across its directory's Parquet files.

    Spark reads a table's files in no particular order. Input that does not come from a single
    directory is staged first.
    """
    if len({file.rpartition("/")[0] for file in df.inputFiles()}) != 1:
        df = stage_low_footprint(df.select(*columns))
    metadata = df.metadataColumn("_metadata")
    indexed_df = df.select(
        *columns, metadata.file_name.alias("file"), metadata.row_index.alias("row")
    )
    row_count = F.max("row") + 1
    file_window = Window.orderBy(length("file"), "file")
    # Small enough to broadcast: one row per file, and the driver already holds the file list.
    file_offsets = indexed_df.groupBy("file").agg(
        (F.sum(row_count).over(file_window) - row_count).alias("first")
    )
    position = (col("first") + col("row")).alias("position")
    return indexed_df.join(broadcast(file_offsets), "file").select(*columns, position)


def document_key() -> list[Column]:
    """Return a composite key of two non-null integers for `doc_id` and `text` that sorts in id order.

    Rows with the same key are the same document. A null id sorts last, and different texts with
    the same id sort by their hash.
    """
    doc_id = col("doc_id").cast("long")
    return [
        coalesce(doc_id, lit(_MAX_ID)).alias("doc"),
        xxhash64(doc_id, "text").alias("doc_hash"),
    ]


def pack_rows(docs: DataFrame) -> DataFrame:
    """Return the document key and a `row` struct of all columns, which avoids name collisions."""
    return docs.select(*document_key(), struct("*").alias("row"))


def unpack_rows(packed_df: DataFrame, text: Column | None = None) -> DataFrame:
    """Restore the original columns. A non-null `text` replaces the text and updates `n_chars`."""
    if text is not None:
        row, new_text = col("row"), col("new_text")
        row_schema = packed_df.schema["row"].dataType
        updated_row = row.withField("text", new_text)
        if "n_chars" in row_schema.names:
            updated_row = updated_row.withField(
                "n_chars", length(new_text).cast(row_schema["n_chars"].dataType)
            )
        packed_df = packed_df.select(row, text.alias("new_text")).select(
            when(new_text.isNull(), row).otherwise(updated_row).alias("row")
        )
    return packed_df.select("row.*")
