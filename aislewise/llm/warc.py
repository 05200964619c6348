"""Content-addressed storage for WARC records.

A record consists of a *head* (the WARC header and any HTTP header, byte for byte), a payload, and
two CRLFs. The archive stores two Parquet tables: all heads, and deduplicated payloads keyed by
SHA-256. Joining them reconstructs the original records and verifies each payload's digest.
Standard `.warc` and `.warc.gz` files can be imported and exported.
"""

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    isnull,
    length,
    lit,
    lower,
    map_from_arrays,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    sha2,
    struct,
    substring,
    substring_index,
    to_json,
    transform,
    when,
    xxhash64,
)

from aislewise.functions import ColumnOrName, as_column
from aislewise.llm.tables import LOW_FOOTPRINT_SETTINGS, stage_low_footprint
from aislewise.llm.text import ascii_lower, indices, let, to_utf8
from aislewise.operators.skew import salted_join
from aislewise.session import with_defaults

MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_TABLE_SCHEMAS = {
    "payloads": "digest string, payload binary",
    "heads": "head binary, digest string, holds_payload boolean",
}
_BATCH_BYTES = 2**23


@dataclass(frozen=True)
class Archive:
    """WARC records stored as `heads` (`head`, `digest`, `holds_payload`) and `payloads` by digest."""

    heads: DataFrame
    payloads: DataFrame

    @classmethod
    def of_pages(
        cls,
        pages: DataFrame,
        captured_at: str,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
    ) -> Self:
        """Build one record per (`page_id`, `url`, `html`) row, dated `captured_at` (ISO 8601).

        Among identical payloads of at least `min_revisit_bytes`, the page with the lowest id gets
        a response record and the rest get revisit records. Null ids sort last, and duplicate rows
        become revisits of the first. Null html becomes an empty payload, a null URL becomes
        "about:blank", and line breaks in URLs are percent-encoded.
        """
        rows = pages.select("page_id", "url", to_utf8("html").alias("payload"))
        rows = rows.withColumn("digest", sha2("payload", 256))
        record_key = to_json(
            struct("page_id", "url", "digest", "copy", lit(captured_at))
        )
        captures = stage_low_footprint(
            rows.groupBy("page_id", "url", "digest", length("payload").alias("size"))
            .count()
            .withColumn("copy", explode(indices(col("count"))))
            .select(
                "page_id",
                "url",
                "digest",
                "size",
                _record_id(record_key).alias("record_id"),
            )
        )
        first_capture = F.min(
            struct(isnull("page_id").alias("unnumbered"), "page_id", "record_id")
        )
        originals = stage_low_footprint(
            captures.filter(col("size") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(first_capture.alias("original"), count("*").alias("count"))
            .filter(col("count") > 1)
        )
        is_revisit = coalesce(col("original.record_id") != col("record_id"), lit(False))
        heads = salted_join(captures, originals, ["digest"], "left").select(
            _build_page_head(is_revisit, captured_at).alias("head"),
            "digest",
            (~is_revisit).alias("holds_payload"),
        )
        return cls(heads, _deduplicate_payloads(rows))

    @classmethod
    def of_files(cls, spark: SparkSession, path: str) -> Self:
        """Read plain or gzipped WARC files. A malformed record raises an error.

        Each task holds one raw file in memory at a time and decompresses it record by record.
        """
        files = spark.read.format("binaryFile").load(path).select("path", "content")
        records = stage_low_footprint(
            files.mapInArrow(_split_files, "head binary, payload binary")
        )
        fields = header_fields("head")
        has_payload = ~fields["warc-type"].eqNullSafe("revisit") | (
            length("payload") > 0
        )
        declared_digest = regexp_substr(
            fields["warc-payload-digest"], lit("(?<=^sha256:).{64}$")
        )
        digest = when(has_payload, sha2("payload", 256)).otherwise(
            lower(declared_digest)
        )
        records = records.withColumns({"digest": digest, "holds_payload": has_payload})
        return cls(
            records.drop("payload"),
            _deduplicate_payloads(records.filter("holds_payload")),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        def read_table(name: str) -> DataFrame:
            return spark.read.schema(_TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}")

        return cls(read_table("heads"), read_table("payloads"))

    def save(self, folder: str) -> None:
        """Write to a new folder, payloads first, so a partial write leaves no orphaned heads."""
        with with_defaults(self.heads.sparkSession, LOW_FOOTPRINT_SETTINGS):
            for name in _TABLE_SCHEMAS:
                getattr(self, name).write.parquet(
                    f"{folder}/{name}", compression="zstd"
                )

    def records(self) -> DataFrame:
        """Reconstruct each original `record`, along with its full `payload` and payload `digest`.

        A missing payload or a digest mismatch raises an error. The exception is a revisit of a
        record outside the archive, which gets a null payload.
        """
        payload = col("payload")
        has_payload = col("holds_payload")
        valid_payload = when(sha2(payload, 256) == col("digest"), payload)
        verified = self.payloads.withColumn(
            "payload", valid_payload.otherwise(_raise_digest_error("corrupt payload"))
        )
        body = when(
            has_payload, coalesce(payload, _raise_digest_error("missing payload"))
        ).otherwise(b"")
        return salted_join(self.heads, verified, ["digest"], "left").select(
            concat("head", body, lit(_BLANK_LINE)).alias("record"), "payload", "digest"
        )

    def export(self, folder: str, records_per_file: int = 10_000) -> None:
        """Write the records to a new folder as gzipped WARC files, in no particular order."""
        # The text writer passes bytes through unchanged and restores the final line feed.
        record = substring("record", 1, length("record") - 1).cast("string")
        writer = (
            self.records()
            .select(record)
            .write.option("maxRecordsPerFile", records_per_file)
        )
        writer.text(folder, compression="gzip", lineSep="\n")


def header_fields(record: ColumnOrName) -> Column:
    """Parse the WARC header of a record or head into a map keyed by lowercase field name.

    For duplicate fields, the first value is kept.
    """
    header = substring_index(as_column(record).cast("string"), _BLANK_LINE.decode(), 1)
    names, values = (
        regexp_extract_all(header, lit(r"\r\n([^:\s]+):[ \t]*([^\r\n]*)"), group)
        for group in (1, 2)
    )

    def to_map(fields: Column) -> Column:
        keys = array_distinct(fields["names"])
        positions = transform(
            keys, lambda name: array_position(fields["names"], name) - 1
        )
        return map_from_arrays(
            keys, transform(positions, lambda i: fields["values"][i])
        )

    lowercase_names = transform(names, lambda name: ascii_lower(name))
    return let(struct(lowercase_names.alias("names"), values.alias("values")), to_map)


def _raise_digest_error(message: str) -> Column:
    return raise_error(concat(lit(f"{message} for digest "), col("digest")))


def _deduplicate_payloads(df: DataFrame) -> DataFrame:
    """Keep one payload per digest, aggregating map-side. A second hash detects collisions."""
    checksum = xxhash64("payload")
    unique_payload = when(F.min(checksum) == F.max(checksum), any_value("payload"))
    return df.groupBy("digest").agg(
        unique_payload.otherwise(_raise_digest_error("two payloads")).alias("payload")
    )


def _record_id(record_key: Column) -> Column:
    """Build a deterministic, name-based UUID so reruns and task retries write identical bytes."""
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(
        sha2(record_key, 256), uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header block terminated by a blank line, omitting null fields."""
    lines = (concat(lit(f"{name}: "), lit(value)) for name, value in fields.items())
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _build_page_head(is_revisit: Column, captured_at: str) -> Column:
    target_uri = coalesce("url", lit("about:blank"))
    for character in "\r\n\t ":
        target_uri = replace(target_uri, lit(character), lit(f"%{ord(character):02X}"))
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": col("size")},
    )
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": col("record_id"),
            "WARC-Date": captured_at,
            "WARC-Target-URI": target_uri,
            "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
            "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, col("original.record_id")),
            "Page-ID": col("page_id"),
            "Refers-To-Page-ID": when(is_revisit, col("original.page_id")),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": octet_length(http_header)
            + when(is_revisit, 0).otherwise(col("size")),
        },
    )
    return concat(warc_header, http_header).cast("binary")


def _split_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            if stream.peek(2).startswith(b"\x1f\x8b"):
                stream = gzip.GzipFile(fileobj=stream)
            for head, payload in _split_records(stream, path.as_py()):
                records.append({"head": head, "payload": payload})
                buffered_bytes += len(head) + len(payload)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records)
                    records, buffered_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records)


def _split_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes]]:
    """Yield (head, payload) per record, delimited by Content-Length regardless of the payload."""
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise ValueError(f"{path}: no WARC record before byte {stream.tell()}")
        while not header.endswith(_BLANK_LINE) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?i)\r\ncontent-length:[ \t]*(\d+)", header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(
                f"{path}: incomplete WARC record before byte {stream.tell()}"
            )
        is_http = re.search(rb"(?i)\r\ncontent-type:[ \t]*application/http", header)
        http_header, separator, payload = (
            block.partition(_BLANK_LINE) if is_http else (b"", b"", block)
        )
        yield header + http_header + separator, payload
