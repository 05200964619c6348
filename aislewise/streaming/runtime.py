"""Shared runtime for streaming jobs: startup, checkpoint recovery and exactly-once batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from inspect import getmodule
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, current_timestamp, first, min_by, struct
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery
from pyspark.sql.types import StructType

from aislewise.session import is_local, with_defaults
from aislewise.sources.versioned import VersionedTable

# Applied unless the session overrides them. Jobs that must count late rows never evict state, so it
# is stored in RocksDB rather than on the heap, and each batch uploads only its changelog.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Stream-stream joins use one state store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # No job waits for a watermark before emitting, so no-data micro-batches have nothing to write.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
COMPACTION_INTERVAL = 16

_query_start_lock = Lock()


class ChangeLog(VersionedTable):
    """A log of the rows emitted by a job's micro-batches, merged on read with `combine`.

    Batches append without looking up existing rows. To limit its size, the log is compacted every
    `compaction_interval` batches by replacing it with its combined rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        combine: Callable[[DataFrame], DataFrame],
        compaction_interval: int = COMPACTION_INTERVAL,
    ) -> None:
        super().__init__(spark, root)
        self.combine = combine
        self.rewrite_every = compaction_interval

    def add(self, batch_id: int, batch_df: DataFrame) -> None:
        """Commit a micro-batch, compacting the log when due."""
        if batch_id and batch_id % self.rewrite_every == 0:
            self.replace(
                batch_id, self.combine(self.read(batch_id - 1).unionByName(batch_df))
            )
        else:
            self.append(batch_id, batch_df)

    def current(self) -> DataFrame:
        return self.combine(self.read())


class StreamJob(ABC):
    """Base class for streaming jobs that keep their checkpoint and tables under one folder.

    A new instance on the same folder resumes from the checkpoint. Without a trigger `interval`,
    such as "1 minute", the job processes the available data and stops, which suits scheduled runs.
    """

    def __init__(
        self, spark: SparkSession, folder: str, interval: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.interval = interval

    @abstractmethod
    def start(self, *streams: DataFrame) -> StreamingQuery:
        """Start or resume the job on its input streams."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result over all input processed so far."""

    def run(self, *streams: DataFrame) -> None:
        """Start the job and block until it terminates."""
        query = self.start(*streams)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _launch(
        self,
        stream: DataFrame,
        write_batch: Callable[[int, DataFrame], None],
        tables: Sequence[VersionedTable],
        mode: str = "update",
    ) -> StreamingQuery:
        """Start a query that calls `write_batch(batch_id, batch_df)` for each micro-batch.

        `write_batch` must write to `tables` using the batch id as the version.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            next_version = max(table.next_version() for table in tables)
            if batch_id < next_version - 1:
                raise RuntimeError(
                    f"the checkpoint in {self.folder} is older than its tables"
                )
            if batch_id < next_version:
                # The tables skip a replayed batch, but it must be consumed to advance Spark's state.
                batch_df.write.format("noop").mode("append").save()
            write_batch(batch_id, batch_df)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with _query_start_lock, _apply_stream_defaults(stream.sparkSession):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")


def _apply_stream_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply the streaming defaults temporarily, since a query copies the session config on start."""
    defaults = dict(STREAM_DEFAULTS)
    if is_local(spark):
        # Each shuffle partition has its own state store, and these partitions are never coalesced.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return with_defaults(spark, defaults)


def with_keyed_state(
    stream: DataFrame,
    key: Sequence[str],
    processor: StatefulProcessor,
    schema: StructType | str,
) -> DataFrame:
    """Apply a stateful processor to the rows of each key, in update mode and without timers."""
    # Spark first loads the processor in a helper process, which does not receive `--py-files`.
    cloudpickle.register_pickle_by_value(getmodule(processor))
    return stream.groupBy(*key).transformWithState(
        processor, schema, "Update", timeMode="None"
    )


def dedupe_within_partitions(
    stream: DataFrame, key: Sequence[str], greatest: Sequence[str] = ()
) -> DataFrame:
    """Keep one row per key in each Arrow batch: the maximum by `greatest`, or else an arbitrary one.

    Keyed state has no partial aggregation before its shuffle. This acts as a map-side combine, so
    that a hot key does not overload a single task. Nulls rank lowest.
    """

    def dedupe_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                batch.sort_by([(name, "descending") for name in greatest])
                if greatest
                else batch
            )
            keys = pa.table(
                {**{name: rows[name] for name in key}, "_row": np.arange(len(rows))}
            )
            first_indices = keys.group_by(list(key), use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield rows.take(first_indices["_row_min"].to_numpy())

    return stream.mapInArrow(dedupe_batches, stream.schema)


def streaming_distinct(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update mode.

    `dropDuplicates` would send every duplicate of a row to one task, whereas an aggregation merges
    them before the shuffle. The current timestamp is fixed within a batch, so a row is new exactly
    when its first-seen and last-seen timestamps are equal.
    """
    return (
        stream.withColumn("_seen", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_seen") == F.max("_seen")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )


def with_new_key_markers(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Pack non-key columns into `content` and add a null-content marker row for each new key.

    Only the keys are kept in state. Call `select_new_rows` on each batch to get the new keys' rows.
    """
    content = struct(*[name for name in stream.columns if name not in key])
    packed_df = stream.select(*key, content.alias("content"))
    return packed_df.unionByName(
        streaming_distinct(stream.select(*key)), allowMissingColumns=True
    )


def select_new_rows(batch_df: DataFrame, first_by: str | None = None) -> DataFrame:
    """Return one row for each key that `with_new_key_markers` marked as new.

    Selects the row with the smallest `first_by` value if given, otherwise an arbitrary row.
    """
    key = [name for name in batch_df.columns if name != "content"]
    chosen = (
        min_by("content", f"content.{first_by}") if first_by else first("content", True)
    )
    grouped_df = batch_df.groupBy(*key).agg(
        chosen.alias("chosen"), bool_or(col("content").isNull()).alias("is_new")
    )
    return grouped_df.filter("is_new").select(*key, "chosen.*")
