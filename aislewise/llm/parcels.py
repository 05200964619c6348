"""Shuffle small per-token records as compressed payloads, with thousands of records per row.

As individual Spark rows, these records would be several times larger than the source texts. Instead,
each task groups its records by destination shard and serializes each group as a small Parquet
payload in the `parcel` column. Callers derive the shard count from the data size, which bounds the
memory needed per task.

With a very large shard count, each task would have only a few records per shard. The shuffle then
runs in multiple stages with a fan-out of at most `FAN_OUT`, so that payloads stay large and their
number grows only with the data size.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, pmod

from aislewise.llm.tables import stage_low_footprint
from aislewise.operators.skew import HotKeys, rows_per_task, get_shuffle_partitions
from aislewise.session import with_defaults

PARCELS = "shard long, parcel binary"
FAN_OUT = 1024
# Number of packed records that cost a task about as much as one Spark row.
RECORDS_PER_ROW = 4

_SENT_AT_ONCE = 2**20
_READ_AT_ONCE = 2**18
_NUMBERS = (pa.int32(), pa.int64(), pa.float64())
# Each row can be megabytes in size, and Parquet's defaults would buffer hundreds of rows.
_WIDE_ROWS = {
    "parquet.block.size": str(2**24),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}

Batches = Iterable[pa.RecordBatch]
Producer = Callable[[Batches], Iterable[pa.Table]]


class Shard(NamedTuple):
    """A task's view of one shard: its state row (`held`), if any, and the `records` shuffled to it."""

    number: int
    held: dict | None
    records: Iterator[pa.Table]


def shard_size(spark: SparkSession) -> int:
    """Return the target number of records per shard."""
    return RECORDS_PER_ROW * rows_per_task(spark)


def serialize_table(records: pa.Table) -> bytes:
    numeric_cols = [field.name for field in records.schema if field.type in _NUMBERS]
    sink = pa.BufferOutputStream()
    write_options = {
        "use_dictionary": False,
        "write_statistics": False,
        "store_schema": False,
    }
    pq.write_table(
        records,
        sink,
        compression="zstd",
        use_byte_stream_split=numeric_cols,
        **write_options,
    )
    return sink.getvalue().to_pybytes()


def deserialize_table(parcel: bytes) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(parcel)).read(use_threads=False)


def to_numpy_columns(records: pa.Table, *names: str) -> list[np.ndarray]:
    return [records[name].to_numpy() for name in names]


def iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def stage_payloads(df: DataFrame) -> DataFrame:
    with with_defaults(df.sparkSession, _WIDE_ROWS):
        return stage_low_footprint(df)


def sum_by_key(tables: Iterable[pa.Table], amount: str) -> pa.Table:
    """Sum the `amount` column, grouping by all other columns. Requires at least one record."""
    totals = []
    for table in _coalesce_tables(tables, _SENT_AT_ONCE):
        key_cols = [name for name in table.column_names if name != amount]
        groups = pa.concat_tables([*totals, table]).group_by(
            key_cols, use_threads=False
        )
        sums = groups.aggregate([(amount, "sum")]).rename_columns(
            {f"{amount}_sum": amount}
        )
        totals = [sums.select(table.column_names)]
    return totals[0]


def scatter_to_shards(rows: DataFrame, produce: Producer, shards: int) -> DataFrame:
    """Run `produce` on each partition and serialize its records into payloads by `shard` column."""
    addresses = FAN_OUT
    while addresses < shards:
        coarse_payloads = rows.mapInArrow(
            partial(_serialize_by_shard, produce=produce, addresses=addresses), PARCELS
        )
        salt = pmod(F.hash("parcel"), lit(ceil(shards / addresses)))
        rows = coarse_payloads.repartition(_count_tasks(rows, shards), "shard", salt)
        rows = rows.sortWithinPartitions("shard")
        produce = _forward_payloads
        addresses *= FAN_OUT
    return rows.mapInArrow(partial(_serialize_by_shard, produce=produce), PARCELS)


def gather_shards(
    payloads: DataFrame,
    shards: int,
    shard_state: DataFrame | None = None,
    hot_keys: HotKeys = HotKeys(),
) -> DataFrame:
    """Co-locate each shard's payloads, sorted after its `shard_state` row, for `iter_shards` to read.

    Shards in `hot_keys` are salted: their payloads are split across several replicas of that row.
    """
    if shard_state is None:
        rows = payloads.withColumn("copy", lit(0))
    else:
        payloads, shard_state = hot_keys.salt(payloads, shard_state, ["shard"], "copy")
        rows = payloads.unionByName(shard_state, allowMissingColumns=True)
    num_partitions = _count_tasks(rows, shards)
    partition_id = (pmod("shard", lit(num_partitions)) + col("copy")) % num_partitions
    partitioned = rows.repartitionById(num_partitions, partition_id.cast("int"))
    return partitioned.sortWithinPartitions("shard", "copy", isnotnull("parcel"))


def iter_shards(batches: Batches) -> Iterator[Shard]:
    """Yield the shards in one partition of `gather_shards`, deserializing records lazily in chunks."""
    for (shard_id, _), rows in groupby(iter_rows(batches), itemgetter("shard", "copy")):
        state = next(rows)
        if state["parcel"] is not None:
            state, rows = None, chain([state], rows)
        yield Shard(
            shard_id,
            state,
            _coalesce_tables(
                (deserialize_table(row["parcel"]) for row in rows), _READ_AT_ONCE
            ),
        )


def _count_tasks(rows: DataFrame, shards: int) -> int:
    return max(min(shards, get_shuffle_partitions(rows.sparkSession)), 1)


def _coalesce_tables(
    tables: Iterable[pa.Table], target_rows: int
) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for table in tables:
        buffer.append(table)
        num_rows += len(table)
        if num_rows >= target_rows:
            yield pa.concat_tables(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.concat_tables(buffer)


def _forward_payloads(batches: Batches) -> Iterator[pa.Table]:
    return (deserialize_table(row["parcel"]) for row in iter_rows(batches))


def _serialize_by_shard(
    batches: Batches, produce: Producer, addresses: int = 0
) -> Iterator[pa.RecordBatch]:
    """Serialize records grouped by shard, or by shard modulo `addresses` in an intermediate stage."""
    for records in _coalesce_tables(produce(batches), _SENT_AT_ONCE):
        shard_ids = records["shard"].to_numpy()
        codes, destinations = pd.factorize(
            shard_ids % addresses if addresses else shard_ids
        )
        order = np.argsort(
            codes.astype(np.min_scalar_type(len(destinations))), kind="stable"
        )
        sorted_records = (records if addresses else records.drop_columns("shard")).take(
            order
        )
        bounds = pairwise([0, *np.cumsum(np.bincount(codes))])
        payloads = pa.array(
            [serialize_table(sorted_records[start:end]) for start, end in bounds],
            pa.binary(),
        )
        yield pa.record_batch(
            {"shard": destinations.astype(np.int64), "parcel": payloads}
        )
