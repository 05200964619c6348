"""Backfill a streaming job from stored tables.

Rows are written unchanged to the job's input directory in a few batches, and the job runs once per
batch, as it would under a scheduler. Every run after the first resumes from the checkpoint.
"""

from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import percentile_approx, unix_micros
from pyspark.sql.types import TimestampType

from aislewise.functions import ColumnOrName, as_column
from aislewise.sources.dump import dump_locations, write_lines
from aislewise.sources.files import make_directory
from aislewise.sources.json_lines import watch_lines
from aislewise.streaming.runtime import StreamJob

MIN_BATCHES = 2
BATCH_ROWS = 200_000_000


def compute_batch_count(*tables: DataFrame) -> int:
    """Return the number of batches needed to cap each at about `BATCH_ROWS` rows per table."""
    return max(MIN_BATCHES, *(ceil(table.count() / BATCH_ROWS) for table in tables))


def split_batches(
    table: DataFrame, order_col: ColumnOrName, num_batches: int
) -> list[DataFrame]:
    """Split a table into roughly equal batches by ascending `order_col`.

    `order_col` must be a non-null integer or timestamp. Every row is in exactly one batch, and
    rows with the same value are in the same batch.
    """
    if num_batches < 1:
        raise ValueError(f"there must be at least one batch, got {num_batches!r}")
    if num_batches == 1:
        return [table]
    order_col = as_column(order_col)
    if isinstance(table.select(order_col).schema[0].dataType, TimestampType):
        order_col = unix_micros(order_col)
    fractions = [i / num_batches for i in range(1, num_batches)]
    quantiles = table.agg(percentile_approx(order_col, fractions, 50 * num_batches))
    bounds = quantiles.first()[0] or [0] * len(fractions)
    return [
        table.filter(order_col <= bounds[0]),
        *[
            table.filter((low < order_col) & (order_col <= high))
            for low, high in pairwise(bounds)
        ],
        table.filter(bounds[-1] < order_col),
    ]


def replay(job: StreamJob, *sources: tuple[DataFrame, ColumnOrName]) -> DataFrame:
    """Run a job over (table, arrival order column) pairs, one per stream, and return its result."""
    num_batches = compute_batch_count(*(table for table, _ in sources))
    input_dirs = [f"{job.folder}/inbox-{i}" for i in range(len(sources))]
    for batches in zip(
        *[split_batches(table, order_col, num_batches) for table, order_col in sources]
    ):
        streams = []
        for batch_df, input_dir in zip(batches, input_dirs):
            batch_df.write.mode("append").parquet(input_dir)
            streams.append(
                job.spark.readStream.schema(batch_df.schema).parquet(input_dir)
            )
        job.run(*streams)
    return job.result()


def replay_dump(job: StreamJob, dump: DataFrame) -> DataFrame:
    """Run a job over a raw dump, written out as several JSON Lines files per category."""
    input_dir = f"{job.folder}/inbox"
    if locations := dump_locations(dump, input_dir):
        for location in locations.values():
            make_directory(job.spark, location)
        for batch_df in split_batches(dump, F.hash("line"), compute_batch_count(dump)):
            write_lines(batch_df, input_dir)
            job.run(watch_lines(job.spark, locations))
    return job.result()
