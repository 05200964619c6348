"""Mix data sources according to target weights. No Python code runs on the executors.

Each source's documents are randomly ordered, concatenated once per allowed epoch, and split into
blocks with a fixed word count. The mix is a sequence of slots. Slot i maps to the point
frac(i * golden ratio), and is assigned to the source whose interval of the cumulative targets
contains that point. A source's n-th slot holds its n-th block, and blocks without a slot are
dropped. The points form a low-discrepancy sequence, so the mix and every contiguous range of it
match the target weights to within a few blocks. With random sampling, the error would grow with
the square root of the length.

Planning shuffles only sizes and hashes. Offsets within a source come from a two-stage, bucketed
prefix sum, so no task processes a whole source. Only the table of targets, which has one row per
source, is sorted globally.
"""

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from aislewise.llm.tables import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    pack_rows,
    stage_low_footprint,
    unpack_rows,
)
from aislewise.llm.text import first_words, indices, word_count
from aislewise.operators.skew import salted_join, get_shuffle_partitions
from aislewise.sources.scratch import tidying

MAX_BLOCK_WORDS = 1024

# Use Decimal because a double loses too much precision once slot numbers reach the billions.
_GOLDEN_FRACTION = Decimal("0.618033988749894848204587")
# The block size shrinks until every source has this many blocks, or the mix has `_AMPLE_SLOTS` slots.
_BLOCKS_PER_SOURCE = 1024
_AMPLE_SLOTS = 2**18
_GRID_CELLS = 1024
_BUCKETS_PER_PARTITION = 4


class MixPlan(NamedTuple):
    """The plan for a data mix.

    `documents` has one row per input row: `doc_id`, `source`, `size`, `source_size`, the source's
    `target`, the number of words `taken` (including repeats), and their `first_slot` and `last_slot`.
    `pieces` defines the training order: each row places `words` words of a document, starting at
    `first_word`, at `offset` within a `slot`, for a given `epoch`. The mix has `slots` slots of
    `block_words` words each. Slots assigned to a source after its last epoch stay empty.
    """

    documents: DataFrame
    pieces: DataFrame
    slots: int
    block_words: int


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights to the sources round-robin, in code-point order with nulls last."""
    rank = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit(list(weights))[rank % len(weights)]


def mix_sources(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix whose size is `share` times the word count of the corpus.

    `weight` is an expression over `source` and `source_size`, such as `F.sqrt("source_size")`. Each
    source is capped at `max_epochs` epochs, and any shortfall is redistributed to the other sources
    by weight. A source contributes one block per assigned slot, and the result is deterministic.
    Unless `block_words` is set, blocks are small enough to get within about 0.5% of each target.

    A null source is treated like any other. Null and empty texts have size 0 and are never selected,
    nor is a source with a null or non-positive weight. Duplicate rows and rows with null ids count
    as separate documents. A very long text spans many blocks, and is counted and truncated in chunks.
    """
    spark = docs.sparkSession
    doc_sizes = docs.select(
        *document_key(),
        monotonically_increasing_id().alias("serial"),
        "doc_id",
        struct("source").alias("origin"),
        word_count("text").alias("size"),
    )
    # Buckets are the leading bits of the random sort key, so their count does not affect the order.
    bucket_bits = (_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)).bit_length()
    sort_key = xxhash64(lit(seed), "doc_hash")
    doc_cols = [*DOCUMENT_KEY_COLUMNS, "doc_id", "origin.source", "size"]
    with tidying(spark) as keep:
        staged_sizes = stage_low_footprint(doc_sizes)
        sources = stage_low_footprint(
            _compute_source_targets(staged_sizes, weight, share, max_epochs)
        )
        quotas = sources.filter("quota > 0")
        total, min_quota = quotas.agg(F.sum("quota"), F.min("quota")).fillna(0).first()
        auto_block_words = max(
            min_quota // _BLOCKS_PER_SOURCE, total // _AMPLE_SLOTS, 1
        )
        block_words = block_words or min(auto_block_words, MAX_BLOCK_WORDS)
        num_slots = (total + block_words // 2) // block_words

        rows = salted_join(
            staged_sizes, sources.drop("quota", "first_point"), ["origin"]
        )
        rows = rows.withColumns(
            {"draw": sort_key, "bucket": shiftright(sort_key, 64 - bucket_bits)}
        )
        doc_offsets = keep(
            stage_low_footprint(
                _with_start_offset(rows, ["draw", "doc", "serial"], col("size"))
            )
        )
        scheduled_pieces = _split_into_blocks(
            doc_offsets, max_epochs, block_words
        ).join(
            _schedule_slots(quotas, total, num_slots, 2**bucket_bits),
            ["origin", "block"],
        )
        piece_cols = [
            "slot",
            "offset",
            "serial",
            *doc_cols,
            "epoch",
            "first_word",
            "words",
        ]
        pieces = keep(stage_low_footprint(scheduled_pieces.select(*piece_cols)))

    doc_usage = pieces.groupBy("serial").agg(
        F.sum("words").alias("taken"),
        F.min("slot").alias("first_slot"),
        F.max("slot").alias("last_slot"),
    )
    documents = doc_offsets.join(doc_usage, "serial", "left").fillna(0, ["taken"])
    documents = documents.select(
        *doc_cols, "source_size", "target", *doc_usage.columns[1:]
    )
    return MixPlan(documents, pieces, num_slots, block_words)


def materialize_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each row of `docs` once per epoch in which it is selected, ordered by first slot.

    The order is preserved across output files. The document in which a source's last block ends is
    truncated at that point, and its `n_chars` is updated. Rows with the same id, text and source are
    deduplicated before the join, so one of them is used for every occurrence.
    """
    join_keys = [*DOCUMENT_KEY_COLUMNS, "origin"]
    selected_words = F.sum("words")
    doc_epochs = stage_low_footprint(
        plan.pieces.groupBy(
            "serial", "epoch", *DOCUMENT_KEY_COLUMNS, struct("source").alias("origin")
        )
        .agg(
            F.min(col("slot") * plan.block_words + col("offset")).alias("place"),
            when(selected_words < F.max("size"), selected_words).alias("cut_at"),
        )
        .select(*join_keys, "place", "cut_at")
    )
    dedup_window = Window.partitionBy(*join_keys).orderBy(
        xxhash64(col("row").cast("string"))
    )
    deduped_docs = (
        pack_rows(docs)
        .withColumn("origin", struct(col("row.source").alias("source")))
        .withColumn("copy", row_number().over(dedup_window))
        .filter("copy = 1")
    )
    # Slots have a fixed size, so partition bounds can be computed without sampling the texts.
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    partition_id = floor(
        col("place") / (plan.slots * plan.block_words // num_partitions + 1)
    )
    rows = salted_join(doc_epochs, deduped_docs, join_keys).repartitionById(
        num_partitions, partition_id.cast("int")
    )
    truncated_text = when(isnotnull("cut_at"), first_words("row.text", col("cut_at")))
    return unpack_rows(rows.sortWithinPartitions("place"), truncated_text)


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's `target`, its `quota` in whole words, and the sum of preceding quotas."""
    sources = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source", col("origin.source"))
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    )
    weight = col("weight")
    capacity = when(weight > 0, max_epochs * col("source_size")).otherwise(0)
    capacity_per_weight = try_divide(capacity, weight)

    # Water-filling: sources are exhausted in this order. Each row assumes that the earlier ones are
    # exhausted and splits the remaining budget by weight. No such candidate rate (words per unit of
    # weight) exceeds the true rate, and one equals it, so take the maximum.
    exhaustion_window = Window.orderBy(capacity_per_weight, "origin")
    exhausted_words = zeroifnull(
        F.sum(capacity).over(
            exhaustion_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    remaining_weight = F.sum(weight).over(
        Window.orderBy(capacity_per_weight.desc(), desc("origin"))
    )
    global_window = Window.partitionBy()
    budget = share * F.sum("source_size").over(global_window)
    quota = col("quota")
    return (
        sources.withColumn(
            "rate", try_divide(budget - exhausted_words, remaining_weight)
        )
        .withColumn(
            "target", least(capacity, weight * F.max("rate").over(global_window))
        )
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("first_point", F.sum(quota).over(Window.orderBy("origin")) - quota)
        .drop("source", "weight", "rate")
    )


def _with_start_offset(
    rows: DataFrame, order: Sequence[str], amount: Column
) -> DataFrame:
    """Add `start`, the exclusive prefix sum of `amount` per source, ordered by `bucket` and `order`."""
    bucket_keys = ["origin", "bucket"]
    offset_in_bucket = (
        F.sum(amount).over(Window.partitionBy(*bucket_keys).orderBy(*order)) - amount
    )
    bucket_total = F.sum(amount)
    bucket_offset = (
        F.sum(bucket_total).over(Window.partitionBy("origin").orderBy("bucket"))
        - bucket_total
    )
    return (
        rows.withColumn("within", offset_in_bucket)
        .join(
            rows.groupBy(*bucket_keys).agg(bucket_offset.alias("earlier")), bucket_keys
        )
        .withColumn("start", col("earlier") + col("within"))
        .drop("bucket", "earlier", "within")
    )


def _schedule_slots(
    quotas: DataFrame, total: int, num_slots: int, num_buckets: int
) -> DataFrame:
    """Assign each `slot` to a source, with `block` as its zero-based index among that source's slots."""
    spark = quotas.sparkSession

    # Binning the cumulative weights on a coarse grid turns the range join into an equi-join.
    def to_grid_cell(point: Column) -> Column:
        return floor(point * _GRID_CELLS / max(total, 1))

    first = col("first_point")
    last = col("first_point") + col("quota") - 1
    intervals = quotas.withColumn(
        "cell", explode(sequence(to_grid_cell(first), to_grid_cell(last)))
    )
    fraction = col("id").cast("decimal(13, 0)") * lit(_GOLDEN_FRACTION) % 1
    points = spark.range(num_slots, numPartitions=get_shuffle_partitions(spark)).select(
        col("id").alias("slot"), floor(fraction.cast("double") * total).alias("point")
    )
    assigned = (
        points.withColumn("cell", to_grid_cell(col("point")))
        .join(intervals, "cell")
        .filter(col("point").between(first, last))
        .select(
            "slot",
            "origin",
            floor(col("slot") / num_slots * num_buckets).alias("bucket"),
        )
    )
    return _with_start_offset(
        stage_low_footprint(assigned), ["slot"], lit(1)
    ).withColumnRenamed("start", "block")


def _split_into_blocks(
    doc_offsets: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Explode each document into one row per epoch and per `block` of its source that it overlaps."""
    start = col("start")
    end = col("end")
    block_start = col("block") * block_words
    blocks = sequence(floor(start / block_words), floor((end - 1) / block_words))
    piece_start = greatest(start, block_start)
    return (
        doc_offsets.withColumn("epoch", explode(indices(lit(max_epochs))))
        .withColumn("start", start + col("epoch") * col("source_size"))
        .withColumn("end", start + col("size"))
        .filter(start < end)
        .withColumn("block", explode(blocks))
        .withColumns(
            {
                "offset": piece_start - block_start,
                "first_word": piece_start - start,
                "words": least(end, block_start + block_words) - piece_start,
            }
        )
    )
