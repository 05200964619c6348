"""Exact substring deduplication of a corpus, using suffix arrays.

A *window* is a string of `length` bytes within one text. A byte is removed if a window that covers
it also occurs earlier: in a document with a smaller id, or at a smaller offset in the same one.

A suffix array of the corpus does not fit on one machine, so windows are partitioned into shards
such that equal windows are co-located, and each shard builds its own:

1. A window's *anchor* (minimizer) is the minimum hash of its short substrings. Equal windows have
   equal anchors and adjacent windows usually share one, so one row represents about 35 windows. A
   window whose anchor is unique has no duplicate and is filtered out.
2. The remaining windows are partitioned by their anchor's `home`, the hashed key of one text chunk
   containing that anchor. Adjacent windows with the same `home` are shuffled as a single fragment.
3. The shard's suffix array and LCP array identify the windows that have an earlier occurrence.
4. A `home` too large for one shard is salted. Each part is deduplicated separately, and the
   remaining windows go through another pass, with the hash of the whole window as the anchor.

Hashes are only used for partitioning. Duplicates are confirmed on the bytes, so the result is
exact. Bloom filters keep unique text out of all shuffles, as far as their bounded size allows.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from aislewise.llm.batches import split_batches_by_bytes, flatten_bytes
from aislewise.llm.key_filter import may_match
from aislewise.llm.suffix_array import common_prefix_lengths, suffix_array
from aislewise.llm.tables import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    pack_rows,
    stage_low_footprint,
    unpack_rows,
)
from aislewise.llm.text import let, to_utf8
from aislewise.operators.skew import get_shuffle_partitions
from aislewise.sources.scratch import discard, tidying

PASSAGE_BYTES = 100
SHARD_BYTES = 2**17

# Maximum windows per chunk. Texts are split into overlapping chunks so that each fits in a shard.
_PIECE_WINDOWS = 4096
# Small shards are sorted together, in blocks that fit in the CPU cache.
_BLOCK_BYTES = 2**17
# Oversized shards are assigned to tasks in groups of about this size.
_HOMES_AT_ONCE = 2**16
_PIECE = (*DOCUMENT_KEY_COLUMNS, "start")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_RUNS = "doc long, doc_hash long, start long, offset int, windows int, anchor long, sightings int"
_FINDINGS = "doc long, doc_hash long, start long, end long, data binary"


def find_repeated_passages(
    docs: DataFrame, length: int = PASSAGE_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the maximal removed `spans` and the `kept` bytes for each row.

    Spans are half-open ranges of UTF-8 bytes. Null, empty and short texts are unchanged. Duplicate
    rows count as one document and get the same result. Null ids sort last, and different texts with
    the same id are ordered by their hash. Very long texts are searched in small chunks.
    """
    rows = docs.select(*document_key(), "doc_id", to_utf8("text").alias("data"))
    candidates, unaffected = _join_spans(
        rows, _find_duplicate_spans(docs, length, shard_bytes)
    )
    candidates = candidates.withColumn(
        "kept", _remove_spans(col("data"), as_text=False)
    )
    return candidates.unionByName(unaffected, allowMissingColumns=True).select(
        "doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        coalesce("kept", "data").alias("kept"),
    )


def remove_repeated_passages(
    docs: DataFrame, length: int = PASSAGE_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove the spans found by `find_repeated_passages` from `text` and update `n_chars`.

    All rows are returned. A character split by a span boundary is dropped entirely. A text may
    become empty; a null text stays null.
    """
    candidates, unaffected = _join_spans(
        pack_rows(docs), _find_duplicate_spans(docs, length, shard_bytes)
    )
    return unpack_rows(
        candidates, _remove_spans(to_utf8("row.text"), as_text=True)
    ).union(unpack_rows(unaffected))


def _join_spans(rows: DataFrame, spans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Left-join `spans` to the rows that may match, and return the rest separately, unshuffled."""
    may_have_spans = may_match(spans.select("doc"))
    return rows.filter(may_have_spans).join(
        spans, list(DOCUMENT_KEY_COLUMNS), "left"
    ), rows.filter(~may_have_spans)


def _find_duplicate_spans(docs: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return the sorted duplicate `spans` of each document that has any."""
    if not 0 < 16 * length <= shard_bytes:
        raise ValueError(
            "length must be positive, and a shard must hold at least 16 windows"
        )
    chunks = _split_into_chunks(docs, length, min(_PIECE_WINDOWS, shard_bytes // 16))
    pass_results = []
    for pass_index in count():
        anchor_bytes = length if pass_index else max(length // 3, 1)
        with tidying(docs.sparkSession) as retain:
            routes = _route_fragments(chunks, length, anchor_bytes, pass_index)
            shards = _shards(chunks, routes, shard_bytes, pass_index)
            search = partial(_search_shards, length=length)
            pass_result = retain(
                stage_low_footprint(shards.mapInArrow(search, _FINDINGS))
            )
        pass_results.append(pass_result)
        chunks = pass_result.filter(isnotnull("data")).drop("end")
        if chunks.isEmpty():
            break
    duplicates = reduce(DataFrame.unionByName, pass_results).filter(isnull("data"))
    spans = stage_low_footprint(
        _merge_spans(duplicates, DOCUMENT_KEY_COLUMNS, "start", "end")
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )
    discard(*pass_results)
    return spans


def _split_into_chunks(docs: DataFrame, length: int, windows: int) -> DataFrame:
    """Split texts into (`start`, `data`) chunks so that every window lies in exactly one chunk."""

    def to_chunks(data: Column) -> Column:
        return transform(
            sequence(lit(0), F.length(data) - length, lit(windows)),
            lambda start: struct(
                start.cast("long").alias("start"),
                substring(data, start + 1, windows + length - 1).alias("data"),
            ),
        )

    eligible_docs = docs.filter(octet_length("text") >= length)
    keyed_docs = eligible_docs.select(*document_key(), "text")
    return keyed_docs.select(
        *DOCUMENT_KEY_COLUMNS, inline(let(to_utf8("text"), to_chunks))
    )


def _merge_spans(
    spans: DataFrame, by: Sequence[str], start: str, end: str
) -> DataFrame:
    """Merge adjacent or overlapping spans in each group. Groups lie within one document."""
    window_spec = Window.partitionBy(*by).orderBy(start)
    prev_max_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("apart", col(start) > prev_max_end)
        .withColumn("island", count_if("apart").over(window_spec))
        .groupBy(*by, "island")
        .agg(F.min(start).alias(start), F.max(end).alias(end))
        .drop("island")
    )


def _route_fragments(
    pieces: DataFrame, length: int, anchor_bytes: int, seed: int
) -> DataFrame:
    """Return each chunk's possibly duplicated fragments (`offset`, `size`) and their `home` key."""
    find_runs = partial(
        _find_anchor_runs, length=length, anchor_bytes=anchor_bytes, seed=seed
    )
    runs = stage_low_footprint(pieces.mapInArrow(find_runs, _RUNS))
    # Staged so that Spark can split a skewed anchor in the join; it does not after an aggregate.
    shard_keys = stage_low_footprint(
        runs.groupBy("anchor")
        .agg(
            F.sum("sightings").alias("sightings"),
            F.min(xxhash64(*_PIECE)).alias("home"),
        )
        .filter(col("sightings") > 1)
        .drop("sightings")
    )
    candidate_runs = runs.filter(may_match(shard_keys.select("anchor"))).join(
        shard_keys, "anchor"
    )
    candidate_runs = candidate_runs.withColumn("stop", col("offset") + col("windows"))
    size = col("stop") - col("offset") + length - 1
    routes = stage_low_footprint(
        _merge_spans(candidate_runs, (*_PIECE, "home"), "offset", "stop")
        .withColumn("size", size)
        .drop("stop")
    )
    discard(runs, shard_keys)
    return routes


def _shards(
    pieces: DataFrame, routes: DataFrame, shard_bytes: int, seed: int
) -> DataFrame:
    """Return the fragments' bytes, clustered by `shard`. `split` flags rows of a salted `home`."""
    num_partitions = get_shuffle_partitions(pieces.sparkSession)
    salt = pmod(xxhash64(lit(seed), *_PIECE, "offset"), "parts")
    partition_id = pmod(coalesce(col("first_task") + salt, "home"), lit(num_partitions))
    routed_chunks = pieces.filter(
        may_match(stage_low_footprint(routes.select("doc", "start").distinct()))
    )
    # Later passes have few fragments left, and smaller parts would only require more passes.
    min_bytes = shard_bytes if seed else min(shard_bytes, SHARD_BYTES // 8)
    fragments = (
        routes.join(
            _find_oversized_shards(routes, min_bytes, shard_bytes), "home", "left"
        )
        .join(routed_chunks.dropDuplicates(list(_PIECE)), list(_PIECE))
        .select(
            *DOCUMENT_KEY_COLUMNS,
            (col("start") + col("offset")).alias("start"),
            substring("data", col("offset") + 1, col("size")).alias("data"),
            xxhash64("home", salt).alias("shard"),
            isnotnull("parts").alias("split"),
            partition_id.cast("int").alias("task"),
        )
    )
    return fragments.repartitionById(num_partitions, "task").sortWithinPartitions(
        "shard"
    )


def _find_oversized_shards(
    routes: DataFrame, min_bytes: int, max_bytes: int
) -> DataFrame:
    """Return `parts` and `first_task` for each `home` larger than a shard or a task's even share.

    Parts are assigned to tasks round-robin, key by key, to avoid skew from hash collisions.
    """
    total_bytes = routes.agg(zeroifnull(F.sum("size"))).first()[0]
    part_bytes = min(
        max(total_bytes // get_shuffle_partitions(routes.sparkSession), min_bytes),
        max_bytes,
    )
    group = pmod("home", lit(total_bytes // (part_bytes * _HOMES_AT_ONCE) + 1))
    cumulative_parts = F.sum("parts").over(Window.partitionBy(group).orderBy("home"))
    return stage_low_footprint(
        routes.groupBy("home")
        .agg(ceil(F.sum("size") / part_bytes).alias("parts"))
        .filter(col("parts") > 1)
        .withColumn("first_task", F.hash(group) + cumulative_parts)
    )


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the covered width at each step."""
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        values = combine(values[:-step], values[step:])
        covered_width += step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _MULTIPLIER
    mixed += right
    mixed ^= mixed >> np.uint64(29)
    return mixed


def _window_starts(
    values: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated bytes, each value's offset, and a mask of full-window starts."""
    text, starts = flatten_bytes(values)
    is_window = np.ones(len(text), bool)
    is_window[(starts[:, None] - np.arange(1, length)).ravel()] = False
    return text, starts, is_window


def _stretches(mask: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of true values, split before each break."""
    continues_run = np.concatenate([[False], mask[1:] & mask[:-1], [False]])
    continues_run[breaks] = False
    return np.flatnonzero(mask & ~continues_run[:-1]), np.flatnonzero(
        mask & ~continues_run[1:]
    )


def _deduplicate_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop duplicate chunks within each batch, since no later step could split identical keys."""
    for batch in batches:
        keys = np.column_stack([batch[name].to_numpy() for name in _PIECE])
        yield batch.take(np.unique(keys, axis=0, return_index=True)[1])


def _find_anchor_runs(
    batches: Iterable[pa.RecordBatch], length: int, anchor_bytes: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per run of windows that share an anchor.

    `sightings` is 2 if the run may contain duplicates within itself, and 1 otherwise.
    """
    for batch in split_batches_by_bytes(
        _deduplicate_chunks(batches), "data", _BLOCK_BYTES
    ):
        text, starts, is_window = _window_starts(batch["data"], length)
        hashes = _sliding_reduce(
            text + np.uint64(256 * seed + 1), anchor_bytes, _hash_pair
        )
        anchors = _sliding_reduce(hashes, length - anchor_bytes + 1, np.minimum)
        same_anchor = anchors[1:] == anchors[:-1]
        first, last = _stretches(
            is_window, np.append(starts, np.flatnonzero(~same_anchor) + 1)
        )
        # If the minimum hash slides out of the window but the anchor is unchanged, it occurs again.
        repeat_positions = np.flatnonzero(
            same_anchor & (hashes[: len(same_anchor)] == anchors[:-1])
        )
        has_repeat = np.searchsorted(repeat_positions, last) > np.searchsorted(
            repeat_positions, first
        )
        chunk_indices = np.searchsorted(starts, first, side="right") - 1
        yield pa.record_batch(
            {
                **{name: batch[name].take(chunk_indices) for name in _PIECE},
                "offset": (first - starts[chunk_indices]).astype(np.int32),
                "windows": (last - first + 1).astype(np.int32),
                "anchor": anchors[first].view(np.int64),
                "sightings": has_repeat.astype(np.int32) + 1,
            }
        )


def _search_shards(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Buffer complete shards into blocks and search each block for duplicates."""
    pending: list[pa.RecordBatch] = []
    for batch in split_batches_by_bytes(batches, "data", _BLOCK_BYTES):
        shards = batch["shard"].to_numpy()
        last_shard_start = int(np.searchsorted(shards, shards[-1]))
        if (
            last_shard_start
            or pending
            and pending[-1]["shard"][-1].as_py() != shards[0]
        ):
            yield from _search_block(
                pa.concat_batches([*pending, batch[:last_shard_start]]), length
            )
            pending = []
        pending.append(batch[last_shard_start:])
    if pending:
        yield from _search_block(pa.concat_batches(pending), length)


def _search_block(block: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Yield the spans that occur earlier in the block, then unresolved spans with their `data`."""
    block = block.sort_by([(name, "ascending") for name in _PIECE])
    text, starts, is_window = _window_starts(block["data"], length)
    suffixes = suffix_array(text, length)
    group_starts = np.flatnonzero(
        common_prefix_lengths(text, suffixes, length) < length
    )
    earliest = np.minimum.reduceat(
        np.where(is_window[suffixes], suffixes, len(text)), group_starts
    )
    is_duplicate = np.empty(len(text), bool)
    is_duplicate[suffixes] = suffixes > np.repeat(
        earliest, np.diff(group_starts, append=len(text))
    )

    is_split = block["split"].to_numpy(zero_copy_only=False)
    is_unresolved = ~is_duplicate & np.repeat(
        is_split, np.diff(starts, append=len(text))
    )
    for mask, with_data in ((is_duplicate, False), (is_unresolved, True)):
        first, last = _stretches(mask & is_window, starts)
        fragment_indices = np.searchsorted(starts, first, side="right") - 1
        shift = block["start"].to_numpy()[fragment_indices] - starts[fragment_indices]
        data = [
            text[a : b + length].tobytes() if with_data else None
            for a, b in zip(first, last)
        ]
        yield pa.record_batch(
            {
                **{
                    name: block[name].take(fragment_indices)
                    for name in DOCUMENT_KEY_COLUMNS
                },
                "start": first + shift,
                "end": last + length + shift,
                "data": pa.array(data, pa.binary()),
            }
        )


def _remove_spans(data: Column, as_text: bool) -> Column:
    """Return `data` with the row's `spans` removed.

    The result is null for rows without spans, so that their texts never leave the JVM.
    """

    def strip_spans(content: bytes | None, spans: list[dict]) -> bytes | str | None:
        if content is None:
            return None
        bounds = [
            0,
            *(bound for span in spans for bound in span.values()),
            len(content),
        ]
        remaining = b"".join(
            content[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        return remaining.decode(errors="ignore") if as_text else remaining

    @arrow_udf("string" if as_text else "binary")
    def strip_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        remaining = map(strip_spans, texts.to_pylist(), spans.to_pylist())
        return pa.array(remaining, pa.string() if as_text else pa.binary())

    return strip_spans_udf(when(isnotnull("spans"), data), "spans")
