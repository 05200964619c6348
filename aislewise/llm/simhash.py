"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints are split into blocks. Two fingerprints within a small Hamming distance must match on
whole blocks, so they are bucketed by block values and compared only within each bucket.

Identical fingerprints are deduplicated first. Oversized buckets are split recursively by the same
rule on the bits that still vary within them, so no bucket is truncated and no match is lost.
Each bucket emits a spanning forest of its matches instead of every pair.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    bitwise_not,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    getbit,
    greatest,
    least,
    lit,
    row_number,
    size,
    struct,
    transform,
    xxhash64,
)

from aislewise.graph.components import find_connected_components
from aislewise.llm.batches import slice_by_size, flatten
from aislewise.llm.key_filter import may_match
from aislewise.llm.tables import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    pack_rows,
    stage_low_footprint,
    unpack_rows,
)
from aislewise.llm.text import (
    ascii_lower,
    indices,
    let,
    shingle,
    split_word_chunks,
    words,
)
from aislewise.operators.skew import HotKeys, salted_join
from aislewise.sources.scratch import discard, tidying

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_BUCKET_SIZE = 1024

# At Hamming distance 3 this gives keys of about 32 bits, so each hash table has billions of buckets.
_MATCHING_BLOCKS = 3
_BUCKET_KEY = ["mask", "bits"]
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's key, id and `fingerprint`, the bitwise majority of its XXH64 shingle hashes.

    ASCII letters are lowercased first. A text with fewer than `shingle_words` words forms a single
    shingle, and a text with no words gets fingerprint 0.
    """

    def hash_chunk(chunk: Column, chunk_index: Column) -> Column:
        def hash_shingles(tokens: Column) -> Column:
            min_shingles = least(size(tokens), (chunk_index == 0).cast("int"))
            starts = indices(greatest(size(tokens) - shingle_words + 1, min_shingles))
            return transform(
                starts, lambda start: xxhash64(shingle(tokens, start, shingle_words))
            )

        return let(
            words(ascii_lower(concat(chunk["own"], chunk["ahead"]))), hash_shingles
        )

    def add_fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = _majority_bits(batch["hashes"])
            yield batch.drop_columns("hashes").append_column(
                "fingerprint", fingerprints
            )

    hashed = docs.select(
        *document_key(),
        col("doc_id").cast("long"),
        F.flatten(
            transform(split_word_chunks("text", shingle_words - 1), hash_chunk)
        ).alias("hashes"),
    )
    return hashed.mapInArrow(
        add_fingerprints, "doc long, doc_hash long, doc_id long, fingerprint long"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's minimum id).

    Texts with no words share fingerprint 0 and are matched like any other. Duplicate rows get the
    same result. Rows with a null id are matched too; `component_id` is null only if every id in the
    component is null. Very long texts are tokenized chunk by chunk, and only their hashes are held
    in memory all at once.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per component: the lowest id, with ties broken by hash."""
    is_canonical = (col("doc") == col("first.doc")) & (
        col("doc_hash") == col("first.doc_hash")
    )
    with tidying(docs.sparkSession) as keep:
        by_document = _assign_components(docs, shingle_words, max_distance).groupBy(
            *DOCUMENT_KEY_COLUMNS
        )
        counts = by_document.agg(
            count("*").alias("rows"), bool_or(is_canonical).alias("stays")
        )
        duplicates = keep(stage_low_footprint(counts.filter("rows > 1 OR NOT stays")))
    rows = pack_rows(docs)
    maybe_duplicate = may_match(duplicates.select("doc"))
    dedup_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy(
        xxhash64(col("row").cast("string"))
    )
    deduped = (
        rows.filter(maybe_duplicate)
        .withColumn("copy", row_number().over(dedup_window))
        .filter("copy = 1")
    )
    retained = deduped.join(
        duplicates.filter("NOT stays"), list(DOCUMENT_KEY_COLUMNS), "left_anti"
    )
    return unpack_rows(retained).union(unpack_rows(rows.filter(~maybe_duplicate)))


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges (`fingerprint`, `other`) with the same connected components as all close pairs.

    The input must be unique on `fingerprint`.
    """
    if bucket_size < 2**max_distance:
        raise ValueError("bucket_size must be at least 2 ** max_distance")
    masks = array(*(lit(mask).cast("long") for mask in _block_masks(max_distance)))
    entries = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    verify = partial(_verify_candidates, max_distance=max_distance)
    edge_dfs = []
    while True:
        entries = entries.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        buckets = stage_low_footprint(
            entries.groupBy(*_BUCKET_KEY)
            .agg(count("*").alias("size"), varying_bits.alias("varying"))
            .filter(col("size") > 1)
        )
        members = stage_low_footprint(
            HotKeys.among(buckets, _BUCKET_KEY).join(entries, buckets, _BUCKET_KEY)
        )
        discard(buckets)
        small_buckets = members.filter(col("size") <= bucket_size).groupBy(*_BUCKET_KEY)
        candidates = small_buckets.agg(
            collect_list("fingerprint").alias("members")
        ).select("members")
        edge_dfs.append(
            stage_low_footprint(
                candidates.mapInArrow(verify, "fingerprint long, other long")
            )
        )

        oversized = members.filter(col("size") > bucket_size)
        if oversized.isEmpty():
            discard(members)
            return reduce(DataFrame.unionByName, edge_dfs)
        refined_mask = explode(_refine_masks(col("varying"), max_distance + 1))
        entries = stage_low_footprint(
            oversized.select("fingerprint", refined_mask.alias("mask")).distinct()
        )
        discard(members)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, id and fingerprint, with its component's canonical key and id as `first`."""
    rows = stage_low_footprint(compute_fingerprints(docs, shingle_words))
    fingerprints = stage_low_footprint(
        rows.groupBy("fingerprint").agg(
            F.min(struct(*DOCUMENT_KEY_COLUMNS, "doc_id")).alias("first")
        )
    )
    components = find_connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    )
    membership = stage_low_footprint(
        fingerprints.join(components, col("fingerprint") == col("node"), "left").select(
            "fingerprint", "first", coalesce("group", "fingerprint").alias("group")
        )
    )
    canonical_docs = stage_low_footprint(
        membership.groupBy("group").agg(F.min("first").alias("first"))
    )
    assignments = stage_low_footprint(
        salted_join(membership.drop("first"), canonical_docs, ["group"])
    )
    return salted_join(rows, assignments, ["fingerprint"])


def _block_masks(max_distance: int) -> list[int]:
    """Return a signed 64-bit mask for each combination of blocks that a close pair could match on."""
    num_blocks = max_distance + _MATCHING_BLOCKS
    blocks = [
        (1 << 64 * (i + 1) // num_blocks) - (1 << 64 * i // num_blocks)
        for i in range(num_blocks)
    ]
    masks = map(sum, combinations(blocks, _MATCHING_BLOCKS))
    return [mask - (mask >> 63 << 64) for mask in masks]


def _refine_masks(varying_bits: Column, num_blocks: int) -> Column:
    """Return `num_blocks` masks, each with a bucket's constant bits and one block of its varying bits."""

    def build_masks(positions: Column) -> Column:
        return transform(
            indices(lit(num_blocks)),
            lambda block: aggregate(
                F.filter(positions, lambda _, i: i % num_blocks == block),
                bitwise_not(varying_bits),
                lambda mask, pos: mask.bitwiseOR(
                    call_function("shiftleft", lit(1).cast("long"), pos)
                ),
            ),
        )

    return let(
        F.filter(indices(lit(64)), lambda pos: getbit(varying_bits, pos) == 1),
        build_masks,
    )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    """Return the bits set in more than half of the hashes in each list."""
    result = np.zeros((len(hashes), 8), np.uint8)
    lengths = pc.list_value_length(hashes).to_numpy()
    for chunk in slice_by_size(lengths + 256, 2**18):
        row_ids, values = flatten(hashes[chunk])
        hash_bytes = values.to_numpy().view(np.uint8).reshape(-1, 8)
        num_bins = 256 * (chunk.stop - chunk.start)
        for byte_index in range(8):
            counts = np.bincount(
                256 * row_ids + hash_bytes[:, byte_index], minlength=num_bins
            ).reshape(-1, 256)
            is_majority = 2 * (counts @ _BITS_OF_BYTE) > lengths[chunk, None]
            result[chunk, byte_index] = np.packbits(
                is_majority, axis=1, bitorder="little"
            )[:, 0]
    return pa.array(result.view(np.int64)[:, 0])


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each bucket and emit an edge from each non-root member to its component root."""
    for batch in batches:
        sizes = pc.list_value_length(batch["members"]).to_numpy().astype(np.int64)
        for chunk in slice_by_size(sizes**2, 2**22):
            bucket_ids, members = flatten(batch["members"][chunk])
            members = members.to_numpy().view(np.uint64)
            distinct, node_ids = np.unique(members, return_inverse=True)
            left, right = _find_close_pairs(
                members, np.cumsum(sizes[chunk])[bucket_ids], max_distance
            )
            roots = _find_component_roots(
                len(distinct), node_ids[left], node_ids[right]
            )
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            signed = distinct.view(np.int64)
            yield pa.record_batch(
                {"fingerprint": signed[non_roots], "other": signed[roots[non_roots]]}
            )


def _find_close_pairs(
    members: np.ndarray, bucket_end: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a 2 x N array of index pairs that share a bucket and are within `max_distance` bits."""
    pairs = []
    left, offset = np.arange(len(members)), 1
    while len(left := left[left + offset < bucket_end[left]]):
        matches = left[
            np.bitwise_count(members[left] ^ members[left + offset]) <= max_distance
        ]
        pairs.append(np.stack([matches, matches + offset]))
        offset += 1
    return np.concatenate(pairs, axis=1)


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node id in each node's connected component, using vectorized union-find."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
