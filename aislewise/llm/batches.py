"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices, each exceeding `target_size` by at most its last item's size."""
    offsets = np.cumsum(sizes) - sizes
    starts = np.flatnonzero(np.diff(offsets // target_size, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds about `target_bytes` of `column`, which must be non-null."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch[column]).to_numpy(), target_bytes
        ):
            yield batch[row_slice]


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split large batches and coalesce small ones, for work that benefits from large batches."""
    pending, pending_bytes = [], 0
    for batch in split_batches_by_bytes(batches, column, target_bytes // 8):
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= target_bytes:
            yield pa.concat_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary or string array and each value's start offset."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets[:-1] - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, starts: np.ndarray) -> pa.LargeBinaryArray:
    """Rebuild a binary array from the output of `flatten_bytes` without copying the data."""
    buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + count)` into one array."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def flatten(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list array, returning each element's row index and the elements."""
    lengths = pc.list_value_length(lists).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten()


def unflatten_lists(
    row_idx: np.ndarray, values: np.ndarray | pa.Array, row_count: int
) -> pa.ListArray:
    """Rebuild a list array from the output of `flatten`. `row_idx` need not be sorted."""
    offsets = np.concatenate(
        [[0], np.cumsum(np.bincount(row_idx, minlength=row_count))]
    )
    sorted_values = values.take(np.argsort(row_idx, kind="stable"))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), sorted_values)


def lookup_indices(values: np.ndarray | pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is missing."""
    return (
        pc.index_in(values, value_set=value_set)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
