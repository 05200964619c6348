"""Suffix array construction for one block of bytes, using two-stage sorting (Itoh and Tanaka, 1999).

Suffixes are ordered by their first `depth` bytes only. That is enough to find repeats of that
length, and it bounds the work on repetitive text.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from aislewise.llm.batches import concat_ranges

_COMPARE_BATCH_SIZE = 4096


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of a non-empty text, in sorted order.

    Only S-type suffixes (those smaller than their successors, about half) are sorted directly.
    """
    run_starts = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
    run_lengths = np.diff(run_starts, append=len(text))
    # Within a run of identical bytes, every suffix has the same type (S or L) as the last one.
    is_s_type_run = np.append(text[run_starts[:-1]] < text[run_starts[1:]], False)
    s_suffixes = np.flatnonzero(np.repeat(is_s_type_run, run_lengths))
    return _induced_sort(
        text,
        _radix_sort_suffixes(text, s_suffixes, depth),
        concat_ranges(0, run_lengths),
    )


def common_prefix_lengths(
    text: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP array: each suffix's common prefix length with the previous one, up to `depth`."""
    prefixes = sliding_window_view(np.pad(text, (0, depth)), depth + 1)
    lcp = np.zeros(len(text), np.int64)
    for start in range(1, len(text), _COMPARE_BATCH_SIZE):
        batch = suffixes[start - 1 : start + _COMPARE_BATCH_SIZE]
        batch_prefixes = prefixes[batch]
        mismatches = batch_prefixes[1:] != batch_prefixes[:-1]
        mismatches[:, depth] = True
        min_lengths = len(text) - np.maximum(batch[1:], batch[:-1])
        lcp[start : start + _COMPARE_BATCH_SIZE] = np.minimum(
            mismatches.argmax(axis=1), min_lengths
        )
    return lcp


def _radix_sort_suffixes(
    text: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Radix sort suffixes eight bytes at a time. Each pass sorts only out-of-order groups of ties."""
    padded = np.pad(text, (0, depth + 8))
    digits = np.ndarray(len(text) + depth, ">u8", padded, strides=1).astype(np.uint64)
    order = starts[np.argsort(digits[starts])]
    is_tied = np.ones(max(len(order) - 1, 0), bool)
    for offset in range(0, depth, 8):
        keys = digits[offset:][order]
        inversions = np.flatnonzero(is_tied & (keys[1:] < keys[:-1]))
        if len(inversions):
            boundaries = np.flatnonzero(np.concatenate([[True], ~is_tied, [True]]))
            group_ids = np.unique(np.searchsorted(boundaries, inversions, side="right"))
            group_sizes = boundaries[group_ids] - boundaries[group_ids - 1]
            indices = concat_ranges(boundaries[group_ids - 1], group_sizes)
            sorted_indices = indices[
                np.lexsort((keys[indices], np.repeat(group_ids, group_sizes)))
            ]
            order[indices], keys[indices] = order[sorted_indices], keys[sorted_indices]
        is_tied &= keys[1:] == keys[:-1]
    return order


def _induced_sort(
    text: np.ndarray, s_suffixes: np.ndarray, run_offsets: np.ndarray
) -> np.ndarray:
    """Induce the order of the L-type suffixes in one scan over the first-byte buckets.

    L-type suffixes are larger than their successors. They come first in their bucket, in the order
    of their successors, which the scan has already visited.
    """
    bucket_sizes = np.bincount(text, minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    bucket_starts = bucket_ends - bucket_sizes
    s_counts = np.bincount(text[s_suffixes], minlength=256)
    suffixes = np.empty(len(text), np.int64)
    suffixes[concat_ranges(bucket_ends - s_counts, s_counts)] = s_suffixes

    next_free = bucket_starts.copy()
    suffixes[next_free[text[-1]]] = len(text) - 1
    next_free[text[-1]] += 1
    for byte in np.flatnonzero(bucket_sizes):
        # Runs of this byte induce into the same bucket: all run ends first, then earlier positions.
        run_ends = suffixes[bucket_starts[byte] : next_free[byte]]
        distances = concat_ranges(1, run_offsets[run_ends])
        run_suffixes = np.repeat(run_ends, run_offsets[run_ends]) - distances
        suffixes[next_free[byte] :][: len(distances)] = run_suffixes[
            np.argsort(distances, kind="stable")
        ]

        predecessors = suffixes[bucket_starts[byte] : bucket_ends[byte]] - 1
        induced = predecessors[(predecessors >= 0) & (text[predecessors] > byte)]
        counts = np.bincount(text[induced], minlength=256)
        suffixes[concat_ranges(next_free, counts)] = induced[
            np.argsort(text[induced], kind="stable")
        ]
        next_free += counts
    return suffixes
