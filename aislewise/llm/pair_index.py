"""Apply BPE merges to a batch of words, using an inverted index of pair positions.

The words are concatenated into one doubly linked list of symbols. The index maps the rank of each
mergeable pair to all positions where the pair occurs. Each step applies the lowest active rank at
all of its positions, then reindexes only the pairs adjacent to the merged symbols. Stale entries
are deleted lazily: they stay in the index and are skipped when their rank is processed.
"""

from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Separates words, and acts as a tombstone for a symbol that was merged into its predecessor.
_GAP = -1


class Merges:
    """A BPE merge table: rows of (left, right, merged) token ids, ordered by rank."""

    def __init__(self, rows: np.ndarray) -> None:
        left, right, merged = rows.T
        ranks = np.arange(len(rows))
        creation_rank = np.full(rows.max(initial=0) + 1, -1)
        np.maximum.at(creation_rank, merged, ranks)
        if (np.maximum(creation_rank[left], creation_rank[right]) >= ranks).any():
            raise ValueError(
                "unsupported tokenizer: a merge uses the result of a later one"
            )
        self.rows = rows
        pair_keys = _encode_pair_keys(left, right)
        order = np.argsort(pair_keys)
        self._pairs = np.append(pair_keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, -1).astype(np.int32)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or -1 if it has no merge rule."""
        pair_keys = _encode_pair_keys(left, right)
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(self._pairs[indices] == pair_keys, self._ranks[indices], -1)


class PairIndex:
    """An index of pair positions in a batch of words, given as flat `symbols` and word `starts`."""

    def __init__(self, merges: Merges, symbols: np.ndarray, starts: np.ndarray) -> None:
        word_offsets = np.append(starts, len(symbols))
        self._merges = merges
        self._gaps = word_offsets + np.arange(len(word_offsets))
        self._symbols = np.insert(symbols, word_offsets, _GAP)
        positions = np.arange(len(self._symbols), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._file(positions[:-1])

    def merge_all(self) -> pa.ListArray:
        """Apply all merges in ascending rank order, and return the token ids of each word."""
        while self._active:
            self._apply(heappop(self._active))
        token_positions = np.flatnonzero(self._symbols != _GAP)
        word_offsets = np.searchsorted(token_positions, self._gaps).astype(np.int32)
        return pa.ListArray.from_arrays(word_offsets, self._symbols[token_positions])

    def _apply(self, rank: int) -> None:
        symbols = self._symbols
        prev_pos = self._before
        next_pos = self._after
        left, right, merged = self._merges.rows[rank].tolist()
        positions = np.concatenate(self._positions.pop(rank))
        positions = positions[
            (symbols[positions] == left) & (symbols[next_pos[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.unique(positions))
        right_positions = next_pos[positions]
        successors = next_pos[right_positions]
        symbols[positions], symbols[right_positions] = merged, _GAP
        next_pos[positions], prev_pos[successors] = successors, positions
        self._file(np.concatenate([prev_pos[positions], positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in each run of a repeated symbol, keeping every other from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._after[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _file(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs that start at `positions` by their rank."""
        ranks = self._merges.ranks(
            self._symbols[positions], self._symbols[self._after[positions]]
        )
        mergeable = np.flatnonzero(ranks >= 0)
        if not len(mergeable):
            return
        order = mergeable[ranks[mergeable].argsort()]
        positions, ranks = positions[order], ranks[order]
        group_starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, (start, end) in zip(
            ranks[group_starts].tolist(), pairwise([*group_starts, len(positions)])
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heappush(self._active, rank)
            self._positions[rank].append(positions[start:end])


def _encode_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair into one int64 key, which is negative if either side is `_GAP`."""
    return left.astype(np.int64) << 32 | right
