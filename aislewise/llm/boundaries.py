"""A compressed set of byte offsets, based on Roaring bitmaps (Lemire et al., 2016).

Offsets are split into chunks of 65,536, and each chunk uses the smallest container type: typically
run-length encoding for character boundaries in ASCII text, a bitmap for other scripts, and a sorted
array for line starts. Select queries use cumulative cardinalities to find the container for a rank,
then select within that container.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np

CHUNK_SIZE = 2**16


class ArrayContainer(NamedTuple):
    """A container that stores its members as a sorted array."""

    members: np.ndarray

    @classmethod
    def of(cls, mask: np.ndarray) -> Self:
        return cls(np.flatnonzero(mask).astype(np.uint16))

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.members, offsets)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.members[ranks]


class BitmapContainer(NamedTuple):
    """A bitmap of 64-bit `words`. `before` holds the number of members preceding each word."""

    words: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, mask: np.ndarray) -> Self:
        words = np.packbits(
            np.pad(mask, (0, CHUNK_SIZE - len(mask))), bitorder="little"
        ).view("<u8")
        popcounts = np.bitwise_count(words)
        return cls(words, (np.cumsum(popcounts) - popcounts).astype(np.uint16))

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        word_idx, bit_idx = np.divmod(offsets, 64)
        low_bits_mask = (np.uint64(1) << bit_idx.astype(np.uint64)) - np.uint64(1)
        return self.before[word_idx] + np.bitwise_count(
            self.words[word_idx] & low_bits_mask
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word_idx = np.searchsorted(self.before, ranks, side="right") - 1
        bits = np.unpackbits(
            self.words[word_idx].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        above_rank = (
            bits.cumsum(axis=1, dtype=np.uint8)
            > (ranks - self.before[word_idx])[:, None]
        )
        return 64 * word_idx + above_rank.argmax(axis=1)


class RunContainer(NamedTuple):
    """A run-length encoded container.

    `starts` holds the first offset of each run. `before` holds the number of members preceding
    each run, followed by the total.
    """

    starts: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, mask: np.ndarray) -> Self:
        starts, ends = (
            np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
        )
        cumulative_counts = np.append(0, np.cumsum(ends - starts))
        return cls(starts.astype(np.uint16), cumulative_counts.astype(np.int32))

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        run = np.maximum(np.searchsorted(self.starts, offsets, side="right") - 1, 0)
        start_rank = self.before[run]
        return np.clip(
            start_rank + offsets - self.starts[run], start_rank, self.before[run + 1]
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, ranks, side="right") - 1
        return ranks - self.before[run] + self.starts[run]


Container = ArrayContainer | BitmapContainer | RunContainer


class BoundarySet(NamedTuple):
    """A set of offsets with one container per chunk, supporting rank and select queries.

    `before` holds the number of members preceding each chunk, followed by the total.
    """

    containers: Sequence[Container]
    before: np.ndarray

    @classmethod
    def of(cls, mask: np.ndarray) -> Self:
        """Build the set of offsets at which `mask` is true."""
        containers, cardinalities = [], [0]
        for start in range(0, len(mask), CHUNK_SIZE):
            chunk = mask[start : start + CHUNK_SIZE]
            cardinality = np.count_nonzero(chunk)
            n_runs = np.count_nonzero(chunk[1:] > chunk[:-1]) + 1
            byte_sizes = {
                ArrayContainer: 2 * cardinality,
                BitmapContainer: CHUNK_SIZE // 8 + 2 * CHUNK_SIZE // 64,
                RunContainer: 6 * n_runs,
            }
            containers.append(min(byte_sizes, key=byte_sizes.get).of(chunk))
            cardinalities.append(cardinality)
        return cls(containers, np.cumsum(cardinalities))

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        """Count the members less than each offset. Offsets must lie within the original mask."""
        chunk_ids, local_offsets = np.divmod(offsets, CHUNK_SIZE)
        ranks = self.before[chunk_ids]
        for container, query_idx in self._grouped(chunk_ids):
            ranks[query_idx] += container.rank(local_offsets[query_idx])
        return ranks

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the member at each zero-based rank."""
        chunk_ids = np.searchsorted(self.before, ranks, side="right") - 1
        offsets = chunk_ids * CHUNK_SIZE
        local_ranks = ranks - self.before[chunk_ids]
        for container, query_idx in self._grouped(chunk_ids):
            offsets[query_idx] += container.select(local_ranks[query_idx])
        return offsets

    def _grouped(self, chunk_ids: np.ndarray) -> Iterator[tuple[Container, np.ndarray]]:
        """Group queries by chunk, returning (container, query indices) pairs."""
        order = np.argsort(chunk_ids)
        unique_ids, starts = np.unique(chunk_ids[order], return_index=True)
        return zip(
            (self.containers[i] for i in unique_ids), np.split(order, starts[1:])
        )
