"""The top levels (trunk) of a suffix tree, holding the contexts too frequent for a single shard.

The trunk routes each token to the shards that count and score it. The next-symbol table of each
frequent context is partitioned into *table* shards by next symbol. Longer contexts that have it as
a suffix are partitioned into *branch* shards by the preceding symbol. A token is routed to one
branch shard and to the table shards of that branch's ancestors.

An n-gram is a token's symbol followed by the preceding symbols, most recent first, padded with
`NONE` beyond the previous text's end marker. The symbols of the frequent context are stripped from
an n-gram when it is routed to a branch shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np
import pandas as pd

from aislewise.llm.symbols import END, NONE, Alphabet

# Placeholder for the entire frequent context in n-grams routed to a table shard.
CONTEXT = END

_NGRAMS_PER_BATCH = 2**18


def iter_ngrams(symbols: np.ndarray, depth: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (start offset, n-grams) batches for complete texts, with one n-gram per column."""
    padded = np.pad(symbols, (depth, 0), constant_values=END)
    for start in range(0, len(symbols), _NGRAMS_PER_BATCH):
        chunk = padded[start : start + depth + _NGRAMS_PER_BATCH]
        ngrams = np.stack(
            [chunk[depth - lag : len(chunk) - lag] for lag in range(depth + 1)]
        )
        for lag in range(1, depth):
            ngrams[lag + 1 :, np.flatnonzero(ngrams[lag] == END)] = NONE
        yield start, ngrams


@dataclass(frozen=True)
class Trunk:
    """The contexts that occur at least `shard_size` times, indexed as states. State 0 is the root.

    For each state, `phrases` holds its symbols (most recent first), `suffixes` its suffix link,
    `seen` its occurrence count, and `kinds` the number of distinct symbols that follow it.
    """

    alphabet: Alphabet
    shard_size: int
    phrases: np.ndarray
    suffixes: np.ndarray
    seen: np.ndarray
    kinds: np.ndarray

    @classmethod
    def of(cls, alphabet: Alphabet, shard_size: int, depth: int) -> Self:
        """Build a trunk containing the root and the frequent single-symbol contexts."""
        zero = np.zeros(1, np.int64)
        token_count = np.array([alphabet.tokens])
        root = cls(
            alphabet, shard_size, np.full((1, depth), NONE), zero, token_count, zero
        )
        symbols, counts = alphabet.frequent(shard_size)
        return root.extended(np.zeros_like(symbols), symbols, counts)

    def extended(
        self, states: np.ndarray, symbols: np.ndarray, counts: np.ndarray
    ) -> Self:
        """Return a copy with a new context for each pair of state and frequent next symbol."""
        # A context may start with the previous text's end marker, but cannot extend past it.
        within_text = (states == 0) | (symbols != END)
        contexts = np.column_stack([symbols, self.phrases[states, :-1]])[within_text]
        suffixes = np.zeros(len(contexts), np.int64)
        for positions, matched_states in self._walk(contexts.T):
            suffixes[positions] = matched_states
        return replace(
            self,
            phrases=np.vstack([self.phrases, contexts]),
            suffixes=np.append(self.suffixes, suffixes),
            seen=np.append(self.seen, counts[within_text]),
            kinds=np.pad(self.kinds, (0, len(contexts))),
        )

    @property
    def depth(self) -> int:
        return self.phrases.shape[1]

    @property
    def tables(self) -> range:
        """The table shard ids. A state's ids remain stable as the trunk grows."""
        return range(self._firsts[len(self.seen)])

    @property
    def branches(self) -> range:
        return range(self.tables.stop, self._firsts[-1])

    def mask(self, shards: range) -> np.ndarray:
        shard_ids = np.arange(self.branches.stop)
        return (shards.start <= shard_ids) & (shard_ids < shards.stop)

    def owner(self, shards: np.ndarray | int) -> np.ndarray:
        """Return the state that owns each table or branch shard."""
        return (np.searchsorted(self._firsts, shards, side="right") - 1) % len(
            self.seen
        )

    def above(self, shard: int) -> list[int]:
        """Return the ancestor states used to smooth a shard, shortest first, excluding the root."""
        state, ancestors = self.owner(shard), []
        state = self.suffixes[state] if shard in self.tables else state
        while state:
            state, ancestors = self.suffixes[state], [int(state), *ancestors]
        return ancestors

    def table_of(self, states: np.ndarray | int, symbols: np.ndarray) -> np.ndarray:
        return self._firsts[states] + symbols % self._forks[states]

    def route(
        self, ngrams: np.ndarray, shard_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (token positions, shard ids, n-grams) batches for the shards in `shard_mask`."""
        branch_ngrams = ngrams.copy()
        branch_shards = self._branch_of(0, ngrams[1])
        for positions, states in self._walk(ngrams[1:]):
            table_shards = self.table_of(states, ngrams[0, positions])
            selected = shard_mask[table_shards]
            table_ngrams = np.full(
                (len(ngrams), np.count_nonzero(selected)), NONE, np.int32
            )
            table_ngrams[0], table_ngrams[1] = ngrams[0, positions[selected]], CONTEXT
            yield positions[selected], table_shards[selected], table_ngrams
            branch_ngrams[1:-1, positions], branch_ngrams[-1, positions] = (
                branch_ngrams[2:, positions],
                NONE,
            )
            branch_shards[positions] = self._branch_of(
                states, branch_ngrams[1, positions]
            )
        positions = np.flatnonzero(
            (branch_ngrams[1] != NONE) & shard_mask.take(branch_shards, mode="clip")
        )
        yield positions, branch_shards[positions], branch_ngrams.take(positions, axis=1)

    def _branch_of(
        self, states: np.ndarray | int, prev_symbols: np.ndarray
    ) -> np.ndarray:
        group = len(self.seen) + states
        return self._firsts[group] + prev_symbols % np.maximum(self._forks[group], 1)

    def _walk(self, contexts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each context length, yield the positions and states of matching frequent contexts."""
        # Frequent symbols have the lowest ids, so one comparison filters out most tokens.
        positions = np.flatnonzero(contexts[0] <= self._last_symbol)
        states = np.zeros(len(positions), np.int64)
        for symbols in contexts:
            states = self._spelled.get_indexer(
                states * self.alphabet.width + symbols[positions]
            )
            positions = positions[states > 0]
            states = states[states > 0]
            yield positions, states

    @cached_property
    def _last_symbol(self) -> int:
        return int(self.phrases.max())

    @cached_property
    def _spelled(self) -> pd.Index:
        """Index of states, keyed by suffix state * alphabet width + the symbol before the suffix."""
        lengths = np.count_nonzero(self.phrases, axis=1)
        earliest_symbols = self.phrases[np.arange(len(lengths)), lengths - 1]
        return pd.Index(self.suffixes * self.alphabet.width + earliest_symbols)

    @cached_property
    def _forks(self) -> np.ndarray:
        """The number of table shards per state, followed by the number of branch shards per state."""
        child_counts = np.bincount(self.suffixes[1:], self.seen[1:], len(self.seen))
        num_branches = (self.seen - child_counts) // self.shard_size + 1
        num_tables = np.append(0, self.seen[1:] // self.shard_size + 1)
        return np.append(
            num_tables, num_branches * (self.phrases[:, -1] == NONE)
        ).astype(np.int32)

    @cached_property
    def _firsts(self) -> np.ndarray:
        return np.append(0, np.cumsum(self._forks)).astype(np.int32)
