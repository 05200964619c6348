"""Training and scoring for one shard of a suffix tree.

A branch's n-grams include every occurrence of its contexts, so they can be counted, smoothed and
pruned independently of other branches. A shard of a frequent context's next-symbol table uses the
same representation, as a branch with a single context.
"""

from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa

from aislewise.llm.parcels import to_numpy_columns, deserialize_table, serialize_table
from aislewise.llm.symbols import NONE
from aislewise.llm.trunk import CONTEXT

_PAYLOAD_FIELDS = {
    "contexts": ("spelled", "states", "backoffs"),
    "entries": ("keys", "bonuses"),
}


class SymbolProbabilities(NamedTuple):
    """The `probability` of symbols in a context, and their leave-one-out estimate, `left_out`.

    Divergence is measured on the leave-one-out estimate. Otherwise, sampling noise from small
    counts would make every context appear to diverge.
    """

    probability: np.ndarray
    left_out: np.ndarray

    @classmethod
    def at_root(cls, counts: np.ndarray, total: int) -> Self:
        return cls(counts / total, (counts - 1) / (total - 1))

    def take(self, indices: np.ndarray) -> Self:
        return type(self)(self.probability[indices], self.left_out[indices])

    def refined(
        self, counts: np.ndarray, totals: np.ndarray, n_types: np.ndarray
    ) -> Self:
        """Return the Witten-Bell smoothed probabilities in a longer context.

        That context occurs `totals` times and is followed by `n_types` distinct symbols.
        """
        left_out_types = n_types - (counts == 1)
        return type(self)(
            (counts + n_types * self.probability) / (totals + n_types),
            (counts - 1 + left_out_types * self.left_out)
            / (totals - 1 + left_out_types),
        )

    def gains(self, counts: np.ndarray, prior: Self) -> np.ndarray:
        """Return each symbol's contribution to the divergence from the lower-order `prior`."""
        return counts * np.log(self.left_out / prior.left_out)

    def bonuses(self, counts: np.ndarray, n_types: np.ndarray) -> np.ndarray:
        """Return the log10 term added to the backoff for symbols seen after a longer context."""
        return np.log10(1 + counts / (n_types * self.probability))


class Branch(NamedTuple):
    """Retained contexts and their next symbols. State 0 is the frequent context that they extend.

    `spelled` holds the context key of each of the `states`: suffix state * width + the symbol
    preceding that suffix. `keys` encodes each observed entry as state * width + next symbol.
    """

    spelled: np.ndarray
    states: np.ndarray
    backoffs: np.ndarray
    keys: np.ndarray
    bonuses: np.ndarray

    @classmethod
    def grow(
        cls,
        ngrams: list[np.ndarray],
        counts: np.ndarray,
        probs: SymbolProbabilities,
        width: int,
        min_count: int,
        min_gain: float,
    ) -> Self:
        """Fit a branch to n-gram counts, given their symbols' `probs` in the frequent context."""
        rows = entry = np.arange(len(counts))
        state = np.zeros(len(counts), np.int64)
        state_offset = 1
        levels = []
        for prev_symbols in ngrams[1:]:
            state, context_keys = pd.factorize(state * width + prev_symbols[rows])
            totals = np.bincount(state, counts[rows])
            eligible = (context_keys % width != NONE) & (totals >= min_count)
            active = np.flatnonzero(eligible[state])
            rows = rows[active]
            parent_entry = entry[active]
            state = (np.cumsum(eligible) - 1)[state[active]]

            entry, keys = pd.factorize(state * width + ngrams[0][rows])
            entry_counts = np.bincount(entry, counts[rows])
            context_idx = keys // width
            prior_idx = np.empty(len(keys), np.int64)
            prior_idx[entry] = parent_entry
            prior = probs.take(prior_idx)
            totals = totals[eligible]
            n_types = np.bincount(context_idx)
            probs = prior.refined(
                entry_counts, totals[context_idx], n_types[context_idx]
            )
            gains = np.bincount(context_idx, probs.gains(entry_counts, prior))
            backoffs = np.log10(n_types / (totals + n_types))
            bonuses = prior.bonuses(entry_counts, n_types[context_idx])
            levels.append(
                (
                    context_keys[eligible],
                    gains,
                    backoffs,
                    keys + state_offset * width,
                    bonuses,
                )
            )
            state = state + state_offset
            state_offset = state_offset + len(backoffs)

        context_keys, gains, backoffs, keys, bonuses = map(np.concatenate, zip(*levels))
        retained = np.append(True, gains >= min_gain)
        for _ in levels:
            retained[context_keys[retained[1:]] // width] = True
        context_mask = retained[1:]
        entry_idx = np.flatnonzero(retained[keys // width])
        # Sorting the keys halves their stored size.
        entry_idx = entry_idx[np.argsort(keys[entry_idx])]
        return cls(
            context_keys[context_mask],
            np.flatnonzero(context_mask) + 1,
            backoffs[context_mask],
            keys[entry_idx],
            bonuses[entry_idx],
        )

    @classmethod
    def of_table(
        cls,
        symbols: np.ndarray,
        counts: np.ndarray,
        prior: SymbolProbabilities,
        width: int,
        total: int,
        n_types: int,
    ) -> tuple[Self, float]:
        """Build a branch from one shard of a frequent context's next-symbol table.

        Returns the branch and the shard's contribution to the context's divergence.
        """
        gain = prior.refined(counts, total, n_types).gains(counts, prior).sum()
        context = (
            np.array([value])
            for value in (CONTEXT, 1, np.log10(n_types / (total + n_types)))
        )
        return (
            cls(*context, symbols + np.int64(width), prior.bonuses(counts, n_types)),
            gain,
        )

    @classmethod
    def of_row(cls, row: dict) -> Self:
        tables = (
            to_numpy_columns(deserialize_table(row[name]), *fields)
            for name, fields in _PAYLOAD_FIELDS.items()
        )
        return cls(*(column for table in tables for column in table))

    def as_row(self) -> dict[str, bytes]:
        return {
            name: serialize_table(
                pa.table({field: getattr(self, field) for field in fields})
            )
            for name, fields in _PAYLOAD_FIELDS.items()
        }

    def scorer(self, width: int) -> Callable[[list[np.ndarray]], np.ndarray]:
        """Return a function mapping n-grams to this branch's log10 probability adjustments."""
        find_context, find_entry = (
            pd.Index(keys).get_indexer for keys in (self.spelled, self.keys)
        )
        bonuses = np.append(self.bonuses, 0)

        def score_ngrams(ngrams: list[np.ndarray]) -> np.ndarray:
            rows = np.arange(len(ngrams[0]))
            deltas = np.zeros(len(ngrams[0]))
            state = np.int64(0)
            for prev_symbols in ngrams[1:]:
                context_idx = find_context(state * width + prev_symbols[rows])
                rows = rows[context_idx >= 0]
                context_idx = context_idx[context_idx >= 0]
                state = self.states[context_idx]
                entry_idx = find_entry(state * width + ngrams[0][rows])
                deltas[rows] += self.backoffs[context_idx] + bonuses[entry_idx]
            return deltas

        return score_ngrams
