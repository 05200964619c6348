"""A frequent-pattern tree (FP-tree; Han, Pei and Yin, 2000), stored in flat arrays."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

_ROOT = -1


class PatternTree(NamedTuple):
    """A prefix tree over rows of items, in which rows with a common prefix share a path.

    For each node, `parents` holds its parent, `weights` the summed multiplicity of the rows that
    pass through it, and `places` the input index of one of the items that it represents.
    """

    parents: np.ndarray
    weights: np.ndarray
    places: np.ndarray

    @classmethod
    def of(
        cls, items: np.ndarray, lengths: np.ndarray, multiplicities: np.ndarray
    ) -> Self:
        """Build the tree level by level from concatenated rows of dense, zero-based item ids."""
        parents, weights, item_indices = np.zeros((3, len(items)), np.int64)
        starts = np.cumsum(lengths) - lengths
        rows = np.arange(len(lengths))
        current_nodes = np.full(len(lengths), _ROOT)
        num_nodes = 0
        for depth in range(lengths.max(initial=0)):
            rows = rows[lengths[rows] > depth]
            positions = starts[rows] + depth
            edge_keys = current_nodes[rows] * len(items) + items[positions]
            _, first_indices, children = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            new_nodes = slice(num_nodes, num_nodes + len(first_indices))
            parents[new_nodes], item_indices[new_nodes] = (
                current_nodes[rows[first_indices]],
                positions[first_indices],
            )
            current_nodes[rows] = num_nodes + children
            np.add.at(weights, current_nodes[rows], multiplicities[rows])
            num_nodes = new_nodes.stop
        return cls(parents[:num_nodes], weights[:num_nodes], item_indices[:num_nodes])

    def lineages(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield every (node, ancestor) pair exactly once, batched by increasing distance."""
        nodes = np.arange(len(self.parents))
        ancestors = self.parents
        while (has_ancestor := ancestors != _ROOT).any():
            nodes = nodes[has_ancestor]
            ancestors = ancestors[has_ancestor]
            yield nodes, ancestors
            ancestors = self.parents[ancestors]
