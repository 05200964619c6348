"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Nodes are numbered from the top layer down, so a layer of size n holds nodes 0 to n - 1 and node 0
is the entry point. Adjacency lists are stored in one flat array, layer by layer, with a fixed-width
row per node padded with -1. Inserts and searches are batched as vectorized array operations.
"""

from typing import Self

import numpy as np

from aislewise.llm.batches import concat_ranges

_LOCKSTEP_BATCH_SIZE = 256


class SmallWorldGraph:
    """HNSW graph over unit vectors, using the dot product as similarity (higher is nearer)."""

    def __init__(
        self, vectors: np.ndarray, degree: int, links: np.ndarray | None = None
    ) -> None:
        if degree < 2:
            raise ValueError("degree must be at least 2")
        shapes = [(len(vectors), 2 * degree)]
        while (size := shapes[-1][0] // degree) > 1:
            shapes.append((size, degree))
        layer_ends = np.cumsum([size * width for size, width in shapes])
        self.vectors = vectors.astype(np.float32)
        self.degree = degree
        self.links = np.full(layer_ends[-1], -1, np.int32) if links is None else links
        self.layers = [
            flat.reshape(shape)
            for flat, shape in zip(np.split(self.links, layer_ends[:-1]), shapes)
        ]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> Self:
        """Build the graph. `vectors` must be in random order, as the first ones form the upper layers."""
        graph = cls(vectors, degree)
        num_inserted = 1
        while num_inserted < len(vectors):
            # Nodes in the same batch cannot find each other, so keep batches small relative to the graph.
            batch_size = min(
                max(num_inserted // 8, 1),
                _LOCKSTEP_BATCH_SIZE,
                len(vectors) - num_inserted,
            )
            graph._insert(np.arange(num_inserted, num_inserted + batch_size), beam)
            num_inserted += batch_size
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return `beam` approximate nearest neighbours per unit query vector, unsorted and padded with -1."""
        queries = queries.astype(np.float32)
        candidates = np.zeros((len(queries), 1), np.int32)
        for layer in reversed(self.layers):
            beam_width = beam if layer is self.layers[0] else min(beam, self.degree)
            candidates = self._explore(layer, queries, candidates, beam_width)
        return candidates

    def _insert(self, nodes: np.ndarray, beam: int) -> None:
        candidates = np.zeros((len(nodes), 1), np.int32)
        for layer in reversed(self.layers):
            in_layer = nodes < len(layer)
            candidates = self._explore(
                layer, self.vectors[nodes], candidates, beam if in_layer.any() else 1
            )
            if in_layer.any():
                neighbours = self._diverse(nodes[in_layer], candidates[in_layer])[
                    :, : self.degree
                ]
                layer[nodes[in_layer], : neighbours.shape[1]] = neighbours
                self._link_back(
                    layer,
                    np.repeat(nodes[in_layer], neighbours.shape[1]),
                    neighbours.ravel(),
                )

    def _nearness(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        dot_products = (self.vectors[nodes] @ queries[:, :, None])[:, :, 0]
        return np.where(nodes >= 0, dot_products, -np.inf)

    def _explore(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run best-first search on a layer until every node in each query's beam has been expanded."""
        nodes = np.pad(
            entry_points,
            ((0, 0), (0, beam - entry_points.shape[1])),
            constant_values=-1,
        )
        similarity = self._nearness(queries, nodes)
        is_open = nodes >= 0
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        np.put_along_axis(visited, nodes, True, axis=1)
        while len(active := np.flatnonzero(is_open.any(axis=1))):
            best = np.where(is_open[active], similarity[active], -np.inf).argmax(axis=1)
            is_open[active, best] = False
            neighbours = layer[nodes[active, best]]
            unvisited = np.where(visited[active[:, None], neighbours], -1, neighbours)
            visited[active[:, None], neighbours] = True

            merged_similarity = np.hstack(
                [similarity[active], self._nearness(queries[active], unvisited)]
            )
            top_indices = np.argpartition(merged_similarity, -beam, axis=1)[:, -beam:]
            top_indices += np.arange(len(active))[:, None] * merged_similarity.shape[1]
            similarity[active] = merged_similarity.take(top_indices)
            nodes[active] = np.hstack([nodes[active], unvisited]).take(top_indices)
            is_open[active] = np.hstack([is_open[active], unvisited >= 0]).take(
                top_indices
            )
        return nodes

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Rank each node's candidates with the HNSW neighbour selection heuristic.

        Candidates are sorted nearest first, and any that is closer to an already selected candidate
        than to the node moves to the end. This spreads links across directions, so a dense cluster
        cannot take all of a node's links.
        """
        similarity = self._nearness(self.vectors[nodes], candidates)
        order = np.argsort(-similarity, axis=1, kind="stable")
        candidates, similarity = (
            np.take_along_axis(a, order, 1) for a in (candidates, similarity)
        )
        candidate_vectors = self.vectors[candidates]
        dominates = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            > similarity[:, None, :]
        )
        pruned = candidates < 0
        for i in range(candidates.shape[1] - 1):
            pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~pruned[:, i, None]
        return np.take_along_axis(
            candidates, np.argsort(pruned, axis=1, kind="stable"), 1
        )

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse edges for new links, reselecting neighbours for nodes over the maximum degree."""
        order = np.argsort(targets, kind="stable")[np.count_nonzero(targets < 0) :]
        nodes, counts = np.unique(targets[order], return_counts=True)
        max_degree = layer.shape[1]
        degrees = np.count_nonzero(layer[nodes] >= 0, axis=1)
        adjacency = np.pad(
            layer[nodes], ((0, 0), (0, counts.max())), constant_values=-1
        )
        adjacency[
            np.repeat(np.arange(len(nodes)), counts), concat_ranges(degrees, counts)
        ] = sources[order]
        overflowing = np.flatnonzero(degrees + counts > max_degree)
        for start in range(0, len(overflowing), _LOCKSTEP_BATCH_SIZE):
            batch = overflowing[start : start + _LOCKSTEP_BATCH_SIZE]
            adjacency[batch] = self._diverse(nodes[batch], adjacency[batch])
        layer[nodes] = adjacency[:, :max_degree]
