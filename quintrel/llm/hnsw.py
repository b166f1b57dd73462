"""Hierarchical navigable small world (HNSW) index for maximum inner product search (Malkov and Yashunin 2018).

Each `vector_search` task runs this on its own shard. Queries are searched in batches, and nodes are inserted in
batches that are small relative to the graph, so every step is vectorised.
"""

from dataclasses import dataclass

import numpy as np

_BATCH = 256
_NO_NODE = -1


@dataclass(frozen=True)
class Graph:
    """An HNSW graph with nodes sorted by descending level, so each layer is a neighbour matrix for a prefix of them.

    `layers[0]` holds all nodes. Its last column links them in a ring, which keeps every node reachable.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Build a graph from `vectors`, which must be in random order. Layer sizes shrink by a factor of `degree`."""
        sizes = [len(vectors)]
        while sizes[-1] >= 2 * degree:
            sizes.append(sizes[-1] // degree)
        layers = [
            np.full((size, degree if level else 2 * degree), _NO_NODE, np.int32)
            for level, size in enumerate(sizes)
        ]
        graph = cls(_scale_to_float32(vectors), layers)
        num_inserted = 1
        while num_inserted < len(vectors):
            new_nodes = np.arange(
                num_inserted,
                min(num_inserted + min(num_inserted // 8 + 1, _BATCH), len(vectors)),
            )
            graph._insert(new_nodes, degree, beam)
            num_inserted += len(new_nodes)
        layers[0] = np.column_stack(
            [layers[0], np.roll(np.arange(len(vectors), dtype=np.int32), -1)]
        )
        return graph

    @classmethod
    def from_flat(
        cls,
        vectors: np.ndarray,
        sizes: np.ndarray,
        widths: np.ndarray,
        neighbours: np.ndarray,
    ) -> "Graph":
        flat_layers = np.split(neighbours, np.cumsum(sizes * widths)[:-1])
        return cls(
            _scale_to_float32(vectors),
            [layer.reshape(size, -1) for layer, size in zip(flat_layers, sizes)],
        )

    def flat(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each layer's node count and width, plus one flattened neighbour array with -1 for empty slots."""
        sizes, widths = np.array([layer.shape for layer in self.layers], np.int32).T
        return sizes, widths, np.concatenate([layer.ravel() for layer in self.layers])

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return up to `beam` nodes per query, padded with -1.

        Uses greedy search on the upper layers and beam search on the bottom layer.
        """
        queries = _scale_to_float32(queries, axis=1)
        entry_points = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:0:-1]:
            entry_points = self._search_layer(layer, queries, entry_points, 1)
        return self._search_layer(self.layers[0], queries, entry_points, beam)

    def _insert(self, new_nodes: np.ndarray, degree: int, beam: int) -> None:
        nearest = np.zeros((len(new_nodes), 1), np.int32)
        for layer in self.layers[::-1]:
            layer_nodes = new_nodes[new_nodes < len(layer)]
            nearest = self._search_layer(
                layer, self.vectors[new_nodes], nearest, beam if len(layer_nodes) else 1
            )
            if len(layer_nodes):
                # Nodes in the same batch are not reachable in the graph yet, so add them as candidates directly.
                batch_peers = np.where(
                    layer_nodes == layer_nodes[:, None], _NO_NODE, layer_nodes
                )
                candidates = np.hstack([nearest[: len(layer_nodes)], batch_peers])
                layer[layer_nodes, :degree] = self._select(
                    layer_nodes, candidates, degree, beam
                )
                self._link_back(layer, layer_nodes)

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.where(
            nodes == _NO_NODE,
            -np.inf,
            (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0],
        )

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Expand each query's best unexpanded node until its `beam` best nodes have all been expanded."""
        nodes = np.pad(
            entry_points,
            [(0, 0), (0, beam - entry_points.shape[1])],
            constant_values=_NO_NODE,
        )
        scores = self._scores(queries, nodes)
        unexpanded = nodes != _NO_NODE
        # Index -1 maps to an extra sentinel column, so empty slots always count as visited.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, _NO_NODE] = True
        np.put_along_axis(visited, nodes, True, axis=1)
        while len(active_rows := np.flatnonzero(unexpanded.any(axis=1))):
            best = unexpanded[active_rows].argmax(axis=1)
            unexpanded[active_rows, best] = False
            neighbours = layer[nodes[active_rows, best]]
            neighbours = np.where(
                visited[active_rows[:, None], neighbours], _NO_NODE, neighbours
            )
            visited[active_rows[:, None], neighbours] = True
            merged_scores = np.hstack(
                [scores[active_rows], self._scores(queries[active_rows], neighbours)]
            )
            order = np.argsort(-merged_scores, axis=1, kind="stable")[:, :beam]
            order += np.arange(len(active_rows))[:, None] * merged_scores.shape[1]
            scores[active_rows], nodes[active_rows] = merged_scores.take(
                order
            ), np.hstack([nodes[active_rows], neighbours]).take(order)
            unexpanded[active_rows] = np.hstack(
                [unexpanded[active_rows], neighbours != _NO_NODE]
            ).take(order)
        return nodes

    def _select(
        self,
        nodes: np.ndarray,
        candidates: np.ndarray,
        num_neighbours: int,
        max_candidates: int,
    ) -> np.ndarray:
        """Select `num_neighbours` neighbours per node using the HNSW diversity heuristic.

        Prefers candidates that are closer to the node than to any higher-ranked selected neighbour.
        """
        scores = self._scores(self.vectors[nodes], candidates)
        order = np.argsort(-scores, axis=1, kind="stable")[:, :max_candidates]
        candidates = np.take_along_axis(candidates, order, 1)
        scores = np.take_along_axis(scores, order, 1)
        candidate_vectors = self.vectors.take(candidates, axis=0)
        dominates = np.triu(
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            > scores[:, None, :],
            1,
        )
        pruned = candidates == _NO_NODE
        for rank in range(candidates.shape[1]):
            pruned |= dominates[:, rank] & ~pruned[:, rank, None]
        selection_order = np.argsort(
            pruned.astype(np.int8) + (candidates == _NO_NODE), axis=1, kind="stable"
        )
        return np.take_along_axis(candidates, selection_order[:, :num_neighbours], 1)

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse edges to `new_nodes` by reselecting each neighbour's edges from its existing and new ones."""
        rows, slots = np.nonzero(layer[new_nodes] != _NO_NODE)
        order = np.argsort(layer[new_nodes[rows], slots], kind="stable")
        sources = new_nodes[rows[order]]
        width = layer.shape[1]
        targets, starts, counts = np.unique(
            layer[sources, slots[order]], return_index=True, return_counts=True
        )
        for count in np.unique(counts):
            target_indices = np.flatnonzero(counts == count)
            for batch in np.split(
                target_indices, range(_BATCH, len(target_indices), _BATCH)
            ):
                candidates = np.hstack(
                    [
                        layer[targets[batch]],
                        sources[starts[batch, None] + np.arange(count)],
                    ]
                )
                layer[targets[batch]] = self._select(
                    targets[batch], candidates, width, width + count
                )


def _scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale by the maximum absolute value and cast to float32, which is precise enough for graph traversal.

    Scaling each query, or all nodes by the same factor, prevents overflow without changing the ranking.
    """
    return (
        vectors / np.abs(vectors).max(axis, keepdims=True, initial=np.finfo(float).tiny)
    ).astype(np.float32)
