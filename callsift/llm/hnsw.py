"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over one shard.

Nodes are numbered from the highest level down, so layer ``l`` is one flat adjacency array for the
lowest node ids, and node 0 is the entry point. Searches are batched and vectorized.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

NO_NODE = -1
SEARCH_BATCH_SIZE = 256

# A beam entry packs a squared distance, a node id and an "expanded" flag into one integer.
_EMPTY_ENTRY = np.iinfo(np.int64).max


def _entries(distances: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return (
        distances.astype(np.float32).view(np.int32).astype(np.int64) << 32 | nodes << 1
    )


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return np.where(entries == _EMPTY_ENTRY, NO_NODE, (entries & 0xFFFFFFFF) >> 1)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", vectors, vectors)


@dataclass(frozen=True)
class HnswGraph:
    """Single-precision points and one adjacency array per layer, with a row for each node."""

    points: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, points: np.ndarray, degree: int, beam_width: int) -> Self:
        """Build from randomly ordered points. Each layer is ``1 / degree`` of the one below."""
        sizes = [len(points)]
        while sizes[-1] >= degree:
            sizes.append(sizes[-1] // degree)
        widths = [2 * degree] + [degree] * len(sizes)
        graph = cls(
            points, [np.full(shape, NO_NODE, np.int32) for shape in zip(sizes, widths)]
        )
        start = 1
        for level in reversed(range(len(sizes))):
            while start < sizes[level]:
                stop = min(sizes[level], start + min(start, SEARCH_BATCH_SIZE))
                graph._insert(np.arange(start, stop), level, degree, beam_width)
                start = stop
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return up to ``beam_width`` neighbours per query, nearest first, ``NO_NODE``-padded."""
        return _decode_node_ids(
            self._explore(queries, self._descend(queries, 0), 0, beam_width)
        )

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        nearest = np.zeros(len(queries), np.int64)
        for upper_level in reversed(range(level + 1, len(self.layers))):
            nearest = _decode_node_ids(
                self._explore(queries, nearest, upper_level, 1)[:, 0]
            )
        return nearest

    def _explore(
        self, queries: np.ndarray, entry_points: np.ndarray, level: int, beam_width: int
    ) -> np.ndarray:
        """Run beam search on one layer, expanding the nearest unexpanded node until none remain."""
        adjacency = self.layers[level]
        active = np.arange(len(queries))
        beams = np.full((len(queries), beam_width), _EMPTY_ENTRY)
        beams[:, 0] = _entries(
            _squared_norms(self.points[entry_points] - queries), entry_points
        )
        visited = np.zeros((len(queries), len(adjacency) + 1), bool)
        visited[active, entry_points] = visited[:, NO_NODE] = True
        while len(active):
            slots = (beams[active] & 1).argmin(axis=1)
            beams[active, slots] |= 1
            neighbours = adjacency[_decode_node_ids(beams[active, slots])]
            rows, columns = np.nonzero(~visited[active[:, None], neighbours])
            query_ids = active[rows]
            unvisited = neighbours[rows, columns]
            visited[query_ids, unvisited] = True
            candidates = np.full(neighbours.shape, _EMPTY_ENTRY)
            candidates[rows, columns] = _entries(
                _squared_norms(self.points[unvisited] - queries[query_ids]), unvisited
            )
            merged = np.sort(np.hstack([beams[active], candidates]))[:, :beam_width]
            beams[active] = merged
            active = active[~(merged & 1).all(axis=1)]
        return beams

    def _insert(
        self, batch: np.ndarray, level: int, degree: int, beam_width: int
    ) -> None:
        points = self.points[batch]
        # Nodes in the same batch cannot reach each other through the graph yet.
        peers = _entries(
            np.stack([_squared_norms(points - point) for point in points]), batch
        )
        np.fill_diagonal(peers, _EMPTY_ENTRY)
        nearest = self._descend(points, level)
        for layer in reversed(range(level + 1)):
            beams = self._explore(points, nearest, layer, beam_width)
            nearest = _decode_node_ids(beams[:, 0])
            candidates = _decode_node_ids(
                np.sort(np.hstack([beams, peers]))[:, :beam_width]
            )
            neighbours = self._diverse(batch, candidates, degree)
            self.layers[layer][batch, : neighbours.shape[1]] = neighbours
            self._link_back(batch, neighbours, self.layers[layer])

    def _link_back(
        self, batch: np.ndarray, neighbours: np.ndarray, adjacency: np.ndarray
    ) -> None:
        """Add reverse edges to the new nodes and prune rows that exceed the maximum degree."""
        is_mutual = (adjacency[neighbours] == batch[:, None, None]).any(axis=2)
        rows, columns = np.nonzero((neighbours != NO_NODE) & ~is_mutual)
        order = np.lexsort((columns, neighbours[rows, columns]))
        sources = batch[rows[order]]
        targets = neighbours[rows, columns][order]
        unique_targets, starts, target_rows = np.unique(
            targets, return_index=True, return_inverse=True
        )
        slots = np.arange(len(targets)) - starts[target_rows]
        max_degree = adjacency.shape[1]
        reverse_edges = np.full(
            (len(unique_targets), slots.max(initial=0) + 1), NO_NODE
        )
        reverse_edges[target_rows, slots] = sources
        merged = -np.sort(
            -np.hstack([adjacency[unique_targets], reverse_edges[:, :max_degree]])
        )
        adjacency[unique_targets] = merged[:, :max_degree]
        overflow_rows = np.flatnonzero(merged[:, max_degree] != NO_NODE)
        for start in range(0, len(overflow_rows), SEARCH_BATCH_SIZE):
            chunk = overflow_rows[start : start + SEARCH_BATCH_SIZE]
            adjacency[unique_targets[chunk]] = self._diverse(
                unique_targets[chunk], merged[chunk], max_degree
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select neighbours, preferring those closer to the node than to any already selected.

        This keeps edges in all directions, even out of a dense cluster. Pruned candidates backfill.
        """
        offsets = self.points[candidates] - self.points[nodes, None]
        distances = np.where(candidates == NO_NODE, np.inf, _squared_norms(offsets))
        order = distances.argsort(axis=1)
        rows = np.arange(len(nodes))
        dominates = 2 * offsets @ offsets.transpose(0, 2, 1) > distances[:, :, None]
        dominated = candidates == NO_NODE
        pruned = np.empty(candidates.shape, bool)
        for rank, column in enumerate(order.T):
            pruned[:, rank] = dominated[rows, column]
            dominated |= dominates[rows, column] & ~pruned[:, rank, None]
        selected = np.take_along_axis(
            order, pruned.argsort(kind="stable")[:, :max_degree], axis=1
        )
        return np.take_along_axis(candidates, selected, axis=1)
