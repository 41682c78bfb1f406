"""Vamana proximity graph (Subramanya et al., 2019) and beam search for a single shard of vectors.

Points are inserted in batches of doubling size (Manohar et al., 2024), so that each step is vectorised across a whole
batch of searches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from trendspark.llm.arrays import get_segment_ids, concat_ranges, find_run_bounds

# Approximate number of query vector elements (queries x dimensions) per search batch.
BATCH_CELLS = 1 << 14
# Approximate number of pairwise candidate distances per pruning batch.
PRUNING_CELLS = 1 << 20

# A beam entry is packed into one int64: the top 32 bits of the squared distance, the node id and an expanded flag.
_EMPTY = np.int64(0x7FFFFFFF_FFFFFFFF)


@dataclass(frozen=True)
class ProximityGraph:
    """Graph of distinct ``points``, with adjacency lists in ``edges`` padded with -1. Searches start at node 0."""

    points: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, degree: int, beam: int, alpha: float
    ) -> ProximityGraph:
        """Build the graph by linking each point, in both directions, to a pruned set of the nodes its search expands.

        Pruning reserves a third of a node's ``degree`` for later reverse edges. Each node also gets an edge to the
        next node, so that every point stays reachable regardless of pruning.
        """
        graph = cls(points, np.full((len(points), degree), -1, np.int32))
        n_inserted = 1
        while n_inserted < len(points):
            new_nodes = np.arange(
                n_inserted,
                min(len(points), n_inserted + min(n_inserted, graph.batch_size)),
            )
            graph._prune(new_nodes, graph._walk(points[new_nodes], beam)[1], alpha)
            graph._link_back(new_nodes, alpha)
            n_inserted += len(new_nodes)
        next_nodes = np.roll(np.arange(len(points), dtype=np.int32), -1)
        next_nodes[(graph.edges == next_nodes[:, None]).any(axis=1)] = -1
        return cls(points, np.column_stack([graph.edges, next_nodes]))

    @property
    def batch_size(self) -> int:
        return min(256, max(16, BATCH_CELLS // self.points.shape[1]))

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the ``beam`` nearest nodes found for each query in the batch, padded with -1."""
        return self._walk(queries, beam)[0]

    def _walk(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run greedy beam search until every beam is fully expanded. Return the beams and the expanded nodes."""
        degree = self.edges.shape[1]
        row_stride = len(self.points) + 1
        beams = np.empty((len(queries), beam_width), np.int64)
        expanded = []
        # Each row holds an active search's beam, followed by scratch space for one node's neighbours.
        entries = np.full((len(queries), beam_width + degree), _EMPTY)
        entries[:, 0] = _pack_entries(queries - self.points[0], 0)
        # The last column is a sentinel for empty edge slots: as a flat offset, their -1 lands in the previous row.
        unvisited = np.ones((len(queries), row_stride), bool)
        unvisited[:, [0, -1]] = False
        active = np.arange(len(queries))
        nearest = np.zeros(len(queries), np.int64)
        while len(active):
            rows = np.arange(len(active))
            expanded.append(np.full(len(queries), -1))
            expanded[-1][active] = nodes = _unpack_nodes(entries[rows, nearest])
            entries[rows, nearest] |= 1
            neighbours = self.edges.take(nodes, axis=0)
            flat_idx = neighbours + active[:, None] * row_stride
            unvisited_idx = np.flatnonzero(unvisited.take(flat_idx))
            unvisited.put(flat_idx.take(unvisited_idx), False)
            row_idx = unvisited_idx // degree
            new_nodes = neighbours.take(unvisited_idx)
            diffs = self.points.take(new_nodes, axis=0)
            diffs -= queries.take(active.take(row_idx), axis=0)
            entries.put(
                unvisited_idx + (row_idx + 1) * beam_width,
                _pack_entries(diffs, new_nodes),
            )
            entries.sort(axis=1)
            nearest = (entries[:, :beam_width].astype(np.uint8) & 1).argmin(axis=1)
            if (finished := entries[rows, nearest] & 1 == 1).any():
                beams[active[finished]] = entries[finished, :beam_width]
                active = active[~finished]
                entries = entries[~finished]
                nearest = nearest[~finished]
        return _unpack_nodes(beams), np.column_stack(expanded)

    def _prune(self, nodes: np.ndarray, candidates: np.ndarray, alpha: float) -> None:
        """Link each node to its nearest candidates, skipping any that are ``alpha`` times closer to a selected one.

        Candidates closer to the node than to any selected one take priority, so a dense cluster cannot use every edge.
        """
        self.edges[nodes] = -1
        count = max(1, 2 * self.edges.shape[1] // 3)
        step = max(1, PRUNING_CELLS // candidates.shape[1] ** 2)
        for start in range(0, len(nodes), step):
            batch = nodes[start : start + step]
            batch_candidates = candidates[start : start + step]
            diffs = self.points.take(batch_candidates, axis=0)
            diffs -= self.points[batch, None]
            self.edges[batch, :count] = _robust_prune(
                batch_candidates, diffs @ diffs.swapaxes(1, 2), alpha, count
            )

    def _link_back(self, new_nodes: np.ndarray, alpha: float) -> None:
        row_idx, slot_idx = np.nonzero(self.edges[new_nodes] >= 0)
        order = np.argsort(self.edges[new_nodes[row_idx], slot_idx], kind="stable")
        source = new_nodes[row_idx][order]
        target = self.edges[new_nodes[row_idx], slot_idx][order]
        bounds = find_run_bounds(target)
        degree = self.edges.shape[1]
        targets = target[bounds[:-1]]
        counts = np.diff(bounds)
        out_degrees = (self.edges[targets] >= 0).sum(axis=1)
        padded_edges = np.pad(
            self.edges[targets],
            ((0, 0), (0, counts.max(initial=0))),
            constant_values=-1,
        )
        padded_edges[get_segment_ids(counts), concat_ranges(out_degrees, counts)] = (
            source
        )
        self.edges[targets] = padded_edges[:, :degree]
        overflow_idx = np.flatnonzero(out_degrees + counts > degree)
        for start in range(0, len(overflow_idx), self.batch_size):
            batch = overflow_idx[start : start + self.batch_size]
            self._prune(
                targets[batch],
                padded_edges[batch, : (out_degrees + counts)[batch].max()],
                alpha,
            )


def _robust_prune(
    candidates: np.ndarray, gram: np.ndarray, alpha: float, count: int
) -> np.ndarray:
    """Select up to ``count`` candidates per row. ``gram`` holds the inner products of their offsets from the node."""
    rows = np.arange(len(candidates))
    sq_dists = gram.diagonal(axis1=1, axis2=2).copy()
    sq_dists_to_selected = np.where(candidates < 0, -np.inf, np.inf).astype(
        sq_dists.dtype
    )
    # Priority is the rank by distance plus a penalty of one row width for each of the two pruning rules it fails.
    ranks = sq_dists.argsort(axis=1, kind="stable").argsort(axis=1).astype(np.int32)
    width = np.int32(sq_dists.shape[1])
    relaxed_sq_dists = sq_dists / alpha**2
    selected = np.empty((len(candidates), count), np.int32)
    for slot in range(count):
        priority = (
            ranks
            + width * (sq_dists_to_selected <= sq_dists)
            + width * (sq_dists_to_selected <= relaxed_sq_dists)
        )
        best = priority.argmin(axis=1)
        selected[:, slot] = np.where(
            priority[rows, best] < 2 * width, candidates[rows, best], -1
        )
        np.minimum(
            sq_dists_to_selected,
            sq_dists + sq_dists[rows, best, None] - 2 * gram[rows, best],
            out=sq_dists_to_selected,
        )
        sq_dists_to_selected[rows, best] = -np.inf
    return selected


def _pack_entries(diffs: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
    sq_dists = np.einsum("nd,nd->n", diffs, diffs).astype(np.float64)
    return sq_dists.view(np.int64) >> 32 << 32 | nodes << 1


def _unpack_nodes(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1
