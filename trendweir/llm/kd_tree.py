"""A KD-tree over one shard of vectors, searched best-first for many queries at once, in a task.

The tree is complete and lies in arrays: node 1 is the root, and node n has the children 2n and
2n + 1. A higher score is better, so a distance is scored as its negative square.
"""

from typing import NamedTuple, Self

import numpy as np

from trendweir.llm.arrays import parent_indices

METRICS = ("inner_product", "euclidean")

_MAX_ID = np.iinfo(np.int64).max


class KdTree(NamedTuple):
    """The points in the order of their leaves, and the tight box of every node."""

    ids: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> Self:
        """Split every node at the median of its widest dimension, a level at a time."""
        lows, highs, nodes = [points[:1]], [points[:1]], 1
        while True:
            offsets = _node_offsets(len(ids), nodes)
            lows.append(np.minimum.reduceat(points, offsets[:-1]))
            highs.append(np.maximum.reduceat(points, offsets[:-1]))
            if len(ids) <= nodes * max(leaf_size, 2):
                return cls(ids, points, np.concatenate(lows), np.concatenate(highs))
            node = parent_indices(offsets)
            widest = (highs[-1].astype(np.float64) - lows[-1]).argmax(axis=1)
            order = np.lexsort([points[np.arange(len(ids)), widest[node]], node])
            ids = ids[order]
            points = points[order]
            nodes = 2 * nodes

    def search(
        self,
        queries: np.ndarray,
        own_ids: np.ndarray,
        floors: np.ndarray,
        k: int,
        metric: str,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The (query number, id, score) of each query's best k points, ties to the smaller id.

        Points with the query's own id, or with a score below its floor, are left out. Each query
        keeps opening the waiting node of highest bound, and stops when that is below its k-th
        score so far.
        """
        leaves = len(self.low) // 2
        offsets = _node_offsets(len(self.ids), leaves)
        exact_queries, points = _promote_to_safe_dtype(queries, self.points)
        floors = floors.astype(np.float64)
        best = _TopKCandidates.none(
            len(queries), k, np.result_type(queries, self.points)
        )

        waiting = np.full((len(queries), 2 * leaves), -np.inf)
        waiting[:, 1] = self._bounds(
            queries, np.ones(len(queries), dtype=np.int64), metric
        )
        active = np.arange(len(queries))
        while len(active):
            nodes = waiting[active].argmax(axis=1)
            bounds = waiting[active, nodes]
            goes_on = (bounds >= floors[active]) & (bounds > -np.inf)
            active, nodes = active[goes_on], nodes[goes_on]
            waiting[active, nodes] = -np.inf

            rows = active[nodes < leaves]
            parents = nodes[nodes < leaves]
            for children in (2 * parents, 2 * parents + 1):
                waiting[rows, children] = self._bounds(queries[rows], children, metric)

            rows = active[nodes >= leaves]
            leaf = nodes[nodes >= leaves] - leaves
            members = offsets[leaf, None] + np.arange(np.diff(offsets).max())
            is_member = members < offsets[leaf + 1, None]
            members = np.where(is_member, members, 0)
            scores = _scores(exact_queries[rows], points[members], metric)
            ids = self.ids[members]
            counts = (
                is_member
                & (ids != own_ids[rows, None])
                & (scores >= floors[rows, None])
            )
            gains = counts.any(axis=1)
            best.offer(
                rows[gains], _TopKCandidates(ids[gains], scores[gains], counts[gains])
            )
            floors = np.where(best.is_filled[:, -1], best.scores[:, -1], floors)

        return (
            np.nonzero(best.is_filled)[0],
            best.ids[best.is_filled],
            best.scores[best.is_filled],
        )

    def _bounds(
        self, queries: np.ndarray, nodes: np.ndarray, metric: str
    ) -> np.ndarray:
        """A score that no point in each query's node exceeds, with a margin for rounding."""
        queries = queries.astype(np.float64)
        low, high = self.low[nodes], self.high[nodes]
        if metric == "inner_product":
            terms = np.maximum(queries * low, queries * high)
        else:
            terms = -((queries - np.clip(queries, low, high)) ** 2)
        bounds = terms.sum(axis=1) + 1e-9 * np.abs(terms).sum(axis=1)
        return np.maximum(bounds, -float(_MAX_ID)) if low.dtype.kind == "i" else bounds


class _TopKCandidates(NamedTuple):
    """For each query, a row of candidates of which only some places may be filled."""

    ids: np.ndarray
    scores: np.ndarray
    is_filled: np.ndarray

    @classmethod
    def none(cls, queries: int, k: int, score_type: np.dtype) -> Self:
        return cls(
            *(np.zeros((queries, k), kind) for kind in (np.int64, score_type, bool))
        )

    def offer(self, rows: np.ndarray, more: Self) -> None:
        merged = [
            np.hstack([own[rows], new]) for own, new in zip(self, more, strict=True)
        ]
        ids, scores, is_filled = merged
        order = np.lexsort([ids, -scores, ~is_filled])[:, : self.ids.shape[1]]
        for own, both in zip(self, merged, strict=True):
            own[rows] = np.take_along_axis(both, order, axis=1)


def _node_offsets(points: int, nodes: int) -> np.ndarray:
    return np.arange(nodes + 1) * points // nodes


def _promote_to_safe_dtype(
    queries: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Integers so large that a score might overflow become Python integers."""
    largest = max(np.abs(side.astype(np.float64)).max() for side in (queries, points))
    if points.dtype.kind == "i" and points.shape[1] * (2 * largest) ** 2 >= _MAX_ID:
        return queries.astype(object), points.astype(object)
    return queries, points


def _scores(queries: np.ndarray, points: np.ndarray, metric: str) -> np.ndarray:
    """The score of each query with each of its own points."""
    if metric == "inner_product":
        scores = np.einsum("qd,qpd->qp", queries, points)
    else:
        scores = -((points - queries[:, None]) ** 2).sum(axis=2)
    return (
        scores.clip(-_MAX_ID, _MAX_ID).astype(np.int64)
        if scores.dtype == object
        else scores
    )
