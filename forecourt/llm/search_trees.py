"""Shared kd-tree and ball tree utilities: median splits, best-first search and top-k tracking."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np

LEAF_SIZE = 128


class MedianTree:
    """A balanced binary tree in which each node covers a contiguous slice of ``order``.

    ``project_fn`` maps a node's points to one dimension, and the node is split at the median.
    """

    def __init__(
        self,
        points: np.ndarray,
        project_fn: Callable[[np.ndarray], np.ndarray],
        leaf_size: int,
    ) -> None:
        self.order = np.arange(len(points))
        self.runs = [slice(0, len(points))]
        self._first_child: dict[int, int] = {}
        for node, span in enumerate(self.runs):
            indices = self.order[span]
            if len(indices) > leaf_size:
                mid = len(indices) // 2
                self.order[span] = indices[
                    np.argpartition(project_fn(points[indices]), mid)
                ]
                self._first_child[node] = len(self.runs)
                self.runs += [
                    slice(span.start, span.start + mid),
                    slice(span.start + mid, span.stop),
                ]

    def best_first(
        self, lower_bounds: np.ndarray, limit: Callable[[], float]
    ) -> Iterator[slice]:
        """Yield leaves by ascending lower bound until all remaining bounds exceed ``limit()``."""
        node_bounds = lower_bounds.tolist()
        frontier = [(node_bounds[0], 0)]
        while frontier and frontier[0][0] <= limit():
            bound, node = heapq.heappop(frontier)
            left_child = self._first_child.get(node)
            if left_child is None:
                yield self.runs[node]
            else:
                for child in (left_child, left_child + 1):
                    heapq.heappush(frontier, (max(bound, node_bounds[child]), child))


class TopKCandidates:
    """Tracks a query's ``k`` lowest-cost candidates, breaking ties by smaller id.

    ``threshold`` is the ``(cost, id)`` of the kth candidate, which may come from other shards.
    """

    def __init__(
        self, k: int, query_id: int, threshold: tuple[float, int] | None
    ) -> None:
        self.found: list[tuple[float, int]] = []
        self._k = k
        self._query_id = query_id
        self._bar = threshold

    def kth_cost(self) -> float:
        """Return the maximum cost at which a candidate can still enter the top k."""
        return self._bar[0] if self._bar else np.inf

    def offer(self, ids: np.ndarray, costs: np.ndarray) -> None:
        """Merge candidates that beat the threshold into the top k, excluding self-matches."""
        mask = costs <= self.kth_cost()
        if not mask.any():
            return
        for candidate in zip(costs[mask].tolist(), ids[mask].tolist(), strict=True):
            if candidate[1] != self._query_id and (
                not self._bar or candidate < self._bar
            ):
                self.found.append(candidate)
        self.found = sorted(self.found)[: self._k]
        if len(self.found) == self._k:
            self._bar = self.found[-1]
