"""Approximate Euclidean nearest-neighbour search using Gaussian random projections and a kd-tree.

The Gaussian distribution is 2-stable: with ``m`` projections, the ratio of squared projected
distance to squared true distance is chi-square with ``m`` degrees of freedom. Candidates are
verified in order of projected distance, until any point closer than the current kth would have been
found with the given confidence. See Sun, Wang, Qin, Zhang and Lin, "SRS" (PVLDB 8, 2014).
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists

from forecourt.llm.search_trees import LEAF_SIZE, TopKCandidates, MedianTree
from forecourt.llm.sharded_search import (
    ShardLayout,
    select_finite_vectors,
    search_shards,
)

# Tolerance for floating-point error between projections of equal vectors, relative to magnitude.
_ROUNDING_TOLERANCE = 1e-10


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF by recurrence, in steps of two degrees of freedom."""
    half = value / 2
    cdf = math.erf(math.sqrt(half)) if dof % 2 else 1.0
    for shape in np.arange(dof % 2 / 2, dof / 2):
        cdf -= math.exp(shape * math.log(half) - half - math.lgamma(shape + 1))
    return cdf


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the inverse of ``chi_square_cdf`` by bisection."""
    if not 0 < probability < 1:
        raise ValueError("the probability must lie between 0 and 1")
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(60):
        mid = (low + high) / 2
        if chi_square_cdf(mid, dof) < probability:
            low = mid
        else:
            high = mid
    return high


def _project_onto_widest_axis(points: np.ndarray) -> np.ndarray:
    return points[:, np.ptp(points, axis=0).argmax()]


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


class ProjectedKdTree:
    """A kd-tree over one shard's projected vectors, with a bounding box per node."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        projections: int,
        quantile: float,
        seed: int,
        leaf_size: int = LEAF_SIZE,
    ) -> None:
        self._directions = np.random.default_rng(seed).normal(
            size=(vectors.shape[1], projections)
        )
        projected = vectors @ self._directions
        self._tree = tree = MedianTree(projected, _project_onto_widest_axis, leaf_size)
        self._ids = ids[tree.order]
        self._vectors = vectors[tree.order]
        self._projected = projected[tree.order]
        self._lows = np.array([self._projected[span].min(axis=0) for span in tree.runs])
        self._highs = np.array(
            [self._projected[span].max(axis=0) for span in tree.runs]
        )
        self._stretch = math.sqrt(quantile)

    def search(self, query: np.ndarray, top_k: TopKCandidates) -> None:
        """Verify candidates leaf by leaf until the chi-square stopping condition is met."""
        projected_query = query @ self._directions
        tolerance = _ROUNDING_TOLERANCE * np.abs(query).max()
        box_dists = _row_norms(
            np.clip(projected_query, self._lows, self._highs) - projected_query
        )

        def get_search_radius() -> float:
            return self._stretch * top_k.kth_cost() + tolerance

        for leaf in self._tree.best_first(box_dists, get_search_radius):
            mask = (
                _row_norms(self._projected[leaf] - projected_query)
                <= get_search_radius()
            )
            top_k.offer(
                self._ids[leaf][mask], _row_norms(self._vectors[leaf][mask] - query)
            )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    projections: int = 8,
    confidence: float = 0.99,
    seed: int = 42,
    layout: ShardLayout = ShardLayout(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``distance``. Every vector is indexed, and a true
    neighbour is found with probability at least ``confidence``. Distances are exact, and ties go to
    the smaller id. Self-matches are excluded, and a query gets fewer than ``k`` rows if there are
    too few candidates. Rows with a null id, and vectors that are null, zero or contain a null or
    non-finite component, are filtered out. See ``search_shards`` for how duplicate ids and mixed
    dimensions are handled.
    """
    quantile = chi_square_quantile(confidence, projections)
    build_index = partial(
        ProjectedKdTree, projections=projections, quantile=quantile, seed=seed
    )
    is_nonzero = exists("vector", lambda x: x != 0)
    valid_dfs = [
        select_finite_vectors(df).where(is_nonzero) for df in (vectors, queries)
    ]
    neighbours_df = search_shards(*valid_dfs, build_index, pa.float64(), k, layout)
    return neighbours_df.withColumnRenamed("cost", "distance")
