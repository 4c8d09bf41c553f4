"""Exact top-k inner product search using branch and bound over one ball tree per shard.

A ball's scores are bounded above by ``dot(q, centre) + radius * norm(q)``. Balls are visited in
descending order of that bound until it falls below the kth score. See Ram and Gray, "Maximum
inner-product search using cone trees" (KDD 2012). Vectors are quantised to integers, so scores and
ties are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, floor, lit, transform

from forecourt.llm.search_trees import LEAF_SIZE, TopKCandidates, MedianTree
from forecourt.llm.sharded_search import (
    ShardLayout,
    select_finite_vectors,
    search_shards,
)

# Relative tolerance that widens the bounds so they stay valid despite floating-point rounding.
_ROUNDING_TOLERANCE = 1e-9
# Below this squared norm, the inner product of two vectors cannot overflow 64 bits.
_MAX_SQUARED_NORM = 9.2e18


def _project_onto_split_axis(points: np.ndarray) -> np.ndarray:
    pivot_a = points[np.linalg.norm(points - points[0], axis=1).argmax()]
    pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
    return points @ (pivot_b - pivot_a)


class BallTree:
    """A ball tree over one shard's integer vectors. A candidate's cost is its negated score."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> None:
        self._tree = tree = MedianTree(
            vectors.astype(float), _project_onto_split_axis, leaf_size
        )
        self._ids = ids[tree.order]
        self._vectors = vectors[tree.order]
        balls = [self._vectors[node_slice] for node_slice in tree.runs]
        self._centres = np.array([ball.mean(axis=0) for ball in balls])
        pairs = zip(balls, self._centres, strict=True)
        radii = np.array(
            [np.linalg.norm(ball - centre, axis=1).max() for ball, centre in pairs]
        )
        self._radii = radii + _ROUNDING_TOLERANCE * (
            radii + np.linalg.norm(self._centres, axis=1)
        )

    def search(self, query: np.ndarray, top_k: TopKCandidates) -> None:
        """Score leaves in best-first order, pruning those whose bound is below the kth score."""
        upper_bounds = self._centres @ query + self._radii * np.linalg.norm(query)
        for leaf in self._tree.best_first(-upper_bounds, top_k.kth_cost):
            top_k.offer(self._ids[leaf], -(self._vectors[leaf] @ query))


def _quantise_vectors(df: DataFrame, scale: float) -> DataFrame:
    sq_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + (F.abs(x * scale) + 1) ** 2
    )
    valid_df = select_finite_vectors(df).where(sq_norm < _MAX_SQUARED_NORM)
    return valid_df.withColumn(
        "vector", transform("vector", lambda x: floor(x * scale))
    )


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    scale: float = 1024,
    layout: ShardLayout = ShardLayout(),
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    The score is the inner product after quantising each component ``x`` to ``floor(scale * x)``.
    Ties go to the smaller id. A query never matches its own id, and returns fewer than ``k`` rows
    if there are too few candidates. Rows with a null id are dropped, as are vectors that are null,
    contain a null or non-finite component, or have a norm so large that a score could overflow
    64 bits. See ``search_shards`` for the handling of duplicate ids and mixed dimensions.
    """
    quantised = [_quantise_vectors(df, scale) for df in (vectors, queries)]
    matches = search_shards(*quantised, BallTree, pa.int64(), k, layout)
    return matches.select("query_id", "rank", "vec_id", (-col("cost")).alias("score"))
