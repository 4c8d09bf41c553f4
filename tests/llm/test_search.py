"""Test nearest-neighbour and maximum inner product search against brute force."""

import math

import numpy as np
import pytest

from forecourt.llm import queries
from forecourt.llm.inner_products import BallTree, top_inner_products
from forecourt.llm.nearest_neighbours import (
    ProjectedKdTree,
    chi_square_quantile,
    nearest_neighbours,
)
from forecourt.llm.search_trees import TopKCandidates
from forecourt.llm.sharded_search import ShardLayout
from tests.llm.corpus import frame
from tests.support import table_rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>"
MULTI_SHARD_LAYOUT = ShardLayout(shard_rows=200, block_queries=16)
INVALID_VECTOR_ROWS = [
    (-100, None),
    (-200, [None] + [1.0] * 15),
    (-300, [math.nan] * 16),
    (-400, [math.inf] + [1.0] * 15),
    (None, [1.0] * 16),
]


class CountingLeaders(TopKCandidates):
    offered = 0

    def offer(self, ids, costs):
        self.offered += len(ids)
        super().offer(ids, costs)


def make_random_vectors():
    """Return (id, vector) rows with varying norms, a third of which share the same vector."""
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(3000, 16)) * rng.uniform(0.2, 2, (3000, 1))).astype(
        np.float32
    )
    matrix[::3] = 3 * matrix[0]
    return list(enumerate(matrix.tolist()))


def distances(matrix, query):
    return np.sqrt(((matrix - query) ** 2).sum(axis=1))


def negative_products(matrix, query):
    return -np.floor(1024 * matrix).astype(int) @ np.floor(1024 * query).astype(int)


def brute_force_search(rows, cost_fn):
    ids = [vec_id for vec_id, _ in rows]
    matrix = np.array([vector for _, vector in rows])
    hits = []
    for query_id, query in zip(ids, matrix):
        if query_id % 100 == 0:
            candidates = sorted(
                hit
                for hit in zip(cost_fn(matrix, query).tolist(), ids)
                if hit[1] != query_id
            )
            hits += [
                (query_id, rank, hit_id, cost)
                for rank, (cost, hit_id) in enumerate(candidates[:10], 1)
            ]
    return sorted(hits)


def search(spark, operator, rows, **options):
    vectors = frame(spark, rows, VECTOR_SCHEMA)
    hits = operator(vectors, vectors.where("vec_id % 100 = 0"), **options)
    return sorted(map(tuple, hits.collect()))


def assert_recall(hits, rows):
    vectors = {vec_id: np.array(vector) for vec_id, vector in rows}
    exact_hits = brute_force_search(rows, distances)
    assert [hit[:2] for hit in hits] == [hit[:2] for hit in exact_hits]
    assert hits == sorted(hits, key=lambda hit: (hit[0], hit[3], hit[2]))
    for query_id, _, hit_id, distance in hits:
        assert distance == pytest.approx(
            np.linalg.norm(vectors[query_id] - vectors[hit_id]), abs=1e-12
        )
    assert len(
        {hit[::2] for hit in hits} & {hit[::2] for hit in exact_hits}
    ) >= 0.95 * len(exact_hits)


def test_inner_products_are_exact_across_shards_and_blocks(spark, no_shortcuts):
    rows = [*make_random_vectors(), (5000, [0.0] * 16)]
    edge_case_rows = [*INVALID_VECTOR_ROWS, (-500, [1e30] * 16), *rows[:5]]
    hits = search(
        spark, top_inner_products, rows + edge_case_rows, layout=MULTI_SHARD_LAYOUT
    )
    assert hits == [
        (*hit[:3], -hit[3]) for hit in brute_force_search(rows, negative_products)
    ]


def test_nearest_neighbours_meet_recall_target_and_break_ties_by_id(
    spark, no_shortcuts
):
    rows = make_random_vectors()
    edge_case_rows = [*INVALID_VECTOR_ROWS, (5000, [0.0] * 16), *rows[:5]]
    hits = search(
        spark, nearest_neighbours, rows + edge_case_rows, layout=MULTI_SHARD_LAYOUT
    )
    assert_recall(hits, rows)
    assert [hit[2] for hit in hits if hit[0] == 300] == list(range(0, 30, 3))


def test_recall_on_corpus_embeddings(spark, corpus_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in table_rows(corpus_dir, "embeddings")
    ]
    hits = sorted(map(tuple, queries.euclidean_neighbours(spark, corpus_dir).collect()))
    assert_recall(hits, [row for row in rows if row[1]])


@pytest.mark.parametrize("operator", [nearest_neighbours, top_inner_products])
def test_handles_few_candidates_mismatched_dimensions_and_empty_input(spark, operator):
    rows = [(0, [1.0, 0.0]), (2, [1.0, 0.0]), (1, [1.0, 0.0]), (100, [1.0]), (200, [])]
    assert [hit[:3] for hit in search(spark, operator, rows)] == [(0, 1, 1), (0, 2, 2)]
    assert search(spark, operator, []) == []


@pytest.mark.parametrize("kind", ["kd", "ball"])
def test_trees_prune_clustered_vectors_and_shared_bound_improves_pruning(kind):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 32))[rng.integers(40, size=8000)]
    points = np.floor(1024 * (centres + 0.05 * rng.normal(size=centres.shape))).astype(
        int
    )
    ids = np.arange(len(points))
    quantile = chi_square_quantile(0.99, 8)
    tree = (
        BallTree(ids, points)
        if kind == "ball"
        else ProjectedKdTree(ids, points, 8, quantile, 1)
    )
    unbounded = CountingLeaders(10, 0, None)
    tree.search(points[0], unbounded)
    bounded = CountingLeaders(
        10, 0, (unbounded.found[0][0] - 0.9 * abs(unbounded.found[0][0]), 0)
    )
    tree.search(points[0], bounded)
    assert bounded.offered < unbounded.offered < 0.7 * len(points)
    assert bounded.found == []


@pytest.mark.parametrize(
    "probability, degrees, value",
    [(0.95, 1, 3.841), (0.5, 2, 1.386), (0.9, 7, 12.017), (0.99, 8, 20.090)],
)
def test_chi_square_quantiles_match_published_values(probability, degrees, value):
    assert chi_square_quantile(probability, degrees) == pytest.approx(value, abs=1e-3)
