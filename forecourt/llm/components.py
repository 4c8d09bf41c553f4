"""Connected components by iterative contraction, for graphs with 64-bit node ids."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from forecourt.session import join_lookup, spill

# Multiplying by a power of this odd number permutes the 64-bit integers.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find on index pairs, updating ``roots`` in place to each set's smallest index."""
    while (disjoint := roots[left] != roots[right]).any():
        left, right = left[disjoint], right[disjoint]
        left_root, right_root = roots[left], roots[right]
        np.minimum.at(
            roots, np.maximum(left_root, right_root), np.minimum(left_root, right_root)
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _find_local_roots(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-ranked node connected to it within a batch of edges."""
    multiplier = np.uint64(pow(_HASH_MULTIPLIER, order, 1 << 64)).view(np.int64)
    for batch in batches:
        endpoints = np.concatenate([batch["left"], batch["right"]])
        ranks, first_idx, codes = np.unique(
            endpoints * multiplier, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_idx]
        roots = np.arange(len(ranks))
        union_sets(roots, codes[: len(batch)], codes[len(batch) :])
        yield pa.record_batch(
            {"node": nodes, "label": nodes[roots], "rank": ranks[roots]}
        )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("left", "right"):
        labelled = edges.join(labels.withColumnRenamed("node", endpoint), endpoint)
        edges = labelled.withColumn(endpoint, col("label")).drop("label")
    return edges


def _simplify_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("left", "right").alias("left"), greatest("left", "right").alias(
        "right"
    )
    return spill(edges.where(col("left") != col("right")).select(*endpoints).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and component ``label`` for edges (``left``, ``right``), ignoring self-loops.

    Two nodes share a label if and only if they are connected. Each iteration merges every node
    into the lowest-ranked node connected to it in any batch of edges. Ranks are rehashed every two
    iterations: two collapse a star of any size, and a chain shrinks by a constant factor. Only
    aggregations and joins see all of a node's edges, so no component has to fit in a single task.
    """
    edges = _simplify_edges(edges)
    mappings = []
    while not edges.isEmpty():
        find_roots = partial(_find_local_roots, order=len(mappings) // 2)
        roots = edges.mapInArrow(find_roots, "node long, label long, rank long")
        mappings.append(
            spill(roots.groupBy("node").agg(min_by("label", "rank").alias("label")))
        )
        edges = _simplify_edges(_contract_edges(edges, mappings[-1]))
    labels = mappings.pop() if mappings else edges.toDF("node", "label")
    for mapping in reversed(mappings):
        joined = join_lookup(mapping, labels.toDF("label", "later"), ["label"], "left")
        labels = joined.select("node", coalesce("later", "label").alias("label"))
    return labels
