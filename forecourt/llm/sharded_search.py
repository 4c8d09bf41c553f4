"""Distributed top-k search of query blocks against vector shards, with a shared pruning threshold.

Each task holds one shard and one block, both of bounded size, and nothing is broadcast. Shards are
hash partitions of the table and are searched in waves of increasing size. Each wave uses the kth
result from earlier waves as its initial threshold, so it prunes from the first node and returns
only improvements: about ``k * WAVE_GROWTH`` rows per query, regardless of its shard count.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.llm.search_trees import TopKCandidates
from forecourt.session import create_local_dataframe, spill

MIN_SHARDS = 8
WAVE_GROWTH = 8


class ShardIndex(Protocol):
    """An index over the vectors of one shard."""

    def search(self, query: np.ndarray, top_k: TopKCandidates) -> None:
        """Update ``top_k`` with this shard's candidates for ``query``."""


@dataclass(frozen=True)
class ShardLayout:
    """Approximate number of vectors and queries that one task holds at a time."""

    shard_rows: int = 16_384
    block_queries: int = 4_096


def select_finite_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``vector`` (as doubles) from rows with an id and only finite values."""
    typed_df = df.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    return typed_df.where(col("vec_id").isNotNull() & is_finite)


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    return spill(df.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _explode_range(start: int, end: int) -> Column:
    return explode(sequence(lit(start), lit(end - 1)))


def _to_matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return values.reshape(len(table), len(values) // len(table))


def search_shards(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    build_index: Callable[[np.ndarray, np.ndarray], ShardIndex],
    cost_type: pa.DataType,
    k: int,
    layout: ShardLayout,
) -> DataFrame:
    """Find the ``k`` lowest-cost candidates for each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``cost``. Both inputs must have ``vec_id`` and
    ``vector`` columns, and are deduplicated by id, keeping the smallest vector. A query is compared
    only with vectors of the same dimension.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "cost": cost_type}
    )

    def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return schema.empty_table()
        shard = shard.sort_by("vec_id")
        index = build_index(shard["vec_id"].to_numpy(), _to_matrix(shard))
        hits = []
        for query, vector in zip(
            block.select(["vec_id", "bar"]).to_pylist(), _to_matrix(block)
        ):
            query_id, threshold = query["vec_id"], query["bar"]
            top_k = TopKCandidates(
                k, query_id, threshold and (threshold["cost"], threshold["vec_id"])
            )
            index.search(vector, top_k)
            hits += [
                {"query_id": query_id, "vec_id": vec_id, "cost": cost}
                for cost, vec_id in top_k.found
            ]
        return pa.Table.from_pylist(hits, schema)

    vectors_df = _deduplicate_by_id(vectors_df)
    queries_df = _deduplicate_by_id(queries_df)
    num_shards = max(MIN_SHARDS, math.ceil(vectors_df.count() / layout.shard_rows))
    num_blocks = max(1, math.ceil(queries_df.count() / layout.block_queries))
    vectors_df = vectors_df.withColumns(
        {"shard": _hash_partition_id(num_shards), "width": size("vector")}
    )
    queries_df = queries_df.withColumns(
        {"block": _hash_partition_id(num_blocks), "width": size("vector")}
    )
    group_keys = ["shard", "block", "width"]
    rank = row_number().over(Window.partitionBy("query_id").orderBy("cost", "vec_id"))
    hit_schema = from_arrow_schema(schema)

    top_k_df = create_local_dataframe(
        vectors_df.sparkSession, [], hit_schema
    ).withColumn("rank", rank)
    start = 0
    while start < num_shards:
        end = min(num_shards, max(1, start * WAVE_GROWTH))
        thresholds_df = top_k_df.where(col("rank") == k).select(
            struct("cost", "vec_id").alias("bar"), col("query_id").alias("vec_id")
        )
        wave_queries_df = queries_df.join(thresholds_df, "vec_id", "left").withColumn(
            "shard", _explode_range(start, end)
        )
        wave_vectors_df = vectors_df.where(col("shard").between(start, end - 1))
        groups = wave_vectors_df.withColumn(
            "block", _explode_range(0, num_blocks)
        ).groupBy(*group_keys)
        hits_df = groups.cogroup(wave_queries_df.groupBy(*group_keys)).applyInArrow(
            search_block, hit_schema
        )
        merged_df = top_k_df.drop("rank").unionByName(hits_df).withColumn("rank", rank)
        top_k_df = spill(merged_df.where(col("rank") <= k))
        start = end
    return top_k_df.select("query_id", "rank", "vec_id", "cost")
