"""K-means on the TF-IDF vectors of model names, for one or many values of ``k`` at once.

Spark ML stores dense centroids (``k`` times the vocabulary size) on one machine and fits one ``k``
at a time. The bigram vocabulary grows with the data, and the elbow curve needs ninety fits. This
module therefore stores sparse centroids, ``(cluster, term, value)``, and range-partitions the
points by name into bounded blocks. A Lloyd iteration assigns the nearest centroids within each
block. Only sums for terms shared across blocks are shuffled, as whole arrays; each block recomputes
the sums for its local terms from its cluster assignments. Centroids are initialised from all points
with k-means|| (Bahmani et al., 2012).

Every point has one extra term, ``_BIAS``, of weight 1. Summed over a cluster, it gives the car
count. In a centroid it holds minus half the squared norm, so the nearest centroid is the one with
the largest dot product.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import RDD
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    lit,
    md5,
    nvl2,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from forecourt.operators.names import compute_tfidf
from forecourt.operators.sampling import uniform_draw
from forecourt.session import checkpoint, create_local_dataframe, join_lookup, spill

# Target number of term weights per block of points.
BLOCK_ENTRIES = 250_000
# Every block receives the common terms of every centroid, so Lloyd iterations merge this many
# blocks into one, provided at least this many remain.
MERGED_BLOCKS = 4
# Maximum number of k values processed per copy of a block.
COUNTS_PER_TASK = 12
# Terms used by more blocks than this get a salted join key, with one salt per this many blocks.
BLOCKS_PER_SALT = 32
# Approximate number of candidates sampled per centroid in each seeding pass, and the pass count.
OVERSAMPLING_FACTOR = 2
SEEDING_PASSES = 3
# A fit has converged once an iteration reduces its inertia by less than this fraction.
TOLERANCE = 2e-3

_BIAS = -(2**63)
_POINT_BATCH_SIZE = 512
_DENSITY_THRESHOLD = 0.005
_DIGITS = 10


@dataclass(frozen=True)
class ClusteringResult:
    """Fit metrics for one value of ``k``."""

    clusters_used: int
    inertia: float


def _sparse_entries(points: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten sparse points into COO arrays of row indices, terms and weights."""
    terms, weights = (points[name].combine_chunks() for name in ("terms", "weights"))
    rows = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy())
    return rows, terms.flatten().to_numpy(), weights.flatten().to_numpy()


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def _dot_products(
    points: pa.Table,
    terms: np.ndarray,
    vector_ids: np.ndarray,
    values: np.ndarray,
    num_vectors: int,
) -> np.ndarray:
    """Compute the dot product of each point with each sparse vector.

    The vector entries must be sorted by term. The few terms shared by many points and vectors use
    dense matrix multiplication; the rest are multiplied entry by entry.
    """
    rows, point_terms, weights = _sparse_entries(points)
    unique_terms, term_idx, point_counts = np.unique(
        point_terms, return_inverse=True, return_counts=True
    )
    starts = np.searchsorted(terms, unique_terms, "left")
    vector_counts = np.searchsorted(terms, unique_terms, "right") - starts
    is_common = (
        point_counts * vector_counts > _DENSITY_THRESHOLD * len(points) * num_vectors
    )
    dense_idx = np.cumsum(is_common) - 1
    is_dense = is_common[term_idx]

    left = np.zeros((len(points), is_common.sum()))
    right = np.zeros((is_common.sum(), num_vectors))
    left[rows[is_dense], dense_idx[term_idx[is_dense]]] = weights[is_dense]
    entries = _concat_ranges(starts[is_common], vector_counts[is_common])
    right[
        np.repeat(dense_idx[is_common], vector_counts[is_common]), vector_ids[entries]
    ] = values[entries]

    match_counts = np.where(is_dense, 0, vector_counts[term_idx])
    entries = _concat_ranges(starts[term_idx], match_counts)
    flat_idx = np.repeat(rows * num_vectors, match_counts) + vector_ids[entries]
    sparse_products = np.bincount(
        flat_idx,
        np.repeat(weights, match_counts) * values[entries],
        len(points) * num_vectors,
    )
    return left @ right + sparse_products.reshape(len(points), num_vectors)


def _assign_nearest_clusters(points: pa.Table, centres: pa.Table) -> pa.Table:
    """Add each point's nearest ``cluster`` and squared distance to its centroid (``gap``)."""
    centres = centres.sort_by("term")
    cluster_ids, cluster_idx = np.unique(
        centres["cluster"].to_numpy(), return_inverse=True
    )
    vectors = (
        centres["term"].to_numpy(),
        cluster_idx,
        centres["value"].to_numpy(),
        len(cluster_ids),
    )
    nearest, max_products = [], []
    for start in range(0, len(points), _POINT_BATCH_SIZE):
        # Round so that tie-breaking does not depend on floating-point summation order.
        products = _dot_products(
            points.slice(start, _POINT_BATCH_SIZE), *vectors
        ).round(_DIGITS)
        nearest.append(products.argmax(axis=1))
        max_products.append(products.max(axis=1))
    rows, _, weights = _sparse_entries(points)
    sq_distances = np.bincount(rows, weights**2) - 1 - 2 * np.concatenate(max_products)
    assignments = points.append_column(
        "cluster", pa.array(cluster_ids[np.concatenate(nearest)])
    )
    return assignments.append_column(
        "gap", pa.array(sq_distances.round(_DIGITS - 1).clip(min=0))
    )


def _pack_block(points: pa.Table, shared: pa.Table) -> pa.Table:
    """Serialize a block's points and the terms it shares with other blocks into a single row."""
    content = (
        points.select(["cars", "terms", "weights"]).combine_chunks(),
        shared["term"],
    )
    return pa.table({"block": points["block"][:1], "content": [pickle.dumps(content)]})


def _sum_cells(entries: pa.Table) -> pa.Table:
    sums = entries.group_by(["cluster", "term"], use_threads=False).aggregate(
        [("total", "sum")]
    )
    return sums.rename_columns({"total_sum": "total"})


def _partial_cluster_sums(points: pa.Table, labels: np.ndarray) -> pa.Table:
    """Sum a block's term weights per cluster and term, weighted by car count."""
    rows, terms, weights = _sparse_entries(points)
    totals = weights * points["cars"].to_numpy()[rows]
    return _sum_cells(
        pa.table({"cluster": labels[rows], "term": terms, "total": totals})
    )


def _cluster_statistics(sums: pa.Table, k: int) -> np.ndarray:
    """Return what ``sums`` contributes to each cluster's size and its sum vector's squared norm."""
    cluster_ids = sums["cluster"].to_numpy()
    totals = sums["total"].to_numpy()
    is_bias = sums["term"].to_numpy() == _BIAS
    return np.stack(
        [
            np.bincount(cluster_ids, weights, k)
            for weights in (is_bias * totals, ~is_bias * totals**2)
        ]
    )


def _term_filter(terms: pa.Array) -> pc.Expression:
    return pc.field("term").isin(terms)


def _serialize_sums(sums: pa.Table) -> bytes:
    """Serialize sums to Parquet for a shuffle, sorted by term so that the keys compress well."""
    buffer = pa.BufferOutputStream()
    pq.write_table(sums.sort_by("term"), buffer, compression="zstd")
    return buffer.getvalue().to_pybytes()


def _deserialize_sums(packed: bytes) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(packed)).read(use_threads=False)


def _reassign_points(
    seeds: pa.Table | None, salts: int, task: tuple
) -> Iterator[tuple]:
    """Reassign a block's points to their nearest centroids, for each ``k`` in its messages.

    Yields the block's new partial sums for each salt's shared terms, keyed by ``(k, salt)``. One
    salt also carries the cluster labels and the statistics for the block's local terms.
    """
    (content,), messages = task
    points, shared_terms = pickle.loads(content)
    is_shared = _term_filter(shared_terms.combine_chunks())
    payloads_by_key = defaultdict(list)
    for block, k, *payload in sorted(messages, key=lambda message: message[:3]):
        payloads_by_key[block, k].append(payload)
    for (block, k), payloads in payloads_by_key.items():
        if seeds is not None:
            sums = seeds.filter(pc.field("cluster") < k)
            sizes, sq_norms = _cluster_statistics(sums, k)
        else:
            _, packed, stats, previous_labels = zip(*payloads)
            local_sums = _partial_cluster_sums(
                points, previous_labels[block % salts]
            ).filter(~is_shared)
            sums = pa.concat_tables([local_sums, *map(_deserialize_sums, packed)])
            sizes, sq_norms = sum(stats)
        cluster_ids = sums["cluster"].to_numpy()
        totals = sums["total"].to_numpy()
        bias = -sq_norms[cluster_ids] / sizes[cluster_ids] ** 2 / 2
        values = np.where(
            sums["term"].to_numpy() == _BIAS, bias, totals / sizes[cluster_ids]
        )
        assignments = _assign_nearest_clusters(
            points, sums.append_column("value", pa.array(values))
        )
        labels = assignments["cluster"].to_numpy().astype(np.min_scalar_type(k))
        sums = _partial_cluster_sums(points, labels)
        local_state = (_cluster_statistics(sums.filter(~is_shared), k), labels)
        shared_sums = sums.filter(is_shared)
        for salt in range(salts):
            packed_sums = _serialize_sums(
                shared_sums.filter(shared_sums["term"].to_numpy() % salts == salt)
            )
            yield (k, salt), (
                block,
                packed_sums,
                *(local_state if salt == block % salts else (0, None)),
            )


def _merge_partial_sums(
    key: tuple[int, int], partials: Iterable[tuple]
) -> tuple[np.ndarray, Iterator[tuple]]:
    """Merge partial sums; return the combined statistics and, per block, the sums for its terms."""
    blocks, packed, local_stats, labels = zip(
        *sorted(partials, key=lambda record: record[0])
    )
    sums = _sum_cells(pa.concat_tables(map(_deserialize_sums, packed)))
    stats = _cluster_statistics(sums, key[0]) + sum(local_stats)

    def build_message(
        block: int, packed_sums: bytes, block_labels: np.ndarray | None
    ) -> tuple:
        block_sums = sums.filter(
            _term_filter(_deserialize_sums(packed_sums)["term"].unique())
        )
        return block, *key, _serialize_sums(block_sums), stats, block_labels

    return stats, map(build_message, blocks, packed, labels)


def _iter_centroid_sums(task: tuple) -> Iterator[tuple[int, list, list, list]]:
    """Yield a block's partial centroid sums as ``(k, clusters, terms, totals)`` for each ``k``."""
    (content,), messages = task
    points, _ = pickle.loads(content)
    for _, k, *_, labels in messages:
        if labels is not None:
            sums = _partial_cluster_sums(points, labels)
            yield k, *(sums[name].to_pylist() for name in ("cluster", "term", "total"))


def _select_initial_centroids(
    sample: pa.Table, sample_weights: np.ndarray, max_k: int, seed: int
) -> list[int]:
    """Select candidates by greedy k-means++; the first ``k`` initialise the fit for any ``k``."""
    rows, terms, weights = _sparse_entries(sample)
    order = np.argsort(terms, kind="stable")
    vectors = (terms[order], rows[order], weights[order], len(sample))
    sq_norms = np.bincount(rows, weights**2)
    rng = np.random.default_rng(seed)
    selected = []
    min_sq_distances = np.full(len(sample), 4 * sq_norms.max())
    while len(selected) < max_k and min_sq_distances.any():
        costs = sample_weights * min_sq_distances
        trial_idx = rng.choice(
            len(sample), 2 + int(math.log(max_k)), p=costs / costs.sum()
        )
        sq_distances = (
            sq_norms[trial_idx, None]
            + sq_norms
            - 2 * _dot_products(sample.take(trial_idx), *vectors)
        )
        trial_sq_distances = np.minimum(min_sq_distances, sq_distances.clip(min=0))
        best = (trial_sq_distances * sample_weights).sum(axis=1).argmin()
        selected.append(int(trial_idx[best]))
        min_sq_distances = trial_sq_distances[best]
        min_sq_distances[selected[-1]] = 0
    return selected


def _explode_terms(points: DataFrame) -> DataFrame:
    return points.select(
        "*", inline(arrays_zip("terms", "weights")).alias("term", "weight")
    )


def _is_bias() -> Column:
    return col("term") == _BIAS


def _compute_cluster_sums(assignments_df: DataFrame) -> DataFrame:
    weighted_sum = F.sum(col("cars") * col("weight"))
    return (
        _explode_terms(assignments_df)
        .groupBy("k", "cluster", "term")
        .agg(weighted_sum.alias("total"))
    )


def _compute_cluster_sizes(sums_df: DataFrame) -> DataFrame:
    """Compute each cluster's car count and the squared norm of its centroid."""
    total = col("total")
    size = F.sum(when(_is_bias(), total))
    sq_norm = F.sum(when(_is_bias(), 0.0).otherwise(total * total))
    return sums_df.groupBy("k", "cluster").agg(
        size.alias("size"), (sq_norm / size**2).alias("square")
    )


def _centres(sums_df: DataFrame) -> DataFrame:
    value = when(_is_bias(), -col("square") / 2).otherwise(col("total") / col("size"))
    # Safe to broadcast: one row per cluster, bounded by the sum of the requested k values.
    joined_df = sums_df.join(
        broadcast(_compute_cluster_sizes(sums_df)), ["k", "cluster"]
    )
    return joined_df.select("k", "cluster", "term", value.alias("value"))


def _explode_k_values(df: DataFrame, k_values: Sequence[int]) -> DataFrame:
    return df.withColumn("k", explode(lit(np.array(k_values, dtype=np.int32))))


class NameClustering:
    """Clusters cars by name, once for each ``k`` in ``k_values``.

    Names with identical vectors are merged into one point, weighted by car count.
    """

    def __init__(self, names_df: DataFrame, k_values: Sequence[int], seed: int):
        self.spark = names_df.sparkSession
        self.counts = list(k_values)
        self.seed = seed
        self.names = spill(self._vectors(checkpoint(names_df.select("name", "cars"))))
        merged_df = self.names.groupBy("point").agg(
            F.sum("cars").alias("cars"),
            *(F.min(column).alias(column) for column in ("name", "terms", "weights")),
        )
        points_df = checkpoint(merged_df)
        # A point has squared norm 1 if it has any non-bias term, and 0 otherwise.
        num_entries, self.total_square = points_df.agg(
            zeroifnull(F.sum(F.size("terms"))),
            zeroifnull(F.sum(when(F.size("terms") > 1, col("cars")))),
        ).first()
        num_cores = self.spark.sparkContext.defaultParallelism
        # Each task processes one block for one bundle of k values; create at least one per core.
        self.bundles = min(
            len(k_values), max(num_cores, math.ceil(len(k_values) / COUNTS_PER_TASK))
        )
        self.blocks = max(
            math.ceil(num_cores / self.bundles), math.ceil(num_entries / BLOCK_ENTRIES)
        )
        self.points = points_df.withColumn("block", pmod(F.hash("point"), self.blocks))

    @staticmethod
    def _vectors(names_df: DataFrame) -> DataFrame:
        """Build each name's TF-IDF vector, sorted by term id; equal vectors share a ``point`` id."""
        entry = struct(xxhash64("term").alias("term"), "term_count", "weight")
        term_lists_df = (
            compute_tfidf(names_df)
            .groupBy("name")
            .agg(sort_array(collect_list(entry)).alias("list"))
        )

        def prepend_bias(field: str, bias: float) -> Column:
            return array_prepend(coalesce(col("list")[field], array()), bias)

        return names_df.join(term_lists_df, "name", "left").select(
            "name",
            "cars",
            md5(to_json(struct("list.term", "list.term_count"))).alias("point"),
            prepend_bias("term", _BIAS).alias("terms"),
            prepend_bias("weight", 1.0).alias("weights"),
        )

    def _single_point_sums(
        self, points: pa.Table, k_values: Sequence[int]
    ) -> DataFrame:
        """Compute cluster sums for each ``k``, treating every point as a singleton cluster."""
        singletons = points.select(["terms", "weights"]).append_column(
            "cluster", pa.array(np.arange(len(points), dtype=np.int32))
        )
        assignments_df = self.spark.createDataFrame(singletons).withColumn(
            "cars", lit(1)
        )
        return _compute_cluster_sums(_explode_k_values(assignments_df, k_values))

    def _seeds(self) -> pa.Table:
        """Return initial centroids as singleton cluster sums; each fit uses the first ``k``.

        Each pass samples candidates from all points, in proportion to car count times squared
        distance to the nearest existing candidate. The centroids are then selected from the
        candidates, each weighted by the number of cars assigned to it.
        """
        max_k = max(self.counts)
        assignments_df = self.points.withColumn("gap", lit(1.0))
        candidates = []
        for pass_idx in range(SEEDING_PASSES):
            cost = col("cars") * col("gap")
            total_cost = assignments_df.agg(zeroifnull(F.sum(cost))).first()[0]
            is_sampled = (
                uniform_draw(["point"], self.seed + pass_idx) * total_cost
                < OVERSAMPLING_FACTOR * max_k * cost
            )
            new_candidates = (
                assignments_df.where(is_sampled)
                .select("point", "terms", "weights")
                .toArrow()
            )
            if not len(new_candidates) and not candidates:
                new_candidates = (
                    assignments_df.select(*new_candidates.column_names)
                    .orderBy("point")
                    .limit(1)
                    .toArrow()
                )
            if len(new_candidates) or not candidates:
                candidates.append(new_candidates.sort_by("point"))
                sample = pa.concat_tables(candidates)
                assignments_df = self._members(
                    self._single_point_sums(sample, [max_k]), max_k
                )
        car_counts = dict(
            assignments_df.groupBy("cluster").agg(F.sum("cars")).collect()
        )
        sample = sample.take(pa.array(sorted(car_counts), pa.int32()))
        sample_weights = np.array(
            [car_counts[candidate] for candidate in sorted(car_counts)]
        )
        selected = (
            _select_initial_centroids(sample, sample_weights, max_k, self.seed)
            if car_counts
            else []
        )
        seeds = sample.take(pa.array(selected, pa.int32()))
        return pa.table(list(_sparse_entries(seeds)), ["cluster", "term", "total"])

    @cached_property
    def _routes(self) -> DataFrame:
        """Routing table of the ``blocks`` that use each term, at most ``BLOCKS_PER_SALT`` per row.

        A term that needs no salting has a single row with ``salt`` set to -1.
        """
        block_terms_df = spill(
            _explode_terms(self.points).select("block", "term").distinct()
        )
        hot_terms_df = (
            block_terms_df.groupBy("term").count().where(col("count") > BLOCKS_PER_SALT)
        )
        salt = nvl2("count", floor(col("block") / BLOCKS_PER_SALT), lit(-1))
        by_term_and_salt = join_lookup(
            block_terms_df, hot_terms_df, ["term"], "left"
        ).groupBy("term", salt.alias("salt"))
        return spill(by_term_and_salt.agg(collect_list("block").alias("blocks")))

    @cached_property
    def _salts(self) -> DataFrame:
        salted_by_term = self._routes.where("salt >= 0").groupBy("term")
        return spill(salted_by_term.agg(collect_list("salt").alias("salts")))

    def _blocks(self, sums_df: DataFrame, k: int) -> PandasCogroupedOps:
        """Cogroup each block's points with the centroid values it needs."""
        centroids_df = _centres(sums_df.where(col("k") == k))
        if self.blocks == 1:
            centroids_df = centroids_df.withColumn("block", lit(0))
        else:
            centroids_df = (
                centroids_df.join(self._salts, "term", "left")
                .withColumn("salt", explode(coalesce("salts", lit([-1]))))
                .join(self._routes, ["term", "salt"])
                .select(*centroids_df.columns, explode("blocks").alias("block"))
            )
        routed_df = centroids_df.withColumnRenamed("block", "to_block")
        # An explicit partition count stops AQE from coalescing these small, CPU-heavy partitions.
        by_block = self.points.repartition(self.blocks, "block").groupBy("block")
        return by_block.cogroup(
            routed_df.repartition(self.blocks, "to_block").groupBy("to_block")
        )

    def _members(self, sums_df: DataFrame, k: int) -> DataFrame:
        """Return every point with its nearest ``cluster`` and squared distance (``gap``)."""
        schema = f"{self.points.schema.toDDL()}, cluster int, gap double"
        return spill(
            self._blocks(sums_df, k).applyInArrow(_assign_nearest_clusters, schema)
        )

    def _neighbouring_blocks(self, num_blocks: int) -> RDD[tuple[int, bytes]]:
        """Range-partition points by name into up to ``num_blocks`` blocks, so most terms are local."""
        partitioned_df = self.points.repartitionByRange(num_blocks, "name")
        points_df = spill(partitioned_df.withColumn("block", spark_partition_id()))
        block_terms_df = spill(
            _explode_terms(points_df)
            .select(col("block").alias("user"), "term")
            .distinct()
        )
        shared_terms_df = (
            block_terms_df.groupBy("term")
            .count()
            .where((col("count") > 1) | _is_bias())
        )
        shared_by_block = (
            join_lookup(block_terms_df, shared_terms_df, ["term"])
            .repartition(num_blocks, "user")
            .groupBy("user")
        )
        cogrouped = (
            points_df.repartition(num_blocks, "block")
            .groupBy("block")
            .cogroup(shared_by_block)
        )
        return checkpoint(
            cogrouped.applyInArrow(_pack_block, "block int, content binary")
        ).rdd

    def _fits(self, sums_df: DataFrame) -> dict[int, ClusteringResult]:
        explained_expr = F.sum(col("size") * col("square"))
        per_k = (
            _compute_cluster_sizes(sums_df)
            .groupBy("k")
            .agg(count("*"), explained_expr)
            .collect()
        )
        return {
            k: ClusteringResult(used, max(0.0, self.total_square - explained))
            for k, used, explained in per_k
        }

    def _converge(self) -> tuple[dict[int, ClusteringResult], DataFrame]:
        """Run Lloyd iterations until every ``k`` converges; return the fits and the last sums."""
        num_blocks = max(
            min(self.blocks, MERGED_BLOCKS), math.ceil(self.blocks / MERGED_BLOCKS)
        )
        num_bundles = self.bundles
        num_salts = math.ceil(num_blocks / BLOCKS_PER_SALT)
        bundle_by_k = {k: i % num_bundles for i, k in enumerate(self.counts)}
        blocks_rdd = self._neighbouring_blocks(num_blocks)
        num_tasks = num_blocks * num_bundles
        # Shuffle the points once; every iteration reuses this partitioning.
        points_rdd = blocks_rdd.flatMap(
            lambda row: [
                (row.block * num_bundles + bundle, row.content)
                for bundle in range(num_bundles)
            ]
        ).partitionBy(num_tasks)

        def cogroup_with_points(messages_rdd: RDD) -> RDD:
            keyed_rdd = messages_rdd.keyBy(
                lambda message: message[0] * num_bundles + bundle_by_k[message[1]]
            )
            cogrouped_rdd = points_rdd.cogroup(
                keyed_rdd.partitionBy(num_tasks), num_tasks
            ).values()
            return cogrouped_rdd.filter(lambda task: len(task[1]))

        def build_messages(partials_rdd: RDD, k_values: Sequence[int]) -> RDD:
            return partials_rdd.flatMap(
                lambda group: (
                    _merge_partial_sums(*group)[1] if group[0][0] in k_values else []
                )
            )

        fits: dict[int, ClusteringResult] = {}
        seeds, unconverged = self._seeds(), self.counts
        messages_rdd = blocks_rdd.flatMap(
            lambda row: [(row.block, k) for k in bundle_by_k]
        )
        while unconverged:
            reassigned_rdd = cogroup_with_points(messages_rdd).flatMap(
                partial(_reassign_points, seeds, num_salts)
            )
            partials_rdd, seeds = (
                reassigned_rdd.groupByKey(min(num_tasks, len(unconverged) * num_salts)),
                None,
            )
            stats_by_k = defaultdict(int)
            for k, partial_stats in partials_rdd.map(
                lambda group: (group[0][0], _merge_partial_sums(*group)[0])
            ).collect():
                stats_by_k[k] = stats_by_k[k] + partial_stats
            latest_fits = {k: self._fit(*stats) for k, stats in stats_by_k.items()}
            unconverged = [
                k
                for k, fit in latest_fits.items()
                if k not in fits or fit.inertia < (1 - TOLERANCE) * fits[k].inertia
            ]
            fits |= latest_fits
            messages_rdd = build_messages(
                partials_rdd, unconverged or list(latest_fits)
            )
        schema = "k int, cluster array<int>, term array<long>, total array<double>"
        block_sums_df = self.spark.createDataFrame(
            cogroup_with_points(messages_rdd).flatMap(_iter_centroid_sums), schema
        )
        entries_df = block_sums_df.select(
            "k", inline(arrays_zip("cluster", "term", "total"))
        )
        return fits, entries_df.groupBy("k", "cluster", "term").agg(
            F.sum("total").alias("total")
        )

    def _fit(self, sizes: np.ndarray, sq_norms: np.ndarray) -> ClusteringResult:
        non_empty = sizes > 0
        explained = float((sq_norms[non_empty] / sizes[non_empty]).sum())
        return ClusteringResult(
            int(non_empty.sum()), max(0.0, self.total_square - explained)
        )

    def total_scatter(self) -> float:
        """Return the inertia with all points in a single cluster."""
        single_cluster_df = self.points.withColumns({"k": lit(1), "cluster": lit(0)})
        return (
            self._fits(_compute_cluster_sums(single_cluster_df))
            .get(1, ClusteringResult(0, 0.0))
            .inertia
        )

    def elbow(self) -> DataFrame:
        """Return the elbow curve: the final inertia for each ``k``."""
        fits, _ = self._converge()
        scatter = self.total_scatter()
        results = ((k, fits.get(k, ClusteringResult(0, 0.0))) for k in self.counts)
        rows = [
            (k, fit.clusters_used, min(fit.inertia, scatter), scatter)
            for k, fit in results
        ]
        schema = "k int, clusters_used int, inertia double, total_scatter double"
        return create_local_dataframe(self.spark, rows, schema)

    def clusters(self) -> DataFrame:
        """Return each name's cluster and squared distance to its car-weighted centroid."""
        (k,) = self.counts
        _, sums_df = self._converge()
        assignments_df = self._members(spill(sums_df), k).withColumn("k", lit(k))
        centroids_df = spill(_centres(_compute_cluster_sums(assignments_df)))
        weight = col("weight")
        contribution = when(_is_bias(), 0.0).otherwise(
            weight * weight
        ) - 2 * weight * col("value")
        distances_df = (
            _explode_terms(assignments_df)
            .join(centroids_df, ["k", "cluster", "term"])
            .groupBy("point", col("cluster").alias("cluster_id"))
            .agg(greatest(F.sum(contribution), lit(0.0)).alias("squared_distance"))
        )
        return self.names.join(distances_df, "point").select(
            "name", "cars", "cluster_id", "squared_distance"
        )
