"""Means and the covariance matrix of many columns in a single pass.

Each task multiplies its Arrow batches with NumPy and emits one small matrix; Spark merges these
element-wise. With SQL aggregates, 30 columns would need 465 covariances, far more than whole-stage
codegen can handle, and Spark ML's routines make several passes and do not support weights.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from forecourt.functions.columns import quoted

_PARTIAL_MOMENTS_SCHEMA = (
    "i long, j long, weight double, mean_i double, mean_j double, scatter double,"
    " low double, high double"
)


@dataclass(frozen=True)
class Moments:
    """Population moments; a constant or empty column has a variance of exactly 0."""

    columns: tuple[str, ...]
    weight: float
    mean: np.ndarray
    covariance: np.ndarray

    @property
    def std(self) -> np.ndarray:
        """Population standard deviations."""
        return np.sqrt(np.diag(self.covariance))

    @property
    def correlation(self) -> np.ndarray:
        """Pearson correlations; NaN wherever a constant column is involved."""
        scale = np.where(self.std > 0, self.std, np.nan)
        matrix = np.clip(self.covariance / np.outer(scale, scale), -1, 1)
        np.fill_diagonal(matrix, scale / scale)
        return matrix


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's moments, one row per column pair; input column 0 holds the weights."""
    origin = None
    weight = 0.0
    sums = 0.0
    products = 0.0
    low = np.inf
    high = -np.inf
    for batch in map(pa.RecordBatch.drop_null, batches):
        if not batch.num_rows:
            continue
        weights, *columns = (column.to_numpy() for column in batch.columns)
        values = np.stack(columns)
        if origin is None:
            origin = values.mean(axis=1)
        # Shift by the first batch's mean to avoid catastrophic cancellation in the products.
        shifted = values - origin[:, None]
        weighted = shifted * weights
        weight += weights.sum()
        sums += weighted.sum(axis=1)
        products += weighted @ shifted.T
        low = np.minimum(low, values.min(axis=1))
        high = np.maximum(high, values.max(axis=1))
    if weight:
        mean = origin + sums / weight
        scatter = products - np.outer(sums, sums) / weight
        i, j = np.triu_indices(len(mean))
        yield pa.record_batch(
            {
                "i": i,
                "j": j,
                "weight": np.full(len(i), weight),
                "mean_i": mean[i],
                "mean_j": mean[j],
                "scatter": scatter[i, j],
                "low": low[i],
                "high": high[i],
            }
        )


def _merged(partial_moments: DataFrame) -> DataFrame:
    """Merge partial moments by summing the within-partition and between-partition scatter."""
    weight = col("weight")
    pair_window = Window.partitionBy("i", "j")
    global_means = {
        f"overall_{axis}": F.sum(weight * col(f"mean_{axis}")).over(pair_window)
        / F.sum(weight).over(pair_window)
        for axis in "ij"
    }
    between_scatter = expr("weight * (mean_i - overall_i) * (mean_j - overall_j)")
    return (
        partial_moments.withColumns(global_means)
        .groupBy("i", "j")
        .agg(
            F.sum(weight).alias("weight"),
            F.min("overall_i").alias("mean"),
            (F.sum(col("scatter") + between_scatter) / F.sum(weight)).alias(
                "covariance"
            ),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )


def compute_moments(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> Moments:
    """Compute moments over rows with no nulls in ``columns``, optionally weighted by ``weight``."""
    values = df.selectExpr(
        f"double({quoted(weight) if weight else 1}) AS weight",
        *(
            f"double({quoted(name)}) AS value_{index}"
            for index, name in enumerate(columns)
        ),
    )
    rows = _merged(
        values.mapInArrow(_compute_partition_moments, _PARTIAL_MOMENTS_SCHEMA)
    ).collect()
    size = len(columns)
    mean = np.zeros(size)
    covariance = np.zeros((size, size))
    varies = np.zeros(size, dtype=bool)
    for row in rows:
        covariance[row.i, row.j] = covariance[row.j, row.i] = row.covariance
        if row.i == row.j:
            varies[row.i] = row.high > row.low
            mean[row.i] = row.mean if varies[row.i] else row.low
    covariance = np.where(np.outer(varies, varies), covariance, 0.0)
    return Moments(tuple(columns), rows[0].weight if rows else 0.0, mean, covariance)
