"""Pearson and Spearman correlation matrices, and detection of redundant measures."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forecourt.operators.distributions import Distribution
from forecourt.operators.moments import compute_moments
from forecourt.session import checkpoint, create_local_dataframe, spill

# Broadcast a column's rank lookup (two doubles per row) up to this many distinct values.
BROADCAST_RANKS = 1_000_000


def compute_pearson_matrix(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one Pearson correlation row per ordered column pair; null if either is constant."""
    matrix = compute_moments(frame, columns).correlation
    rows = [
        (column_a, column_b, None if np.isnan(value) else float(value))
        for (column_a, column_b), value in zip(product(columns, columns), matrix.flat)
    ]
    schema = "column_a string, column_b string, correlation double"
    return create_local_dataframe(frame.sparkSession, rows, schema)


def rank_columns(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the columns with each value replaced by its exact average rank.

    Only distinct values are sorted, never the full rows. Low-cardinality columns, which are prone
    to hot keys, get their ranks by broadcast join; high-cardinality columns use a sort-merge join.
    """
    df = spill(frame.select(*(col(name).cast("double") for name in columns)).dropna())
    distribution = Distribution.of_each(
        df, {name: col(name) for name in columns}, "column"
    )
    ranks_df = checkpoint(distribution.average_ranks())
    distinct_counts = dict(ranks_df.groupBy("column").count().collect())
    for name in columns:
        lookup_df = ranks_df.where(col("column") == name).select(
            col("value").alias(name), "rank"
        )
        use_broadcast = distinct_counts.get(name, 0) <= BROADCAST_RANKS
        joined_df = df.join(
            lookup_df.hint("broadcast" if use_broadcast else "merge"), name
        )
        df = joined_df.drop(name).withColumnRenamed("rank", name)
    return df


def compute_spearman_matrix(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Spearman correlations by applying ``compute_pearson_matrix`` to the ranks."""
    return compute_pearson_matrix(rank_columns(frame, columns), columns)


def find_redundant_measures(
    frame: DataFrame, columns: Sequence[str], threshold: float
) -> DataFrame:
    """For each column, find the most correlated other column and flag whether to drop it.

    Columns are checked in order. One is flagged if its absolute correlation with a previously
    retained column exceeds ``threshold``.
    """
    matrix = compute_moments(frame, columns).correlation
    np.fill_diagonal(matrix, np.nan)
    # Round so that correlations differing only by floating-point noise are treated as ties.
    abs_corr = np.nan_to_num(np.abs(matrix), nan=-1).round(12)
    retained_idx, rows = [], []
    for i, name in enumerate(columns):
        is_redundant = bool((abs_corr[i, retained_idx] > threshold).any())
        if not is_redundant:
            retained_idx.append(i)
        closest_idx = int(abs_corr[i].argmax())
        has_match = abs_corr[i, closest_idx] >= 0
        closest_match = (
            (columns[closest_idx], float(matrix[i, closest_idx]))
            if has_match
            else (None, None)
        )
        rows.append((name, *closest_match, is_redundant))
    schema = "measure string, closest string, correlation double, dropped_by_threshold boolean"
    return create_local_dataframe(frame.sparkSession, rows, schema)
