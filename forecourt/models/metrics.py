"""Regression metrics for ``predicted_price`` against ``price``, ignoring null predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    sqrt,
    stddev_pop,
    var_pop,
    when,
)

METRICS = ("mae", "mse", "rmse", "r2_score")


def compute_metrics(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``cars`` count and ``METRICS`` per group; R squared is null for constant prices."""
    residual = col("price") - col("predicted_price")
    mse = avg(residual * residual)
    r2_score = when(F.max("price") > F.min("price"), 1 - mse / var_pop("price"))
    return (
        predictions.where(col("predicted_price").isNotNull())
        .groupBy(*group_cols)
        .agg(
            count("*").alias("cars"),
            avg(F.abs(residual)).alias("mae"),
            mse.alias("mse"),
            sqrt(mse).alias("rmse"),
            r2_score.alias("r2_score"),
        )
    )


def compute_metrics_by_vehicle_type(predictions: DataFrame) -> DataFrame:
    """Compute metrics per vehicle type (``scope="type"``) and overall (``scope="all"``)."""
    scoped = predictions.withColumn("scope", explode(lit(["type", "all"])))
    group_key = when(col("scope") == "all", "All").otherwise(col("vehicle_type"))
    return compute_metrics(
        scoped.withColumn("vehicle_type", group_key), ["scope", "vehicle_type"]
    )


def with_overall_metrics(
    predictions: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Add the given overall metrics to materialised predictions as constant columns."""
    overall = compute_metrics(predictions).first()
    return predictions.withColumns(
        {name: lit(overall[name]).cast("double") for name in metrics}
    )


def aggregate_fold_metrics(
    fold_metrics: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute unweighted means across folds, and the population standard deviation of the MAE."""
    return fold_metrics.groupBy(*group_cols).agg(
        avg("mae").alias("mean_mae"),
        stddev_pop("mae").alias("std_mae"),
        avg("mse").alias("mean_mse"),
        avg("rmse").alias("mean_rmse"),
        avg("r2_score").alias("mean_r2"),
    )
