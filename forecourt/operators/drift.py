"""Feature drift detection between the training data and prediction requests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, when

from forecourt.operators.distributions import Distribution
from forecourt.session import spill

DECILES = {f"decile_{number}": number / 10 for number in range(1, 10)}

# By the usual rule of thumb, a population stability index (PSI) above this indicates major drift.
MAJOR_DRIFT_THRESHOLD = 0.25


def _bin_index(column: str, edges: Sequence[float]) -> Column:
    """Return the bin index: the number of edges strictly below the column's value."""
    return F.expr(
        " + ".join(f"int(double({column}) > {edge!r}D)" for edge in edges) or "0"
    )


def _count_by_bin(
    df: DataFrame, bin_exprs: Mapping[str, Column], count_col: str
) -> DataFrame:
    binned = df.select(*(expr.alias(name) for name, expr in bin_exprs.items()))
    unpivoted = binned.unpivot([], None, "measure", "band")
    return unpivoted.groupBy("measure", "band").agg(count("*").alias(count_col))


def compute_psi(
    cars: DataFrame, requests: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's population stability index, binned by the deciles of ``cars``.

    Bin counts in both datasets are smoothed by adding 0.5, so the PSI stays finite for empty bins.
    The PSI is null if either dataset is empty.
    """
    cars = spill(cars.select(*features))
    baseline = Distribution.of_each(
        cars, {name: col(name) for name in features}, "measure"
    )
    edges = {name: deciles for name, *deciles in baseline.quantiles(DECILES).collect()}
    bin_exprs = {name: _bin_index(name, edges.get(name, ())) for name in features}
    counts = _count_by_bin(cars, bin_exprs, "cars").join(
        _count_by_bin(requests, bin_exprs, "requests"), ["measure", "band"], "full"
    )
    expected, actual = (
        (col(count_col) + 0.5)
        / F.sum(col(count_col) + 0.5).over(Window.partitionBy("measure"))
        for count_col in ("cars", "requests")
    )
    psi = when((F.sum("cars") > 0) & (F.sum("requests") > 0), F.sum("shift"))
    return (
        counts.fillna(0, ["cars", "requests"])
        .withColumn("shift", (actual - expected) * log(actual / expected))
        .groupBy("measure")
        .agg(
            F.sum("cars").alias("cars"),
            F.sum("requests").alias("requests"),
            psi.alias("stability_index"),
            (psi > MAJOR_DRIFT_THRESHOLD).alias("shifted"),
        )
    )
