"""Exact histograms, quantiles and box plots, plus kernel density estimates, per group.

All are computed from per-group value counts. That aggregation is the only pass over the input, and
its shuffle key includes the value, so a skewed group is spread across all tasks.
Spark's ``percentile`` is avoided because it buffers all values of a group in one task's memory.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    nullifzero,
    sequence,
    sqrt,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from forecourt.operators.ordering import OrderedGroups

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5

# Density estimation averages values within cells 1/32 of a bandwidth wide and truncates the kernel
# at 9 bandwidths. Both approximation errors are far below 1% of the peak density.
CELLS_PER_BANDWIDTH = 32
KERNEL_CUTOFF_BANDWIDTHS = 9


def bin_index(value: Column, low: Column, high: Column, bins: Column) -> Column:
    """Return a value's equal-width bin index. Bins are left-closed; the last includes ``high``."""
    # Multiply before dividing so that rounding does not move values that lie exactly on an edge.
    index = least(floor((value - low) * bins / (high - low)), bins - 1)
    return when(high > low, index).otherwise(0).cast("int")


def bin_lower_edge(index: Column, low: Column, high: Column, bins: Column) -> Column:
    """Return the lower edge of a bin, or exactly ``high`` when ``index == bins``."""
    return when(index == bins, high).otherwise(low + (high - low) * index / bins)


def outlier_bounds() -> tuple[Column, Column]:
    """Return the lower and upper outlier bounds (Tukey fences) from columns ``q1`` and ``q3``."""
    margin = WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1"))
    return col("q1") - margin, col("q3") + margin


@dataclass(frozen=True)
class Distribution:
    """A per-group frequency table with the number of ``cars`` for each ``value``."""

    counts: OrderedGroups

    @classmethod
    def of(
        cls, df: DataFrame, value_col: str, by: Sequence[str], weight: str | None = None
    ) -> Distribution:
        """Count a column's values per group, dropping rows with a null value or group key."""
        non_null = df.dropna(subset=[*by, value_col])
        counts = non_null.groupBy(
            *by, col(value_col).cast("double").alias("value")
        ).agg((F.sum(weight) if weight else count("*")).alias("cars"))
        return cls(OrderedGroups.of(counts, by, ["value"]))

    @classmethod
    def of_each(
        cls, df: DataFrame, exprs: Mapping[str, Column], label_col: str
    ) -> Distribution:
        """Count the values of several expressions in one pass, grouped by name in ``label_col``."""
        wide = df.select(
            *(value.cast("double").alias(name) for name, value in exprs.items())
        )
        return cls.of(wide.unpivot([], None, label_col, "value"), "value", [label_col])

    @property
    def by(self) -> tuple[str, ...]:
        """The grouping columns."""
        return self.counts.by

    def at_most(self, max_value: float | None) -> Distribution:
        """Filter out values greater than ``max_value``."""
        return Distribution(self.counts.where(col("value") <= lit(max_value)))

    def pooled(self) -> Distribution:
        """Merge all groups into one."""
        combined = self.counts.frame.select(lit("All").alias("pool"), "value", "cars")
        return Distribution.of(combined, "value", ["pool"], weight="cars")

    def _with_quantiles(self, probabilities: Mapping[str, float]) -> OrderedGroups:
        """Add per-group quantile columns, interpolated at ``probability * (total - 1)``."""
        ranked = self.counts.with_group_values(total=F.sum("cars"))
        ranked = ranked.with_running_total("through", col("cars"))
        value = col("value")
        cum_count = col("through")
        neighbours, quantiles = {}, {}
        for name, probability in probabilities.items():
            # Scale the position by the denominator so that it stays an exact integer.
            numer, denom = Fraction(str(probability)).as_integer_ratio()
            position = (col("total") - 1) * numer
            neighbours[f"{name}_below"] = F.min(
                when(cum_count * denom > position, value)
            )
            neighbours[f"{name}_above"] = F.min(
                when((cum_count - 1) * denom >= position, value)
            )
            below = col(f"{name}_below")
            above = col(f"{name}_above")
            quantiles[name] = below + (above - below) * (position % denom / denom)
        with_neighbours = ranked.with_group_values(**neighbours)
        return replace(
            with_neighbours, frame=with_neighbours.frame.withColumns(quantiles)
        )

    def quantiles(self, probabilities: Mapping[str, float]) -> DataFrame:
        """Return one row per group with exact quantiles, named by the keys of ``probabilities``."""
        return (
            self._with_quantiles(probabilities)
            .frame.select(*self.by, *probabilities)
            .distinct()
        )

    def quantile(self, probability: float) -> float | None:
        """Return an exact quantile of a single-group distribution, or None if it is empty."""
        row = self.quantiles({"cap": probability}).first()
        return row.cap if row else None

    def boxes(self) -> DataFrame:
        """Return box plot statistics per group: count, mean, quartiles, whiskers, outlier count."""
        value, cars = col("value"), col("cars")
        in_bounds = value.between(*outlier_bounds())
        return (
            self._with_quantiles(QUARTILES)
            .frame.groupBy(*self.by)
            .agg(
                F.sum(cars).alias("cars"),
                (F.sum(cars * value) / F.sum(cars)).alias("mean"),
                *(F.min(name).alias(name) for name in QUARTILES),
                F.min(when(in_bounds, value)).alias("whisker_low"),
                F.max(when(in_bounds, value)).alias("whisker_high"),
                F.sum(when(in_bounds, 0).otherwise(cars)).alias("outliers"),
            )
        )

    def _filled(
        self, sparse: DataFrame, stat_cols: Sequence[str], size: Column
    ) -> DataFrame:
        """Zero-fill ``amount`` for each missing ``place``; a constant group has only index 0."""
        amounts = map_from_entries(collect_list(struct("place", "amount")))
        last_index = when(col("high") > col("low"), size - 1).otherwise(0).cast("int")
        return (
            sparse.groupBy(*self.by, *stat_cols)
            .agg(amounts.alias("amounts"))
            .withColumn("place", explode(sequence(lit(0), last_index)))
            .withColumn("amount", zeroifnull(try_element_at("amounts", "place")))
        )

    def histogram(self, bins: int | Column) -> DataFrame:
        """Compute an equal-width histogram over each group's range, including empty bins.

        ``bins`` may be an expression over the group's ``low`` and ``high`` columns.
        """
        bin_spec = (col("low"), col("high"), lit(bins))
        with_bounds = self.counts.with_group_values(
            low=F.min("value"), high=F.max("value")
        ).frame
        binned = with_bounds.groupBy(
            *self.by, "low", "high", bin_index(col("value"), *bin_spec).alias("place")
        ).agg(F.sum("cars").alias("amount"))
        return self._filled(binned, ["low", "high"], lit(bins)).select(
            *self.by,
            col("place").alias("bin"),
            bin_lower_edge(col("place"), *bin_spec).alias("bin_start"),
            bin_lower_edge(col("place") + 1, *bin_spec).alias("bin_end"),
            col("amount").alias("cars"),
        )

    def _with_bandwidth(self) -> DataFrame:
        """Add each group's min, max, count and Scott's rule bandwidth (null if constant)."""
        value = col("value")
        cars = col("cars")
        total = col("total")
        stats = self.counts.with_group_values(
            low=F.min(value),
            high=F.max(value),
            total=F.sum(cars),
            mass=F.sum(cars * value),
        )
        moments = stats.with_group_values(
            scatter=F.sum(cars * (value - col("mass") / total) ** 2)
        )
        bandwidth = sqrt(col("scatter") / (total - 1)) * total ** (-1 / 5)
        return moments.frame.withColumn(
            "bandwidth", when(col("high") > col("low"), bandwidth)
        )

    def densities(self, n_points: int) -> DataFrame:
        """Estimate each group's Gaussian kernel density at evenly spaced points over its range."""
        stat_cols = ["low", "high", "total", "bandwidth"]
        low, high, total, bandwidth = map(col, stat_cols)
        offset, cars = col("value") - low, col("cars")
        cells = (
            self._with_bandwidth()
            .groupBy(
                *self.by, *stat_cols, floor(offset / bandwidth * CELLS_PER_BANDWIDTH)
            )
            .agg(
                F.sum(cars).alias("cars"),
                (F.sum(cars * offset) / F.sum(cars)).alias("centre"),
            )
        )
        centre = col("centre")
        step = nullifzero((high - low) / (n_points - 1))
        nearby_points = sequence(
            greatest(
                floor((centre - KERNEL_CUTOFF_BANDWIDTHS * bandwidth) / step), lit(0)
            ),
            least(
                ceil((centre + KERNEL_CUTOFF_BANDWIDTHS * bandwidth) / step),
                lit(n_points - 1),
            ),
        )
        distance = (col("place") * step - centre) / bandwidth
        kernel_sums = (
            cells.withColumn("place", explode(nearby_points.cast("array<int>")))
            .groupBy(*self.by, *stat_cols, "place")
            .agg(F.sum(cars * exp(-0.5 * distance * distance)).alias("amount"))
        )
        return self._filled(kernel_sums, stat_cols, lit(n_points)).select(
            *self.by,
            col("place").alias("point_no"),
            bin_lower_edge(col("place"), low, high, lit(n_points - 1)).alias("x"),
            (col("amount") / (total * bandwidth * math.sqrt(2 * math.pi))).alias(
                "density"
            ),
        )

    def average_ranks(self) -> DataFrame:
        """Return each value's 1-based ``rank`` within its group; ties get their average rank."""
        ranked = self.counts.with_running_total("through", col("cars")).frame
        rank = col("through") - (col("cars") - 1) / 2
        return ranked.select(*self.by, "value", rank.alias("rank"))
