"""Ranks and running totals over groups that may be too large for one task to sort."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    row_number,
    spark_partition_id,
)

from forecourt.session import checkpoint, join_lookup

# Approximate upper bound on the rows a single task sorts or buffers for a window.
SLICE_ROWS = 500_000


def get_top_n(frame: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """Return the top ``n`` rows with a 1-based rank in ``place``; each task keeps only ``n``."""
    top_df = frame.orderBy(*order).limit(n)
    return top_df.withColumn("place", row_number().over(Window.orderBy(*order)))


@dataclass(frozen=True)
class OrderedGroups:
    """A grouped, ordered DataFrame, range-partitioned into slices of bounded size.

    A window partitioned by group sends the whole group to one task. To avoid that, windows run
    per slice and are combined using a small table of per-slice totals. This step is skipped when
    the row count shows that the data fits in a single slice.
    """

    frame: DataFrame
    by: tuple[str, ...]
    order: tuple[Column | str, ...]
    sliced: bool

    @classmethod
    def of(
        cls, frame: DataFrame, by: Sequence[str], order: Sequence[Column | str]
    ) -> OrderedGroups:
        """Checkpoint and slice a DataFrame; ``order`` must have no ties within a group."""
        checkpointed_df = checkpoint(frame)
        num_slices = max(1, math.ceil(checkpointed_df.count() / SLICE_ROWS))
        if num_slices == 1:
            return cls(checkpointed_df, tuple(by), tuple(order), sliced=False)
        # Checkpoint to freeze the sampled range bounds, so every consumer sees the same slices.
        partitioned_df = checkpointed_df.repartitionByRange(num_slices, *by, *order)
        sliced_df = checkpoint(partitioned_df.withColumn("slice", spark_partition_id()))
        return cls(sliced_df, tuple(by), tuple(order), sliced=True)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows by ``condition``."""
        return replace(self, frame=self.frame.where(condition))

    def with_group_values(self, **aggregates: Column) -> OrderedGroups:
        """Add group-level aggregates to every row."""
        if not self.sliced:
            window = Window.partitionBy(*self.by)
            agg_columns = {
                name: aggregate.over(window) for name, aggregate in aggregates.items()
            }
            return replace(self, frame=self.frame.withColumns(agg_columns))
        per_group = self.frame.groupBy(*self.by).agg(
            collect_set("slice").alias("slices"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        per_slice = per_group.withColumn("slice", explode("slices")).drop("slices")
        return replace(
            self, frame=join_lookup(self.frame, per_slice, [*self.by, "slice"])
        )

    def with_running_total(self, name: str, weight: Column) -> OrderedGroups:
        """Add the cumulative sum of ``weight`` within each group, including the current row."""
        keys = [*self.by, "slice"] if self.sliced else list(self.by)
        window = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        running_sum = F.sum(weight).over(window.partitionBy(*keys).orderBy(*self.order))
        if not self.sliced:
            return replace(self, frame=self.frame.withColumn(name, running_sum))
        slice_sums = self.frame.groupBy(*keys).agg(F.sum(weight).alias("size"))
        offset = F.sum("size").over(
            window.partitionBy(*self.by).orderBy("slice")
        ) - col("size")
        joined_df = join_lookup(
            self.frame, slice_sums.select(*keys, offset.alias("earlier")), keys
        )
        totals_df = joined_df.withColumn(name, col("earlier") + running_sum).drop(
            "earlier"
        )
        return replace(self, frame=totals_df)

    def numbered(self, name: str) -> OrderedGroups:
        """Add a 1-based row number within each group."""
        return self.with_running_total(name, lit(1))
