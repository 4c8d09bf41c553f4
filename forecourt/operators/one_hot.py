"""One-hot encoding and decoding of categorical columns.

A *level* is a normalised value. Each column's first level is its *reference*: it gets no
indicator, since the others imply it. Indicators are named ``<column>_<level>``.

Levels are stored in a lookup table, and each row holds only its indicator index per column, so the
cost per row is independent of cardinality. Only ``widen`` creates one column per indicator.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    element_at,
    expr,
    get,
    lit,
    translate,
    when,
)

from forecourt.functions.columns import columns_starting_with, quoted
from forecourt.functions.text import normalise, fill_unknown
from forecourt.operators.ordering import OrderedGroups


def index_column(name: str) -> str:
    """Return the name of the column holding the active indicator's 0-based index (null if none)."""
    return f"{name}_index"


def _count_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted = df.select(*columns).unpivot([], None, "column_name", "value")
    value_counts = unpivoted.groupBy("column_name", "value").count()
    return value_counts.groupBy(
        "column_name", normalise(fill_unknown("value")).alias("level")
    ).agg(F.sum("count").alias("cars"))


def build_layout(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column and level, with its car count and indicator name and index."""
    per_column = OrderedGroups.of(
        _count_levels(df, columns), ["column_name"], ["level"]
    )
    n_levels = dict(per_column.frame.groupBy("column_name").count().collect())
    offsets = list(
        accumulate((n_levels.get(name, 1) - 1 for name in columns), initial=0)
    )
    column_position = array_position(lit(list(columns)), col("column_name")).cast("int")
    has_indicator = col("place") > 1
    indicator_index = element_at(lit(offsets), column_position) + col("place") - 2
    indicator = when(has_indicator, concat_ws("_", "column_name", "level"))
    return per_column.numbered("place").frame.select(
        "column_name",
        "level",
        "cars",
        (~has_indicator).alias("is_reference"),
        indicator.alias("indicator"),
        translate(indicator, " ", "_").alias("safe_indicator"),
        when(has_indicator, indicator_index).cast("int").alias("indicator_no"),
    )


def _first_active_label(indicators: Sequence[str], labels: Sequence[str]) -> Column:
    """Return the label of the first indicator that is 1 or true, or null if there is none."""
    if not indicators:
        return lit(None).cast("string")
    flags = expr(f"array({', '.join(f'int({quoted(name)})' for name in indicators)})")
    return get(lit(list(labels)), (array_position(flags, 1) - 1).cast("int"))


@dataclass(frozen=True)
class OneHot:
    """One-hot encodes columns using a stored layout from ``build_layout``."""

    levels: DataFrame
    columns: Sequence[str]

    @cached_property
    def widths(self) -> dict[str, int]:
        """The number of indicators per column."""
        counts = dict(
            self.levels.groupBy("column_name").agg(count("indicator")).collect()
        )
        return {name: counts.get(name, 0) for name in self.columns}

    @property
    def references(self) -> dict[str, str | None]:
        """Each column's reference level, which has no indicator."""
        rows = (
            self.levels.where("is_reference").select("column_name", "level").collect()
        )
        return dict.fromkeys(self.columns) | dict(rows)

    def _indicators_of(self, name: str) -> DataFrame:
        return self.levels.where((col("column_name") == name) & ~col("is_reference"))

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace categorical columns with indices and ``indicators``, the active indicator names.

        A level unseen during fitting activates no indicator. Spark uses the layout's stored size
        to decide whether to broadcast it.
        """
        other_cols = [quoted(name) for name in df.columns if name not in self.columns]
        for name, offset in zip(
            self.columns, accumulate(self.widths.values(), initial=0)
        ):
            lookup = self._indicators_of(name).select(
                col("level").alias(name),
                (col("indicator_no") - offset).alias(index_column(name)),
            )
            df = df.withColumn(name, normalise(fill_unknown(name))).join(
                lookup, name, "left"
            )
        active_names = (
            when(col(index_column(name)).isNotNull(), concat(lit(f"{name}_"), name))
            for name in self.columns
        )
        indicators = concat_ws(",", *active_names).alias("indicators")
        return df.select(*other_cols, *map(index_column, self.columns), indicators)

    def widen(self, encoded: DataFrame) -> DataFrame:
        """Replace the columns added by ``encode`` with one 0/1 column per indicator."""
        flags = [
            f"tinyint({quoted(index_column(name))} <=> {index}) AS {quoted(row.indicator)}"
            for name in self.columns
            for index, row in enumerate(sorted(self._indicators_of(name).collect()))
        ]
        to_drop = {"indicators", *map(index_column, self.columns)}
        return encoded.selectExpr(
            *(quoted(c) for c in encoded.columns if c not in to_drop), *flags
        )


def decode(df: DataFrame, references: Mapping[str, str | None]) -> DataFrame:
    """Decode indicator columns into the categorical columns named by the keys of ``references``.

    A row with no active indicator gets the reference level, or null if that is unknown.
    Categorical columns already present in ``df`` are left unchanged.
    """
    decoded_cols, to_drop = [], set()
    for name, reference in references.items():
        if name not in df.columns:
            indicators = columns_starting_with(df, f"{name}_")
            level = _first_active_label(
                indicators, [c.removeprefix(f"{name}_") for c in indicators]
            )
            decoded_cols.append(coalesce(level, lit(reference)).alias(name))
            to_drop.update(indicators)
    return df.select(
        *(quoted(name) for name in df.columns if name not in to_drop), *decoded_cols
    )
