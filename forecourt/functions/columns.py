"""General column helpers for name quoting, column selection and row hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_remove, col, get, transform, xxhash64
from pyspark.sql.types import BooleanType, NumericType


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name so it is safe to use in an expression."""
    return "`" + name.replace("`", "``") + "`"


def null_if(value: Column | str, sentinel: object) -> Column:
    """Like ``nullif``, but avoids evaluating ``value`` twice on codegen fallback."""
    return get(array_remove(array(value), sentinel), 0)


def evaluate_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return get(transform(array(value), func), 0)


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of the numeric and boolean columns, in schema order."""
    excluded = set(exclude)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (NumericType, BooleanType))
        and field.name not in excluded
    ]


def columns_starting_with(df: DataFrame, prefix: str) -> list[str]:
    """Return the column names that start with ``prefix``, in schema order."""
    return [name for name in df.columns if name.startswith(prefix)]


def row_hash_columns(columns: Sequence[str], nullable: bool = False) -> list[Column]:
    """Return a 128-bit hash of the given columns, split into ``digest`` and ``second_digest``.

    Spark's hash skips nulls, so with ``nullable`` each column's null indicator is hashed as well.
    """
    values = [col(quoted(name)) for name in columns]
    if nullable:
        values += [value.isNull() for value in values]
    return [
        xxhash64(*values).alias("digest"),
        xxhash64(*values[::-1]).alias("second_digest"),
    ]
