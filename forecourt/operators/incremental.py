"""Incremental load helpers: high-water marks, deduplication, new-row detection and upserts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from forecourt.functions.columns import row_hash_columns
from forecourt.session import join_lookup

# Default cutoff for an empty warehouse; earlier than any listing.
EARLIEST_CUTOFF = date(2000, 1, 1)

MAX_KEY_RANGES = 32


def get_high_water_mark(df: DataFrame, column: str, default: Any) -> Any:
    """Return a column's maximum, or ``default``, as a constant that later scans can push down."""
    return df.agg(coalesce(F.max(column), lit(default))).first()[0]


def get_posting_cutoff(listings: DataFrame) -> date:
    """Return the latest posting date among the stored listings."""
    return get_high_water_mark(listings, "posted_datetime", EARLIEST_CUTOFF)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order`` values.

    Ties are broken by the greater value in the first remaining column that differs (nulls sort
    lowest), so the result does not depend on row order. Unlike a window, the aggregation reduces
    a hot key to one row per task before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    latest = df.groupBy(*keys).agg(F.max(struct(*order, *other_cols)).alias("latest"))
    return latest.select(
        *(name if name in keys else f"latest.{name}" for name in df.columns)
    )


def get_latest_scrapes(listings: DataFrame) -> DataFrame:
    """Return the most recently scraped row for each listing."""
    return get_latest_per_key(listings, ["used_car_id"], ["scraped_datetime"])


def with_version_counts(latest: DataFrame, listings: DataFrame) -> DataFrame:
    """Add ``versions``, the distinct row count per listing; shuffles hashes, not full rows."""
    row_hashes = listings.select(
        "used_car_id", *row_hash_columns(listings.columns, nullable=True)
    )
    counts = (
        row_hashes.distinct().groupBy("used_car_id").agg(count("*").alias("versions"))
    )
    return latest.join(counts, "used_car_id")


def filter_by_key_ranges(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Filter ``target`` to at most ``MAX_KEY_RANGES`` ranges covering the source's integer keys.

    The range predicates are pushed down, so the scan skips files and row groups between them.
    """
    low, high = source.agg(zeroifnull(F.min(key)), zeroifnull(F.max(key))).first()
    bucket = shiftright(key, ((high - low) // (MAX_KEY_RANGES - 1)).bit_length())
    ranges = source.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    predicates = (col(key).between(min_key, max_key) for _, min_key, max_key in ranges)
    return target.where(reduce(or_, predicates, lit(False)))


def find_existing_keys(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the distinct source keys that already exist in ``target``.

    The target is usually far larger. If the source keys are small enough to broadcast, Spark
    filters the target by them during the scan; otherwise each task deduplicates before the shuffle.
    """
    return join_lookup(
        target.select(key).distinct(), source.select(key).distinct(), [key], "left_semi"
    )


def filter_new_rows(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the source rows whose key is not yet in ``target``.

    ``source`` should have one row per key and be cheap to read twice.
    """
    return source.join(
        find_existing_keys(source, target, key), key, "left_anti"
    ).select(*source.columns)


def merge_newer(
    target: DataFrame, source: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Upsert ``source`` into ``target``, recording each row's outcome in ``action``.

    Both inputs must have one row per key. A source row is inserted if its key is new, and replaces
    the whole target row if its timestamp is strictly later. Null timestamps count as earliest.
    """
    value_cols = [name for name in target.columns if name != key]
    joined = target.select(key, struct(*value_cols).alias("old")).join(
        source.select(key, struct(*value_cols).alias("new")), key, "full"
    )
    old_time = col("old")[time_col]
    new_time = col("new")[time_col]
    action = (
        when(col("old").isNull(), "inserted")
        .when(coalesce(new_time > old_time, new_time.isNotNull()), "updated")
        .otherwise("unchanged")
    )
    merged_row = when(action == "unchanged", col("old")).otherwise(col("new"))
    return joined.select(key, merged_row.alias("kept"), action.alias("action")).select(
        key, "kept.*", "action"
    )
