"""Deduplicate batch and streaming DataFrames by key while avoiding skew from hot keys."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.types import BooleanType


def _first_occurrence_mask(keys: pa.Array) -> pa.Array:
    table = pa.Table.from_struct_array(keys)
    indices = pa.arange(0, len(keys))
    grouped = table.append_column("place", indices).group_by(
        table.column_names, use_threads=False
    )
    return pc.is_in(indices, grouped.aggregate([("place", "min")])["place_min"])


def deduplicate_within_batches(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key in each Arrow batch, without a shuffle."""
    is_first = arrow_udf(_first_occurrence_mask, BooleanType()).asNondeterministic()
    return frame.where(is_first(struct(*keys)))


def deduplicate_by_key(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key.

    Spark deduplicates map-side before the shuffle in batch queries but not in streaming queries,
    so that step is added here for streams.
    """
    return (
        deduplicate_within_batches(frame, keys) if frame.isStreaming else frame
    ).dropDuplicates(list(keys))
