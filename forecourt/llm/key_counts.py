"""Corpus-wide counts of words or n-grams, and per-document sums of their values.

These keys are heavily skewed, so counts are pre-aggregated within each task before the shuffle.
For the sums, the most frequent keys are looked up during the scan in a size-limited broadcast
table, and the rest are joined. This keeps hot keys out of the join, and the result does not depend
on which keys are broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    isnull,
    log2,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
    zeroifnull,
)

from forecourt.llm.batches import (
    ArrayFunction,
    to_list_array,
    map_texts,
    null_to_empty,
    text_slices,
)
from forecourt.session import spill

# Maximum size in bytes of the keys and values broadcast to every task.
COMMON_BYTES = 8 << 20
# A task merges its buffered counts above this many entries, and flushes if over half still remain.
PENDING_KEYS = 600_000

# Parallel arrays of row indices (ascending) and the keys that occur in those rows.
Occurrences = tuple[np.ndarray, pa.Array]
Splitter = Callable[[pa.Array], Iterable[Occurrences]]


def _value_counts(keys: pa.Array) -> pa.Table:
    """Count each key. Integers are counted by sorting, several times faster than by hashing."""
    if pa.types.is_integer(keys.type):
        return pa.table(
            list(np.unique(keys.to_numpy(), return_counts=True)), ["key", "n"]
        )
    return pa.table(pc.value_counts(keys).flatten(), ["key", "n"])


def _merged(counts: list[pa.Table]) -> pa.Table:
    totals = (
        pa.concat_tables(counts)
        .group_by("key", use_threads=False)
        .aggregate([("n", "sum")])
    )
    return pa.table({"key": totals["key"], "n": totals["n_sum"]})


def _count_partition_keys(
    batches: Iterable[pa.RecordBatch], split: Splitter
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.Table] = []
    texts = (
        batch["text"][chunk]
        for batch in batches
        for chunk in text_slices(batch["text"])
    )
    for _, keys in chain.from_iterable(map(split, texts)):
        pending.append(_value_counts(keys))
        if sum(map(len, pending)) > PENDING_KEYS:
            pending = [_merged(pending)]
            if len(pending[0]) > PENDING_KEYS // 2:
                yield from pending.pop().to_batches()
    if pending:
        yield from _merged(pending).to_batches()


def count_keys(docs: DataFrame, split: Splitter, key_type: str) -> DataFrame:
    """Return each ``key`` and its occurrence count ``n`` over the full text of all documents."""
    texts = docs.select(null_to_empty("text").alias("text"))
    counts = texts.mapInArrow(
        partial(_count_partition_keys, split=split), f"key {key_type}, n long"
    )
    return counts.groupBy("key").agg(F.sum("n").alias("n"))


def _most_frequent_keys(table: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the keys and values of the highest frequency buckets that fit in ``max_bytes``."""
    bucket = floor(4 * log2("n"))
    entry_size = octet_length(col("key").cast("string")) + 8
    buckets = sorted(
        table.groupBy(bucket).agg(F.sum(entry_size)).collect(), reverse=True
    )
    cum_sizes = np.cumsum([size for _, size in buckets])
    top_buckets = [
        b for b, _ in buckets[: np.searchsorted(cum_sizes, max_bytes, "right")]
    ]
    return table.where(bucket.isin(top_buckets)).select("key", "value").toArrow()


def _lookup_key_indices(keys: pa.Array, index: pd.Index) -> np.ndarray:
    """Return each key's position in ``index``, or -1 if it is missing.

    Only distinct strings are converted to Python objects.
    """
    if pa.types.is_integer(keys.type):
        return index.get_indexer(keys.to_numpy())
    encoded = keys.dictionary_encode()
    return index.get_indexer(encoded.dictionary.to_numpy(zero_copy_only=False))[
        encoded.indices
    ]


def _make_common_key_aggregator(
    common_keys: pa.Table, split: Splitter
) -> ArrayFunction:
    index = pd.Index(common_keys["key"].to_numpy())
    values = np.append(common_keys["value"].to_numpy(), 0.0)

    def aggregate(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        totals = np.zeros(len(texts))
        rare = []
        for row_indices, keys in split(texts):
            key_indices = _lookup_key_indices(keys, index)
            counts += np.diff(np.searchsorted(row_indices, np.arange(len(texts) + 1)))
            totals += np.bincount(row_indices, values[key_indices], len(texts))
            rare.append((row_indices[key_indices < 0], keys.filter(key_indices < 0)))
        rare_rows, rare_keys = zip(*rare)
        lists = to_list_array(
            np.concatenate(rare_rows), pa.concat_arrays(rare_keys), len(texts)
        )
        return pa.record_batch(
            {"keys": counts, "total": totals, "rare": lists}
        ).to_struct_array()

    return aggregate


def sum_values(
    docs: DataFrame, split: Splitter, table: DataFrame, common_bytes: int = COMMON_BYTES
) -> DataFrame:
    """Sum each text's key values, looked up in a materialised table of ``key``, ``n``, ``value``.

    Returns one row per input row with ``doc_id``, ``text_hash``, ``keys`` (the number of keys),
    ``known`` (the number found in the table) and ``total`` (the sum of their values).
    """
    common_keys = docs.sparkSession.sparkContext.broadcast(
        _most_frequent_keys(table, common_bytes)
    )
    key_type = table.schema["key"].dataType.simpleString()
    sums = map_texts(
        "text",
        f"keys long, total double, rare array<{key_type}>",
        lambda: _make_common_key_aggregator(common_keys.value, split),
    )
    partial_sums = spill(
        docs.select(
            "doc_id", xxhash64("text").alias("text_hash"), sums.alias("sums")
        ).select(
            "doc_id", "text_hash", "sums.*", monotonically_increasing_id().alias("row")
        )
    )
    rare_sums = (
        partial_sums.select("row", explode("rare").alias("key"))
        .join(table, "key", "left")
        .groupBy("row")
        .agg(F.sum("value").alias("rest"), count_if(isnull("value")).alias("unknown"))
    )
    return partial_sums.join(rare_sums, "row", "left").select(
        "doc_id",
        "text_hash",
        "keys",
        (col("keys") - zeroifnull("unknown")).alias("known"),
        (col("total") + zeroifnull("rest")).alias("total"),
    )
