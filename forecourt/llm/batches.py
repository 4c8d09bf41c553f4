"""Arrow helpers for the operators that read whole texts inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

# Tasks work on about this much text at a time, so their memory does not depend on the batch size.
SLICE_BYTES = 1 << 20

ArrayFunction = Callable[[pa.Array], pa.Array]


def null_to_empty(text: Column | str) -> Column:
    """A text, with null as the empty one."""
    return coalesce(text, lit(""))


def slices(sizes: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of consecutive rows whose sizes add up to less than ``limit`` plus their last row."""
    bands = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // limit
    starts = np.flatnonzero(np.diff(bands, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Runs of whole texts of about ``SLICE_BYTES``."""
    return slices(pc.binary_length(texts))


def map_texts(
    text: Column | str, return_type: str, prepare: Callable[[], ArrayFunction]
) -> Column:
    """One value per text, null counting as empty.

    Each task calls ``prepare`` once, and applies the function it gets to slice after slice.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = prepare()
        for texts in batches:
            for part in text_slices(texts):
                yield work(texts[part])

    return arrow_udf(run, return_type)(null_to_empty(text))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, without a copy, and the texts' offsets in them."""
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``utf8_bytes``."""
    bounds = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(len(offsets) - 1, bounds, pa.py_buffer(data))


def to_list_array(rows: np.ndarray, values: pa.Array, count: int) -> pa.Array:
    """``count`` lists, from values and the ascending numbers of the lists they belong to."""
    offsets = lengths_to_offsets(np.bincount(rows, minlength=count))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """All runs of characters other than ASCII white space: the row of each, and the word."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    return pc.list_parent_indices(lists).filter(filled).to_numpy(), words.filter(filled)
