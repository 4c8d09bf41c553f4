"""Pack tokenised documents into fixed-length training sequences with sum-of-squares bin packing.

Each sequence is a bin, and placement depends only on the number of open bins at each fill level.
Each chunk is placed to minimise the sum of squares of these counts, which keeps a bin available at
almost every level for a later chunk to fill. See Csirik et al., "On the sum-of-squares algorithm
for bin packing" (JACM 53, 2006).

Run ``chunk_documents``, ``pack_pieces`` and ``assemble_sequences`` in order to convert texts to
padded sequences. Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    pmod,
    raise_error,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from forecourt.llm.batches import lengths_to_offsets, null_to_empty, text_slices
from forecourt.llm.token_ids import TokenizerFile
from forecourt.llm.word_cache import ID_TYPE
from forecourt.session import join_lookup, spill

WINDOW = 2048
# A packer leaves a few hundred bins open regardless of input size, so long streams waste little.
PIECES_PER_STREAM = 32_768


class SumOfSquaresPacker:
    """Online bin packer that never moves a placed chunk. Bins are numbered in creation order."""

    def __init__(self, window: int) -> None:
        self._window = window
        self._counts = np.zeros(window, np.int64)
        self._waiting: list[list[int]] = [[] for _ in range(window)]
        self._opened = 0

    def _best_level(self, length: int) -> int:
        """Return the fill level that minimises the increase in the sum of squares.

        Level 0 means opening a new bin. Ties go to the fullest bin.
        """
        source_counts = self._counts[: self._window - length + 1]
        deltas = np.where(source_counts > 0, 1 - 2 * source_counts, 1 << 60)
        deltas[0] = 0
        deltas[:-1] += 2 * self._counts[length:] + 1
        return len(deltas) - 1 - int(deltas[::-1].argmin())

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to a bin and return the bin id and the chunk's offset within it."""
        if not 0 < length <= self._window:
            raise ValueError(
                f"a piece of {length} tokens does not suit a window of {self._window}"
            )
        level = self._best_level(length)
        if level:
            bin_id = self._waiting[level].pop()
            self._counts[level] -= 1
        else:
            bin_id = self._opened
            self._opened += 1
        if level + length < self._window:
            self._waiting[level + length].append(bin_id)
            self._counts[level + length] += 1
        return bin_id, level


def _chunk_token_ids(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, window: int
) -> pa.RecordBatch:
    """Split concatenated token ids into chunks at multiples of ``window`` within each document."""
    token_counts = np.diff(offsets)
    chunk_counts = -(-token_counts // window)
    doc_indices = np.repeat(np.arange(len(token_counts)), chunk_counts)
    starts = (
        np.arange(len(doc_indices)) - lengths_to_offsets(chunk_counts)[doc_indices]
    ) * window
    lengths = np.minimum(window, token_counts[doc_indices] - starts)
    byte_offsets = (lengths_to_offsets(lengths) * ID_TYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": token_counts[doc_indices],
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )


def _tokenise_and_chunk(
    batches: Iterable[pa.RecordBatch],
    tokenizer: Broadcast[dict],
    end_id: int,
    window: int,
) -> Iterator[pa.RecordBatch]:
    encoder = TokenizerFile(**tokenizer.value).encoder()
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            token_ids, offsets = encoder.encode(batch["text"][row_slice])
            ids_with_eos = np.insert(token_ids, offsets[1:], end_id)
            yield _chunk_token_ids(
                batch["doc_id"][row_slice],
                ids_with_eos,
                offsets + np.arange(len(offsets)),
                window,
            )


def chunk_documents(
    docs_df: DataFrame, tokenizer_path: str, end_id: int, window: int = WINDOW
) -> DataFrame:
    """Tokenise each full text, append ``end_id``, and split it if it exceeds ``window`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``. A null or empty text
    yields one chunk containing only ``end_id``. Rows are chunked independently, even if their ids
    are null or duplicated. ``tokenizer_path`` is a ``tokenizers`` JSON file, read on the driver.
    """
    tokenizer = docs_df.sparkSession.sparkContext.broadcast(
        vars(TokenizerFile.read(tokenizer_path))
    )
    chunk_fn = partial(
        _tokenise_and_chunk, tokenizer=tokenizer, end_id=end_id, window=window
    )
    texts_df = docs_df.select(
        col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    return texts_df.mapInArrow(
        chunk_fn, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )


def _pack_streams(
    batches: Iterable[pa.RecordBatch], streams: int, window: int
) -> Iterator[pa.RecordBatch]:
    current_stream, packer = None, None
    for batch in batches:
        placements = np.empty((2, len(batch)), np.int64)
        lengths = batch["piece"].field("length").to_pylist()
        for i, stream in enumerate(batch["stream"].to_pylist()):
            if stream != current_stream:
                current_stream = stream
                packer = SumOfSquaresPacker(window)
            bin_id, offset = packer.place(lengths[i])
            placements[:, i] = bin_id * streams + stream, offset
        chunks = pa.RecordBatch.from_struct_array(batch["piece"])
        yield chunks.append_column("sequence_id", placements[0]).append_column(
            "offset", placements[1]
        )


def pack_pieces(
    chunks_df: DataFrame, window: int = WINDOW, stream_pieces: int = PIECES_PER_STREAM
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks, whose ``length`` must be from 1 to ``window``.

    Chunks are hash-partitioned into streams of about ``stream_pieces`` rows and sorted by row hash,
    so the result is deterministic across retries and input partitionings. Duplicate rows are packed
    separately. Existing ``sequence_id`` and ``offset`` columns are replaced; others are preserved.
    """
    spilled_df = spill(chunks_df.drop("sequence_id", "offset"))
    num_streams = max(1, math.ceil(spilled_df.count() / stream_pieces))
    partitioned_df = (
        spilled_df.select(struct("*").alias("piece"))
        .withColumn("stream", pmod(xxhash64("piece"), lit(num_streams)))
        .repartition(num_streams, "stream")
        .sortWithinPartitions("stream", xxhash64("piece"), "piece")
    )
    schema_df = spilled_df.withColumns(
        dict.fromkeys(["sequence_id", "offset"], lit(0).cast("long"))
    )
    pack_fn = partial(_pack_streams, streams=num_streams, window=window)
    return partitioned_df.mapInArrow(pack_fn, schema_df.schema)


def replace_ids_with_checksum(chunks_df: DataFrame) -> DataFrame:
    """Replace ``ids`` with the checksum ``ids_crc32``, which is all a packing manifest needs."""
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select("doc_id", "start", "length", checksum, "doc_tokens")


def restore_token_ids(manifest_df: DataFrame, chunks_df: DataFrame) -> DataFrame:
    """Join ``ids`` back onto a manifest that was packed after ``replace_ids_with_checksum``.

    ``chunks_df`` must come from re-chunking the same texts. The checksum disambiguates documents
    with null or duplicate ids. A manifest row with no match in ``chunks_df`` fails the job, since
    it would leave a gap in its sequence.
    """

    def build_join_key(checksum: Column) -> Column:
        return struct(
            "doc_id", "start", "length", "doc_tokens", checksum.alias("checksum")
        )

    lookup_df = chunks_df.select(build_join_key(crc32("ids")).alias("piece"), "ids")
    keyed_df = manifest_df.select(
        struct("*").alias("row"), build_join_key(col("ids_crc32")).alias("piece")
    )
    joined_df = join_lookup(
        keyed_df, lookup_df.dropDuplicates(["piece"]), ["piece"], "left"
    )
    ids = coalesce(
        "ids", raise_error("the texts or the tokenizer differ from the plan's")
    )
    manifest_cols = (
        col("row")[name].alias(name) for name in manifest_df.drop("ids").columns
    )
    return joined_df.select(*manifest_cols, ids.alias("ids"))


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Return ``ids`` padded to ``window``, ``doc_ids`` and ``lengths`` for each ``sequence_id``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(np.array([pad_id], ID_TYPE).tobytes())
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences_df.select(
        "sequence_id",
        rpad(concatenated_ids, window * ID_TYPE.itemsize, padding).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )
