"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Fingerprints that differ in at most ``d`` bits match on at least one of any ``d + 1`` disjoint
blocks, so Hamming distance is only checked within each block's buckets. Oversized buckets are split
recursively in the same way, on the bits that still vary. This misses no matches and bounds the work
per fingerprint, both for billions of documents and for large clusters of near duplicates.
See Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling" (2007).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from forecourt.llm.batches import map_texts, slices
from forecourt.llm.components import connected_components, union_sets
from forecourt.session import join_lookup, spill

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
# Larger buckets are split again before their fingerprints are compared.
BUCKET_SIZE = 1024

_HASH_BATCH_SIZE = 60_000


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [words[shift:] for shift in range(min(shingle_words, len(words)))]
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED))
    bit_scores = np.zeros(64, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), ">u8")):
        bits = np.unpackbits(hash_batch.view(np.uint8)).reshape(-1, 64)
        bit_scores += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
            hash_batch
        )
    return int.from_bytes(np.packbits(bit_scores > 0), signed=True)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text as a long.

    A bit is set if it is set in over half of the XXH64 hashes of the text's shingles. Words are
    split on ASCII whitespace, A to Z are lower-cased, and repeated shingles count each time. A text
    with fewer than ``shingle_words`` words is one shingle. Null or a text without words returns 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in encoded], pa.int64()
        )

    return map_texts(text, "long", lambda: fingerprint_batch)


def _blocks(bits: Column, num_blocks: int) -> Column:
    """Distribute the set bits of a long round-robin across ``num_blocks`` bitmasks."""
    single_bits = expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    set_bits = F.filter(single_bits, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(set_bits, lambda _, index: index % num_blocks == block)
        return aggregate(
            block_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(num_blocks - 1)), build_mask)


def _build_candidate_buckets(
    fingerprints: DataFrame, num_blocks: int, bucket_size: int
) -> DataFrame:
    """Build buckets of 2 to ``bucket_size`` distinct fingerprints that cover all matching pairs."""
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = lit(np.array(block_masks, np.uint64).view(np.int64))
    pending = fingerprints.select(
        "fingerprint", lit(0).alias("bucket"), masks.alias("masks")
    )
    simhash = col("fingerprint")
    varying_bits = bit_or(simhash).bitwiseXOR(bit_and(simhash))
    completed_dfs = []
    while True:
        bucket = xxhash64("bucket", "mask", simhash.bitwiseAND(col("mask")))
        bucketed = pending.withColumn("mask", explode("masks")).select(
            simhash, bucket.alias("bucket")
        )
        sizes = bucketed.groupBy("bucket").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = spill(
            sizes.where(col("size") > bucket_size).select(
                "bucket", _blocks(col("varying"), num_blocks).alias("masks")
            )
        )
        if oversized.isEmpty():
            break
        with_masks = spill(bucketed.join(oversized, "bucket", "left"))
        completed_dfs.append(with_masks.where("masks is null").drop("masks"))
        pending = with_masks.where("masks is not null")
    grouped = reduce(DataFrame.unionByName, completed_dfs, bucketed).groupBy("bucket")
    members = grouped.agg(collect_list(simhash).alias("members"))
    return members.where(size("members") > 1).select("members")


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints within each bucket and yield a spanning forest of the matching pairs."""
    for batch in batches:
        sizes = pc.list_value_length(batch["members"])
        for chunk in slices(sizes, 1 << 14):
            fingerprints = batch["members"][chunk].flatten().to_numpy()
            bucket_ends = np.repeat(np.cumsum(sizes[chunk]), sizes[chunk])
            roots = np.arange(len(fingerprints))
            left = np.arange(len(fingerprints))
            for offset in count(1):
                left = left[left + offset < bucket_ends[left]]
                if not len(left):
                    break
                differing_bits = (
                    fingerprints[left] ^ fingerprints[left + offset]
                ).view(np.uint64)
                matches = left[np.bitwise_count(differing_bits) <= max_distance]
                union_sets(roots, matches, matches + offset)
            non_root = fingerprints != fingerprints[roots]
            yield pa.record_batch(
                {"left": fingerprints[roots][non_root], "right": fingerprints[non_root]}
            )


def cluster_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Add a ``group`` column identifying the connected component of each ``fingerprint``.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. ``df`` is read
    several times. Fingerprints are deduplicated first, so exact duplicates add no search cost.
    """
    if not 0 <= max_distance < bucket_size.bit_length():
        raise ValueError("a bucket must have room for 2 ** max_distance fingerprints")
    fingerprints = spill(df.select("fingerprint").distinct())
    buckets = _build_candidate_buckets(fingerprints, max_distance + 1, bucket_size)
    edges = buckets.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), "left long, right long"
    )
    # A task retry may yield a different spanning forest; mixing them in a shuffle could lose edges.
    labels = connected_components(spill(edges)).toDF("fingerprint", "group")
    labelled = join_lookup(df.drop("group"), labels, ["fingerprint"], "left")
    return labelled.withColumn("group", coalesce("group", "fingerprint"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in the row's cluster.

    Returns one row per input row, including duplicates. Texts without words have fingerprint 0 and
    are clustered like any other. ``component_id`` is null only if every id in the cluster is null.
    """
    fingerprints = spill(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    clustered = cluster_fingerprints(fingerprints, max_distance)
    clusters = clustered.groupBy("group").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("n")
    )
    with_min_id = join_lookup(
        clustered, clusters.where("n > 1").drop("n"), ["group"], "left"
    )
    component_id = coalesce("least", "doc_id")
    return with_min_id.select(
        "doc_id", "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, per cluster of ``find_near_duplicates``.

    The row with the minimum id is kept, with nulls ordered last. Ties are broken by a hash of the
    text, and exact duplicates are reduced to one row.
    """
    row_key = struct(
        docs["doc_id"].isNull().alias("anonymous"),
        docs["doc_id"].alias("doc_id"),
        xxhash64(docs["text"]).alias("text_hash"),
    )
    fingerprints = docs.select(
        row_key.alias("identity"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    clustered = cluster_fingerprints(spill(fingerprints), max_distance)
    clusters = clustered.groupBy("group").agg(
        F.min("identity").alias("kept"), F.count("*").alias("n")
    )
    duplicate_keys = spill(
        join_lookup(clustered, clusters.where("n > 1").drop("n"), ["group"])
        .groupBy("identity", (col("identity") == col("kept")).alias("stays"))
        .count()
        .where("not stays or count > 1")
    )
    unique_docs = docs.join(
        duplicate_keys, row_key == duplicate_keys["identity"], "left_anti"
    )
    retained_keys = duplicate_keys.where("stays")
    if retained_keys.isEmpty():
        return unique_docs
    exact_duplicates = docs.join(
        retained_keys, row_key == retained_keys["identity"], "left_semi"
    )
    return unique_docs.union(exact_duplicates.dropDuplicates(["doc_id", "text"]))
