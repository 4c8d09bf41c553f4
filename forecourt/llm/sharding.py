"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, SODA 2018).

Each shard has many virtual nodes on a hash ring. A key maps to the first node at or after its
hash and probes clockwise past full shards. Keys in the same arc (a node's hash range) share a
probe sequence, so overflow is computed from per-arc counts. Each row only needs its arc and its
row number within that arc, both of which are computed with Spark expressions.
"""

from __future__ import annotations

import json
import math
from collections import deque
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    from_json,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from forecourt.operators.ordering import OrderedGroups

RING_BITS = 62
# Limit the ring size because it is broadcast. The size depends only on the configuration.
MAX_RING_SIZE = 1 << 20


class SlotRange(NamedTuple):
    """Maps ``size`` keys of an arc, from offset ``first``, to shard slots starting at ``slot``."""

    arc: int
    first: int
    size: int
    shard: int
    slot: int


def ring_position(*cols: Column | str) -> Column:
    """Hash the given columns to a position on the ring."""
    return shiftrightunsigned(xxhash64(*cols), 64 - RING_BITS)


def build_hash_ring(
    spark: SparkSession, num_shards: int, virtual_nodes: int
) -> DataFrame:
    """Return one row per virtual node, numbered clockwise by ``arc``.

    Each arc covers ``after < position <= upto``. Node positions are independent of the shard
    count, which limits data movement when resharding.
    """
    if min(num_shards, virtual_nodes) < 1 or num_shards * virtual_nodes > MAX_RING_SIZE:
        raise ValueError(
            f"shards times virtual nodes must be from 1 to {MAX_RING_SIZE}"
        )
    nodes_df = spark.range(num_shards * virtual_nodes, numPartitions=1).select(
        floor(col("id") / virtual_nodes).alias("shard"),
        (col("id") % virtual_nodes).alias("replica"),
    )
    window = Window.orderBy("upto", "shard", "replica")
    return nodes_df.withColumn("upto", ring_position("shard", "replica")).withColumns(
        {"arc": row_number().over(window) - 1, "after": lag("upto", 1, -1).over(window)}
    )


def compute_shard_capacities(num_keys: int, num_shards: int, slack: float) -> list[int]:
    """Return each shard's capacity. With zero slack, capacities sum to exactly ``num_keys``."""
    if slack < 0:
        raise ValueError("the slack must not be negative")
    if slack:
        return [math.ceil((1 + slack) * num_keys / num_shards)] * num_shards
    return [
        num_keys // num_shards + (shard < num_keys % num_shards)
        for shard in range(num_shards)
    ]


def allocate_slot_ranges(
    node_shards: Sequence[int],
    arc_counts: Iterable[tuple[int, int]],
    capacities: Sequence[int],
) -> list[SlotRange]:
    """Allocate shard slots for each ``(arc, count)``, given the shard that owns each ring node.

    All keys try their primary node before any probes the next, so overflow never displaces a key
    from its primary node. Each range exhausts an arc or fills a shard, bounding the range count.
    """
    loads = [0] * len(capacities)
    queue = deque((arc, arc, 0, count) for arc, count in arc_counts)
    slot_ranges = []
    while queue:
        arc, node, offset, count = queue.popleft()
        shard = node_shards[node]
        assigned = min(count, capacities[shard] - loads[shard])
        if assigned:
            slot_ranges.append(SlotRange(arc, offset, assigned, shard, loads[shard]))
            loads[shard] += assigned
        if assigned < count:
            queue.append(
                (
                    arc,
                    (node + 1) % len(node_shards),
                    offset + assigned,
                    count - assigned,
                )
            )
    return slot_ranges


def _assign_arcs(hashed_df: DataFrame, ring_df: DataFrame, size: int) -> DataFrame:
    """Add ``arc`` via a hash join on each position's leading bits, wrapping around to arc 0."""
    shift = RING_BITS - size.bit_length()
    buckets = sequence(shiftright(col("after") + 1, shift), shiftright("upto", shift))
    arcs_df = ring_df.select("arc", "after", "upto", explode(buckets).alias("cell"))
    position = col("position")
    in_arc = (position > col("after")) & (position <= col("upto"))
    same_bucket = shiftright(position, shift) == col("cell")
    joined_df = hashed_df.join(broadcast(arcs_df), same_bucket & in_arc, "left")
    return joined_df.select(*hashed_df.columns, coalesce("arc", lit(0)).alias("arc"))


def _slot_ranges_to_df(
    spark: SparkSession, slot_ranges: Sequence[SlotRange]
) -> DataFrame:
    exploded = explode(from_json(lit(json.dumps(slot_ranges)), "array<array<long>>"))
    fields = [col("run")[i].alias(name) for i, name in enumerate(SlotRange._fields)]
    return spark.range(1, numPartitions=1).select(exploded.alias("run")).select(*fields)


def assign_shards(
    df: DataFrame,
    key_col: str,
    num_shards: int,
    *,
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row index within each shard.

    Each shard holds at most ``1 + slack`` times the mean row count, rounded up. With zero slack,
    counts differ by at most one; more slack reassigns fewer rows when shards or rows are added.
    All columns are shuffled, so omit any that can be joined back later.

    Null keys are hashed like any other key. Rows with duplicate keys each take a slot and overflow
    normally, so shards stay balanced even if all keys are equal; slot order among duplicates is
    nondeterministic. Existing ``shard`` and ``slot`` columns are replaced.
    """
    spark = df.sparkSession
    ring_df = build_hash_ring(spark, num_shards, virtual_nodes)
    hashed_df = df.select(
        struct("*").alias("row"),
        ring_position(key_col).alias("position"),
        monotonically_increasing_id().alias("tie"),
    )
    with_arcs_df = _assign_arcs(hashed_df, ring_df, num_shards * virtual_nodes)
    arc_groups = OrderedGroups.of(with_arcs_df, ["arc"], ["position", "tie"])

    counts = dict(arc_groups.frame.groupBy("arc").count().collect())
    ring_nodes = sorted(ring_df.select("arc", "shard", "replica").collect())
    # Allocate each shard's arcs in a deterministic order so the same arcs overflow across runs.
    arc_counts = sorted(
        counts.items(), key=lambda item: (ring_nodes[item[0]].replica, item[0])
    )
    capacities = compute_shard_capacities(sum(counts.values()), num_shards, slack)
    ranges_df = _slot_ranges_to_df(
        spark,
        allocate_slot_ranges(
            [node.shard for node in ring_nodes], arc_counts, capacities
        ),
    )

    range_offset = col("place") - 1 - col("first")
    joined_df = arc_groups.numbered("place").frame.join(broadcast(ranges_df), "arc")
    passthrough_cols = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return joined_df.where((range_offset >= 0) & (range_offset < col("size"))).select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        col("shard").cast("int"),
        (col("slot") + range_offset).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write Parquet partitioned by shard; a shard can be split across tasks by slot range."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)
