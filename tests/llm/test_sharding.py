"""Tests for consistent hashing with bounded loads."""

import zlib
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest

from forecourt.llm import queries
from forecourt.llm.sharding import (
    assign_shards,
    compute_shard_capacities,
    build_hash_ring,
    ring_position,
    write_shards,
)
from forecourt.operators import ordering
from tests.llm.corpus import collect_row_counts, frame, make_edge_case_rows
from tests.support import get_final_plan, table_rows


def assert_balanced_and_contiguous(rows, num_shards):
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert slots.keys() <= set(range(num_shards))
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    loads = [len(slots[shard]) for shard in range(num_shards)]
    assert max(loads) - min(loads) <= 1


def reference_assignment(nodes, positions, capacities):
    """Map each key to a (shard, slot), probing one more node per round until all are assigned."""
    upper_bounds = [node.upto for node in nodes]
    start_nodes = {
        key: bisect_left(upper_bounds, position) % len(nodes)
        for key, position in positions.items()
    }
    unassigned = sorted(
        start_nodes,
        key=lambda key: (
            nodes[start_nodes[key]].replica,
            start_nodes[key],
            positions[key],
        ),
    )
    loads, assignments = Counter(), {}
    for step in range(len(nodes)):
        for key in unassigned:
            shard = nodes[(start_nodes[key] + step) % len(nodes)].shard
            if loads[shard] < capacities[shard]:
                assignments[key] = shard, loads[shard]
                loads[shard] += 1
        unassigned = [key for key in unassigned if key not in assignments]
    return assignments


@pytest.mark.parametrize("slack, slice_rows", [(0, 10_000), (0.1, 300)])
def test_shard_assignment_matches_sequential_reference(
    spark, monkeypatch, slack, slice_rows
):
    monkeypatch.setattr(ordering, "SLICE_ROWS", slice_rows)
    keys = spark.range(2003)
    positions = dict(keys.select("id", ring_position("id")).collect())
    nodes = build_hash_ring(spark, 7, 4).orderBy("upto").collect()
    actual = assign_shards(keys, "id", 7, virtual_nodes=4, slack=slack).collect()
    expected = reference_assignment(
        nodes, positions, compute_shard_capacities(2003, 7, slack)
    )
    assert {row.id: (row.shard, row.slot) for row in actual} == expected


@pytest.mark.parametrize("slack, most_moved", [(0, 0.08), (0.25, 0.035)])
def test_adding_shard_reassigns_few_rows(spark, slack, most_moved):
    keys = spark.range(100_000)
    before, after = (
        assign_shards(keys, "id", num_shards, slack=slack) for num_shards in (40, 41)
    )
    assert (
        before.join(after, ["id", "shard"], "left_anti").count() <= most_moved * 100_000
    )


def test_shards_stay_balanced_with_edge_cases_and_hot_key(
    spark, monkeypatch, tmp_path, no_shortcuts
):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 100)
    rows = make_edge_case_rows() + [(1, "hot")] * 200 + [(n, "") for n in range(2, 400)]
    assigned = assign_shards(frame(spark, rows), "doc_id", 8)
    assert_balanced_and_contiguous(assigned.collect(), 8)
    write_shards(assigned, str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_row_counts(stored, "doc_id", "text", "arc") == Counter(
        (*row, "mine") for row in rows
    )


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    rows = assign_shards(spark.range(count), "id", 40).collect()
    assert len(rows) == count
    assert_balanced_and_contiguous(rows, 40)


def test_corpus_shard_manifest_is_built_without_python_udfs(spark, corpus_dir):
    manifest = queries.document_shards(spark, corpus_dir)
    assert_balanced_and_contiguous(manifest.collect(), 40)
    texts = {
        doc["doc_id"]: doc["text"] or "" for doc in table_rows(corpus_dir, "documents")
    }
    assert collect_row_counts(
        manifest, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == Counter(
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts.items()
    )
    assert not any(
        operator in get_final_plan(manifest)
        for operator in ("Python", "Arrow", "NestedLoop")
    )
