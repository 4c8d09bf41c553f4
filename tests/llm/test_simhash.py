"""Test SimHash clustering against a brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from forecourt.llm import queries
from forecourt.llm.components import connected_components
from forecourt.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicates,
)
from forecourt.session import create_local_dataframe
from tests.llm.corpus import (
    collect_row_counts,
    frame,
    make_edge_case_rows,
    generate_text,
)
from tests.support import table_rows


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints):
    """Label each fingerprint with the lowest index in its connected component."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= 3
    labels = np.arange(len(values))
    while (
        (new_labels := np.where(adjacency, labels, len(values)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def reference_rows(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    labels = reference_components(fingerprints)
    return [
        (row[0], fingerprint, rows[label][0])
        for row, fingerprint, label in zip(rows, fingerprints, labels)
    ]


def flip_bits(rng, value, num_bits, bit_width=64):
    return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))


@pytest.mark.parametrize("bucket_size", [16, 1024])
def test_clustering_matches_reference_on_dense_clusters_and_chains(spark, bucket_size):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    fingerprints = [flip_bits(rng, centre, rng.randint(2, 6), 30) for _ in range(500)]
    for _ in range(60):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(8):
            fingerprints.append(
                flip_bits(rng, fingerprints[-1], rng.choice([0, 3, 3, 3, 4]))
            )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = frame(
        spark, list(enumerate(signed)), "place long, fingerprint long"
    )
    clustered_df = cluster_fingerprints(
        fingerprints_df, bucket_size=bucket_size
    ).orderBy("place")
    groups = [row.group for row in clustered_df.collect()]
    assert [groups.index(group) for group in groups] == reference_components(
        fingerprints
    )


def test_connected_components_on_chain_and_star_graphs(spark, no_shortcuts):
    edges = [(n, n + 1) for n in range(-100, 100)] + [
        (n, 9999) for n in range(1000, 1200)
    ]
    labels = connected_components(
        create_local_dataframe(spark, [*edges, (500, 500)], "left long, right long")
    )
    assert sorted(collect_row_counts(labels, labels.node > 100, "label").values()) == [
        201,
        201,
    ]
    assert labels.select("label").distinct().count() == 2


def test_clustering_handles_edge_cases_and_duplicates(spark, no_shortcuts):
    original = generate_text("original", 1500)
    near_duplicates = [(n, f"{original} {generate_text(n, 2)}") for n in range(20, 30)]
    rows = (
        make_edge_case_rows()
        + near_duplicates
        + [(n, original.replace("a", "A")) for n in range(30, 60)]
    )
    actual = find_near_duplicates(frame(spark, rows)).collect()
    assert Counter((d, value % 2**64, c) for d, value, c in actual) == Counter(
        reference_rows(rows)
    )
    assert {row.component_id for row in actual if row.doc_id in range(20, 60)} == {20}


def test_deduplication_keeps_one_row_per_cluster(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    expected_rows = [(1, text_a), (1, text_b), (4, None), (None, "alone")]
    duplicate_rows = [
        (1, text_a),
        (2, text_a),
        (None, text_b),
        (5, ""),
        (None, "alone"),
    ]
    deduplicated_df = drop_near_duplicates(frame(spark, expected_rows + duplicate_rows))
    assert collect_row_counts(deduplicated_df, "*") == collect_row_counts(
        frame(spark, expected_rows), "*"
    )


def test_empty_table(spark):
    empty_df = frame(spark, [])
    assert find_near_duplicates(empty_df).collect() == []
    assert drop_near_duplicates(empty_df).collect() == []


def test_near_duplicate_report_matches_reference_on_corpus(spark, small_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in table_rows(small_dir, "documents")]
    expected = Counter(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_rows(rows)
    )
    assert (
        collect_row_counts(queries.near_duplicate_documents(spark, small_dir), "*")
        == expected
    )
