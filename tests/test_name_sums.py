"""Tests for summing word vectors into name embeddings."""

import tracemalloc

import numpy as np
import pyarrow as pa

from forecourt.operators import embeddings


def test_word_vectors_are_summed_in_float64_without_an_upcast_copy():
    weights = np.random.default_rng(1).normal(size=(2, 64)).astype(np.float32)
    token_lists = pa.array([["van", "new", "eco"] * 10] * 200 + [["new"], [], None])
    vocabulary = pa.array(["van", "eco"])
    embeddings._sum_and_normalise_vectors(token_lists[:1], vocabulary, weights)
    tracemalloc.start()
    try:
        actual = embeddings._sum_and_normalise_vectors(token_lists, vocabulary, weights)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    vector_sum = weights.astype(float).sum(axis=0)
    expected = [vector_sum / np.linalg.norm(vector_sum)] * 200 + [np.zeros(64)] * 3
    np.testing.assert_allclose(actual.to_pylist(), expected, rtol=1e-14)
    assert peak_bytes < 200 * 20 * vector_sum.nbytes
