"""Test context-tree weighting and the unigram baseline against reference implementations."""

import math
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from forecourt.llm import context_tree, key_counts, queries
from forecourt.llm.context_tree import ContextTree
from forecourt.llm.word_frequencies import WordFrequencies
from tests.llm.corpus import (
    collect_row_counts,
    frame,
    make_edge_case_rows,
    generate_text,
)
from tests.support import table_rows


class ReferenceTree:
    """Sequential context-tree weighting that updates the context path one bit at a time."""

    def __init__(self, depth):
        self.depth = depth
        self.nodes = defaultdict(lambda: ((0, 0), 0.0, 0.0, 0.0))

    def read(self, text, learn):
        """Return the sum of the per-bit changes in the root's log10 probability."""
        data = b"\xff" * self.depth + (text or "").encode() + b"\xff"
        total = 0.0
        for offset in range(self.depth, len(data)):
            bits = f"{data[offset]:08b}"
            for bit_index, bit in enumerate(map(int, bits)):
                total += self.step(
                    data[offset - self.depth : offset], bits[:bit_index], bit, learn
                )
        return total / math.log(10)

    def step(self, context, bit_prefix, bit, learn):
        delta = 0.0
        for start in range(self.depth + 1):
            counts, log_kt, log_children, prev_log_weighted = self.nodes[
                context[start:], bit_prefix
            ]
            log_kt += math.log((counts[bit] + 0.5) / (sum(counts) + 1))
            log_children += delta
            log_mixture = max(log_kt, log_children) + math.log(
                (1 + math.exp(-abs(log_kt - log_children))) / 2
            )
            log_weighted = log_mixture if start else log_kt
            delta = log_weighted - prev_log_weighted
            if learn:
                counts = (counts[0] + 1 - bit, counts[1] + bit)
                self.nodes[context[start:], bit_prefix] = (
                    counts,
                    log_kt,
                    log_children,
                    log_weighted,
                )
        return delta


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def reference_baseline(training_texts):
    counts = Counter(token for text in training_texts for token in tokens(text))
    denominator = counts.total() + 0.5 * (len(counts) + 1)

    def score(text):
        token_counts = [counts[token] for token in tokens(text)]
        total = sum(math.log10((count + 0.5) / denominator) for count in token_counts)
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(total, abs=1e-9, rel=1e-9),
        )

    return counts.total(), score


@pytest.mark.parametrize("depth, common_bytes", [(0, 0), (3, 2000), (6, 1 << 20)])
def test_scores_match_sequential_reference(spark, no_shortcuts, depth, common_bytes):
    short_rows = [row for row in make_edge_case_rows() if len(row[1] or "") < 1000]
    training_rows = [(n, generate_text(n, 40)) for n in range(12)] + short_rows[:5]
    eval_rows = [*training_rows[:2], (50, generate_text(50, 40)), *short_rows]
    reference = ReferenceTree(depth)
    for _, text in training_rows:
        reference.read(text, learn=True)
    model = ContextTree.fit(frame(spark, training_rows), depth)
    scores = model.score(frame(spark, eval_rows), common_bytes).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in eval_rows
    )
    for row in scores:
        text = dict(eval_rows)[row.doc_id] or ""
        assert row.log10_probability == pytest.approx(
            reference.read(text, learn=False), rel=1e-7
        )
        assert row.bits_per_byte == pytest.approx(row.bits / (len(text.encode()) + 1))


def test_byte_grams_are_independent_of_batch_size(monkeypatch):
    def collect_grams():
        batches = context_tree.byte_grams(
            pa.array(["", "Ab", generate_text(1, 30), "", "é"]), 4, False
        )
        return [
            pair
            for rows, keys in batches
            for pair in zip(rows, keys.to_pylist(), strict=True)
        ]

    expected = collect_grams()
    monkeypatch.setattr(context_tree, "GRAMS_AT_ONCE", 3)
    assert collect_grams() == expected


def test_next_byte_probabilities_sum_to_one(spark):
    model = ContextTree.fit(frame(spark, [(1, generate_text(1, 500))]), depth=2)
    contexts = explode(lit([int.from_bytes(text) for text in (b"ba", b"?a", b"??")]))
    grams = (
        spark.range(256)
        .withColumn("context", contexts)
        .selectExpr("context * 256 + id as key")
    )
    by_context = model.code_lengths(grams).groupBy(expr("key div 256"))
    totals = by_context.agg(F.sum(2 ** -col("value")))
    assert [total for _, total in totals.collect()] == pytest.approx([1, 1, 1])


def test_models_handle_empty_table(spark):
    empty_df = frame(spark, [])
    docs = frame(spark, make_edge_case_rows())
    tree_model = ContextTree.fit(empty_df, depth=1)
    word_model = WordFrequencies.fit(empty_df)
    assert collect_row_counts(tree_model.score(docs), "bits_per_byte") == {
        (8.0,): len(make_edge_case_rows())
    }
    assert collect_row_counts(word_model.score(docs), "n_known") == {
        (0,): len(make_edge_case_rows())
    }
    assert (
        tree_model.score(empty_df).collect()
        == word_model.score(empty_df).collect()
        == []
    )


def test_word_baseline_matches_reference_with_count_flushes_and_join_fallback(
    spark, monkeypatch
):
    monkeypatch.setattr(key_counts, "PENDING_KEYS", 10)
    training_rows = make_edge_case_rows()[::2] + [
        (n, generate_text(n, 50).upper()) for n in range(30)
    ]
    total_tokens, reference_score = reference_baseline(
        [text for _, text in training_rows]
    )
    model = WordFrequencies.fit(frame(spark, training_rows))
    scores = model.score(
        frame(spark, make_edge_case_rows()), common_bytes=300
    ).collect()
    assert model.tokens == total_tokens and len(scores) == len(make_edge_case_rows())
    for row in scores:
        assert tuple(row[2:]) == reference_score(
            dict(make_edge_case_rows())[row.doc_id]
        )


def test_language_model_scores_on_corpus(spark, small_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in table_rows(small_dir, "documents")}
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    total_tokens, reference_score = reference_baseline(
        [texts[doc_id] for doc_id in texts.keys() - held_out]
    )
    scores = queries.language_model_scores(spark, small_dir).collect()
    assert sorted(row.doc_id for row in scores) == sorted(texts)
    for row in scores:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out,
            total_tokens,
        )
        assert (row.n_tokens, row.n_known, row.base_score) == reference_score(
            texts[row.doc_id]
        )
    held_out_scores = sorted(row.bits_per_byte for row in scores if row.held_out)
    assert 1 < held_out_scores[len(held_out_scores) // 2] < 3
