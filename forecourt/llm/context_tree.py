"""Byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is modelled as eight binary decisions. Each decision has a tree of contexts (the preceding
0 to ``depth`` bytes) with a Krichevsky-Trofimov estimate at every node. A node's weighted
probability is the mean of its own estimate and the product of its children's weighted
probabilities. Both depend only on counts, not on observation order, so the tree is built from
n-gram counts with one aggregation per depth.

Scoring does not update the counts. Each bit is predicted by a mixture over all depths, using the
node weights learned from the training text.

An n-gram is packed into a long: the lowest byte is the prediction target and the higher bytes are
progressively older context. A node id replaces the lowest byte with a 1 followed by the bits
decided so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log,
    log1p,
    log2,
    sequence,
    shiftright,
    when,
)

from forecourt.llm.batches import to_utf8_bytes
from forecourt.llm.key_counts import COMMON_BYTES, Occurrences, count_keys, sum_values
from forecourt.session import spill

DEPTH = 4
DEEPEST = 6
# This byte never occurs in UTF-8. It terminates each text and pads the context before its start.
BOUNDARY = 0xFF
GRAMS_AT_ONCE = 1_500_000
# Levels up to this depth have at most 256 * 255 nodes, so they are broadcast.
_SMALL_DEPTH = 1


def byte_grams(texts: pa.Array, depth: int, fold_case: bool) -> Iterator[Occurrences]:
    """Yield the n-gram for every byte and end-of-text marker, in chunks of bounded size."""
    data, offsets = to_utf8_bytes(pc.ascii_lower(texts) if fold_case else texts)
    stream = np.concatenate(
        [np.zeros(7, np.uint8), np.insert(data, offsets[1:], BOUNDARY)]
    )
    windows = np.ndarray(len(stream) - 7, ">i8", stream, strides=1)
    bounds = offsets + np.arange(len(offsets))
    ngram_mask = (1 << 8 * (depth + 1)) - 1
    for start in range(0, len(windows), GRAMS_AT_ONCE):
        ngrams = windows[start : start + GRAMS_AT_ONCE] & ngram_mask
        for context_len in range(depth):
            positions = bounds[:-1][np.diff(bounds) > context_len] + context_len - start
            padding_mask = ngram_mask & -(1 << 8 * (context_len + 1))
            ngrams[
                positions[(positions >= 0) & (positions < len(ngrams))]
            ] |= padding_mask
        ngrams_per_row = np.diff(np.clip(bounds - start, 0, len(ngrams)))
        yield np.repeat(np.arange(len(texts)), ngrams_per_row), pa.array(ngrams)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma to 1e-10 for x >= 0.5: six recurrence steps, then Stirling's series."""
    z = x + 6
    inv_z2 = 1 / (z * z)
    series = (1 / 12 - inv_z2 * (1 / 360 - inv_z2 * (1 / 1260 - inv_z2 / 1680))) / z
    stirling = (z - 0.5) * log(z) - z + math.log(2 * math.pi) / 2 + series
    return stirling - log(math.prod(x + step for step in range(6)))


def _log_kt_estimate(zeros: Column, ones: Column) -> Column:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given bit counts."""
    log_numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return log_numerator - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _explode_bit_decisions(ngrams: DataFrame) -> DataFrame:
    """Explode each n-gram into eight rows; ``left`` counts the bits remaining after a decision."""
    return ngrams.withColumn("left", explode(sequence(lit(0), lit(7))))


def _decision_bit() -> Column:
    return bit_get("key", "left")


def _node_id(depth: int) -> Column:
    context = col("key").bitwiseAND((1 << 8 * (depth + 1)) - 256)
    return context + expr("shiftright(key % 256 + 256, left + 1)")


def _build_leaf_level(counts: DataFrame, depth: int) -> DataFrame:
    ones = F.sum(col("n") * _decision_bit())
    # Repartition by context before the 8x explode, so the exploded rows need no shuffle.
    by_context = counts.withColumn("context", shiftright("key", 8)).repartition(
        "context"
    )
    nodes = _explode_bit_decisions(by_context).groupBy(
        "context", _node_id(depth).alias("node")
    )
    totals = nodes.agg((F.sum("n") - ones).alias("zeros"), ones.alias("ones")).drop(
        "context"
    )
    log_estimate = _log_kt_estimate(col("zeros"), col("ones"))
    return totals.withColumns({"log_weighted": log_estimate, "own_weight": lit(1.0)})


def _build_parent_level(child_level: DataFrame, depth: int) -> DataFrame:
    parent = col("node").bitwiseAND((1 << 8 * (depth + 1)) - 1)
    totals = child_level.groupBy(parent.alias("node")).agg(
        F.sum("zeros").alias("zeros"),
        F.sum("ones").alias("ones"),
        F.sum("log_weighted").alias("deeper"),
    )
    log_own = col("own")
    log_children = col("deeper")
    log_sum = greatest(log_own, log_children) + log1p(
        exp(-F.abs(log_own - log_children))
    )
    return totals.withColumn("own", _log_kt_estimate(col("zeros"), col("ones"))).select(
        "node",
        "zeros",
        "ones",
        (log_sum - math.log(2)).alias("log_weighted"),
        (1 / (1 + exp(log_children - log_own))).alias("own_weight"),
    )


@dataclass(frozen=True)
class ContextTree:
    """An unpruned context tree, stored as one materialised node table per depth, root first."""

    levels: tuple[DataFrame, ...]
    fold_case: bool

    @classmethod
    def fit(
        cls, docs: DataFrame, depth: int = DEPTH, fold_case: bool = False
    ) -> ContextTree:
        """Fit the model on the full text of every row; ``fold_case`` lowercases ASCII letters.

        Null texts are treated as empty and duplicate rows are counted each time. A model fitted
        on no rows assigns 8 bits per byte.
        """
        if not 0 <= depth <= DEEPEST:
            raise ValueError(f"the depth must be from 0 to {DEEPEST} bytes")
        counts = count_keys(
            docs, partial(byte_grams, depth=depth, fold_case=fold_case), "long"
        )
        levels = [spill(_build_leaf_level(counts, depth))]
        for parent_depth in reversed(range(depth)):
            levels.insert(0, spill(_build_parent_level(levels[0], parent_depth)))
        return cls(tuple(levels), fold_case)

    def code_lengths(self, ngrams: DataFrame) -> DataFrame:
        """Add ``value``, the bits needed to code the last byte of each distinct n-gram ``key``."""
        decisions = _explode_bit_decisions(ngrams).withColumn("probability", lit(0.5))
        match_count = when(_decision_bit() == 1, col("ones")).otherwise(col("zeros"))
        estimate = (match_count + 0.5) / (col("zeros") + col("ones") + 1)
        weight = col("own_weight")
        probability = col("probability")
        mixture = coalesce(weight * estimate + (1 - weight) * probability, probability)
        for depth, level in reversed(list(enumerate(self.levels))):
            nodes = broadcast(level) if depth <= _SMALL_DEPTH else level
            joined = decisions.join(nodes, _node_id(depth) == col("node"), "left")
            decisions = joined.select(
                *ngrams.columns, "left", mixture.alias("probability")
            )
        return decisions.groupBy(*ngrams.columns).agg(
            F.sum(-log2(probability)).alias("value")
        )

    def score(self, docs: DataFrame, common_bytes: int = COMMON_BYTES) -> DataFrame:
        """Score each row's text under the model.

        Returns ``doc_id``, ``text_hash``, ``bits``, ``bits_per_byte`` and ``log10_probability``.
        The end of a text is coded as an extra byte, so null and empty texts have a finite score.
        Scores depend only on the text, and rows with null or duplicate ids are each scored.
        """
        split = partial(
            byte_grams, depth=len(self.levels) - 1, fold_case=self.fold_case
        )
        code_lengths = spill(self.code_lengths(count_keys(docs, split, "long")))
        bits = col("total")
        return sum_values(docs, split, code_lengths, common_bytes).select(
            "doc_id",
            "text_hash",
            bits.alias("bits"),
            (bits / col("keys")).alias("bits_per_byte"),
            (-bits * math.log10(2)).alias("log10_probability"),
        )
