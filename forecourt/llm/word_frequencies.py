"""A unigram model with additive smoothing, used as a baseline for language model scores."""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log10, zeroifnull

from forecourt.llm.batches import split_words
from forecourt.llm.key_counts import COMMON_BYTES, Occurrences, count_keys, sum_values
from forecourt.session import spill

SMOOTHING = 0.5


def _tokenise_words(texts: pa.Array) -> list[Occurrences]:
    return [split_words(pc.ascii_lower(texts))]


@dataclass(frozen=True)
class WordFrequencies:
    """Token counts: words split on ASCII whitespace, plus one end-of-text token per document."""

    counts: DataFrame
    ends: int
    tokens: int
    distinct: int

    @classmethod
    def fit(cls, docs: DataFrame) -> WordFrequencies:
        """Count tokens in each row's full text, lower-casing ASCII and treating null as empty."""
        counts = spill(count_keys(docs, _tokenise_words, "string"))
        num_words, vocab_size = counts.agg(zeroifnull(F.sum("n")), count("*")).first()
        num_docs = docs.count()
        return cls(counts, num_docs, num_words + num_docs, vocab_size + bool(num_docs))

    def score(self, docs: DataFrame, common_bytes: int = COMMON_BYTES) -> DataFrame:
        """Score each document under the model.

        Returns ``doc_id``, ``text_hash``, ``n_tokens``, ``n_known`` and ``log10_probability``.
        """
        log_counts = self.counts.withColumn("value", log10(col("n") + SMOOTHING))
        num_words = col("keys")
        num_known = col("known")
        log_probability = (
            col("total")
            + (num_words - num_known) * math.log10(SMOOTHING)
            + math.log10(self.ends + SMOOTHING)
            - (num_words + 1)
            * math.log10(self.tokens + SMOOTHING * (self.distinct + 1))
        )
        return sum_values(docs, _tokenise_words, log_counts, common_bytes).select(
            "doc_id",
            "text_hash",
            (num_words + 1).alias("n_tokens"),
            (num_known + int(self.ends > 0)).alias("n_known"),
            log_probability.alias("log10_probability"),
        )
