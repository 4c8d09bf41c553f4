"""Extract terms (words, or stems such as ``idiot*``) and learn a lexicon of toxic terms."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode_outer, when

from forecourt.llm.batches import (
    to_list_array,
    from_utf8_bytes,
    map_texts,
    split_words,
    text_slices,
    to_utf8_bytes,
)

STEM_MARK = "*"
STEM_LENGTHS = range(3, 9)

# Terms tend to repeat in abusive text but appear once in harmless text, so use term frequency
# rather than document frequency, capped at this value per text.
MAX_OCCURRENCES_PER_TEXT = 4
# Minimum number and fraction of a candidate term's occurrences that must be in toxic texts.
MIN_OCCURRENCES = 4
MIN_PRECISION = 0.6
MAX_CANDIDATES = 50_000

_NON_ASCII_PUNCTUATION = "«»‹›“”„‘’‚…–—¡¿·\u00a0"
_WORD_BYTES = np.array(
    [b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8
)


class TokenisedTexts:
    """The lower-cased, dictionary-encoded words of a batch of texts.

    For each occurrence, ``rows`` holds the text's index and ``codes`` the index into ``distinct``.
    """

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = to_utf8_bytes(texts)
        self.rows, words = split_words(
            pc.ascii_lower(from_utf8_bytes(_WORD_BYTES[data], offsets))
        )
        encoded = words.dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.distinct = pc.utf8_lower(
            pc.utf8_trim(encoded.dictionary, _NON_ASCII_PUNCTUATION)
        )

    def terms(self) -> pa.Array:
        """Return the distinct words, then their stems by length (null if a word is too short)."""
        lengths = pc.utf8_length(self.distinct)
        stems = [
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(self.distinct, 0, length),
                pc.if_else(pc.greater_equal(lengths, length), STEM_MARK, None),
                "",
            )
            for length in STEM_LENGTHS
        ]
        return pa.concat_arrays([self.distinct, *stems])

    def by_word(self, term_ids: pa.Array) -> np.ndarray:
        """Reshape ids aligned with ``terms()`` to one row per distinct word, with -1 for null."""
        return term_ids.fill_null(-1).to_numpy().reshape(1 + len(STEM_LENGTHS), -1).T

    def matches(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and term ids of each word occurrence that matches ``vocabulary``."""
        term_ids = self.by_word(pc.index_in(self.terms(), vocabulary))
        is_match = (term_ids >= 0).any(axis=1)[self.codes]
        return self.rows[is_match], term_ids[self.codes[is_match]]


def count_pairs(
    rows: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row, term id) pairs and their counts, ignoring negative ids."""
    pairs, counts = np.unique(
        (rows[:, None] << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _term_statistics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            words = TokenisedTexts(batch["text"][chunk])
            terms = words.terms().dictionary_encode()
            rows, term_ids, counts = count_pairs(
                words.rows, words.by_word(terms.indices)[words.codes]
            )
            capped_counts = np.minimum(counts, MAX_OCCURRENCES_PER_TEXT)
            toxic_counts = capped_counts * batch["toxic"][chunk].to_numpy()[rows]
            totals = [
                np.bincount(term_ids, weights).astype(float)
                for weights in (capped_counts, toxic_counts)
            ]
            yield pa.record_batch(
                [terms.dictionary, *totals], ["term", "uses", "toxic"]
            )


def _select_candidate_terms(examples: DataFrame) -> list[str]:
    """Return the terms that occur mostly in toxic texts, most predictive first."""
    statistics = examples.select("text", "toxic").mapInArrow(
        _term_statistics, "term string, uses double, toxic double"
    )
    toxic_count = F.round(F.sum("toxic"), 6)
    total_count = F.sum("uses")
    score = toxic_count * (toxic_count / (total_count + 1)) ** 4
    is_candidate = (F.round(toxic_count) >= MIN_OCCURRENCES) & (
        toxic_count >= MIN_PRECISION * total_count
    )
    scored = (
        statistics.groupBy("term")
        .agg(when(is_candidate, score).alias("strength"))
        .dropna()
    )
    ranked = scored.orderBy(desc("strength"), desc(F.length("term")), "term")
    return [row.term for row in ranked.limit(MAX_CANDIDATES).collect()]


def _best_candidate_indices(texts: pa.Array, candidates: Sequence[str]) -> pa.Array:
    """Return the indices in ``candidates`` of each text's top-ranked word and top-ranked stem."""
    vocabulary = pa.array(candidates, pa.string())
    rows, term_ids, _ = count_pairs(*TokenisedTexts(texts).matches(vocabulary))
    is_stem = np.asarray(pc.ends_with(vocabulary, STEM_MARK))[term_ids]
    _, first_indices = np.unique(2 * rows + is_stem, return_index=True)
    return to_list_array(
        rows[first_indices], pa.array(term_ids[first_indices]), len(texts)
    )


def learn_lexicon(examples: DataFrame) -> tuple[str, ...]:
    """Learn toxic terms from examples with a ``text`` and a ``toxic`` probability.

    Any rare word in a toxic text looks predictive. To avoid overfitting, only the top-ranked word
    and stem of each toxic text are selected, and a term is kept if selected for at least two texts.
    """
    candidates = _select_candidate_terms(examples)
    find_top_terms = partial(_best_candidate_indices, candidates=candidates)
    top_term_ids = map_texts("text", "array<long>", lambda: find_top_terms)
    selected = examples.where(col("toxic") > 0.5).select(
        explode_outer(top_term_ids).alias("place")
    )
    frequent = (
        selected.groupBy("place").agg(count("place").alias("texts")).where("texts >= 2")
    )
    return tuple(sorted(candidates[row.place] for row in frequent.collect()))
