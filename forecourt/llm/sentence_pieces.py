"""SentencePiece encoding (single-pass Viterbi search) and decoding.

An Aho-Corasick automaton over the vocabulary scans the text once. At each position, its output
links list every piece that ends there, and each match relaxes that position's best score.

For a unigram model, the result is the segmentation with the highest total score. BPE scores are
merge ranks and cannot be summed, so a BPE piece has zero cost if the merge order allows it to
follow the previous piece, and is rejected otherwise. In both cases the ids match those that
SentencePiece defines for the model.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from forecourt.llm.batches import (
    from_utf8_bytes,
    map_texts,
    lengths_to_offsets,
    slices,
    to_utf8_bytes,
)
from forecourt.llm.merge_order import MergeOrder, Predecessors
from forecourt.llm.word_cache import WordCache

SPACE_MARK = "\u2581"
# Subtracted from the lowest piece score to score an out-of-vocabulary character.
UNKNOWN_PENALTY = 10.0

# Any normaliser alters one of these: repeated spaces, uppercase, tab, ligature, full-width letter.
_NORMALISER_PROBE = "A  b\t\ufb01 \uff41 "


def _is_unigram(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Return whether this is a unigram model.

    The library does not expose the model type, but only unigram models support n-best encoding.
    """
    try:
        model.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return False
    return True


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary.

    ``pieces`` maps a piece's text, with plain spaces, to its id and score. Scores are log
    probabilities if the model is ``unigram``; otherwise they define the BPE merge order.
    """

    pieces: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]
    unknown_id: int
    size: int
    leading_space: bool
    unigram: bool = True

    @classmethod
    def load(cls, model_file: str) -> PieceModel:
        """Load a ``.model`` file. Models that normalise text are rejected, as they are lossy."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        normalised = model.normalize(_NORMALISER_PROBE).replace(SPACE_MARK, " ")
        if normalised.removeprefix(" ") != _NORMALISER_PROBE:
            raise ValueError(
                f"{model_file} normalises text, which this encoder does not do"
            )
        pieces, byte_to_id = {}, {}
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                byte_to_id[int(piece[1:-1], 16)] = piece_id
            elif not (model.is_control(piece_id) or model.is_unused(piece_id)):
                pieces[piece.replace(SPACE_MARK, " ")] = piece_id, model.get_score(
                    piece_id
                )
        del pieces[model.id_to_piece(model.unk_id())]
        byte_ids = tuple(byte_to_id[byte] for byte in sorted(byte_to_id))
        leading_space = normalised.startswith(" ")
        return cls(
            pieces,
            byte_ids,
            model.unk_id(),
            len(model),
            leading_space,
            _is_unigram(model),
        )

    def fallback(self, character: str) -> list[int]:
        """Encode an out-of-vocabulary character as byte ids if supported, else the unknown id."""
        if not self.byte_ids:
            return [self.unknown_id]
        return [self.byte_ids[byte] for byte in character.encode()]

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each id. Control ids decode to empty bytes."""
        surfaces = [b""] * self.size
        for piece, (piece_id, _) in self.pieces.items():
            surfaces[piece_id] = piece.encode()
        for byte, piece_id in enumerate(self.byte_ids):
            surfaces[piece_id] = bytes([byte])
        surfaces[self.unknown_id] = "\ufffd".encode()
        return surfaces


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _make_boundary_detector(
    pieces: Iterable[str],
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that flags character boundaries that no piece spans.

    Every segmentation splits at these boundaries.
    """
    is_boundary = np.arange(1 << 16) & 0xC0 != 0x80
    # 0xFF never occurs in UTF-8, so byte pairs containing the separator cannot match any text.
    is_boundary[
        _byte_pairs(np.frombuffer(b"\xff".join(map(str.encode, pieces)), np.uint8))
    ] = False
    return lambda data: np.append(True, is_boundary[_byte_pairs(data)])[: len(data)]


def _build_automaton_outputs(
    model: PieceModel,
) -> list[tuple[str, float, dict[str, bool]]]:
    """Return each piece with its contribution to the path score and its allowed predecessors."""
    scores = {piece: score for piece, (_, score) in model.pieces.items()}
    if model.unigram:
        allow_all = defaultdict(lambda: True)
        return [(piece, score, allow_all) for piece, score in scores.items()]
    merge_order = MergeOrder(scores)
    return [(piece, 0.0, Predecessors(merge_order, piece)) for piece in scores]


class ViterbiEncoder:
    """Encodes text using a model's Aho-Corasick automaton, which is built once per task."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._automaton = ahocorasick.Automaton()
        for piece, score, may_precede in _build_automaton_outputs(model):
            self._automaton.add_word(piece, (piece, len(piece), score, may_precede))
        self._automaton.make_automaton()
        min_score = min(score for _, _, score, _ in self._automaton.values())
        self._unknown_score = min_score - UNKNOWN_PENALTY
        self._cache = WordCache(
            lambda words: map(self.segment, words),
            _make_boundary_detector(model.pieces),
        )

    def segment(self, text: str) -> list[int]:
        """Return the ids of the highest-scoring segmentation. Ties go to the longer final piece."""
        best_scores = [0.0] * (len(text) + 1)
        last_pieces = ["", *text]
        match_end = 0
        for position, (piece, length, score, may_precede) in self._automaton.iter(text):
            while match_end <= position:
                match_end += 1
                best_scores[match_end] = (
                    best_scores[match_end - 1] + self._unknown_score
                )
            path_score = best_scores[match_end - length] + score
            if (
                path_score > best_scores[match_end]
                and may_precede[last_pieces[match_end - length]]
            ):
                best_scores[match_end], last_pieces[match_end] = path_score, piece

        ids, end = [], len(text)
        while piece := last_pieces[end]:
            if vocab_entry := self._model.pieces.get(piece):
                ids.append(vocab_entry[0])
            else:
                ids += reversed(self._model.fallback(piece))
            end -= len(piece)
        return ids[::-1]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        if self._model.leading_space:
            prefixes = pc.if_else(pc.equal(texts, ""), "", " ")
            texts = pc.binary_join_element_wise(prefixes, texts.cast(pa.string()), "")
        ids, offsets = self._cache.encode(texts)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))


def _decode(id_lists: pa.Array, surfaces: pa.Array, model: PieceModel) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    valid_ids = np.where((ids >= 0) & (ids < model.size), ids, model.unknown_id)
    data, piece_offsets = to_utf8_bytes(surfaces.take(valid_ids))
    lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    text_bytes = from_utf8_bytes(data, piece_offsets[lengths_to_offsets(lengths)]).cast(
        pa.binary()
    )
    prefix = b" " if model.leading_space else b""
    texts = [
        raw.removeprefix(prefix).decode(errors="replace")
        for raw in text_bytes.to_pylist()
    ]
    return pc.if_else(id_lists.is_null(), None, pa.array(texts, pa.string()))


def encode_pieces(
    docs_df: DataFrame, model: PieceModel, into: str = "ids"
) -> DataFrame:
    """Encode each full ``text`` as token ids, adding or replacing the column ``into``.

    All rows are preserved. A null or empty text yields no ids. Control piece names are treated as
    ordinary text, as is a literal ``SPACE_MARK``, which uses byte fallback so that it round-trips.
    """
    model_bc = docs_df.sparkSession.sparkContext.broadcast(vars(model))
    ids = map_texts(
        "text",
        "array<int>",
        lambda: ViterbiEncoder(PieceModel(**model_bc.value)).encode,
    )
    return docs_df.withColumn(into, ids)


def decode_pieces(df: DataFrame, model: PieceModel, into: str = "text") -> DataFrame:
    """Decode ``ids`` to text, adding or replacing the column ``into``.

    All rows are preserved, and a null list decodes to null. Null, unknown or out-of-range ids and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model_bc = df.sparkSession.sparkContext.broadcast(vars(model))

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = PieceModel(**model_bc.value)
        surfaces = pa.array(local_model.surfaces(), pa.binary())
        for id_lists in batches:
            for row_slice in slices(pc.list_value_length(id_lists), 1 << 20):
                yield _decode(id_lists[row_slice], surfaces, local_model)

    return df.withColumn(into, arrow_udf(decode_batches, "string")("ids"))
