"""Word-level tokenisation cache. Words repeat often, so each distinct word is encoded once."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa

from forecourt.llm.batches import from_utf8_bytes, to_utf8_bytes

ID_TYPE = np.dtype("<u4")

# A task's cache is cleared once it exceeds this size, which affects speed but not results.
CACHE_BYTES = 96 << 20
_ENTRY_BYTES = 160


def word_starts(data: np.ndarray, separators: bytes) -> np.ndarray:
    """Return a mask of the separators in UTF-8 text that are guaranteed not to follow whitespace.

    Non-ASCII whitespace has a lead byte of C2 or E1 to E3. Separators after any character with such
    a lead byte are left unmarked, which at worst leaves two words unsplit.
    """
    is_start = np.zeros(len(data), bool)
    for separator in separators:
        is_start |= data == separator
    is_start[1:] &= data[:-1] > 0x20
    is_start[2:] &= data[:-2] != 0xC2
    is_start[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return is_start


class WordCache:
    """Encodes texts with a per-word cache. A word is any span whose boundaries no token crosses.

    ``find_starts`` returns a mask of the UTF-8 bytes that start a word. If it marks none, texts are
    encoded whole, which is correct for any tokenizer.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[Sequence[int]]],
        find_starts: Callable[[np.ndarray], np.ndarray],
    ) -> None:
        self._encode_words = encode_words
        self._starts = find_starts
        self._known: dict[str, bytes] = {}
        self._size = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        data, offsets = to_utf8_bytes(texts)
        is_boundary = np.append(self._starts(data), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_utf8_bytes(data, boundaries).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed_ids = pa.array(self._packed_ids(distinct_words), pa.large_binary())
        ids, word_offsets = to_utf8_bytes(packed_ids.take(words.indices))
        text_offsets = (
            word_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize
        )
        return ids.view(np.uint32).astype(ID_TYPE, copy=False), text_offsets

    def _packed_ids(self, words: list[str]) -> list[bytes]:
        if self._size > CACHE_BYTES:
            self._known, self._size = {}, 0
        packed_ids = list(map(self._known.get, words))
        miss_indexes = [index for index, ids in enumerate(packed_ids) if ids is None]
        misses = [words[index] for index in miss_indexes]
        encoded = [array("I", ids).tobytes() for ids in self._encode_words(misses)]
        for index, ids in zip(miss_indexes, encoded, strict=True):
            packed_ids[index] = ids
        self._known.update(zip(misses, encoded))
        self._size += (
            _ENTRY_BYTES * len(misses) + sum(map(len, misses)) + sum(map(len, encoded))
        )
        return packed_ids
