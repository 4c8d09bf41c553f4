"""Fast encoding that produces the same token ids as the ``tokenizers`` library.

Plain byte-level BPE splits text on a fixed pattern before applying merges. Texts can therefore be
encoded word by word, using ``tiktoken`` for ordinary words, which is several times faster. Each
optimisation is enabled only when the tokenizer's definition shows that it preserves the ids.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import Any

import tiktoken
from tokenizers import Tokenizer

from forecourt.llm.word_cache import WordCache, word_starts

# The split pattern of byte-level BPE.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Beyond Latin, Greek and Cyrillic, the two libraries may follow different versions of Unicode.
_OTHER_SCRIPTS = r"[^\x00-ӿ]"
_LONG_WORD_THRESHOLD = 200


def _is_plain_byte_level(config: dict[str, Any]) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["rstrip"] or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )


def _bytes_by_symbol() -> dict[str, int]:
    """Map BPE symbols to bytes. Visible bytes represent themselves; the rest start at U+0100."""
    visible = [byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {
        chr(code): byte
        for code, byte in [*zip(visible, visible), *enumerate(remapped, 0x100)]
    }


def _merge_ranks(
    config: dict[str, Any], tokenizer: Tokenizer
) -> dict[bytes, int] | None:
    """Return the vocabulary as ``tiktoken`` merge ranks, or None if it is incompatible.

    Token ids must follow the merge order, and each token must encode to itself.
    """
    model = config["model"]
    symbol_to_byte = _bytes_by_symbol()
    if model.get("type") != "BPE" or model.get("dropout"):
        return None
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = {
        token: model["vocab"].get(token) for token in [*symbol_to_byte, *merged_tokens]
    }
    if any(
        [subword.id for subword in tokenizer.model.tokenize(t)] != [ids[t]] for t in ids
    ):
        return None
    if [ids[token] for token in merged_tokens] != sorted(
        {ids[token] for token in merged_tokens}
    ):
        return None
    return {
        bytes(symbol_to_byte[symbol] for symbol in token): ids[token] for token in ids
    }


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer's JSON definition, with the word separators and merge ranks derived from it."""

    definition: str
    separators: bytes
    ranks: dict[bytes, int] | None

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        """Load a ``tokenizers`` JSON file and detect which optimisations it supports."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        if not _is_plain_byte_level(config):
            return cls(definition, b"", None)
        return cls(
            definition, b" \n", _merge_ranks(config, Tokenizer.from_str(definition))
        )

    def encoder(self) -> WordCache:
        """Build a per-task encoder that encodes full texts without adding special tokens."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        fast_encoder = self.ranks and tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        needs_fallback = re.compile(
            "|".join([_OTHER_SCRIPTS, *map(re.escape, added_tokens)])
        ).search

        def encode(word: str) -> list[int]:
            if (
                fast_encoder
                and len(word) < _LONG_WORD_THRESHOLD
                and not needs_fallback(word)
            ):
                return fast_encoder.encode_ordinary(word)
            return tokenizer.encode(word, add_special_tokens=False).ids

        find_word_starts = partial(word_starts, separators=self.separators)
        return WordCache(lambda words: map(encode, words), find_word_starts)
