"""Labelling functions (LFs): cheap, noisy heuristics that vote on whether a text is toxic."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.toxicity.lexicon import STEM_MARK, TokenisedTexts, count_pairs


@dataclass(frozen=True)
class LabellingFunction:
    """Votes toxic if its RE2 ``pattern`` matches or, without one, enough words match ``terms``."""

    name: str
    terms: tuple[str, ...] = ()
    pattern: str | None = None
    least_words: int = 1
    least_share: float = 0.0


# Common English abusive terms by category. Other languages need a learned lexicon or custom LFs.
SEED_LEXICONS = {
    "stupidity": "cretin* dimwit* dumb dumbass* halfwit* idiot* imbecil* moron* nitwit* stupid*",
    "ridicule": "buffoon* clown clowns fool fools freak freaks jerk jerks loser losers weirdo*",
    "dehumanising": "filth garbage maggot* parasite parasites scum* subhuman* trash vermin",
    "contempt": "despicable disgusting hideous pathetic repulsive ugly useless vile worthless",
    "profanity": "arsehole* asshole* bastard* bitch* bullshit* dickhead* fuck* shit shitty wanker*",
}

# English personal attacks, and obfuscated profanity that evades the lexicons.
SEED_PATTERNS = {
    "accusation": r"(?i)\byou(?: are|'re| r) (?:such an?|nothing but|an? (?:total|utter))\b",
    "threat": r"(?i)\b(?:kill|hurt|punch|stab|strangle) (?:you|yourself)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|nobody (?:likes|wants) you)\b",
    "masked": r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|id[1!]ot|m0r[o0]n)",
}


def build_labelling_functions(
    learned_terms: Sequence[str] = (),
) -> tuple[LabellingFunction, ...]:
    """Build the seed LFs, up to two for the learned terms, and three over all lexicons combined."""
    lexicon_lfs = [
        LabellingFunction(name, tuple(terms.split()))
        for name, terms in SEED_LEXICONS.items()
    ]
    stems = tuple(term for term in learned_terms if term.endswith(STEM_MARK))
    words = tuple(term for term in learned_terms if not term.endswith(STEM_MARK))
    lexicon_lfs += [
        LabellingFunction("learned_words", words),
        LabellingFunction("learned_stems", stems),
    ]
    all_terms = tuple(term for lf in lexicon_lfs for term in lf.terms)
    return (
        *(lf for lf in lexicon_lfs if lf.terms),
        LabellingFunction("repeated", all_terms, least_words=2),
        LabellingFunction("persistent", all_terms, least_words=4),
        LabellingFunction("dense", all_terms, least_share=0.01),
        *(
            LabellingFunction(name, pattern=pattern)
            for name, pattern in SEED_PATTERNS.items()
        ),
    )


@dataclass(frozen=True)
class LabellingResult:
    """The label matrix ``votes[text, lf]`` and sparse ``counts`` indexed by ``rows``, ``terms``."""

    votes: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def ballots(self) -> pa.Array:
        """Pack each text's votes into an integer bitmask."""
        return pa.array(self.votes @ (1 << np.arange(self.votes.shape[1])))


class LabellingFunctionApplier:
    """Applies LFs and counts their terms plus any extra terms, tokenising each text only once."""

    def __init__(
        self, lfs: Sequence[LabellingFunction], extra_terms: Sequence[str] = ()
    ) -> None:
        if not 0 < len(lfs) < 63:
            raise ValueError("a panel has from 1 to 62 voters")
        self.voters = tuple(lfs)
        self.terms = sorted({*extra_terms, *(term for lf in lfs for term in lf.terms)})
        self._listed = [np.append(np.isin(self.terms, lf.terms), False) for lf in lfs]

    def read(self, texts: pa.Array) -> LabellingResult:
        """Apply every labelling function to the full texts and return the votes and term counts."""
        words = TokenisedTexts(texts)
        word_counts = np.bincount(words.rows, minlength=len(texts))
        rows, term_ids = words.matches(pa.array(self.terms, pa.string()))
        votes = []
        for lf, term_mask in zip(self.voters, self._listed, strict=True):
            if lf.pattern:
                votes.append(pc.match_substring_regex(texts, lf.pattern))
            else:
                hits = np.bincount(
                    rows[term_mask[term_ids].any(axis=1)], minlength=len(texts)
                )
                votes.append(
                    hits >= np.maximum(lf.least_words, lf.least_share * word_counts)
                )
        return LabellingResult(np.column_stack(votes), *count_pairs(rows, term_ids))
