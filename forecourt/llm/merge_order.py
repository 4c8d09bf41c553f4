"""Checks for which tokens of a BPE vocabulary can be adjacent in an encoding.

BPE repeatedly merges the adjacent pair that forms the highest-scoring token, leftmost first on
ties. A token sequence is a valid encoding if and only if every adjacent pair is valid on its own,
because the first merge across a boundary would also happen with that pair in isolation. A
left-to-right search can therefore find the encoding with one token of lookbehind. See Berglund and
van der Merwe, "Formalizing BPE tokenization" (2023).
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import cache
from itertools import count, pairwise
from typing import NamedTuple

# Maximum pairs cached per task. Further pairs are recomputed, which affects speed but not results.
MAX_CACHE_ENTRIES = 1 << 20

_NO_MERGE_SCORE = -math.inf


class MergeStep(NamedTuple):
    """A step in a token's merge sequence: its first and last symbols, and the next merge score."""

    first: str
    last: str
    score: float


class Predecessors(dict[str, bool]):
    """A lazy cache of which tokens may precede a given token; the empty string marks the start."""

    __slots__ = "_order", "_piece"

    def __init__(self, order: MergeOrder, piece: str) -> None:
        self._order, self._piece = order, piece

    def __missing__(self, left: str) -> bool:
        allowed = self._order.may_follow(left, self._piece)
        if next(self._order.answers) < MAX_CACHE_ENTRIES:
            self[left] = allowed
        return allowed


class MergeOrder:
    """The BPE merge order defined by the given token scores."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._score = scores.get
        self._steps = cache(self._making_of)
        self.answers = count()

    def _making_of(self, piece: str) -> list[MergeStep]:
        symbols, steps = list(piece), []
        while True:
            scores = [self._score(a + b, _NO_MERGE_SCORE) for a, b in pairwise(symbols)]
            best_score = max(scores, default=_NO_MERGE_SCORE)
            steps.append(MergeStep(symbols[0], symbols[-1], best_score))
            if best_score == _NO_MERGE_SCORE:
                return steps
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def may_follow(self, left: str, right: str) -> bool:
        """Return whether BPE encodes ``left + right`` as exactly these two tokens."""
        is_reachable = self._steps(right)[-1].first == right
        return is_reachable and (not left or self._stay_apart(left, right))

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay both tokens' merges in order and check that no merge crosses their boundary."""
        left_steps = iter(self._steps(left))
        right_steps = iter(self._steps(right))
        (_, suffix, left_score), (prefix, _, right_score) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_score = self._score(suffix + prefix, _NO_MERGE_SCORE)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                prefix, _, right_score = next(right_steps)
            elif left_score > _NO_MERGE_SCORE:
                _, suffix, left_score = next(left_steps)
            else:
                return True
