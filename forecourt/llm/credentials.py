"""Secret detection and redaction, including multi-part credentials.

Strong matches are reported on their own. Weak matches, such as a short password, a username or a
host, are too common to report alone and only grant access together with a counterpart. Every match
becomes an interval, and an interval join within each paragraph keeps the weak matches that have a
counterpart nearby. Links never cross documents, so the join runs during the scan with no shuffle.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length

from forecourt.llm.batches import map_texts

# Maximum number of characters between two parts of the same credential.
MAX_LINK_DISTANCE = 200
MASK = "[REDACTED]"

COUNTERPART_ROLES = {
    "secret": ("identifier", "endpoint"),
    "identifier": ("secret",),
    "endpoint": ("secret",),
}


class Span(NamedTuple):
    """A finding, as code point offsets (end exclusive); ``value_start`` skips a leading label."""

    kind: str
    role: str
    weak: bool
    start: int
    value_start: int
    end: int


SPANS_TYPE = "array<struct<kind:string,role:string,weak:boolean,start:int,value_start:int,end:int>>"
_ARROW_TYPES = [
    pa.string(),
    pa.string(),
    pa.bool_(),
    pa.int32(),
    pa.int32(),
    pa.int32(),
]
_ARROW_SPANS = pa.list_(pa.struct(zip(Span._fields, _ARROW_TYPES, strict=True)))


@dataclass(frozen=True)
class DetectionRule:
    """A regex, valid in both RE2 and Python, whose ``value`` group must pass ``accepts``.

    A strong finding spans the whole match; a weak finding spans only the value.
    """

    kind: str
    role: str
    pattern: str
    accepts: Callable[[str], bool] = bool
    weak: bool = True

    def find(self, text: str) -> Iterator[Span]:
        """Yield the leftmost non-overlapping matches, skipping those that fail validation."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if (
                match["value"]
                and match["value"] != MASK
                and self.accepts(match["value"])
            ):
                start = match.start("value" if self.weak else 0)
                yield Span(self.kind, self.role, self.weak, start, *match.span("value"))


def _assignment_pattern(labels: str, value: str) -> str:
    return rf"""(?i:{labels})["']?\x20*[:=]\x20*["']?(?P<value>{value})"""


def _looks_random(value: str) -> bool:
    has_all_classes = all(
        re.search(pattern, value) for pattern in ("[a-z]", "[A-Z]", "[0-9]")
    )
    return has_all_classes and len(set(value)) >= 16


RULES = (
    DetectionRule(
        "assign",
        "secret",
        _assignment_pattern(
            "password|passwd|secret|token|api_?key", "[A-Za-z0-9+/_.=-]+"
        ),
        lambda value: len(value) >= 12,
        weak=False,
    ),
    DetectionRule("access", "identifier", "(?P<value>AKIA[A-Z0-9]{14,})", weak=False),
    DetectionRule("hex", "secret", "(?P<value>[0-9a-f]{16,})", weak=False),
    DetectionRule(
        "password",
        "secret",
        _assignment_pattern("password|passwd|pwd|secret", r"""[^\s"',;]{4,}"""),
    ),
    DetectionRule("password", "secret", r"://[^\s:/@]*:(?P<value>[^\s/@]+)@"),
    # The first alternative skips URLs, whose paths and parameters often look random.
    DetectionRule(
        "key", "secret", r"://\S*|(?P<value>[A-Za-z0-9+/_-]{24,}={0,2})", _looks_random
    ),
    DetectionRule("session", "identifier", "(?P<value>ASIA[A-Z0-9]{16})"),
    DetectionRule(
        "user",
        "identifier",
        _assignment_pattern("user(?:_?name)?|login|client_?id", r"[\w@.+-]{2,}"),
    ),
    DetectionRule("user", "identifier", r"://(?P<value>[^\s:/@]+):[^\s/@]+@"),
    DetectionRule(
        "endpoint", "endpoint", r"://(?:[^\s/@]*@)?(?P<value>[\w.-]*\w(?::\d+)?)"
    ),
    DetectionRule(
        "endpoint",
        "endpoint",
        _assignment_pattern("host(?:name)?|server", r"[\w-]+\.[\w.:-]*\w"),
    ),
    DetectionRule(
        "endpoint", "endpoint", r"\b(?P<value>\d{1,3}(?:\.\d{1,3}){3}:\d{2,5})\b"
    ),
)

STRONG_KINDS = tuple(rule.kind for rule in RULES if not rule.weak)

_BLANK_LINE = r"\n[ \t\r]*\n"


def filter_linked_spans(
    spans: Sequence[Span], scope_bounds: Sequence[int], max_distance: int
) -> list[Span]:
    """Keep strong spans, and weak spans with a counterpart within ``max_distance`` in their scope.

    A counterpart must not overlap the span. This is an interval semi-join, implemented by binary
    search over each role's sorted start and end offsets, so pairs are never materialised.
    """
    starts = {
        role: sorted(s.start for s in spans if s.role == role)
        for role in COUNTERPART_ROLES
    }
    ends = {
        role: sorted(s.end for s in spans if s.role == role)
        for role in COUNTERPART_ROLES
    }

    def any_between(offsets: list[int], low: int, high: int) -> bool:
        return bisect_left(offsets, low) < bisect_right(offsets, high)

    def has_counterpart(span: Span) -> bool:
        scope = bisect_right(scope_bounds, span.start)
        low = max(span.start - max_distance, scope_bounds[scope - 1] + 1)
        high = min(span.end + max_distance, scope_bounds[scope] - 1)
        return any(
            any_between(ends[role], low, span.start)
            or any_between(starts[role], span.end, high)
            for role in COUNTERPART_ROLES[span.role]
        )

    return [span for span in spans if not span.weak or has_counterpart(span)]


def _find_spans(
    text: str, rules: Sequence[DetectionRule], max_distance: int
) -> list[Span]:
    spans, seen_ranges = [], set()
    for rule in rules:
        for span in rule.find(text):
            if not span.weak or (span.value_start, span.end) not in seen_ranges:
                spans.append(span)
                seen_ranges.add((span.value_start, span.end))
    bounds = [0, *(match.end() for match in re.finditer(_BLANK_LINE, text)), len(text)]
    return sorted(
        filter_linked_spans(spans, bounds, max_distance), key=lambda s: s.start
    )


def _scan_texts(texts: pa.Array, max_distance: int) -> list[list[Span]]:
    """Find each text's spans, using RE2 as a fast prefilter and rerunning only matching rules."""
    matches = np.column_stack(
        [pc.match_substring_regex(texts, rule.pattern) for rule in RULES]
    )
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(matches.any(axis=1)):
        rules = [RULES[index] for index in np.flatnonzero(matches[row])]
        spans_by_row[row] = _find_spans(texts[row].as_py(), rules, max_distance)
    return spans_by_row


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    segments, position = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= position:
            segments += [text[position:start], MASK]
        position = max(position, end)
    return "".join(segments) + text[position:]


def find_secrets(docs: DataFrame, max_distance: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Add a ``spans`` column of findings in the full text, sorted by start, then ``RULES`` order.

    All rows are kept, including duplicates, and results depend only on the row's text. Null and
    empty texts have no spans. An existing ``spans`` column is overwritten.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(_scan_texts(texts, max_distance), _ARROW_SPANS)

    return docs.withColumn("spans", map_texts("text", SPANS_TYPE, lambda: detect_spans))


def redact_secrets(docs: DataFrame, max_distance: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Replace the value of every finding with ``MASK``; overlapping findings share one mask.

    All rows and columns are kept. Rows without findings, including null texts, are unchanged.
    If the table has an ``n_chars`` column, it is recomputed for redacted texts.
    """

    def redact_or_null(texts: pa.Array) -> pa.Array:
        findings = zip(texts, _scan_texts(texts, max_distance), strict=True)
        masked = [
            _mask_spans(text.as_py(), spans) if spans else None
            for text, spans in findings
        ]
        return pa.array(masked, pa.string())

    redacted = map_texts("text", "string", lambda: redact_or_null)
    updates = {"text": redacted, "n_chars": length(redacted)}
    types = {name: dtype for name, dtype in docs.dtypes if name in updates}
    return docs.withColumns(
        {c: coalesce(updates[c].cast(dtype), c) for c, dtype in types.items()}
    )
