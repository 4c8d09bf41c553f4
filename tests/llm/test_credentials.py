"""Tests for secret detection and redaction. All credentials and hosts are fake."""

import hashlib
import random
import re

import pytest

from forecourt.llm import queries
from forecourt.llm.credentials import (
    COUNTERPART_ROLES,
    MASK,
    Span,
    find_secrets,
    filter_linked_spans,
    redact_secrets,
)
from tests.llm.corpus import (
    collect_row_counts,
    frame,
    make_edge_case_rows,
    generate_text,
)
from tests.support import table_rows

ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
SECRET_ACCESS_KEY = "q7Lm2Xv9Tn4Rb8Kz1Wc6Yh3Pd5Gs0JfMadeUp+/A"
HEX = "0123456789abcdef"

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        12,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 18),
    ("hex", "([0-9a-f]+)", 16),
]

CASES = [
    (
        f"{ACCESS_KEY_ID} and {SECRET_ACCESS_KEY}",
        [("access", ACCESS_KEY_ID), ("key", SECRET_ACCESS_KEY)],
    ),
    (SECRET_ACCESS_KEY, []),
    (f"{ACCESS_KEY_ID}\n \n{SECRET_ACCESS_KEY}", [("access", ACCESS_KEY_ID)]),
    (
        ACCESS_KEY_ID + " " * 200 + SECRET_ACCESS_KEY,
        [("access", ACCESS_KEY_ID), ("key", SECRET_ACCESS_KEY)],
    ),
    (ACCESS_KEY_ID + " " * 201 + SECRET_ACCESS_KEY, [("access", ACCESS_KEY_ID)]),
    ("pwd=hunter2", []),
    ("user: ann\npwd=hunter2", [("user", "ann"), ("password", "hunter2")]),
    ("user: ann at https://db.example", []),
    (f"see https://wiki.example/page?id={SECRET_ACCESS_KEY}", []),
    (
        "pg://ann:pw@db.example:5432/x",
        [("user", "ann"), ("password", "pw"), ("endpoint", "db.example:5432")],
    ),
    (
        f"😀é Token = '{HEX}' 10.0.0.1:8080",
        [("assign", f"Token = '{HEX}"), ("hex", HEX), ("endpoint", "10.0.0.1:8080")],
    ),
    ("token:secret: zzzzzzzzzzzzzzzz", []),
    (f"ſecret=zzzzzzzzzzzzzz {HEX[1:]} {ACCESS_KEY_ID[:17]} apikey=elevenchars", []),
    (f"{generate_text(1, 400_000)} {ACCESS_KEY_ID}", [("access", ACCESS_KEY_ID)]),
]


def reference_spans(text):
    matches = [
        (match.start(), order, match.end(), kind)
        for order, (kind, pattern, min_length) in enumerate(REFERENCE_PATTERNS)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


def test_weak_spans_require_nearby_counterpart_in_same_paragraph(spark):
    docs = frame(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(CASES)])
    spans_by_doc = dict(find_secrets(docs).select("doc_id", "spans").collect())
    for doc_id, (text, expected) in enumerate(CASES):
        assert [
            (s.kind, text[s.start : s.end]) for s in spans_by_doc[doc_id]
        ] == expected, doc_id


def test_strong_spans_match_reference_regexes_on_random_text(spark):
    fragments = [
        *"=:'\" \né",
        "token",
        "API_KEY",
        "Passwd",
        "AKIA",
        "0123ABCD",
        "abcdef01",
        "://",
        "@",
    ]
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(fragments, k=150))) for n in range(400)
    ] + make_edge_case_rows()
    result = find_secrets(frame(spark, rows)).collect()
    assert len(result) == len(rows)
    assert {s.kind for row in result for s in row.spans} >= {
        "assign",
        "access",
        "hex",
        "endpoint",
    }
    for row in result:
        assert [
            (s.kind, s.start, s.end) for s in row.spans if not s.weak
        ] == reference_spans(row.text)


@pytest.mark.parametrize("seed", range(20))
def test_interval_join_matches_brute_force(seed):
    rng = random.Random(seed)
    spans = []
    for _ in range(25):
        start = rng.randrange(300)
        end = min(start + rng.randint(1, 9), start // 100 * 100 + 100)
        spans.append(
            Span("any", rng.choice(list(COUNTERPART_ROLES)), True, start, start, end)
        )

    def is_linked(span, other):
        gap = max(span.start - other.end, other.start - span.end)
        is_nearby = span.start // 100 == other.start // 100 and 0 <= gap <= 10
        return is_nearby and other.role in COUNTERPART_ROLES[span.role]

    expected = [
        span for span in spans if any(is_linked(span, other) for other in spans)
    ]
    assert filter_linked_spans(spans, [0, 100, 200, 300], 10) == expected


def test_redaction_masks_only_secret_values(spark):
    clean_rows = [(doc_id, text, 7) for doc_id, text in make_edge_case_rows()]
    secret_row = (1, f'é token = "{HEX}" then {ACCESS_KEY_ID}.', 0)
    docs = frame(
        spark, [*clean_rows, secret_row], "doc_id long, text string, n_chars long"
    )
    masked = f'é token = "{MASK}" then {MASK}.'
    result = redact_secrets(docs)
    assert result.dtypes == docs.dtypes
    assert sorted(
        collect_row_counts(result, "doc_id", "text", "n_chars").elements(), key=str
    ) == sorted([*clean_rows, (1, masked, len(masked))], key=str)
    assert find_secrets(result).where("size(spans) > 0").isEmpty()


def test_empty_table(spark):
    assert redact_secrets(find_secrets(frame(spark, []))).collect() == []


def test_secret_findings_match_reference_on_corpus(spark, corpus_dir):
    findings_by_doc = {
        row.doc_id: row for row in queries.secret_findings(spark, corpus_dir).collect()
    }
    for doc in table_rows(corpus_dir, "documents"):
        spans, row = reference_spans(doc["text"]), findings_by_doc.pop(doc["doc_id"])
        serialised_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert set(serialised_spans) <= set(row.spans.split(","))
        for kind, _, _ in REFERENCE_PATTERNS:
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
    assert not findings_by_doc
