"""Tests that the ASCII fast path normalises text the same way as the Unicode path."""

import re

from pyspark.sql.functions import concat, lit

from forecourt.functions import text
from forecourt.session import create_local_dataframe


def assert_normalised(spark, code_points):
    names = [f"{char}Ab {char}9_{char}" for char in map(chr, code_points)] + ["", "  "]
    df = create_local_dataframe(
        spark, [[name] for name in [*names, None]], "name string"
    )
    removal_pattern = re.compile(rf"[^\w{text.WHITE_SPACE}]")
    expected = {
        name: removal_pattern.sub("", name.lower()).strip(text.WHITE_SPACE)
        for name in names
    }
    assert dict(df.select("name", text.normalise("name")).collect()) == expected | {
        None: None
    }


def test_normalises_ascii_control_and_unicode_characters_consistently(spark):
    assert_normalised(spark, [*range(256), 0x2028, 0x212A, 0x3000, 0x8ECA])


def test_printable_ascii_uses_fast_path(spark, monkeypatch):
    monkeypatch.setattr(
        text, "strip", lambda col: concat(col, lit(" by Unicode classes"))
    )
    assert_normalised(spark, range(32, 127))
