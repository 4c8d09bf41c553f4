"""Tests for column functions on synthetic text, much of it deliberately malformed."""

import csv
import html
import io
import random
from datetime import date
from html.entities import html5

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import transform

from forecourt.functions import markup, text
from forecourt.functions.markup import ElementSelector
from forecourt.session import create_local_dataframe


def assert_function_results(spark, function, cases):
    df = create_local_dataframe(spark, [(value,) for value in cases], "given string")
    results = (
        df.select("given", function(F.col("given")).alias("result"))
        .toArrow()
        .to_pydict()
    )
    assert dict(zip(results["given"], results["result"])) == cases


def test_entities_are_decoded_once_and_match_html_unescape(spark):
    inputs = ["a&amp;lt;b", "&#39;&#x27;&apos;&quot;", "&euml;&hellip;&#128663;"]
    inputs += ["R&D; &x &", "&#xD800;", "&amp;amp; &amp;", "plain"]
    inputs += [
        "&dollar;12&comma;345",
        *(f"&{name}" for name in html5 if name.endswith(";")),
    ]
    assert_function_results(
        spark, markup.decode_entities, {value: html.unescape(value) for value in inputs}
    )


def test_selector_handles_tag_syntax_variants(spark):
    cases = {
        "<p class=\"hit\">a</p><P id=x CLASS='big hit'>b</P><p class=hit>c</p>": [
            "a",
            "b",
            "c",
        ],
        '<p class="hits">a</p><p class="no-hit">b</p><p data-class="hit">c</p>': [],
        '<p title="x > class=\'hit\'" class="other">a</p><p title="1>0" class="hit">b</p>': [
            "b"
        ],
        '<div class="hit">a<div>b<div>c</div></div>d</div>e': ["abcd"],
        '<!-- <p class="hit">a</p> --><script>"<p class=hit>b</p><!--"</script><p class=hit>c': [
            "c"
        ],
        '<style>.hit{}</style><b class="hit">\n 1 < 2&nbsp;</b>': ["1 < 2"],
    }

    def extract_texts(page):
        return transform(
            ElementSelector(marked="hit").all(markup.strip_hidden_markup(page)),
            markup.text_of,
        )

    assert_function_results(spark, extract_texts, cases)


def test_label_is_paired_only_with_its_own_value(spark):
    label = '<div class="l">{}</div>'.format
    value = '<div class="v">{}</div>'.format
    cases = {
        label("A") + label("B") + value(2): [("A", None), ("B", "2")],
        f"<p>{label('A')}</p><p>{value(1)}</p>": [("A", None)],
        f"{label('<img src=x>')} <br><span>{value(0)}</span>{value('')}": [("", "")],
    }
    assert_function_results(
        spark,
        lambda page: markup.extract_labelled_values(
            page, ElementSelector(marked="l"), ElementSelector(marked="v")
        ),
        {
            page: [{"label": a, "text": b} for a, b in cells]
            for page, cells in cases.items()
        },
    )


@pytest.mark.parametrize("depth", [6, 7, 50, 300])
def test_parses_deeply_nested_elements(spark, depth):
    def nest(content):
        return "<DIV id=x><br>" * depth + content + "</div >" * depth

    label = '<div class="l">{}</div>'.format
    value = '<div class="v">{}</div>'.format
    cells = label(nest("A")) + nest(value("no")) + value(nest("$12,345") + "!")
    page = f"</div><ul><li>1 < 2<li>b</ul>{nest(cells + label('B') + value(2))}<p>after"
    assert_function_results(
        spark,
        lambda col: markup.extract_labelled_values(
            markup.strip_hidden_markup(col),
            ElementSelector("div", "l"),
            ElementSelector(marked="v"),
        ),
        {page: [{"label": "A", "text": "$12,345!"}, {"label": "B", "text": "2"}]},
    )
    assert_function_results(
        spark,
        lambda col: ElementSelector("li").first(markup.strip_hidden_markup(col)),
        {page: "1 < 2"},
    )


def test_long_markup_is_not_truncated(spark):
    page = f'<div class="hit">{"<div>x</div><b>&amp;</b>" * 50_000}end</div>'
    df = create_local_dataframe(spark, [(page,)], "html string")
    text_col = markup.text_of(
        ElementSelector("div", "hit").first(markup.strip_hidden_markup("html"))
    )
    assert df.select(text_col).first()[0] == "x&" * 50_000 + "end"
