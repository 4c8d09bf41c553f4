"""Extract elements, attributes and text from HTML with Spark's regular expressions.

Matching ignores attribute order, quoting style, additional classes and tag name case. Every
repeated group is possessive, which Java matches iteratively rather than recursively, so long
pages cannot overflow the stack. Apply ``strip_hidden_markup`` before searching, so that comments,
scripts and style sheets are not mistaken for elements, and elements may nest to any depth.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    conv,
    decode,
    length,
    lit,
    lower,
    lpad,
    overlay,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split_part,
    struct,
    substring_index,
    transform,
    unhex,
    when,
    zip_with,
)

from forecourt.functions.columns import evaluate_once
from forecourt.functions.text import matches, null_if_empty, strip

# Patterns handle nested elements with the same tag, such as a div in a div, up to this depth. For
# more deeply nested pages, ``strip_hidden_markup`` first appends each element's depth to its name.
_MAX_PATTERN_DEPTH = 6
_DEPTH_SUFFIX = "---?[0-9]++"

_NAME = r"[A-Za-z][A-Za-z0-9-]*+"
_NAME_END = r"(?=[\s/>])"
_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_VALUE = rf"(?:{_QUOTED}|[^\s>]*+)"
_TAG_REST = rf"(?:[^>=]++|=\s*+{_QUOTED}?+)*+>"
_VOID_TAG = rf"<(?i:area|base|br|col|embed|hr|img|input|link|meta|source|wbr){_NAME_END}{_TAG_REST}"

_ENTITY = r"&(?:[A-Za-z][A-Za-z0-9]*+|#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6});"
# Lookup string: each HTML5 named entity, followed by its decoded characters and a space.
_NAMED_ENTITIES = "".join(
    f"&{name}{text} " for name, text in html5.items() if name.endswith(";")
)


def _raw_text_element_pattern(tag: str) -> str:
    """Build a regex matching a raw text element, from its tag name through its end tag."""
    end_tag = rf"/(?i:{tag})\s*+>"
    return rf"(?i:{tag}){_NAME_END}(?:[^<]++|<(?!{end_tag}))*+(?:<{end_tag})?+"


_COMMENT = r"!--(?s:.*?)(?:-->|\z)"
_HIDDEN_MARKUP = f"<(?=[!sS])(?:{_COMMENT}|{_raw_text_element_pattern('style')}|({_raw_text_element_pattern('script')}))"


def _attribute_prefix_pattern(attribute: str) -> str:
    """Build a regex matching from the end of a tag name to the start of the attribute's value."""
    target = rf"(?i:{attribute})\s*+="
    return rf"(?:\s*+(?!{target})[^\s=>]++(?:\s*+=\s*+{_VALUE})?+)*+\s*+{target}\s*+"


def _content_pattern(tag: str) -> str:
    """Build a regex matching an element's content, including nested elements with the same tag."""
    other_content = rf"[^<]++|<(?!/?{tag}{_NAME_END})"
    content = f"(?:{other_content})*+"
    for _ in range(_MAX_PATTERN_DEPTH):
        content = rf"(?:{other_content}|<{tag}{_TAG_REST}{content}</{tag}\s*+>)*+"
    return content


@dataclass(frozen=True)
class ElementSelector:
    """Selects elements by ``tag`` (any, if None) and the token ``marked`` in attribute ``by``."""

    tag: str | None = None
    marked: str | None = None
    by: str = "class"

    def _name(self) -> str:
        return f"(?i:{self.tag})(?:{_DEPTH_SUFFIX})?+" if self.tag else _NAME

    def _mark(self) -> str:
        if self.marked is None:
            return _NAME_END
        token = re.escape(self.marked)
        value = (
            rf"""(?:"(?:[^"]*\s)?{token}[\s"]|'(?:[^']*\s)?{token}[\s']|{token}[\s>])"""
        )
        return rf"(?=\s{_attribute_prefix_pattern(self.by)}{value})"

    def start_pattern(self) -> str:
        """Build a regex matching the start tag up to the end of its name."""
        return f"<{self._name()}{self._mark()}"

    def pattern(self, group: int = 1) -> str:
        """Build the element regex; ``group`` captures its name and ``group + 1`` its content."""
        name_backref = f"(?i:\\{group})"
        start_tag = f"<({self._name()}){self._mark()}{_TAG_REST}"
        return (
            rf"{start_tag}({_content_pattern(name_backref)})(?:</{name_backref}\s*+>)?+"
        )

    def occurs_in(self, html: Column) -> Column:
        """Return whether the HTML contains a matching element."""
        return html.rlike(self.start_pattern())

    def first(self, html: Column | str) -> Column:
        """Return the inner HTML of the first matching element, or an empty string."""
        return regexp_extract(html, self.pattern(), 2)

    def all(self, html: Column | str) -> Column:
        """Return the inner HTML of every matching element, in document order."""
        return matches(html, self.pattern(), 2)

    def attribute_values(self, html: Column | str, attribute: str) -> Column:
        """Return the decoded attribute value of each matching element, or null where missing."""
        pattern = f"{self.start_pattern()}(?:{_attribute_prefix_pattern(attribute)}({_VALUE}))?+"
        return transform(
            matches(html, pattern, 1),
            lambda value: decode_entities(
                regexp_replace(null_if_empty(value), r"""(?s)\A(["'])(.*)\1\z""", "$2")
            ),
        )


def _add_depth_suffixes(html: Column) -> Column:
    """Append the nesting depth to tag names, as in ``div--3``, so paired tags share a suffix.

    With tags sorted by name and position, the running depth before a tag is the number of
    preceding start tags minus preceding end tags. Unclosed start tags keep their original name.
    """

    def parse_token(token: Column, position: Column) -> Column:
        name = lower(
            regexp_extract(token, rf"\A(?!{_VOID_TAG})</?({_NAME}){_NAME_END}", 1)
        )
        return struct(name.alias("tag"), position.alias("place"), token.alias("piece"))

    def add_suffix(tag: Column, depth: Column) -> Column:
        name_end = length(tag.tag) + when(tag.piece.startswith("</"), 3).otherwise(2)
        suffixed = overlay(
            tag.piece, concat(lit("--"), depth.cast("string")), name_end, 0
        )
        token = when(tag.tag == "", tag.piece).otherwise(suffixed)
        return struct(tag.place.alias("place"), token.alias("piece"))

    def rebuild_html(tags: Column) -> Column:
        start_tags = F.filter(tags, lambda tag: ~tag.piece.startswith("</"))
        end_tags = F.filter(tags, lambda tag: tag.piece.startswith("</"))
        suffixed_tags = concat(
            transform(
                start_tags,
                lambda tag, starts_before: add_suffix(tag, 2 * starts_before - tag.n),
            ),
            transform(
                end_tags,
                lambda tag, ends_before: add_suffix(tag, tag.n - 2 * ends_before - 1),
            ),
        )
        return array_join(sort_array(suffixed_tags)["piece"], "")

    tokens = transform(
        matches(html, rf"(?s)(?:</?{_NAME}{_TAG_REST}|.)[^<]*+"), parse_token
    )
    indexed_tokens = transform(sort_array(tokens), lambda tag, n: tag.withField("n", n))
    no_end_tag = r"(?=(?:[^<]++|<(?!/(?i:\1)\2\s*+>))*+\z)"
    unclosed_tag = rf"<([A-Za-z][\w-]*?)({_DEPTH_SUFFIX}){_NAME_END}{no_end_tag}"
    return regexp_replace(
        evaluate_once(indexed_tokens, rebuild_html), unclosed_tag, "<$1"
    )


def _annotate_if_deeply_nested(html: Column) -> Column:
    name_backref = r"(?i:\1)"
    start_tag = f"(?=<)(?!{_VOID_TAG})<({_NAME}){_NAME_END}{_TAG_REST}"
    exceeds_max_depth = (
        f"{start_tag}{_content_pattern(name_backref)}<{name_backref}{_NAME_END}"
    )
    return when(html.rlike(exceeds_max_depth), _add_depth_suffixes(html)).otherwise(
        html
    )


def strip_hidden_markup(html: Column | str) -> Column:
    """Remove comments, scripts and style sheets, and prepare deeply nested HTML for matching."""
    return evaluate_once(
        regexp_replace(html, _HIDDEN_MARKUP, ""), _annotate_if_deeply_nested
    )


def extract_scripts(html: Column | str) -> Column:
    """Extract scripts outside comments as structs of ``type`` and ``source``, in document order."""
    script_type = (
        rf"""\A(?i:script){_attribute_prefix_pattern("type")}["']?+([^"'\s>]*+)"""
    )
    script_source = rf"(?s)\A(?i:script){_TAG_REST}(.*(?=</(?i:script)\s*+>\z)|.*)"
    return transform(
        array_remove(matches(html, _HIDDEN_MARKUP, 1), ""),
        lambda script: struct(
            regexp_extract(script, script_type, 1).alias("type"),
            regexp_extract(script, script_source, 1).alias("source"),
        ),
    )


def _decode_numeric_entity(entity: Column) -> Column:
    digits = regexp_extract(entity, "[0-9A-Fa-f]++", 0)
    code_point = when(entity.rlike("[xX]"), conv(digits, 16, 16)).otherwise(
        conv(digits, 10, 16)
    )
    invalid_pattern = r"\A(?:0{8}|0000D[89A-F]..|00(?!0.|10).{6})\z"
    return decode(
        unhex(regexp_replace(lpad(code_point, 8, "0"), invalid_pattern, "0000FFFD")),
        "UTF-32",
    )


def _decode_entity(piece: Column) -> Column:
    decoded = substring_index(split_part(lit(_NAMED_ENTITIES), piece, lit(2)), " ", 1)
    return (
        when(~piece.like("&%;"), piece)
        .when(piece == "&amp;", "&")
        .when(piece == "&nbsp;", "\u00a0")
        .when(piece.startswith("&#"), _decode_numeric_entity(piece))
        .otherwise(coalesce(null_if_empty(decoded), piece))
    )


def _unescape_html(text: Column) -> Column:
    tokens = transform(matches(text, f"[^&]++|{_ENTITY}|&"), _decode_entity)
    return (
        when(~text.contains("&"), text)
        .when(~text.rlike("&(?!amp;)"), replace(text, lit("&amp;"), lit("&")))
        .otherwise(array_join(tokens, ""))
    )


def decode_entities(text: Column | str) -> Column:
    """Decode named and numeric entities in a single pass; unknown names are left unchanged."""
    return evaluate_once(text, _unescape_html)


def text_of(html: Column | str) -> Column:
    """Extract plain text by removing tags, decoding entities and trimming whitespace."""
    return strip(decode_entities(regexp_replace(html, f"</?{_NAME}{_TAG_REST}", "")))


def extract_labelled_values(
    html: Column | str, label: ElementSelector, value: ElementSelector
) -> Column:
    """Extract label-value pairs as structs of ``label`` and ``text``.

    A label's value is its next sibling matching ``value``. ``text`` is null if the parent ends or
    another label comes first, so one missing value does not misalign the remaining pairs.
    """
    label_or_value = f"{label.start_pattern()}|{value.start_pattern()}"
    skip_pattern = (
        f"(?:[^<]++|{_VOID_TAG}|(?!{label_or_value}){ElementSelector().pattern(3)})*+"
    )
    pair_pattern = f"{label.pattern(1)}(?={skip_pattern}({value.pattern(6)})|)"
    return zip_with(
        label.all(html),
        matches(html, pair_pattern, 5),
        lambda label_html, value_html: struct(
            text_of(label_html).alias("label"),
            text_of(null_if_empty(value_html)).alias("text"),
        ),
    )


def extract_after_caption(html: Column | str, caption: str) -> Column:
    """Return the HTML after the first text node that contains only ``caption``."""
    return regexp_extract(html, rf"(?s)>\s*+{re.escape(caption)}:?\s*+(<.*)", 1)
