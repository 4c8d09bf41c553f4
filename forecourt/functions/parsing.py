"""Parse numbers, dates and booleans from text. Unparseable input yields null, never an error.

``extract_*`` functions search for a value in free text such as ``$12,340 /yr``. Strict parsers,
such as ``parse_number``, ``plain_*`` and ``iso_*``, require the entire string to match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    regexp_extract,
    replace,
    try_add,
    try_multiply,
    try_subtract,
    try_to_date,
    when,
)
from pyspark.sql.types import DataType, DecimalType, DoubleType

from forecourt.functions.text import null_if_empty
from forecourt.schemas import DATE, BOOLEAN, TIMESTAMP, MONEY, TEXT, LONG

INTEGER = r"-?[0-9]++"
FRACTION_PATTERN = r"\.[0-9]++"
SITE_DATE_PATTERN = r"(?<![0-9])[0-9]{1,2}-[A-Za-z]{3}-(?!0000)[0-9]{4}(?![0-9])"
_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIME_PATTERN = rf"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(?:{FRACTION_PATTERN})?"

# The source site's day-count convention for a permit's remaining validity.
DAYS_PER_YEAR = 365
DAYS_PER_MONTH = 30


def _extract_first_match(text: Column | str, pattern: str) -> Column:
    return null_if_empty(regexp_extract(text, pattern, 0))


def _extract_full_match(text: Column | str, pattern: str) -> Column:
    return _extract_first_match(text, rf"\A{pattern}\z")


def extract_amount(text: Column | str) -> Column:
    """Extract the first number, including decimals; thousands separators are ignored."""
    return replace(
        _extract_first_match(text, rf"[0-9][0-9,]*+(?:{FRACTION_PATTERN})?"), lit(",")
    ).try_cast(MONEY)


def extract_integer(text: Column | str) -> Column:
    """Extract the integer part of the first number; thousands separators are ignored."""
    return replace(_extract_first_match(text, r"[0-9][0-9,]*+"), lit(",")).try_cast(
        LONG
    )


def extract_date(text: Column | str) -> Column:
    """Extract the first date formatted like ``5-Jan-2025`` or ``05-JAN-2025``; null if invalid."""
    return try_to_date(_extract_first_match(text, SITE_DATE_PATTERN), "d-MMM-yyyy")


def extract_date_after(text: Column | str, caption: str) -> Column:
    """Extract the date immediately after ``caption``, allowing any whitespace between words."""
    caption_pattern = r"\s*+".join(caption.split())
    return extract_date(
        regexp_extract(text, rf"(?U){caption_pattern}\s*+({SITE_DATE_PATTERN})", 1)
    )


def parse_duration_days(text: Column | str) -> Column:
    """Convert a duration like ``3yrs 1mth 5days`` to days; missing units count as zero."""
    days = lit(0)
    for unit, days_per_unit in (
        ("yr", DAYS_PER_YEAR),
        ("mth", DAYS_PER_MONTH),
        ("day", 1),
    ):
        count = regexp_extract(text, rf"(?U)(?<![0-9])([0-9]++)\s*+{unit}", 1)
        count = concat(lit("0"), count).try_cast(LONG)
        days = try_add(days, try_multiply(count, lit(days_per_unit)))
    return days


def parse_owner_count(text: Column) -> Column:
    """Parse the number of owners, mapping ``More than 6`` to 7 and ``Less than 2`` to 1."""
    offset = when(text.rlike("(?i)more than"), 1).when(text.rlike("(?i)less than"), -1)
    return try_add(extract_integer(text), offset.otherwise(0))


def parse_digits(text: Column | str, max_digits: int | None = None) -> Column:
    """Parse a digits-only string as an integer."""
    return _extract_full_match(text, f"[0-9]{{1,{max_digits or ''}}}").try_cast(LONG)


def parse_number(text: Column | str, data_type: DataType = MONEY) -> Column:
    """Parse a decimal number that has no commas, exponent or padding."""
    return _extract_full_match(text, f"{INTEGER}(?:{FRACTION_PATTERN})?").try_cast(
        data_type
    )


def plain_whole(text: Column) -> Column:
    """Parse a plain decimal number and floor it, exactly for any number of decimal places."""
    truncated = _extract_first_match(
        text, rf"\A{INTEGER}(?=(?:{FRACTION_PATTERN})?\z)"
    ).try_cast(LONG)
    return try_subtract(truncated, text.rlike(r"\A-[0-9]++\.0*+[1-9]").cast(LONG))


def plain_flag(text: Column | str) -> Column:
    """Parse ``true`` or ``false`` as a boolean, ignoring case."""
    return _extract_full_match(text, "(?i:true|false)").cast(BOOLEAN)


def iso_date(text: Column | str) -> Column:
    """Parse a ``YYYY-MM-DD`` date."""
    return _extract_full_match(text, _ISO_DATE_PATTERN).try_cast(DATE)


def parse_iso_month(text: Column | str) -> Column:
    """Parse ``YYYY-MM`` as the first day of that month."""
    return iso_date(concat(text, lit("-01")))


def iso_moment(text: Column | str) -> Column:
    """Parse a ``YYYY-MM-DD HH:MM:SS`` timestamp with optional fractional seconds, no time zone."""
    return _extract_full_match(
        text, f"{_ISO_DATE_PATTERN} {_ISO_TIME_PATTERN}"
    ).try_cast(TIMESTAMP)


def parse_as(text: Column, data_type: DataType) -> Column:
    """Strictly parse a string column as ``data_type``; empty strings become null."""
    if isinstance(data_type, (DecimalType, DoubleType)):
        return parse_number(text, data_type)
    if data_type == TEXT:
        return nullif(text, lit(""))
    parsers = {
        LONG: plain_whole,
        DATE: iso_date,
        TIMESTAMP: iso_moment,
        BOOLEAN: plain_flag,
    }
    return parsers[data_type](text)
