"""Parsers that convert strings from API responses into typed values.

Each parser returns null for null or malformed input and never raises; use `is_malformed` to
distinguish the two. Spark's casts are too lenient (`1d`, `NaN`, `2025`, time zone suffixes), so
the format is validated first. No parser depends on the session time zone.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    exists,
    find_in_set,
    isnotnull,
    isnull,
    lit,
    lower,
    overlay,
    replace,
    substring,
    substring_index,
    when,
)

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_NON_NUMERIC_CHAR_PATTERN = r"[^0123456789eE+. -]"
_PLAIN_DECIMAL_PATTERN = r"\d{1,99}\.\d+"
_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_APPROACH_TIME_PATTERN = (
    rf"\A{_YEAR_PATTERN}-[A-Za-z]{{3}}-[0-9][0-9]? [0-9][0-9]?:[0-9][0-9]?\z"
)
_TIMESTAMP_PATTERN = (
    rf"\A{_YEAR_PATTERN}-[0-9][0-9]-[0-9][0-9] [0-9][0-9]:[0-9][0-9]:[0-9][0-9]\z"
)
_DATE_PATTERN = rf"\A{_YEAR_PATTERN}-[0-9][0-9]?-[0-9][0-9]?\z"

# English month abbreviations, in calendar order.
_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"


def is_malformed(text: Column, parsed: Column) -> Column:
    """Check whether non-null text failed to parse."""
    return isnotnull(text) & isnull(parsed)


def whole_number(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces, if they fit `data_type`."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def number(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation.

    A sign and surrounding spaces are allowed.
    """
    value = text.try_cast("double")
    return when(
        ~text.rlike(_NON_NUMERIC_CHAR_PATTERN) & (F.abs(value) < math.inf), value
    )


def any_malformed_number(columns: Sequence[Column]) -> Column:
    """Check whether any column has a non-null value that `number` cannot parse.

    Nearly all rows contain only plain decimals, so a single regex over the concatenated row is
    used as a fast path. It is several times faster than parsing each value.
    """
    row_text = concat_ws(" ", *[coalesce(text, lit("0.0")) for text in columns])
    all_plain = row_text.rlike(
        r"\A" + " ".join([_PLAIN_DECIMAL_PATTERN] * len(columns)) + r"\z"
    )
    return ~all_plain & exists(
        array(*columns), lambda text: is_malformed(text, number(text))
    )


def approach_time(text: Column) -> Column:
    """Parse a timestamp such as `2025-Apr-09 07:05`.

    The month is case-insensitive, and the day, hour and minute may be single digits.
    """
    month = find_in_set(lower(substring(text, 6, 3)), lit(_MONTHS))
    with_month_number = overlay(text, month.cast("string"), 6, 3)
    return when(
        text.rlike(_APPROACH_TIME_PATTERN), with_month_number.try_cast("timestamp_ntz")
    )


def clock_time(text: Column) -> Column:
    """Parse a timestamp such as `2025-04-09 07:05:00`."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def observation_date(text: Column) -> Column:
    """Parse a date such as `2019-07-4`, ignoring any fractional day after a dot."""
    date_part = substring_index(text, ".", 1)
    return when(date_part.rlike(_DATE_PATTERN), date_part.try_cast("date"))


def clean_name(text: Column) -> Column:
    """Remove parentheses from an object name, leaving all other characters unchanged."""
    return replace(replace(text, lit("(")), lit(")"))
