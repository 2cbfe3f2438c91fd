"""Strict string parsers that return null for malformed input, regardless of ANSI mode.

Spark's built-in casts are too permissive for source data (``2024`` as a date, ``1.5d`` as a number), so each
parser validates the format first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"[+-]?\d+"
_DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"

_WHITESPACE = " \t\n\x0b\f\r"


def _matches_pattern(text: Column, pattern: str, padding: str) -> Column:
    return text.rlike(rf"\A[{padding}]*{pattern}[{padding}]*\z")


def parse_long(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign, ignoring surrounding spaces."""
    return F.when(_matches_pattern(text, _INTEGER_PATTERN, " "), text.try_cast("long"))


def parse_double(text: Column) -> Column:
    """Parse a decimal number with optional sign, fraction and exponent, ignoring surrounding spaces."""
    return F.when(
        _matches_pattern(text, _DECIMAL_PATTERN, " "), text.try_cast("double")
    )


def parse_date(text: Column, padding: str = _WHITESPACE) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, allowing surrounding ``padding`` characters."""
    return F.when(_matches_pattern(text, _DATE_PATTERN, padding), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd[T ]HH:mm:ss[.fraction]`` timestamp as UTC, truncated to microseconds."""
    # Appending a time zone to every value doubles the cost of the cast. The optimizer keeps only one branch.
    timestamp = F.when(
        F.current_timezone().isin("UTC", "Etc/UTC"), text.try_cast("timestamp")
    ).otherwise(
        F.concat(F.rtrim(text, F.lit(_WHITESPACE)), F.lit("Z")).try_cast("timestamp")
    )
    return F.when(_matches_pattern(text, _TIMESTAMP_PATTERN, _WHITESPACE), timestamp)
