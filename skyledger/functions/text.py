"""Blank checks, whitespace stripping and strict number parsing for raw text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from skyledger.model import DECIMAL

_WHITE_SPACE = r" \t\r\n"
_SIMPLE_NUMBER_PATTERN = r"^-?\d{1,17}(?:\.\d+)?\z"
_GENERAL_NUMBER_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d{1,4})? *\z"


def is_blank(column: str) -> Column:
    """Return true if the value is null, empty or contains only spaces, tabs and line breaks."""
    starts_with_non_whitespace = f"{column} >= '!'"
    return expr(
        f"NOT coalesce({starts_with_non_whitespace} OR {column} RLIKE r'[^{_WHITE_SPACE}]', false)"
    )


def strip(expression: str) -> Column:
    """Remove spaces, tabs and line breaks from both ends; ``trim`` removes spaces only."""
    return expr(f"btrim({expression}, '{_WHITE_SPACE}')")


def is_number(column: str) -> Column:
    """Return true for numeric strings that fit the warehouse's decimal type. Never returns null.

    Common values match a regex fast path, so filters avoid the cost of the cast.
    """
    return expr(
        f"coalesce({column} RLIKE r'{_SIMPLE_NUMBER_PATTERN}'"
        f" OR ({column} RLIKE r'{_GENERAL_NUMBER_PATTERN}' AND try_cast({column} AS {DECIMAL}) IS NOT NULL), false)"
    )


def as_decimal(column: str) -> Column:
    """Cast a string already validated by ``is_number`` to decimal."""
    return expr(f"try_cast({column} AS {DECIMAL})")


def number_or_null(column: str) -> Column:
    return when(is_number(column), as_decimal(column))
