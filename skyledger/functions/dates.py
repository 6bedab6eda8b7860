"""Strict date parsing and time arithmetic that do not depend on the session time zone."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc


class DateRange(NamedTuple):
    """A range of dates from ``first`` to ``last``, inclusive."""

    first: date = date.min
    last: date = date.max

    @property
    def years(self) -> range:
        return range(self.first.year, self.last.year + 1)

    def includes(self, day: date) -> bool:
        return self.first <= day <= self.last

    def covers(self, column: str) -> Column:
        return expr(f"{column} >= DATE'{self.first}' AND {column} <= DATE'{self.last}'")


def compact_text(day: date) -> str:
    return day.isoformat().replace("-", "")


def is_compact_date(column: str) -> Column:
    """Check that a string is a valid yyyyMMdd date of exactly eight digits. Never returns null."""
    return as_compact_date(column).isNotNull() & expr(
        rf"{column} RLIKE r'^(?!0000)\d{{8}}\z'"
    )


def as_compact_date(column: str) -> Column:
    """Parse the date from a string already validated by ``is_compact_date``."""
    return expr(
        f"try_cast(concat_ws('-', left({column}, 4), substr({column}, 5, 2), substr({column}, 7)) AS date)"
    )


def has_iso_day(column: str) -> Column:
    """Check that a string starts with a valid yyyy-MM-dd date. Never returns null."""
    return as_iso_day(column).isNotNull() & expr(
        rf"{column} RLIKE r'^(?!0000)\d\d\d\d-\d\d-\d\d'"
    )


def as_iso_day(column: str) -> Column:
    """Parse the date from a string already validated by ``has_iso_day``."""
    return expr(f"try_cast(left({column}, 10) AS date)")


def iso_hour(column: str) -> Column:
    """Extract the hour (0-23) from an ISO timestamp without time zone conversion, or null if invalid."""
    return expr(
        f"CASE WHEN substr({column}, 11, 3) BETWEEN 'T00' AND 'T23' AND substr({column}, 13, 1) BETWEEN '0' AND '9'"
        f" THEN try_cast(substr({column}, 12, 2) AS int) END"
    )


def hour_start(epoch_hour: str) -> Column:
    """Convert hours since the Unix epoch (UTC) to the timestamp at the start of that hour."""
    return expr(f"timestamp_seconds(({epoch_hour}) * 3600L)")


def day_of_hour(epoch_hour: str) -> Column:
    return expr(f"date_from_unix_date(int(floor(({epoch_hour}) / 24)))")


def month_start(column: str) -> Column:
    return trunc(column, "month")
