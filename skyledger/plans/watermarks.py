"""Watermarks that mark the start date of each source's next incremental load."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from skyledger.storage.journal import Journal
from skyledger.storage.table import DailyTable

_RECENT_YEARS = 2
_DAY = timedelta(days=1)


class Watermark(NamedTuple):
    """A source's latest stored date, if any, and the start date of its next load."""

    source: str
    latest_date: date | None
    watermark: date


COLUMNS = dict(zip(Watermark._fields, ("string", "date", "date")))


def find_watermarks(
    df: DataFrame,
    date_column: str,
    conditions: Mapping[str, Column | str],
    first_date: date,
) -> list[Watermark]:
    """Return a watermark per named filter: the day after its latest date, or ``first_date`` if no rows match.

    Watermarks are capped at ``date.max`` to avoid overflow.
    """
    predicates = (
        expr(condition) if isinstance(condition, str) else condition
        for condition in conditions.values()
    )
    latest_dates = df.agg(
        *(F.max(when(predicate, col(date_column))) for predicate in predicates)
    ).first()
    return [
        Watermark(
            source,
            latest,
            min(latest, date.max - _DAY) + _DAY if latest else first_date,
        )
        for source, latest in zip(conditions, latest_dates)
    ]


def find_fact_watermark(facts: DailyTable, source: str, first_date: date) -> Watermark:
    """Return a source's watermark, scanning older year partitions only if recent ones have no facts for it."""
    years = sorted(map(int, facts.partitions()))
    conditions = {source: col("source") == source}
    (watermark,) = find_watermarks(
        facts.read(years[-_RECENT_YEARS:]), "date_", conditions, first_date
    )
    if watermark.latest_date is None:
        (watermark,) = find_watermarks(
            facts.read(years[:-_RECENT_YEARS]), "date_", conditions, first_date
        )
    return watermark


def store_watermark(journal: Journal, watermark: Watermark) -> None:
    journal.put(f"watermarks/{watermark.source}", watermark._asdict())


def read_watermark(journal: Journal, source: str) -> Watermark | None:
    entry = journal.get(f"watermarks/{source}")
    if entry is None:
        return None
    latest = entry["latest_date"] and date.fromisoformat(entry["latest_date"])
    return Watermark(source, latest, date.fromisoformat(entry["watermark"]))
