"""Export facts for researchers, as a one-off slice or as non-overlapping incremental deliveries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from skyledger.functions.dates import DateRange
from skyledger.model import COUNTRIES, FACTS, TableSpec, partition_by_column
from skyledger.operators.frames import broadcast_if_few_rows, broadcast_if_small
from skyledger.sources.delimited import (
    PIPE_DELIMITED,
    Dialect,
    read_delimited,
    write_delimited,
)
from skyledger.storage.table import DailyTable
from skyledger.storage.warehouse import Warehouse

_STATION_DETAILS = ("name", "latitude", "longitude", "elevation", "country")


@dataclass(frozen=True)
class SliceFilter:
    """Filter criteria for the facts to export. An empty list matches all values."""

    countries: Sequence[str] = ()
    dates: DateRange = DateRange()
    kpis: Sequence[str] = ()
    sources: Sequence[str] = ()


def select_slice(
    facts: DataFrame, stations: DataFrame, countries: DataFrame, filters: SliceFilter
) -> DataFrame:
    """Return the matching facts for known stations, enriched with station details and country name."""
    facts = _filter_by_values(
        _filter_by_values(facts, "common_kpi_name", filters.kpis),
        "source",
        filters.sources,
    )
    station_details = (
        _filter_by_values(stations, "country_id", filters.countries)
        .join(broadcast_if_small(countries), list(COUNTRIES.key), "left")
        .select("station_id", *_STATION_DETAILS)
    )
    enriched = facts.filter(filters.dates.covers("date_")).join(
        broadcast_if_few_rows(station_details), "station_id"
    )
    return enriched.select(*FACTS.columns, *_STATION_DETAILS)


def export_slice(
    facts: DataFrame,
    stations: DataFrame,
    countries: DataFrame,
    filters: SliceFilter,
    folder: str,
    dialect: Dialect = PIPE_DELIMITED,
) -> DataFrame:
    """Write a slice as delimited files to a new folder and return the data read back from them."""
    df = select_slice(facts, stations, countries, filters)
    write_delimited(df.hint("rebalance"), folder, dialect)
    return read_delimited(df.sparkSession, folder, dict(df.dtypes), dialect)


class Subscription:
    """Numbered incremental deliveries to one subscriber, tracked with a cursor per source.

    A delivery is committed only when the cursors are advanced. If a fetch is interrupted before
    that, the next one overwrites the same delivery folder.
    """

    def __init__(self, warehouse: Warehouse, subscriber: str) -> None:
        self._journal = warehouse.journal
        self._name = f"subscriptions/{subscriber}"
        columns = {"fetch_date": "date", **FACTS.columns, "delivery": "int"}
        self._table = warehouse.table(
            TableSpec(
                self._name, columns, partitioning=partition_by_column("delivery", "int")
            )
        )

    def fetch(self, facts: DataFrame, fetch_date: date) -> str | None:
        """Export facts dated after the cursors, through ``fetch_date``. Return their folder, or None if there are none."""
        n_deliveries, cursors = self._state()
        delivery = n_deliveries + 1
        new_facts = facts.filter(col("date_") <= fetch_date)
        for source, cursor in cursors.items():
            new_facts = new_facts.filter(
                (col("source") != source) | (col("date_") > date.fromisoformat(cursor))
            )
        delivery_rows = new_facts.withColumns(
            {"fetch_date": lit(fetch_date), "delivery": lit(delivery)}
        )
        self._table.overwrite(delivery_rows, [delivery], rebalance=False)

        new_cursors = dict(
            self._table.read([delivery]).groupBy("source").agg(F.max("date_")).collect()
        )
        if not new_cursors:
            return None
        self._journal.put(
            self._name, {"n_deliveries": delivery, "cursors": cursors | new_cursors}
        )
        return self._table.partition_path(delivery)

    def fetch_stored(self, facts: DailyTable, fetch_date: date) -> str | None:
        """Run ``fetch`` on the fact table, reading only the year partitions that may contain new data.

        A year that was already fetched through its last day is skipped until its partition changes,
        for example when a new source is backfilled.
        """
        journal_key = f"{self._name}/exhausted_years"
        completed_versions = self._journal.get(journal_key, {})
        versions = {
            year: version
            for year, version in facts.versions().items()
            if int(year) <= fetch_date.year
        }
        pending_years = [
            year
            for year, version in versions.items()
            if completed_versions.get(year) != version
        ]
        folder = self.fetch(facts.read(pending_years), fetch_date)
        newly_completed = {
            year: versions[year]
            for year in pending_years
            if date(int(year), 12, 31) <= fetch_date
        }
        self._journal.put(journal_key, completed_versions | newly_completed)
        return folder

    def delivered(self) -> DataFrame:
        """Return the facts from all committed deliveries, each with its ``fetch_date``."""
        n_deliveries, _ = self._state()
        return (
            self._table.read().filter(col("delivery") <= n_deliveries).drop("delivery")
        )

    def _state(self) -> tuple[int, dict[str, str]]:
        state = self._journal.get(self._name, {"n_deliveries": 0, "cursors": {}})
        return state["n_deliveries"], state["cursors"]


def _filter_by_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    return df.filter(col(column).isin(*values)) if values else df
