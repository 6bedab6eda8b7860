"""Streaming jobs that maintain tables from the weather feed. Batches must contain whole publication days."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from skyledger.errors import ConfigurationError
from skyledger.feeds import weather
from skyledger.functions.dates import DateRange, month_start
from skyledger.operators.frames import broadcast_if_small
from skyledger.operators.keys import anti_join
from skyledger.plans.datamart import aggregate_monthly_metrics, station_ids_in
from skyledger.plans.weather_loads import load_records, quarantine_records
from skyledger.session import run_concurrently
from skyledger.storage.scratch import computed_once
from skyledger.storage.warehouse import Warehouse
from skyledger.streaming.runner import build_batch_writer

_ACTIVE_STREAM_KEY = "weather_stream"


def load_facts(
    records_df: DataFrame, warehouse: Warehouse, date_range: DateRange
) -> DataStreamWriter:
    """Load records into the fact table regardless of lateness, keeping the first published version of each key."""

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_records(
            warehouse,
            batch_df,
            date_range,
            lit(f"batch-{batch_id}"),
            weather.FIRST_PUBLISHED_FIRST,
        )

    return build_batch_writer(
        records_df,
        warehouse,
        _register_exclusive_stream(warehouse, "weather_facts"),
        load_batch,
    )


def load_facts_and_datamart(
    records_df: DataFrame, warehouse: Warehouse, date_range: DateRange, country: str
) -> DataStreamWriter:
    """Like ``load_facts``, but also update the datamart, which must be up to date when the stream starts."""

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        facts = weather.facts(
            batch_df, warehouse.lookup(), date_range, weather.FIRST_PUBLISHED_FIRST
        )
        run_concurrently(
            warehouse.spark,
            partial(
                quarantine_records,
                warehouse,
                batch_df,
                date_range,
                lit(f"batch-{batch_id}"),
            ),
            partial(add_facts_to_datamart, warehouse, facts, country),
        )

    return build_batch_writer(
        records_df,
        warehouse,
        _register_exclusive_stream(warehouse, "weather_facts_and_datamart"),
        load_batch,
    )


def add_facts_to_datamart(warehouse: Warehouse, facts: DataFrame, country: str) -> None:
    """Append new facts and recompute only the affected station-month aggregates.

    The datamart is written first so that, after a failure, the facts still missing from the fact table
    identify every month that may be stale.
    """
    with computed_once(facts) as batch_df, computed_once(
        warehouse.facts.missing(batch_df)
    ) as new_facts_df:
        station_ids_df = station_ids_in(warehouse.stations.read(), country)
        _refresh_months(
            warehouse, new_facts_df.join(station_ids_df, "station_id", "left_semi")
        )
        warehouse.facts.append(new_facts_df)


def _register_exclusive_stream(warehouse: Warehouse, name: str) -> str:
    """Register ``name`` as the warehouse's only weather stream, raising if another is already registered.

    If both streams ran, the datamart would miss any facts that the facts-only stream inserted first.
    """
    active_stream = warehouse.journal.get(_ACTIVE_STREAM_KEY, name)
    if active_stream != name:
        raise ConfigurationError(
            f"this warehouse is fed by the stream {active_stream}; {name} cannot run beside it"
        )
    warehouse.journal.put(_ACTIVE_STREAM_KEY, name)
    return name


def _refresh_months(warehouse: Warehouse, new_facts_df: DataFrame) -> None:
    month = month_start("date_")
    with computed_once(
        new_facts_df.select("station_id", month.alias("month")).distinct()
    ) as affected_keys_df:
        months_df = affected_keys_df.select("month").distinct()
        days = [
            day
            for (day,) in months_df.selectExpr(
                "explode(sequence(month, last_day(month)))"
            ).collect()
        ]
        existing_df = warehouse.facts.on_days(days).withColumn("month", month)
        affected_df = existing_df.join(
            broadcast_if_small(affected_keys_df), affected_keys_df.columns, "left_semi"
        )
        metrics_df = aggregate_monthly_metrics(
            affected_df.drop("month").unionByName(new_facts_df)
        )
        years = {day.year for day in days}
        unchanged_df = anti_join(
            warehouse.datamart.read(years), affected_keys_df, affected_keys_df.columns
        )
        warehouse.datamart.replace(unchanged_df.unionByName(metrics_df), years)
