"""Entry points that run data quality checks and audits against a snapshot directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skyledger.feeds import air, weather
from skyledger.feeds.rejects import rejected
from skyledger.model import STAR_SCHEMA
from skyledger.operators.frames import union_all
from skyledger.quality import (
    constraints,
    domains,
    expectations,
    fact_audits,
    feed_audits,
)
from skyledger.sandbox import Sandbox
from skyledger.session import run_concurrently
from skyledger.sources.fixed_width import (
    COUNTRY_LAYOUT,
    INVENTORY_LAYOUT,
    STATION_LAYOUT,
)
from skyledger.sources.snapshot import SNAPSHOT_DATE, Snapshot

_LAYOUTS = {
    "station_lines": STATION_LAYOUT,
    "inventory_lines": INVENTORY_LAYOUT,
    "country_lines": COUNTRY_LAYOUT,
}
_KEYS = {
    **{name: layout.key for name, layout in _LAYOUTS.items()},
    "weather_raw": "id",
    "air_raw": "location",
}


def staging_quality_gate(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Check that each of the five deliveries is non-empty and has no missing keys."""
    sandbox = Sandbox(spark, snapshot_dir)
    checks = [
        expectations.expect_no_missing_key(name, key) for name, key in _KEYS.items()
    ]
    checks += [expectations.expect_not_empty(name) for name in _KEYS]
    return expectations.run_quality_gate(
        sandbox.warehouse,
        {name: _fields(sandbox.snapshot, name) for name in _KEYS},
        checks,
    )


def staging_length_check(
    spark: SparkSession, snapshot_dir: str, strict: bool = False
) -> DataFrame:
    """Check each weather source field against its declared width."""
    snapshot = Snapshot(spark, snapshot_dir)
    widths = constraints.WEATHER_FIELD_WIDTHS
    return constraints.check_widths(
        {name: _fields(snapshot, name) for name in widths}, widths, strict
    )


def staging_row_accounting(
    spark: SparkSession, snapshot_dir: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Count the staged rows of both feeds by load outcome, and quarantine malformed rows."""
    sandbox = Sandbox(spark, snapshot_dir)
    weather_raw, air_raw, kpi_names = (
        sandbox.snapshot[name] for name in ("weather_raw", "air_raw", "kpi_names")
    )
    quarantine = sandbox.warehouse.quarantine
    run_concurrently(
        spark,
        lambda: quarantine(
            "weather_records",
            rejected(weather_raw, weather.requirements()),
            lit(run_date),
        ),
        lambda: quarantine(
            "air_records", rejected(air_raw, air.requirements()), col("folder_day")
        ),
    )
    return feed_audits.count_weather_outcomes(
        weather_raw, kpi_names, weather.period(run_date)
    ).unionByName(
        feed_audits.count_air_outcomes(air_raw, kpi_names, air.period(run_date))
    )


def unmapped_kpi_report(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report delivered measures that have no KPI mapping, as candidates for new lookup rows."""
    snapshot = Snapshot(spark, snapshot_dir)
    return feed_audits.find_unmapped_kpis(
        snapshot["weather_raw"], snapshot["air_raw"], snapshot["kpi_names"]
    )


def weather_duplicate_keys(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report duplicate weather record keys and whether their values conflict."""
    return feed_audits.find_duplicate_weather_keys(
        Snapshot(spark, snapshot_dir)["weather_raw"]
    )


def weather_records_behind_watermark(
    spark: SparkSession, snapshot_dir: str
) -> DataFrame:
    """Report late-arriving weather records that watermark-based loads miss."""
    snapshot = Snapshot(spark, snapshot_dir)
    return feed_audits.find_records_behind_watermark(
        snapshot["weather_raw"], snapshot["kpi_names"], snapshot["climate_facts"]
    )


def air_redelivery_report(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count new, duplicate, corrected and late-arriving rows per day folder and country."""
    return feed_audits.count_air_redeliveries(Snapshot(spark, snapshot_dir)["air_raw"])


def air_station_id_collisions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report hashed station IDs that map to multiple location spellings or coordinate pairs."""
    return feed_audits.find_air_id_collisions(Snapshot(spark, snapshot_dir)["air_raw"])


def warehouse_domain_check(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count stored rows with an unknown source, KPI, station or country, or out-of-range coordinates."""
    sandbox = Sandbox(spark, snapshot_dir)
    return domains.check_domains(
        sandbox.warehouse,
        {spec.name: sandbox.snapshot[spec.name] for spec in STAR_SCHEMA},
    )


def warehouse_constraint_check(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Check each warehouse table's not-null, unique key and field width constraints."""
    snapshot = Snapshot(spark, snapshot_dir)
    return union_all(
        constraints.constraint_report(spec, snapshot[spec.name]) for spec in STAR_SCHEMA
    )


def fact_plausibility_check(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report facts that are physically implausible or inconsistent with the station's other values."""
    return fact_audits.find_implausible_facts(
        Snapshot(spark, snapshot_dir)["climate_facts"]
    )


def series_gaps(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report the gaps in each daily series, as candidates for backfills."""
    return fact_audits.find_series_gaps(Snapshot(spark, snapshot_dir)["climate_facts"])


def inventory_reconciliation(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Reconcile the stored year range of each weather series with the inventory."""
    snapshot = Snapshot(spark, snapshot_dir)
    return fact_audits.reconcile_inventory(
        snapshot["station_inventory"], snapshot["climate_facts"]
    )


def _fields(snapshot: Snapshot, name: str) -> DataFrame:
    return _LAYOUTS[name].cut(snapshot[name]) if name in _LAYOUTS else snapshot[name]
