"""Alternative physical layouts of the fact table, each optimized for one access pattern."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from skyledger.analytics.countries import with_country
from skyledger.feeds.rejects import OUT_OF_RANGE, filter_valid_rows, rejected
from skyledger.functions.dates import DateRange
from skyledger.functions.measures import has_value
from skyledger.model import (
    DECIMAL,
    FACTS,
    KPI,
    SERIES,
    TableSpec,
    partition_by_column,
    partition_by_year,
)
from skyledger.operators.frames import (
    broadcast_if_few_rows,
    broadcast_if_small,
    literal_frame,
    text_columns,
)
from skyledger.operators.groups import group_count, with_group_aggregates
from skyledger.operators.keys import (
    aggregate_sorted,
    repartition_if_oversized,
    assign_surrogate_keys,
)
from skyledger.session import run_concurrently
from skyledger.storage.scratch import computed_once
from skyledger.storage.table import Table
from skyledger.storage.warehouse import Warehouse

REJECTED = "rejected"
STATIONS_PER_PART = 200_000

STATION_KEYS = TableSpec(
    "station_keys",
    {"station_id": "string", "station_key": "bigint"},
    key=("station_id",),
)
KPI_KEYS = TableSpec("kpi_keys", {**text_columns(KPI), "kpi_key": "bigint"}, key=KPI)
COMPACT_FACTS = TableSpec(
    "compact_facts",
    {
        "station_key": "bigint",
        "kpi_key": "bigint",
        "source": "string",
        "date_": "date",
        "data_value": DECIMAL,
        "observ_time": "string",
    },
    key=("station_key", "kpi_key", "date_"),
    partitioning=partition_by_year("date_"),
)
COUNTRY_FACTS = TableSpec(
    "country_facts",
    {
        "date_": "date",
        **text_columns((*KPI, "source", "country_id")),
        "part": "int",
        "n_stations": "bigint",
        "station_ids": "array<string>",
        "data_values": "array<double>",
    },
    key=("date_", *KPI, "source", "country_id", "part"),
    partitioning=partition_by_column("date_", "date"),
    sort_by=("common_kpi_name", "country_id"),
)


def store_by_year(
    warehouse: Warehouse, facts: DataFrame, dates: DateRange, delivery: str
) -> None:
    """Overwrite only the year partitions that ``dates`` spans, and quarantine facts outside those years."""
    full_years = DateRange(date(dates.first.year, 1, 1), date(dates.last.year, 12, 31))
    validation_rules = {OUT_OF_RANGE: full_years.covers("date_")}
    valid_facts = filter_valid_rows(
        repartition_if_oversized(facts, ["station_id"]), validation_rules
    )
    run_concurrently(
        warehouse.spark,
        partial(warehouse.facts.replace, valid_facts, dates.years, rebalance=False),
        partial(
            warehouse.quarantine,
            FACTS.name,
            rejected(facts, validation_rules),
            lit(delivery),
        ),
    )


def describe_years(warehouse: Warehouse, years: Sequence[int]) -> DataFrame:
    """Return counts and date ranges for each year partition, including empty ones, and for quarantined facts."""
    stored = warehouse.facts.read(years).selectExpr(
        "string(year(date_)) AS partition_name", "station_id", "date_"
    )
    quarantined = warehouse.quarantined(FACTS.name, FACTS.columns).withColumn(
        "partition_name", lit(REJECTED)
    )
    stats = (
        stored.unionByName(quarantined.select(*stored.columns))
        .groupBy("partition_name")
        .agg(
            count("*").alias("n_facts"),
            count_distinct("station_id").alias("n_stations"),
            F.min("date_").alias("first_date"),
            F.max("date_").alias("last_date"),
        )
    )
    partitions = literal_frame(
        warehouse.spark,
        ([str(name)] for name in (*years, REJECTED)),
        {"partition_name": "string"},
    )
    return partitions.join(stats, "partition_name", "left").fillna(0)


class CompactFacts:
    """Fact table with integer surrogate keys in place of station IDs, KPI names and units."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.station_keys = warehouse.table(STATION_KEYS)
        self.kpi_keys = warehouse.table(KPI_KEYS)
        self.table = warehouse.table(COMPACT_FACTS)

    def store(self, facts: DataFrame) -> None:
        """Assign surrogate keys to new stations and KPIs, preserving existing keys, and rewrite the table."""
        run_concurrently(
            facts.sparkSession,
            partial(_extend_key_mapping, self.station_keys, "station_key", facts),
            partial(_extend_key_mapping, self.kpi_keys, "kpi_key", facts),
        )
        encoded = facts.join(broadcast_if_small(self.kpi_keys.read()), list(KPI))
        self.table.replace(
            encoded.join(broadcast_if_few_rows(self.station_keys.read()), "station_id"),
            rebalance=False,
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Add the natural key columns that correspond to each row's surrogate keys."""
        df = df.join(broadcast_if_small(self.kpi_keys.read()), "kpi_key")
        return df.join(self.station_keys.read(), "station_key")

    def series_totals(self) -> DataFrame:
        totals = (
            self.table.read()
            .groupBy("station_key", "kpi_key")
            .agg(count("*").alias("n_facts"), F.sum("data_value").alias("sum_value"))
        )
        return self.decode(totals).select(*SERIES, *totals.columns)


class CountryFacts:
    """Facts grouped by date, KPI and country, with station IDs and values stored as arrays."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.table = warehouse.table(COUNTRY_FACTS)

    def store(
        self,
        facts: DataFrame,
        stations: DataFrame,
        stations_per_part: int = STATIONS_PER_PART,
    ) -> None:
        """Rewrite the table, splitting each country into parts of about ``stations_per_part`` stations to limit row size."""
        facts = facts.filter(has_value())
        reporting_stations = with_country(
            facts.select("station_id").distinct(), stations
        )
        with_counts = with_group_aggregates(
            reporting_stations, ["country_id"], "station_id", n_members=group_count()
        )
        part_expr = f"int(pmod(hash(station_id), ceil(n_members / {stations_per_part}))) AS part"
        entries = expr(
            "sort_array(collect_list(struct(station_id, double(data_value) AS data_value))) AS entries"
        )
        with computed_once(
            with_counts.selectExpr("station_id", "country_id", part_expr)
        ) as parts:
            grouped = aggregate_sorted(
                facts.join(broadcast_if_few_rows(parts), "station_id"),
                COUNTRY_FACTS.key,
                entries,
            )
            self.table.replace(
                grouped.selectExpr(
                    *COUNTRY_FACTS.key,
                    "size(entries) AS n_stations",
                    "entries.station_id AS station_ids",
                    "entries.data_value AS data_values",
                )
            )

    def look_up(self, day: date, kpi: str, country: str) -> DataFrame:
        """Read one KPI and country from a single date partition, whose sort order enables Parquet data skipping."""
        return self.table.read([day]).filter(
            (col("common_kpi_name") == kpi) & (col("country_id") == country)
        )


def _extend_key_mapping(mapping: Table, number: str, facts: DataFrame) -> None:
    max_key = mapping.read().agg(F.max(number)).first()[0] or 0
    unmapped_keys = mapping.missing(facts.select(*mapping.spec.key).distinct())
    mapping.append(
        assign_surrogate_keys(unmapped_keys, number, above=max_key), rebalance=False
    )
