"""Warehouse directory holding the star schema, derived tables, quarantine tables and progress journal."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, lit, when

from skyledger import model
from skyledger.model import KpiMapping, Partitioning, TableSpec, partition_by_column
from skyledger.operators.frames import to_ddl
from skyledger.session import run_concurrently
from skyledger.storage.files import FileSystemClient
from skyledger.storage.journal import Journal
from skyledger.storage.table import DailyTable, Partitions, Table

_DELIVERY_PARTITIONING = partition_by_column("delivery", "string")
_KPI_DIVISORS_NAME = "kpi_divisors"


class Warehouse:
    """Provides access to the tables under ``root``. ``strict`` mode rejects deliveries that fail validation."""

    def __init__(self, spark: SparkSession, root: str, strict: bool = False) -> None:
        self.spark = spark
        self.root = root
        self.strict = strict
        self.files = FileSystemClient(spark)
        self.journal = Journal(self.files, f"{root}/_journal")
        self.facts = self.daily_table(model.FACTS)
        self.stations = self.table(model.STATIONS)
        self.inventory = self.table(model.INVENTORY)
        self.countries = self.table(model.COUNTRIES)
        self.kpi_names = self.table(model.KPI_NAMES)
        self.datamart = self.table(model.MONTHLY_DATAMART)

    @property
    def dimensions(self) -> tuple[Table, ...]:
        return self.stations, self.inventory, self.countries, self.kpi_names

    @property
    def star_schema(self) -> tuple[Table, ...]:
        return self.facts, *self.dimensions

    def table(self, spec: TableSpec) -> Table:
        return Table(
            self.spark, self.files, self.root, spec, enforce_widths=self.strict
        )

    def daily_table(self, spec: TableSpec) -> DailyTable:
        return DailyTable(
            self.spark, self.files, self.root, spec, enforce_widths=self.strict
        )

    def create(self, years: Collection[int] = ()) -> None:
        """Create any missing star schema tables. Fact partitions outside ``years`` are created on first write."""
        run_concurrently(
            self.spark,
            partial(self.facts.create, years),
            *(table.create for table in self.dimensions),
        )

    def lookup(self) -> DataFrame:
        """Return ``kpi_names`` with a ``divisor`` column, which is null for mappings without a configured divisor."""
        divisor = lit(None).cast("int")
        for *key, configured_divisor in self.journal.get(_KPI_DIVISORS_NAME, []):
            divisor = when(
                array(*model.KPI_NAMES.key) == lit(key), configured_divisor
            ).otherwise(divisor)
        return self.kpi_names.read().withColumn("divisor", divisor)

    def set_divisor(self, mapping: KpiMapping, divisor: int) -> None:
        key = [mapping.orig_kpi_name, mapping.orig_unit, mapping.source]
        other_entries = [
            entry
            for entry in self.journal.get(_KPI_DIVISORS_NAME, [])
            if entry[:-1] != key
        ]
        self.journal.put(_KPI_DIVISORS_NAME, [*other_entries, [*key, divisor]])

    def publish(
        self, name: str, df: DataFrame, partitioning: Partitioning | None = None
    ) -> DataFrame:
        """Overwrite a derived table and return its contents as read back from storage."""
        table = self.table(TableSpec(name, dict(df.dtypes), partitioning=partitioning))
        table.replace(df, rebalance=partitioning is not None)
        return table.read()

    def quarantine(
        self,
        feed: str,
        rejected_df: DataFrame,
        delivery: Column,
        loaded: Partitions = (),
    ) -> None:
        """Write rejected rows, which include a ``reason`` column, to a quarantine table partitioned by delivery.

        Each delivery's partition is overwritten, so restarts do not create duplicates.
        Partitions listed in ``loaded`` are cleared if their delivery no longer has any rejected rows.
        """
        df = rejected_df.withColumn(
            _DELIVERY_PARTITIONING.column, delivery.cast("string")
        )
        spec = TableSpec(
            f"quarantine/{feed}", dict(df.dtypes), partitioning=_DELIVERY_PARTITIONING
        )
        self.table(spec).overwrite(df, loaded)

    def quarantined(
        self, feed: str, columns: dict[str, str] | None = None
    ) -> DataFrame:
        """Read a feed's quarantined rows with the given raw columns plus ``reason`` and ``delivery``."""
        schema = {
            **(columns or {}),
            "reason": "string",
            _DELIVERY_PARTITIONING.column: "string",
        }
        return self.table(
            TableSpec(f"quarantine/{feed}", schema, partitioning=_DELIVERY_PARTITIONING)
        ).read()

    def register_views(self) -> None:
        """Register the star schema tables and the datamart as temporary views for ``spark.sql``."""
        for table in (*self.star_schema, self.datamart):
            table.read().createOrReplaceTempView(table.spec.name)

    def register_in_catalog(self, database: str) -> None:
        """Expose the star schema and datamart to other applications as external tables in an existing database.

        Rerun this at the start of each year so that the catalog picks up the new partition.
        """
        for table in (*self.star_schema, self.datamart):
            name = f"{database}.{table.spec.name}"
            partitioning = table.spec.partitioning
            partition_clause = (
                f"PARTITIONED BY ({partitioning.column} {partitioning.data_type})"
                if partitioning
                else ""
            )
            table.create()
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER({{name}}) ({to_ddl(table.spec.columns)})"
                f" USING parquet {partition_clause} LOCATION {{path}}",
                path=table.path,
                name=name,
            )
            if partitioning:
                self.spark.catalog.recoverPartitions(name)
