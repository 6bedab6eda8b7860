"""Domain and referential integrity checks for the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    struct,
    to_json,
    when,
)

from skyledger.model import (
    AIR,
    COUNTRIES,
    FACTS,
    INVENTORY,
    KPI,
    KPI_NAMES,
    STATIONS,
    WEATHER,
    TableSpec,
)
from skyledger.operators.frames import (
    broadcast_if_few_rows,
    broadcast_if_small,
    union_all,
)
from skyledger.storage.scratch import materialize
from skyledger.storage.warehouse import Warehouse


class _DomainRules(NamedTuple):
    """A table's rows, joined to the lookups its rules need, and each rule's violation condition."""

    spec: TableSpec
    rows: DataFrame
    broken_if: Mapping[str, Column]

    def violations(self) -> DataFrame:
        violated_rules = array_compact(
            array(
                *(when(condition, rule) for rule, condition in self.broken_if.items())
            )
        )
        invalid_df = self.rows.filter(greatest(lit(False), *self.broken_if.values()))
        return invalid_df.select(
            lit(self.spec.name).alias("table_name"),
            explode(violated_rules).alias("rule"),
            to_json(struct(*self.spec.key)).alias("row_key"),
        )


def check_domains(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    sources: Sequence[str] = (WEATHER, AIR),
) -> DataFrame:
    """Write the keys of invalid rows to ``domain_violations`` and return counts per table and rule."""
    all_rules = _build_domain_rules(tables, sources)
    violations = warehouse.publish(
        "domain_violations", union_all(rules.violations() for rules in all_rules)
    )
    violation_counts = violations.groupBy("table_name", "rule").agg(
        count("*").alias("n_violations")
    )
    row_counts = union_all(
        tables[spec.name]
        .agg(count("*").alias("n_rows"))
        .select(
            lit(spec.name).alias("table_name"),
            explode(lit(list(conditions))).alias("rule"),
            "n_rows",
        )
        for spec, _, conditions in all_rules
    )
    return row_counts.join(violation_counts, ["table_name", "rule"], "left").fillna(
        0, ["n_violations"]
    )


def _build_domain_rules(
    tables: Mapping[str, DataFrame], sources: Sequence[str]
) -> list[_DomainRules]:
    match_flag = lit(True)
    kpis = broadcast_if_small(
        tables[KPI_NAMES.name].select(*KPI, match_flag.alias("has_kpi")).distinct()
    )
    countries = broadcast_if_small(
        tables[COUNTRIES.name].select(*COUNTRIES.key, match_flag.alias("has_country"))
    )
    stations = tables[STATIONS.name].select(col("station_id").alias("linked_id"))

    source_rule = {"source": ~col("source").isin(*sources)}
    reference_rules = source_rule | {
        "kpi": isnull("has_kpi"),
        "station": isnotnull("is_unknown"),
    }
    station_rules = source_rule | {
        "latitude": expr("abs(latitude) > 90"),
        "longitude": expr("abs(longitude) > 180"),
        "country": expr("country_id IS NOT NULL AND has_country IS NULL"),
    }

    def build_reference_rules(spec: TableSpec, station_id: Column) -> _DomainRules:
        df = tables[spec.name].withColumn("linked_id", station_id)
        # Orphan IDs are few regardless of the station count, so broadcasting them avoids shuffling the full table.
        orphan_ids = materialize(
            df.select("linked_id").distinct().join(stations, "linked_id", "left_anti")
        )
        orphan_ids = broadcast_if_few_rows(
            orphan_ids.withColumn("is_unknown", match_flag)
        )
        return _DomainRules(
            spec,
            df.join(kpis, list(KPI), "left").join(orphan_ids, "linked_id", "left"),
            reference_rules,
        )

    return [
        build_reference_rules(FACTS, col("station_id")),
        build_reference_rules(
            INVENTORY, regexp_replace("station_id", f"^{WEATHER}", "")
        ),
        _DomainRules(
            STATIONS,
            tables[STATIONS.name].join(countries, list(COUNTRIES.key), "left"),
            station_rules,
        ),
        _DomainRules(COUNTRIES, tables[COUNTRIES.name], source_rule),
        _DomainRules(KPI_NAMES, tables[KPI_NAMES.name], source_rule),
    ]
