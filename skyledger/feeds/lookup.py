"""Map source-specific measures to the common KPIs and units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from skyledger.model import KPI
from skyledger.operators.frames import broadcast_if_small


def map_kpis(
    df: DataFrame,
    kpi_names: DataFrame,
    source: str,
    name_col: str,
    unit_col: str | None = None,
) -> DataFrame:
    """Inner join the KPI lookup to add the common KPI and unit for every match, dropping unmapped rows.

    ``name_col`` and ``unit_col`` are the columns that hold the source's original KPI name and unit.
    """
    join_keys = _get_join_key_mapping(name_col, unit_col)
    return df.join(
        broadcast_if_small(_build_kpi_lookup(kpi_names, source, join_keys)),
        list(join_keys.values()),
    )


def with_is_mapped(
    df: DataFrame,
    kpi_names: DataFrame,
    source: str,
    name_col: str,
    unit_col: str | None = None,
) -> DataFrame:
    """Add a boolean ``is_mapped`` column without dropping or duplicating rows."""
    join_keys = _get_join_key_mapping(name_col, unit_col)
    mapped_keys = (
        _build_kpi_lookup(kpi_names, source, join_keys)
        .select(*join_keys.values())
        .distinct()
        .withColumn("is_mapped", lit(True))
    )
    joined = df.join(broadcast_if_small(mapped_keys), list(join_keys.values()), "left")
    return joined.withColumn("is_mapped", col("is_mapped").isNotNull())


def _get_join_key_mapping(name_col: str, unit_col: str | None) -> dict[str, str]:
    return {"orig_kpi_name": name_col} | ({"orig_unit": unit_col} if unit_col else {})


def _build_kpi_lookup(
    kpi_names: DataFrame, source: str, join_keys: dict[str, str]
) -> DataFrame:
    value_cols = [name for name in kpi_names.columns if name in (*KPI, "divisor")]
    return (
        kpi_names.filter(col("source") == source)
        .select(*join_keys, *value_cols)
        .withColumnsRenamed(join_keys)
    )
