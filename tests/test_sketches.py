"""Tests comparing sketch estimates with exact results, on inputs large enough to force approximation."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from skyledger.analytics import sketches
from tests.builders import rows_of

KPI_EXPRS = ("'PM25' AS common_kpi_name", "'ppm' AS common_unit")


def test_distinct_station_sketches_merge_across_months(spark):
    facts_df = spark.range(300_002).selectExpr(
        "if(id % 100000 = 0, '', string(id % 100000 + id DIV 100000 * 50000)) AS station_id",
        "'openaq' AS source",
        "add_months(DATE'2022-11-15', int(id DIV 100000)) AS date_",
        *KPI_EXPRS,
        "if(id = 300001, NULL, 1) AS data_value",
    )
    estimates_df = sketches.estimate_reporting_stations(
        sketches.monthly_station_sketches(facts_df)
    )
    exact_counts = [
        ("2022", 200_000, 150_000),
        ("2022-11", 100_000, 100_000),
        ("2022-12", 100_000, 100_000),
        ("2023", 100_001, 100_000),
        ("2023-01", 100_000, 100_000),
        ("2023-02", 1, 1),
        ("ALL", 300_001, 200_000),
    ]
    assert rows_of(estimates_df, "period", "n_values", "approx_stations") == [
        (period, n_values, pytest.approx(n_stations, rel=0.05))
        for period, n_values, n_stations in exact_counts
    ]


def test_quantiles_stay_within_rank_error_bound(spark):
    readings_df = spark.range(0, 300_000, 1, 16).selectExpr(
        "if(id = 1, 'alone', if(id % 3 = 0, 'ties', 'skewed')) AS country",
        *KPI_EXPRS,
        "CAST(CASE WHEN id % 50 = 0 THEN -999 WHEN id % 3 = 0 THEN id % 7 ELSE exp(hash(id) / 3e8) END"
        " AS decimal(28,10)) AS value",
    )
    valid_pdf = (
        readings_df.where("value >= 0")
        .selectExpr("country", "double(value) AS value")
        .toPandas()
    )
    quantile_rows = sketches.estimate_pollution_quantiles(readings_df).collect()
    assert len(quantile_rows) == 3
    for row in quantile_rows:
        country_values = valid_pdf.value[valid_pdf.country == row.country].to_numpy()
        assert row.n_readings == len(country_values)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.98, row.p98)):
            assert (country_values < estimate).sum() <= np.ceil(
                (quantile + 0.005) * len(country_values)
            )
            assert (country_values <= estimate).sum() >= np.floor(
                (quantile - 0.005) * len(country_values)
            )


def test_finds_heavy_hitter_stations_in_long_tail_distribution(spark):
    raw_df = spark.range(0, 400_000, 1, 16).selectExpr(
        """CASE WHEN id % 1000 < 333 THEN 'fleet' WHEN id % 1000 < 343 THEN 'busy' WHEN id % 1000 < 347 THEN 'modest'
                WHEN id % 1000 = 347 THEN ' ' ELSE string(id) END AS location""",
        "CAST(NULL AS string) AS city",
        "'DE' AS country",
    )
    total = 399_600
    expected = [
        (
            hashlib.md5(f"{name}NoneDE".encode()).hexdigest() + "DE",
            pytest.approx(n_rows, abs=0.005 * total),
            total,
        )
        for name, n_rows in (("fleet", 133_200), ("busy", 4_000))
    ]
    assert rows_of(sketches.find_busiest_stations(raw_df)) == sorted(
        expected, key=lambda row: row[0]
    )
