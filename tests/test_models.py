"""Test the models against brute-force results on small inputs and for accuracy on held-out data."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from skyledger.model import STATIONS
from skyledger.models import fine_dust, imputation, normals, queries, trend, zones
from skyledger.sources.snapshot import Snapshot
from tests.builders import make_fact, make_facts_df, make_df, rows_of
from tests.comparison import assert_matches_sql
from tests.odd_snapshot import generate_edge_case_tables, write_snapshot


@pytest.fixture(scope="module")
def snapshot_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


def day(offset: int) -> str:
    return str(date(2021, 1, 1) + timedelta(days=offset))


def make_stations_df(spark, **positions):
    rows = (
        (name, "noaa", *position, None, None, None)
        for name, position in positions.items()
    )
    return make_df(spark, rows, **STATIONS.columns)


def test_sigma_clipping_iterates_until_convergence(spark):
    groups = {
        "equal": [0.1] * 7,
        "exactly three deviations": [0.1] * 9 + [0.7],
        "nested": [1, 2, 3] * 9 + [40, -999.9],
        "single": [5, None],
    }
    facts = (
        make_fact(day(i), value, name)
        for name, values in groups.items()
        for i, value in enumerate(values)
    )
    normals_df = normals.compute_clipped_normals(make_facts_df(spark, *facts))
    assert rows_of(
        normals_df,
        "station_id",
        "n_values",
        "n_kept",
        "n_rounds",
        "mean_value",
        "std_value",
    ) == [
        ("equal", 7, 7, 0, 0.1, 0.0),
        (
            "exactly three deviations",
            10,
            10,
            0,
            pytest.approx(0.16),
            pytest.approx(0.18),
        ),
        ("nested", 29, 27, 2, 2.0, pytest.approx(np.std([1, 2, 3]))),
        ("single", 1, 1, 0, 5.0, 0.0),
    ]


def test_seasonal_trend_matches_numpy_least_squares(spark):
    rng = Random(2)
    days = sorted(rng.sample(range(-300, 900), 400))
    t = np.array(days) / 365.25
    values = np.round(
        8 + 0.3 * t - 10 * np.cos(2 * np.pi * t) + [rng.gauss(0, 3) for _ in days], 1
    )
    design_matrix = np.column_stack(
        [np.ones_like(t), t, np.sin(2 * np.pi * t), np.cos(2 * np.pi * t)]
    )
    coefficients, (squared_error,), *_ = np.linalg.lstsq(design_matrix, values)

    facts = [
        make_fact(day(offset), value, "noisy")
        for offset, value in zip(days, values.tolist())
    ]
    facts += [
        make_fact(day(1000), -999.9, "noisy"),
        make_fact(day(1001), None, "noisy"),
    ]
    facts += [make_fact(day(offset), 4.2, "flat") for offset in range(365)]
    facts += [make_fact(day(offset), 1, "short") for offset in range(364)]
    flat, noisy = rows_of(
        trend.fit_seasonal_trends(make_facts_df(spark, *facts).repartition(3))
    )
    assert flat[2:] == pytest.approx([365, 4.2, 0, 0, 0, 0], abs=1e-9)
    assert noisy[2:] == pytest.approx(
        [400, *coefficients, np.sqrt(squared_error / 400)], abs=1e-9
    )


def test_zones_are_compact_and_stations_are_assigned_to_nearest_centroid(
    spark, snapshot_dir
):
    profiles = dict(
        rows_of(
            zones.build_temperature_profiles(
                Snapshot(spark, snapshot_dir)["climate_facts"]
            )
        )
    )
    zones_pdf = queries.station_climate_zones(spark, snapshot_dir).toPandas()
    points = np.array([profiles[station] for station in zones_pdf.station_id])
    centroids = np.array(
        [points[zones_pdf.zone == zone].mean(axis=0) for zone in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)

    assert sorted(zones_pdf.station_id) == sorted(profiles)
    assert (distances.argmin(axis=1) == zones_pdf.zone).all()
    assert zones_pdf.centre_distance.to_numpy() == pytest.approx(distances.min(axis=1))
    assert zones_pdf.annual_mean.to_numpy() == pytest.approx(points.mean(axis=1))
    assert (zones_pdf.centre_distance**2).sum() <= 0.35 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_each_distinct_profile_gets_own_zone_when_fewer_than_k(spark):
    temperatures = {"a": 1, "b": 1, "c": 20, "lacks December": 5}
    facts = (
        make_fact(
            f"2021-{month:02}-01",
            99 if (station, month) == ("lacks December", 12) else temperature,
            station,
        )
        for station, temperature in temperatures.items()
        for month in range(1, 13)
    )
    result = zones.cluster_climate_zones(
        zones.build_temperature_profiles(make_facts_df(spark, *facts))
    )
    assert rows_of(result.stations) == [
        ("a", 0, 1.0, 0.0),
        ("b", 0, 1.0, 0.0),
        ("c", 1, 20.0, 0.0),
    ]
    assert rows_of(result.profiles) == [(0, 2, [1.0] * 12), (1, 1, [20.0] * 12)]


def test_empty_zone_is_reseeded_with_farthest_profile(spark):
    rows = (
        (name, [temperature] * 12, 0)
        for name, temperature in zip("abcde", (0, 1, 2, 30, 30))
    )
    zones_df = make_df(
        spark, rows, station_id="string", profile="array<double>", zone="int"
    )
    assert [
        zone
        for _, zone in rows_of(
            zones.fill_empty_zones(zones_df, 2), "station_id", "zone"
        )
    ] == [0, 0, 0, 1, 1]


def test_imputation_uses_neighbours_or_falls_back_to_linear_interpolation(spark):
    series = {
        "gappy": {0: 10, 3: 13},
        "neighbour": {0: 0, 1: 5, 2: -4, 3: 3},
        "unknown": {0: 0, 4: 8},
    }
    facts = (
        make_fact(day(offset), value, name)
        for name, values in series.items()
        for offset, value in values.items()
    )
    stations_df = make_stations_df(spark, gappy=(52.5, 13.4), neighbour=(52.6, 13.5))
    imputed_df = imputation.impute_gaps(
        imputation.daily_maxima(make_facts_df(spark, *facts)), stations_df
    )
    assert rows_of(imputed_df, "station_id", "day(date_)", "estimate") == [
        ("gappy", 2, 15.0),
        ("gappy", 3, 6.0),
        ("unknown", 2, 2.0),
        ("unknown", 3, 4.0),
        ("unknown", 4, 6.0),
    ]


def test_imputation_beats_forward_fill_without_holdout_leakage(spark, snapshot_dir):
    snapshot = Snapshot(spark, snapshot_dir)
    maxima_df = imputation.daily_maxima(snapshot["climate_facts"])
    perturbed_df = maxima_df.withColumn(
        "value", when(imputation.is_held_out(), 55.0).otherwise(col("value"))
    )
    imputed_df = imputation.impute_with_holdout(maxima_df, snapshot["stations"])
    perturbed_imputed_df = imputation.impute_with_holdout(
        perturbed_df, snapshot["stations"]
    )

    metrics = imputation.evaluate_holdout(imputed_df).first()
    assert metrics.n_hidden >= 500
    assert metrics.model_error <= 0.75 * metrics.last_value_error
    estimates = [
        [row[-1] for row in rows_of(df, "station_id", "date_", "estimate")]
        for df in (imputed_df, perturbed_imputed_df)
    ]
    assert estimates[0] == pytest.approx(estimates[1])


def test_imputation_covers_all_missing_and_held_out_days(spark, tmp_path):
    missing_days_sql = """
        WITH days AS (
            SELECT station_id, date_, data_value::DOUBLE AS actual,
                   day(date_) = 1 + unicode(station_id[-1]) % 28 AS hidden
            FROM climate_facts WHERE common_kpi_name = 'TMAX' AND common_unit = '°C' AND data_value BETWEEN -90 AND 60
        )
        SELECT station_id, date_, hidden IS NOT NULL AS hidden, actual
        FROM (
            SELECT station_id, unnest(range(min(date_), max(date_), INTERVAL 1 DAY))::DATE AS date_
            FROM days WHERE NOT hidden GROUP BY station_id
        ) LEFT JOIN days USING (station_id, date_)
        WHERE days.hidden IS NOT FALSE
    """
    edge_case_dir = write_snapshot(tmp_path, generate_edge_case_tables())
    imputed_df = queries.temperature_gap_imputation(spark, edge_case_dir).where(
        "estimate BETWEEN -90 AND 60"
    )
    assert_matches_sql(imputed_df.drop("estimate"), edge_case_dir, missing_days_sql)


def test_forecast_beats_persistence_baseline(spark, snapshot_dir):
    pdf = queries.pm25_next_day_forecast(spark, snapshot_dir).toPandas()
    assert len(pdf) >= 1000 and pdf.date_.min() >= queries.BACKTEST_FROM
    assert np.isfinite(pdf.predicted).all() and (pdf.predicted >= 0).all()
    assert (pdf.predicted - pdf.actual).abs().mean() <= 0.95 * (
        pdf.previous_value - pdf.actual
    ).abs().mean()


def test_exceedance_model_meets_auc_and_brier_targets_and_reports_metrics(
    spark, snapshot_dir, tmp_path
):
    snapshot = Snapshot(spark, snapshot_dir)
    split = fine_dust.prepare_train_test_split(
        snapshot["climate_facts"], snapshot["stations"], queries.BACKTEST_FROM
    )
    predictions_df = fine_dust.backtest_exceedance(split, str(tmp_path / "model"))
    base_rate = fine_dust.exceedance_rate(split.learning)
    pdf = predictions_df.toPandas()
    pos_scores, neg_scores = (
        pdf.probability[pdf.exceeded == label].to_numpy() for label in (True, False)
    )
    auc = (pos_scores[:, None] > neg_scores).mean()
    brier_score, baseline_brier_score = (
        ((prob - pdf.exceeded) ** 2).mean() for prob in (pdf.probability, base_rate)
    )

    assert auc >= 0.85 and brier_score <= 0.8 * baseline_brier_score
    metrics = fine_dust.evaluate_exceedance(predictions_df, base_rate).first()
    assert tuple(metrics) == pytest.approx(
        (len(pdf), auc, brier_score, baseline_brier_score), abs=1e-3
    )
    assert (tmp_path / "model" / "metadata").exists()


def test_features_use_local_weather_without_target_leakage(spark):
    stations_df = make_stations_df(spark, dusty=(52.5, 13.4), gauge=(52.6, 13.5))

    def get_third_day_features(pm25_values: list, rain: float) -> list[float]:
        rows = [
            make_fact(day(offset), value, "dusty", "PM25", "openaq")
            for offset, value in enumerate(pm25_values)
        ]
        facts_df = make_facts_df(spark, *rows, make_fact(day(2), rain, "gauge", "PRCP"))
        split = fine_dust.prepare_train_test_split(
            facts_df, stations_df, date(2021, 1, 1)
        )
        return split.later.where(col("date_") == day(2)).first().inputs

    baseline_features = get_third_day_features([10, 20, 30, 40], rain=0)
    assert get_third_day_features([10, 20, 900, 1], rain=0) == baseline_features
    assert get_third_day_features([10, 20, 30, 40], rain=8) != baseline_features
