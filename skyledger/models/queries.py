"""Entry points that fit each model on a snapshot directory."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import fine_dust, imputation, normals, trend, zones
from skyledger.sandbox import Sandbox
from skyledger.sources.snapshot import Snapshot
from skyledger.storage.warehouse import Warehouse

_log = logging.getLogger(__name__)

BACKTEST_FROM = date(2023, 10, 1)


def temperature_outlier_clipping(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute temperature normals per station and calendar month, with outliers removed."""
    return normals.compute_clipped_normals(
        Snapshot(spark, snapshot_dir)["climate_facts"]
    )


def temperature_seasonal_trend(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Fit a linear trend and annual seasonality to every temperature series with at least a year of values."""
    return trend.fit_seasonal_trends(Snapshot(spark, snapshot_dir)["climate_facts"])


def station_climate_zones(
    spark: SparkSession, snapshot_dir: str, keep_in: Warehouse | None = None
) -> DataFrame:
    """Assign a climate zone to every station that has temperatures for all twelve calendar months."""
    sandbox = Sandbox(spark, snapshot_dir, keep_in=keep_in)
    climate_zones = zones.cluster_climate_zones(
        zones.build_temperature_profiles(sandbox.snapshot["climate_facts"])
    )
    sandbox.warehouse.publish("climate_zone_profiles", climate_zones.profiles)
    return climate_zones.stations


def temperature_gap_imputation(
    spark: SparkSession, snapshot_dir: str, keep_in: Warehouse | None = None
) -> DataFrame:
    """Impute missing daily maxima, including observed days held out to measure the error."""
    sandbox = Sandbox(spark, snapshot_dir, keep_in=keep_in)
    warehouse = sandbox.warehouse
    observations = imputation.daily_maxima(sandbox.snapshot["climate_facts"])
    imputed_df = warehouse.publish(
        "filled_maxima",
        imputation.impute_with_holdout(observations, sandbox.snapshot["stations"]),
    )
    _record_model_metrics(
        warehouse, "gap_imputation", imputation.evaluate_holdout(imputed_df)
    )
    return imputed_df.drop("last_value")


def pm25_next_day_forecast(
    spark: SparkSession,
    snapshot_dir: str,
    split_date: date = BACKTEST_FROM,
    keep_in: Warehouse | None = None,
) -> DataFrame:
    """Forecast daily PM2.5 from ``split_date`` onwards, using a model trained on earlier days."""
    sandbox = Sandbox(spark, snapshot_dir, keep_in=keep_in)
    warehouse = sandbox.warehouse
    split = fine_dust.prepare_train_test_split(
        sandbox.snapshot["climate_facts"], sandbox.snapshot["stations"], split_date
    )
    folder = _new_model_folder(warehouse, "fine_dust_level", split_date)
    forecasts = fine_dust.backtest_forecast(split, folder)
    _record_model_metrics(
        warehouse, "fine_dust_level", fine_dust.evaluate_forecast(forecasts), folder
    )
    return forecasts


def pm25_exceedance_classifier(
    spark: SparkSession,
    snapshot_dir: str,
    split_date: date = BACKTEST_FROM,
    keep_in: Warehouse | None = None,
) -> DataFrame:
    """Predict daily PM2.5 exceedance probabilities from ``split_date`` onwards, using a model trained on earlier days."""
    sandbox = Sandbox(spark, snapshot_dir, keep_in=keep_in)
    warehouse = sandbox.warehouse
    split = fine_dust.prepare_train_test_split(
        sandbox.snapshot["climate_facts"], sandbox.snapshot["stations"], split_date
    )
    folder = _new_model_folder(warehouse, "fine_dust_warning", split_date)
    predictions = fine_dust.backtest_exceedance(split, folder)
    metrics_df = fine_dust.evaluate_exceedance(
        predictions, fine_dust.exceedance_rate(split.learning)
    )
    _record_model_metrics(warehouse, "fine_dust_warning", metrics_df, folder)
    return predictions


def _new_model_folder(warehouse: Warehouse, model_name: str, split_date: date) -> str:
    return (
        warehouse.files.new_folder(
            f"{warehouse.root}/models/{model_name}", str(split_date)
        ).path
        + "/model"
    )


def _record_model_metrics(
    warehouse: Warehouse,
    model_name: str,
    metrics_df: DataFrame,
    folder: str | None = None,
) -> None:
    """Record metrics in the journal and, if a model was saved, point ``models/<model_name>`` to its folder."""
    if folder and warehouse.files.exists(folder):
        warehouse.journal.put(f"models/{model_name}", folder)
    metrics = metrics_df.first().asDict()
    warehouse.journal.put(f"model_quality/{model_name}", metrics)
    _log.info("quality of %s: %s", model_name, metrics)
