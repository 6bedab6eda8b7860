"""Forecast a station's next-day PM2.5 concentration and the probability that it exceeds the daily limit.

Concentrations vary multiplicatively, so both models are linear on a log scale. The features cover the
station's past concentrations, seasonality and local weather, of which precipitation matters most.
"""

from __future__ import annotations

import logging
import math
from datetime import date
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lag, lit, log1p, when

from skyledger.analytics.neighbours import WEATHER_COLUMNS, with_local_weather
from skyledger.functions.measures import is_kpi, is_plausible_temperature
from skyledger.storage.scratch import materialize

_log = logging.getLogger(__name__)

DAILY_LIMIT = 25
MAX_CONCENTRATION = 1000

_MAX_PRECIPITATION_MM = 1000
_RIDGE_REG_PARAM = 1e-4

# Feature expressions shared by both models. Nulls are filled with zero.
_FEATURES = {
    "yesterday": "log1p(previous_value)",
    "value_before": "log1p(coalesce(earlier_value, previous_value))",
    "usual_level": "usual_level",
    "season_sin": "sin(2 * pi() * dayofyear(date_) / 365.25D)",
    "season_cos": "cos(2 * pi() * dayofyear(date_) / 365.25D)",
    "weekend": "weekday(date_) >= 5",
    "weekend_yesterday": "weekday(previous_date) >= 5",
    "rain": "log1p(prcp_mm)",
    "is_wet": "prcp_mm > 0",
    "rain_unknown": "prcp_mm IS NULL",
    "rain_yesterday": "log1p(previous_prcp_mm)",
    "was_wet": "previous_prcp_mm > 0",
    "rain_yesterday_unknown": "previous_prcp_mm IS NULL",
    "day_warming": "tanh((tmax_c - previous_tmax_c) / 10D)",
    "night_warming": "tanh((tmin_c - previous_tmin_c) / 10D)",
}


class TrainTestSplit(NamedTuple):
    """Train (``learning``) and test (``later``) sets of days with a current and previous-day reading, split by date."""

    learning: DataFrame
    later: DataFrame


def prepare_train_test_split(
    facts: DataFrame, stations: DataFrame, split_date: date
) -> TrainTestSplit:
    """Build train and test sets with ``actual``, ``previous_value`` and ``features``, without look-ahead.

    Same-day observed weather is used as a proxy for a weather forecast.
    """
    value = col("data_value")
    concentrations = facts.filter(
        is_kpi("PM25") & value.between(0, MAX_CONCENTRATION)
    ).selectExpr("station_id", "date_", "double(data_value) AS actual")
    is_plausible = when(
        is_kpi("PRCP"), value.between(0, _MAX_PRECIPITATION_MM)
    ).otherwise(is_plausible_temperature())
    observations = with_local_weather(
        concentrations, facts.filter(is_plausible), stations
    )

    station_window = Window.partitionBy("station_id").orderBy("date_")
    lag_columns = {
        "previous_date": lag("date_").over(station_window),
        "previous_value": lag("actual").over(station_window),
        "earlier_value": lag("actual", 2).over(station_window),
        "usual_level": avg(log1p("actual")).over(
            station_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        **{
            f"previous_{name}": lag(name).over(station_window)
            for name in WEATHER_COLUMNS.values()
        },
    }
    # Store each feature in its own column: most have low cardinality, so Parquet encodes them in a few bits.
    feature_exprs = (
        f"coalesce(double({expr}), 0) AS {name}" for name, expr in _FEATURES.items()
    )
    features_df = materialize(
        observations.withColumns(lag_columns)
        .filter("previous_date = date_sub(date_, 1)")
        .selectExpr("station_id", "date_", "actual", "previous_value", *feature_exprs)
    )
    assembled_df = features_df.withColumn("inputs", array(*_FEATURES)).drop(*_FEATURES)
    dataset = assembled_df.withColumn("features", array_to_vector("inputs"))
    return TrainTestSplit(
        dataset.filter(col("date_") < split_date),
        dataset.filter(col("date_") >= split_date),
    )


def fit_forecast_model(train_df: DataFrame, model_path: str) -> None:
    """Fit a single-pass ridge regression on log concentration and save the model to a new directory."""
    regression = LinearRegression(regParam=_RIDGE_REG_PARAM, solver="normal")
    regression.fit(train_df.withColumn("label", log1p("actual"))).save(model_path)


def forecast(df: DataFrame, model_path: str) -> DataFrame:
    """Add the ``predicted`` concentration from the saved model."""
    concentration = F.expr(
        f"expm1(least(greatest(prediction, 0), {math.log1p(MAX_CONCENTRATION)}D))"
    )
    return (
        LinearRegressionModel.load(model_path)
        .transform(df)
        .withColumn("predicted", concentration)
    )


def backtest_forecast(split: TrainTestSplit, model_path: str) -> DataFrame:
    """Fit and forecast the test set, using the previous day's value if the training target is empty or constant."""
    if split.learning.selectExpr("min(actual) < max(actual)").first()[0]:
        fit_forecast_model(split.learning, model_path)
        forecasts = forecast(split.later, model_path)
    else:
        _log.warning(
            "the earlier cases do not vary, so no model is saved and yesterday's level is the forecast"
        )
        forecasts = split.later.withColumn("predicted", col("previous_value"))
    return forecasts.select(
        "station_id", "date_", "actual", "previous_value", "predicted"
    )


def evaluate_forecast(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and of a previous-day (persistence) baseline."""
    return forecasts.selectExpr(
        "count(*) AS n_cases",
        "avg(abs(predicted - actual)) AS model_error",
        "avg(abs(previous_value - actual)) AS previous_day_error",
    )


def fit_exceedance_model(train_df: DataFrame, model_path: str) -> None:
    """Fit a logistic regression for the exceedance probability and save the model to a new directory."""
    regression = LogisticRegression(regParam=_RIDGE_REG_PARAM, tol=1e-4, maxIter=50)
    regression.fit(
        train_df.withColumn("label", (col("actual") > DAILY_LIMIT).cast("double"))
    ).save(model_path)


def predict_exceedance(df: DataFrame, model_path: str) -> DataFrame:
    """Add the exceedance ``probability`` from the saved model."""
    predictions = LogisticRegressionModel.load(model_path).transform(df)
    return predictions.withColumn("probability", vector_to_array("probability")[1])


def exceedance_rate(df: DataFrame) -> float | None:
    return df.selectExpr(f"avg(double(actual > {DAILY_LIMIT}))").first()[0]


def backtest_exceedance(split: TrainTestSplit, model_path: str) -> DataFrame:
    """Fit the exceedance model and score the test set.

    If the training set is missing either class, fall back to odds that increase with the previous day's value.
    """
    if exceedance_rate(split.learning) not in (None, 0, 1):
        fit_exceedance_model(split.learning, model_path)
        predictions = predict_exceedance(split.later, model_path)
    else:
        _log.warning(
            "the earlier cases lack an outcome, so no model is saved and the odds follow yesterday's level"
        )
        odds = F.pow(col("previous_value") / DAILY_LIMIT, 4)
        predictions = split.later.withColumn("probability", odds / (odds + 1))
    return predictions.selectExpr(
        "station_id", "date_", f"actual > {DAILY_LIMIT} AS exceeded", "probability"
    )


def evaluate_exceedance(predictions: DataFrame, base_rate: float | None) -> DataFrame:
    """Compute ROC AUC and the Brier scores of the model and of a constant ``base_rate`` baseline."""
    labelled_df = predictions.withColumn("label", col("exceeded").cast("double"))
    auc = (
        None
        if labelled_df.isEmpty()
        else BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            labelled_df
        )
    )
    return labelled_df.agg(
        count("*").alias("n_cases"),
        lit(auc).alias("area_under_roc"),
        avg(F.pow(col("probability") - col("label"), 2)).alias("model_error"),
        avg(F.pow(lit(base_rate) - col("label"), 2)).alias("constant_error"),
    )
