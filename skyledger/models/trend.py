"""Fit a linear trend and annual seasonality to all sufficiently long temperature series at once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, cos, count, datediff, expr, lit, pi, sin

from skyledger.functions.measures import is_kpi, is_plausible_temperature

DAYS_PER_YEAR = 365.25


def fit_seasonal_trends(
    facts: DataFrame, origin: date = date(2021, 1, 1), min_observations: int = 365
) -> DataFrame:
    """Fit ``intercept + trend * t + a * sin(2 pi t) + b * cos(2 pi t)``, with t in years since ``origin``."""
    years = datediff("date_", lit(origin)) / DAYS_PER_YEAR
    angle = years * (2 * pi())
    regressors = {
        "trend_per_year": years,
        "sin_coef": sin(angle),
        "cos_coef": cos(angle),
    }
    temperatures = facts.filter(is_kpi("TMAX", "TMIN") & is_plausible_temperature())
    fits = fit_least_squares(
        temperatures,
        ["station_id", "common_kpi_name"],
        col("data_value").cast("double"),
        regressors,
    )
    return fits.filter(col("n_values") >= min_observations)


def fit_least_squares(
    df: DataFrame,
    group_cols: Sequence[str],
    target: Column,
    regressors: Mapping[str, Column],
) -> DataFrame:
    """Fit OLS per group, returning ``n_values``, ``intercept``, a coefficient named after each regressor, and ``rmse``.

    A single aggregation computes means and covariances, which can be merged across tasks. Gaussian
    elimination then solves each group's normal equations using column expressions. A regressor with
    no independent variance (constant or collinear) gets a coefficient of 0.
    """
    n = len(regressors)
    variables = [*regressors.values(), target]
    index_pairs = list(combinations_with_replacement(range(n + 1), 2))
    fits = (
        df.select(
            *group_cols,
            *(variable.alias(f"v{i}") for i, variable in enumerate(variables)),
        )
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_values"),
            *(expr(f"avg(v{i}) AS mean{i}") for i in range(n + 1)),
            *(expr(f"covar_pop(v{i}, v{j}) AS c{i}_{j}") for i, j in index_pairs),
        )
    )
    for pivot in range(n):
        eliminated = {
            f"c{i}_{j}": expr(
                f"c{i}_{j} - c{pivot}_{j} * coalesce(try_divide(c{pivot}_{i}, c{pivot}_{pivot}), 0)"
            )
            for i, j in index_pairs
            if i > pivot
        }
        fits = fits.withColumns(eliminated)
    coef_names = list(regressors)
    for i in reversed(range(n)):
        solved_terms = "".join(
            f" - c{i}_{j} * {coef_names[j]}" for j in range(i + 1, n)
        )
        fits = fits.withColumn(
            coef_names[i],
            expr(f"coalesce(try_divide(c{i}_{n}{solved_terms}, c{i}_{i}), 0)"),
        )
    mean_terms = " + ".join(f"{name} * mean{i}" for i, name in enumerate(coef_names))
    return fits.selectExpr(
        *group_cols,
        "n_values",
        f"mean{n} - ({mean_terms}) AS intercept",
        *coef_names,
        f"sqrt(greatest(c{n}_{n}, 0)) AS rmse",
    )
