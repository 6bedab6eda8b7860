"""Filter predicates for fact rows, and mean aggregates that are independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from skyledger.model import CELSIUS, DECIMAL, MICROGRAMS, MILLIMETRES

STANDARD_UNITS = {
    "TMAX": CELSIUS,
    "TMIN": CELSIUS,
    "PRCP": MILLIMETRES,
    "PM25": MICROGRAMS,
}

# No air temperature outside these bounds has been measured on Earth.
MIN_PLAUSIBLE_TEMP_C = -90
MAX_PLAUSIBLE_TEMP_C = 60


def has_value() -> Column:
    return expr("data_value IS NOT NULL")


def is_kpi(*names: str) -> Column:
    """Return true for rows that match one of the given KPIs and use its standard unit."""
    return expr(
        " OR ".join(
            f"(common_kpi_name = '{name}' AND common_unit = '{STANDARD_UNITS[name]}')"
            for name in names
        )
    )


def is_plausible_temperature() -> Column:
    return expr(f"data_value BETWEEN {MIN_PLAUSIBLE_TEMP_C} AND {MAX_PLAUSIBLE_TEMP_C}")


def decimal_mean(expression: str) -> Column:
    """Return the mean of a decimal expression, rounded once to the warehouse's ten decimal places."""
    return expr(
        f"CAST(try_divide(sum({expression}), count({expression})) AS {DECIMAL})"
    )


def double_mean(expression: str) -> Column:
    """Return the mean of a decimal expression as a double. The sum is exact, so row order has no effect."""
    return expr(f"try_divide(double(sum({expression})), count({expression}))")
