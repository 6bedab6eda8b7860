"""Row validation and rejection reasons for quarantined raw rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, when

MISSING_KEY = "missing_key"
BAD_DATE = "bad_date"
BAD_VALUE = "bad_value"
OUT_OF_RANGE = "out_of_range"

# Maps each rejection reason to the condition that valid rows must satisfy. Rules are checked
# in order, and a condition may only evaluate to null if an earlier rule has already failed.
ValidationRules = Mapping[str, Column]


def first_failure_reason(rules: ValidationRules) -> Column:
    """Return the rejection reason for the first rule that a row fails, or null if it is valid."""
    return coalesce(*(when(~condition, reason) for reason, condition in rules.items()))


def filter_valid_rows(df: DataFrame, rules: ValidationRules) -> DataFrame:
    return df.filter(reduce(and_, rules.values()))


def rejected(df: DataFrame, rules: ValidationRules) -> DataFrame:
    """Return the invalid rows with their original values and a ``reason`` column."""
    return df.withColumn("reason", first_failure_reason(rules)).filter(
        "reason IS NOT NULL"
    )
