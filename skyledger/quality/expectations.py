"""Evaluate data quality expectations and handle failures."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, expr, inline, lit, struct

from skyledger.config import Expectation
from skyledger.errors import DataQualityError
from skyledger.feeds.rejects import MISSING_KEY, ValidationRules
from skyledger.functions.text import is_blank
from skyledger.operators.frames import union_all
from skyledger.storage.warehouse import Warehouse

_log = logging.getLogger(__name__)

_MAX_FAILURES_IN_MESSAGE = 25


def expect_no_missing_key(table_name: str, key: str) -> Expectation:
    return Expectation(table_name, MISSING_KEY, count_if(is_blank(key)))


def expect_not_empty(table_name: str) -> Expectation:
    return Expectation(table_name, "row_count", "count(*)", must_equal=False)


def evaluate(
    tables: Mapping[str, DataFrame],
    expectations: Sequence[Expectation],
    per: Sequence[str] = (),
) -> DataFrame:
    """Return one result row per expectation and ``per`` group, scanning each table once."""
    results_by_table: dict[str, list[Column]] = {}
    for expectation in expectations:
        results_by_table.setdefault(expectation.table_name, []).append(
            _expectation_result(expectation)
        )
    return union_all(
        tables[name]
        .groupBy(*per)
        .agg(array(*columns).alias("outcomes"))
        .select(*per, inline("outcomes"))
        for name, columns in results_by_table.items()
    )


def enforce(
    report: DataFrame, check_name: str, strict: bool, passed: str = "passed"
) -> None:
    """If the report contains failures, raise in strict mode and log a warning otherwise."""
    failures = report.filter(~col(passed)).drop(passed).take(_MAX_FAILURES_IN_MESSAGE)
    if failures:
        details = "; ".join(
            ", ".join(f"{name}={value}" for name, value in row.asDict().items())
            for row in failures
        )
        raise_or_warn(f"{check_name} failed: {details}", strict)


def raise_or_warn(message: str, strict: bool) -> None:
    """Raise in strict mode, and log a warning otherwise."""
    if strict:
        raise DataQualityError(message)
    _log.warning(message)


def check_delivery(
    name: str,
    rows: DataFrame,
    requirements: ValidationRules,
    strict: bool,
    configured: Sequence[Expectation] = (),
    per: Sequence[str] = (),
) -> None:
    """Validate a delivery before loading: check for blank keys and evaluate its ``configured`` expectations.

    Strict mode also fails on malformed rows that would otherwise be quarantined.
    """
    reasons = requirements if strict else [MISSING_KEY]
    expectations = [
        Expectation(name, reason, count_if(~requirements[reason])) for reason in reasons
    ]
    expectations += [
        expectation for expectation in configured if expectation.table_name == name
    ]
    enforce(evaluate({name: rows}, expectations, per), "delivery check", strict)


def run_quality_gate(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    expectations: Sequence[Expectation],
) -> DataFrame:
    """Write the full report to ``quality_report``, then raise on failures in strict mode."""
    report = warehouse.publish("quality_report", evaluate(tables, expectations))
    enforce(report, "quality gate", warehouse.strict)
    return report


def _expectation_result(expectation: Expectation) -> Column:
    measure = expectation.measure
    observed = (expr(measure) if isinstance(measure, str) else measure).cast("bigint")
    return struct(
        lit(expectation.table_name).alias("table_name"),
        lit(expectation.check_name).alias("check_name"),
        observed.alias("observed"),
        lit(expectation.must_equal).alias("must_equal"),
        (observed.eqNullSafe(expectation.value) == expectation.must_equal).alias(
            "passed"
        ),
    )
