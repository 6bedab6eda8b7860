from __future__ import annotations

import pytest

from skyledger.config import Expectation
from skyledger.errors import DataQualityError
from skyledger.quality.completeness import compare_counts
from skyledger.quality.constraints import (
    check_widths,
    constraint_report,
    verify_warehouse,
)
from skyledger.quality.expectations import (
    evaluate,
    expect_no_missing_key,
    expect_not_empty,
    run_quality_gate,
)
from tests.builders import make_fact, make_facts_df, make_df, rows_of


def test_expectations_support_equality_and_inequality(spark):
    expectations = [
        Expectation("numbers", "equal", "count(*)", 2),
        Expectation("numbers", "not equal", "count(*)", 0),
        Expectation("numbers", "forbidden", "count(*)", 2, must_equal=False),
        Expectation("numbers", "not forbidden", "count(*)", 0, must_equal=False),
        Expectation("numbers", "null", "max(id) FILTER (WHERE false)"),
    ]
    passed = dict(
        rows_of(
            evaluate({"numbers": spark.range(2)}, expectations), "check_name", "passed"
        )
    )
    assert passed == {
        "equal": True,
        "not equal": False,
        "forbidden": False,
        "not forbidden": True,
        "null": False,
    }


def test_strict_quality_gate_writes_full_report_before_raising(spark, strict_warehouse):
    tables = {"delivery": make_df(spark, [["a"], [" "]], id="string")}
    with pytest.raises(
        DataQualityError,
        match="table_name=delivery, check_name=missing_key, observed=1",
    ):
        run_quality_gate(
            strict_warehouse,
            tables,
            [expect_no_missing_key("delivery", "id"), expect_not_empty("delivery")],
        )
    assert spark.read.parquet(f"{strict_warehouse.root}/quality_report").count() == 2


def test_width_check_counts_code_points_and_raises_in_strict_mode(spark):
    tables = {"codes": make_df(spark, [["😀é"], [None]], code="string")}
    assert rows_of(check_widths(tables, {"codes": {"code": 2}}, strict=True)) == [
        ("codes", "code", 2, 1, 0, 2, True)
    ]
    with pytest.raises(DataQualityError, match="field_name=code"):
        check_widths(tables, {"codes": {"code": 1}}, strict=True)


def test_completeness_check_reports_files_missing_from_either_side(spark):
    lines_df, staged_df = (
        make_df(spark, ([name] for name in names), file="string")
        for names in ("aab", "aac")
    )
    assert rows_of(compare_counts(lines_df, staged_df, ["file"])) == [
        ("a", 2, 2, 0, True),
        ("b", 1, 0, 1, False),
        ("c", 0, 1, -1, False),
    ]


def test_constraint_report_counts_violations_by_type(spark, warehouse):
    rows = [
        ("GM", "A", "noaa"),
        ("GM", "B", "noaa"),
        ("GM", "C", "noaa"),
        (None, "D", "noaa"),
        ("GER", None, None),
    ]
    spec = warehouse.countries.spec
    observed = dict(
        rows_of(
            constraint_report(spec, make_df(spark, rows, **spec.columns)),
            "check_name",
            "observed",
        )
    )
    assert observed == {"required_columns": 2, "unique_key": 1, "text_widths": 1}


def test_verification_rechecks_modified_year_partition(spark, warehouse):
    warehouse.facts.append(make_facts_df(spark, make_fact("2021-01-01", 1)))
    verify_warehouse(warehouse)
    warehouse.facts.append(make_facts_df(spark, make_fact("2021-01-01", 1)))
    with pytest.raises(DataQualityError, match="unique_key"):
        verify_warehouse(warehouse)
