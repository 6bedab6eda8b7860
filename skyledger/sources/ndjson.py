"""Parse and flatten air-quality NDJSON records into fifteen string columns."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    lit,
    regexp_replace,
    when,
)

from skyledger.operators.frames import text_columns
from skyledger.sources.day_folders import FILE_COLUMNS

# Maps each staging column to its source JSON path.
JSON_PATHS = {
    "date_utc": "date.utc",
    "date_local": "date.local",
    "parameter": "parameter",
    "value": "value",
    "unit": "unit",
    "location": "location",
    "city": "city",
    "country": "country",
    "latitude": "coordinates.latitude",
    "longitude": "coordinates.longitude",
    "source_name": "sourceName",
    "source_type": "sourceType",
    "mobile": "mobile",
    "averaging_unit": "averagingPeriod.unit",
    "averaging_value": "averagingPeriod.value",
}
FIELDS = tuple(JSON_PATHS)
COLUMNS = {**FILE_COLUMNS, **text_columns(FIELDS)}

_RECORD_SCHEMA = """
    date struct<utc string, local string>,
    parameter string, value string, unit string, location string, city string, country string,
    coordinates struct<latitude string, longitude string>,
    sourceName string, sourceType string, mobile string,
    averagingPeriod struct<unit string, value string>
"""
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_END_SENTINEL = uuid.uuid4().hex

_SPACE = r"[ \t\r]*+"
_ANY_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
# Integers and short decimals, whose formatting Spark's parser preserves.
_CANONICAL_NUMBER = r"0|-?[1-9]\d*+|-?(?!0\.000)\d{1,7}+\.(?:0|\d{1,8}+(?<!0))"
_NON_CANONICAL_NUMBER = (
    rf':(?<=[" \t\r]:){_SPACE}(?=[-\d])(?!(?:{_CANONICAL_NUMBER}){_SPACE}[,}}])'
)
# A quote directly after a letter closes a key; inside a string value it would be escaped with a backslash.
_NUMERIC_MEMBER = rf'"(?<=[a-z]"){_SPACE}:{_SPACE}({_ANY_NUMBER})(?={_SPACE}[,}}])'


def parse_lines(df: DataFrame) -> DataFrame:
    """Parse each line into file and record columns. Lines that are not JSON objects go in ``rejected_line``.

    Spark's parser ignores trailing content after the first value. To detect it, each line is wrapped in an
    array with a sentinel appended, which is the second element only if the line is exactly one JSON value.
    """
    suffix = f',{{"end_mark":"{_END_SENTINEL}"}}]}}'
    framed_df = df.withColumn(
        "framed", concat(lit('{"items":['), _preserve_number_text("line"), lit(suffix))
    )
    parsed_df = framed_df.withColumn(
        "parsed", _parse_framed_json(f"{_RECORD_SCHEMA}, end_mark string")
    )
    is_single_value = expr(f"get(parsed.items, 1).end_mark <=> '{_END_SENTINEL}'")
    # Type mismatches also mark a record as corrupt. Reparse without the data fields to isolate syntax errors.
    is_valid = (
        col("parsed.fault").isNull()
        | _parse_framed_json("end_mark string")["fault"].isNull()
    )
    record = when(is_single_value & is_valid, get("parsed.items", 0))
    # The explode blocks predicate pushdown, which would parse the line again for each downstream filter.
    return parsed_df.withColumn("record", explode(array(record))).selectExpr(
        *FILE_COLUMNS,
        *(f"record.{json_path} AS {name}" for name, json_path in JSON_PATHS.items()),
        "if(record IS NULL, line, NULL) AS rejected_line",
    )


def select_valid_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("rejected_line IS NULL").drop("rejected_line")


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("rejected_line IS NOT NULL").selectExpr(
        *FILE_COLUMNS, "rejected_line AS line", "'not_a_json_object' AS reason"
    )


def _preserve_number_text(column: str) -> Column:
    """Quote a line's numeric values if the parser would reformat any of them, such as 1e-05 or 27.90."""
    line = col(column)
    return when(
        line.rlike(_NON_CANONICAL_NUMBER),
        regexp_replace(line, _NUMERIC_MEMBER, '":"$1"'),
    ).otherwise(line)


def _parse_framed_json(item_schema: str) -> Column:
    return from_json(
        "framed", f"items array<struct<{item_schema}>>, fault string", _STRICT_JSON
    )
