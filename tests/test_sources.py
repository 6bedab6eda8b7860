"""Tests for reading and writing source file formats. The malformed lines are synthetic."""

from __future__ import annotations

import os
from collections import Counter
from datetime import UTC, date, datetime
from random import Random

import pytest

from skyledger.operators.frames import text_columns
from skyledger.sources.day_folders import DayFolders
from skyledger.sources.delimited import Dialect, read_delimited, write_delimited
from skyledger.sources.fixed_width import STATION_LAYOUT, Layout
from skyledger.sources.ndjson import (
    parse_lines,
    select_valid_records,
    select_rejected_lines,
)
from skyledger.sources.releases import LocalMirror, read_releases
from skyledger.sources.year_files import YearFiles
from tests.builders import (
    BERLIN,
    SourceFolders,
    list_data_files,
    make_df,
    rows_of,
    make_station_line,
)

DAY = date(2021, 2, 1)


@pytest.mark.parametrize(
    "dialect",
    [Dialect(), Dialect(delimiter=";", quote="'", header=False, compression="gzip")],
    ids=["pipe", "gzip"],
)
def test_delimited_round_trip_preserves_values(spark, tmp_path, dialect):
    rng = Random(1)
    alphabet = "a\"'|;\\\n\r \tN#é\x00😀"
    values = [
        None,
        "",
        "\\N",
        *("".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(300)),
    ]
    rows = [
        (None, None, None),
        ("", "", ""),
        *(tuple(rng.choices(values, k=3)) for _ in range(2000)),
    ]
    columns = text_columns("abc")
    write_delimited(make_df(spark, rows, **columns), str(tmp_path / "out"), dialect)
    assert Counter(
        rows_of(read_delimited(spark, str(tmp_path / "out"), columns, dialect))
    ) == Counter(rows)


def test_delimited_reader_loads_plain_and_gzip_files_matching_pattern(spark, tmp_path):
    sources = SourceFolders(tmp_path)
    sources.write("in/a.csv", "x|y", '|""')
    sources.write("in/b.csv.gz", "x|y", '1|"a ""b"""')
    sources.write("in/readme.txt", "x|y", "not|data")
    df = read_delimited(
        spark, str(tmp_path / "in"), text_columns("xy"), file_pattern="*.csv*"
    )
    assert rows_of(df) == [(None, ""), ("1", 'a "b"')]


def test_fixed_width_fields_are_stripped_and_never_null(spark):
    lines = [make_station_line(BERLIN, '\tBERLIN "É"'), "", "GM1", "X" * 300]
    parsed_df = STATION_LAYOUT.cut(
        make_df(spark, ([line] for line in lines), line="string")
    )
    assert rows_of(
        parsed_df, "id", "latitude", "elevation", "name", "length(wmo_id)"
    ) == [
        ("", "", "", "", 0),
        (BERLIN, "52.4500", "51.0", 'BERLIN "É"', 5),
        ("GM1", "", "", "", 0),
        ("X" * 11, "X" * 9, "X" * 7, "X" * 31, 176),
    ]


@pytest.mark.parametrize(
    "starts", [{}, {"a": 3, "b": 1}, {"a": 0, "b": 0}, {"a": -1}, {"a": 255}]
)
def test_layout_rejects_invalid_offsets(starts):
    with pytest.raises(ValueError):
        Layout(starts)


@pytest.mark.parametrize(
    ("watermark", "expected"),
    [
        (date(2022, 6, 1), ["20220101", "20220601", "20230101", "20230601"]),
        (date(2023, 6, 1), ["20230601"]),
        (date(2023, 1, 1), [None, "20230101", "20230601"]),
    ],
)
def test_incremental_read_returns_full_past_years_and_new_run_year_records(
    spark, tmp_path, watermark, expected
):
    sources = SourceFolders(tmp_path)
    (tmp_path / "years/2021.csv.gz").write_bytes(b"reading this file would fail")
    sources.write("years/2022.csv.gz", "A,20220101,TMAX,1,,,,", "A,20220601,TMAX,1,,,,")
    sources.write(
        "years/2023.csv.gz",
        "A,20230101,TMAX,1,,,,",
        "A,20230601,TMAX,1,,,,",
        "A,,TMAX,1,,,,",
    )
    incremental_df = YearFiles(spark, str(tmp_path / "years")).records_since(
        watermark, date(2023, 7, 1)
    )
    assert [day for (day,) in rows_of(incremental_df, "date_")] == expected


@pytest.mark.parametrize("name", ["2021.csv.gz", "2021.csv.gz/part.gz"])
def test_malformed_year_file_lines_are_flagged_without_affecting_other_lines(
    spark, tmp_path, name
):
    # The malformed lines are synthetic.
    lines = [
        'A,1,"TMAX,5,,,,',
        'B,2,TMAX,"",,,,0700\r',
        "C,3",
        "D,4,TMAX, 7,,,,,extra",
        'E,5,T," 7,""\\",,,,',
        "",
    ]
    SourceFolders(tmp_path).write(f"years/{name}", *lines)
    parsed_df = YearFiles(spark, str(tmp_path / "years")).parsed([2021])
    assert rows_of(
        parsed_df, "raw_line", "reason", "id", "data_value", "observ_time"
    ) == [
        (None, None, "B", "", "0700"),
        (None, None, "E", ' 7,"\\', None),
        ("", "too_few_fields", None, None, None),
        (lines[0], "open_quote", None, None, None),
        (lines[2], "too_few_fields", None, None, None),
        (lines[3], "too_many_fields", None, None, None),
    ]


def test_ndjson_parser_requires_exactly_one_object_per_line(spark, tmp_path):
    valid = [
        "{}",
        ' {"value":1}\r',
        '{"date":"soon","value":1}',
        '{"value":1,"value":1}',
        '{"fault":"x"}',
    ]
    invalid = [
        "",
        " ",
        "null",
        "12",
        '""',
        "[{}]",
        "{}{}",
        "{},{}",
        "{} x",
        "{}]}",
        '{},"x":1',
        "{'value':1}",
    ]
    invalid += [
        '{"value":1',
        '{"value":1,}',
        '{"value":NaN}',
        '{"value":01}',
        '{"city":"a\\qb"}',
        '{"date":1,"x":}',
    ]
    SourceFolders(tmp_path).write(f"air/{DAY}/a.ndjson", *valid, *invalid)
    parsed_df = parse_lines(DayFolders(spark, str(tmp_path / "air")).lines([DAY]))
    assert sorted(
        line for (line,) in rows_of(select_rejected_lines(parsed_df), "line")
    ) == sorted(invalid)
    assert (
        rows_of(select_valid_records(parsed_df), "value", "date_utc")
        == [(None, None)] * 2 + [("1", None)] * 3
    )


def test_ndjson_parser_preserves_field_text(spark, tmp_path):
    line = (
        '{"value":1e-05,"mobile":false,"location":"a\\":1,\\u00e9","city":"","coordinates":null,'
        '"averagingPeriod":{"value" : 1.00 ,"unit":"hours"},"extra":[{"value":2}]}'
    )
    SourceFolders(tmp_path).write(f"air/{DAY}/a b+c.ndjson.gz", line)
    record = select_valid_records(
        parse_lines(DayFolders(spark, str(tmp_path / "air")).lines([DAY]))
    ).first()
    assert (record.folder_day, record.file_name) == (DAY, "a b+c.ndjson.gz")
    assert (record.value, record.averaging_value, record.mobile) == (
        "1e-05",
        "1.00",
        "false",
    )
    assert (record.location, record.city, record.country, record.latitude) == (
        'a":1,é',
        "",
        None,
        None,
    )


def test_local_mirror_refreshes_only_when_source_is_newer(spark, tmp_path):
    def publish(day: int, line: str) -> dict[str, str]:
        path = sources.write("countries.txt", line)
        os.utime(path, (0, datetime(2024, 1, day, tzinfo=UTC).timestamp()))
        return {"countries": str(path)}

    sources = SourceFolders(tmp_path)
    mirror = LocalMirror(spark, str(tmp_path / "copies"))
    assert mirror.refresh(publish(2, "first")) == ["countries"]
    files_before = list_data_files(mirror.path("countries"))
    assert mirror.refresh(publish(2, "same time")) == []
    assert list_data_files(mirror.path("countries")) == files_before
    assert mirror.refresh(publish(3, "later")) == ["countries"]
    assert rows_of(read_releases(spark, mirror.path("countries"))) == [
        ("later", datetime(2024, 1, 3))
    ]


def test_ndjson_parser_preserves_number_formatting(spark):
    rng = Random(4)
    numbers = {
        "-0",
        "0.0",
        "-0.0",
        "1.10",
        "1E3",
        "0.001",
        "0.0009",
        "9999999.5",
        "10000000.5",
        "9" * 30,
    }
    numbers |= {
        f"{rng.uniform(-1, 1) * 10 ** rng.randint(-4, 9):.{rng.randint(0, 12)}f}"
        for _ in range(3000)
    }
    rows = ((DAY, number, f'{{"value": {number}}}') for number in numbers)
    parsed_df = parse_lines(
        make_df(spark, rows, folder_day="date", file_name="string", line="string")
    )
    assert rows_of(parsed_df, "file_name", "value") == [
        (number, number) for number in sorted(numbers)
    ]
