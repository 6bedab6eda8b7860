"""Generate a small snapshot of edge-case rows. All locations, values and corrupted lines are synthetic."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from skyledger.model import MICROGRAMS, STANDARD_MAPPINGS
from skyledger.sources.ndjson import JSON_PATHS
from skyledger.sources.snapshot import TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(28,10)": pa.decimal128(28, 10),
}
_EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t",
    "\\N",
    '"',
    'a "b", c|d',
    "two\nlines",
    "cr\rlf\r\n",
    "#note",
    "ü😀",
    "None",
]
_EDGE_CASE_TEXTS += ["x" * 300]
_EDGE_CASE_NUMBERS = [
    None,
    "",
    "NaN",
    "12,5",
    " 17 ",
    "1e-05",
    "1E3",
    "-0.5",
    "-999",
    "0",
    "1e30",
    "T",
    "50.0",
    "٣",
    "1_000",
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2023-02-29T10:00:00Z",
    "2023-12-28",
    "2023-12-28T24:00",
    "2023-12-28 08:00",
    "2023-1-5T08:00",
]
_OUTLIER_TIMESTAMPS = [
    "0001-01-01T00:00:00.000Z",
    "2021-01-31T23:00:00.000Z",
    "2024-12-31T23:30:00.000Z",
    "2031-01-01T00:00",
]
_POSITIONS = [
    ("52.5", "13.4"),
    ("52.5", "13.41"),
    ("52.5", "13.39"),
    ("52.5", "13.4"),
    ("52.51", "13.42"),
    ("-0.5", "179.999"),
    ("-0.5", "-179.999"),
    ("-0.5", "180"),
    ("90", "10"),
    ("89.999", "-170"),
    ("91", "13.4"),
    (None, "13.4"),
]
_WEATHER_IDS = [f"{country}{i:09}" for i, country in enumerate(["GM"] * 5 + ["FJ"] * 7)]
_RELEASES = [
    datetime(2023, 6, 5, 9),
    datetime(2024, 1, 1),
    datetime(2024, 1, 8, 3, 45, 0, 123456),
]
_FILE_NAMES = ["001", "_a b+c%20.ndjson.gz", "part=1:2.ndjson"]


def write_snapshot(folder: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write the given rows, in declared column order, and leave all other tables empty."""
    for name, columns in TABLES.items():
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in columns.items()]
        )
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, ())]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = Random(seed)
    return {
        "kpi_names": [
            *STANDARD_MAPPINGS[:-1],
            ("TMAX", "1/10°F", "TMAX", "°F", "noaa", None),
            ("pm25", "ug/m3", "PM25", MICROGRAMS, "openaq", None),
            ("TAVG", "K", "TAVG", "a very long unit", "elsewhere", ""),
        ],
        "countries": [
            ("GM", "Germany", "noaa"),
            ("GM", "Gambia", "openaq"),
            ("FJ", None, "noaa"),
            ("XYZ", "", ""),
        ],
        "stations": list(_generate_stations(rng)),
        "station_inventory": [
            ("noaaGM000000000", "noaa", "TMAX", "°C", 2020, 2025),
            ("noaaGM000000001", "noaa", "TMAX", "°C", None, 2023),
            ("noaaGM000000001", "noaa", "PRCP", "mm", 2023, 2022),
            ("noaanoaaGM000000002", "noaa", "WIND", "m/s", 1990, 2000),
            ("air0", "other", "PM25", MICROGRAMS, None, None),
        ],
        "climate_facts": list(_generate_facts(rng)),
        "weather_raw": list(_generate_weather_records(rng)),
        "air_raw": [
            (day, file_name, *record.values())
            for day, file_name, record in _generate_air_records(
                rng, date(2023, 12, 29), 5
            )
        ],
        "air_lines": _add_row_numbers(_generate_air_lines(rng)),
        "station_lines": _add_row_numbers(_generate_station_lines(rng)),
        "inventory_lines": _add_row_numbers(_generate_inventory_lines(rng)),
        "country_lines": _add_row_numbers(
            (release, line)
            for release in _RELEASES[:2]
            for line in [
                "",
                "   Nowhere",
                "GM Deutschland",
                "gm\tlower",
                "ZZ",
                f"CI Côte {release:%m}",
                "CI B",
                "ABCD",
            ]
        ),
    }


def _add_row_numbers(rows: Iterator[tuple]) -> list[tuple]:
    return [(row_number, *row) for row_number, row in enumerate(rows)]


def _maybe_inject_edge_case(
    rng: Random, default: object, edge_cases: Sequence, probability: float = 0.04
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _to_decimal(value: object) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def _generate_stations(rng: Random) -> Iterator[tuple]:
    for i, (station_id, position) in enumerate(zip(_WEATHER_IDS, _POSITIONS)):
        coordinates = tuple(map(_to_decimal, position))
        elevation = _to_decimal(None if i == 3 else "-999.9" if i == 0 else i * 10)
        yield station_id, "noaa", *coordinates, elevation, (
            None if i == 7 else station_id[:2]
        ), _EDGE_CASE_TEXTS[i + 1]
        country = rng.choice(["DE", "GM", None])
        yield f"air{i}", "openaq", *coordinates, _to_decimal(
            rng.choice([None, "-99999.9", "-99999.9", 5])
        ), country, ""


def _generate_facts(rng: Random) -> Iterator[tuple]:
    weather_kpis = [
        ("TMAX", "°C"),
        ("TMIN", "°C"),
        ("PRCP", "mm"),
        ("TMAX", "°F"),
        ("SNOW", "mm"),
    ]
    air_kpis = [
        ("PM25", MICROGRAMS),
        ("O3", "ppm"),
        ("O3", MICROGRAMS),
        ("PM10", "ppm"),
        ("NO2", "μg/m³"),
    ]
    series = [
        (station, "noaa", *kpi)
        for station in [*_WEATHER_IDS, "unknown é"]
        for kpi in weather_kpis
    ]
    series += [
        (f"air{i}", "openaq", *kpi) for i in (0, 1, 5, 8, 10, 99) for kpi in air_kpis
    ]
    for index, (station, source, kpi, unit) in enumerate(series):
        for days_ago in range(800 if index < 3 else rng.choice([0, 1, 45, 45, 120])):
            day = date(2023, 12, 17) - timedelta(days=days_ago)
            seasonal_offset = (
                10 * math.cos(2 * math.pi * days_ago / 365.25) if unit == "°C" else 0
            )
            base_value = (
                7
                if index % 11 == 10
                else round(rng.expovariate(0.5) - seasonal_offset, 1)
            )
            if rng.random() > 0.05:
                value = _to_decimal(
                    _maybe_inject_edge_case(
                        rng, base_value, [None, -999.9, 59, 0, 1, 25, -10000]
                    )
                )
                yield station, source, day, kpi, unit, value, _maybe_inject_edge_case(
                    rng, None, ["0700", "", "07:00"]
                )
    yield _WEATHER_IDS[0], "noaa", date(1763, 1, 1), "TMAX", "°C", Decimal(1), None
    yield _WEATHER_IDS[0], "elsewhere", date(2031, 1, 1), "WIND", "", None, None


def _generate_weather_records(rng: Random) -> Iterator[tuple]:
    edge_case_dates = [
        None,
        "",
        "20230229",
        "2023-12-21",
        "2024011",
        "00000000",
        "20201231",
        "20310101",
        "20210101",
    ]
    for _ in range(2500):
        day = date(2023, 12, 12) + timedelta(days=rng.randrange(25))
        record = (
            _maybe_inject_edge_case(rng, day.year, [2020, 2021, 2023, 2024, 2025]),
            _maybe_inject_edge_case(
                rng, rng.choice([*_WEATHER_IDS[:6], "GM999999999"]), _EDGE_CASE_TEXTS
            ),
            _maybe_inject_edge_case(rng, f"{day:%Y%m%d}", edge_case_dates),
            _maybe_inject_edge_case(
                rng,
                rng.choice(["TMAX", "TMIN", "PRCP", "SNOW", "TAVG"]),
                [None, "", "tmax"],
            ),
            _maybe_inject_edge_case(
                rng, str(rng.randrange(-3, 60, 7)), _EDGE_CASE_NUMBERS, 0.15
            ),
            *(
                _maybe_inject_edge_case(rng, None, ["", "X", *_EDGE_CASE_TEXTS], 0.2)
                for _ in range(3)
            ),
            rng.choice([None, None, "0700", ""]),
            day + timedelta(days=rng.choice([-1, 0, 1, 1, 4])),
        )
        yield from [record] * rng.choice([1, 1, 1, 2])
    yield 2024, *[None] * 8, date(2024, 1, 1)


def _generate_air_records(
    rng: Random, start_date: date, n_days: int
) -> Iterator[tuple[date, str, dict]]:
    locations = [
        ("Alpha", "Berlin", "DE", "52.5", "13.4"),
        ("AlphaBer", "lin", "DE", "52.50", "13.40"),
        ("al pha", "berlin", "DE", "0", "0"),
        ("Beta", None, "DE", "0", "0"),
        ("Beta", "None", "DE", "1", "2"),
        ('Pipe|"quote"\\\n' + "é" * 60, "", "GM", "1", "2"),
        ("Renamed", "Town", "DE", "1.0", "2e0"),
    ]
    for location in locations:
        for parameter, unit in [
            ("pm25", MICROGRAMS),
            ("pm25", "ug/m3"),
            ("o3", "ppm"),
            ("pm10", MICROGRAMS),
        ]:
            for hour in range(0, n_days * 24, 5 if unit == "ug/m3" else 1):
                event_time = datetime(
                    start_date.year, start_date.month, start_date.day
                ) + timedelta(hours=hour)
                value = (
                    str(hour // 30)
                    if parameter == "o3"
                    else f"{rng.uniform(0, 65):.1f}"
                )
                record = [
                    _maybe_inject_edge_case(
                        rng,
                        f"{event_time:%Y-%m-%dT%H}:00:00.000Z",
                        _EDGE_CASE_TIMESTAMPS + _OUTLIER_TIMESTAMPS,
                        0.02,
                    ),
                    _maybe_inject_edge_case(
                        rng,
                        f"{event_time + timedelta(hours=1):%Y-%m-%dT%H}:00:00+01:00",
                        _EDGE_CASE_TIMESTAMPS,
                    ),
                    _maybe_inject_edge_case(rng, parameter, [None, "", "bc"], 0.01),
                    _maybe_inject_edge_case(rng, value, _EDGE_CASE_NUMBERS, 0.02),
                    _maybe_inject_edge_case(rng, unit, [None, "μg/m³"], 0.01),
                    *(
                        _maybe_inject_edge_case(rng, name, _EDGE_CASE_TEXTS, 0.005)
                        for name in location[:3]
                    ),
                    *(
                        _maybe_inject_edge_case(
                            rng, coordinate, _EDGE_CASE_NUMBERS[:4], 0.02
                        )
                        for coordinate in location[3:]
                    ),
                    *(
                        _maybe_inject_edge_case(rng, name, _EDGE_CASE_TEXTS)
                        for name in ("Network", "government")
                    ),
                    _maybe_inject_edge_case(rng, "false", ["true", None]),
                    _maybe_inject_edge_case(rng, "hours", [None, "Hours"], 0.01),
                    _maybe_inject_edge_case(rng, "1", [None, "1.0", "24"], 0.01),
                ]
                for _ in range(rng.choice([1, 1, 2, 3])):
                    arrival_date = event_time.date() + timedelta(
                        days=rng.choice([0, 0, 0, 1, 3])
                    )
                    yield arrival_date, rng.choice(_FILE_NAMES), dict(
                        zip(JSON_PATHS, record)
                    )
                    record[3] = _maybe_inject_edge_case(rng, record[3], ["70", "1"])


def _generate_air_lines(rng: Random) -> Iterator[tuple]:
    for day, file_name, record in _generate_air_records(rng, date(2024, 1, 8), 2):
        payload: dict = {}
        for field, text in record.items():
            parent, _, key = JSON_PATHS[field].rpartition(".")
            value = (
                json.loads(text)
                if text in ("true", "false", "1", "1.0", "24", "52.5", "70", "1e-05")
                else text
            )
            if value is not None or rng.random() < 0.5:
                (payload.setdefault(parent, {}) if parent else payload)[key] = value
        payload["coordinates"] = _maybe_inject_edge_case(
            rng, payload.get("coordinates"), [None, "here", [1, 2], 3]
        )
        line = json.dumps(payload, ensure_ascii=rng.random() < 0.5)
        edge_case_lines = [
            "",
            "null",
            "{}",
            line[:-1],
            line * 2,
            f"[{line}]",
            f" {line}\r",
            "<html>",
        ]
        yield day, file_name, _maybe_inject_edge_case(rng, line, edge_case_lines)
    yield date(2024, 1, 9), "broken.ndjson", "{"
    yield date(2024, 1, 5), "", "{}"


def _generate_station_lines(rng: Random) -> Iterator[tuple]:
    for release in _RELEASES:
        for station_id in [*_WEATHER_IDS[:3], "GM999999999", "US1", "X", ""] * 3:
            latitude = _maybe_inject_edge_case(
                rng, "52.4500", ["52.45", "north", "", "95.0"], 0.3
            )
            name = _maybe_inject_edge_case(
                rng, "TOWN", ['A "B"', "P|Q\\", "", "\tTAB", "É😀", "\\N"], 0.3
            )
            line = f"{station_id:<11} {latitude:>8} {13.3:>9.4f} {-999.9:>6}    {name:<30} GSN     10381"
            if rng.random() < 0.7:
                yield release, _maybe_inject_edge_case(
                    rng, line, ["", line[:25], line + " tail" * 60], 0.15
                )


def _generate_inventory_lines(rng: Random) -> Iterator[tuple]:
    for release in _RELEASES:
        for station_id in [*_WEATHER_IDS[:4], ""] * 6:
            element = rng.choice(["TMAX", "PRCP", "TAVG", "tmax"])
            years = (
                rng.choice(["1990", "2000", "2023", "2024", "0099", " 199", "-199"])
                for _ in range(2)
            )
            yield release, f"{station_id:<11} {52.45:>8.4f} {13.3:>9.4f} {element} {' '.join(years)}"
