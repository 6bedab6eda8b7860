from __future__ import annotations

from datetime import date

from skyledger.functions.dates import DateRange
from skyledger.model import FACTS
from skyledger.plans import layouts
from skyledger.plans.compaction import compact_small_files
from skyledger.plans.exports import Subscription
from skyledger.plans.queries import fact_surrogate_keys
from skyledger.storage.journal import Journal
from tests.builders import (
    BERLIN,
    JERSEY,
    list_data_files,
    make_fact,
    make_facts_df,
    make_df,
    rows_of,
    stopping_at,
)
from tests.comparison import assert_matches_sql

TWO_YEAR_FACTS = [
    make_fact("2021-06-01", 1),
    make_fact("2022-06-01", None),
    make_fact("2022-06-01", 3, "", "PM25", "openaq"),
]


def test_overwriting_one_year_preserves_other_partitions(spark, warehouse):
    both_years = DateRange(date(2021, 7, 1), date(2022, 1, 1))
    layouts.store_by_year(
        warehouse, make_facts_df(spark, *TWO_YEAR_FACTS), both_years, "first"
    )
    original_files = list_data_files(warehouse.facts.partition_path(2021))
    new_facts_df = make_facts_df(
        spark, make_fact("2022-12-31", 9), make_fact("2021-01-01", 9)
    )
    layouts.store_by_year(
        warehouse,
        new_facts_df,
        DateRange(date(2022, 1, 1), date(2022, 12, 31)),
        "second",
    )

    assert rows_of(warehouse.facts.read()) == [
        make_fact("2021-06-01", 1),
        make_fact("2022-12-31", 9),
    ]
    assert list_data_files(warehouse.facts.partition_path(2021)) == original_files
    assert rows_of(warehouse.quarantined(FACTS.name)) == [("out_of_range", "second")]


def test_compaction_rewrites_only_fragmented_partitions(spark, warehouse):
    rows = [
        make_fact("2021-01-01", 1),
        *(make_fact(f"2022-01-{day:02}", day) for day in range(1, 31)),
    ]
    warehouse.facts.append(make_facts_df(spark, *rows).repartition(12), rebalance=False)
    assert compact_small_files(warehouse) == [warehouse.facts.partition_path(2022)]
    assert len(list_data_files(warehouse.facts.path)) == 2
    assert rows_of(warehouse.facts.read()) == rows


def test_compact_facts_round_trip_with_stable_surrogate_keys(spark, warehouse):
    compact_facts = layouts.CompactFacts(warehouse)
    compact_facts.store(make_facts_df(spark, *TWO_YEAR_FACTS))
    initial_mappings = [
        set(rows_of(mapping.read()))
        for mapping in (compact_facts.station_keys, compact_facts.kpi_keys)
    ]
    similar_id_facts = [
        make_fact("2023-01-01", 2, BERLIN.lower(), "TMIN"),
        make_fact("2023-01-01", 2, f"{BERLIN} "),
    ]
    second_batch = TWO_YEAR_FACTS[1:] + similar_id_facts
    compact_facts.store(make_facts_df(spark, *second_batch))

    assert rows_of(
        compact_facts.decode(compact_facts.table.read()), *FACTS.columns
    ) == sorted(second_batch)
    for initial_rows, mapping in zip(
        initial_mappings, (compact_facts.station_keys, compact_facts.kpi_keys)
    ):
        rows = rows_of(mapping.read())
        assert initial_rows < set(rows)
        assert (
            len({row[-1] for row in rows})
            == len({row[:-1] for row in rows})
            == len(rows)
        )


def test_compact_table_totals_match_fact_totals(spark, data_dir):
    snapshot_dir = str(data_dir / "sf0.001")
    totals_sql = """
        SELECT station_id, common_kpi_name, common_unit, count(*) AS n_facts, sum(data_value) AS sum_value
        FROM climate_facts GROUP BY ALL
    """
    assert_matches_sql(
        fact_surrogate_keys(spark, snapshot_dir).drop("station_key", "kpi_key"),
        snapshot_dir,
        totals_sql,
    )


def test_country_lookup_reads_only_requested_date_partition(spark, warehouse, tmp_path):
    stations_df = make_df(
        spark,
        [(BERLIN, "GM"), (JERSEY, "GM")],
        station_id="string",
        country_id="string",
    )
    country_facts = layouts.CountryFacts(warehouse)
    country_facts.store(
        make_facts_df(
            spark,
            make_fact("2021-06-01", 2, JERSEY),
            make_fact("2021-06-02", 5),
            *TWO_YEAR_FACTS,
        ),
        stations_df,
    )
    (path,) = tmp_path.glob("warehouse/country_facts/date_=2021-06-02/part-*")
    path.write_bytes(b"reading this file would fail")
    result_df = country_facts.look_up(date(2021, 6, 1), "TMAX", "GM")
    assert rows_of(result_df, "station_ids", "data_values") == [
        ([BERLIN, JERSEY], [1.0, 2.0])
    ]


def test_skewed_country_is_split_without_data_loss(spark, warehouse):
    values_by_station = {f"US{i}": i for i in range(1000)}
    stations_df = make_df(
        spark,
        ((station, "US") for station in values_by_station),
        station_id="string",
        country_id="string",
    )
    country_facts = layouts.CountryFacts(warehouse)
    facts_df = make_facts_df(
        spark,
        *(
            make_fact("2021-06-01", value, station)
            for station, value in values_by_station.items()
        ),
    )
    country_facts.store(facts_df, stations_df, stations_per_part=100)
    parts = country_facts.look_up(date(2021, 6, 1), "TMAX", "US").collect()
    assert max(part.n_stations for part in parts) < 150
    assert sorted(
        pair for part in parts for pair in zip(part.station_ids, part.data_values)
    ) == sorted(values_by_station.items())


def test_subscription_delivers_facts_exactly_once(spark, warehouse):
    subscription = Subscription(warehouse, "lab")
    facts_df = make_facts_df(spark, *TWO_YEAR_FACTS)
    assert subscription.fetch(facts_df, date(2021, 12, 31))
    with stopping_at(Journal, "put"):
        subscription.fetch(facts_df, date(2022, 12, 31))
    assert subscription.delivered().count() == 1

    assert subscription.fetch(facts_df, date(2021, 12, 31)) is None
    assert subscription.fetch(facts_df, date(2022, 12, 31))
    assert subscription.fetch(facts_df, date(2022, 12, 31)) is None
    lagging_source_fact = make_fact("2020-01-01", 1, source="buoys")
    assert subscription.fetch(
        facts_df.union(make_facts_df(spark, lagging_source_fact)), date(2022, 12, 31)
    )
    assert rows_of(subscription.delivered().drop("fetch_date")) == sorted(
        [*TWO_YEAR_FACTS, lagging_source_fact]
    )
