"""Test the physical plan properties that determine whether a job scales."""

from __future__ import annotations

import re
from datetime import date

import pytest

from skyledger.analytics import queries as analytics
from skyledger.feeds import air
from skyledger.functions.dates import DateRange
from skyledger.operators.frames import broadcast_if_small
from skyledger.plans.datamart import aggregate_country_metrics
from skyledger.quality import domains
from skyledger.quality.queries import weather_records_behind_watermark
from skyledger.sources.ndjson import parse_lines, select_valid_records
from skyledger.sources.snapshot import SNAPSHOT_DATE, Snapshot
from tests.builders import make_fact, make_facts_df, rows_of


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with automatic broadcast joins disabled, to simulate plans for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


@pytest.fixture(scope="module")
def snapshot_dir(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_daily_means_broadcast_lookup_and_shuffle_once(session, snapshot_dir, plan_of):
    snapshot = Snapshot(session, snapshot_dir)
    plan = plan_of(
        air.daily_means(
            air.get_hourly_readings(
                snapshot["air_raw"], snapshot["kpi_names"], air.period(SNAPSHOT_DATE)
            )
        )
    )
    assert (
        "BroadcastHashJoin" in plan
        and "partial_sum" in plan
        and count_shuffles(plan) == 1
    )
    assert "EqualNullSafe(averaging_unit,hours)" in plan and "source_name" not in plan


def test_large_lookup_is_not_broadcast(session, plan_of):
    assert "Broadcast" not in plan_of(
        session.range(10).join(broadcast_if_small(session.range(10**9)), "id")
    )


def test_datamart_does_not_shuffle_unaggregated_facts(
    session, snapshot_dir, plan_of, monkeypatch
):
    snapshot = Snapshot(session, snapshot_dir)
    small_country_df = aggregate_country_metrics(
        snapshot["climate_facts"], snapshot["stations"], "GM"
    )
    plan = plan_of(small_country_df)
    assert plan.rindex("HashAggregate") < plan.index("BroadcastHashJoin")
    assert "EqualTo(country_id,GM)" in plan and count_shuffles(plan) == 1

    monkeypatch.setattr("skyledger.operators.frames._ROW_BYTES_LIMIT", 10)
    large_country_df = aggregate_country_metrics(
        snapshot["climate_facts"], snapshot["stations"], "GM"
    )
    plan = plan_of(large_country_df)
    assert (
        plan.index("LeftSemi") < plan.index("HashAggregate") and "Broadcast" not in plan
    )
    assert rows_of(large_country_df) == rows_of(small_country_df)


def test_date_filters_prune_year_partitions(spark, warehouse, plan_of):
    facts = warehouse.facts
    facts.append(
        make_facts_df(spark, make_fact("2021-06-01", 1), make_fact("2022-06-01", 1))
    )
    summer_df = facts.between(DateRange(date(2022, 6, 1), date(2022, 8, 31)))
    for df in (
        summer_df,
        facts.missing(make_facts_df(spark, make_fact("2022-06-02", 1))),
    ):
        assert [path.split("/")[-2] for path in df.inputFiles()] == ["year=2022"]
        assert re.search(r"PushedFilters: \[[^]]*\(date_,2022-06", plan_of(df))


def test_domain_check_does_not_shuffle_facts(session, snapshot_dir, plan_of):
    fact_rules = domains._build_domain_rules(Snapshot(session, snapshot_dir), ["noaa"])[
        0
    ]
    plan = plan_of(fact_rules.violations())
    assert "Exchange" not in plan[: plan.index("climate_facts.parquet")]


def test_late_records_query_filters_facts_with_broadcast_semi_join(
    session, snapshot_dir, plan_of
):
    plan = plan_of(weather_records_behind_watermark(session, snapshot_dir))
    assert plan.count("climate_facts.parquet") == 1
    assert re.search(
        r"BroadcastHashJoin .*LeftSemi(?:(?!Exchange).|\n)*climate_facts.parquet", plan
    )


def test_filtering_parsed_lines_does_not_reparse_json(session, snapshot_dir, plan_of):
    parsed_df = parse_lines(Snapshot(session, snapshot_dir)["air_lines"])
    assert plan_of(select_valid_records(parsed_df).filter("city = 'Berlin'")).count(
        "from_json"
    ) == plan_of(parsed_df).count("from_json")


def test_ranking_applies_window_group_limit_before_shuffle(
    session, snapshot_dir, plan_of
):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan_of(analytics.most_polluted_stations(session, snapshot_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [
        analytics.fact_moving_average,
        analytics.yearly_climate_indices,
        analytics.station_day_wide,
    ],
)
def test_time_series_queries_shuffle_once(session, snapshot_dir, plan_of, query):
    assert count_shuffles(plan_of(query(session, snapshot_dir))) == 1


@pytest.mark.parametrize(
    "query", [analytics.air_weather_correlation, analytics.colocated_station_sites]
)
def test_spatial_queries_use_equi_joins_without_broadcast(
    session, snapshot_dir, plan_of, query
):
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|EvalPython",
        plan_of(query(session, snapshot_dir)),
    )
