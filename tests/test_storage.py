from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from skyledger.errors import ConfigurationError
from skyledger.model import FACTS
from skyledger.storage.scratch import materialize, get_shared_folder
from tests.builders import list_data_files, make_fact, make_facts_df, make_df, rows_of

STORED_FACTS = [
    make_fact("2021-06-01", 1),
    make_fact("2022-06-01", 2),
    make_fact("2022-06-02", 3),
]


@pytest.fixture
def facts(spark, warehouse):
    warehouse.facts.append(make_facts_df(spark, *STORED_FACTS))
    return warehouse.facts


def test_created_tables_are_plain_parquet_with_declared_schema(spark, warehouse):
    warehouse.create(range(2021, 2023))
    for table in warehouse.dimensions:
        assert dict(spark.read.parquet(table.path).dtypes) == table.spec.columns
    assert dict(spark.read.parquet(warehouse.facts.path).dtypes) == {
        **FACTS.columns,
        "year": "int",
    }
    assert warehouse.facts.partitions() == ["2021", "2022"]


def test_create_preserves_existing_table(warehouse, facts):
    files_before = list_data_files(facts.path)
    warehouse.create(range(2021, 2025))
    assert list_data_files(facts.path) == files_before


@pytest.mark.parametrize("broadcast_limit", [0, 25, 1 << 20])
def test_insert_new_skips_existing_keys_and_is_idempotent(
    spark, facts, broadcast_limit
):
    facts.broadcast_limit = broadcast_limit
    new_rows = [make_fact("2022-06-01", 8, kpi="TMIN"), make_fact("2023-01-01", None)]
    for _ in range(2):
        facts.insert_new(
            make_facts_df(
                spark, make_fact("2021-06-01", 9), make_fact("2022-06-01", 9), *new_rows
            )
        )
        assert rows_of(facts.read()) == sorted(STORED_FACTS + new_rows)


def test_insert_new_is_noop_for_existing_dimension_rows(spark, warehouse):
    country_df = make_df(
        spark, [("GM", "Germany", "noaa")], **warehouse.countries.spec.columns
    )
    warehouse.countries.insert_new(country_df)
    files_before = list_data_files(warehouse.countries.path)
    warehouse.countries.insert_new(country_df)
    assert list_data_files(warehouse.countries.path) == files_before


def test_merge_rewrites_only_changed_partitions(spark, facts):
    files_2021 = list_data_files(facts.partition_path(2021))
    batch = [STORED_FACTS[0], make_fact("2022-06-01", None), make_fact("2023-01-01", 4)]
    result_df = facts.merge(make_facts_df(spark, *batch), update=["data_value"])
    assert rows_of(result_df, "year(date_)", "action") == [
        (2021, "unchanged"),
        (2022, "updated"),
        (2023, "inserted"),
    ]
    assert rows_of(facts.read()) == sorted([*batch, STORED_FACTS[2]])
    assert list_data_files(facts.partition_path(2021)) == files_2021

    files_before = list_data_files(facts.path)
    facts.merge(make_facts_df(spark, *batch), update=["data_value"])
    assert list_data_files(facts.path) == files_before


def test_replace_with_empty_dataframe_truncates_partition(spark, facts):
    facts.replace(make_facts_df(spark), [2022])
    assert rows_of(facts.read()) == STORED_FACTS[:1]


def test_orphaned_task_output_from_killed_application_is_not_committed(spark, facts):
    orphaned_dir = Path(
        facts.path, "_temporary/0/task_202401100000_0001_m_000000/year=2021"
    )
    shutil.copytree(facts.partition_path(2022), orphaned_dir)
    facts.append(make_facts_df(spark, make_fact("2023-01-01", 4)))
    assert rows_of(facts.read()) == [*STORED_FACTS, make_fact("2023-01-01", 4)]


def test_null_in_required_column_fails_entire_write(spark, facts):
    with pytest.raises(Exception, match="climate_facts.source must not be null"):
        facts.append(
            make_facts_df(
                spark,
                make_fact("2023-01-01", 1),
                make_fact("2023-01-02", 1, source=None),
            )
        )
    assert rows_of(facts.read()) == STORED_FACTS


def test_column_length_limits_are_enforced_only_in_strict_mode(
    spark, warehouse, strict_warehouse
):
    country_df = make_df(
        spark, [("GER", "Germany", "noaa")], **warehouse.countries.spec.columns
    )
    with pytest.raises(Exception, match="countries.country_id exceeds 2 characters"):
        strict_warehouse.countries.append(country_df)
    warehouse.countries.append(country_df)
    assert warehouse.countries.read().count() == 1


def test_quarantine_is_idempotent_per_delivery(spark, warehouse):
    rejected_df = make_df(spark, [("bad_value",)], reason="string")
    for day in (1, 2, 2):
        warehouse.quarantine("feed", rejected_df, lit(date(2024, 1, day)))
    assert rows_of(warehouse.quarantined("feed")) == [
        ("bad_value", "2024-01-01"),
        ("bad_value", "2024-01-02"),
    ]


def test_registered_tables_can_be_queried_by_name(spark, warehouse, facts, tmp_path):
    spark.sql(
        "CREATE DATABASE climate LOCATION {folder}", folder=str(tmp_path / "database")
    )
    for _ in range(2):
        warehouse.register_in_catalog("climate")
    assert (
        rows_of(
            spark.sql(
                "SELECT * EXCEPT (year) FROM climate.climate_facts WHERE year = 2022"
            )
        )
        == STORED_FACTS[1:]
    )
    assert spark.table("climate.stations").isEmpty()


@pytest.mark.parametrize("name", ["", ".", "..", "a/../..", "/a", "a/"])
def test_publish_rejects_path_traversal_in_table_name(spark, warehouse, name):
    with pytest.raises(ConfigurationError):
        warehouse.publish(name, spark.range(1))


def test_journal_returns_latest_value(warehouse):
    assert warehouse.journal.get("a/b", "nothing") == "nothing"
    for value in ({"day": date(2024, 1, 1)}, {"day": date(2024, 1, 2)}):
        warehouse.journal.put("a/b", value)
    assert warehouse.journal.get("a/b") == {"day": "2024-01-02"}


def test_materialize_writes_to_shared_folder(spark):
    path, *_ = materialize(spark.range(3)).inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in path


def test_shared_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
