"""Streaming jobs that maintain tables from the air-quality feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from skyledger.feeds.air import DELIVERY_ORDER, with_epoch_hour
from skyledger.model import (
    DECIMAL,
    FACT_KEY,
    KPI,
    SERIES,
    TableSpec,
    partition_by_column,
    partition_by_year,
)
from skyledger.operators.frames import (
    broadcast_if_few_rows,
    repartition_lines,
    text_columns,
)
from skyledger.operators.keys import aggregate_sorted, anti_join
from skyledger.sources import ndjson
from skyledger.sources.ndjson import (
    parse_lines,
    select_valid_records,
    select_rejected_lines,
)
from skyledger.storage.scratch import computed_once
from skyledger.storage.table import Table
from skyledger.storage.warehouse import Warehouse
from skyledger.streaming.runner import build_batch_writer

_READING_COLUMNS = {
    **text_columns((*SERIES, "date_utc")),
    "value": DECIMAL,
    "folder_day": "date",
}

STAGED_RECORDS = TableSpec(
    "staging/air_stream",
    ndjson.COLUMNS,
    partitioning=partition_by_column("folder_day", "date"),
)
DAILY_MEANS = TableSpec(
    "running_daily_means",
    {
        "station_id": "string",
        "date_": "date",
        **text_columns(KPI),
        "n_readings": "bigint",
        "data_value": "double",
        "total": "decimal(38,10)",
        "last_batch": "bigint",
    },
    key=FACT_KEY,
    partitioning=partition_by_column("date_", "date"),
)
FIRST_DELIVERIES = TableSpec(
    "first_deliveries",
    {**_READING_COLUMNS, "date_": "date"},
    key=(*FACT_KEY, "date_utc"),
    partitioning=partition_by_year("date_"),
    sort_by=("date_", *SERIES, "date_utc"),
)
LATEST_READINGS = TableSpec(
    "latest_readings", {**_READING_COLUMNS, "file_name": "string"}, key=SERIES
)


def stage_files(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Stage the valid records of each new NDJSON file exactly once and quarantine the rejected lines."""
    return build_batch_writer(
        lines, warehouse, "air_files", partial(stage_batch, warehouse)
    )


def stage_batch(warehouse: Warehouse, lines: DataFrame, batch_id: int) -> None:
    """Stage a micro-batch, partitioned by day and batch ID so that a replay overwrites its own output."""
    path = warehouse.table(STAGED_RECORDS).path
    with computed_once(parse_lines(repartition_lines(lines))) as parsed_df:
        writer = (
            select_valid_records(parsed_df)
            .withColumn("batch", lit(batch_id))
            .write.partitionBy("folder_day", "batch")
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            path
        )
        warehouse.quarantine(
            "air_lines", select_rejected_lines(parsed_df), lit(f"batch-{batch_id}")
        )


def keep_daily_means(readings: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain a running mean of all readings per station, day and KPI."""
    upsert_batch = partial(add_to_means, warehouse.table(DAILY_MEANS))
    return build_batch_writer(
        readings.select(*FACT_KEY, "value"), warehouse, DAILY_MEANS.name, upsert_batch
    )


def add_to_means(table: Table, readings: DataFrame, batch_id: int) -> None:
    """Upsert running means into the affected date partitions. ``last_batch`` prevents double counting on replay."""
    totals_df = readings.groupBy(*FACT_KEY).agg(
        count("*").alias("n_readings"), F.sum("value").alias("total")
    )
    with computed_once(totals_df) as incoming_df:
        days = table.partitions_of(incoming_df)
        existing_df = table.read(days)
        keys_df = broadcast_if_few_rows(incoming_df.select(*FACT_KEY))
        combined_df = existing_df.join(
            keys_df, list(FACT_KEY), "left_semi"
        ).unionByName(incoming_df, allowMissingColumns=True)
        is_replay = f"max(last_batch) <=> {batch_id}"
        merged_df = combined_df.groupBy(*FACT_KEY).agg(
            *(
                expr(
                    f"if({is_replay}, sum({name}) FILTER (WHERE last_batch IS NOT NULL), sum({name})) AS {name}"
                )
                for name in ("n_readings", "total")
            ),
            expr(f"max(coalesce(last_batch, {batch_id})) AS last_batch"),
        )
        merged_df = merged_df.withColumn(
            "data_value", expr("double(total) / n_readings")
        ).hint("rebalance", "date_")
        table.replace(
            anti_join(existing_df, keys_df, FACT_KEY).unionByName(merged_df),
            days,
            rebalance=False,
        )


def pass_first_deliveries(
    readings: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Deduplicate measurements, appending only the first delivered version. Batches must contain whole day folders."""
    table = warehouse.daily_table(FIRST_DELIVERIES)
    columns = list(FIRST_DELIVERIES.columns)

    def append_new_readings(batch_df: DataFrame, _: int) -> None:
        table.insert_first(batch_df, DELIVERY_ORDER, together=FACT_KEY)

    return build_batch_writer(
        readings.select(*columns, "file_name"),
        warehouse,
        FIRST_DELIVERIES.name,
        append_new_readings,
    )


def keep_latest_readings(readings: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain the latest valid measurement per series, breaking ties by the most recent delivery."""
    table = warehouse.table(LATEST_READINGS)

    def upsert_latest_readings(batch_df: DataFrame, _: int) -> None:
        latest = F.max(struct("date_utc", *DELIVERY_ORDER)).alias("latest")
        merged_df = aggregate_sorted(table.read().unionByName(batch_df), SERIES, latest)
        table.replace(merged_df.selectExpr(*SERIES, "latest.*"), rebalance=False)

    valid_df = with_epoch_hour(readings.filter("value >= 0")).select(
        *LATEST_READINGS.columns
    )
    return build_batch_writer(
        valid_df, warehouse, LATEST_READINGS.name, upsert_latest_readings
    )
