"""Sessionize high PM2.5 readings into pollution episodes, which late-arriving data may extend or merge."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    date_format,
    expr,
    sort_array,
)
from pyspark.sql.streaming import DataStreamWriter

from skyledger.feeds.air import with_epoch_hour
from skyledger.functions.dates import day_of_hour, hour_start
from skyledger.functions.measures import is_kpi
from skyledger.model import DECIMAL, TableSpec, partition_by_column
from skyledger.operators.frames import broadcast_if_small
from skyledger.operators.keys import anti_join
from skyledger.operators.runs import label_runs
from skyledger.storage.scratch import computed_once
from skyledger.storage.table import Table
from skyledger.storage.warehouse import Warehouse
from skyledger.streaming.runner import build_batch_writer

HIGH_LEVEL_THRESHOLD = 50
MAX_GAP_HOURS = 3

# Each episode stores its above-threshold hours as Unix epoch hours so that redelivered hours can be deduplicated.
# The partition value is the episode's first and last month, e.g. 2023-12_2024-01, which allows pruning by time range.
EPISODES = TableSpec(
    "pollution_episodes",
    {
        "station_id": "string",
        "first_hour": "timestamp",
        "last_hour": "timestamp",
        "n_hours": "bigint",
        "peak_value": DECIMAL,
        "months": "string",
        "epoch_hours": "array<int>",
    },
    key=("station_id", "first_hour"),
    partitioning=partition_by_column("months", "string"),
)


def keep_episodes(readings: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain one row per pollution episode, including ongoing episodes."""
    exceedances_df = with_epoch_hour(
        readings.filter(is_kpi("PM25") & (col("value") > HIGH_LEVEL_THRESHOLD))
    )
    hours = exceedances_df.selectExpr("station_id", "epoch_hour", "value AS peak_value")
    return build_batch_writer(
        hours,
        warehouse,
        EPISODES.name,
        partial(add_high_hours, warehouse.table(EPISODES)),
    )


def build_episodes(exceedances_df: DataFrame) -> DataFrame:
    """Sessionize each station's above-threshold hours into episodes. The input may contain duplicate hours."""
    return (
        label_runs(
            _aggregate_hourly_peaks(exceedances_df),
            ["station_id"],
            "epoch_hour",
            max_step=MAX_GAP_HOURS,
        )
        .groupBy("station_id", "run")
        .agg(
            hour_start("min(epoch_hour)").alias("first_hour"),
            hour_start("max(epoch_hour)").alias("last_hour"),
            count("*").alias("n_hours"),
            F.max("peak_value").alias("peak_value"),
            _month_range_key("min(epoch_hour)", "max(epoch_hour)"),
            sort_array(collect_list("epoch_hour")).alias("epoch_hours"),
        )
        .drop("run")
    )


def add_high_hours(table: Table, hours: DataFrame, _: int) -> None:
    """Merge a batch's hours into the table, rebuilding episodes within the maximum gap. Idempotent on replay."""
    with computed_once(_aggregate_hourly_peaks(hours)) as incoming_df, computed_once(
        _get_merge_windows(incoming_df)
    ) as windows_df:
        month_spans = [months.split("_") for months in table.partitions_of(windows_df)]
        table.recover()
        partitions = [
            months
            for months in table.partitions()
            if any(_ranges_overlap(months.split("_"), span) for span in month_spans)
        ]
        overlaps_window = expr(
            "station_id = reached_id AND last_hour >= earliest AND first_hour <= latest"
        )
        with computed_once(
            table.read(partitions).join(
                broadcast_if_small(windows_df), overlaps_window, "left_semi"
            )
        ) as affected_df:
            existing_hours_df = affected_df.selectExpr(
                "station_id", "explode(epoch_hours) AS epoch_hour", "peak_value"
            )
            with computed_once(
                build_episodes(existing_hours_df.unionByName(incoming_df))
            ) as rebuilt_df:
                changed_partitions = table.partitions_of(
                    affected_df.unionByName(rebuilt_df)
                )
                unchanged_df = anti_join(
                    table.read(changed_partitions), affected_df, EPISODES.key
                )
                table.replace(unchanged_df.unionByName(rebuilt_df), changed_partitions)


def _get_merge_windows(hours: DataFrame) -> DataFrame:
    """For each run of new hours, return the time window that an existing episode must overlap to merge with it."""
    window_start = f"min(epoch_hour) - {MAX_GAP_HOURS}"
    window_end = f"max(epoch_hour) + {MAX_GAP_HOURS}"
    runs_df = label_runs(hours, ["station_id"], "epoch_hour", max_step=MAX_GAP_HOURS)
    return runs_df.groupBy(col("station_id").alias("reached_id"), "run").agg(
        hour_start(window_start).alias("earliest"),
        hour_start(window_end).alias("latest"),
        _month_range_key(window_start, window_end),
    )


def _month_range_key(first_hour: str, last_hour: str) -> Column:
    month_bounds = (
        date_format(day_of_hour(hour), "yyyy-MM") for hour in (first_hour, last_hour)
    )
    return concat_ws("_", *month_bounds).alias("months")


def _ranges_overlap(left: list[str], right: list[str]) -> bool:
    return left[0] <= right[1] and right[0] <= left[1]


def _aggregate_hourly_peaks(hours: DataFrame) -> DataFrame:
    return hours.groupBy("station_id", "epoch_hour").agg(
        F.max("peak_value").alias("peak_value")
    )
