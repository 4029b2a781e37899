"""Staging: the raw tables without their landing time, plus row-level columns.

Staged frames are lazy; the marts and checks build on them and Catalyst
prunes the columns and pushes the filters they need down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from gridspark.functions import as_double, safe_ratio, time_bucket
from gridspark.sources import tables


def stage_grid_conditions(raw: DataFrame) -> DataFrame:
    """Grid rows with ``strain_ratio = load_mw / capacity_mw`` as an exact decimal.

    The ratio is NULL when capacity is 0 or NULL.
    """
    return raw.select("ts", "region", "load_mw", "capacity_mw", "wind_mw", "solar_mw",
                      safe_ratio("load_mw", "capacity_mw").alias("strain_ratio"))


def stage_weather(raw: DataFrame) -> DataFrame:
    return raw.select("ts", "city", "temperature_c", "humidity_pct", "wind_speed_kmh")


def stage_meter_telemetry(raw: DataFrame) -> DataFrame:
    """Readings as stored, repeats kept, with their 5-minute bucket."""
    return raw.select("ts", "meter_id", "city", "power_kw", "voltage_v",
                      time_bucket("ts", "5 minutes").alias("bucket"))


def stage_meter_events(raw: DataFrame) -> DataFrame:
    return raw.select("ts", "meter_id", "event_type", "detail")


def stage_all(grid: DataFrame, weather: DataFrame, telemetry: DataFrame, events: DataFrame) -> dict[str, DataFrame]:
    """The four staging frames keyed by model name."""
    return {
        "stg_grid_conditions": stage_grid_conditions(grid),
        "stg_weather": stage_weather(weather),
        "stg_meter_telemetry": stage_meter_telemetry(telemetry),
        "stg_meter_events": stage_meter_events(events),
    }


def staged(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The staging frames of the tables under ``root``."""
    return stage_all(tables.grid_conditions(spark, root), tables.weather(spark, root),
                     tables.meter_telemetry(spark, root), tables.meter_events(spark, root))


def stg_grid_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Staged grid rows; the ratio is reported as a double."""
    df = stage_grid_conditions(tables.grid_conditions(spark, root))
    return df.withColumn("strain_ratio", as_double("strain_ratio"))


def stg_weather(spark: SparkSession, root: str) -> DataFrame:
    return stage_weather(tables.weather(spark, root))


def stg_meter_telemetry(spark: SparkSession, root: str) -> DataFrame:
    return stage_meter_telemetry(tables.meter_telemetry(spark, root))


def stg_meter_events(spark: SparkSession, root: str) -> DataFrame:
    return stage_meter_events(tables.meter_events(spark, root))


def expose_views(frames: dict[str, DataFrame]) -> None:
    """Register staging frames as temporary views under their model names."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


