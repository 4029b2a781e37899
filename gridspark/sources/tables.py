"""Scans of the landed tables.

Each table is Parquet at ``{root}/{name}.parquet`` (a file or a folder of
files). Known tables are read with their fixed schema so a drifting file
fails loudly instead of changing types downstream; filters and projections
applied later are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridspark import schemas
from gridspark.session import store_dir, use_utc
from gridspark.sources.sinks import table_exists

# Tables that loads and streams add rows to.
LOADED = ("grid_conditions", "weather", "meter_telemetry", "meter_events")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def scan_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one landed table and what the store has of it, with its fixed schema when it has one."""
    use_utc(spark)
    reader = spark.read
    schema = schemas.RAW_SCHEMAS.get(table)
    if schema is not None:
        reader = reader.schema(schema)
    landed = reader.parquet(table_path(root, table))
    store = store_dir(spark)
    if store and table in LOADED and table_exists(spark, f"{store}/{table}"):
        return landed.unionByName(reader.parquet(f"{store}/{table}"))
    return landed


def grid_conditions(spark, root):
    return scan_raw(spark, root, "grid_conditions")


def weather(spark, root):
    return scan_raw(spark, root, "weather")


def meter_telemetry(spark, root):
    return scan_raw(spark, root, "meter_telemetry")


def meter_events(spark, root):
    return scan_raw(spark, root, "meter_events")


def cities(spark, root):
    return scan_raw(spark, root, "cities")


def weather_payloads(spark, root):
    return scan_raw(spark, root, "weather_payloads")


def load_feed(spark, root):
    return scan_raw(spark, root, "load_feed")


def fuel_feed(spark, root):
    """The fuel-mix feed; its fuel columns vary, so its schema is read from the file."""
    return scan_raw(spark, root, "fuel_feed")
