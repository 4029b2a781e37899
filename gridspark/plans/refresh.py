"""End-to-end refreshes: new rows into the stored tables, then the marts that read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridspark import schemas
from gridspark.plans import checks, ingest, marts, staging
from gridspark.session import run_dir, store_dir, use_utc, warehouse_dir
from gridspark.sources import sinks, tables
from gridspark.streaming.jobs import stream_meter_ingest


def refresh_models(spark: SparkSession, root: str) -> DataFrame:
    """Load new grid and weather rows, then build, check and publish the marts with them.

    Without a session store, loaded rows are kept beside the marts of
    ``root``, so a second run adds none. Returns the strain index as built.
    """
    use_utc(spark)
    store = store_dir(spark) or f"{warehouse_dir(spark, root)}/loaded"
    ingest.refresh_ingest(spark, root, store)
    grid = ingest.with_appended(spark, tables.grid_conditions(spark, root), f"{store}/grid_conditions")
    weather = ingest.with_appended(spark, tables.weather(spark, root), f"{store}/weather")
    frames = staging.stage_all(grid, weather, tables.meter_telemetry(spark, root), tables.meter_events(spark, root))
    _, built = checks.gated_build(spark, root, frames)
    return built["fct_grid_strain"]


def stream_to_marts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Land streamed readings and events in stored tables and build the demand and health marts from them.

    ``root`` is where files arrive. Given the same ``work`` folder, or with a
    session store, a later call takes only new files. Returns the demand mart.
    """
    use_utc(spark)
    work = work or store_dir(spark) or run_dir(spark, "stream-to-marts")
    stream_meter_ingest(spark, root, work)
    ingest.ingest_weather(spark, root, f"{work}/weather")
    weather = staging.stage_weather(ingest.with_appended(spark, tables.weather(spark, root), f"{work}/weather"))
    telemetry, events = (spark.read.schema(schemas.RAW_SCHEMAS[name]).parquet(f"{work}/{name}")
                         for name in ("meter_telemetry", "meter_events"))
    readings = staging.stage_meter_telemetry(telemetry)
    sinks.publish(marts.meter_health(readings, staging.stage_meter_events(events)), f"{work}/marts/fct_meter_health")
    sinks.publish(marts.demand_weather(readings, weather), f"{work}/marts/fct_demand_weather")
    return spark.read.parquet(f"{work}/marts/fct_demand_weather")
