"""The three marts: grid strain, demand against weather, and meter health.

Each mart is one lazy plan over the staged frames. Jobs named after a mart
build it from the landed tables, replace the stored mart in full and return
the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark import schemas
from gridspark.functions import (
    as_double,
    elapsed_micros,
    expected_readings,
    strain_level,
    surrogate_key,
    time_bucket,
)
from gridspark.operators.timeseries import DEFAULT_SLICE, forward_window_avg, pair_outages
from gridspark.plans import staging
from gridspark.session import warehouse_dir
from gridspark.sources import sinks, tables


# ---------------------------------------------------------------- grid strain

def strain_rollup(stg_grid: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Mean load and mean load-to-capacity ratio per 5-minute bucket.

    Regions are pooled unless ``keys`` names them. The ratio mean skips NULL
    ratios and stays an exact decimal so the level thresholds are exact;
    empty buckets have no row. Partial aggregation makes this one small
    shuffle whatever the number of regions.
    """
    return (stg_grid.withColumn("bucket", time_bucket("ts", "5 minutes"))
            .groupBy(*keys, "bucket")
            .agg(F.avg("load_mw").alias("load_mw"), F.avg("strain_ratio").alias("strain_ratio"))
            .withColumn("strain_level", strain_level("strain_ratio"))
            .withColumn("load_mw", as_double("load_mw"))
            .withColumn("strain_ratio", as_double("strain_ratio")))


def grid_strain_index(stg_grid: DataFrame, stg_weather: DataFrame) -> DataFrame:
    """Five-minute strain index with the mean temperature of the following hour.

    ``statewide_temp_c`` averages the non-NULL temperatures of every city
    with bucket <= ts < bucket + 1 hour. Weather is grouped by Spark's
    sliding window (1 hour wide, 5-minute step) into one mean per aligned
    start, then equi-joined on the bucket: no range join, no per-bucket
    subquery.
    """
    strain = strain_rollup(stg_grid)
    temps = forward_window_avg(stg_weather, "ts", "temperature_c", "1 hour", "5 minutes", "temp")
    return (strain.join(temps, strain.bucket == temps.start, "left")
            .select("bucket", "load_mw", "strain_ratio", "strain_level",
                    as_double("temp").alias("statewide_temp_c")))


# ---------------------------------------------------------- demand vs weather

def hourly_demand(stg_telemetry: DataFrame) -> DataFrame:
    """Mean kW and readings per (hour, city text), repeats counted."""
    return (stg_telemetry.withColumn("hour", time_bucket("ts", "1 hour"))
            .groupBy("hour", "city")
            .agg(F.avg("power_kw").alias("avg_power_kw"), F.count(F.lit(1)).alias("readings")))


def hourly_weather(stg_weather: DataFrame) -> DataFrame:
    """Mean non-NULL temperature per (hour, city) over hour <= ts < hour + 1 hour."""
    return (stg_weather.withColumn("hour", time_bucket("ts", "1 hour"))
            .groupBy("hour", "city")
            .agg(F.avg("temperature_c").alias("avg_temp_c")))


def join_hourly_weather(demand: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join of hourly demand to the same city's weather in [hour, hour + 1 hour).

    Weather is averaged per (hour, city) first; several weather rows in an
    hour would repeat every reading equally, so the means are the same as
    joining row by row. Hours without weather keep a NULL temperature.
    """
    return demand.join(hourly_weather(weather), ["hour", "city"], "left")


def demand_weather(stg_telemetry: DataFrame, stg_weather: DataFrame) -> DataFrame:
    """Hourly demand per city beside that city's mean temperature in the hour.

    Both sides are aggregated to (hour, city) before the left join, at a
    fraction of the rows of joining every reading. Hours without weather are kept.
    """
    return (join_hourly_weather(hourly_demand(stg_telemetry), stg_weather)
            .select("hour", "city",
                    surrogate_key("hour", "city").alias("demand_weather_id"),
                    as_double("avg_power_kw").alias("avg_power_kw"),
                    as_double("avg_temp_c").alias("avg_temp_c")))


# --------------------------------------------------------------- meter health

def events_of_type(events: DataFrame, kind: str, out: str | None = None) -> DataFrame:
    """Events typed exactly ``kind`` (no case folding), as meter_id and their time."""
    return events.where(F.col("event_type") == kind).select(
        "meter_id", F.col("ts").alias(out or f"{kind}_ts"))


def reading_stats(stg_telemetry: DataFrame, *keys: str) -> DataFrame:
    """Readings (repeats counted), first and last time per meter, and per further ``keys``."""
    return stg_telemetry.groupBy("meter_id", *keys).agg(
        F.count(F.lit(1)).alias("readings_count"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"))


def outage_totals(pairs: DataFrame) -> DataFrame:
    """Recovered outages and their total length (microseconds) per meter."""
    return (pairs.where(F.col("recovered_ts").isNotNull())
            .groupBy("meter_id")
            .agg(F.count(F.lit(1)).alias("offline_events_count"),
                 F.sum(elapsed_micros("offline_ts", "recovered_ts")).alias("offline_us")))


def attach_outage_totals(stats: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join of per-meter reading statistics to outage totals (missing: none)."""
    return stats.join(totals, "meter_id", "left")


def meter_health(stg_telemetry: DataFrame, stg_events: DataFrame,
                 interval_s: int = schemas.TELEMETRY_INTERVAL_S,
                 width: str = DEFAULT_SLICE) -> DataFrame:
    """Per-meter reporting health.

    ``expected_readings = max(span - recovered downtime, 0) / interval + 1``
    and ``reporting_rate = readings_count / expected_readings``. Open outages and other event types are ignored;
    meters with events only have no row.
    """
    joined = attach_outage_totals(reading_stats(stg_telemetry),
                                  outage_totals(pair_outages(stg_events, width)))
    expected = expected_readings(elapsed_micros("first_seen", "last_seen"), "offline_us", interval_s)
    return (joined
            .withColumn("_expected", expected)
            .select("meter_id", "readings_count", "last_seen",
                    F.coalesce("offline_events_count", F.lit(0)).cast("long").alias("offline_events_count"),
                    (F.coalesce("offline_us", F.lit(0)).cast("decimal(20,0)") / F.lit(1_000_000))
                    .cast("double").alias("total_offline_seconds"),
                    as_double("_expected").alias("expected_readings"),
                    F.try_divide(F.col("readings_count").cast("double"), as_double("_expected"))
                    .alias("reporting_rate")))


# ----------------------------------------------------------------------- jobs

def build_marts(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three marts from the staging frames."""
    return {
        "fct_grid_strain": grid_strain_index(frames["stg_grid_conditions"], frames["stg_weather"]),
        "fct_demand_weather": demand_weather(frames["stg_meter_telemetry"], frames["stg_weather"]),
        "fct_meter_health": meter_health(frames["stg_meter_telemetry"], frames["stg_meter_events"]),
    }


def mart_path(spark: SparkSession, root: str, name: str) -> str:
    return f"{warehouse_dir(spark, root)}/marts/{name}"


def _publish_and_read(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    target = mart_path(spark, root, name)
    sinks.publish_mart(df, target)
    return spark.read.parquet(target)


def fct_grid_strain(spark: SparkSession, root: str) -> DataFrame:
    """Build the strain index, replace the stored mart and return it."""
    df = grid_strain_index(staging.stage_grid_conditions(tables.grid_conditions(spark, root)),
                           staging.stage_weather(tables.weather(spark, root)))
    return _publish_and_read(spark, root, "fct_grid_strain", df)


def fct_demand_weather(spark: SparkSession, root: str) -> DataFrame:
    """Build hourly demand against temperature, replace the stored mart and return it."""
    df = demand_weather(staging.stage_meter_telemetry(tables.meter_telemetry(spark, root)),
                        staging.stage_weather(tables.weather(spark, root)))
    return _publish_and_read(spark, root, "fct_demand_weather", df)


def fct_meter_health(spark: SparkSession, root: str) -> DataFrame:
    """Build per-meter reporting health, replace the stored mart and return it."""
    df = meter_health(staging.stage_meter_telemetry(tables.meter_telemetry(spark, root)),
                      staging.stage_meter_events(tables.meter_events(spark, root)))
    return _publish_and_read(spark, root, "fct_meter_health", df)


def grid_strain_frame(spark: SparkSession, root: str) -> DataFrame:
    """The strain index as a lazy plan (not stored), for reports built on it."""
    return grid_strain_index(staging.stage_grid_conditions(tables.grid_conditions(spark, root)),
                             staging.stage_weather(tables.weather(spark, root)))


def demand_weather_frame(spark: SparkSession, root: str) -> DataFrame:
    return demand_weather(staging.stage_meter_telemetry(tables.meter_telemetry(spark, root)),
                          staging.stage_weather(tables.weather(spark, root)))


def meter_health_frame(spark: SparkSession, root: str) -> DataFrame:
    return meter_health(staging.stage_meter_telemetry(tables.meter_telemetry(spark, root)),
                        staging.stage_meter_events(tables.meter_events(spark, root)))
