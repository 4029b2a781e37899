"""Every job by name, and a command line to run one.

    python -m gridspark JOB ROOT [--out PATH] [--store PATH] [--show N]

ROOT holds the landed tables (``{ROOT}/{table}.parquet``). The job's result
is written to PATH as Parquet (replacing it) or its first N rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_MODULES = ["gridspark.plans.staging", "gridspark.plans.marts", "gridspark.plans.checks",
            "gridspark.plans.reports", "gridspark.plans.meters", "gridspark.plans.outages",
            "gridspark.plans.ingest", "gridspark.plans.storage", "gridspark.plans.forecast",
            "gridspark.plans.outlook", "gridspark.plans.history", "gridspark.plans.shifts",
            "gridspark.plans.refresh", "gridspark.plans.incidents", "gridspark.plans.energy",
            "gridspark.plans.usage", "gridspark.plans.city_names", "gridspark.plans.adjusted",
            "gridspark.plans.changed_days", "gridspark.plans.gaps",
            "gridspark.streaming.jobs"]

# Job names: each is a function (spark, root) -> DataFrame in one of the modules above.
JOBS = [
    "stg_grid_conditions", "stg_weather", "stg_meter_telemetry", "stg_meter_events",
    "fct_grid_strain", "fct_demand_weather", "fct_meter_health",
    "check_required_columns", "check_mart_keys_unique", "check_event_types",
    "check_strain_ratio_bounds", "check_grid_gaps", "check_offline_telemetry",
    "quality_report", "transform_models",
    "city_meter_counts_hourly", "approx_distinct_meters_hourly", "approx_power_percentiles",
    "city_daily_power_percentiles", "city_hourly_load_profile", "city_peak_demand_hour",
    "demand_temperature_correlation", "fit_cooling_slope", "latest_city_temperature",
    "expected_meter_demand", "telemetry_weather_asof", "unknown_city_readings",
    "missing_weather_hours", "late_arrival_report", "voltage_excursions",
    "regional_strain_5min", "renewable_share_5min", "daily_grid_summary", "grid_strain_episodes",
    "regional_capacity_headroom", "forecast_error_by_lead", "strain_forecast_next_hour",
    "meter_sessions", "meter_reporting_intervals", "meter_city_changes",
    "duplicate_readings_report", "meter_power_anomalies", "meter_daily_energy",
    "top_consuming_meters", "worst_reporting_meters",
    "outage_pairs", "open_outages", "daily_outage_summary", "meter_fault_rates",
    "event_type_daily_counts", "meter_outage_readings_by_city",
    "resample_load_5min", "fuel_mix_5min", "daily_peak_capacity", "aligned_grid_feeds",
    "load_feed_trailing_day", "unpack_weather_payloads", "forecast_revisions",
    "ingest_grid", "ingest_weather", "refresh_ingest",
    "validate_raw_batch", "write_telemetry_partitioned", "dedupe_telemetry", "upsert_meter_health",
    "stream_meter_ingest", "stream_enrich_temp", "stream_meter_status",
    "stream_hourly_city_demand", "stream_strain_rollup", "stream_offline_telemetry",
    "stream_dispatch_signal", "stream_to_marts", "refresh_models",
    "stream_silent_meters", "weather_history", "meter_load_shifts",
    "demand_outlook", "meter_session_gaps_by_city", "strain_drivers", "strain_forecast_skill",
    "outage_incidents", "meter_interval_energy", "trailing_week_usage", "repair_city_names",
    "temperature_adjusted_strain", "refresh_changed_days", "fill_load_gaps",
    "stream_voltage_faults",
]


def job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job function called ``name``."""
    if name not in JOBS:
        raise KeyError(f"unknown job {name!r}")
    for module in _MODULES:
        fn = getattr(importlib.import_module(module), name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gridspark", description="Run one gridspark job.")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("root", help="folder holding the landed tables")
    parser.add_argument("--out", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--store", help="folder of the tables that loads and streams add to and all jobs read")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"gridspark-{args.job}").getOrCreate()
    if args.store:
        spark.conf.set("spark.gridspark.store", args.store)
    result = job(args.job)(spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
