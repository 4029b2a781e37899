"""Table schemas, keys, required columns and the values the checks accept."""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MEASURE = DecimalType(18, 6)

GRID_CONDITIONS = StructType([
    StructField("ts", TimestampType()),
    StructField("region", StringType()),
    StructField("load_mw", MEASURE),
    StructField("capacity_mw", MEASURE),
    StructField("wind_mw", MEASURE),
    StructField("solar_mw", MEASURE),
    StructField("ingested_at", TimestampType()),
])

WEATHER = StructType([
    StructField("ts", TimestampType()),
    StructField("city", StringType()),
    StructField("temperature_c", MEASURE),
    StructField("humidity_pct", MEASURE),
    StructField("wind_speed_kmh", MEASURE),
    StructField("ingested_at", TimestampType()),
])

METER_TELEMETRY = StructType([
    StructField("ts", TimestampType()),
    StructField("meter_id", StringType()),
    StructField("city", StringType()),
    StructField("power_kw", MEASURE),
    StructField("voltage_v", MEASURE),
    StructField("ingested_at", TimestampType()),
])

METER_EVENTS = StructType([
    StructField("ts", TimestampType()),
    StructField("meter_id", StringType()),
    StructField("event_type", StringType()),
    StructField("detail", StringType()),
    StructField("ingested_at", TimestampType()),
])

CITIES = StructType([
    StructField("city", StringType()),
    StructField("lat", DoubleType()),
    StructField("lon", DoubleType()),
])

WEATHER_PAYLOADS = StructType([
    StructField("payload_id", LongType()),
    StructField("city", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("body", StringType()),
])

LOAD_FEED = StructType([
    StructField("Time", TimestampType()),
    StructField("Load", DoubleType()),
])

RAW_SCHEMAS = {
    "grid_conditions": GRID_CONDITIONS,
    "weather": WEATHER,
    "meter_telemetry": METER_TELEMETRY,
    "meter_events": METER_EVENTS,
    "cities": CITIES,
    "weather_payloads": WEATHER_PAYLOADS,
    "load_feed": LOAD_FEED,
}

# Primary keys of the stored raw tables; an idempotent load skips rows whose key is present.
KEYS = {
    "grid_conditions": ["ts", "region"],
    "weather": ["ts", "city"],
}

# NOT NULL columns of the raw tables; a landed batch with a NULL here is rejected whole.
REQUIRED = {
    "grid_conditions": ["ts", "region", "load_mw"],
    "weather": ["ts", "city"],
    "meter_telemetry": ["ts", "meter_id", "city", "power_kw"],
    "meter_events": ["ts", "meter_id", "event_type"],
}

# Region written by the grid-feed ingest.
DEFAULT_REGION = "ERCOT"

# Column defaults of the stored tables (besides ingested_at, the load time).
DEFAULTS = {"grid_conditions": {"region": DEFAULT_REGION}}

# Event types the staging check accepts, and the three strain levels.
EVENT_TYPES = ["online", "offline", "fault"]
STRAIN_LEVELS = ["NORMAL", "ELEVATED", "CRITICAL"]

# Strain thresholds (inclusive) on the mean load-to-capacity ratio.
ELEVATED_AT = "0.75"
CRITICAL_AT = "0.90"

# Nominal seconds between two readings of one meter.
TELEMETRY_INTERVAL_S = 5

# Temperature used when a city has no known temperature.
DEFAULT_TEMP_C = 30.0
