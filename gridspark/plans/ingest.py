"""Batch ingest: grid feeds to ``grid_conditions``, weather documents to ``weather``.

Both loads are idempotent: a row is appended only when its key is not
stored yet, so re-running over the same input writes nothing and a stored
value is never replaced by a later one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, NumericType, StringType, StructField, StructType

from gridspark import schemas
from gridspark.functions import utc_date
from gridspark.operators.joins import broadcast_if_small
from gridspark.operators.timeseries import resample_mean
from gridspark.session import reliable_checkpoint, run_dir, store_dir, use_utc
from gridspark.sources import feeds, sinks, tables

# Capacity approximation: headroom over the day's highest 5-minute mean load.
CAPACITY_HEADROOM = 1.15


def pick_fuel_column(fuel: DataFrame, word: str) -> str | None:
    """First numeric column, in column order, whose name contains ``word`` (any case)."""
    for field in fuel.schema.fields:
        if isinstance(field.dataType, NumericType) and word.lower() in field.name.lower():
            return field.name
    return None


def resample_load(spark: SparkSession, load: DataFrame, width: str = "5 minutes") -> DataFrame:
    """Dense 5-minute means of the system load: bucket, load_mw."""
    return resample_mean(spark, load, "Time", ["Load"], width).select(
        "bucket", F.col("Load").alias("load_mw"))


def pick_fuel_columns(fuel: DataFrame, ts: str = "Time") -> DataFrame:
    """The feed's time plus ``wind_mw`` and ``solar_mw`` picked by name (NULL when absent)."""
    wind, solar = pick_fuel_column(fuel, "wind"), pick_fuel_column(fuel, "solar")
    return fuel.select(
        ts,
        (F.col(wind) if wind else F.lit(None)).cast("double").alias("wind_mw"),
        (F.col(solar) if solar else F.lit(None)).cast("double").alias("solar_mw"))


def resample_fuel(spark: SparkSession, fuel: DataFrame, width: str = "5 minutes") -> DataFrame:
    """Dense 5-minute means of the wind and solar columns picked by name."""
    return resample_mean(spark, pick_fuel_columns(fuel), "Time", ["wind_mw", "solar_mw"], width)


def local_date(ts, tz: str = "UTC"):
    """Calendar date of ``ts`` in time zone ``tz``."""
    if tz.upper() == "UTC":
        return utc_date(ts)
    return F.to_date(F.from_utc_timestamp(F.col(ts) if isinstance(ts, str) else ts, tz))


def peak_capacity(load_5min: DataFrame, tz: str = "UTC",
                  headroom: float = CAPACITY_HEADROOM) -> DataFrame:
    """Per calendar day in ``tz`` with a non-NULL bucket: the highest 5-minute mean and capacity."""
    return (load_5min.where(F.col("load_mw").isNotNull())
            .groupBy(local_date("bucket", tz).alias("day"))
            .agg(F.max("load_mw").alias("peak_load_mw"))
            .withColumn("capacity_mw", F.col("peak_load_mw") * F.lit(headroom)))


def align_feeds(load_5min: DataFrame, fuel_5min: DataFrame) -> DataFrame:
    """Buckets present in both dense series (inner join on the bucket)."""
    return load_5min.join(fuel_5min, "bucket", "inner").select(
        "bucket", "load_mw", "wind_mw", "solar_mw")


def trailing_window(df: DataFrame, ts: str, hours: int = 24) -> DataFrame:
    """Rows with ``ts >= max(ts) - hours``, anchored on the data, bound included.

    The newest time is one small aggregate; the filter is then pushed down
    to the scan like any other predicate.
    """
    newest = df.agg(F.max(F.unix_micros(ts)).alias("hi")).first()["hi"]
    if newest is None:
        return df.limit(0)
    cutoff = newest - hours * 3_600_000_000
    return df.where(F.col(ts) >= F.timestamp_micros(F.lit(cutoff)))


def conform_grid_rows(df: DataFrame, region: str = schemas.DEFAULT_REGION) -> DataFrame:
    """Rename to the stored names, add the region, fix the column order.

    Measures become decimal(18,6); a NaN wind or solar value becomes NULL.
    """
    def measure(c):
        v = F.col(c).cast("double")
        return F.when(F.isnan(v), F.lit(None)).otherwise(v).cast(schemas.MEASURE).alias(c)
    return df.select(F.col("bucket").alias("ts"), F.lit(region).alias("region"),
                     *[measure(c) for c in ["load_mw", "capacity_mw", "wind_mw", "solar_mw"]])


def grid_rows(spark: SparkSession, load: DataFrame, fuel: DataFrame, hours: int = 24,
              region: str = schemas.DEFAULT_REGION, tz: str = "UTC") -> DataFrame:
    """Feeds to candidate grid_conditions rows (before the idempotent load).

    Capacity comes from each day's resampled peak (days in ``tz``), taken
    before the match and the cutoff; buckets with no load are dropped after
    the cutoff. Measures stay doubles here; ``conform_grid_rows`` stores them.
    """
    load_5 = resample_load(spark, load)
    fuel_5 = resample_fuel(spark, fuel)
    capacity = peak_capacity(load_5, tz)
    matched = trailing_window(align_feeds(load_5, fuel_5), "bucket", hours)
    return (matched.where(F.col("load_mw").isNotNull())
            .withColumn("day", local_date("bucket", tz))
            .join(broadcast_if_small(capacity.select("day", "capacity_mw")), "day", "left")
            .select(F.col("bucket").alias("ts"), F.lit(region).alias("region"), "load_mw",
                    "capacity_mw", "wind_mw", "solar_mw"))


def _load_time() -> dt.datetime:
    """The load time, an aware UTC instant at whole microseconds."""
    return dt.datetime.now(dt.timezone.utc)


def _micros(stamp: dt.datetime) -> int:
    delta = stamp - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def load_grid(spark: SparkSession, load: DataFrame, fuel: DataFrame, target: str,
              existing: DataFrame | None = None, hours: int = 24,
              tz: str = "UTC") -> tuple[int, dt.datetime]:
    """Append new ERCOT rows from the feeds to the stored grid table at ``target``.

    ``existing`` is the stored table when it spans more than ``target``.
    Returns rows written and the load time stamped on them.
    """
    stamp = _load_time()
    rows = sinks.apply_defaults(
        conform_grid_rows(grid_rows(spark, load, fuel, hours, tz=tz).withColumnRenamed("ts", "bucket")),
        "grid_conditions", stamp)
    sinks.enforce_required(rows, "grid_conditions")
    written = sinks.insert_if_absent(rows, target, schemas.KEYS["grid_conditions"], ["ts"], existing)
    return written, stamp


def weather_rows(payloads: DataFrame) -> DataFrame:
    """Documents to weather rows: earliest fetch wins per (ts, city), then smaller id."""
    unpacked = feeds.unpack_hourly(payloads).where(F.col("ts").isNotNull())
    return sinks.first_per_key(
        unpacked.select("ts", "city", "fetched_at", "payload_id", "temperature_c",
                        "humidity_pct", "wind_speed_kmh"),
        ["ts", "city"], ["fetched_at", "payload_id"])


def load_weather(spark: SparkSession, payloads: DataFrame, target: str,
                 existing: DataFrame | None = None) -> tuple[int, dt.datetime]:
    """Append weather rows whose (ts, city) is not stored yet; returns rows and load time."""
    stamp = _load_time()
    measures = ["temperature_c", "humidity_pct", "wind_speed_kmh"]
    rows = sinks.apply_defaults(
        weather_rows(payloads).select("ts", "city", *[F.col(m).cast(schemas.MEASURE).alias(m) for m in measures]),
        "weather", stamp)
    rows = reliable_checkpoint(rows)  # each document is parsed once, then checked and stored
    sinks.enforce_required(rows, "weather")
    written = sinks.insert_if_absent(rows, target, schemas.KEYS["weather"], ["ts"], existing)
    return written, stamp


# ----------------------------------------------------------------------- jobs

def with_appended(spark: SparkSession, landed: DataFrame, appended: str) -> DataFrame:
    """The stored table: the landed rows plus what this store has appended.

    ``landed`` already holds the rows of the session's own store.
    """
    own = store_dir(spark)
    if not (own and appended.startswith(f"{own}/")) and sinks.table_exists(spark, appended):
        return landed.unionByName(spark.read.parquet(appended))
    return landed


def _written(spark: SparkSession, target: str, stamp: dt.datetime, measures: list[str],
             keys: list[str]) -> DataFrame:
    if not sinks.table_exists(spark, target):
        return None
    df = spark.read.parquet(target).where(
        F.col("ingested_at") == F.timestamp_micros(F.lit(_micros(stamp))))
    return df.select(*keys, *[F.col(m).cast("double").alias(m) for m in measures])


def ingest_grid(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the system-load and fuel-mix feeds into grid_conditions.

    New rows go to ``target`` (the session's store, else a fresh folder per run, unless given); rows
    whose (ts, region) is stored, in the landed table or in ``target``, are
    skipped. Returns the rows this run wrote.
    """
    use_utc(spark)
    target = target or f"{store_dir(spark) or run_dir(spark, 'ingest-grid')}/grid_conditions"
    landed = tables.grid_conditions(spark, root)
    _, stamp = load_grid(spark, tables.load_feed(spark, root), tables.fuel_feed(spark, root),
                         target, with_appended(spark, landed, target))
    measures = ["load_mw", "capacity_mw", "wind_mw", "solar_mw"]
    out = _written(spark, target, stamp, measures, ["ts", "region"])
    if out is None:
        schema = "ts timestamp, region string, " + ", ".join(f"{m} double" for m in measures)
        return spark.createDataFrame([], schema)
    return out


def ingest_weather(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Unpack weather documents and append rows whose (ts, city) is not stored.

    Unreadable documents are skipped. Returns the rows this run wrote.
    """
    use_utc(spark)
    target = target or f"{store_dir(spark) or run_dir(spark, 'ingest-weather')}/weather"
    landed = tables.weather(spark, root)
    _, stamp = load_weather(spark, tables.weather_payloads(spark, root), target,
                            with_appended(spark, landed, target))
    measures = ["temperature_c", "humidity_pct", "wind_speed_kmh"]
    out = _written(spark, target, stamp, measures, ["ts", "city"])
    if out is None:
        schema = "ts timestamp, city string, " + ", ".join(f"{m} double" for m in measures)
        return spark.createDataFrame([], schema)
    return out


def refresh_ingest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load grid feeds and weather documents into their stored tables.

    Each target is loaded on its own, so a failure in one leaves the other's
    completed load in place; the failure is raised after both were tried.
    Returns rows written per target.
    """
    use_utc(spark)
    store = store or store_dir(spark) or run_dir(spark, "refresh-ingest")
    results, errors = [], []
    for name, loader, source in (
        ("grid_conditions", lambda t, e: load_grid(spark, tables.load_feed(spark, root),
                                                   tables.fuel_feed(spark, root), t, e),
         tables.grid_conditions),
        ("weather", lambda t, e: load_weather(spark, tables.weather_payloads(spark, root), t, e),
         tables.weather),
    ):
        target = f"{store}/{name}"
        try:
            written, _ = loader(target, with_appended(spark, source(spark, root), target))
            results.append((name, int(written)))
        except Exception as exc:  # keep the other target's load
            errors.append((name, exc))
    if errors:
        raise RuntimeError(f"ingest failed for {[n for n, _ in errors]}") from errors[0][1]
    schema = StructType([StructField("target", StringType()), StructField("rows_written", LongType())])
    return spark.createDataFrame(results, schema)


# ------------------------------------------------------------- feed reports

def resample_load_5min(spark: SparkSession, root: str) -> DataFrame:
    """The system load feed as a dense 5-minute series of means."""
    use_utc(spark)
    return resample_load(spark, tables.load_feed(spark, root))


def fuel_mix_5min(spark: SparkSession, root: str) -> DataFrame:
    """The fuel-mix feed as a dense 5-minute series of wind and solar."""
    use_utc(spark)
    return resample_fuel(spark, tables.fuel_feed(spark, root))


def daily_peak_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Each day's capacity as 15% headroom over its highest 5-minute mean load."""
    use_utc(spark)
    return peak_capacity(resample_load(spark, tables.load_feed(spark, root)))


def aligned_grid_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Resampled load and fuel-mix series on their shared 5-minute buckets."""
    use_utc(spark)
    return align_feeds(resample_load(spark, tables.load_feed(spark, root)),
                       resample_fuel(spark, tables.fuel_feed(spark, root)))


def load_feed_trailing_day(spark: SparkSession, root: str) -> DataFrame:
    """The load feed's last 24 hours, anchored on its newest time."""
    use_utc(spark)
    return trailing_window(tables.load_feed(spark, root), "Time", 24)


def unpack_weather_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every readable weather document as one row per hourly position."""
    use_utc(spark)
    return feeds.unpack_hourly(tables.weather_payloads(spark, root))


def revisions(unpacked: DataFrame) -> DataFrame:
    """Per (city, hour) given by two or more documents: how its temperature moved.

    First and last values follow the fetch time (ties: smaller payload id
    first, larger last); documents stored twice count twice.
    """
    rows = unpacked.where(F.col("temperature_c").isNotNull())
    first = F.min(F.struct("fetched_at", "payload_id", "temperature_c")).alias("_first")
    last = F.max(F.struct("fetched_at", "payload_id", "temperature_c")).alias("_last")
    return (rows.groupBy("city", "ts")
            .agg(F.count(F.lit(1)).alias("versions"), F.min("temperature_c").alias("min_temp_c"),
                 F.max("temperature_c").alias("max_temp_c"), first, last)
            .where(F.col("versions") >= 2)
            .select("city", "ts", "versions", "min_temp_c", "max_temp_c",
                    (F.col("max_temp_c") - F.col("min_temp_c")).alias("spread_c"),
                    F.col("_first.temperature_c").alias("first_temp_c"),
                    F.col("_last.temperature_c").alias("last_temp_c")))


def forecast_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How each city-hour's temperature changed across successive documents."""
    use_utc(spark)
    return revisions(feeds.unpack_hourly(tables.weather_payloads(spark, root)))
