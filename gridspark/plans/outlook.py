"""Demand ahead, silences of meters, and what drives grid strain."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions import as_double, time_bucket, time_slice, utc_date
from gridspark.functions.core import width_micros
from gridspark.operators.timeseries import INTERVAL_SLICE, pair_outages, previous_timestamp
from gridspark.plans import marts, reports
from gridspark.session import use_utc
from gridspark.sources import tables
from gridspark.sources.feeds import unpack_hourly

DRIVERS = ["temperature", "wind", "solar", "meter_demand"]


def expected_demand_ahead(telemetry: DataFrame, unpacked: DataFrame, slopes: DataFrame,
                          setpoint: float = 24.0) -> DataFrame:
    """Forecast temperature and expected demand per (city, hour) after the newest reading.

    The latest document that gives a temperature for an hour decides. Cities
    without a fitted slope keep their rows with a NULL demand.
    """
    newest = telemetry.agg(F.max("ts")).scalar()
    latest = F.max(F.struct("fetched_at", "payload_id", "position", "temperature_c")).alias("_latest")
    ahead = (unpacked.where(F.col("temperature_c").isNotNull() & (F.col("ts") > newest))
             .groupBy("city", "ts").agg(latest)
             .select("city", "ts", F.col("_latest.temperature_c").alias("forecast_temp_c")))
    cooling = F.greatest(F.lit(0.0), F.col("forecast_temp_c") - F.lit(setpoint))
    return (ahead.join(slopes, "city", "left")
            .select("city", "ts", "forecast_temp_c",
                    (F.col("base_kw") + F.coalesce("slope_kw_per_c", F.lit(0.0)) * cooling).alias("expected_kw")))


def demand_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Expected home demand per city for the forecast hours ahead."""
    use_utc(spark)
    return expected_demand_ahead(tables.meter_telemetry(spark, root), unpack_hourly(tables.weather_payloads(spark, root)),
                                 reports.fit_cooling_slope(spark, root))


def silences(telemetry: DataFrame, gap_seconds: float = 60) -> DataFrame:
    """Times between a meter's sessions: meter_id, start, end, and the city of the reading at the start.

    If readings at that instant differ in city, the smallest text counts.
    """
    gaps = (previous_timestamp(telemetry, ["meter_id"], "ts", "start")
            .where(F.unix_micros("ts") - F.unix_micros("start") > F.lit(int(gap_seconds * 1_000_000)))
            .select("meter_id", "start", F.col("ts").alias("end")))
    city = telemetry.groupBy("meter_id", F.col("ts").alias("start")).agg(F.min("city").alias("city"))
    return gaps.join(city, ["meter_id", "start"])


def session_gaps(telemetry: DataFrame, events: DataFrame, width: str = INTERVAL_SLICE) -> DataFrame:
    """Silences per (city, day of their start), their length, and the part spent offline.

    Outages that end with the same recovery overlap, so only the longest of
    them is kept; what is left never overlaps. Silences and outages are then
    cut at slice borders and matched on (meter, slice).
    """
    quiet = silences(telemetry)
    totals = quiet.groupBy("city", utc_date("start").alias("day")).agg(
        F.count(F.lit(1)).alias("silences"), F.sum(F.unix_micros("end") - F.unix_micros("start")).alias("_us"))

    span = quiet.groupBy("meter_id").agg(F.min("start").alias("_first"), F.max("end").alias("_last"))
    outages = (pair_outages(events).groupBy("meter_id", "recovered_ts").agg(F.min("offline_ts").alias("offline_ts"))
               .join(span, "meter_id")
               .select("meter_id", F.greatest("offline_ts", "_first").alias("from"),
                       F.least(F.coalesce("recovered_ts", "_last"), "_last").alias("to")).where("from < to"))

    def sliced(df: DataFrame, start: str, end: str) -> DataFrame:
        return df.withColumn("slice", F.explode(F.sequence(time_slice(start, width), time_slice(end, width))))

    us = width_micros(width)
    begin = F.greatest(F.unix_micros("start"), F.unix_micros("from"), F.col("slice") * us)
    finish = F.least(F.unix_micros("end"), F.unix_micros("to"), (F.col("slice") + 1) * us)
    offline = (sliced(quiet, "start", "end").join(sliced(outages, "from", "to"), ["meter_id", "slice"])
               .groupBy("city", utc_date("start").alias("day"))
               .agg(F.sum(F.greatest(finish - begin, F.lit(0))).alias("_offline_us")))

    def seconds(micros):
        return (micros.cast("decimal(20,0)") / F.lit(1_000_000)).cast("double")

    same = totals["city"].eqNullSafe(offline["city"]) & (totals["day"] == offline["day"])
    return totals.join(offline, same, "left").select(
        totals["city"], totals["day"], "silences", seconds(F.col("_us")).alias("silence_s"),
        seconds(F.coalesce("_offline_us", F.lit(0))).alias("offline_s"))


def meter_session_gaps_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Per city and day, silences between reporting sessions and how much of them was an outage."""
    use_utc(spark)
    return session_gaps(tables.meter_telemetry(spark, root), tables.meter_events(spark, root))


def driver_effects(index: DataFrame, grid: DataFrame, telemetry: DataFrame) -> DataFrame:
    """How strain moves with each driver alone (corr) and with all together (joint_effect).

    Joint effects are the coefficients of one least-squares fit over
    variables in units of their standard deviation. The fit needs only the
    covariances, which are partial aggregates over the buckets.
    """
    bucket = time_bucket("ts", "5 minutes").alias("bucket")
    supply = grid.groupBy(bucket).agg(as_double(F.avg("wind_mw")).alias("wind"), as_double(F.avg("solar_mw")).alias("solar"))
    demand = telemetry.groupBy(bucket).agg(as_double(F.avg("power_kw")).alias("meter_demand"))
    names = [*DRIVERS, "strain_ratio"]
    rows = (index.select("bucket", "strain_ratio", F.col("statewide_temp_c").alias("temperature"))
            .join(supply, "bucket").join(demand, "bucket").select(*names).dropna())
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    sums = rows.agg(F.count(F.lit(1)).alias("n"), *[(F.min(c) < F.max(c)).alias(f"varies_{c}") for c in names],
                    *[F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i, j in pairs]).first()
    varies = np.array([bool(sums[f"varies_{c}"]) for c in names])
    corr = np.zeros((len(names), len(names)))
    for i, j in pairs:
        if varies[i] and varies[j]:
            corr[i, j] = corr[j, i] = sums[f"c_{i}_{j}"] / np.sqrt(sums[f"c_{i}_{i}"] * sums[f"c_{j}_{j}"])
    k = len(DRIVERS)
    unique = varies.all() and np.linalg.matrix_rank(corr[:k, :k], tol=1e-9) == k
    joint = np.linalg.solve(corr[:k, :k], corr[:k, k]).tolist() if unique else [None] * k
    out = [(name, sums["n"], float(corr[i, k]) if varies[i] and varies[k] else None, joint[i]) for i, name in enumerate(DRIVERS)]
    return index.sparkSession.createDataFrame(out, "driver string, buckets long, corr double, joint_effect double")


def strain_drivers(spark: SparkSession, root: str) -> DataFrame:
    """How strongly grid strain moves with temperature, wind, solar and home demand."""
    use_utc(spark)
    return driver_effects(marts.grid_strain_frame(spark, root), tables.grid_conditions(spark, root),
                          tables.meter_telemetry(spark, root))
