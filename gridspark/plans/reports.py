"""City, grid and telemetry reports built on the staged tables and the marts.

Groupings aggregate partially on every task before their shuffle, so a city
or meter holding a large share of the rows never lands whole in one task.
Lookups (cities, latest temperatures) are broadcast only after their row
count is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark import schemas
from gridspark.functions import (
    as_double,
    elapsed_micros,
    expected_power_kw,
    hour_of_day,
    time_bucket,
    time_slice,
    utc_date,
)
from gridspark.operators.joins import broadcast_if_small
from gridspark.operators.quantiles import exact_quantiles
from gridspark.operators.timeseries import latest_per_key, sessionize
from gridspark.plans import marts, staging
from gridspark.sources.feeds import unpack_hourly
from gridspark.sources import tables


def _telemetry(spark, root):
    return tables.meter_telemetry(spark, root)


# ------------------------------------------------------------- city and hour

def city_meter_counts(telemetry: DataFrame) -> DataFrame:
    """Distinct meters and readings per (hour, exact city text)."""
    return (telemetry.withColumn("hour", time_bucket("ts", "1 hour"))
            .groupBy("hour", "city")
            .agg(F.count_distinct("meter_id").alias("meters"), F.count(F.lit(1)).alias("readings")))


def city_meter_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct meters reporting, and readings, per city and hour."""
    return city_meter_counts(_telemetry(spark, root))


def approx_distinct_meters(telemetry: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct meters per (hour, city), exact readings.

    Each group holds a fixed-size sketch (about 12 KB at 1% relative error);
    small groups are counted almost exactly by the sketch's linear counting.
    """
    return (telemetry.withColumn("hour", time_bucket("ts", "1 hour"))
            .groupBy("hour", "city")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.approx_count_distinct("meter_id", rsd).cast("double").alias("meters_est")))


def approx_distinct_meters_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct meters per city and hour in fixed memory per group."""
    return approx_distinct_meters(_telemetry(spark, root))


def approx_power_quantiles(telemetry: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 95th percentile of power per (hour, city).

    ``percentile_approx`` keeps a bounded-size summary per group whose rank
    error is at most n / ``accuracy``, and returns values of the group.
    """
    pct = F.percentile_approx(F.col("power_kw").cast("double"), [0.5, 0.95], accuracy)
    return (telemetry.withColumn("hour", time_bucket("ts", "1 hour"))
            .groupBy("hour", "city")
            .agg(F.count(F.lit(1)).alias("readings"), pct.alias("_p"))
            .select("hour", "city", "readings",
                    F.col("_p")[0].alias("p50_kw"), F.col("_p")[1].alias("p95_kw")))


def approx_power_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50 and p95 of meter power per city and hour, bounded rank error."""
    return approx_power_quantiles(_telemetry(spark, root))


def city_daily_power_quantiles(telemetry: DataFrame) -> DataFrame:
    """Exact nearest-rank p50 and p95 of power per (city, UTC day)."""
    df = telemetry.withColumn("day", utc_date("ts"))
    q = exact_quantiles(df, ["city", "day"], "power_kw", {"p50_kw": 0.5, "p95_kw": 0.95})
    return q.select("city", "day", F.col("n").cast("long").alias("readings"), "p50_kw", "p95_kw")


def city_daily_power_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and 95th-percentile meter power per city and day."""
    return city_daily_power_quantiles(_telemetry(spark, root))


def load_profile(telemetry: DataFrame) -> DataFrame:
    """Readings, distinct meters and mean power per (city, UTC hour of day)."""
    return (telemetry.withColumn("hour_of_day", hour_of_day("ts"))
            .groupBy("city", "hour_of_day")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_distinct("meter_id").alias("meters"),
                 as_double(F.avg("power_kw")).alias("avg_power_kw")))


def city_hourly_load_profile(spark: SparkSession, root: str) -> DataFrame:
    """Daily load shape per city: mean meter power by hour of day."""
    return load_profile(_telemetry(spark, root))


def peak_demand_hour(demand: DataFrame) -> DataFrame:
    """Per city, the hour of highest mean demand (earliest on ties) and its temperature."""
    best = F.max(F.struct(F.col("avg_power_kw"), (-F.unix_micros("hour")).alias("_neg"),
                          F.col("hour"), F.col("avg_temp_c"))).alias("_best")
    return demand.groupBy("city").agg(best).select(
        "city", F.col("_best.hour").alias("hour"), F.col("_best.avg_power_kw").alias("avg_power_kw"),
        F.col("_best.avg_temp_c").alias("avg_temp_c"))


def city_peak_demand_hour(spark: SparkSession, root: str) -> DataFrame:
    """For each city, its peak mean-demand hour and the temperature then."""
    return peak_demand_hour(marts.demand_weather_frame(spark, root))


def demand_temperature_corr(demand: DataFrame) -> DataFrame:
    """Pearson correlation of hourly demand and temperature per city.

    NULL when fewer than two hours or either series is constant.
    """
    rows = demand.where(F.col("avg_temp_c").isNotNull())
    spread = F.stddev_pop("avg_power_kw") * F.stddev_pop("avg_temp_c")
    return rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("hours"),
        F.try_divide(F.covar_pop("avg_power_kw", "avg_temp_c"), spread).alias("corr"))


def demand_temperature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per city, how strongly hourly demand follows temperature."""
    return demand_temperature_corr(marts.demand_weather_frame(spark, root))


def cooling_slope(demand: DataFrame, setpoint: float = 24.0) -> DataFrame:
    """Least-squares fit per city of ``avg_power_kw = base + slope * max(0, temp - setpoint)``.

    The closed-form solution from per-city sums (slope = cov(x, y) / var(x),
    base = mean(y) - slope * mean(x)), so training is one partial aggregate.
    With constant x the slope is NULL and the base is the mean of y.
    """
    rows = (demand.where(F.col("avg_temp_c").isNotNull())
            .withColumn("_x", F.greatest(F.lit(0.0), F.col("avg_temp_c") - F.lit(setpoint)))
            .withColumn("_y", F.col("avg_power_kw")))
    fit = rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("_x").alias("_mx"), F.avg("_y").alias("_my"),
        F.covar_pop("_x", "_y").alias("_cxy"), F.var_pop("_x").alias("_vx"),
        F.min("_x").alias("_xmin"), F.max("_x").alias("_xmax"))
    slope = F.when(F.col("_xmax") > F.col("_xmin"), F.col("_cxy") / F.col("_vx"))
    return (fit.withColumn("slope_kw_per_c", slope)
            .withColumn("base_kw", F.when(F.col("slope_kw_per_c").isNull(), F.col("_my"))
                        .otherwise(F.col("_my") - F.col("slope_kw_per_c") * F.col("_mx")))
            .select("city", "hours", "base_kw", "slope_kw_per_c"))


def fit_cooling_slope(spark: SparkSession, root: str) -> DataFrame:
    """Learn per city the base load and cooling slope above 24 degrees."""
    return cooling_slope(marts.demand_weather_frame(spark, root))


def latest_temperatures(weather: DataFrame) -> DataFrame:
    """Newest weather row per exact city text: city, latest_ts, temperature_c (may be NULL)."""
    return latest_per_key(weather, ["city"], "ts", ["temperature_c"])


def city_latest_temperature(cities: DataFrame, weather: DataFrame,
                            default: float = schemas.DEFAULT_TEMP_C) -> DataFrame:
    latest = latest_temperatures(weather)
    return (cities.select("city").join(latest, "city", "left")
            .select("city", "latest_ts",
                    F.coalesce(F.col("temperature_c").cast("double"), F.lit(default)).alias("temperature_c")))


def latest_city_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Each known city's newest stored temperature, 30 degrees when missing."""
    return city_latest_temperature(tables.cities(spark, root), tables.weather(spark, root))


def enrich_latest_temp(readings: DataFrame, weather: DataFrame,
                       default: float = schemas.DEFAULT_TEMP_C) -> DataFrame:
    """Attach ``temp_c``: the newest temperature of the reading's exact city text.

    The lookup has one row per weather city, so it is broadcast after a size
    check; a NULL newest value or an unknown city gives ``default``.
    """
    latest = latest_temperatures(weather).select("city", F.col("temperature_c").alias("_t"))
    return (readings.join(broadcast_if_small(latest), "city", "left")
            .withColumn("temp_c", F.coalesce(F.col("_t").cast("double"), F.lit(default)))
            .drop("_t"))


def score_expected_demand(readings: DataFrame, weather: DataFrame) -> DataFrame:
    enriched = enrich_latest_temp(readings.select("ts", "meter_id", "city", "power_kw"), weather)
    expected = expected_power_kw("temp_c")
    return enriched.select(
        "ts", "meter_id", "city", as_double("power_kw").alias("power_kw"), "temp_c",
        expected.alias("expected_kw"),
        (F.col("power_kw").cast("double") - expected).alias("excess_kw"))


def expected_meter_demand(spark: SparkSession, root: str) -> DataFrame:
    """Score each reading against the demand its city's temperature implies."""
    return score_expected_demand(_telemetry(spark, root), tables.weather(spark, root))


def weather_asof(readings: DataFrame, weather: DataFrame, width: str = "1 hour") -> DataFrame:
    """Attach to each reading the newest weather row of its city at or before its ts.

    Each weather row is valid from its ts until the city's next weather ts
    (weather holds one row per city and time, so it grows with hours times
    cities, never with readings). Validity intervals are cut into ``width``
    slices and equi-joined to the readings on (city, slice) with a range
    filter: a hash join, not a per-city nested loop. Readings after a
    city's last weather row take that row from a one-row-per-city lookup.
    """
    w = weather.select("city", F.col("ts").alias("weather_ts"), "temperature_c", "humidity_pct")
    w = w.withColumn("_until", F.lead("weather_ts").over(
        Window.partitionBy("city").orderBy("weather_ts")))
    hi = F.coalesce(F.col("_until"), F.col("weather_ts"))
    intervals = w.withColumn("_s", F.explode(F.sequence(time_slice("weather_ts", width),
                                                         time_slice(hi, width))))
    intervals = broadcast_if_small(intervals)
    tail = broadcast_if_small(
        w.where(F.col("_until").isNull())
        .select(F.col("city").alias("_tcity"), F.col("weather_ts").alias("_tts"),
                F.col("temperature_c").alias("_ttemp"), F.col("humidity_pct").alias("_thum")))
    r = readings.select("ts", "meter_id", "city", "power_kw").withColumn("_s", time_slice("ts", width))
    cond = [r.city == intervals.city, r._s == intervals._s, intervals.weather_ts <= r.ts,
            intervals._until.isNull() | (r.ts < intervals._until)]
    first = r.join(intervals, cond, "left").select(
        r.ts, r.meter_id, r.city, r.power_kw, intervals.weather_ts,
        intervals.temperature_c, intervals.humidity_pct)
    beyond = (F.col("weather_ts").isNull() & (F.col("city") == F.col("_tcity"))
              & (F.col("ts") >= F.col("_tts")))
    return (first.join(tail, beyond, "left")
            .select("ts", "meter_id", "city", "power_kw",
                    F.coalesce("weather_ts", "_tts").alias("weather_ts"),
                    F.when(F.col("weather_ts").isNotNull(), F.col("temperature_c"))
                    .otherwise(F.col("_ttemp")).alias("temperature_c"),
                    F.when(F.col("weather_ts").isNotNull(), F.col("humidity_pct"))
                    .otherwise(F.col("_thum")).alias("humidity_pct")))


def telemetry_weather_asof(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with its city's most recent weather observation at or before it."""
    return weather_asof(_telemetry(spark, root), tables.weather(spark, root))


def _folded(c):
    """Lower-cased text without leading or trailing Unicode white space."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def unknown_cities(telemetry: DataFrame, cities: DataFrame) -> DataFrame:
    """City texts in readings that equal no known city, with counts and a likely match.

    ``canonical`` compares after trimming Unicode white space and lower-casing.
    """
    known = broadcast_if_small(cities.select("city"))
    counts = (telemetry.groupBy("city")
              .agg(F.count(F.lit(1)).alias("readings"), F.count_distinct("meter_id").alias("meters")))
    unknown = counts.join(known, "city", "left_anti")
    canon = cities.select(_folded(F.col("city")).alias("_fold"), F.col("city").alias("canonical"))
    canon = broadcast_if_small(canon.groupBy("_fold").agg(F.min("canonical").alias("canonical")))
    return (unknown.withColumn("_fold", _folded(F.col("city")))
            .join(canon, "_fold", "left")
            .select("city", "readings", "meters", "canonical"))


def unknown_city_readings(spark: SparkSession, root: str) -> DataFrame:
    """City texts in readings matching no known city, and the city they likely mean."""
    return unknown_cities(_telemetry(spark, root), tables.cities(spark, root))


def weatherless_hours(telemetry: DataFrame, weather: DataFrame, cities: DataFrame) -> DataFrame:
    """(hour, known city) with readings but no non-NULL temperature in that hour."""
    known = broadcast_if_small(cities.select("city"))
    demand = (telemetry.join(known, "city", "left_semi")
              .withColumn("hour", time_bucket("ts", "1 hour"))
              .groupBy("hour", "city").agg(F.count(F.lit(1)).alias("readings")))
    have = (weather.where(F.col("temperature_c").isNotNull())
            .select(time_bucket("ts", "1 hour").alias("hour"), "city").distinct())
    return demand.join(have, ["hour", "city"], "left_anti").select("hour", "city", "readings")


def missing_weather_hours(spark: SparkSession, root: str) -> DataFrame:
    """City-hours with readings but no usable temperature."""
    return weatherless_hours(_telemetry(spark, root), tables.weather(spark, root),
                             tables.cities(spark, root))


def lateness(telemetry: DataFrame, late_after_s: int = 15 * 60) -> DataFrame:
    """Per reading hour: rows, rows landed more than ``late_after_s`` late, worst lag."""
    lag_us = elapsed_micros("ts", "ingested_at")
    return (telemetry.withColumn("hour", time_bucket("ts", "1 hour"))
            .groupBy("hour")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(lag_us > F.lit(late_after_s * 1_000_000)).alias("late_rows"),
                 (F.max(lag_us).cast("decimal(20,0)") / F.lit(1_000_000)).cast("double")
                 .alias("max_lag_s")))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per reading hour, readings landed over 15 minutes late and the worst delay."""
    return lateness(_telemetry(spark, root))


def is_excursion(voltage: str = "voltage_v", lo: str = "228", hi: str = "252") -> Column:
    """Whether a voltage lies below ``lo`` or above ``hi`` (bounds pass)."""
    v = F.col(voltage)
    return (v < F.lit(lo).cast("decimal(18,6)")) | (v > F.lit(hi).cast("decimal(18,6)"))


def voltage_outside(telemetry: DataFrame, lo: str = "228", hi: str = "252") -> DataFrame:
    """Readings with voltage below ``lo`` or above ``hi`` (bounds pass, NULL passes)."""
    return telemetry.where(is_excursion("voltage_v", lo, hi)).select("ts", "meter_id", "city", "voltage_v")


def voltage_excursions(spark: SparkSession, root: str) -> DataFrame:
    """Readings more than 5% from the 240-volt nominal."""
    return voltage_outside(_telemetry(spark, root))


# ----------------------------------------------------------------------- grid

def regional_strain(stg_grid: DataFrame) -> DataFrame:
    """Strain per (region, 5-minute bucket) with the pooled index's thresholds."""
    return marts.strain_rollup(stg_grid, ("region",)).select(
        "region", "bucket", "load_mw", "strain_ratio", "strain_level")


def regional_strain_5min(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute strain per region rather than pooled."""
    return regional_strain(staging.stage_grid_conditions(tables.grid_conditions(spark, root)))


def renewable_share(grid: DataFrame) -> DataFrame:
    """Wind plus solar per (region, bucket): mean MW and share of load.

    Only rows with both wind and solar count towards the two measures.
    """
    both = F.col("wind_mw").isNotNull() & F.col("solar_mw").isNotNull()
    ren = F.when(both, F.col("wind_mw") + F.col("solar_mw"))
    return (grid.withColumn("bucket", time_bucket("ts", "5 minutes"))
            .groupBy("region", "bucket")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg(ren).alias("_mean"), F.sum(ren).alias("_ren"),
                 F.sum(F.when(both, F.col("load_mw"))).alias("_load"))
            .select("region", "bucket", "rows", as_double("_mean").alias("renewable_mw"),
                    as_double(F.try_divide("_ren", "_load")).alias("share")))


def renewable_share_5min(spark: SparkSession, root: str) -> DataFrame:
    """Share of load met by wind and solar per region and five-minute bucket."""
    return renewable_share(tables.grid_conditions(spark, root))


def daily_strain(index: DataFrame) -> DataFrame:
    """Daily roll-up of the strain index."""
    lvl = F.col("strain_level")
    return (index.withColumn("day", utc_date("bucket"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("buckets"),
                 F.count_if(lvl == "NORMAL").alias("normal"),
                 F.count_if(lvl == "ELEVATED").alias("elevated"),
                 F.count_if(lvl == "CRITICAL").alias("critical"),
                 F.max("load_mw").alias("peak_load_mw"),
                 F.max("strain_ratio").alias("max_strain_ratio"),
                 F.avg("statewide_temp_c").alias("mean_temp_c")))


def daily_grid_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts per strain level, peak load, highest ratio and mean temperature."""
    return daily_strain(marts.grid_strain_frame(spark, root))


def critical_episodes(index: DataFrame, step_seconds: int = 300) -> DataFrame:
    """Maximal runs of CRITICAL buckets exactly ``step_seconds`` apart.

    A run breaks at a missing bucket or a bucket of another level: among the
    CRITICAL rows, a new episode starts wherever the previous CRITICAL bucket
    is more than one step earlier.
    """
    crit = index.where(F.col("strain_level") == "CRITICAL").select("bucket", "strain_ratio")
    starts = sessionize(crit.select("bucket"), [], step_seconds, "bucket", "episode_start", "1 day")
    return (crit.join(starts, "bucket")
            .groupBy("episode_start")
            .agg(F.max("bucket").alias("episode_end"), F.count(F.lit(1)).alias("buckets"),
                 F.max("strain_ratio").alias("peak_ratio")))


def grid_strain_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Continuous critical-strain episodes with their length and peak ratio."""
    return critical_episodes(marts.grid_strain_frame(spark, root))



def capacity_headroom(grid: DataFrame, near: str = "0.95") -> DataFrame:
    """Per region and UTC day: peak load, largest stated capacity, and rows near or past it.

    A row is near capacity when load >= ``near`` x its own capacity and past
    it when load > capacity; rows without a positive capacity count in
    neither.
    """
    cap = F.col("capacity_mw")
    has_cap = cap.isNotNull() & (cap > 0)
    return (grid.withColumn("day", utc_date("ts"))
            .groupBy("region", "day")
            .agg(F.count(F.lit(1)).alias("rows"),
                 as_double(F.max("load_mw")).alias("peak_load_mw"),
                 as_double(F.max("capacity_mw")).alias("max_capacity_mw"),
                 F.count_if(has_cap & (F.col("load_mw") >= cap * F.lit(near).cast("decimal(4,2)")))
                 .alias("near_capacity_rows"),
                 F.count_if(has_cap & (F.col("load_mw") > cap)).alias("over_capacity_rows")))


def regional_capacity_headroom(spark: SparkSession, root: str) -> DataFrame:
    """Which regions and days ran near or past their stated capacity."""
    return capacity_headroom(tables.grid_conditions(spark, root))


def forecast_error(unpacked: DataFrame, weather: DataFrame) -> DataFrame:
    """Error of document temperatures against the stored value, by whole hours of lead.

    Lead is the hour's time minus the document's fetch time, floored to
    hours; negative leads are past hours a document repeats. Only pairs
    where both values are known count.
    """
    truth = weather.where(F.col("temperature_c").isNotNull()).select(
        "city", "ts", F.col("temperature_c").cast("double").alias("_stored"))
    pairs = (unpacked.where(F.col("temperature_c").isNotNull())
             .join(truth, ["city", "ts"], "inner")
             .withColumn("lead_hours", F.floor(elapsed_micros("fetched_at", "ts") / F.lit(3_600_000_000))
                         .cast("long"))
             .withColumn("_err", F.col("temperature_c") - F.col("_stored")))
    return pairs.groupBy("lead_hours").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(F.abs("_err")).alias("mean_abs_error_c"),
        F.avg("_err").alias("bias_c"), F.max(F.abs("_err")).alias("max_abs_error_c"))


def forecast_error_by_lead(spark: SparkSession, root: str) -> DataFrame:
    """How far document temperatures are from the stored values, by hours ahead."""
    return forecast_error(unpack_hourly(tables.weather_payloads(spark, root)), tables.weather(spark, root))
