"""Per-meter reports: sessions, reporting intervals, city changes, repeats,
power anomalies, daily energy and rankings.

Meter ids are not spread evenly (a factory-default id is shared by many
devices), so ordered per-meter work runs on (meter, time slice) windows and
groupings rely on partial aggregation; nothing gathers one meter in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.functions import as_double, elapsed_micros, utc_date
from gridspark.operators.joins import broadcast_if_small
from gridspark.operators.quantiles import exact_quantiles
from gridspark.operators.timeseries import previous_timestamp, sessionize
from gridspark.plans import marts
from gridspark.session import reliable_checkpoint
from gridspark.sources import tables


def _telemetry(spark, root):
    return tables.meter_telemetry(spark, root)


def sessions(telemetry: DataFrame, gap_seconds: float = 60) -> DataFrame:
    """Reporting sessions per meter, split by silences longer than ``gap_seconds``."""
    labelled = sessionize(telemetry, ["meter_id"], gap_seconds, "ts", "session_start", count="rows")
    return (labelled.groupBy("meter_id", "session_start")
            .agg(F.max("ts").alias("session_end"), F.sum("rows").cast("long").alias("readings")))


def meter_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each meter's reporting sessions separated by silences over one minute."""
    return sessions(_telemetry(spark, root))


def _seconds(c):
    """Microseconds (possibly a fractional mean) as seconds."""
    c = F.col(c) if isinstance(c, str) else c
    return (c.cast("decimal(38,10)") / F.lit(1_000_000)).cast("double")


def reporting_intervals(telemetry: DataFrame) -> DataFrame:
    """Spacing between consecutive distinct reading times per meter.

    Count, mean, exact lower median (ceil(n/2)-th smallest) and maximum, in
    seconds with microseconds kept. Meters with one distinct time are absent.
    """
    gaps = (previous_timestamp(telemetry, ["meter_id"], "ts", "prev_ts")
            .where(F.col("prev_ts").isNotNull())
            .select("meter_id", elapsed_micros("prev_ts", "ts").alias("gap_us")))
    # The gaps are read by two counting passes and recomputed for the second:
    # a local re-shuffle costs less than writing every gap to shared storage.
    q = exact_quantiles(gaps, ["meter_id"], "gap_us", {"_median": 0.5}, with_stats=True)
    return q.select("meter_id", F.col("n").cast("long").alias("intervals"),
                    _seconds(F.col("sum") / F.col("n")).alias("mean_interval_s"),
                    _seconds("_median").alias("median_interval_s"),
                    _seconds("max").alias("max_interval_s"))


def meter_reporting_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Per meter: count, mean, median and longest interval between readings."""
    return reporting_intervals(_telemetry(spark, root))


def city_changes(telemetry: DataFrame) -> DataFrame:
    """Meters whose readings carry more than one exact city text.

    First and last city come from the earliest and latest reading; ties on
    time take the smallest text. Readings are first reduced by a hash
    aggregate to one row per (meter, city) with its first and last time;
    the struct minima that pick the cities then run over that small table.
    """
    per_city = telemetry.groupBy("meter_id", "city").agg(
        F.min("ts").alias("_first_ts"), F.max("ts").alias("_last_ts"))
    first = F.min(F.struct(F.col("_first_ts"), F.col("city"))).alias("_first")
    last = F.min(F.struct((-F.unix_micros("_last_ts")).alias("_neg"), F.col("city"))).alias("_last")
    return (per_city.groupBy("meter_id")
            .agg(F.count("city").alias("cities"), first, last)
            .where(F.col("cities") > 1)
            .select("meter_id", "cities", F.col("_first.city").alias("first_city"),
                    F.col("_last.city").alias("last_city")))


def meter_city_changes(spark: SparkSession, root: str) -> DataFrame:
    """Meters whose readings carry more than one city."""
    return city_changes(_telemetry(spark, root))


def repeated_readings(telemetry: DataFrame) -> DataFrame:
    """Per meter: times reported more than once, surplus rows, conflicting repeats.

    A repeat conflicts when its rows differ in city, power or voltage (NULL
    equals NULL); the landing time is ignored.
    """
    per_time = telemetry.groupBy("meter_id", "ts").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct(F.struct("city", "power_kw", "voltage_v")).alias("_versions"))
    return (per_time.groupBy("meter_id")
            .agg(F.count_if(F.col("_rows") >= 2).alias("repeated_times"),
                 (F.sum("_rows") - F.count(F.lit(1))).cast("long").alias("extra_rows"),
                 F.count_if(F.col("_versions") > 1).alias("conflicting_times"))
            .where(F.col("repeated_times") > 0))


def duplicate_readings_report(spark: SparkSession, root: str) -> DataFrame:
    """Per meter, repeated readings, surplus rows and disagreeing repeats."""
    return repeated_readings(_telemetry(spark, root))


def power_anomalies(telemetry: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Readings more than ``threshold`` population standard deviations from
    their meter's mean power. The per-meter statistics are joined back with a
    broadcast when their size allows, else a shuffle join that adaptive
    execution splits for skewed meters."""
    p = F.col("power_kw").cast("double")
    stats = telemetry.groupBy("meter_id").agg(
        as_double(F.avg("power_kw")).alias("meter_mean"), F.stddev_pop(p).alias("meter_sd"))
    # One row per meter: materialized once so the size check does not
    # re-aggregate the readings.
    stats = reliable_checkpoint(stats.where(F.col("meter_sd") > 0))
    joined = telemetry.select("ts", "meter_id", "power_kw").join(broadcast_if_small(stats), "meter_id")
    dev = p - F.col("meter_mean")
    return (joined.where(F.abs(dev) > F.lit(threshold) * F.col("meter_sd"))
            .select("ts", "meter_id", p.alias("power_kw"), "meter_mean", "meter_sd",
                    (dev / F.col("meter_sd")).alias("z")))


def meter_power_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Readings far outside their own meter's usual power."""
    return power_anomalies(_telemetry(spark, root))


def daily_energy(telemetry: DataFrame, interval_s: int = 5) -> DataFrame:
    """Energy per (meter, UTC day), each reading standing for ``interval_s`` seconds."""
    return (telemetry.withColumn("day", utc_date("ts"))
            .groupBy("meter_id", "day")
            .agg(F.count(F.lit(1)).alias("readings"), F.sum("power_kw").alias("_kw"))
            .select("meter_id", "day", "readings",
                    as_double(F.col("_kw") * F.lit(interval_s) / F.lit(3600)).alias("energy_kwh")))


def meter_daily_energy(spark: SparkSession, root: str) -> DataFrame:
    """Daily energy per meter."""
    return daily_energy(_telemetry(spark, root))


def ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    """First ``n`` rows by ``order`` with rank 1..n.

    ``orderBy().limit()`` plans as a per-task top-n followed by a merge of
    n rows per task; the rank is numbered over those n rows only.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_consumers(telemetry: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` meters with the highest mean power; ties to the smaller id."""
    means = telemetry.groupBy("meter_id").agg(
        F.avg("power_kw").alias("_avg"), F.count(F.lit(1)).alias("readings"))
    top = ranked(means, [F.desc("_avg"), F.asc("meter_id")], n)
    return top.select("rank", "meter_id", as_double("_avg").alias("avg_power_kw"), "readings")


def top_consuming_meters(spark: SparkSession, root: str) -> DataFrame:
    """The twenty meters with the highest mean power."""
    return top_consumers(_telemetry(spark, root))


def worst_reporters(health: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` meters with the lowest reporting rate; ties to the smaller id."""
    top = ranked(health, [F.asc("reporting_rate"), F.asc("meter_id")], n)
    return top.select("rank", "meter_id", "readings_count", "expected_readings", "reporting_rate")


def worst_reporting_meters(spark: SparkSession, root: str) -> DataFrame:
    """The twenty meters with the lowest reporting rate in the health mart."""
    return worst_reporters(marts.meter_health_frame(spark, root))
