"""Active meters and typical power of any range of days, from small stored daily summaries.

One row per city and day holds the number of readings and two sketches of bounded size: one estimates
distinct meters, the other quantiles of power. Sketches of several days merge into one, so a question about a
range of days never reads the readings again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions import utc_date
from gridspark.session import reliable_checkpoint, run_dir, use_utc
from gridspark.sources import tables
from gridspark.sources.sinks import table_exists

METER_SKETCH_BITS = 13    # 8,192 registers: a standard error of about 1%
POWER_SKETCH_SIZE = 800   # a rank error of about 0.4%


def summarize_days(readings: DataFrame) -> DataFrame:
    """(city, day, readings, meters, power): counts and sketches. Partial aggregates, so a hot city is no hot task."""
    return (readings.groupBy("city", utc_date("ts").alias("day"))
            .agg(F.count("*").alias("readings"), F.hll_sketch_agg("meter_id", METER_SKETCH_BITS).alias("meters"),
                 F.kll_sketch_agg_double(F.col("power_kw").cast("double"), POWER_SKETCH_SIZE).alias("power")))


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(F.sum("readings").alias("readings"), F.hll_union_agg("meters").alias("meters"),
                                        F.kll_merge_agg_double("power", POWER_SKETCH_SIZE).alias("power"))


def _answers(merged: DataFrame, *keys: str) -> DataFrame:
    return merged.select(*keys, "readings", F.hll_sketch_estimate("meters").cast("double").alias("meters_est"),
                         F.kll_sketch_get_quantile_double("power", F.lit(0.5)).alias("p50_kw"),
                         F.kll_sketch_get_quantile_double("power", F.lit(0.95)).alias("p95_kw"))


def add_readings(spark: SparkSession, path: str, readings: DataFrame) -> None:
    """Takes new readings, late ones too, into the summaries below ``path``.

    Only the days that they fall on are written again, from the stored summary and the new readings. The same
    readings must not be added twice.
    """
    new = reliable_checkpoint(summarize_days(readings))
    if table_exists(spark, path):
        days = [r.day for r in new.select("day").distinct().collect()]  # one value per calendar day
        stored = spark.read.parquet(path).where(F.col("day").isin(days)).select(new.columns)
        new = reliable_checkpoint(_merged(stored.unionByName(new), "city", "day"))
    (new.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def usage_between(summaries: DataFrame, first_day, last_day) -> DataFrame:
    """(city, readings, meters_est, p50_kw, p95_kw) over the days from ``first_day`` to ``last_day``, both included."""
    chosen = summaries.where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
    return _answers(_merged(chosen, "city"), "city")


def trailing_usage(summaries: DataFrame, days: int = 7) -> DataFrame:
    """For each stored city and day, the usage of the ``days`` calendar days that end with it."""
    ends = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    spread = summaries.withColumn("day", ends).join(summaries.select("city", "day"), ["city", "day"], "left_semi")
    return _answers(_merged(spread, "city", "day"), "city", "day")


def trailing_week_usage(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Stores a summary per city and day in a new folder (or adds to ``path``) and returns each day's trailing week."""
    use_utc(spark)
    path = path or f"{run_dir(spark, 'usage')}/daily"
    add_readings(spark, path, tables.meter_telemetry(spark, root))
    return trailing_usage(spark.read.parquet(path))
