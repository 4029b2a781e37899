"""Keeps the strain and demand marts up to date by rebuilding only the days that new or late rows touch.

A batch is what landed on one UTC day. Both marts are stored in one folder per day, so a day can be replaced
while the others stay as they are. Batches that wait together are taken in at once: each touched day is rebuilt
one time, and the marts end as if the batches had come one by one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions import time_bucket, utc_date
from gridspark.plans import marts, staging
from gridspark.session import reliable_checkpoint, run_dir, use_utc
from gridspark.sources import tables
from gridspark.sources.sinks import append_rows, table_exists

STRAIN, DEMAND = "fct_grid_strain", "fct_demand_weather"


def landing_day() -> Column:
    """The UTC day on which a row landed; that of its own time if the landing time is missing."""
    return F.coalesce(utc_date("ingested_at"), utc_date("ts"))


def touched_days(rows: DataFrame, weather: DataFrame, keys: list[str]) -> DataFrame:
    """(batch_day, day, rows) for each day of a mart that a batch touches, with the mart's rows of that day after it.

    ``rows`` and ``weather`` hold (``keys``, batch_day): the mart rows that a batch's readings fall into, and those
    that would include its temperatures. A mart row exists from the first batch that has readings for it. The
    first key is the mart row's time.
    """
    day = utc_date(keys[0]).alias("day")
    born = reliable_checkpoint(rows.groupBy(*keys).agg(F.min("batch_day").alias("born")))
    warmed = weather.join(born, keys).where("born <= batch_day").select("batch_day", day)
    touched = rows.select("batch_day", day).union(warmed).distinct()
    sizes = born.groupBy(day, "born").agg(F.count("*").alias("n"))
    return (touched.join(sizes, "day").where("born <= batch_day")
            .groupBy("batch_day", "day").agg(F.sum("n").alias("rows")))


class DailyMarts:
    """Both marts below ``path``, with a log of the batches that they hold."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def mart(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}").drop("day")

    def _waiting(self, sources: list[DataFrame], until: dt.date | None) -> DataFrame:
        """(batch_day, landed) of batches that are new or have gained rows since they were taken in."""
        counts = [s.groupBy(landing_day().alias("batch_day")).agg(F.count("*").alias("landed")) for s in sources]
        landed = counts[0].union(counts[1]).union(counts[2]).groupBy("batch_day").agg(F.sum("landed").alias("landed"))
        if until is not None:
            landed = landed.where(F.col("batch_day") <= F.lit(until))
        log = f"{self.path}/batches"
        if table_exists(self.spark, log):
            taken = self.spark.read.parquet(log).groupBy("batch_day").agg(F.max("landed").alias("before"))
            landed = landed.join(taken, "batch_day", "left").where("before IS NULL OR landed > before").drop("before")
        return reliable_checkpoint(landed)

    def _replace(self, name: str, mart: DataFrame, time: str) -> None:
        """Replaces the days that ``mart`` holds. Spark puts them in place only once all are written."""
        (mart.withColumn("day", utc_date(time)).repartitionByRange("day", time).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{self.path}/{name}"))

    def take_in(self, grid: DataFrame, weather: DataFrame, readings: DataFrame, until: dt.date | None = None) -> DataFrame:
        """Takes in the batches up to ``until`` (all by default); returns (batch_day, mart, day, rows) of what they touched.

        The log is written last. After a failure the same batches are taken in again, which gives the same marts.
        """
        waiting = self._waiting([grid, weather, readings], until)
        if until is not None:
            grid, weather, readings = (s.where(landing_day() <= F.lit(until)) for s in (grid, weather, readings))
        batch, hour = landing_day().alias("batch_day"), time_bucket("ts", "1 hour").alias("hour")
        warm = weather.where("temperature_c IS NOT NULL")
        # The temperature of a strain row is that of the hour that follows, so twelve buckets include one observation.
        including = F.explode(F.sequence(time_bucket("ts") - F.expr("INTERVAL 55 MINUTES"), time_bucket("ts"), F.expr("INTERVAL 5 MINUTES")))
        strain = touched_days(grid.select(time_bucket("ts").alias("bucket"), batch).distinct(),
                              warm.select(including.alias("bucket"), batch).distinct(), ["bucket"])
        demand = touched_days(readings.select(hour, "city", batch).distinct(), warm.select(hour, "city", batch).distinct(), ["hour", "city"])
        touched = reliable_checkpoint(strain.withColumn("mart", F.lit(STRAIN)).unionByName(demand.withColumn("mart", F.lit(DEMAND)))
                                      .join(waiting, "batch_day", "left_semi").select("batch_day", "mart", "day", "rows"))
        days: dict[str, list[dt.date]] = {STRAIN: [], DEMAND: []}
        for r in touched.select("mart", "day").distinct().collect():  # one value per calendar day
            days[r.mart].append(r.day)
        if days[STRAIN]:
            self._replace(STRAIN, marts.grid_strain_index(staging.stage_grid_conditions(_on(grid, days[STRAIN])),
                                                          staging.stage_weather(_on(weather, days[STRAIN], 1))), "bucket")
        if days[DEMAND]:
            self._replace(DEMAND, marts.demand_weather(staging.stage_meter_telemetry(_on(readings, days[DEMAND])),
                                                       staging.stage_weather(_on(weather, days[DEMAND]))), "hour")
        append_rows(waiting, f"{self.path}/batches")
        return touched


def _on(df: DataFrame, days: list[dt.date], later: int = 0) -> DataFrame:
    """Rows of the given days and of ``later`` days after each. Their range is a filter that Parquet can use."""
    wanted = {d + dt.timedelta(k) for d in days for k in range(later + 1)}
    first, end = (F.lit(d).cast("timestamp") for d in (min(wanted), max(wanted) + dt.timedelta(1)))
    return df.where((F.col("ts") >= first) & (F.col("ts") < end) & utc_date("ts").isin(sorted(wanted)))


def refresh_changed_days(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Takes waiting batches into the daily marts below ``path`` (a new folder by default); returns the days rebuilt."""
    use_utc(spark)
    return DailyMarts(spark, path or run_dir(spark, "daily-marts")).take_in(
        tables.grid_conditions(spark, root), tables.weather(spark, root), tables.meter_telemetry(spark, root))
