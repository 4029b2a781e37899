"""Energy per meter and settlement interval from the actual reading times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.functions.core import width_micros
from gridspark.operators.timeseries import DEFAULT_SLICE, SLICE
from gridspark.plans.storage import first_arrived
from gridspark.sources import tables

LONGEST_GAP_S = 60
INTERVAL = "15 minutes"


def interval_energy(readings: DataFrame, interval: str = INTERVAL, longest_gap_s: int = LONGEST_GAP_S,
                    width: str = DEFAULT_SLICE) -> DataFrame:
    """(meter_id, interval_start, covered_s, energy_kwh) from readings with one row per meter and time.

    Power runs in a straight line between successive readings at most ``longest_gap_s`` apart; longer gaps are
    not covered. A line across an interval's border is cut there. Readings are sorted per meter and time slice;
    the last ones of a slice are also given to the next slice, so lines across slices need no join.
    """
    gap, step, slice_us = longest_gap_s * 1_000_000, width_micros(interval), width_micros(width)
    if gap > min(step, slice_us):
        raise ValueError("the longest gap must fit into an interval and a time slice")
    t = F.col("t")
    r = readings.select("meter_id", F.unix_micros("ts").alias("t"), F.col("power_kw").cast("double").alias("kw"))
    slices = F.sequence(F.floor(t / slice_us), F.floor((t + gap) / slice_us))
    before = Window.partitionBy("meter_id", SLICE).orderBy("t")
    lines = (r.withColumn(SLICE, F.explode(slices))
             .withColumn("t0", F.lag("t").over(before)).withColumn("kw0", F.lag("kw").over(before))
             .where((F.floor(t / slice_us) == F.col(SLICE)) & (t - F.col("t0") <= gap)))
    border = t - F.pmod(t, F.lit(step))
    cut = F.greatest(border, F.col("t0"))  # where the later interval's part begins
    kw_cut = F.col("kw0") + (F.col("kw") - F.col("kw0")) * (cut - F.col("t0")) / (t - F.col("t0"))
    parts = F.array(F.struct((F.col("t0") - F.pmod("t0", F.lit(step))).alias("start"), (cut - F.col("t0")).alias("us"),
                             ((F.col("kw0") + kw_cut) / 2).alias("mean_kw")),
                    F.struct(border.alias("start"), (t - cut).alias("us"), ((kw_cut + F.col("kw")) / 2).alias("mean_kw")))
    return (lines.select("meter_id", F.inline(parts)).where("us > 0").groupBy("meter_id", "start")
            .agg(F.sum("us").alias("us"), F.sum(F.col("mean_kw") * F.col("us")).alias("kw_us"))
            .select("meter_id", F.timestamp_micros("start").alias("interval_start"),
                    (F.col("us") / 1e6).alias("covered_s"), (F.col("kw_us") / 3.6e9).alias("energy_kwh")))


def meter_interval_energy(spark: SparkSession, root: str) -> DataFrame:
    """Energy per meter and quarter of an hour, with the seconds that readings cover."""
    return interval_energy(first_arrived(tables.meter_telemetry(spark, root)))
