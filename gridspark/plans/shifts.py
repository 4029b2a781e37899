"""Lasting shifts in a meter's base load, by penalised segmentation.

A meter's power is averaged over five minutes and freed from what heat
explains, by the meter's own least-squares slope. The rest is cut into
stretches of constant load so that the squared deviations plus a penalty
per cut are smallest. The search is exact: a start is only given up once no
later stretch can gain from it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.functions import as_double, time_bucket
from gridspark.plans.marts import hourly_weather
from gridspark.session import use_utc
from gridspark.sources import tables

COOLING_FROM_C = 24.0


def base_load(telemetry: DataFrame, weather: DataFrame) -> DataFrame:
    """(meter_id, slot, base): mean power per meter and five minutes without the part that heat explains.

    Readings of cities and hours without a temperature are left out.
    """
    temps = hourly_weather(weather).where("avg_temp_c IS NOT NULL").select(
        "hour", "city", F.greatest(F.lit(0.0), as_double("avg_temp_c") - COOLING_FROM_C).alias("heat"))
    # Readings are added up per city text first, so that few rows meet the weather.
    sums = (telemetry.groupBy("meter_id", time_bucket("ts", "5 minutes").alias("slot"), "city")
            .agg(F.sum("power_kw").alias("kw"), F.count("power_kw").alias("n"))
            .withColumn("hour", time_bucket("slot", "1 hour")))
    slots = (sums.join(temps, ["hour", "city"]).groupBy("meter_id", "slot")
             .agg((as_double(F.sum("kw")) / F.sum("n")).alias("kw"), (F.sum(F.col("heat") * F.col("n")) / F.sum("n")).alias("heat")))
    fits = slots.groupBy("meter_id").agg(
        F.when(F.max("heat") > F.min("heat"), F.covar_pop("heat", "kw") / F.var_pop("heat")).otherwise(0.0).alias("slope"))
    return slots.join(fits, "meter_id").select("meter_id", "slot", (F.col("kw") - F.col("slope") * F.col("heat")).alias("base"))


def cut_points(values: np.ndarray, shortest: int = 12, penalty: float = 1.0) -> list[int]:
    """Where to cut ``values`` into stretches of at least ``shortest`` with the least squared deviation plus penalties."""
    n = len(values)
    if n < 2 * shortest:
        return []
    centred = values - values.mean()
    sums = np.concatenate([[0.0], np.cumsum(centred)])
    squares = np.concatenate([[0.0], np.cumsum(centred ** 2)])
    cost = np.full(n + 1, np.inf)
    cost[0] = -penalty
    came_from = np.zeros(n + 1, np.int64)
    starts, given_up = np.zeros(1, np.int64), np.full(n + 1, n + 1)
    for end in range(shortest, n + 1):
        if end - shortest >= shortest:
            starts = np.append(starts, end - shortest)
        starts = starts[given_up[starts] > end]
        total = cost[starts] + squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        best = int(total.argmin())
        cost[end], came_from[end] = total[best] + penalty, starts[best]
        # A cut at ``end`` is at least as good as these starts, from where a stretch after it is long enough.
        worse = starts[total > cost[end]]
        given_up[worse] = np.minimum(given_up[worse], end + shortest)
    cuts, at = [], int(came_from[n])
    while at:
        cuts.append(at)
        at = int(came_from[at])
    return cuts[::-1]


def load_shifts(base: DataFrame, shortest: int = 12, penalty: float = 1.0) -> DataFrame:
    """(meter_id, shift_ts, before_kw, after_kw) for each lasting shift in ``base`` (meter_id, slot, base).

    One task holds one meter's five-minute means, about 100,000 a year.
    """
    def shifts(meter: pd.DataFrame) -> pd.DataFrame:
        meter = meter.sort_values("slot")
        values = meter["base"].to_numpy()
        cuts = cut_points(values, shortest, penalty)
        means = [part.mean() for part in np.split(values, cuts)]
        return pd.DataFrame({"meter_id": meter["meter_id"].iloc[0], "shift_ts": meter["slot"].to_numpy()[cuts],
                             "before_kw": means[:-1], "after_kw": means[1:]})

    enough = F.count("*").over(Window.partitionBy("meter_id")) >= 2 * shortest
    return (base.withColumn("_enough", enough).where("_enough").drop("_enough").groupBy("meter_id")
            .applyInPandas(shifts, "meter_id string, shift_ts timestamp, before_kw double, after_kw double"))


def meter_load_shifts(spark: SparkSession, root: str) -> DataFrame:
    """When each meter's base load changed for good, and from what to what."""
    use_utc(spark)
    return load_shifts(base_load(tables.meter_telemetry(spark, root), tables.weather(spark, root)))
