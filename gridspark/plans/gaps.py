"""Estimates the system load in the holes of the load feed, each with an error band."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.functions import time_slice
from gridspark.functions.core import width_micros
from gridspark.operators.smoothing import smooth
from gridspark.plans import ingest
from gridspark.session import reliable_checkpoint

FEWEST_KNOWN = 24
AROUND = 144  # known buckets used on each side of a day with holes, at least
BAND = 1.96   # standard errors on each side that hold 95% of normal errors


def fill_gaps(series: DataFrame, step: str = "5 minutes") -> DataFrame:
    """(bucket, observed_mw, estimate_mw, low_mw, high_mw) from a dense series (bucket, load_mw) with NULLs in its holes.

    Known buckets keep their load. Each day with holes is smoothed in a task of its own, together with the
    nearest known buckets before and after it, however far away they are. With fewer than 24 known buckets the
    holes stay empty.
    """
    series = reliable_checkpoint(series.withColumn("day", time_slice("bucket", "1 day")))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # one row a day
    days = reliable_checkpoint(series.groupBy("day").agg(F.count("load_mw").alias("known"), F.count("*").alias("buckets"))
                               .withColumn("before", F.coalesce(F.sum("known").over(earlier), F.lit(0))))
    total = days.agg(F.sum("known")).first()[0] or 0
    place = F.row_number().over(Window.partitionBy("day").orderBy("bucket")) - 1
    known = (series.where("load_mw IS NOT NULL").withColumn("place", place).join(days, "day")
             .select(F.floor((F.col("before") + F.col("place")) / AROUND).alias("block"), "bucket", "load_mw"))
    first, last = F.floor(F.col("before") / AROUND) - 1, F.floor((F.col("before") + F.col("known")) / AROUND) + 1
    wanted = (days.where((F.col("known") < F.col("buckets")) & F.lit(total >= FEWEST_KNOWN))
              .select("day", F.explode(F.sequence(first, last)).alias("block")))
    holes = series.where("load_mw IS NULL").join(wanted.select("day").distinct(), "day", "left_semi")
    pieces = wanted.join(known, "block").select("day", "bucket", "load_mw").unionByName(holes.select("day", "bucket", "load_mw"))
    width = width_micros(step)

    def estimate(piece: pd.DataFrame) -> pd.DataFrame:
        piece = piece.sort_values("at")
        mean, error = smooth(piece["at"].to_numpy() // width, piece["load_mw"].to_numpy(float))
        filled = pd.DataFrame({"at": piece["at"], "mean": mean, "off": BAND * error})
        return filled[piece["load_mw"].isna()]

    filled = (pieces.select("day", F.unix_micros("bucket").alias("at"), "load_mw").groupBy("day")
              .applyInPandas(estimate, "at long, mean double, off double"))
    return (series.join(filled.withColumn("bucket", F.timestamp_micros("at")), "bucket", "left")
            .select("bucket", F.col("load_mw").alias("observed_mw"), F.coalesce("load_mw", "mean").alias("estimate_mw"),
                    F.coalesce("load_mw", F.col("mean") - F.col("off")).alias("low_mw"),
                    F.coalesce("load_mw", F.col("mean") + F.col("off")).alias("high_mw")))


def fill_load_gaps(spark: SparkSession, root: str) -> DataFrame:
    """The five-minute system load with estimates and 95% bands where the feed has holes."""
    return fill_gaps(ingest.resample_load_5min(spark, root))
