"""Next-hour strain forecast.

For every five-minute bucket of the strain index, predict the strain ratio
and level one hour ahead. The model is linear per UTC hour of day in the
change of the ratio over the hour:

    ratio(t + 1h) - ratio(t) = b0 + b1 * (temp(t + 1h) - temp(t))
                                  + b2 * (ratio(t) - ratio(t - 1h))
                                  + b3 * relative change of mean meter power over the last hour

``temp(t)`` is the statewide mean temperature of the hour from ``t`` and ``temp(t
+ 1h)`` that of the hour after it, both from weather rows that had landed by ``t``. Training uses the buckets before a time cutoff;
the rest are held out. The fit is closed-form ridge least squares from
per-hour sums of products: one partial aggregate, then a 4x4 solve per
hour of day on the driver (24 small systems, not data).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from gridspark import schemas
from gridspark.functions import hour_of_day, shift_time, time_bucket
from gridspark.plans import marts
from gridspark.session import reliable_checkpoint, use_utc
from gridspark.sources import tables

FEATURES = ["d_temp", "momentum", "d_power"]


def _level(ratio) -> F.Column:
    r = F.col(ratio)
    return (F.when(r >= F.lit(float(schemas.CRITICAL_AT)), "CRITICAL")
            .when(r >= F.lit(float(schemas.ELEVATED_AT)), "ELEVATED").otherwise("NORMAL"))


def expected_temperature(weather: DataFrame, horizon_s: int = 3600) -> DataFrame:
    """Per bucket, the mean temperature expected for the hour that starts ``horizon_s`` later.

    Only weather rows that had landed by the bucket's time count, so the
    newest buckets have a forecast and past ones no hindsight.
    """
    step = F.expr("INTERVAL 5 MINUTES")
    last = time_bucket(shift_time("ts", -horizon_s), "5 minutes")
    return (weather.where("temperature_c IS NOT NULL")
            .select("temperature_c", "ingested_at", F.explode(F.sequence(last - F.expr("INTERVAL 55 MINUTES"), last, step)).alias("bucket"))
            .where(F.col("ingested_at") <= F.col("bucket"))
            .groupBy("bucket").agg(F.avg("temperature_c").cast("double").alias("expected")))


def forecast_rows(index: DataFrame, telemetry: DataFrame, weather: DataFrame, horizon_s: int = 3600) -> DataFrame:
    """Features and target per bucket, from exact bucket-offset equi-joins."""
    idx = index.select("bucket", F.col("strain_ratio").alias("ratio"))
    ahead = idx.select(shift_time("bucket", -horizon_s).alias("bucket"), F.lit(True).alias("has_next"),
                       F.col("ratio").alias("ratio_next"))
    behind = idx.select(shift_time("bucket", horizon_s).alias("bucket"), F.col("ratio").alias("ratio_prev"))
    power = (telemetry.groupBy(time_bucket("ts", "5 minutes").alias("bucket"))
             .agg(F.avg(F.col("power_kw").cast("double")).alias("kw")))
    power_prev = power.select(shift_time("bucket", horizon_s).alias("bucket"), F.col("kw").alias("kw_prev"))
    return (idx.join(ahead, "bucket", "left").join(behind, "bucket", "left")
            .join(expected_temperature(weather, 0).withColumnRenamed("expected", "temp"), "bucket", "left")
            .join(expected_temperature(weather, horizon_s).withColumnRenamed("expected", "temp_next"), "bucket", "left")
            .join(power, "bucket", "left").join(power_prev, "bucket", "left")
            .withColumn("hour_of_day", hour_of_day("bucket"))
            .withColumn("d_temp", F.coalesce(F.col("temp_next") - F.col("temp"), F.lit(0.0)))
            .withColumn("momentum", F.coalesce(F.col("ratio") - F.col("ratio_prev"), F.lit(0.0)))
            .withColumn("d_power", F.coalesce(
                F.try_divide(F.col("kw") - F.col("kw_prev"), F.abs(F.col("kw_prev"))), F.lit(0.0)))
            .withColumn("target", F.col("ratio_next") - F.col("ratio")))


def fit(rows: DataFrame, ridge: float = 1e-3) -> list[tuple]:
    """Ridge least squares per hour of day from aggregated sums of products."""
    xs = [F.lit(1.0)] + [F.col(f) for f in FEATURES]
    sums = [F.sum(a * b).alias(f"xx_{i}_{j}") for i, a in enumerate(xs) for j, b in enumerate(xs) if j >= i]
    sums += [F.sum(a * F.col("target")).alias(f"xy_{i}") for i, a in enumerate(xs)]
    stats = (rows.where(F.col("target").isNotNull()).groupBy("hour_of_day")
             .agg(F.count(F.lit(1)).alias("n"), *sums).collect())
    k = len(xs)
    coefs = []
    for s in stats:
        a = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                a[i, j] = a[j, i] = s[f"xx_{i}_{j}"] or 0.0
        b = np.array([s[f"xy_{i}"] or 0.0 for i in range(k)])
        reg = ridge * max(1.0, float(s["n"])) * np.eye(k)
        reg[0, 0] = 0.0
        beta = np.linalg.lstsq(a + reg, b, rcond=None)[0]
        coefs.append((int(s["hour_of_day"]), *[float(v) for v in beta]))
    return coefs


def strain_forecast(spark: SparkSession, index: DataFrame, telemetry: DataFrame, weather: DataFrame,
                    train_fraction: float = 0.7, horizon_s: int = 3600) -> DataFrame:
    """Next-hour ratio and level per issue bucket, with the actual outcome when known."""
    rows = forecast_rows(index, telemetry, weather, horizon_s)
    span = rows.agg(F.min(F.unix_micros("bucket")).alias("lo"), F.max(F.unix_micros("bucket")).alias("hi")).first()
    if span["lo"] is None:
        return rows.limit(0)
    cutoff = span["lo"] + int((span["hi"] - span["lo"]) * train_fraction)
    rows = rows.withColumn("in_training", F.unix_micros("bucket") < F.lit(cutoff))
    schema = StructType([StructField("hour_of_day", IntegerType())]
                        + [StructField(f"b{i}", DoubleType()) for i in range(len(FEATURES) + 1)])
    coefs = spark.createDataFrame(fit(rows.where("in_training")), schema)
    change = F.coalesce(F.col("b0"), F.lit(0.0))
    for i, f in enumerate(FEATURES, start=1):
        change = change + F.coalesce(F.col(f"b{i}"), F.lit(0.0)) * F.col(f)
    # At most 24 rows, one per hour of day.
    return (rows.join(F.broadcast(coefs), "hour_of_day", "left")
            .withColumn("predicted_ratio", F.col("ratio") + change)
            .select("bucket", shift_time("bucket", horizon_s).alias("target_bucket"),
                    F.col("ratio").alias("strain_ratio"), "predicted_ratio",
                    _level("predicted_ratio").alias("predicted_level"),
                    F.col("ratio_next").alias("actual_ratio"),
                    F.when(F.col("has_next"), _level("ratio_next")).alias("actual_level"),
                    "in_training"))


def walk_forward(index: DataFrame, telemetry: DataFrame, weather: DataFrame, horizon_s: int = 3600,
                 ridge: float = 1e-3) -> DataFrame:
    """(bucket, predicted_level) where each bucket's model has learned only from outcomes known by then.

    The sums of products behind each fit are running sums per hour of day.
    An outcome counts from the bucket in which it is observed.
    """
    rows = forecast_rows(index, telemetry, weather, horizon_s)
    xs = [F.lit(1.0)] + [F.col(f) for f in FEATURES]
    k = len(xs)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    products = [F.lit(1.0), *[xs[i] * xs[j] for i, j in pairs], *[x * F.col("target") for x in xs]]
    # One row per bucket: an hour of day has twelve a day, however large the tables are.
    known = (Window.partitionBy("hour_of_day").orderBy(F.unix_seconds("bucket"))
             .rangeBetween(Window.unboundedPreceding, -horizon_s))
    sums = F.array(*[F.coalesce(F.sum(F.when(F.col("target").isNotNull(), p)).over(known), F.lit(0.0)) for p in products])

    @F.pandas_udf("double")
    def change(sums: pd.Series, features: pd.Series) -> pd.Series:
        if not len(sums):
            return pd.Series([], dtype=float)
        s, x = np.stack(sums.to_numpy()), np.stack(features.to_numpy())
        a = np.zeros((len(s), k, k))
        for at, (i, j) in enumerate(pairs, 1):
            a[:, i, j] = a[:, j, i] = s[:, at]
        free = np.eye(k)
        free[0, 0] = 0.0
        a += ridge * np.maximum(1.0, s[:, 0])[:, None, None] * free
        beta = np.einsum("nij,nj->ni", np.linalg.pinv(a, hermitian=True), s[:, 1 + len(pairs):])
        return pd.Series((beta * x).sum(axis=1))

    return (rows.select("bucket", "ratio", sums.alias("sums"), F.array(*xs).alias("features"))
            .withColumn("predicted", F.col("ratio") + change("sums", "features"))
            .select("bucket", _level("predicted").alias("predicted_level")))


def forecast_skill(index: DataFrame, telemetry: DataFrame, weather: DataFrame, horizon_s: int = 3600) -> DataFrame:
    """Share of next-hour levels that the forecast and persistence get right, per level and hour of day."""
    index = reliable_checkpoint(index)  # one row per bucket, read several times
    later = index.select(shift_time("bucket", -horizon_s).alias("bucket"), F.col("bucket").alias("later"),
                         F.col("strain_level").alias("actual"))
    cases = (index.select("bucket", "strain_level").join(later, "bucket")
             .join(walk_forward(index, telemetry, weather, horizon_s), "bucket"))

    def share(hit) -> F.Column:
        return F.avg(hit.cast("double"))

    return (cases.groupBy(F.col("actual").alias("strain_level"), hour_of_day("later").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("cases"),
                 share(cases["strain_level"] == F.col("actual")).alias("persistence_hit_rate"),
                 share(F.col("predicted_level") == F.col("actual")).alias("forecast_hit_rate")))


def strain_forecast_skill(spark: SparkSession, root: str) -> DataFrame:
    """Hit rates of the next-hour forecast and of persistence, without hindsight."""
    use_utc(spark)
    return forecast_skill(marts.grid_strain_frame(spark, root), tables.meter_telemetry(spark, root), tables.weather(spark, root))


def strain_forecast_next_hour(spark: SparkSession, root: str) -> DataFrame:
    """Predict each bucket's strain one hour ahead from load, weather forecasts and history."""
    use_utc(spark)
    return strain_forecast(spark, marts.grid_strain_frame(spark, root), tables.meter_telemetry(spark, root),
                           tables.weather(spark, root))
