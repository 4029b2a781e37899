"""The next-hour strain forecast recovers a planted relation on held-out buckets."""

import datetime as dt
import math

from gridspark.plans import forecast
from tests import fixtures as fx

BASE = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def test_held_out_error_on_planted_relation(spark):
    # Made-up series for the test: temperature drives the ratio an hour later.
    n = 12 * 24 * 4
    temps = [30 + 8 * math.sin(2 * math.pi * i / 288) for i in range(n)]
    ratios = [0.7 + 0.01 * (temps[i] - 30) for i in range(n)]
    index = spark.createDataFrame(
        [(BASE + dt.timedelta(minutes=5 * i), 0.0, ratios[i], "NORMAL", temps[i]) for i in range(n)],
        "bucket timestamp, load_mw double, strain_ratio double, strain_level string, statewide_temp_c double")
    readings = fx.telemetry(spark)
    weather = spark.createDataFrame(
        [(BASE + dt.timedelta(minutes=5 * i), temps[i % n], BASE - dt.timedelta(days=1)) for i in range(n + 24)],
        "ts timestamp, temperature_c double, ingested_at timestamp")
    out = forecast.strain_forecast(spark, index, readings, weather).where("NOT in_training AND actual_ratio IS NOT NULL")
    rows = out.collect()
    assert len(rows) > 100
    err = max(abs(r["predicted_ratio"] - r["actual_ratio"]) for r in rows)
    persistence = max(abs(r["strain_ratio"] - r["actual_ratio"]) for r in rows)
    assert err < 0.05 * persistence, (err, persistence)


def test_beats_persistence_on_held_out_buckets(spark, data_root):
    import os

    from pyspark.sql import functions as F
    out = forecast.strain_forecast_next_hour(spark, os.path.join(data_root, "sf0.01")).where(
        "NOT in_training AND actual_ratio IS NOT NULL AND strain_ratio IS NOT NULL")
    r = out.select(F.count(F.lit(1)).alias("n"),
                   F.avg(F.abs(F.col("predicted_ratio") - F.col("actual_ratio"))).alias("model"),
                   F.avg(F.abs(F.col("strain_ratio") - F.col("actual_ratio"))).alias("persistence")).first()
    assert r["n"] > 50 and r["model"] < r["persistence"]
