"""Daily marts stay equal to a full build while only touched days are written."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gridspark.plans import changed_days, marts, staging
from gridspark.session import run_dir, use_utc
from gridspark.sources import sinks, tables


def files(store, name):
    return set(store.spark.read.parquet(f"{store.path}/{name}").inputFiles())


def same(a, b):
    keys = [F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in a.dtypes]
    a, b = a.select(keys), b.select(keys)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_touched_days_are_rebuilt_and_others_stay(spark, data_root):
    use_utc(spark)
    root = os.path.join(data_root, "sf0.001")
    grid, weather, readings = (read(spark, root) for read in (tables.grid_conditions, tables.weather, tables.meter_telemetry))
    store = changed_days.DailyMarts(spark, run_dir(spark, "test-daily"))
    until = dt.date(2026, 7, 9)
    store.take_in(grid, weather, readings, until)
    so_far = [s.where(changed_days.landing_day() <= F.lit(until)) for s in (grid, weather, readings)]
    assert same(store.mart(changed_days.STRAIN), marts.grid_strain_index(staging.stage_grid_conditions(so_far[0]), staging.stage_weather(so_far[1])))
    before = files(store, changed_days.STRAIN)
    rest = store.take_in(grid, weather, readings)
    days = {str(r.day) for r in rest.where(F.col("mart") == changed_days.STRAIN).collect()}
    untouched = {f for f in before if f.split("day=")[1][:10] not in days}
    assert untouched <= files(store, changed_days.STRAIN) and not (before - untouched) & files(store, changed_days.STRAIN)
    assert same(store.mart(changed_days.STRAIN), marts.grid_strain_frame(spark, root))
    assert same(store.mart(changed_days.DEMAND), marts.demand_weather_frame(spark, root))
    assert rest.where(F.col("batch_day") <= F.lit(until)).isEmpty() and not rest.isEmpty()
    assert store.take_in(grid, weather, readings).isEmpty()  # nothing new
    late = grid.limit(1).withColumn("region", F.lit("ZN-LATE"))  # lands on a day that has been taken in
    assert store.take_in(grid.union(late), weather, readings).count() >= 1
    assert same(store.mart(changed_days.STRAIN), marts.grid_strain_index(staging.stage_grid_conditions(grid.union(late)), staging.stage_weather(weather)))


def test_failed_publish_keeps_the_stored_mart(spark):
    target = run_dir(spark, "test-publish")
    sinks.publish_mart(spark.range(3), target)
    with pytest.raises(Exception, match="made up"):
        sinks.publish_mart(spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("made up"))).alias("id")), target)
    assert spark.read.parquet(target).count() == 3
