"""Feed ingest on hand-built feeds, and idempotent loads."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from gridspark.plans import ingest
from gridspark.session import run_dir
from gridspark.sources import feeds, sinks
from tests import fixtures as fx


def test_grid_rows_capacity_fuel_hole_and_load_hole(spark):
    rows = ingest.grid_rows(spark, fx.load_feed(spark), fx.fuel_feed(spark), hours=24).collect()
    got = {r["ts"].strftime("%H:%M"): r for r in rows}
    assert sorted(got) == ["12:00", "12:05", "12:15"]
    assert got["12:00"]["load_mw"] == pytest.approx(51000)
    assert all(r["capacity_mw"] == pytest.approx(80500) for r in rows)
    assert got["12:05"]["wind_mw"] is None and got["12:05"]["solar_mw"] is None
    assert got["12:15"]["wind_mw"] == pytest.approx(6400)
    only = ingest.grid_rows(spark, fx.load_feed(spark), fx.fuel_feed(spark), hours=0).collect()
    assert [r["ts"].strftime("%H:%M") for r in only] == ["12:15"]


def test_weather_document_stops_at_shortest_array(spark):
    # made-up documents for the test: one complete, one cut off mid-text, one error object
    body = ('{"hourly": {"time": ["2024-07-01T12:00", "2024-07-01T13:00", "2024-07-01T14:00"],'
            ' "temperature_2m": [30.5, null, 33.0], "relative_humidity_2m": [60, 58, 55],'
            ' "wind_speed_10m": [10.0, 12.0]}}')
    docs = spark.createDataFrame([(1, "Austin", fx.at("11:00:00"), body),
                                  (2, "Austin", fx.at("11:00:00"), '{"hourly": {"time": ['),
                                  (3, "Austin", fx.at("11:00:00"), '{"error": true}')],
                                 "payload_id long, city string, fetched_at timestamp, body string")
    rows = feeds.unpack_hourly(docs).orderBy("position").collect()
    assert [(r["temperature_c"], r["humidity_pct"], r["wind_speed_kmh"]) for r in rows] == [
        (30.5, 60.0, 10.0), (None, 58.0, 12.0)]
    assert rows[0]["ts"].strftime("%Y-%m-%d %H:%M") == "2024-07-01 12:00"


def test_second_load_writes_nothing_and_never_updates(spark):
    target = f"{run_dir(spark, 'test-load')}/grid"
    first, _ = ingest.load_grid(spark, fx.load_feed(spark), fx.fuel_feed(spark), target)
    again, _ = ingest.load_grid(spark, fx.load_feed(spark), fx.fuel_feed(spark), target)
    assert (first, again) == (3, 0)
    changed = fx.load_feed(spark).withColumn("Load", F.col("Load") + 1)
    third, _ = ingest.load_grid(spark, changed, fx.fuel_feed(spark), target)
    assert third == 0
    assert spark.read.parquet(target).count() == 3


def test_refresh_ingest_twice_over_the_same_input(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    store = run_dir(spark, f"test-refresh-{uuid.uuid4().hex[:6]}")
    first = {r["target"]: r["rows_written"] for r in ingest.refresh_ingest(spark, root, store).collect()}
    second = {r["target"]: r["rows_written"] for r in ingest.refresh_ingest(spark, root, store).collect()}
    assert first["grid_conditions"] > 0 and first["weather"] > 0
    assert second == {"grid_conditions": 0, "weather": 0}
    assert first["grid_conditions"] == ingest.ingest_grid(spark, root).count()


def test_documents_from_city_folders_and_defaults(spark):
    folder = run_dir(spark, "test-docs")
    # made-up documents for the test, one per city folder
    for city, temp in (("Austin", 30.5), ("Dallas", 28.0)):
        os.makedirs(f"{folder}/city={city}")
        with open(f"{folder}/city={city}/doc-1.json", "w") as fh:
            fh.write('{"hourly": {"time": ["2024-07-01T12:00"], "temperature_2m": [%s],'
                     ' "relative_humidity_2m": [50], "wind_speed_10m": [3.5]}}' % temp)
    cities = spark.createDataFrame([("Austin", 30.27, -97.74)], "city string, lat double, lon double")
    docs = feeds.read_weather_documents(spark, folder, cities)
    rows = feeds.unpack_hourly(docs).collect()
    assert [(r["city"], r["temperature_c"]) for r in rows] == [("Austin", 30.5)]
    shaped = sinks.apply_defaults(
        spark.createDataFrame([(fx.at("12:00:00"), 1.0)], "ts timestamp, load_mw double"), "grid_conditions")
    row = shaped.collect()[0]
    assert shaped.columns == ["ts", "region", "load_mw", "capacity_mw", "wind_mw", "solar_mw", "ingested_at"]
    assert row["region"] == "ERCOT" and row["capacity_mw"] is None and row["ingested_at"] is not None


def test_nan_measures_are_stored_as_null(spark):
    df = spark.createDataFrame([(fx.at("12:00:00"), 1.0, 2.0, float("nan"), 3.0)],
                               "bucket timestamp, load_mw double, capacity_mw double, wind_mw double, solar_mw double")
    row = ingest.conform_grid_rows(df).collect()[0]
    assert row["region"] == "ERCOT" and row["wind_mw"] is None and float(row["solar_mw"]) == 3.0


def test_batch_with_null_required_column_is_rejected(spark):
    # made-up rejected batch for the test: a grid row without a load
    bad = spark.createDataFrame([(fx.at("12:00:00"), "ERCOT", None)], "ts timestamp, region string, load_mw double")
    with pytest.raises(ValueError):
        sinks.enforce_required(bad, "grid_conditions")


def test_feeds_landed_as_csv(spark):
    folder = run_dir(spark, "test-csv-feeds")
    fx.load_feed(spark).coalesce(1).write.option("header", True).csv(f"{folder}/load")
    fx.fuel_feed(spark).coalesce(1).write.option("header", True).csv(f"{folder}/fuel")
    load, fuel = feeds.read_grid_feeds(spark, f"{folder}/load", f"{folder}/fuel", "csv",
                                       header="true", inferSchema="true")
    rows = ingest.grid_rows(spark, load, fuel, hours=24).collect()
    assert sorted(r["ts"].strftime("%H:%M") for r in rows) == ["12:00", "12:05", "12:15"]
