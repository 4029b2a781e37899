"""Loads and streams add to one store that the marts read; storage errors stop a load."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from gridspark.plans import ingest, marts
from gridspark.session import root_tag
from gridspark.sources import sinks, tables
from gridspark.streaming import jobs


@pytest.fixture
def store(spark, tmp_path):
    spark.conf.set("spark.gridspark.store", str(tmp_path / "store"))
    yield tmp_path / "store"
    spark.conf.unset("spark.gridspark.store")


def test_loaded_rows_reach_the_marts_once(spark, data_root, store):
    root = os.path.join(data_root, "sf0.001")
    spark.conf.unset("spark.gridspark.store")
    before = marts.grid_strain_frame(spark, root).count()
    spark.conf.set("spark.gridspark.store", str(store))
    first = {r.target: r.rows_written for r in ingest.refresh_ingest(spark, root).collect()}
    assert first["grid_conditions"] > 0 and first["weather"] > 0
    assert marts.grid_strain_frame(spark, root).count() > before
    assert {r.rows_written for r in ingest.refresh_ingest(spark, root).collect()} == {0}


def test_streamed_readings_reach_the_marts_once(spark, data_root, store, tmp_path):
    root, arrivals = os.path.join(data_root, "sf0.001"), tmp_path / "arrivals"
    arrivals.mkdir()
    stamp = dt.datetime(2026, 7, 9, tzinfo=dt.timezone.utc)
    reading = tables.meter_telemetry(spark, root).limit(1).withColumn("meter_id", F.lit("M9999999")).withColumn("ts", F.lit(stamp))
    reading.write.parquet(str(arrivals / "meter_telemetry.parquet"))
    tables.meter_events(spark, root).limit(0).write.parquet(str(arrivals / "meter_events.parquet"))
    for _ in range(2):
        jobs.stream_meter_ingest(spark, str(arrivals))
        assert tables.meter_telemetry(spark, root).where("meter_id = 'M9999999'").count() == 1


@pytest.mark.parametrize("job", ["stream_enrich_temp", "stream_meter_status", "stream_hourly_city_demand",
                                 "stream_strain_rollup", "stream_offline_telemetry", "stream_meter_ingest"])
def test_streams_read_tables_stored_as_folders(spark, data_root, tmp_path, job):
    root = os.path.join(data_root, "sf0.001")
    for name in ("meter_telemetry", "meter_events", "grid_conditions"):
        spark.read.parquet(tables.table_path(root, name)).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    shutil.copy(tables.table_path(root, "weather"), tmp_path / "weather.parquet")
    run = getattr(jobs, job)
    one, many = run(spark, root), run(spark, str(tmp_path))
    # Means of the same values in another order may differ in the last bits.
    shape = [F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in one.dtypes]
    assert one.count() > 0
    assert one.select(shape).exceptAll(many.select(shape)).isEmpty()
    assert many.select(shape).exceptAll(one.select(shape)).isEmpty()


def test_only_a_missing_table_counts_as_absent(spark, tmp_path):
    assert not sinks.table_exists(spark, str(tmp_path / "none"))
    with pytest.raises(Exception) as error:
        sinks.table_exists(spark, "nosuchstore://bucket/table")
    assert not isinstance(error.value, AnalysisException) or error.value.getCondition() != "PATH_NOT_FOUND"


def test_remote_roots_have_one_folder(monkeypatch, tmp_path):
    first = root_tag("s3a://bucket/landed")
    monkeypatch.chdir(tmp_path)
    assert root_tag("s3a://bucket/landed/") == first
