"""Streams over files landed in several steps, with restarts, equal the batch results."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridspark.plans import checks, marts, reports, staging
from gridspark.session import run_dir
from gridspark.sources import tables
from gridspark.streaming import jobs
from gridspark.streaming.common import KeyedLog
from gridspark.streaming.offline import OfflineFlags
from tests.compare import _close


def land(df, folder, parts, column="ingested_at"):
    """Write ``df`` as ``parts`` files, in landing-time order, one folder per step."""
    ordered = df.withColumn("_part", F.ntile(parts).over(
        Window.orderBy(F.col(column).asc_nulls_last(), "ts")))
    steps = []
    for i in range(1, parts + 1):
        step = f"{folder}/part-{i:03d}"
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(step)
        steps.append(step)
    return steps


def feed(steps, landing):
    """Copy step folders' files into the landing folder one step at a time."""
    import glob
    import shutil
    for step in steps:
        for f in glob.glob(f"{step}/*.parquet"):
            shutil.copy(f, f"{landing}/{os.path.basename(step)}-{os.path.basename(f)}")
        yield step


def _text_key(row):
    return tuple("" if v is None else str(v) for v in row)


def same_rows(a, b, cols):
    ra = sorted((tuple(r[c] for c in cols) for r in a.collect()), key=_text_key)
    rb = sorted((tuple(r[c] for c in cols) for r in b.collect()), key=_text_key)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        assert all(_close(p, q) for p, q in zip(x, y)), (x, y)


@pytest.fixture(scope="module")
def small(spark, data_root):
    return os.path.join(data_root, "sf0.001")


def test_meter_ingest_survives_restarts(spark, small):
    work = run_dir(spark, "test-ingest-stream")
    tl, el = f"{work}/landing/t", f"{work}/landing/e"
    os.makedirs(tl)
    os.makedirs(el)
    t_steps = land(tables.meter_telemetry(spark, small), f"{work}/steps/t", 3)
    e_steps = land(tables.meter_events(spark, small), f"{work}/steps/e", 3)
    for _ in zip(feed(t_steps, tl), feed(e_steps, el)):
        for q in jobs.start_meter_ingest(spark, tl, el, f"{work}/out/t", f"{work}/out/e", f"{work}/ck"):
            q.awaitTermination()
    # a restart with nothing new adds nothing
    for q in jobs.start_meter_ingest(spark, tl, el, f"{work}/out/t", f"{work}/out/e", f"{work}/ck"):
        q.awaitTermination()
    t_cols = ["ts", "meter_id", "city", "power_kw", "voltage_v", "ingested_at"]
    same_rows(spark.read.parquet(f"{work}/out/t"), tables.meter_telemetry(spark, small), t_cols)
    assert spark.read.parquet(f"{work}/out/e").count() == tables.meter_events(spark, small).count()


def test_running_aggregates_equal_batch(spark, small):
    work = run_dir(spark, "test-running")
    landing = f"{work}/landing"
    os.makedirs(landing)
    steps = land(tables.meter_telemetry(spark, small), f"{work}/steps", 3)
    for _ in feed(steps, landing):
        jobs.start_hourly_city_demand(spark, landing, f"{work}/demand", f"{work}/ck").awaitTermination()
    got = KeyedLog(f"{work}/demand", ["hour", "city"]).current(spark)
    want = marts.hourly_demand(tables.meter_telemetry(spark, small)).select(
        "hour", "city", "readings", F.col("avg_power_kw").cast("double"))
    same_rows(got, want, ["hour", "city", "readings", "avg_power_kw"])


def test_strain_rollup_with_late_rows(spark, small):
    work = run_dir(spark, "test-strain")
    landing = f"{work}/landing"
    os.makedirs(landing)
    steps = land(tables.grid_conditions(spark, small), f"{work}/steps", 3)
    for _ in feed(steps, landing):
        jobs.start_strain_rollup(spark, landing, f"{work}/strain", f"{work}/ck").awaitTermination()
    got = KeyedLog(f"{work}/strain", ["bucket"]).current(spark)
    want = marts.strain_rollup(staging.stage_grid_conditions(tables.grid_conditions(spark, small)))
    same_rows(got, want, ["bucket", "load_mw", "strain_ratio", "strain_level"])


def test_offline_flags_follow_late_events(spark, small):
    """Readings land first, events later and out of order; the flags end equal to the batch check."""
    work = run_dir(spark, "test-offline")
    tl, el = f"{work}/landing/t", f"{work}/landing/e"
    os.makedirs(tl)
    os.makedirs(el)
    t_steps = land(tables.meter_telemetry(spark, small), f"{work}/steps/t", 2)
    e_steps = land(tables.meter_events(spark, small), f"{work}/steps/e", 3, column="detail")
    for _ in feed(t_steps, tl):
        jobs.start_offline_telemetry(spark, tl, el, f"{work}/store", f"{work}/ck").awaitTermination()
    for _ in feed(list(reversed(e_steps)), el):
        jobs.start_offline_telemetry(spark, tl, el, f"{work}/store", f"{work}/ck").awaitTermination()
    got = OfflineFlags(spark, f"{work}/store").flagged()
    want = checks.offline_telemetry(tables.meter_telemetry(spark, small), tables.meter_events(spark, small))
    same_rows(got, want, ["ts", "meter_id", "city", "power_kw", "offline_ts", "recovered_ts"])


def test_enrich_and_status_over_the_landed_tables(spark, small):
    enriched = jobs.stream_enrich_temp(spark, small)
    want = reports.enrich_latest_temp(
        tables.meter_telemetry(spark, small).select("ts", "meter_id", "city", "power_kw", "voltage_v"),
        tables.weather(spark, small))
    same_rows(enriched, want, ["ts", "meter_id", "city", "power_kw", "voltage_v", "temp_c"])
    status = jobs.stream_meter_status(spark, small)
    assert status.count() == tables.meter_events(spark, small).select("meter_id").distinct().count()


def test_keyed_log_compaction_keeps_the_current_table(spark):
    log = KeyedLog(f"{run_dir(spark, 'test-log')}/t", ["k"])
    log.write(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v long"), 0)
    log.write(spark.createDataFrame([("a", 2)], "k string, v long"), 1)
    before = sorted(map(tuple, log.current(spark).collect()))
    assert log.compact(spark) == 1
    log.write(spark.createDataFrame([("b", 3)], "k string, v long"), 2)
    assert sorted(map(tuple, log.current(spark).collect())) == [("a", 2), ("b", 3)]
    assert before == [("a", 2), ("b", 1)]
