"""Outlook, silences, strain drivers, forecast skill and end-to-end refreshes; all small inputs are made up."""

import datetime as dt
import os

import duckdb
import numpy as np
import pytest

from gridspark import schemas
from gridspark.plans import forecast, marts, outlook, refresh
from gridspark.sources import tables
from gridspark.streaming import jobs
from tests.fixtures import at, d


def _readings(spark, rows):
    return spark.createDataFrame([(at(t), m, c, d(1), None, None) for t, m, c in rows], schemas.METER_TELEMETRY)


def _events(spark, rows):
    return spark.createDataFrame([(at(t), m, kind, None, None) for t, m, kind in rows], schemas.METER_EVENTS)


def test_silences_count_overlapping_outages_once(spark):
    readings = _readings(spark, [("10:00:00", "M1", "b"), ("10:00:00", "M1", "a"), ("10:01:00", "M1", "a"),
                                 ("12:01:00", "M1", "a"), ("12:03:00", "M1", "b"), ("10:00:00", "M2", "a")])
    events = _events(spark, [("10:30:00", "M1", "offline"), ("10:40:00", "M1", "offline"), ("11:30:00", "M1", "online"),
                             ("12:02:00", "M1", "offline"), ("09:00:00", "M2", "offline")])
    found = outlook.session_gaps(readings, events).collect()
    # Two silences: 10:01 to 12:01 with an hour offline, 12:01 to 12:03 with a minute offline.
    assert [tuple(r) for r in found] == [("a", dt.date(2024, 7, 1), 2, 7320.0, 3660.0)]


def test_outlook_takes_the_newest_document_with_a_temperature(spark):
    readings = _readings(spark, [("10:00:00", "M1", "a")])
    rows = [(1, 0, "a", "06:00:00", "11:00:00", 26.0), (2, 0, "a", "07:00:00", "11:00:00", 28.0),
            (3, 0, "a", "08:00:00", "11:00:00", None), (2, 1, "a", "07:00:00", "10:00:00", 28.0),
            (4, 0, "b", "07:00:00", "11:00:00", 30.0), (5, 0, "c", "07:00:00", "11:00:00", 30.0)]
    documents = spark.createDataFrame([(i, p, c, at(f), at(t), v) for i, p, c, f, t, v in rows],
                                      "payload_id long, position int, city string, fetched_at timestamp, ts timestamp, temperature_c double")
    slopes = spark.createDataFrame([("a", 1.0, 0.5), ("b", 2.0, None)], "city string, base_kw double, slope_kw_per_c double")
    found = {r.city: (r.forecast_temp_c, r.expected_kw) for r in outlook.expected_demand_ahead(readings, documents, slopes).collect()}
    assert found == {"a": (28.0, 3.0), "b": (30.0, 2.0), "c": (30.0, None)}


def test_driver_effects_match_a_direct_fit(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    index = marts.grid_strain_frame(spark, root)
    found = {r.driver: r for r in outlook.strain_drivers(spark, root).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.register("strain", index.toPandas())
    rows = con.execute(f"""
        SELECT s.statewide_temp_c, g.wind, g.solar, m.kw, s.strain_ratio FROM strain s
        JOIN (SELECT time_bucket(INTERVAL 5 MINUTE, ts) b, avg(wind_mw) wind, avg(solar_mw) solar
              FROM '{root}/grid_conditions.parquet' GROUP BY b) g ON g.b = s.bucket::TIMESTAMPTZ
        JOIN (SELECT time_bucket(INTERVAL 5 MINUTE, ts) b, avg(power_kw) kw
              FROM '{root}/meter_telemetry.parquet' GROUP BY b) m ON m.b = s.bucket::TIMESTAMPTZ""").fetchall()
    data = np.array([r for r in rows if None not in r], float)
    data = data[~np.isnan(data).any(axis=1)]
    scaled = data / data.std(axis=0)
    direct = np.linalg.lstsq(np.column_stack([scaled[:, :4], np.ones(len(data))]), scaled[:, 4], rcond=None)[0]
    for i, name in enumerate(outlook.DRIVERS):
        assert found[name].buckets == len(data)
        assert found[name].corr == pytest.approx(np.corrcoef(data[:, i], data[:, 4])[0, 1], abs=1e-6)
        assert found[name].joint_effect == pytest.approx(direct[i], abs=1e-6)


def test_drivers_without_buckets(spark):
    none = outlook.driver_effects(marts.grid_strain_index(spark.createDataFrame([], "ts timestamp, load_mw decimal(18,6), strain_ratio decimal(38,18)"),
                                                          spark.createDataFrame([], schemas.WEATHER)),
                                  spark.createDataFrame([], schemas.GRID_CONDITIONS), spark.createDataFrame([], schemas.METER_TELEMETRY))
    assert [tuple(r)[1:] for r in none.collect()] == [(0, None, None)] * 4


def test_skill_forecast_never_learns_from_the_future(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    index = marts.grid_strain_frame(spark, root)
    readings, weather = tables.meter_telemetry(spark, root), tables.weather(spark, root)
    cut = dt.datetime(2026, 7, 9, tzinfo=dt.timezone.utc)
    whole = {r.bucket: r.predicted_level for r in forecast.walk_forward(index, readings, weather).where(f"bucket < '{cut:%F %T}'").collect()}
    past = forecast.walk_forward(index.where(f"bucket < '{cut:%F %T}'"), readings.where(f"ts < '{cut:%F %T}'"),
                                 weather.where(f"ingested_at < '{cut:%F %T}'"))
    assert whole and whole == {r.bucket: r.predicted_level for r in past.collect()}


def test_refresh_models_adds_rows_once(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    first = sorted(map(tuple, refresh.refresh_models(spark, root).collect()))
    assert len(first) > marts.grid_strain_frame(spark, root).count()
    assert sorted(map(tuple, refresh.refresh_models(spark, root).collect())) == first


def test_streamed_readings_reach_the_marts_once(spark, data_root, tmp_path):
    root, work = os.path.join(data_root, "sf0.001"), str(tmp_path)
    landed = marts.demand_weather_frame(spark, root)
    first = {(r.hour, r.city): (r.avg_power_kw, r.avg_temp_c) for r in refresh.stream_to_marts(spark, root, work).collect()}
    for r in landed.collect():
        power, temp = first[r.hour, r.city]
        assert power == r.avg_power_kw and (r.avg_temp_c is None or temp is not None)
    again = refresh.stream_to_marts(spark, root, work).collect()
    assert {(r.hour, r.city): (r.avg_power_kw, r.avg_temp_c) for r in again} == first


def test_dispatch_signal_equals_the_batch_tables(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    for _ in range(2):  # a restart repeats nothing
        signal = jobs.stream_dispatch_signal(spark, root, str(tmp_path)).collect()
    strain = {r.bucket: (r.strain_ratio, r.strain_level) for r in marts.grid_strain_frame(spark, root).collect()}
    assert sum(r.readings for r in signal) == tables.meter_telemetry(spark, root).count()
    assert all((r.strain_ratio, r.strain_level) == strain.get(r.bucket, (None, None)) for r in signal)
