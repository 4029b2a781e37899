"""Marts, checks and lookups on hand-built edge cases with hand-worked results."""

import pytest
from pyspark.sql import functions as F

from gridspark.functions import expected_power_kw
from gridspark.plans import checks, marts, reports, staging
from gridspark.streaming.jobs import meter_status
from tests import fixtures as fx


def rows_by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_grid_strain_thresholds_mean_of_ratios_and_forward_window(spark):
    index = marts.grid_strain_index(staging.stage_grid_conditions(fx.grid(spark)),
                                    staging.stage_weather(fx.weather(spark)))
    got = {r["bucket"].strftime("%H:%M"): r for r in index.collect()}
    assert sorted(got) == ["12:00", "12:05", "12:10", "12:30", "12:55", "14:00"]
    expect = {
        "12:00": (60000, 0.75, "ELEVATED", 32.0), "12:05": (72000, 0.9, "CRITICAL", 33.0),
        "12:10": (25000, 0.75, "ELEVATED", 33.0), "12:30": (50000, None, "NORMAL", 33.0),
        "12:55": (128000, 1.6, "CRITICAL", 35.0), "14:00": (48000, None, "NORMAL", None),
    }
    for b, (load, ratio, level, temp) in expect.items():
        r = got[b]
        assert r["load_mw"] == pytest.approx(load)
        assert (r["strain_ratio"] is None) if ratio is None else r["strain_ratio"] == pytest.approx(ratio)
        assert r["strain_level"] == level
        assert (r["statewide_temp_c"] is None) if temp is None else r["statewide_temp_c"] == pytest.approx(temp)


def test_exact_ninety_percent_mean_is_critical(spark):
    rows = [(fx.at("12:00:00"), "A", fx.d(85), fx.d(100), None, None, None),
            (fx.at("12:01:00"), "B", fx.d(95), fx.d(100), None, None, None)]
    grid = spark.createDataFrame(rows, fx.schemas.GRID_CONDITIONS)
    out = marts.strain_rollup(staging.stage_grid_conditions(grid)).collect()
    assert out[0]["strain_level"] == "CRITICAL"


def test_demand_weather_keeps_hours_without_weather(spark):
    dw = marts.demand_weather(staging.stage_meter_telemetry(fx.telemetry(spark)),
                              staging.stage_weather(fx.weather(spark)))
    got = {(r["hour"].strftime("%H"), r["city"]): r for r in dw.collect()}
    assert len(got) == 5
    assert got[("12", "Austin")]["avg_power_kw"] == pytest.approx(3)
    assert got[("12", "Austin")]["avg_temp_c"] == pytest.approx(30)
    assert got[("12", "Houston")]["avg_temp_c"] is None
    assert got[("13", "Austin")]["avg_temp_c"] == pytest.approx(35)
    assert got[("13", "Dallas")]["avg_power_kw"] == pytest.approx(1.5)
    assert got[("13", "Dallas")]["avg_temp_c"] is None
    assert got[("12", "Austin")]["demand_weather_id"] == "2024-07-01 12:00:00+00|Austin"


def test_meter_health_pairing_rules(spark):
    health = rows_by(marts.meter_health(staging.stage_meter_telemetry(fx.telemetry(spark)),
                                        staging.stage_meter_events(fx.events(spark))), "meter_id")
    assert sorted(health) == ["M0000", "M0001", "M0002", "M0003", "M0004"]
    expect = {
        "M0000": (4, 1, 20, 4, 1), "M0001": (2, 0, 0, 3.1, 0.645161),
        "M0002": (2, 0, 0, 1, 2), "M0003": (2, 2, 28, 1, 2), "M0004": (3, 2, 17, 5.6, 0.535714),
    }
    for m, (n, outages, off_s, expected, rate) in expect.items():
        r = health[m]
        assert r["readings_count"] == n
        assert r["offline_events_count"] == outages
        assert r["total_offline_seconds"] == pytest.approx(off_s)
        assert r["expected_readings"] == pytest.approx(expected)
        assert r["reporting_rate"] == pytest.approx(rate, abs=1e-6)


def test_row_checks(spark):
    stg_grid = staging.stage_grid_conditions(fx.grid(spark))
    bounds = checks.strain_ratio_bounds(stg_grid).collect()
    assert [r["ts"].strftime("%H:%M") for r in bounds] == ["12:55"]
    gaps = sorted(r["ts"].strftime("%H:%M") for r in checks.grid_gaps(stg_grid).collect())
    assert gaps == ["12:55", "14:00"]
    offline = checks.offline_telemetry(staging.stage_meter_telemetry(fx.telemetry(spark)),
                                       staging.stage_meter_events(fx.events(spark)))
    got = sorted((r["meter_id"], r["ts"].strftime("%H:%M:%S.%f")) for r in offline.collect())
    assert got == [("M0001", "13:00:10.500000"), ("M0003", "13:00:20.000000"),
                   ("M0004", "13:00:05.000000"), ("M0004", "13:00:05.000000")]


def test_quality_gate_withholds_dependent_marts(spark):
    frames = {
        "stg_grid_conditions": staging.stage_grid_conditions(fx.grid(spark)),
        "stg_weather": staging.stage_weather(fx.weather(spark)),
        "stg_meter_telemetry": staging.stage_meter_telemetry(fx.telemetry(spark)),
        "stg_meter_events": staging.stage_meter_events(fx.events(spark)),
    }
    built = marts.build_marts(frames)
    report = [r.asDict() for r in checks.quality_counts(spark, {**frames, **built}).collect()]
    assert len(report) == 23
    status = [r["status"] for r in report]
    assert status.count("pass") == 20 and status.count("warn") == 1 and status.count("error") == 2
    blocked = checks.blocking_checks(report)
    assert blocked["fct_grid_strain"] == ["stg_grid_conditions..strain_ratio_bounds"]
    assert blocked["fct_meter_health"] == ["stg_meter_telemetry..no_telemetry_from_offline_meters"]
    assert blocked["fct_demand_weather"] == []


def test_each_check_kind_can_fail(spark):
    frames = {
        "stg_grid_conditions": staging.stage_grid_conditions(fx.grid(spark)),
        "stg_weather": staging.stage_weather(fx.weather(spark)),
        "stg_meter_telemetry": staging.stage_meter_telemetry(fx.telemetry(spark)),
        # made-up bad rows for the test: an unknown event type and a NULL meter id
        "stg_meter_events": staging.stage_meter_events(fx.events(spark)).unionByName(
            spark.createDataFrame([(fx.at("12:00:00"), None, "reboot", None)],
                                  "ts timestamp, meter_id string, event_type string, detail string")),
    }
    built = marts.build_marts(frames)
    built["fct_meter_health"] = built["fct_meter_health"].unionByName(built["fct_meter_health"])
    report = {(r["model"], r["column_name"], r["test"]): r["failures"]
              for r in checks.quality_counts(spark, {**frames, **built}).collect()}
    assert report[("stg_meter_events", "meter_id", "not_null")] == 1
    assert report[("stg_meter_events", "event_type", "accepted_values")] == 1
    assert report[("fct_meter_health", "meter_id", "unique")] == 5


def test_latest_temperature_lookup_and_expected_demand(spark):
    cities = spark.createDataFrame([("Austin", 0.0, 0.0), ("Dallas", 0.0, 0.0), ("Houston", 0.0, 0.0)],
                                   fx.schemas.CITIES)
    got = rows_by(reports.city_latest_temperature(cities, fx.weather(spark)), "city")
    assert got["Austin"]["temperature_c"] == 37
    assert got["Dallas"]["temperature_c"] == 30
    assert got["Houston"]["temperature_c"] == 30 and got["Houston"]["latest_ts"] is None
    temps = spark.createDataFrame([(24.0,), (30.0,), (37.0,)], "t double")
    vals = [r[0] for r in temps.select(expected_power_kw(F.col("t"))).collect()]
    assert vals == pytest.approx([0.82, 2.77, 5.045])


def test_meter_status_from_events(spark):
    status = rows_by(meter_status(fx.events(spark)), "meter_id")
    assert not status["M0001"]["online"]
    assert all(status[m]["online"] for m in ["M0000", "M0003", "M0004", "M0009"])


def test_not_null_check_returns_offending_rows(spark):
    from gridspark.operators.quality import check_not_null
    grid = staging.stage_grid_conditions(fx.grid(spark))
    assert check_not_null(grid, "capacity_mw").count() == 1
    assert check_not_null(grid, "region").count() == 0
