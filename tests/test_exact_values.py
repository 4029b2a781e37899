"""Thresholds, rates and correlations at the values where rounding matters."""

import datetime as dt
from decimal import Decimal

from gridspark.plans import marts, outages, reports
from gridspark.sources import feeds

T = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def test_a_mean_of_exactly_nine_tenths_is_critical(spark):
    rows = [(T, "A", Decimal(1), Decimal(3)), (T, "B", Decimal(1), Decimal(3)), (T, "C", Decimal(61), Decimal(30))]
    grid = spark.createDataFrame(rows, "ts timestamp, region string, load_mw decimal(18,6), capacity_mw decimal(18,6)")
    staged = grid.selectExpr("*", "load_mw / capacity_mw AS strain_ratio")
    assert marts.strain_rollup(staged).first()["strain_level"] == "CRITICAL"


def test_reporting_rate_keeps_its_digits(spark):
    readings = spark.createDataFrame([(T, "M1"), (T + dt.timedelta(days=365), "M1")], "ts timestamp, meter_id string")
    events = spark.createDataFrame([], "ts timestamp, meter_id string, event_type string")
    row = marts.meter_health(readings, events).first()
    assert row["reporting_rate"] == 2 / row["expected_readings"]


def test_constant_series_have_no_correlation(spark):
    rows = [("A", 1.0, 20.0), ("A", 1.0, 30.0), ("B", 1.0, 20.0), ("B", 2.0, 30.0), ("C", 1.0, 20.0)]
    demand = spark.createDataFrame(rows, "city string, avg_power_kw double, avg_temp_c double")
    corr = {r["city"]: r["corr"] for r in reports.demand_temperature_corr(demand).collect()}
    assert corr["A"] is None and abs(corr["B"] - 1) < 1e-12 and corr["C"] is None


def test_repeated_readings_inside_an_outage_count_each(spark):
    readings = spark.createDataFrame([(T, "M1", "Austin")] * 2, "ts timestamp, meter_id string, city string")
    flagged = readings.unionAll(readings)
    assert outages.offline_readings_by_city(readings, flagged).first()["readings"] == 2


def test_only_whole_json_documents_are_read(spark):
    # Made-up weather documents, some deliberately broken.
    good = '{"hourly": {"time": ["2026-07-01T00:00"], "temperature_2m": [1.5], "relative_humidity_2m": [2], "wind_speed_10m": [3]}}'
    bodies = [good, good + " trailing", good + good, good.replace('"', "'"), good.replace("1.5", "NaN"), good[:40], ""]
    docs = spark.createDataFrame([(i, "Austin", T, b) for i, b in enumerate(bodies)],
                                 "payload_id long, city string, fetched_at timestamp, body string")
    assert [r["payload_id"] for r in feeds.unpack_hourly(docs).collect()] == [0]
