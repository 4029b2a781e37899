"""Small hand-built tables with edge cases (times on 2024-07-01, UTC), made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from gridspark import schemas

DAY = dt.date(2024, 7, 1)


def at(text: str) -> dt.datetime:
    """'12:00:10.5' on the fixture day, as an aware UTC instant."""
    parts = text.split(":")
    sec = Decimal(parts[2])
    whole = int(sec)
    micros = int((sec - whole) * 1_000_000)
    return dt.datetime(2024, 7, 1, int(parts[0]), int(parts[1]), whole, micros, tzinfo=dt.timezone.utc)


def d(v):
    return None if v is None else Decimal(str(v))


def grid(spark):
    rows = [("12:00:00", "ERCOT", 60000, 80000), ("12:05:00", "ERCOT", 72000, 80000),
            ("12:10:00", "ERCOT", 40000, 80000), ("12:14:59.999999", "WEST", 10000, 10000),
            ("12:30:00", "ERCOT", 50000, 0), ("12:55:00", "ERCOT", 128000, 80000),
            ("14:00:00", "ERCOT", 48000, None)]
    data = [(at(t), r, d(l), d(c), None, None, None) for t, r, l, c in rows]
    return spark.createDataFrame(data, schemas.GRID_CONDITIONS)


def weather(spark):
    rows = [("12:00:00", "Austin", 30), ("12:00:00", "Dallas", 34), ("13:00:00", "Austin", 33),
            ("13:00:00", "Dallas", None), ("13:30:00", "Austin", 37)]
    data = [(at(t), c, d(v), None, None, None) for t, c, v in rows]
    return spark.createDataFrame(data, schemas.WEATHER)


def telemetry(spark):
    rows = [("12:00:00", "M0000", "Austin", 2), ("12:00:05", "M0000", "Austin", 4),
            ("12:00:30", "M0000", "Austin", 3), ("12:00:35", "M0000", "Austin", 3),
            ("13:00:00", "M0001", "Dallas", 1), ("13:00:10.5", "M0001", "Dallas", 2),
            ("12:00:00", "M0002", "Houston", 5), ("12:00:00", "M0002", "Houston", 5),
            ("13:00:00", "M0003", "Austin", 2), ("13:00:20", "M0003", "Austin", 6),
            ("13:00:00", "M0004", "Midland", 1), ("13:00:05", "M0004", "Midland", 2),
            ("13:00:40", "M0004", "Midland", 3)]
    data = [(at(t), m, c, d(p), None, None) for t, m, c, p in rows]
    return spark.createDataFrame(data, schemas.METER_TELEMETRY)


def events(spark):
    rows = [("12:00:10", "M0000", "offline"), ("12:00:30", "M0000", "online"),
            ("12:00:32", "M0000", "fault"), ("13:00:05", "M0001", "offline"),
            ("13:00:02", "M0003", "offline"), ("13:00:02", "M0003", "offline"),
            ("13:00:04", "M0003", "offline"), ("13:00:04", "M0003", "online"),
            ("13:00:30", "M0003", "online"), ("13:00:01", "M0004", "offline"),
            ("13:00:02", "M0004", "offline"), ("13:00:10", "M0004", "online"),
            ("12:00:00", "M0009", "offline"), ("12:01:00", "M0009", "online")]
    data = [(at(t), m, e, None, None) for t, m, e in rows]
    return spark.createDataFrame(data, schemas.METER_EVENTS)


def load_feed(spark):
    rows = [("11:55:00", 70000.0), ("12:00:00", 50000.0), ("12:02:00", 52000.0),
            ("12:05:00", 60000.0), ("12:15:00", 56000.0), ("12:20:00", 54000.0)]
    return spark.createDataFrame([(at(t), v) for t, v in rows], "Time timestamp, Load double")


def fuel_feed(spark):
    rows = [("12:00:00", 6000.0, 3000.0), ("12:10:00", 6200.0, 3100.0), ("12:15:00", 6400.0, 3200.0)]
    return spark.createDataFrame([(at(t), w, s) for t, w, s in rows],
                                 "Time timestamp, Wind double, Solar double")
