"""Faults meet the voltage readings around them whichever side arrives first (rows made up for the test)."""

import datetime as dt
import random
from decimal import Decimal

from gridspark import schemas
from gridspark.session import run_dir
from gridspark.streaming.voltage import FaultStore, evidence, measured_readings, start_voltage_faults

BASE = dt.datetime(2024, 7, 1, 23, 50, tzinfo=dt.timezone.utc)


def at(seconds):
    return BASE + dt.timedelta(seconds=seconds)


def confirmed(readings, faults):
    """Compares every fault with every reading."""
    rows = []
    for meter, t in set(faults):
        near = [v for m, s, v in readings if m == meter and abs(s - t) <= 300 and v is not None]
        out = [v for v in near if not 228 <= v <= 252]
        worst = min(out, key=lambda v: (-abs(v - 240), v), default=None)
        rows.append((meter, at(t).replace(tzinfo=None), len(near), len(out), worst))
    return sorted(rows, key=str)


def test_any_order_and_restarts(spark):
    chance, folder = random.Random(2), run_dir(spark, "test-voltage")
    readings, faults = [], []
    for step in range(3):
        new = [(chance.choice(["M1", "M0000"]), 60 * chance.randrange(40), chance.choice([None, *map(Decimal, (227, 228, 240, 252, 253, 300, 0))]))
               for _ in range(50)]
        signs = [(chance.choice(["M1", "M0000", "M9"]), 60 * chance.randrange(40)) for _ in range(8 if step else 0)]
        readings, faults = readings + new + new[:5], faults + signs
        spark.createDataFrame([(at(s), m, "Austin", Decimal(1), v, None) for m, s, v in new + new[:5]], schemas.METER_TELEMETRY).coalesce(
            1).write.mode("append").parquet(f"{folder}/telemetry")
        spark.createDataFrame([(at(s), m, k, None, None) for m, s in signs or [("M1", 0)] for k in (["fault", "online"] if signs else ["FAULT"])],
                              schemas.METER_EVENTS).coalesce(1).write.mode("append").parquet(f"{folder}/events")
        start_voltage_faults(spark, f"{folder}/telemetry", f"{folder}/events", f"{folder}/store", f"{folder}/checkpoint").awaitTermination()
        assert sorted(map(tuple, FaultStore(spark, f"{folder}/store").faults().collect()), key=str) == confirmed(readings, faults)


def test_readings_are_not_sorted(spark):
    """Faults are looked up while readings pass by, so a task's memory does not grow with its readings."""
    readings = spark.createDataFrame([(at(60), "M1", Decimal(300)), (at(60), "M1", Decimal(180)), (at(61), "M1", Decimal(240))],
                                     "ts timestamp, meter_id string, voltage_v decimal(18,6)")
    faults = spark.createDataFrame([("M1", at(0))], "meter_id string, fault_ts timestamp")
    found = evidence(faults, measured_readings(readings))
    assert [(r.n, r.excursions, r.worst.v) for r in found.collect()] == [(3, 2, Decimal(180))]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
