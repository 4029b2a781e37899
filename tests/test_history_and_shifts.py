"""Forecast versions, load shifts and silent meters against brute force."""

import datetime as dt
import os
import random
from decimal import Decimal

import numpy as np

from gridspark import schemas
from gridspark.plans import history, marts, shifts, storage
from gridspark.session import run_dir
from gridspark.sources import tables
from gridspark.streaming.silence import SilenceStore, start_silent_meters

BASE = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def at(seconds):
    return BASE + dt.timedelta(seconds=seconds)


def test_known_temperature_at_any_moment(spark):
    chance = random.Random(4)
    rows = [(chance.choice(["Austin", "Dallas"]), at(3600 * chance.randrange(3)), at(60 * chance.randrange(12)), i, 0,
             float(chance.randrange(3))) for i in range(60)]
    target = run_dir(spark, "test-history")
    schema = "city string, ts timestamp, fetched_at timestamp, payload_id long, position int, temperature_c double"
    for part in (rows[40:], rows[:40], rows):  # in another order than fetched, and again
        history.insert_if_absent(spark.createDataFrame(part, schema), target, history.VERSION_KEY, ["temperature_c"])
    stored = spark.read.parquet(target)
    assert stored.count() == len(rows)
    questions = [(c, at(3600 * h), at(60 * m + 30)) for c in ("Austin", "Dallas", "none") for h in range(3) for m in range(-1, 13)]
    asked = spark.createDataFrame(questions, "city string, ts timestamp, at timestamp")
    found = {tuple(r)[:3]: r.temperature_c for r in history.temperature_known(history.known_spans(stored), asked).collect()}
    want = {}
    for city, ts, when in questions:
        known = [(f, p, t) for c, h, f, p, _, t in rows if c == city and h == ts and f <= when]
        want[(city, ts.replace(tzinfo=None), when.replace(tzinfo=None))] = max(known)[2] if known else None
    assert found == want


def test_loading_documents_again_changes_nothing(spark, data_root):
    root, store = os.path.join(data_root, "sf0.001"), run_dir(spark, "test-history")
    first = history.weather_history(spark, root, store).count()
    assert first == history.weather_history(spark, root, store).count() > 0
    assert history.store_versions(tables.weather_payloads(spark, root), f"{store}/weather_versions") == 0


def cost(values, cuts, penalty):
    return sum(((p - p.mean()) ** 2).sum() for p in np.split(values, cuts)) + penalty * len(cuts)


def test_cuts_are_the_best_ones():
    chance = np.random.default_rng(5)
    for n, shortest in ((5, 3), (6, 3), (40, 3), (60, 5), (60, 1)):
        for _ in range(5):
            values = chance.normal(size=n) + np.repeat(chance.normal(scale=3, size=6), 10)[:n]
            best = {0: (-1.0, [])}
            for end in range(shortest, n + 1):
                options = [(best[s][0] + ((values[s:end] - values[s:end].mean()) ** 2).sum() + 1.0, best[s][1] + [s])
                           for s in best if end - s >= shortest]
                best[end] = min(options)
            cuts = shifts.cut_points(values, shortest)
            assert min(np.diff([0, *cuts, n])) >= shortest
            assert abs(cost(values, cuts, 1.0) - best[n][0]) < 1e-9


def test_planted_shifts_are_found_beside_heat(spark):
    """Made-up meters: one shifts by 2 kW, one only follows the heat, one has too few readings."""
    readings, weather = [], []
    for slot in range(288):
        heat = 24 + 8 * np.sin(slot // 12)
        if slot % 12 == 0:
            weather.append((at(300 * slot), "Austin", Decimal(f"{heat:.3f}"), None, None, None))
        load = 0.3 * max(0, round(heat, 3) - 24)
        for meter, kw in (("M1", 1 + load + 2 * (slot >= 100)), ("M2", 1 + load), ("M3", 5 * (slot % 2)))[:3 if slot < 23 else 2]:
            readings.append((at(300 * slot + 7), meter, "Austin", Decimal(f"{kw:.3f}"), None, None))
    base = shifts.base_load(spark.createDataFrame(readings, schemas.METER_TELEMETRY), spark.createDataFrame(weather, schemas.WEATHER))
    found = shifts.load_shifts(base).collect()
    assert [(r.meter_id, r.shift_ts) for r in found] == [("M1", at(30000).replace(tzinfo=None))]
    assert abs(found[0].after_kw - found[0].before_kw - 2) < 0.3


def silences(readings, events):
    """The silences of the given (meter, second) readings with (meter, second, type) events."""
    clock, out = max(s for _, s in readings), []
    for meter in {m for m, _ in readings}:
        times = sorted({s for m, s in readings if m == meter})
        for a, b in zip(times, [*times[1:], None]):
            if (clock if b is None else b) - a > 60:
                past = [(s, k == "offline") for m, s, k in events if m == meter and s <= a + 60 and k in ("offline", "online")]
                out.append((meter, at(a).replace(tzinfo=None), b if b is None else at(b).replace(tzinfo=None), bool(past) and max(past)[1]))
    return sorted(out, key=str)


def test_late_readings_correct_silences_across_restarts(spark):
    chance = random.Random(6)
    folder = run_dir(spark, "test-silence")
    readings, events = [], []
    for step in range(4):
        new = [(chance.choice(["M1", "M2", "M0000"]), 20 * chance.randrange(150) + (chance.randrange(3) == 0)) for _ in range(40)]
        signs = [(chance.choice(["M1", "M2"]), 20 * chance.randrange(150), chance.choice(["offline", "online", "fault"])) for _ in range(8)]
        readings, events = readings + new, events + signs
        spark.createDataFrame([(at(s), m, "Austin", Decimal(1), None, None) for m, s in [*new, new[0]]], schemas.METER_TELEMETRY).coalesce(
            1).write.mode("append").parquet(f"{folder}/telemetry")
        spark.createDataFrame([(at(s), m, k, None, None) for m, s, k in signs], schemas.METER_EVENTS).coalesce(
            1).write.mode("append").parquet(f"{folder}/events")
        start_silent_meters(spark, f"{folder}/telemetry", f"{folder}/events", f"{folder}/store", f"{folder}/checkpoint",
                            alerts=f"{folder}/alerts").awaitTermination()
        want = silences(readings, events)
        assert sorted(map(tuple, SilenceStore(spark, f"{folder}/store").alerts().collect()), key=str) == want
        newest = spark.read.parquet(f"{folder}/alerts").where(f"_batch = {step}").drop("_batch")
        assert sorted(map(tuple, newest.collect()), key=str) == want


def test_health_takes_in_rows_that_land_later_on_a_merged_day(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    t, e = tables.meter_telemetry(spark, root), tables.meter_events(spark, root)
    unknown = t.where("meter_id = 'M0000'").selectExpr(
        "ts", "meter_id", "city", "power_kw", "voltage_v", "CAST(NULL AS timestamp) AS ingested_at")
    every = t.unionByName(unknown)
    health = storage.HealthStore(spark, run_dir(spark, "test-health"))
    days = [r.batch_id for r in storage.landing_days(every).union(storage.landing_days(e)).distinct().collect()]
    health.merge(days, every.where("xxhash64(meter_id, ts) % 2 = 0"), e.where("xxhash64(meter_id, ts) % 2 = 0"))
    assert health.merge(days, every, e) and not health.merge(days, every, e)
    rebuilt = marts.meter_health(every, e)
    assert sorted(map(tuple, health.health().select(*rebuilt.columns).collect())) == sorted(map(tuple, rebuilt.collect()))
