"""Outage incidents, interval energy, daily summaries and city names against brute force on made-up rows."""

import datetime as dt
import math
import random
from decimal import Decimal

from gridspark import schemas
from gridspark.plans import city_names, energy, incidents, usage
from gridspark.session import run_dir

BASE = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
PLACES = {"A": (30.0, -97.0), "B": (30.5, -97.4), "C": (31.1, -97.8), "D": (45.0, 179.8), "E": (45.1, -179.9), "F": (0.0, 0.0)}


def at(seconds):
    return BASE + dt.timedelta(seconds=seconds)


def naive(t):
    return t and t.replace(tzinfo=None)


def kilometres(a, b):
    (p, q), (r, s) = [tuple(map(math.radians, PLACES[x])) for x in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def naive_incidents(outages, readings):
    """Compares all pairs of outages (meter, start, end)."""
    placed = []
    for meter, start, end in outages:
        seen = [(-t, city) for m, t, city in readings if m == meter and t <= start]
        if seen and min(seen)[1] in PLACES:
            placed.append((meter, start, end, min(seen)[1]))

    def near(a, b):
        return abs(a[1] - b[1]) <= 300 and kilometres(a[3], b[3]) <= 100

    counting = []
    for o in placed:
        meters = {x[0] for x in placed if near(o, x)}
        present = {m for m, _, city in readings if city in PLACES and kilometres(city, o[3]) <= 100}
        if len(meters) >= 3 and 50 * len(meters) >= len(present):
            counting.append(o)
    found = []
    while counting:
        group, todo = [], [counting.pop()]
        while todo:
            o = todo.pop()
            group.append(o)
            todo += [x for x in counting if near(o, x)]
            counting = [x for x in counting if not near(o, x)]
        ends = [o[2] for o in group]
        found.append((at(min(o[1] for o in group)), at(max(o[1] for o in group)), len(group), len({o[0] for o in group}),
                      len({o[3] for o in group}), None if None in ends else at(max(ends))))
    return sorted((tuple(naive(v) if isinstance(v, dt.datetime) else v for v in f) for f in found), key=str)


def test_incidents_equal_comparing_all_pairs(spark):
    cities = spark.createDataFrame([(c, *p) for c, p in PLACES.items()], "city string, lat double, lon double")
    close = {tuple(r) for r in incidents.close_places(cities).collect()}
    assert close == {(a, b) for a in PLACES for b in PLACES if kilometres(a, b) <= 100}
    assert ("D", "E") in close and ("A", "C") not in close
    chance = random.Random(3)
    meters = [f"M{i}" for i in range(12)]
    readings = [(chance.choice(meters), 60 * chance.randrange(200), chance.choice([*PLACES, "a"])) for _ in range(150)]
    off = {(chance.choice(meters), 60 * chance.randrange(200)) for _ in range(90)}
    off |= {(m, 12000 + 290 * i) for i, m in enumerate(meters)}  # a chain much longer than five minutes
    on = {(chance.choice(meters), 60 * chance.randrange(260)) for _ in range(60)}
    outages = [(m, t, min((s for n, s in on if n == m and s > t), default=None)) for m, t in off]
    events = [(at(t), m, kind, None, None) for rows, kind in ((off, "offline"), (on, "online")) for m, t in rows]
    sent = [(at(t), m, c, Decimal(1), None, None) for m, t, c in readings]
    got = incidents.incidents(spark.createDataFrame(events + events[:9], schemas.METER_EVENTS),
                              spark.createDataFrame(sent + sent[:9], schemas.METER_TELEMETRY), cities).collect()
    want = naive_incidents(outages, readings)
    assert sorted((tuple(r) for r in got), key=str) == want and len(want) > 1


def test_energy_is_cut_at_interval_borders(spark):
    rows = [("M1", 890, 2), ("M1", 910, 4), ("M1", 970, 4), ("M1", 1031, 9), ("M2", 900, 1), ("M2", 960, -1), ("M3", 5, 1)]
    readings = spark.createDataFrame([(m, at(t), Decimal(p)) for m, t, p in rows],
                                     "meter_id string, ts timestamp, power_kw decimal(18,6)")
    got = {(r.meter_id, r.interval_start): (r.covered_s, round(r.energy_kwh * 3600, 9)) for r in energy.interval_energy(readings).collect()}
    assert got == {("M1", naive(at(0))): (10.0, 25.0), ("M1", naive(at(900))): (70.0, 275.0), ("M2", naive(at(900))): (60.0, 0.0)}


def test_summaries_answer_any_range_and_take_late_readings(spark):
    chance = random.Random(6)
    rows = [(at(86400 * chance.randrange(10) + chance.randrange(86400)), f"M{chance.randrange(60)}", chance.choice("AB"),
             Decimal(chance.randrange(5000)) / 1000, None, None) for _ in range(6000)]
    path = f"{run_dir(spark, 'test-usage')}/daily"
    early, late = rows[:5900], [r for r in rows[5900:] if r[0] >= at(8 * 86400)]
    usage.add_readings(spark, path, spark.createDataFrame(early, schemas.METER_TELEMETRY))
    files = {f for f in spark.read.parquet(path).inputFiles() if "day=2024-07-01" in f}
    usage.add_readings(spark, path, spark.createDataFrame(late, schemas.METER_TELEMETRY))
    stored = spark.read.parquet(path)
    assert files and files <= set(stored.inputFiles())  # days without new readings stay as they are
    for first, last in ((0, 9), (3, 8), (9, 9)):
        got = {r.city: r for r in usage.usage_between(stored, at(86400 * first).date(), at(86400 * last).date()).collect()}
        for city in "AB":
            mine = [r for r in early + late if r[2] == city and first <= (r[0] - BASE).days <= last]
            powers, n = sorted(float(r[3]) for r in mine), len(mine)
            assert got[city].readings == n
            assert abs(got[city].meters_est / len({r[1] for r in mine}) - 1) <= 0.02
            for q, value in ((0.5, got[city].p50_kw), (0.95, got[city].p95_kw)):
                assert powers[max(1, math.ceil((q - 0.01) * n)) - 1] <= value <= powers[min(n, math.ceil((q + 0.01) * n)) - 1]
    week = {(r.city, r.day): r.readings for r in usage.trailing_usage(stored).collect()}
    assert week["A", dt.date(2024, 7, 9)] == sum(r[2] == "A" and 2 <= (r[0] - BASE).days <= 8 for r in early + late)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_city_names_equal_comparing_all_pairs(spark):
    known = ["Ab", "Abilene", "Abilena", "San José", "Waco", "waco ", "El Paso"]
    chance = random.Random(8)
    texts = {*known, "", " ", "b", "ABILENE", "abilen", " WACO\t", "San Jose", "x" * 5000, "Elpaso", "El  Paso"}
    for _ in range(60):
        word = list(chance.choice(known))
        for _ in range(chance.randrange(1, 4)):
            word[chance.randrange(len(word)):][:1] = []
            spot = chance.randrange(len(word) + 1)
            word[spot:spot + chance.randrange(2)] = chance.choice(["", "é", "a", "😀"])
            word = word or ["a"]
        texts.add("".join(word))
    want = {None: (None, None)}
    for text in texts:
        ranked = sorted((edits(text.strip().lower(), c.strip().lower()), c) for c in known)
        clear = ranked[0][0] <= 2 and ranked[0][0] < ranked[1][0]
        want[text] = (text, 0) if text in known else (ranked[0][1], ranked[0][0]) if clear else (None, None)
    frame = spark.createDataFrame([(t,) for t in [*texts, None]], "city string")
    cities = spark.createDataFrame([(c,) for c in known], "city string")
    matches = city_names.match_cities(frame, cities)
    assert {r.city: (r.canonical, r.edits) for r in matches.collect()} == want
    repaired, unknown = city_names.split_readings(frame.union(frame), matches)
    assert repaired.count() == 2 * sum(c is not None for c, _ in want.values())
    assert repaired.count() + unknown.count() == 2 * len(want)
    assert city_names.match_cities(frame, cities.limit(0)).where("canonical IS NOT NULL").count() == 0
