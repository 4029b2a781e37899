"""Operators against brute-force versions on generated rows."""

import datetime as dt
import math
import random
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from gridspark.operators.quantiles import exact_quantiles
from gridspark.operators.timeseries import pair_outages, previous_timestamp, sessionize

BASE = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def _at(seconds):
    return BASE + dt.timedelta(seconds=seconds)


def _naive(t):
    return t.replace(tzinfo=None) if t else None


def naive_pairs(events):
    events = [(m, t.replace(tzinfo=None), e) for m, t, e in events]
    offs = {(m, t) for m, t, e in events if e == "offline"}
    out = {}
    for m, t in offs:
        later = [u for mm, u, e in events if mm == m and e == "online" and u > t]
        out[(m, t)] = min(later) if later else None
    return out


event_rows = st.lists(st.tuples(st.sampled_from(["M1", "M2", "M0000"]),
                                st.integers(0, 40), st.sampled_from(["offline", "online", "fault"])),
                      max_size=40)


@settings(max_examples=15, deadline=None)
@given(event_rows, st.sampled_from(["1 minute", "10 minutes", "1 hour"]))
def test_pair_outages_matches_naive_pairing(spark, rows, width):
    events = [(m, BASE + dt.timedelta(minutes=3 * k), e) for m, k, e in rows]
    df = spark.createDataFrame(events or [("M1", BASE, "fault")],
                               "meter_id string, ts timestamp, event_type string")
    got = {(r["meter_id"], r["offline_ts"]): r["recovered_ts"] for r in pair_outages(df, width).collect()}
    want = naive_pairs(events)
    assert {k: v for k, v in got.items()} == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 500)), min_size=1, max_size=60),
       st.sampled_from(["1 minute", "10 minutes", "1 hour"]))
def test_sessions_and_previous_match_naive(spark, rows, width):
    pts = sorted({(k, BASE + dt.timedelta(seconds=30 * s)) for k, s in rows})
    df = spark.createDataFrame(pts, "key string, ts timestamp")
    prev = {(r["key"], r["ts"]): r["prev_ts"] for r in
            previous_timestamp(df, ["key"], "ts", "prev_ts", width).collect()}
    sess = {(r["key"], r["ts"]): r["session_start"] for r in
            sessionize(df, ["key"], 60, "ts", "session_start", width).collect()}
    last, start = {}, {}
    for k, t in pts:
        p = last.get(k)
        assert prev[(k, t.replace(tzinfo=None))] == (p.replace(tzinfo=None) if p else None)
        if p is None or (t - p).total_seconds() > 60:
            start[k] = t
        assert sess[(k, t.replace(tzinfo=None))] == start[k].replace(tzinfo=None)
        last[k] = t


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["g1", "g2", "hot"]),
                          st.one_of(st.integers(-500, 500), st.just(0))), min_size=1, max_size=200))
def test_exact_quantiles_match_nearest_rank(spark, rows):
    data = [(g, v / 7.0) for g, v in rows] + [("hot", 1.0)] * 50
    df = spark.createDataFrame(data, "g string, v double")
    got = {r["g"]: (r["n"], r["p50"], r["p95"], r["min"], r["max"]) for r in
           exact_quantiles(df, ["g"], "v", {"p50": 0.5, "p95": 0.95}, with_stats=True).collect()}
    for g in {g for g, _ in data}:
        vals = sorted(v for gg, v in data if gg == g)
        n = len(vals)
        assert got[g] == (n, vals[math.ceil(0.5 * n) - 1], vals[math.ceil(0.95 * n) - 1],
                          vals[0], vals[-1])


def test_exact_quantiles_keep_every_digit(spark):
    value = Decimal("123456789012.123457")
    df = spark.createDataFrame([("g", value)], "g string, v decimal(18,6)")
    assert exact_quantiles(df, ["g"], "v", {"p50": 0.5}).first()["p50"] == value


def test_results_ignore_partitioning(spark):
    random.seed(7)
    rows = [(random.choice(["M1", "M0000"]), BASE + dt.timedelta(seconds=random.randint(0, 9000)),
             random.choice(["offline", "online"])) for _ in range(300)]
    df = spark.createDataFrame(rows, "meter_id string, ts timestamp, event_type string")
    one = sorted(pair_outages(df.coalesce(1)).collect())
    many = sorted(pair_outages(df.repartition(7)).collect())
    assert one == many


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["M1", "M0000"]), st.integers(0, 300)), min_size=1, max_size=40),
       st.lists(st.tuples(st.sampled_from(["M1", "M0000"]), st.integers(0, 300),
                          st.one_of(st.none(), st.integers(1, 200))), max_size=8),
       st.sampled_from(["1 minute", "10 minutes", "1 hour"]))
def test_interval_join_matches_brute_force(spark, readings, windows, width):
    from gridspark.operators.timeseries import readings_in_intervals
    r = [(m, _at(20 * s)) for m, s in readings]
    w = [(m, _at(20 * s), None if d is None else _at(20 * (s + d))) for m, s, d in windows]
    rdf = spark.createDataFrame(r, "meter_id string, ts timestamp")
    wdf = spark.createDataFrame(w or [("none", BASE, BASE)], "meter_id string, offline_ts timestamp, end_ts timestamp")
    got = sorted(((x["meter_id"], x["ts"], x["offline_ts"], x["end_ts"])
                  for x in readings_in_intervals(rdf, wdf, width=width).collect()), key=str)
    want = sorted(((m, _naive(t), _naive(o), _naive(e)) for m, t in r for wm, o, e in w
                   if wm == m and t > o and (e is None or t < e)), key=str)
    assert got == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["Austin", "Dallas", "austin "]), st.integers(0, 400)),
                min_size=1, max_size=30),
       st.lists(st.tuples(st.sampled_from(["Austin", "Dallas"]), st.integers(0, 40)), max_size=12))
def test_weather_asof_matches_brute_force(spark, readings, weather):
    from decimal import Decimal

    from gridspark.plans.reports import weather_asof
    w = {(c, _at(6000 * s)): Decimal(s) for c, s in weather}
    wdf = spark.createDataFrame([(c, t, v, v) for (c, t), v in w.items()] or [("none", BASE, None, None)],
                                "city string, ts timestamp, temperature_c decimal(18,6), humidity_pct decimal(18,6)")
    r = [(_at(600 * s), "M1", c, Decimal(1)) for c, s in readings]
    rdf = spark.createDataFrame(r, "ts timestamp, meter_id string, city string, power_kw decimal(18,6)")
    got = sorted((x["city"], x["ts"], x["weather_ts"]) for x in weather_asof(rdf, wdf).collect())
    want = []
    for t, _, c, _ in r:
        prior = [wt for (wc, wt) in w if wc == c and wt <= t]
        want.append((c, t.replace(tzinfo=None), max(prior).replace(tzinfo=None) if prior else None))
    assert got == sorted(want)
