"""Approximate aggregates stay within their bounds; incremental health equals a rebuild."""

import math
import os

from pyspark.sql import functions as F

from gridspark.plans import marts, reports, storage
from gridspark.session import run_dir
from gridspark.sources import tables


def test_approx_distinct_within_bounds(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    approx = reports.approx_distinct_meters_hourly(spark, root)
    exact = reports.city_meter_counts_hourly(spark, root)
    rows = approx.join(exact, ["hour", "city"]).collect()
    assert rows and all(r["readings"] == exact_r for r, exact_r in [(r, r["readings"]) for r in rows])
    errors = [abs(r["meters_est"] - r["meters"]) / r["meters"] for r in rows]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(abs(r["meters_est"] - r["meters"]) <= 0.02 * r["meters"]
               for r in rows if r["meters"] <= 100)


def test_approx_percentiles_within_rank_bound(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    approx = {(r["hour"], r["city"]): r for r in reports.approx_power_percentiles(spark, root).collect()}
    t = tables.meter_telemetry(spark, root)
    groups = (t.withColumn("hour", F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600))
              .groupBy("hour", "city").agg(F.sort_array(F.collect_list(F.col("power_kw").cast("double"))).alias("v"))
              .collect())
    for g in groups:
        vals, n = g["v"], len(g["v"])
        r = approx[(g["hour"], g["city"])]
        assert r["readings"] == n
        for q, col in ((0.5, "p50_kw"), (0.95, "p95_kw")):
            lo, hi = max(1, math.ceil((q - 0.01) * n)), min(n, math.ceil((q + 0.01) * n))
            assert r[col] in vals and vals[lo - 1] <= r[col] <= vals[hi - 1]


def test_incremental_health_equals_rebuild_and_rerun_is_noop(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    store = run_dir(spark, "test-health")
    merged = storage.upsert_meter_health(spark, root, store)
    rebuilt = marts.meter_health_frame(spark, root)
    cols = rebuilt.columns
    assert sorted(map(tuple, merged.select(*cols).collect())) == sorted(map(tuple, rebuilt.collect()))
    health = storage.HealthStore(spark, store)
    days, t, e = health.merged(), tables.meter_telemetry(spark, root), tables.meter_events(spark, root)
    assert len(days) > 1 and not health.merge(days, t, e) and health.version() == 1
    # Merged in two steps, the table ends the same.
    steps = storage.HealthStore(spark, run_dir(spark, "test-health"))
    assert steps.health().count() == 0 and steps.health().columns == cols
    assert steps.merge(sorted(days)[::2], t, e) == sorted(days)[::2]
    assert steps.merge(days, t, e) == sorted(days)[1::2] and steps.version() == 2
    assert sorted(map(tuple, steps.health().select(*cols).collect())) == sorted(map(tuple, rebuilt.collect()))
