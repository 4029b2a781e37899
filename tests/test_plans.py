"""Plan shape: no nested-loop joins or Python evaluation in the marts, pruned scans."""

import os
import re

import pytest

from gridspark.plans import marts, meters, outages, reports


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [marts.grid_strain_frame, marts.demand_weather_frame,
                                   marts.meter_health_frame, reports.telemetry_weather_asof])
def test_no_nested_loops_or_python(spark, data_root, build):
    text = plan(build(spark, os.path.join(data_root, "sf0.001")))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, data_root):
    text = plan(reports.voltage_excursions(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters" in text and "ingested_at" not in text.split("ReadSchema")[1].split("\n")[0]


@pytest.mark.parametrize("build", [meters.meter_sessions, outages.outage_pairs])
def test_per_meter_windows_are_split_by_time_slice(spark, data_root, build):
    """A meter id shared by many devices must not land whole in one window partition.

    The rows are shuffled on (meter_id, slice); an exchange on meter_id
    alone may only feed a small per-slice summary on a broadcast side.
    """
    lines = plan(build(spark, os.path.join(data_root, "sf0.001"))).split("\n")
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    sliced = [line for line in lines if re.search(r"hashpartitioning\(meter_id#\d+, _slice", line)]
    assert sliced
    for i, line in enumerate(lines):
        if re.search(r"Exchange hashpartitioning\(meter_id#\d+, \d+\)", line):
            above = [j for j in range(i) if "BroadcastExchange" in lines[j] and depth[j] < depth[i]]
            assert above, line


def test_every_job_name_resolves():
    from gridspark.jobs import JOBS, job
    assert len(JOBS) == len(set(JOBS))
    assert all(callable(job(name)) for name in JOBS)


def _raw_shuffles(text):
    """Exchanges whose input reaches a scan without passing an aggregate."""
    lines = text.split("\n")
    depth = [len(line) - len(line.lstrip(" :+-*()0123456789")) for line in lines]
    found = []
    for i, line in enumerate(lines):
        if "Exchange" not in line or "BroadcastExchange" in line or "ReusedExchange" in line:
            continue
        sub = []
        for j in range(i + 1, len(lines)):
            if depth[j] <= depth[i]:
                break
            sub.append(lines[j])
        first_agg = next((k for k, s in enumerate(sub) if "Aggregate" in s), None)
        first_scan = next((k for k, s in enumerate(sub) if "Scan" in s), None)
        if first_scan is not None and (first_agg is None or first_agg > first_scan):
            found.append(line.strip())
    return found


@pytest.mark.parametrize("build", [meters.meter_sessions, meters.meter_reporting_intervals,
                                   outages.outage_pairs, marts.meter_health_frame,
                                   marts.demand_weather_frame])
def test_copies_collapse_before_every_shuffle(spark, data_root, build):
    """A large group of identical rows must be combined on each task before it is shuffled."""
    text = plan(build(spark, os.path.join(data_root, "sf0.001")))
    assert _raw_shuffles(text) == []
