"""Each job with a SQL statement returns the same rows as DuckDB running it."""

import importlib
import os

import pytest

from gridspark.plans.sql import names, statement
from tests.compare import assert_same_rows

MODULES = ["gridspark.plans.marts", "gridspark.plans.staging", "gridspark.plans.checks",
           "gridspark.plans.reports", "gridspark.plans.meters", "gridspark.plans.outages",
           "gridspark.plans.ingest", "gridspark.plans.storage", "gridspark.plans.history",
           "gridspark.plans.energy", "gridspark.plans.adjusted", "gridspark.plans.changed_days",
           "gridspark.streaming.jobs"]

# Jobs that run whole pipelines or streams are covered in their own tests.
SLOW = {"transform_models", "upsert_meter_health", "stream_offline_telemetry", "validate_raw_batch",
        "stream_meter_ingest", "stream_enrich_temp", "stream_meter_status",
        "stream_hourly_city_demand", "stream_strain_rollup"}


def job(name):
    for m in MODULES:
        fn = getattr(importlib.import_module(m), name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


CASES = [n for n in names() if n not in SLOW]


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_at_small_scale(spark, data_root, name):
    root = os.path.join(data_root, "sf0.01")
    assert_same_rows(job(name)(spark, root), root, statement(name))


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_on_odd_rows(spark, data_root, name):
    root = os.path.join(data_root, "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd-row tables")
    assert_same_rows(job(name)(spark, root), root, statement(name))
