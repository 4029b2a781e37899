"""The gated build publishes clean marts and leaves withheld ones as stored."""

import glob
import os

from gridspark.plans import checks, marts
from gridspark.plans.sql import statement
from tests.compare import duck


def _files(path):
    return sorted((f, os.path.getmtime(f)) for f in glob.glob(f"{path}/*.parquet"))


def test_gate_publishes_and_withholds(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    marts.fct_grid_strain(spark, root)
    stored = marts.mart_path(spark, root, "fct_grid_strain")
    before = _files(stored)
    result = {r["mart"]: r for r in checks.transform_models(spark, root).collect()}
    report = {(r[0], r[1], r[2]): r[4] for r in duck(root, statement("quality_report"))[1]}
    errors = {k for k, status in report.items() if status == "error"}
    for mart, row in result.items():
        assert row["rows"] == len(duck(root, statement(mart))[1])
        own = {f"{m}.{c}.{t}" for m, c, t in errors if m == mart}
        assert own <= set(filter(None, row["withheld_by"].split(",")))
        assert row["published"] == (row["withheld_by"] == "")
    assert not result["fct_grid_strain"]["published"]
    assert _files(stored) == before
    assert result["fct_demand_weather"]["published"]
    published = spark.read.parquet(marts.mart_path(spark, root, "fct_demand_weather"))
    assert published.count() == result["fct_demand_weather"]["rows"]
    assert spark.catalog.tableExists("stg_meter_events")
