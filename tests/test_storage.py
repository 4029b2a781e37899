"""Storage jobs: date-partitioned layout order and whole-batch acceptance."""

import glob
import os
import shutil

import pyarrow.parquet as pq

from gridspark.plans import storage
from gridspark.session import run_dir
from gridspark.sources import tables
from tests import fixtures as fx


def test_partitioned_layout_is_ordered_by_meter_then_time(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    target = f"{run_dir(spark, 'test-layout')}/t"
    out = storage.write_telemetry_partitioned(spark, root, target)
    assert out.count() == tables.meter_telemetry(spark, root).count()
    folders = glob.glob(f"{target}/ts_date=*")
    assert len(folders) == out.select("ts_date").distinct().count()
    for f in glob.glob(f"{target}/ts_date=*/*.parquet"):
        t = pq.read_table(f, columns=["meter_id", "ts"]).to_pylist()
        keys = [(r["meter_id"], r["ts"]) for r in t]
        assert keys == sorted(keys)
    again = storage.write_telemetry_partitioned(spark, root, target)
    assert again.count() == 2 * out.count()


def test_rejected_batch_writes_nothing(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    root = run_dir(spark, "test-validate-src")
    os.makedirs(root)
    for t in ["grid_conditions", "weather", "meter_events"]:
        shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(root, f"{t}.parquet"))
    # made-up readings for the test: the second one has no power value
    bad = spark.createDataFrame(
        [(fx.at("12:00:00"), "M0001", "Austin", fx.d(1), None, None),
         (fx.at("12:00:05"), "M0001", "Austin", None, None, None)], fx.schemas.METER_TELEMETRY)
    bad.coalesce(1).write.parquet(os.path.join(root, "meter_telemetry.parquet"))
    store = run_dir(spark, "test-validate-out")
    result = {(r["table_name"], r["column_name"]): r for r in
              storage.validate_raw_batch(spark, root, store).collect()}
    assert result[("meter_telemetry", "power_kw")]["null_rows"] == 1
    assert not result[("meter_telemetry", "ts")]["accepted"]
    assert result[("grid_conditions", "ts")]["accepted"]
    assert not os.path.exists(f"{store}/meter_telemetry")
    assert spark.read.parquet(f"{store}/grid_conditions").count() == tables.grid_conditions(spark, src).count()
