"""Fault events that the meter's own voltage readings confirm, as both arrive in any order.

Faults, readings and the evidence that a micro-batch adds are kept in logs with one folder per batch. New readings
meet all faults known so far, and new faults meet the readings of earlier batches, so each pair counts once,
whichever side came first. A batch that is tried again overwrites its own folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark import schemas
from gridspark.functions import time_slice
from gridspark.plans.reports import is_excursion
from gridspark.session import reliable_checkpoint
from gridspark.streaming.common import stream_source, with_trigger

AROUND_S = 300
NOMINAL_V = 240
_SLICE = "10 minutes"
_FAULT = "meter_id string, fault_ts timestamp"
_READING = "meter_id string, ts timestamp, n long, excursions long, worst struct<near: decimal(19,6), v: decimal(18,6)>"


def farness(voltage: str) -> Column:
    """(near, v): its minimum over voltages is the one farthest from nominal, and the lower of two that are equally far."""
    v = F.col(voltage)
    return F.struct((-F.abs(v - NOMINAL_V)).cast("decimal(19,6)").alias("near"), v.cast("decimal(18,6)").alias("v"))


def measured_readings(readings: DataFrame) -> DataFrame:
    """Each reading with a voltage as it is logged: counted once, and with its voltage if that is an excursion."""
    outside = is_excursion("voltage_v")
    return readings.where("voltage_v IS NOT NULL").select(
        "meter_id", "ts", F.lit(1).cast("long").alias("n"), outside.cast("long").alias("excursions"),
        F.when(outside, farness("voltage_v")).alias("worst"))


def evidence(faults: DataFrame, readings: DataFrame, around_s: int = AROUND_S) -> DataFrame:
    """Sums of logged readings from ``around_s`` seconds before to as long after each fault, joined by time slice.

    Tasks hold the faults of their slices and let the readings pass by, so neither is sorted. The excursion that is farthest
    from nominal is the lowest or the highest one, and these two are kept in place while readings are summed up.
    """
    us, t = around_s * 1_000_000, F.unix_micros("fault_ts")
    spans = faults.select("meter_id", "fault_ts", F.timestamp_micros(t - us).alias("lo"), F.timestamp_micros(t + us).alias("hi"))
    spans = spans.withColumn("_s", F.explode(F.sequence(time_slice("lo", _SLICE), time_slice("hi", _SLICE))))
    near = readings.select("meter_id", "ts", "n", "excursions", F.col("worst.v").alias("v"), time_slice("ts", _SLICE).alias("_s"))
    return (near.join(spans.hint("shuffle_hash"), ["meter_id", "_s"]).where("ts BETWEEN lo AND hi")
            .groupBy("meter_id", "fault_ts")
            .agg(F.sum("n").alias("n"), F.sum("excursions").alias("excursions"), F.min("v").alias("low"), F.max("v").alias("high"))
            .select("meter_id", "fault_ts", "n", "excursions",
                    F.when(F.col("low").isNotNull(), F.least(farness("low"), farness("high"))).alias("worst")))


class FaultStore:
    """Logs of faults, readings and evidence below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _log(self, name: str, schema: str, batches: Column | None = None) -> DataFrame:
        log = self.spark.read.schema(f"{schema}, _batch long").option("ignoreMissingFiles", "true").parquet(f"{self.path}/{name}")
        return (log if batches is None else log.where(batches)).drop("_batch")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Takes in a micro-batch of readings and events (``event_type`` is NULL for readings)."""
        measured_readings(batch.where("event_type IS NULL")).write.mode("overwrite").parquet(f"{self.path}/readings/_batch={batch_id}")
        readings = self._log("readings", _READING, F.col("_batch") == batch_id)
        new = batch.where("event_type = 'fault'").select("meter_id", F.col("ts").alias("fault_ts")).distinct()
        known, earlier = None, F.col("_batch") < batch_id
        if batch_id:
            known = self._log("faults", _FAULT, earlier)
            new = new.join(known, ["meter_id", "fault_ts"], "left_anti")
        new = reliable_checkpoint(new)
        found = evidence(new if known is None else known.union(new), readings)
        if batch_id:
            first, last = new.agg(F.min("fault_ts"), F.max("fault_ts")).first()
            if first is not None:  # only the time around new faults is read again
                margin = F.make_dt_interval(secs=F.lit(AROUND_S))
                stored = self._log("readings", _READING, earlier).where(
                    F.col("ts").between(F.lit(first) - margin, F.lit(last) + margin))
                found = found.union(evidence(new, stored))
        for rows, name in ((found, "evidence"), (new, "faults")):
            rows.write.mode("overwrite").parquet(f"{self.path}/{name}/_batch={batch_id}")

    def faults(self) -> DataFrame:
        """(meter_id, fault_ts, readings, excursions, worst_v) for every fault, also those without any reading near them."""
        found = self._log("evidence", "meter_id string, fault_ts timestamp, n long, excursions long, "
                                      "worst struct<near: decimal(19,6), v: decimal(18,6)>")
        sums = found.groupBy("meter_id", "fault_ts").agg(F.sum("n").alias("n"), F.sum("excursions").alias("x"), F.min("worst").alias("worst"))
        return (self._log("faults", _FAULT).join(sums, ["meter_id", "fault_ts"], "left")
                .select("meter_id", "fault_ts", F.coalesce("n", F.lit(0)).alias("readings"),
                        F.coalesce("x", F.lit(0)).alias("excursions"), F.col("worst.v").alias("worst_v")))


def start_voltage_faults(spark: SparkSession, telemetry_src: str, events_src: str, store: str, checkpoint: str,
                         once: bool = True, interval_s: int = 5, telemetry_glob: str | None = None,
                         events_glob: str | None = None, max_files: int | None = None):
    """Keep each fault's evidence current as readings and events arrive."""
    readings = stream_source(spark, telemetry_src, schemas.METER_TELEMETRY, telemetry_glob, max_files).select(
        "meter_id", "ts", "voltage_v", F.lit(None).cast("string").alias("event_type"))
    events = stream_source(spark, events_src, schemas.METER_EVENTS, events_glob, max_files).select(
        "meter_id", "ts", F.lit(None).cast("decimal(18,6)").alias("voltage_v"), F.coalesce("event_type", F.lit("")).alias("event_type"))
    writer = (readings.unionByName(events).writeStream.foreachBatch(FaultStore(spark, store).merge)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, once, interval_s).start()
