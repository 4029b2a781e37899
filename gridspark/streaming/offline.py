"""Incrementally maintained readings-while-offline table.

Outage windows can change after the fact: a late online event closes a
window earlier, a late offline opens a new one. So the flagged table is
maintained per micro-batch from append-only logs instead of a streaming
join (which can only add rows). There is a log of the readings and one of
the offline/online events seen, of outage windows added and removed, and of
flagged rows, each with one folder per micro-batch.

For each micro-batch, windows are recomputed only for meters with new
events. Windows that disappeared or changed are logged as removed. New or
changed ones are logged as added and joined to the logged readings of their
meter and time range. The batch's new readings are joined to the other
windows, of which only the part within the batch's own time range is cut
into slices. So a batch writes only what it changed.

Because events are only ever added, a window that changed can never
return, so the current windows and flags are the logged ones of windows
never removed. Every batch's folders are written before its commit record, so
a retried batch rewrites the same folders and a restart resumes from the
last commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.operators.timeseries import pair_outages, readings_in_intervals
from gridspark.session import reliable_checkpoint
from gridspark.sources import sinks

WINDOW_KEY = ["meter_id", "offline_ts", "recovered_ts"]

READING_COLS = "ts timestamp, meter_id string, city string, power_kw decimal(18,6)"
WINDOW_COLS = "meter_id string, offline_ts timestamp, recovered_ts timestamp"
FLAG_COLS = READING_COLS + ", offline_ts timestamp, recovered_ts timestamp"


def _same_window(left: DataFrame, right: DataFrame) -> list:
    return [left[c].eqNullSafe(right[c]) for c in WINDOW_KEY]


class OfflineFlags:
    """State and merge step for the streaming offline-telemetry check."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    # state access --------------------------------------------------------
    def _commits(self) -> DataFrame | None:
        p = f"{self.path}/commits"
        return self.spark.read.parquet(p) if sinks.table_exists(self.spark, p) else None

    def _last_commit(self, before: int | None = None):
        commits = self._commits()
        if commits is None:
            return None
        if before is not None:
            commits = commits.where(F.col("batch_id") < before)
        row = commits.orderBy(F.desc("batch_id")).limit(1).collect()
        return row[0] if row else None

    def _standing(self, name: str, upto: int | None, schema: str) -> DataFrame:
        """Logged rows of windows that were not removed up to a micro-batch."""
        if upto is None:
            return self.spark.createDataFrame([], schema)
        rows, gone = (self.spark.read.parquet(f"{self.path}/{log}").where(F.col("_batch") <= upto).drop("_batch")
                      for log in (name, "removed"))
        return rows.join(gone, _same_window(rows, gone), "left_anti")

    def flagged(self) -> DataFrame:
        """The current flags."""
        last = self._last_commit()
        flags = self._standing("flagged", None if last is None else last["batch_id"], FLAG_COLS)
        return flags.select("ts", "meter_id", "city", "power_kw", "offline_ts", "recovered_ts")

    # merge step ----------------------------------------------------------
    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` step: fold one micro-batch of readings and events in."""
        commits = self._commits()
        if commits is not None and commits.where(F.col("batch_id") == batch_id).limit(1).count():
            return
        spark = self.spark
        readings = batch.where(F.col("kind") == "r").select("ts", "meter_id", "city", "power_kw")
        events = (batch.where((F.col("kind") == "e") & F.col("event_type").isin("offline", "online"))
                  .select("ts", "meter_id", "event_type"))
        readings.write.mode("overwrite").parquet(f"{self.path}/readings/_batch={batch_id}")
        events.write.mode("overwrite").parquet(f"{self.path}/events/_batch={batch_id}")
        readings = spark.read.parquet(f"{self.path}/readings/_batch={batch_id}")
        events = spark.read.parquet(f"{self.path}/events/_batch={batch_id}")

        prev = self._last_commit(before=batch_id)
        prev_id = None if prev is None else prev["batch_id"]
        oldest, newest = readings.agg(F.min(F.unix_micros("ts")), F.max(F.unix_micros("ts"))).first()
        known = None if prev is None else prev["max_reading_us"]
        max_us = max([v for v in (newest, known) if v is not None], default=None)

        windows = self._standing("windows", prev_id, WINDOW_COLS).select(*WINDOW_KEY)
        touched = events.select("meter_id").distinct()
        logged_events = (spark.read.parquet(f"{self.path}/events")
                         .where(F.col("_batch") <= batch_id).drop("_batch"))
        theirs = reliable_checkpoint(logged_events.join(touched, "meter_id", "left_semi"))
        fresh = reliable_checkpoint(pair_outages(theirs).select(*WINDOW_KEY))
        before = reliable_checkpoint(windows.join(touched, "meter_id", "left_semi"))
        removed, added = f"{self.path}/removed/_batch={batch_id}", f"{self.path}/windows/_batch={batch_id}"
        before.join(fresh, _same_window(before, fresh), "left_anti").write.mode("overwrite").parquet(removed)
        fresh.join(before, _same_window(fresh, before), "left_anti").write.mode("overwrite").parquet(added)
        removed, added = spark.read.parquet(removed), spark.read.parquet(added)

        parts = []
        earliest = added.agg(F.min(F.unix_micros("offline_ts"))).first()[0]
        if max_us is not None and earliest is not None:
            logged = (spark.read.parquet(f"{self.path}/readings")
                      .where((F.col("_batch") <= batch_id)
                             & (F.col("ts") > F.timestamp_micros(F.lit(earliest))))
                      .drop("_batch")
                      .join(added.select("meter_id").distinct(), "meter_id", "left_semi"))
            parts.append(readings_in_intervals(logged, added, "meter_id", "ts", "offline_ts",
                                               "recovered_ts", span_us=(earliest, max_us)))
        if newest is not None:
            unchanged = windows.join(removed, _same_window(windows, removed), "left_anti")
            parts.append(readings_in_intervals(readings, unchanged, "meter_id", "ts", "offline_ts",
                                               "recovered_ts", span_us=(oldest, newest)))
        new_rows = spark.createDataFrame([], FLAG_COLS)
        for p in parts:
            new_rows = new_rows.unionByName(p.select(*new_rows.columns))
        new_rows.write.mode("overwrite").parquet(f"{self.path}/flagged/_batch={batch_id}")
        (spark.createDataFrame([(batch_id, max_us)], "batch_id long, max_reading_us long")
         .write.mode("append").parquet(f"{self.path}/commits"))
