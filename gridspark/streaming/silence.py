"""Alerts for meters that have fallen silent, kept right as readings arrive in any order.

A meter's readings are kept as spans: stretches of time without a silence.
Readings only ever add to spans or join them, so a late reading splits or
shortens a silence that was already reported, and one merged twice changes
nothing. The silences are the gaps between a meter's spans, and the time
since its last one. Stored are a few spans per meter, not its readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark import schemas
from gridspark.functions import time_slice
from gridspark.operators.timeseries import pair_outages, readings_in_intervals
from gridspark.session import reliable_checkpoint
from gridspark.sources import sinks
from gridspark.streaming.common import KeyedLog, stream_source, with_trigger

SILENT_AFTER_S = 60


def _seconds_after(ts: str, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + seconds * 1_000_000)


def reading_spans(readings: DataFrame, silent_after_s: int = SILENT_AFTER_S) -> DataFrame:
    """(meter_id, first, last) per meter and time slice no longer than the shortest silence.

    Within such a slice no silence fits, so its first and last reading stand for all.
    """
    return (readings.groupBy("meter_id", time_slice("ts", f"{silent_after_s} seconds").alias("_slice"))
            .agg(F.min("ts").alias("first"), F.max("ts").alias("last")).drop("_slice"))


def join_spans(spans: DataFrame, silent_after_s: int = SILENT_AFTER_S) -> DataFrame:
    """Joins spans of a meter that overlap or follow each other without a silence."""
    earlier = Window.partitionBy("meter_id").orderBy("first", "last")
    reached = F.max("last").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first") > _seconds_after("_reached", silent_after_s), F.lit(True))
    return (spans.withColumn("_reached", reached)
            .withColumn("_span", F.sum(opens.cast("int")).over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("meter_id", "_span").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_span"))


def silences(spans: DataFrame, silent_after_s: int = SILENT_AFTER_S) -> DataFrame:
    """(meter_id, silent_since, resumed_ts) for each gap between spans, and for meters that are silent now.

    The clock is the newest reading of all meters. ``resumed_ts`` is NULL while a silence lasts.
    """
    clock = spans.agg(F.max("last").alias("_clock"))
    following = F.lead("first").over(Window.partitionBy("meter_id").orderBy("first"))
    return (spans.withColumn("resumed_ts", following).crossJoin(F.broadcast(clock))  # the clock is one row
            .where(F.col("resumed_ts").isNotNull() | (F.col("_clock") > _seconds_after("last", silent_after_s)))
            .select("meter_id", F.col("last").alias("silent_since"), "resumed_ts"))


def explain_silences(found: DataFrame, events: DataFrame, silent_after_s: int = SILENT_AFTER_S) -> DataFrame:
    """Adds ``known_offline``: the meter's latest offline or online event by the time of the alert is an offline.

    That is so exactly if the alert falls into an outage, from its offline event until before its recovery.
    """
    # The interval join leaves out both ends of a window; a microsecond takes in the offline event's own instant.
    outages = pair_outages(events).select("meter_id", "offline_ts", (F.timestamp_micros(F.unix_micros("recovered_ts") + 1)).alias("end_ts"))
    alerts = found.select("meter_id", "silent_since", F.timestamp_micros(F.unix_micros("silent_since") + silent_after_s * 1_000_000 + 1).alias("ts"))
    known = readings_in_intervals(alerts, outages).select("meter_id", "silent_since").distinct().withColumn("known_offline", F.lit(True))
    return (found.join(known, ["meter_id", "silent_since"], "left")
            .withColumn("known_offline", F.coalesce("known_offline", F.lit(False))))


class SilenceStore:
    """Stored spans and lifecycle events below ``path``, from which the current alerts follow."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.spans = KeyedLog(f"{path}/spans", ["meter_id"])
        self.events = f"{path}/events"

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Takes in a micro-batch; a batch that is tried again leaves the same state."""
        new = reliable_checkpoint(reading_spans(batch.where("event_type IS NULL")))
        stored = self.spans.current(self.spark, before=batch_id)
        if stored is not None:
            touched = new.select("meter_id").distinct()
            new = new.unionByName(stored.join(touched, "meter_id", "left_semi").select("meter_id", F.inline("spans")))
        merged = join_spans(new).groupBy("meter_id").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("spans"))
        self.spans.write(merged, batch_id)
        (batch.where(F.col("event_type").isin("offline", "online")).select("meter_id", "ts", "event_type").distinct()
         .write.mode("overwrite").parquet(f"{self.events}/_batch={batch_id}"))

    def alerts(self) -> DataFrame:
        """All silences as of the newest reading: (meter_id, silent_since, resumed_ts, known_offline)."""
        stored = self.spans.current(self.spark)
        if stored is None:
            return self.spark.createDataFrame([], "meter_id string, silent_since timestamp, resumed_ts timestamp, known_offline boolean")
        found = reliable_checkpoint(silences(stored.select("meter_id", F.inline("spans"))))
        return explain_silences(found, self.spark.read.schema("meter_id string, ts timestamp, event_type string").parquet(self.events))


def start_silent_meters(spark: SparkSession, telemetry_src: str, events_src: str, store: str, checkpoint: str,
                        once: bool = True, interval_s: int = 5, telemetry_glob: str | None = None,
                        events_glob: str | None = None, alerts: str | None = None, max_files: int | None = None):
    """Keep the silences current as readings and events arrive.

    With ``alerts``, each batch also logs the whole list of alerts there, for readers that do not
    use ``SilenceStore``; the folder of the highest ``_batch`` is the current one.
    """
    readings = stream_source(spark, telemetry_src, schemas.METER_TELEMETRY, telemetry_glob, max_files).select(
        "meter_id", "ts", F.lit(None).cast("string").alias("event_type"))
    events = stream_source(spark, events_src, schemas.METER_EVENTS, events_glob, max_files).select(
        "meter_id", "ts", F.coalesce("event_type", F.lit("")).alias("event_type"))
    kept = SilenceStore(spark, store)

    def merge(batch: DataFrame, batch_id: int) -> None:
        kept.merge(batch, batch_id)
        if alerts:
            sinks.publish(kept.alerts(), f"{alerts}/_batch={batch_id}")

    writer = readings.unionByName(events).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return with_trigger(writer, once, interval_s).start()
