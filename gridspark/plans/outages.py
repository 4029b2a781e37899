"""Outage log and outage reports from meter lifecycle events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.functions import time_slice, utc_date
from gridspark.operators.joins import broadcast_if_small
from gridspark.session import reliable_checkpoint
from gridspark.operators.timeseries import INTERVAL_SLICE, outage_log
from gridspark.operators.quality import check_offline_telemetry
from gridspark.plans.marts import events_of_type
from gridspark.sources import tables


def outage_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct offline event paired with its meter's first later online event."""
    return outage_log(tables.meter_events(spark, root))


def readings_after_open(outages: DataFrame, telemetry: DataFrame,
                        width: str = INTERVAL_SLICE) -> DataFrame:
    """For outages that never recovered: readings the meter sent afterwards.

    Readings strictly after ``offline_ts`` are those later in the outage's
    own time slice plus all readings of the meter's later slices. The second
    part is a suffix sum over per-(meter, slice) counts, so no outage is
    joined to more than one slice of readings.
    """
    open_ = (outages.where(F.col("recovered_ts").isNull()).select("meter_id", "offline_ts")
             .withColumn("_s", time_slice("offline_ts", width)))
    r = telemetry.select("meter_id", "ts").withColumn("_s", time_slice("ts", width))
    # Per (meter, slice) reading counts, with the outages' own slices present
    # (count 0) so every outage finds the suffix sum of its later slices.
    per_slice = (r.groupBy("meter_id", "_s").agg(F.count(F.lit(1)).alias("_c"))
                 .unionByName(open_.select("meter_id", "_s", F.lit(0).cast("long").alias("_c")))
                 .groupBy("meter_id", "_s").agg(F.sum("_c").alias("_c")))
    later = Window.partitionBy("meter_id").orderBy(F.desc("_s")).rowsBetween(Window.unboundedPreceding, -1)
    after = per_slice.select("meter_id", "_s", F.coalesce(F.sum("_c").over(later), F.lit(0)).alias("_after"))
    last = telemetry.groupBy("meter_id").agg(F.max("ts").alias("_last"))
    open_ = reliable_checkpoint(open_)
    same = (r.withColumnRenamed("ts", "_rts").join(broadcast_if_small(open_), ["meter_id", "_s"])
            .where(F.col("_rts") > F.col("offline_ts"))
            .groupBy("meter_id", "offline_ts").agg(F.count(F.lit(1)).alias("_same")))
    return (open_.join(same, ["meter_id", "offline_ts"], "left")
            .join(after, ["meter_id", "_s"], "left")
            .join(last, "meter_id", "left")
            .select("meter_id", "offline_ts",
                    (F.coalesce("_same", F.lit(0)) + F.coalesce("_after", F.lit(0)))
                    .cast("long").alias("readings_after"),
                    F.when(F.col("_last") > F.col("offline_ts"), F.col("_last")).alias("last_reading_ts")))


def open_outages(spark: SparkSession, root: str) -> DataFrame:
    """Outages that never recovered, with readings the meter sent afterwards."""
    return readings_after_open(outage_log(tables.meter_events(spark, root)),
                               tables.meter_telemetry(spark, root))


def daily_outages(pairs: DataFrame) -> DataFrame:
    """Outages started, recovered, still open, meters and downtime per UTC day."""
    rec = F.col("recovered_ts").isNotNull()
    return (pairs.withColumn("day", utc_date("offline_ts"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("outages"), F.count_if(rec).alias("recovered"),
                 F.count_if(~rec).alias("still_open"),
                 F.count_distinct("meter_id").alias("meters"),
                 F.coalesce(F.sum("duration_s"), F.lit(0.0)).alias("recovered_seconds"),
                 F.max("duration_s").alias("max_duration_s")))


def daily_outage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily outage statistics from the outage log."""
    return daily_outages(outage_log(tables.meter_events(spark, root)))


def fault_rates(telemetry: DataFrame, events: DataFrame) -> DataFrame:
    """Voltage-anomaly faults per thousand readings, per meter with readings."""
    readings = telemetry.groupBy("meter_id").agg(F.count(F.lit(1)).alias("readings"))
    faults = events_of_type(events, "fault").groupBy("meter_id").agg(F.count(F.lit(1)).alias("faults"))
    return (readings.join(faults, "meter_id", "left")
            .withColumn("faults", F.coalesce("faults", F.lit(0)).cast("long"))
            .withColumn("faults_per_1000", F.col("faults") * F.lit(1000.0) / F.col("readings")))


def meter_fault_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per meter, fault events per thousand readings."""
    return fault_rates(tables.meter_telemetry(spark, root), tables.meter_events(spark, root))


def event_counts(events: DataFrame) -> DataFrame:
    """Events and distinct meters per (UTC day, exact event type)."""
    return (events.withColumn("day", utc_date("ts"))
            .groupBy("day", "event_type")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("meter_id").alias("meters")))


def event_type_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lifecycle events per day and type, and how many meters raised them."""
    return event_counts(tables.meter_events(spark, root))


def offline_readings_by_city(telemetry: DataFrame, flagged: DataFrame) -> DataFrame:
    """Per exact city text and UTC day: readings sent inside outage windows.

    A reading inside two windows counts once and a repeated reading once per
    copy; ``meters`` counts meter ids with such readings.
    """
    offline = telemetry.join(flagged.select("meter_id", "ts").distinct(), ["meter_id", "ts"], "left_semi")
    return (offline.withColumn("day", utc_date("ts"))
            .groupBy("city", "day")
            .agg(F.count(F.lit(1)).alias("readings"), F.count_distinct("meter_id").alias("meters")))


def meter_outage_readings_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Where collectors keep sending while a meter is reported offline."""
    telemetry = tables.meter_telemetry(spark, root)
    return offline_readings_by_city(telemetry, check_offline_telemetry(telemetry, tables.meter_events(spark, root)))
