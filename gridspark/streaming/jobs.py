"""Streaming jobs: meter ingest, temperature enrichment, meter status, running
hourly demand, the running strain index and offline-telemetry flags.

Every job keeps a checkpoint, so a stopped job resumes where it left off
without losing or repeating input. None uses a watermark: late rows still
count, as the batch models count them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from gridspark import schemas
from gridspark.functions import as_double, safe_ratio, strain_level, time_bucket
from gridspark.plans.reports import enrich_latest_temp
from gridspark.session import root_tag, run_dir, store_dir, use_utc
from gridspark.sources import tables
from gridspark.streaming.common import KeyedLog, stream_source, with_trigger
from gridspark.streaming.offline import OfflineFlags
from gridspark.streaming.silence import SilenceStore, start_silent_meters
from gridspark.streaming.voltage import FaultStore, start_voltage_faults


def _work_dir(spark: SparkSession, name: str, root: str) -> str:
    """Where a stream keeps its tables and checkpoint.

    With a store that is a fixed folder of it, so the next call goes on where this one ended.
    """
    store = store_dir(spark)
    return f"{store}/streams/{name}/{root_tag(root)}" if store else run_dir(spark, name)


def _landing(spark: SparkSession, root: str, table: str) -> tuple[str, str | None]:
    """The folder where files of a table arrive, and a filter on their names.

    A table stored as a folder is that folder; one stored as a single file is
    picked out of ``root`` by name.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(tables.table_path(root, table))
    status = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(path)
    return (tables.table_path(root, table), None) if status.isDirectory() else (root, f"{table}.parquet")


# ------------------------------------------------------------- meter ingest

def stream_ingest(spark: SparkSession, source: str, table: str, target: str, checkpoint: str,
                  interval_s: int = 5, once: bool = False, name_glob: str | None = None):
    """Append files of ``table`` arriving in ``source`` to the Parquet table ``target``.

    The file sink commits each micro-batch in its metadata log and the
    checkpoint records the input files taken, so restarts neither drop nor
    duplicate rows. No watermark: late rows are appended like any other.
    """
    stream = stream_source(spark, source, schemas.RAW_SCHEMAS[table], name_glob)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", target).option("checkpointLocation", checkpoint))
    return with_trigger(writer, once, interval_s).start()


def start_meter_ingest(spark: SparkSession, telemetry_src: str, events_src: str,
                       telemetry_target: str, events_target: str, checkpoint: str,
                       once: bool = True, interval_s: int = 5,
                       telemetry_glob: str | None = None, events_glob: str | None = None):
    """Append arriving readings and events to their own tables, one query each."""
    return [
        stream_ingest(spark, telemetry_src, "meter_telemetry", telemetry_target,
                      f"{checkpoint}/telemetry", interval_s, once, telemetry_glob),
        stream_ingest(spark, events_src, "meter_events", events_target,
                      f"{checkpoint}/events", interval_s, once, events_glob),
    ]


def stream_meter_ingest(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Run the meter ingest over everything landed and report rows per target.

    With a store, arriving files are added to its tables and a later run takes
    only new files. ``root`` is then where files arrive, not the landed tables.
    """
    use_utc(spark)
    work = work or store_dir(spark) or run_dir(spark, "meter-ingest")
    t_src, t_glob = _landing(spark, root, "meter_telemetry")
    e_src, e_glob = _landing(spark, root, "meter_events")
    targets = {"meter_telemetry": f"{work}/meter_telemetry", "meter_events": f"{work}/meter_events"}
    for q in start_meter_ingest(spark, t_src, e_src, targets["meter_telemetry"],
                                targets["meter_events"], f"{work}/checkpoints", True, 5,
                                t_glob, e_glob):
        q.awaitTermination()
    rows = [(name, spark.read.parquet(path).count()) for name, path in targets.items()]
    schema = StructType([StructField("target", StringType()), StructField("rows", LongType())])
    return spark.createDataFrame(rows, schema)


# ------------------------------------------------------- temperature enrich

def start_enrich_temp(spark: SparkSession, telemetry_src: str, weather: Callable[[], DataFrame], target: str,
                      checkpoint: str, once: bool = True, interval_s: int = 5,
                      telemetry_glob: str | None = None):
    """Attach each city's newest stored temperature to arriving readings.

    ``weather`` reads the stored weather. It is called for every micro-batch, so new
    forecasts apply from the next batch on; each batch's output replaces its own folder.
    """
    out = KeyedLog(target, [])

    def enrich(batch: DataFrame, batch_id: int) -> None:
        readings = batch.select("ts", "meter_id", "city", "power_kw", "voltage_v")
        out.write(enrich_latest_temp(readings, weather()), batch_id, compact_every=0)

    stream = stream_source(spark, telemetry_src, schemas.METER_TELEMETRY, telemetry_glob)
    writer = stream.writeStream.foreachBatch(enrich).option("checkpointLocation", checkpoint)
    return with_trigger(writer, once, interval_s).start()


def stream_enrich_temp(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Enrich every landed reading with its city's newest temperature (30 by default)."""
    use_utc(spark)
    work = work or _work_dir(spark, "enrich-temp", root)
    src, glob = _landing(spark, root, "meter_telemetry")
    q = start_enrich_temp(spark, src, lambda: tables.weather(spark, root), f"{work}/enriched",
                          f"{work}/checkpoint", True, 5, glob)
    q.awaitTermination()
    return spark.read.parquet(f"{work}/enriched").select(
        "ts", "meter_id", "city", "power_kw", "voltage_v", "temp_c")


# ------------------------------------------------------------- meter status

def status_updates(events: DataFrame) -> DataFrame:
    """Running latest counting event per meter (offline wins a tie at the same ts)."""
    counting = F.col("event_type").isin("offline", "online")
    latest = F.max(F.when(counting, F.struct(
        F.col("ts"), (F.col("event_type") == "offline").cast("int").alias("offline"))))
    return events.groupBy("meter_id").agg(latest.alias("_latest"))


def shape_status(updates: DataFrame) -> DataFrame:
    """Online flag and the time of the deciding event from ``status_updates`` rows.

    A meter with only other event types is online with a NULL time.
    """
    return updates.select("meter_id",
                          (F.coalesce(F.col("_latest.offline"), F.lit(0)) == 0).alias("online"),
                          F.col("_latest.ts").alias("status_ts"))


def meter_status(events: DataFrame) -> DataFrame:
    """Current online state per meter from lifecycle events, batch or streaming.

    Only exact 'offline' and 'online' count; the latest decides and an
    offline wins a tie. Arrival order does not matter.
    """
    return shape_status(status_updates(events))


def start_meter_status(spark: SparkSession, events_src: str, target: str, checkpoint: str,
                       once: bool = True, interval_s: int = 5, events_glob: str | None = None):
    """Keep one status row per meter current; state holds one row per meter."""
    log = KeyedLog(target, ["meter_id"])
    updates = status_updates(stream_source(spark, events_src, schemas.METER_EVENTS, events_glob))
    def shaped(df: DataFrame, batch_id: int) -> None:
        log.write(shape_status(df), batch_id)

    writer = (updates.writeStream.outputMode("update").foreachBatch(shaped)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, once, interval_s).start()


def stream_meter_status(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Current online state per meter from all landed lifecycle events."""
    use_utc(spark)
    work = work or _work_dir(spark, "meter-status", root)
    src, glob = _landing(spark, root, "meter_events")
    start_meter_status(spark, src, f"{work}/status", f"{work}/checkpoint", True, 5, glob).awaitTermination()
    return KeyedLog(f"{work}/status", ["meter_id"]).current(spark)


# ----------------------------------------------------- hourly city demand

def start_city_demand(spark: SparkSession, telemetry_src: str, target: str, checkpoint: str,
                      once: bool = True, interval_s: int = 5, telemetry_glob: str | None = None,
                      width: str = "1 hour", start: str = "hour"):
    """Running readings and mean power per (time of ``width``, city); no watermark, so
    late rows update their time. State holds one row per time and city."""
    log = KeyedLog(target, [start, "city"])
    stream = stream_source(spark, telemetry_src, schemas.METER_TELEMETRY, telemetry_glob)
    running = (stream.withColumn(start, time_bucket("ts", width))
               .groupBy(start, "city")
               .agg(F.count(F.lit(1)).alias("readings"), F.avg("power_kw").alias("_avg")))
    def shaped(df: DataFrame, batch_id: int) -> None:
        log.write(df.select(start, "city", "readings", as_double("_avg").alias("avg_power_kw")),
                  batch_id)

    writer = (running.writeStream.outputMode("update").foreachBatch(shaped)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, once, interval_s).start()


def start_hourly_city_demand(spark: SparkSession, telemetry_src: str, target: str, checkpoint: str,
                             once: bool = True, interval_s: int = 5,
                             telemetry_glob: str | None = None):
    """Running readings and mean power per (hour, city)."""
    return start_city_demand(spark, telemetry_src, target, checkpoint, once, interval_s, telemetry_glob)


def stream_hourly_city_demand(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Hourly readings and mean power per city over all landed readings."""
    use_utc(spark)
    work = work or _work_dir(spark, "hourly-demand", root)
    src, glob = _landing(spark, root, "meter_telemetry")
    start_hourly_city_demand(spark, src, f"{work}/demand", f"{work}/checkpoint", True, 5,
                             glob).awaitTermination()
    return KeyedLog(f"{work}/demand", ["hour", "city"]).current(spark)


# ------------------------------------------------------------- strain index

def start_strain_rollup(spark: SparkSession, grid_src: str, target: str, checkpoint: str,
                        once: bool = True, interval_s: int = 5, grid_glob: str | None = None,
                        loaded: str | None = None):
    """Running five-minute strain index; rows days late still update their bucket.

    ``loaded`` is a second folder of grid rows, that of the rows which batch ingest adds.
    """
    log = KeyedLog(target, ["bucket"])
    stream = stream_source(spark, grid_src, schemas.GRID_CONDITIONS, grid_glob)
    if loaded:
        stream = stream.unionByName(stream_source(spark, loaded, schemas.GRID_CONDITIONS))
    running = (stream.withColumn("bucket", time_bucket("ts", "5 minutes"))
               .withColumn("_ratio", safe_ratio("load_mw", "capacity_mw"))
               .groupBy("bucket")
               .agg(F.avg("load_mw").alias("_load"), F.avg("_ratio").alias("_ratio")))
    def shaped(df: DataFrame, batch_id: int) -> None:
        log.write(df.select("bucket", as_double("_load").alias("load_mw"),
                            as_double("_ratio").alias("strain_ratio"),
                            strain_level("_ratio").alias("strain_level")), batch_id)

    writer = (running.writeStream.outputMode("update").foreachBatch(shaped)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, once, interval_s).start()


def _loaded_grid(spark: SparkSession) -> str | None:
    """The store's folder of grid rows, made if it is missing, as a stream cannot gain a source later."""
    if not store_dir(spark):
        return None
    folder = f"{store_dir(spark)}/grid_conditions"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).mkdirs(path)
    return folder


def stream_strain_rollup(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The five-minute strain index over all landed grid rows."""
    use_utc(spark)
    work = work or _work_dir(spark, "strain-rollup", root)
    src, glob = _landing(spark, root, "grid_conditions")
    start_strain_rollup(spark, src, f"{work}/strain", f"{work}/checkpoint", True, 5,
                        glob, _loaded_grid(spark)).awaitTermination()
    return KeyedLog(f"{work}/strain", ["bucket"]).current(spark)


# ------------------------------------------------------ offline telemetry

def start_offline_telemetry(spark: SparkSession, telemetry_src: str, events_src: str, store: str,
                            checkpoint: str, once: bool = True, interval_s: int = 5,
                            telemetry_glob: str | None = None, events_glob: str | None = None):
    """Keep the readings-while-offline table current as both streams arrive."""
    readings = stream_source(spark, telemetry_src, schemas.METER_TELEMETRY, telemetry_glob).select(
        F.lit("r").alias("kind"), "ts", "meter_id", "city", "power_kw",
        F.lit(None).cast("string").alias("event_type"))
    events = stream_source(spark, events_src, schemas.METER_EVENTS, events_glob).select(
        F.lit("e").alias("kind"), "ts", "meter_id", F.lit(None).cast("string").alias("city"),
        F.lit(None).cast(schemas.MEASURE).alias("power_kw"), "event_type")
    flags = OfflineFlags(spark, store)
    writer = (readings.unionByName(events).writeStream.foreachBatch(flags.merge)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, once, interval_s).start()


def stream_offline_telemetry(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Readings sent while their meter was offline, over all landed input."""
    use_utc(spark)
    work = work or _work_dir(spark, "offline-telemetry", root)
    t_src, t_glob = _landing(spark, root, "meter_telemetry")
    e_src, e_glob = _landing(spark, root, "meter_events")
    start_offline_telemetry(spark, t_src, e_src, f"{work}/store", f"{work}/checkpoint", True, 5,
                            t_glob, e_glob).awaitTermination()
    return OfflineFlags(spark, f"{work}/store").flagged()


# ------------------------------------------------------------ silent meters

def stream_silent_meters(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Every silence of a meter by its landed readings, and whether the meter had reported itself offline."""
    use_utc(spark)
    work = work or _work_dir(spark, "silent-meters", root)
    t_src, t_glob = _landing(spark, root, "meter_telemetry")
    e_src, e_glob = _landing(spark, root, "meter_events")
    start_silent_meters(spark, t_src, e_src, f"{work}/store", f"{work}/checkpoint", True, 5,
                        t_glob, e_glob).awaitTermination()
    return SilenceStore(spark, f"{work}/store").alerts()


# ----------------------------------------------------------- voltage faults

def stream_voltage_faults(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Every landed fault event with the voltage readings of its meter within five minutes."""
    use_utc(spark)
    work = work or _work_dir(spark, "voltage-faults", root)
    t_src, t_glob = _landing(spark, root, "meter_telemetry")
    e_src, e_glob = _landing(spark, root, "meter_events")
    start_voltage_faults(spark, t_src, e_src, f"{work}/store", f"{work}/checkpoint", True, 5,
                         t_glob, e_glob).awaitTermination()
    return FaultStore(spark, f"{work}/store").faults()


# ---------------------------------------------------------- dispatch signal

def dispatch_signal(demand: DataFrame, strain: DataFrame) -> DataFrame:
    """Each city's demand beside the grid's strain in the same five minutes."""
    return demand.join(strain.select("bucket", "strain_ratio", "strain_level"), "bucket", "left").select(
        "bucket", "city", "readings", "avg_power_kw", "strain_ratio", "strain_level")


def stream_dispatch_signal(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The signal a battery fleet dispatches against, over all landed grid rows and readings.

    Each stream keeps its own table current and the signal is their join when
    it is read. A late row of either one revises every row that it bears on.
    Given the same ``work`` folder, a later call goes on where this one ended.
    """
    use_utc(spark)
    work = work or _work_dir(spark, "dispatch-signal", root)
    t_src, t_glob = _landing(spark, root, "meter_telemetry")
    g_src, g_glob = _landing(spark, root, "grid_conditions")
    running = [start_city_demand(spark, t_src, f"{work}/demand", f"{work}/checkpoints/demand", True, 5, t_glob,
                                 "5 minutes", "bucket"),
               start_strain_rollup(spark, g_src, f"{work}/strain", f"{work}/checkpoints/strain", True, 5, g_glob,
                                   _loaded_grid(spark))]
    for query in running:
        query.awaitTermination()
    return dispatch_signal(KeyedLog(f"{work}/demand", ["bucket", "city"]).current(spark),
                           KeyedLog(f"{work}/strain", ["bucket"]).current(spark))
