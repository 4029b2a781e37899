"""Storage jobs: batch validation, time-partitioned layout, the clean readings
table and the incrementally merged meter-health table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from gridspark import schemas
from gridspark.functions import as_double, elapsed_micros, expected_readings
from gridspark.operators.timeseries import pair_outages
from gridspark.plans import marts
from gridspark.session import reliable_checkpoint, root_tag, run_dir, store_dir, use_utc, warehouse_dir
from gridspark.sources import sinks, tables

RAW_TABLES = ["grid_conditions", "weather", "meter_telemetry", "meter_events"]


# ------------------------------------------------------------- batch checks

def validate_batch(batch: DataFrame, required: list[str]) -> list[tuple[str, int]]:
    """NULLs per required column, counted in one pass over only those columns."""
    counts = sinks.null_counts(batch, required)
    return [(c, counts[c]) for c in required]


def validate_raw_batch(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Accept or reject each landed raw table whole, then write the accepted ones.

    A batch is rejected when any NOT NULL column holds a NULL; nothing of a
    rejected batch is written. Returns one row per (table, required column).
    """
    use_utc(spark)
    store = store or run_dir(spark, "validated")
    rows = []
    for table in RAW_TABLES:
        batch = tables.scan_raw(spark, root, table)
        counts = validate_batch(batch, schemas.REQUIRED[table])
        accepted = all(n == 0 for _, n in counts)
        if accepted:
            sinks.append_rows(batch, f"{store}/{table}")
        rows.extend((table, c, n, accepted) for c, n in counts)
    schema = StructType([StructField("table_name", StringType()), StructField("column_name", StringType()),
                         StructField("null_rows", LongType()), StructField("accepted", BooleanType())])
    return spark.createDataFrame(rows, schema)


# ------------------------------------------------------------ layout & clean

def write_telemetry_partitioned(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store every reading in one folder per UTC date, files ordered by meter then time.

    Appends: writing the same input again stores it again. Returns the
    stored table read back, with ``ts_date``.
    """
    use_utc(spark)
    target = target or f"{run_dir(spark, 'telemetry-by-date')}/meter_telemetry"
    sinks.write_time_partitioned(tables.meter_telemetry(spark, root), target, "ts", ["meter_id"])
    return spark.read.parquet(target).select(
        "ts", "meter_id", "city", "power_kw", "voltage_v", "ingested_at", "ts_date")


def first_arrived(telemetry: DataFrame) -> DataFrame:
    """One reading per (meter_id, ts): the earliest landed version.

    Ties go to the smaller power, then the smaller voltage (NULL last), then
    the smaller city text; a NULL landing time sorts last. A minimum over a
    struct led by the ordering fields: a partial aggregate, so even a huge
    group of copies of one reading collapses on each task before the shuffle.
    """
    order = F.struct(
        F.col("ingested_at").isNull().alias("_late_unknown"), F.col("ingested_at"),
        F.col("power_kw"), F.col("voltage_v").isNull().alias("_v_null"), F.col("voltage_v"),
        F.col("city"))
    return (telemetry.groupBy("meter_id", "ts").agg(F.min(order).alias("_k"))
            .select("ts", "meter_id", F.col("_k.city").alias("city"),
                    F.col("_k.power_kw").alias("power_kw"), F.col("_k.voltage_v").alias("voltage_v"),
                    F.col("_k.ingested_at").alias("ingested_at")))


def dedupe_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Build the clean readings table (replaced in full) and return it."""
    use_utc(spark)
    target = f"{warehouse_dir(spark, root)}/clean/meter_telemetry"
    sinks.publish(first_arrived(tables.meter_telemetry(spark, root)), target)
    return spark.read.parquet(target)


# ------------------------------------------------------ incremental health

def landing_days(df: DataFrame) -> DataFrame:
    """The distinct batch ids of landed rows: the UTC day they landed ('unknown' without a landing time)."""
    return df.select(_landing_day().alias("batch_id")).distinct()


def _landing_day() -> Column:
    return F.coalesce(F.date_format("ingested_at", "yyyy-MM-dd"), F.lit("unknown"))


def landed_on(df: DataFrame, batch_ids: list[str]) -> DataFrame:
    """Rows of the given landing days. Their range is a filter that Parquet can use."""
    days = [b for b in batch_ids if b != "unknown"]
    wanted = F.col("ingested_at").isNull() if len(days) < len(batch_ids) else F.lit(False)
    if days:
        end = F.to_timestamp(F.lit(max(days))) + F.expr("INTERVAL 1 DAY")
        wanted |= (F.col("ingested_at") >= F.to_timestamp(F.lit(min(days)))) & (F.col("ingested_at") < end)
    return df.where(wanted & _landing_day().isin(batch_ids))


STATE_COLS = ("meter_id string, readings_count long, first_seen timestamp, last_seen timestamp, "
              "offline_events_count long, offline_us long")


class HealthStore:
    """Per-meter health kept up to date batch by batch.

    A batch is what landed on one day. Below ``path``, every merge adds a version of the reading
    statistics and the offline/online events of the days that it takes in, and writes the health
    table anew from one row per meter and day. The log of merges names each day's current version and how
    many rows it had. A day that has not changed is not merged again; one on which more rows have landed since is
    replaced. Outage totals are recomputed only for meters with events on
    these days, from all their events, so an online arriving later closes an earlier outage.
    """

    def __init__(self, spark: SparkSession, path: str,
                 interval_s: int = schemas.TELEMETRY_INTERVAL_S):
        self.spark = spark
        self.path = path.rstrip("/")
        self.interval_s = interval_s
        self._log = None

    def _commits(self) -> dict[str, tuple[int, int]]:
        """The current version and the rows of each merged day."""
        if self._log is None:
            p = f"{self.path}/batches"
            rows = self.spark.read.parquet(p).collect() if sinks.table_exists(self.spark, p) else []
            self._log = {r["batch_id"]: (r["version"], r["rows"]) for r in sorted(rows, key=lambda r: r["version"])}
        return self._log

    def merged(self) -> list[str]:
        return sorted(self._commits(), key=lambda b: self._commits()[b])

    def version(self) -> int:
        return max((v for v, _ in self._commits().values()), default=0)

    def health(self) -> DataFrame:
        if not self.version():
            return self._publish(self.spark.createDataFrame([], STATE_COLS))
        return self.spark.read.parquet(f"{self.path}/v{self.version()}/health")

    def _current(self, name: str, commits: list[tuple[str, int, int]]) -> DataFrame:
        """The rows of each day's current version. The list of days is short."""
        current = self.spark.createDataFrame([c[:2] for c in commits], "batch_id string, _v int")
        return self.spark.read.parquet(f"{self.path}/{name}").join(F.broadcast(current), ["batch_id", "_v"], "left_semi")

    def merge(self, batch_ids: list[str], readings: DataFrame, events: DataFrame) -> list[str]:
        """Takes in those landing days that are new or have gained rows; returns these days."""
        readings, events = landed_on(readings, batch_ids), landed_on(events, batch_ids)
        counts = (readings.select(_landing_day().alias("batch_id")).union(events.select(_landing_day().alias("batch_id")))
                  .groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows")).collect())
        known = self._commits()
        found = {r["batch_id"]: r["rows"] for r in counts if known.get(r["batch_id"], (0, 0))[1] != r["rows"]}
        if not found:
            return []
        days = sorted(found)
        readings, events = landed_on(readings, days), landed_on(events, days)
        old = self.version()
        new = old + 1
        commits = [(b, new, found[b]) for b in days]
        current = [(b, v, n) for b, (v, n) in known.items() if b not in found] + commits

        # A merge that is tried again overwrites its own folders.
        (marts.reading_stats(readings.withColumn("batch_id", _landing_day()), "batch_id")
         .write.mode("overwrite").parquet(f"{self.path}/readings/_v={new}"))
        (events.where(F.col("event_type").isin("offline", "online"))
         .select(_landing_day().alias("batch_id"), "meter_id", "ts", "event_type")
         .write.mode("overwrite").parquet(f"{self.path}/events/_v={new}"))
        # Earlier versions of these days count too, as an event may be gone from the new one.
        touched = (self.spark.read.parquet(f"{self.path}/events").where(F.col("batch_id").isin(days))
                   .select("meter_id").distinct())
        # Read by several branches of the pairing, so materialized once.
        theirs = reliable_checkpoint(self._current("events", current).join(touched, "meter_id", "left_semi"))
        totals = marts.outage_totals(pair_outages(theirs)).select(
            "meter_id", F.col("offline_events_count").cast("long"), F.col("offline_us").cast("long"))
        if old:
            totals = totals.unionByName(self.spark.read.parquet(f"{self.path}/v{old}/totals").join(touched, "meter_id", "left_anti"))
        totals.write.mode("overwrite").parquet(f"{self.path}/v{new}/totals")
        stats = (self._current("readings", current).groupBy("meter_id")
                 .agg(F.sum("readings_count").alias("readings_count"), F.min("first_seen").alias("first_seen"),
                      F.max("last_seen").alias("last_seen")))
        state = stats.join(self.spark.read.parquet(f"{self.path}/v{new}/totals"), "meter_id", "left")
        self._publish(state).write.mode("overwrite").parquet(f"{self.path}/v{new}/health")
        # One file, so that a merge is recorded as a whole or not at all.
        (self.spark.createDataFrame(commits, "batch_id string, version int, rows long").coalesce(1)
         .write.mode("append").parquet(f"{self.path}/batches"))
        self._log = {b: (v, n) for b, v, n in current}
        return days

    def _publish(self, state: DataFrame) -> DataFrame:
        """Health rows for meters with readings, from the merged state."""
        expected = expected_readings(elapsed_micros("first_seen", "last_seen"), "offline_us",
                                     self.interval_s)
        return (state.where(F.col("readings_count") > 0)
                .withColumn("_expected", expected)
                .select("meter_id", F.col("readings_count").cast("long").alias("readings_count"),
                        "last_seen",
                        F.coalesce("offline_events_count", F.lit(0)).cast("long").alias("offline_events_count"),
                        (F.coalesce("offline_us", F.lit(0)).cast("decimal(20,0)") / F.lit(1_000_000))
                        .cast("double").alias("total_offline_seconds"),
                        as_double("_expected").alias("expected_readings"),
                        F.try_divide(F.col("readings_count").cast("double"), as_double("_expected"))
                        .alias("reporting_rate")))


def upsert_meter_health(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge the readings and events of new landing days into the health table.

    A batch is what landed on one day. All batches that are new or have grown
    are merged in one pass, so catching up reads the input once. Returns
    the health table, equal to a full rebuild. With a store, the next call goes on from this one.
    """
    use_utc(spark)
    kept = f"{store_dir(spark)}/meter-health/{root_tag(root)}" if store_dir(spark) else run_dir(spark, "meter-health")
    health = HealthStore(spark, store or kept)
    readings, events = tables.meter_telemetry(spark, root), tables.meter_events(spark, root)
    days = landing_days(readings).union(landing_days(events)).distinct()
    health.merge([r["batch_id"] for r in days.collect()], readings, events)
    return health.health()
