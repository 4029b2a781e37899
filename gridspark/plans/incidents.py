"""Incidents: outages of several meters that begin together in one area.

A single silent meter says little, many in one area within minutes point to the
grid. Neighbours are never listed pair by pair: a storm with a million outages
costs a few sorts on (place, time slice), not a million squared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.functions import time_slice
from gridspark.operators.joins import broadcast_if_small
from gridspark.operators.timeseries import DEFAULT_SLICE, SLICE, pair_outages, previous_timestamp, sessionize
from gridspark.session import reliable_checkpoint
from gridspark.sources import tables

EARTH_KM = 6371.0
CLOSE_KM = 100.0
TOGETHER_S = 300
LEAST_METERS = 3
LEAST_PERCENT = 2


def close_places(cities: DataFrame, km: float = CLOSE_KM) -> DataFrame:
    """(city, other) for places at most ``km`` apart on the great circle, each place with itself too.

    Places lie in cells of a cube grid through the globe, and only neighbouring cells are compared. That
    works at the poles and at the date line as well.
    """
    lat, lon = F.radians(F.col("lat").cast("double")), F.radians(F.col("lon").cast("double"))
    points = cities.select("city", (F.lit(EARTH_KM) * F.cos(lat) * F.cos(lon)).alias("x"),
                           (F.lit(EARTH_KM) * F.cos(lat) * F.sin(lon)).alias("y"), (F.lit(EARTH_KM) * F.sin(lat)).alias("z"))
    here, around = points, points.select(F.col("city").alias("other"), *[F.col(a).alias(f"{a}2") for a in "xyz"])
    for a in "xyz":
        cell = F.floor(F.col(f"{a}2") / km)
        here = here.withColumn(f"cell_{a}", F.floor(F.col(a) / km))
        around = around.withColumn(f"cell_{a}", F.explode(F.sequence(cell - 1, cell + 1)))
    chord = F.sqrt(sum((F.col(a) - F.col(f"{a}2")) ** 2 for a in "xyz"))
    arc = 2 * EARTH_KM * F.asin(F.least(chord / (2 * EARTH_KM), F.lit(1.0)))
    return here.join(around, [f"cell_{a}" for a in "xyz"]).where(arc <= km).select("city", "other")


def locate_outages(outages: DataFrame, readings: DataFrame, width: str = DEFAULT_SLICE) -> DataFrame:
    """``outages`` with the city text of their meter's latest reading up to ``offline_ts``, NULL if there is none.

    Of several texts at that time the smallest counts. Readings are sorted only in those time slices of a meter
    that hold an outage; for earlier slices one row each is enough.
    """
    asked = outages.withColumn(SLICE, time_slice("offline_ts", width))
    latest = F.struct((-F.unix_micros("ts")).alias("back"), F.col("city"))  # its minimum is the latest reading
    r = readings.select("meter_id", time_slice("ts", width).alias(SLICE), "ts", latest.alias("_r"))
    per_slice = (r.select("meter_id", SLICE, "_r")
                 .unionByName(asked.select("meter_id", SLICE, F.lit(None).alias("_r")))
                 .groupBy("meter_id", SLICE).agg(F.min("_r").alias("_r")))
    earlier = Window.partitionBy("meter_id").orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_slice.select("meter_id", SLICE, F.min("_r").over(earlier).alias("_carry"))
    touched = broadcast_if_small(asked.select("meter_id", SLICE).distinct())
    marks = (r.join(touched, ["meter_id", SLICE], "left_semi").distinct()
             .unionByName(asked.withColumnRenamed("offline_ts", "ts").withColumn("_asked", F.lit(True)), True))
    so_far = Window.partitionBy("meter_id", SLICE).orderBy("ts")
    return (marks.withColumn("_own", F.min("_r").over(so_far)).where("_asked")
            .join(carry, ["meter_id", SLICE])
            .select("meter_id", F.col("ts").alias("offline_ts"), "recovered_ts",
                    F.coalesce("_own", "_carry")["city"].alias("city")))


def meters_near(outages: DataFrame, close: DataFrame, seconds: int = TOGETHER_S,
                width: str = DEFAULT_SLICE) -> DataFrame:
    """(city, offline_ts, near): distinct meters with an outage near each place and time of ``outages``.

    Each meter is near a place during one or more spans of time. The spans' starts count +1 and their ends -1,
    so the running total at a moment is the number of meters.
    """
    around = outages.join(close, "city").select(F.col("other").alias("city"), "meter_id", "offline_ts")
    each = previous_timestamp(around, ["city", "meter_id"], "offline_ts", "before")
    us = seconds * 1_000_000
    t, after_last = F.unix_micros("offline_ts"), F.unix_micros("before") + us + 1
    steps = F.array(F.struct(F.greatest(t - us, after_last).alias("at"), F.lit(1).alias("by")),
                    F.struct((t + us + 1).alias("at"), F.lit(-1).alias("by")))
    changes = (each.select("city", F.inline(steps)).select("city", F.timestamp_micros("at").alias("offline_ts"), "by")
               .unionByName(outages.select("city", "offline_ts", F.lit(0).alias("by")))
               .groupBy("city", time_slice("offline_ts", width).alias(SLICE), "offline_ts").agg(F.sum("by").alias("by")))
    changes = reliable_checkpoint(changes)
    earlier = Window.partitionBy("city").orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carry = (changes.groupBy("city", SLICE).agg(F.sum("by").alias("by"))
             .select("city", SLICE, F.coalesce(F.sum("by").over(earlier), F.lit(0)).alias("_carry")))
    so_far = Window.partitionBy("city", SLICE).orderBy("offline_ts")
    return (changes.withColumn("_own", F.sum("by").over(so_far)).join(carry, ["city", SLICE])
            .select("city", "offline_ts", (F.col("_own") + F.col("_carry")).alias("near")))


def _join_runs(members: DataFrame, runs: DataFrame) -> DataFrame:
    """(run, root) with one root for all runs that share a group in ``members`` (run, together), also through others.

    Each step takes the smallest root of a run's groups, then the root of that root, so long chains shorten fast.
    """
    roots = reliable_checkpoint(runs.select("run", F.col("run").alias("root")))
    while True:
        lowest = members.join(roots, "run").groupBy("together").agg(F.min("root").alias("low"))
        offers = members.join(lowest, "together").groupBy("run").agg(F.min("low").alias("low"))
        moved = reliable_checkpoint(roots.join(offers, "run", "left")
                                    .select("run", F.coalesce("low", "root").alias("root"),
                                            (F.col("low") < F.col("root")).alias("changed")))
        if moved.where("changed").isEmpty():
            return roots
        above = moved.select(F.col("run").alias("root"), F.col("root").alias("top"))
        roots = reliable_checkpoint(moved.join(above, "root").select("run", F.col("top").alias("root")))


def group_incidents(outages: DataFrame, close: DataFrame, seconds: int = TOGETHER_S) -> DataFrame:
    """``outages`` with ``incident``: the same for outages of close places that begin within ``seconds``, also through others.

    Outages of one place form runs without a longer pause. Two close places are then sorted together: runs
    in the same stretch without a longer pause belong together.
    """
    run = F.struct(F.col("started"), F.col("city")).alias("run")
    runs = reliable_checkpoint(sessionize(outages, ["city"], seconds, "offline_ts", "started").select("city", "offline_ts", run))
    pairs = (runs.join(close.where("city <> other"), "city")
             .select(F.least("city", "other").alias("a"), F.greatest("city", "other").alias("b"), "offline_ts", "run"))
    stretches = sessionize(pairs, ["a", "b"], seconds, "offline_ts", "since")
    members = reliable_checkpoint(pairs.join(stretches, ["a", "b", "offline_ts"])
                                  .select("run", F.struct("a", "b", "since").alias("together")).distinct())
    roots = _join_runs(members, runs.select("run").distinct())
    return outages.join(runs.join(roots, "run").select("city", "offline_ts", F.col("root").alias("incident")), ["city", "offline_ts"])


def incidents(events: DataFrame, readings: DataFrame, cities: DataFrame) -> DataFrame:
    """One row per incident: when it began, its outages, meters and places, and when the last meter was back.

    An outage counts if the outages near it come from at least three meters and from 2% of the meters that have
    ever sent a reading from around its place. ``restored_ts`` is NULL while a meter is still out. Outages of
    meters without an earlier reading from a known city are left out.
    """
    close = broadcast_if_small(reliable_checkpoint(close_places(cities)))
    outages = reliable_checkpoint(pair_outages(events))
    placed = reliable_checkpoint(locate_outages(outages, readings).join(close.select("city").distinct(), "city", "left_semi"))
    present = (readings.select("city", "meter_id").distinct().join(close, "city")
               .select(F.col("other").alias("city"), "meter_id").distinct().groupBy("city").agg(F.count("*").alias("present")))
    counting = reliable_checkpoint(
        placed.join(meters_near(placed, close), ["city", "offline_ts"]).join(present, "city")
        .where((F.col("near") >= LEAST_METERS) & (100 * F.col("near") >= LEAST_PERCENT * F.col("present")))
        .select("meter_id", "city", "offline_ts", "recovered_ts"))
    return (group_incidents(counting, close).groupBy("incident")
            .agg(F.min("offline_ts").alias("started"), F.max("offline_ts").alias("last_started"),
                 F.count("*").alias("outages"), F.countDistinct("meter_id").alias("meters"),
                 F.countDistinct("city").alias("cities"),
                 F.when(F.count_if(F.col("recovered_ts").isNull()) == 0, F.max("recovered_ts")).alias("restored_ts"))
            .drop("incident"))


def outage_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Outages that begin together in one area, as incidents: grid faults rather than failing meters."""
    return incidents(tables.meter_events(spark, root), tables.meter_telemetry(spark, root), tables.cities(spark, root))
