"""Which temperature was known for an hour at any past moment.

Every forecast of a city and hour is stored as a version with the time it was
fetched. Versions are only ever added, so loading documents again, or in
another order, gives the same history. Each version was the newest known from
its fetch until that of the next one with another temperature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.session import run_dir, store_dir, use_utc
from gridspark.sources import feeds, tables
from gridspark.sources.sinks import insert_if_absent

VERSION_KEY = ["city", "ts", "fetched_at", "payload_id", "position"]


def store_versions(payloads: DataFrame, target: str) -> int:
    """Adds the temperatures of weather documents that ``target`` does not hold yet; returns rows written."""
    rows = feeds.unpack_hourly(payloads).where("temperature_c IS NOT NULL AND ts IS NOT NULL")
    return insert_if_absent(rows.select(*VERSION_KEY, "temperature_c"), target, VERSION_KEY, ["temperature_c"])


def known_spans(versions: DataFrame) -> DataFrame:
    """(city, ts, known_from, known_to, temperature_c) from stored versions; ``known_to`` of the newest is NULL.

    Of versions fetched at the same moment the one with the largest payload_id counts, then the largest position.
    """
    fetched = Window.partitionBy("city", "ts").orderBy("fetched_at")
    newest = F.max(F.struct("payload_id", "position", "temperature_c")).alias("_v")
    changed = (versions.groupBy("city", "ts", "fetched_at").agg(newest)
               .select("city", "ts", F.col("fetched_at").alias("known_from"), F.col("_v.temperature_c").alias("temperature_c"),
                       F.lag("_v.temperature_c").over(fetched).alias("_before"))
               .where("_before IS NULL OR temperature_c <> _before"))
    following = F.lead("known_from").over(Window.partitionBy("city", "ts").orderBy("known_from"))
    return changed.select("city", "ts", "known_from", following.alias("known_to"), "temperature_c")


def temperature_known(spans: DataFrame, questions: DataFrame) -> DataFrame:
    """``questions`` (city, ts, at) with the temperature that was known for city and ts at the time ``at``.

    It is NULL if nothing was known yet. Each question keeps its row.
    """
    s = spans.select(F.col("city").alias("_city"), F.col("ts").alias("_ts"), "known_from", "known_to", "temperature_c")
    meets = ((F.col("city") == F.col("_city")) & (F.col("ts") == F.col("_ts")) & (F.col("known_from") <= F.col("at"))
             & (F.col("known_to").isNull() | (F.col("at") < F.col("known_to"))))
    return questions.join(s, meets, "left").select(*questions.columns, "temperature_c")


def weather_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Stores all forecast versions of the landed documents and returns when each was the newest known."""
    use_utc(spark)
    target = f"{store or store_dir(spark) or run_dir(spark, 'weather-history')}/weather_versions"
    store_versions(tables.weather_payloads(spark, root), target)
    return known_spans(spark.read.schema("city string, ts timestamp, fetched_at timestamp, payload_id long, position int, "
                                         "temperature_c double").parquet(target))
