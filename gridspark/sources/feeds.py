"""Readers for landed grid feeds and weather documents, and document unpacking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from gridspark.functions import parse_utc
from gridspark.operators.joins import broadcast_if_small
from gridspark.session import use_utc

# The part of an hourly-weather document the ingest reads.
HOURLY_DOCUMENT = StructType([
    StructField("hourly", StructType([
        StructField("time", ArrayType(StringType())),
        StructField("temperature_2m", ArrayType(DoubleType())),
        StructField("relative_humidity_2m", ArrayType(DoubleType())),
        StructField("wind_speed_10m", ArrayType(DoubleType())),
    ])),
])

HOURLY_ARRAYS = ["time", "temperature_2m", "relative_humidity_2m", "wind_speed_10m"]


def read_grid_feeds(spark: SparkSession, load_path: str, fuel_path: str,
                    fmt: str = "parquet", **options) -> tuple[DataFrame, DataFrame]:
    """Landed system-load (Time, Load) and fuel-mix (Time, one column per fuel) feeds.

    ``fmt`` is any Spark batch format (parquet, csv, json); CSV and JSON
    need ``header``/``inferSchema`` or a schema passed through ``options``.
    """
    use_utc(spark)
    load = spark.read.format(fmt).options(**options).load(load_path)
    fuel = spark.read.format(fmt).options(**options).load(fuel_path)
    return load, fuel


def read_weather_payloads(spark: SparkSession, path: str,
                          cities: DataFrame | None = None) -> DataFrame:
    """Landed weather documents: payload_id, city, fetched_at, body (Parquet).

    With ``cities`` (the lookup of city, lat, lon) only documents of known
    cities are kept, tagged with their coordinates.
    """
    use_utc(spark)
    docs = spark.read.parquet(path)
    return docs if cities is None else docs.join(broadcast_if_small(cities), "city", "inner")


def read_weather_documents(spark: SparkSession, folder: str,
                           cities: DataFrame | None = None) -> DataFrame:
    """Raw JSON documents landed as one file each under ``city=<name>/`` folders.

    Each file is one document (``wholetext``); the folder names the city,
    the file's modification time is its fetch time and a hash of its path
    its id. Returns the same columns as ``read_weather_payloads``.
    """
    use_utc(spark)
    raw = spark.read.option("wholetext", "true").text(folder)
    docs = raw.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("payload_id"),
        F.col("city").cast("string").alias("city"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"))
    return docs if cities is None else docs.join(broadcast_if_small(cities), "city", "inner")


def unpack_hourly(payloads: DataFrame) -> DataFrame:
    """One row per hourly array position of every readable document.

    A body that does not parse, or lacks any of the four arrays, yields no
    row. Rows stop at the shortest array; NULL elements stay NULL. Returns
    payload_id, position, city, fetched_at, ts, temperature_c, humidity_pct,
    wind_speed_kmh.
    """
    # As a field of another object, a body with anything before or after its own object does not parse.
    whole = F.concat(F.lit('{"document":'), F.col("body"), F.lit("}"))
    doc = F.from_json(whole, StructType([StructField("document", HOURLY_DOCUMENT)]),
                      {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    parsed = payloads.select("payload_id", "city", "fetched_at", doc["document"].alias("_doc"))
    arrays = [F.col(f"_doc.hourly.{a}") for a in HOURLY_ARRAYS]
    complete = parsed.where(F.col("_doc.hourly").isNotNull())
    for a in arrays:
        complete = complete.where(a.isNotNull())
    n = F.least(*[F.size(a) for a in arrays])
    zipped = F.arrays_zip(*arrays)
    rows = (complete.withColumn("_n", n)
            .select("payload_id", "city", "fetched_at", "_n",
                    F.posexplode(zipped).alias("position", "_e"))
            .where(F.col("position") < F.col("_n")))
    return rows.select(
        "payload_id", F.col("position").cast("int").alias("position"), "city", "fetched_at",
        parse_utc(F.col("_e.time")).alias("ts"),
        F.col("_e.temperature_2m").alias("temperature_c"),
        F.col("_e.relative_humidity_2m").alias("humidity_pct"),
        F.col("_e.wind_speed_10m").alias("wind_speed_kmh"))
