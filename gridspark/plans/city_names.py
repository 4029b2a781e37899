"""Repairs misspelt city texts of readings with an index of deletions.

Two texts within two edits become equal after at most two deletions on each side. So texts and cities meet in an
equi-join on what is left after deletions, and only those that meet are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.operators.joins import broadcast_if_small
from gridspark.session import reliable_checkpoint, run_dir, use_utc
from gridspark.sources import tables

MOST_EDITS = 2


def plain(text) -> Column:
    """Lower case without white space around it, by Unicode's rules."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def shortened(text, deletions: int = MOST_EDITS) -> Column:
    """All distinct texts that up to ``deletions`` deleted code points leave, the text itself included."""
    left = F.array(text)
    for _ in range(deletions):
        cut = F.flatten(F.transform(left, lambda t: F.transform(
            F.filter(F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))), lambda i: i <= F.length(t)),
            lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))))
        left = F.array_distinct(F.concat(left, cut))
    return left


def match_cities(texts: DataFrame, cities: DataFrame) -> DataFrame:
    """``texts`` (city, ...) with ``canonical`` and ``edits``: the one city that needs the fewest edits, at most two.

    Both are NULL if no city is that near or several are equally near. A text that is a city's exact name is
    that city, with 0 edits. Case and outer white space never count as edits.
    """
    known = broadcast_if_small(reliable_checkpoint(
        cities.select(F.col("city").alias("canonical"), plain("city").alias("name")).where("canonical IS NOT NULL").distinct()))
    longest = known.agg(F.max(F.length("name"))).first()[0] or 0
    exact = F.broadcast(known.select(F.col("canonical").alias("city"), F.lit(True).alias("exact"))) if longest else (
        known.select(F.col("canonical").alias("city"), F.lit(True).alias("exact")))
    marked = texts.join(exact, "city", "left")
    open_texts = (marked.where("exact IS NULL").select("city", plain("city").alias("text"))
                  .where(F.length("text") <= longest + MOST_EDITS))
    left = known.select("canonical", "name", F.explode(shortened(F.col("name"))).alias("rest"))
    near = (open_texts.withColumn("rest", F.explode(shortened(F.col("text")))).join(broadcast_if_small(left), "rest")
            .select("city", "canonical", F.levenshtein("text", "name").alias("edits")).where(F.col("edits") <= MOST_EDITS).distinct()
            .groupBy("city", "edits").agg(F.min("canonical").alias("canonical"), F.count("*").alias("ways"))
            .groupBy("city").agg(F.min(F.struct("edits", "ways", "canonical")).alias("best")).where("best.ways = 1"))
    found = F.col("exact").isNotNull()
    return (marked.join(near, "city", "left")
            .select(*texts.columns, F.when(found, F.col("city")).otherwise(F.col("best.canonical")).alias("canonical"),
                    F.when(found, F.lit(0)).otherwise(F.col("best.edits")).alias("edits")))


def split_readings(readings: DataFrame, matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Readings with their city's canonical name, and unchanged those whose city stays unknown."""
    names = broadcast_if_small(matches.where("canonical IS NOT NULL").select("city", "canonical"))
    repaired = readings.join(names, "city").withColumn("city", F.col("canonical")).select(readings.columns)
    return repaired, readings.join(names, "city", "left_anti").select(readings.columns)


def repair_city_names(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes repaired readings to ``{out}/readings`` and the rest to ``{out}/unknown``; returns what each text became."""
    use_utc(spark)
    out = out or run_dir(spark, "city-names")
    readings = tables.meter_telemetry(spark, root)
    texts = readings.groupBy("city").agg(F.count("*").alias("readings"))
    matches = reliable_checkpoint(match_cities(texts, tables.cities(spark, root)))
    for part, name in zip(split_readings(readings, matches), ("readings", "unknown")):
        part.write.mode("overwrite").parquet(f"{out}/{name}")
    return matches
