"""Turns a table of raw documents into packed training sequences.

Each stage takes what its predecessor kept and returns the documents that go
on, except the last, which returns the packed pieces. Between stages the
documents are written as Parquet below the shared folder of the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridspark.llm import decontaminate, exact_dedup, packing, simhash, toxicity
from gridspark.llm.queries import toxicity_grades
from gridspark.session import run_dir
from gridspark.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are more likely harmless than toxic."""
    return toxicity.drop_toxic(docs, toxicity_grades(spark, root))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that do not repeat a benchmark item."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(table_path(root, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of all documents with their sequence and offset."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents under ``root``."""
    docs, out = spark.read.parquet(table_path(root, "documents")), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
