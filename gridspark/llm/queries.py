"""The corpus operators applied to the tables of a folder, whole tables and whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm import (collocations, decontaminate, exact_dedup, language_model, licenses, packing, pieces, quality,
                           simhash, substrings, toxicity, url_filter)
from gridspark.sources.tables import table_path

# Sections of hosts that are let through or blocked, whatever the blocklist says.
SECTION_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def toxicity_grades(spark: SparkSession, root: str) -> DataFrame:
    """Severity of each labelled document: 1 if it was marked toxic, else 0."""
    return _table(spark, root, "labels").select("doc_id", F.col("toxic").cast("int"))


def quality_grades(spark: SparkSession, root: str) -> DataFrame:
    """Grade of each labelled document: 0 poor, 1 well written but toxic, 2 well written."""
    return _table(spark, root, "labels").select(
        "doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2).alias("grade"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allows or blocks every page by its url."""
    return url_filter.judge_urls(_table(spark, root, "pages"), SECTION_RULES)


def document_perplexity(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of every document."""
    return language_model.score_texts(_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and group of near-duplicates of every document."""
    return simhash.near_duplicates(_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What each document keeps when passages of 35 words or more that occur elsewhere are cut out."""
    cut = substrings.cut_repeats(_table(spark, root, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.lower(F.hex("kept_digest")).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the item."""
    return decontaminate.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that each document names."""
    return licenses.scan_licenses(_table(spark, root, "documents")).drop("detections")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 1,024 tokens."""
    return packing.pack(_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Expected quality grade of every document and whether it is good enough to keep."""
    return quality.select_by_quality(_table(spark, root, "documents"), quality_grades(spark, root))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of toxicity in every document."""
    return toxicity.score_toxicity(_table(spark, root, "documents"), toxicity_grades(spark, root))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of equal texts and whether it is the one that stays."""
    groups = exact_dedup.copy_groups(_table(spark, root, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations.collocations(_table(spark, root, "documents"))


def piece_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text that they decode to."""
    encoded = pieces.encode_pieces(_table(spark, root, "documents"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(pieces.decode_pieces("ids"), 256).alias("decoded_sha256"))
