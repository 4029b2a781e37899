"""Exact de-duplication by a tree-merge of sorted digest runs.

Every input partition is a run of (digest, smallest row) entries. Runs meet
in rounds: in round r, the ``fan_in`` runs whose numbers differ only in digit
r exchange entries, each entry going to the run whose digit r is that of its
digest's slice. Each merge sorts its entries by digest, so copies lie next to
each other, and keeps the smallest identifier and the number of copies. After
the last round every digest lies in one run. A text that fills a third of the
table shrinks to one entry per run before the first exchange and to a
``fan_in``-th of that in each round, so no task gathers its copies.

Texts are compared by the SHA-256 of the text with each run of ASCII white
space replaced by one space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.text import SPACES, free_name
from gridspark.session import reliable_checkpoint


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text as 32 bytes; a null text is an empty one."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " "), 256))


def merge_runs(entries: DataFrame, fan_in: int, rounds: int) -> DataFrame:
    """One row per digest with its smallest entry: (digest, run, first, copies).

    ``entries`` has ``digest``, ``first`` (a struct that orders the rows) and
    ``run``, the number of the run that holds the row.
    """
    total = fan_in ** rounds
    target = F.pmod(F.xxhash64("digest"), F.lit(total))
    runs = entries.select("digest", "first", F.lit(1).cast("long").alias("copies"),
                          F.pmod("run", F.lit(total)).alias("run"))
    for level in range(rounds):
        unit = fan_in ** level

        def digit(number: Column, unit: int = unit) -> Column:
            return F.pmod(F.floor(number / unit), F.lit(fan_in))

        to = F.col("run") + (digit(target) - digit(F.col("run"))) * unit
        # The minimum of a struct makes Spark sort each run by digest and merge neighbours.
        runs = (runs.select("digest", "first", "copies", to.alias("run"))
                .groupBy("run", "digest")
                .agg(F.min("first").alias("first"), F.sum("copies").alias("copies")))
    return runs


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                fan_in: int = 16, rounds: int = 2) -> DataFrame:
    """For each row of ``docs``, the group of equal texts that it belongs to.

    Returns (doc_id, keep_id, group_size, kept, digest). Exactly one row of a
    group has ``kept``: the one with the smallest identifier. Rows without an
    identifier come last, and of rows that repeat an identifier the first
    stays. Other columns of ``docs`` are not read.
    """
    rows = reliable_checkpoint(docs.select(
        F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("digest"),
        F.monotonically_increasing_id().alias("row")))
    entries = rows.select(
        "digest", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row").alias("first"),
        F.shiftright("row", 33).alias("run"))  # the partition that the row came from
    groups = (merge_runs(entries, fan_in, rounds).filter("copies > 1")
              .select("digest", "first", "copies"))
    alone = F.col("copies").isNull()
    return rows.join(groups, "digest", "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col("first.row") == F.col("row"))).alias("kept"), "digest")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged."""
    key = free_name(docs, "copy_key")

    def named(digest: Column, identifier: Column) -> Column:
        return F.concat_ws(":", F.hex(digest), identifier.cast("string"))

    keep = (copy_groups(docs, id_col, text_col).filter("kept")
            .select(named(F.col("digest"), F.col("doc_id")).alias(key)))
    marked = docs.withColumn(key, named(text_digest(F.col(text_col)), F.col(id_col)))
    # Rows that repeat both identifier and text share a key, of which one row stays.
    return marked.join(keep, key, "left_semi").dropDuplicates([key]).drop(key)
