"""Toxicity: expected severity of a text from graded examples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm import ordinal


def score_toxicity(docs: DataFrame, severities: DataFrame, chance: float = 0.5, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Scores each row of ``docs``: (doc_id, severity, chance, toxic).

    ``severities`` holds an identifier and a grade: 0 for harmless, higher for
    worse. ``severity`` is the expected grade and ``chance`` the probability of
    any grade above 0; from the given value on, a text is toxic. Null texts are
    scored as empty ones. Without toxic examples nothing is toxic.
    """
    model = ordinal.fit(docs, severities, id_col, text_col)
    graded = ordinal.grade_texts(docs, model, id_col, text_col)
    return graded.select("doc_id", F.col("expected_grade").alias("severity"), F.get("tails", F.lit(0)).alias("chance"),
                         (F.get("tails", F.lit(0)) >= chance).alias("toxic"))


def drop_toxic(docs: DataFrame, severities: DataFrame, chance: float = 0.5, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """``docs`` without its toxic rows, columns unchanged."""
    toxic = ordinal.chance_at_least(ordinal.fit(docs, severities, id_col, text_col), 1)
    return docs.filter(toxic(F.coalesce(F.col(text_col).cast("string"), F.lit(""))) < chance)
