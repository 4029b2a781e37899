"""Quality classifier: expected grade and tail probability from graded ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm import ordinal


def select_by_quality(docs: DataFrame, ratings: DataFrame, least_grade: int = 1, chance: float = 0.5,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Grades each row of ``docs``: (doc_id, expected_grade, chance, kept).

    ``ratings`` holds an identifier and a grade from 0 (worst) up. ``chance``
    is the probability of ``least_grade`` or better; a document is kept if it
    reaches the given value. Null texts are graded as empty ones. Without
    usable ratings every document has grade 0.
    """
    model = ordinal.fit(docs, ratings, id_col, text_col)
    graded = ordinal.grade_texts(docs, model, id_col, text_col)
    tail = F.coalesce(F.get("tails", F.lit(least_grade - 1)), F.lit(0.0))
    return graded.select("doc_id", "expected_grade", tail.alias("chance"), (tail >= chance).alias("kept"))
