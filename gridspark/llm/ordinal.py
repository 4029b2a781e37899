"""Ordinal cumulative-link regression on sparse, hashed features of a text.

One weight per feature is shared by all grades. Ordered thresholds t_1 < t_2 <
... cut the score s of a text into grades: P(grade >= k) = 1 / (1 + exp(t_k - s)).
Features are presences: each distinct word, its beginnings of four and five
letters, the symbols that it ends in, and how often words repeat.

A model is fitted on at most ``sample`` labelled documents, chosen by a hash of
their identifier. Fitting keeps the ``features`` that tell the grades apart
best and shrinks the weights of the others to zero, so what a long text holds
besides them adds nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.text import texts_of

_CACHED = 1 << 20
_SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum())


def _hash(feature: bytes, bits: int) -> int:
    return xxhash.xxh32_intdigest(feature) >> (32 - bits)


class WordFeatures(dict):
    """Remembers the features of each word, of those in ``wanted`` if it is given."""

    def __init__(self, bits: int, wanted: set[int] | None = None):
        super().__init__()
        self.bits, self.wanted = bits, wanted

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) > _CACHED:
            self.clear()
        bare = word.strip(_SYMBOLS).lower()
        tail = word[len(word.rstrip(_SYMBOLS)):].replace(b".", b"").replace(b",", b"")
        named = [b"w" + bare, b"4" + bare[:4], b"5" + bare[:5]] if bare else []
        if tail:
            named.append(b"t" + tail[:8])
        if len(bare) > 2 and word.upper() == word != word.lower():
            named.append(b"u")
        found = {_hash(f, self.bits) for f in named}
        self[word] = out = tuple(found if self.wanted is None else found & self.wanted)
        return out

    def of(self, text: bytes) -> set[int]:
        words = text.split()
        distinct = set(words)
        found = set().union(*filter(None, map(self.__getitem__, distinct)))
        # Prose repeats words too, the more the longer it is; a short cycle of words stands out.
        follows = len(set(zip(words, words[1:])))
        repeats = _hash(b"r%d" % (10 * follows // len(words)), self.bits) if len(words) > 9 else -1
        if repeats >= 0 and (self.wanted is None or repeats in self.wanted):
            found.add(repeats)
        return found


@dataclass
class OrdinalModel:
    """Weights by feature and ascending thresholds; grade k starts at threshold k - 1."""

    weights: dict[int, float]
    thresholds: list[float]
    bits: int

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ..., one column each."""
        z = scores[:, None] - np.array(self.thresholds).reshape(1, -1)
        return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def fit_rows(rows: list[np.ndarray], grades: np.ndarray, bits: int, features: int = 500, penalty: float = 1e-4,
             steps: int = 300) -> OrdinalModel:
    """Fits weights and thresholds to the features and grades (0, 1, ...) of some texts."""
    top = int(grades.max()) if len(grades) else 0
    if top == 0:
        return OrdinalModel({}, [50.0], bits)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    flat = np.concatenate(rows)
    seen = np.bincount(flat, minlength=1 << bits)
    centred = grades - grades.mean()
    spread = np.bincount(flat, centred[owner], 1 << bits) / np.sqrt(seen + 1.0)
    spread[seen < 3] = 0
    kept = np.argsort(-np.abs(spread), kind="stable")[:features]
    number = np.full(1 << bits, -1)
    number[kept] = np.arange(len(kept))
    wanted = number[flat] >= 0
    owner, flat = owner[wanted], number[flat[wanted]]
    weights, n = np.zeros(len(kept)), len(rows)
    above = grades[:, None] >= np.arange(1, top + 1)
    share = np.clip(above.mean(axis=0), 1 / (n + 1), n / (n + 1))
    thresholds = np.log((1 - share) / share)
    # Steps are scaled by each weight's gradient history; the penalty pulls weights to exactly zero.
    past_w, past_t = np.full(len(kept), 1e-8), np.full(top, 1e-8)
    for _ in range(steps):
        score = np.bincount(owner, weights[flat], n)
        tail = 1 / (1 + np.exp(-np.clip(score[:, None] - thresholds, -50, 50)))
        ends = np.hstack([np.ones((n, 1)), tail, np.zeros((n, 1))])
        slope = np.hstack([np.zeros((n, 1)), tail * (1 - tail), np.zeros((n, 1))])
        row = np.arange(n)
        chance = np.maximum(ends[row, grades] - ends[row, grades + 1], 1e-9)
        by_score = -(slope[row, grades] - slope[row, grades + 1]) / chance / n
        by_end = np.zeros((n, top + 2))
        by_end[row, grades] += slope[row, grades] / chance / n
        by_end[row, grades + 1] -= slope[row, grades + 1] / chance / n
        grad_w, grad_t = np.bincount(flat, by_score[owner], len(kept)), by_end[:, 1:-1].sum(axis=0)
        past_w += grad_w ** 2
        past_t += grad_t ** 2
        rate = 0.3 / np.sqrt(past_w)
        weights -= rate * grad_w
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * penalty, 0)
        thresholds = np.maximum.accumulate(thresholds - 0.3 / np.sqrt(past_t) * grad_t)
    return OrdinalModel({int(f): float(w) for f, w in zip(kept, weights) if w}, thresholds.tolist(), bits)


def fit(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 8000,
        bits: int = 20) -> OrdinalModel:
    """Fits a model to ``ratings`` (identifier, integer grade from 0) of ``docs``.

    Ratings without an identifier or grade are left out.
    """
    rated = ratings.toDF("rated_id", "grade").filter("rated_id IS NOT NULL AND grade >= 0")
    rated = rated.orderBy(F.xxhash64("rated_id"), "rated_id", "grade").limit(sample)
    texts = docs.select(F.col(id_col).alias("rated_id"), F.col(text_col).cast("string").alias("text"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordFeatures(bits)
        for batch in batches:
            found = [list(words.of(t)) for t in texts_of(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["grade", "features"])

    rows = (texts.join(F.broadcast(rated), "rated_id").select(F.col("grade").cast("int"), "text")
            .mapInArrow(features, "grade int, features array<int>").toArrow())
    found = [np.asarray(r.values, np.int64) for r in rows["features"]] if len(rows) else []
    return fit_rows(found, np.asarray(rows["grade"], np.int64), bits)


def grade_texts(docs: DataFrame, model: OrdinalModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row of ``docs``: (doc_id, expected_grade, tails), where tails[k] is P(grade > k)."""
    id_type = docs.select(F.col(id_col)).dtypes[0][1]
    score = _scorer(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tails = score(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tails.sum(axis=1)), pa.array(tails.tolist(), pa.list_(pa.float64()))],
                                             ["doc_id", "expected_grade", "tails"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        grade, f"doc_id {id_type}, expected_grade double, tails array<double>")


def _scorer(model: OrdinalModel):
    words = None

    def score(texts: pa.Array) -> np.ndarray:
        nonlocal words
        words = words or WordFeatures(model.bits, set(model.weights))
        return model.tails(np.array([sum(map(model.weights.__getitem__, words.of(t))) for t in texts_of(texts)], float))

    return score


def chance_at_least(model: OrdinalModel, grade: int):
    """A column function: the probability that a text has ``grade`` or a higher one."""
    score = _scorer(model)

    @F.arrow_udf("double")
    def chance(texts: pa.Array) -> pa.Array:
        tails = score(texts)
        return pa.array(tails[:, grade - 1] if grade <= tails.shape[1] else np.zeros(len(tails)))

    return chance
