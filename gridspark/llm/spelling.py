"""Groups spelling variants: words that differ by one letter, led by the frequent one.

All words form two tries, one read forwards and one read backwards. A node's
number follows from its parent's number and its letter, so tasks agree on it
without sharing the tries. A word with one letter skipped is a pair of nodes,
that of the letters before and that of the letters after, and so is a gap
between two letters, where one may be inserted. Words that skip a letter
between the same nodes differ in that letter. A word that skips a letter where
another has a gap is that word with a letter more.

At most one word per letter of the alphabet skips between two given nodes, and
only one has its gap there. So the words at a pair are few, whatever the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.text import texts_of
from gridspark.session import reliable_checkpoint

LETTERS = r"[A-Za-zÀ-ÿ]+"
_RUNS = re.compile(LETTERS)
_PRIME, _BASE = (1 << 61) - 1, 1_000_003_019
_HELD = 1 << 17


def _nodes(letters: Iterator[int]) -> list[int]:
    """The numbers of the nodes on a word's way through a trie, from the root on."""
    return [*accumulate(letters, lambda parent, letter: (parent * _BASE + letter) % _PRIME, initial=1)]


def _count_words(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    def rows() -> pa.RecordBatch:
        long_enough = [(w, n) for w, n in counts.items() if len(w) >= shortest]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in long_enough], pa.string()),
                                           pa.array([n for _, n in long_enough], pa.int64())], ["word", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for text in texts_of(batch.column(0)):
            counts.update(_RUNS.findall(text.lower().decode("utf-8", "replace")))
            if len(counts) > _HELD:
                yield rows()
                counts.clear()
    yield rows()


def _node_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(before, after, word, n, skips, last) for each letter and each gap of a word.

    Leaving out any letter of a double one gives the same word, so only the
    ``last`` of equal neighbours is compared with gaps.
    """
    for batch in batches:
        words, n = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        before, after, owner, skips, last = [], [], [], [], []
        for i, word in enumerate(words):
            ahead, behind = _nodes(map(ord, word)), _nodes(map(ord, reversed(word)))[::-1]
            size = len(word)
            before += ahead[:-1] + ahead
            after += behind[1:] + behind
            owner += [i] * (2 * size + 1)
            skips += [True] * size + [False] * (size + 1)
            last += [a != b for a, b in zip(word, word[1:])] + [True] * (size + 2)
            if len(owner) > _HELD or i == len(words) - 1:
                rows = pa.array(owner, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(before, pa.int64()), pa.array(after, pa.int64()), batch.column(0).take(rows), batch.column(1).take(rows),
                     pa.array(skips, pa.bool_()), pa.array(last, pa.bool_())], ["before", "after", "word", "n", "skips", "last"])
                before, after, owner, skips, last = [], [], [], [], []


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best) for each of the distinct ``words`` (word, n) that has another one letter away.

    ``best`` is the most frequent of its near words as (minus_n, word), the smallest of equally frequent ones.
    """
    pairs = words.select("word", "n").mapInArrow(
        _node_pairs, "before long, after long, word string, n long, skips boolean, last boolean")
    met = (pairs.groupBy("before", "after")
           .agg(F.collect_list(F.struct((-F.col("n")).alias("minus_n"), "word", "skips", "last")).alias("met"))
           .filter(F.size("met") > 1).select("met", F.explode("met").alias("own")))

    def near(other: Column) -> Column:
        own = F.col("own")
        replaced = own["skips"] & other["skips"] & (own["word"] != other["word"])
        return replaced | ((own["skips"] != other["skips"]) & own["last"] & other["last"])

    others = F.transform(F.filter("met", near), lambda x: F.struct(x["minus_n"].alias("minus_n"), x["word"].alias("word")))
    return (met.select("own.word", others.alias("others")).filter(F.size("others") > 0)
            .groupBy("word").agg(F.sum(F.size("others")).alias("n_near"), F.min(F.array_min("others")).alias("best")))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from links (word, form), each root being the end of the word's chain.

    Every round doubles the length of the chains that are done.
    """
    roots = reliable_checkpoint(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = reliable_checkpoint(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                            F.col("next").isNotNull().alias("moved")))
        roots = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text_col: str = "text", shortest: int = 5, least: int = 3, lead: int = 2) -> DataFrame:
    """Each word of ``docs`` with the form that it is probably a variant of: (word, form, root, n, n_near, form_n).

    Words are runs of Latin letters with A-Z lower-cased, of ``shortest`` letters or more, that
    occur ``least`` times. A word's ``form`` is the most frequent of the ``n_near`` words that differ from it
    by one letter inserted, deleted or replaced, if it occurs at least ``lead`` times as often; of equally
    frequent ones the first in code-point order. ``root`` is where following the forms ends, which is the
    word itself if it has none. Null and empty texts hold no words; repeated rows count again.
    """
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    words = reliable_checkpoint(texts.mapInArrow(lambda batches: _count_words(batches, shortest), "word string, n long")
                                .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least))
    form_n = -F.col("best.minus_n")
    leads = form_n >= F.col("n") * lead
    forms = reliable_checkpoint(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(leads, F.col("best.word")).alias("form"), F.when(leads, form_n).alias("form_n")))
    return (forms.join(_roots(forms.filter("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
