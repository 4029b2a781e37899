"""Benchmark decontamination by template windows.

Texts are turned into templates: numbers, units and names become typed
placeholders, so a question asked again with other values has the same
template. Names are capitalised words. One that opens a sentence may be none, so
items are hashed with their openers as names and as literal words. Windows of
template words are hashed and joined with those of the benchmark. Matches on
one diagonal (the same offset between document and item) form a candidate
copy. Its slots must be consistent: each value of the item stands for one
value in the document. A long run of words as they stand in the item counts
whatever the slots elsewhere hold.

A window with few literal words says little as a template, so it is hashed as
written and found only with the same values. An item shorter than a window is
one window of its own length. Its few words stand in many texts, so it only counts
where it makes up most of a line.

Before the join, a bitmap of the benchmark's window hashes screens the
documents' windows. Its size is fixed by ``bits``, so the documents send on
only their matches and a few chance hits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.exact_dedup import text_digest
from gridspark.llm.text import free_name, texts_of, window_hashes
from gridspark.session import reliable_checkpoint

# Units of measure and money that a question's numbers may come with.
UNITS = """mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces
pound pounds ton tons ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days
week weeks month months year years cent cents dollar dollars euro euros percent % degrees celsius fahrenheit meter
meters metre metres kilometer kilometers kilometre kilometres mph kmh watt watts volt volts joule joules""".split()
_UNITS = frozenset(UNITS)

_LITERAL, _NUMBER, _UNIT, _NAME = range(4)
_CAPITAL, _ENDS, _BLANK = 4, 8, 16  # flags beside the kind: capitalised, ends a sentence, only punctuation
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_NUMERIC = re.compile(r"^[+-]?\d[\d.,:/]*$")
_CACHED = 1 << 18


class _Kinds(dict):
    """Numbers each word as written and remembers what it is, in arrays that are looked up for a whole text at once.

    ``hashes`` has the hash of its bare text, ``traits`` its kind and flags, and ``bare`` the bare text itself.
    """

    def __init__(self):
        super().__init__()
        self.bare: list[str] = []
        self.hashes, self.traits = np.empty(_CACHED, np.uint64), np.empty(_CACHED, np.uint8)

    def clear(self) -> None:
        super().clear()
        self.bare.clear()

    def __missing__(self, raw: bytes) -> int:
        text = raw.decode("utf-8", "replace")
        ends = False
        if text.isalnum():
            bare = text
        else:
            bare = text[:-1] if text[:-1].isalnum() and not text[-1].isalnum() else _EDGES.sub("", text) or ("%" if "%" == text else "")
            ends = text.rstrip("\"')")[-1:] in ".!?:"
        low = bare.lower()
        kind = _NUMBER if bare[:1].isdecimal() and _NUMERIC.match(bare) else _UNIT if low in _UNITS else _LITERAL
        number = len(self.bare)
        if number == len(self.hashes):
            self.hashes, self.traits = np.resize(self.hashes, 2 * number), np.resize(self.traits, 2 * number)
        self.hashes[number] = xxhash.xxh3_64_intdigest(low.encode())
        self.traits[number] = kind | bare[:1].isupper() * _CAPITAL | ends * _ENDS | (not low) * _BLANK
        self.bare.append(low)
        self[raw] = number
        return number


def template(text: bytes, kinds: _Kinds, openers: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, hash as written, kind and number of each template word; words of punctuation alone are left out.

    With ``openers``, a capitalised word that opens a sentence is a name like any other.
    """
    if len(kinds) > _CACHED:
        kinds.clear()
    raw = text.split()
    numbers = np.fromiter(map(kinds.__getitem__, raw), np.int64, len(raw))
    traits = kinds.traits[numbers]
    blank = traits & _BLANK > 0
    if blank.any():
        numbers, traits = numbers[~blank], traits[~blank]
    written, kind = kinds.hashes[numbers], traits & 3
    named = traits & (3 | _CAPITAL) == _LITERAL | _CAPITAL
    if not openers:
        named[:1] = False
        named[1:] &= traits[:-1] & _ENDS == 0
    kind[named] = _NAME
    return np.where(kind == _LITERAL, written, kind), written, kind, numbers


def _line_words(text: bytes, kinds: _Kinds) -> np.ndarray:
    """For each template word, how many its line has."""
    counts = [sum(kinds.bare[kinds[w]] != "" for w in line.split()) for line in text.splitlines()]
    return np.repeat(counts, counts)


def _windows(texts: DataFrame, size: int, least_literal: int, lengths: list[int] | None = None, bitmap=None) -> DataFrame:
    """(owner, at, window, as_written, n_words, line_words, slots) of each window.

    Benchmark items have windows of ``size`` words, or one of all their words.
    Each is hashed as a template if it has ``least_literal`` literal words, and
    as written if it has fewer or is the only one. Documents are given with the
    ``lengths`` of those windows and a ``bitmap`` of their hashes: they have
    both hashes of every window, if the bit is set. ``slots`` has the value that
    a placeholder stands for at its place in the window, and null for literal words.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = _Kinds()
        for batch in batches:
            owner, at, window, as_written, n_words, line_words, slots = [], [], [], [], [], [], []
            variants = ((i, t, openers) for i, t in enumerate(texts_of(batch.column(1)))
                        for openers in ((False, True) if bitmap is None else (True,)))
            for i, text, openers in variants:
                words, written, kind, numbers = template(text, kinds, openers)
                n, lines = len(words), None
                before = np.concatenate([[0], np.cumsum(kind == _LITERAL)])
                for length in [min(n, size)] if lengths is None else lengths:
                    if not 0 < length <= n:
                        continue
                    literal = before[length:] - before[:-length]
                    rich = literal >= least_literal
                    if bitmap is None:
                        plain = ~rich | (n <= size)
                    else:
                        plain = ~rich | (literal < length)  # otherwise both hashes are the same
                    for exact, wanted, source in ((False, rich, words), (True, plain, written)):
                        hashes = window_hashes(source, length)
                        if bitmap is not None:
                            bit = hashes % np.uint64(len(bitmap.value) * 8)
                            wanted = wanted & ((bitmap.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1)
                        for j in np.flatnonzero(wanted).tolist():
                            if length < size and lines is None:
                                lines = _line_words(text, kinds)
                            line_words.append(int(lines[j]) if length < size else 0)
                            owner.append(i)
                            at.append(j)
                            window.append(int(hashes[j].view(np.int64)))
                            as_written.append(exact)
                            n_words.append(n)
                            slots.append([kinds.bare[numbers[k]] if kind[k] != _LITERAL else None for k in range(j, j + length)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(at, pa.int64()), pa.array(window, pa.int64()),
                 pa.array(as_written, pa.bool_()), pa.array(n_words, pa.int64()), pa.array(line_words, pa.int64()), pa.array(slots, pa.list_(pa.string()))],
                ["owner", "at", "window", "as_written", "n_words", "line_words", "slots"])

    return texts.mapInArrow(rows, f"owner {texts.dtypes[0][1]}, at long, window long, as_written boolean, n_words long, line_words long, slots array<string>")


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text", size: int = 8, least_literal: int = 5,
               share: float = 0.5, enough: int = 20, short: int = 16, whole: float = 0.85, bits: int = 1 << 26) -> DataFrame:
    """Benchmark items that documents repeat: (doc_id, item_id, at, matched_words, verbatim).

    A document repeats an item if it holds ``share`` of the item's words, or
    ``enough`` of them, in their order, with consistent slots. Of an item of up
    to ``short`` words it must hold the share ``whole``, and of a longer one no
    fewer words than of one with ``short`` words. ``enough`` words
    in a row with the item's own values suffice whatever the other slots hold.
    ``at`` is the first such word in the document and ``verbatim`` tells whether
    all slots have the item's own values. Each pair of document and item is one row.
    Documents and items without an identifier are reported under null, each on its own.
    Null texts, and items without words, match nothing. An item with fewer than ``size``
    words is found where it makes up at least ``share`` of a line's words.
    """
    numbered = docs.select(_numbered(id_col).alias("owner"), F.col(text_col).cast("string").alias("text"))
    leaks = _copies(numbered, benchmark, item_id_col, item_text_col, size, least_literal, share, enough, short, whole, bits)
    unnamed = F.when(F.col("item.id").isNull(), F.col("item.row")).alias("unnamed")
    return (leaks.groupBy("owner", F.col("item.id").alias("item_id"), unnamed)
            .agg(F.min("at").alias("at"), F.max("matched_words").alias("matched_words"), F.bool_or("verbatim").alias("verbatim"))
            .select(F.col("owner.id").alias("doc_id"), "item_id", "at", "matched_words", "verbatim"))


def _numbered(id_col: str) -> Column:
    """The identifier with a number that tells rows apart which share it or have none."""
    return F.struct(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"))


def _copies(texts: DataFrame, benchmark: DataFrame, item_id_col: str = "item_id", item_text_col: str = "text", size: int = 8,
            least_literal: int = 5, share: float = 0.5, enough: int = 20, short: int = 16, whole: float = 0.85,
            bits: int = 1 << 26) -> DataFrame:
    """Places where ``texts`` (owner, text) repeat an item: (owner, item, at, matched_words, verbatim)."""
    spark = texts.sparkSession
    items = benchmark.select(_numbered(item_id_col).alias("owner"), F.col(item_text_col).cast("string").alias("text"))
    known = reliable_checkpoint(_windows(items, size, least_literal))
    set_bits = known.selectExpr(f"pmod(window, {bits}) AS bit").selectExpr("bit div 8 AS at", "1 << cast(bit % 8 AS int) AS mask")
    bitmap = np.zeros(bits // 8, np.uint8)
    for row in set_bits.groupBy("at").agg(F.bit_or("mask").alias("mask")).toLocalIterator():
        bitmap[row["at"]] = row["mask"]
    lengths = [r.length for r in known.select(F.size("slots").alias("length")).distinct().collect()]
    found = _windows(texts, size, least_literal, lengths, spark.sparkContext.broadcast(bitmap)).select("owner", "at", "window", "line_words", "slots")
    items = known.select("window", "as_written", "n_words", F.col("owner").alias("item"), F.col("at").alias("item_at"),
                         F.col("slots").alias("item_slots"))
    # One entry for each word of the item that a window covers: its place, its value there and the one found.
    words = F.transform(F.arrays_zip("item_slots", "slots"), lambda p, i: F.struct(
        (F.col("item_at") + i).alias("place"), p["item_slots"].alias("value"),
        F.when(F.col("as_written") | p["item_slots"].isNull(), p["item_slots"]).otherwise(p["slots"]).alias("found")))
    copies = (found.join(items, "window")
              .select("owner", "item", "n_words", (F.col("at") - F.col("item_at")).alias("offset"), "line_words", F.explode(words).alias("word"))
              .groupBy("owner", "item", "n_words", "offset").agg(F.collect_set("word").alias("words"), F.min("line_words").alias("line_words"))
              .withColumn("at", F.array_min("words.place") + F.col("offset"))
              .withColumn("matched_words", F.size(F.array_distinct("words.place")).cast("long")))
    slots = F.filter("words", lambda w: w["value"].isNotNull())
    values = F.array_distinct(F.transform(slots, lambda w: w["value"]))
    pairs = F.array_distinct(F.transform(slots, lambda w: F.struct(w["value"], w["found"])))
    own = F.array_sort(F.array_distinct(F.transform(F.filter("words", lambda w: w["value"].eqNullSafe(w["found"])), lambda w: w["place"])))
    copies = copies.withColumn("consistent", F.size(values) == F.size(pairs)).withColumn("own", own)
    long_run = F.size(F.filter("own", lambda place, i: F.get("own", i + enough - 1) == place + enough - 1)) > 0
    least = F.greatest(F.col("n_words") * share, F.least("n_words", F.lit(short)) * whole)
    long_enough = F.col("matched_words") >= F.least(F.lit(enough), least)
    verbatim = F.size("own") == F.col("matched_words")
    long_enough &= (F.col("n_words") >= size) | (F.col("n_words") >= F.col("line_words") * share)
    return (copies.filter((F.col("consistent") & long_enough) | long_run)
            .select("owner", "item", "at", "matched_words", verbatim.alias("verbatim")))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that repeat a benchmark item, columns unchanged.

    Each row is judged by its text alone, whatever its identifier.
    """
    key = free_name(docs, "leaked_text")
    text = docs[text_col].cast("string")
    leaked = _copies(docs.select(text_digest(text).alias("owner"), text.alias("text")), benchmark, **options)
    leaked = leaked.select(F.col("owner").alias(key)).distinct()
    return docs.join(leaked, text_digest(text) == leaked[key], "left_anti")
