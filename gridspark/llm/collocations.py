"""Phrases whose words keep company, mined with bidirectional FM-indexes.

Each task numbers the words of its shard and indexes the sequence of numbers
twice, forwards and backwards. A phrase is an interval in both indexes, and
adding a word on either side narrows both. All phrases of a shard are
extended together: from words to pairs to the right, to triples to the left,
to four words to the right again. Spark adds up the counts of the shards.

A phrase can only be frequent if its words, pairs and triples are. So words are
counted first, then pairs and triples of frequent words, by a few bytes each
instead of their text, then all phrases made of frequent ones. Bitmaps of fixed
size tell tasks what is frequent. A chance hit in them costs a surplus row, which
its count removes, and never a phrase.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.llm.text import texts_of
from gridspark.session import reliable_checkpoint

BREAKS = b".,;:!?\n\x0b\x0c\r"  # no phrase goes across these
LONGEST = 4
_BATCH = 1 << 16
_SLOTS = 1 << 35  # pairs and triples that share one are counted together
_LOW = 24  # bits of a slot's number within its group; tasks add up one group at a time
_FOLD = bytes.maketrans(string.ascii_uppercase.encode() + b"\t" + BREAKS,
                        string.ascii_lowercase.encode() + b" " + b"\n" * len(BREAKS))
_ROW = "lang string, phrase binary, size int, n long"


def _order(values: np.ndarray) -> np.ndarray:
    """The stable order of ``values``, which are not negative.

    Sorting numbers that carry their own place is much faster than sorting places.
    """
    bits = len(values).bit_length()
    if len(values) and int(values.max()) >> (63 - bits):  # no room for the place
        return np.argsort(values, kind="stable")
    return np.sort(values << bits | np.arange(len(values))) & ((1 << bits) - 1)


class PhraseIndex:
    """Counts all phrases of up to four words in a sequence of word numbers.

    Number 0 separates pieces and must stand at the end. Phrases are held as
    (words, low, size): the word numbers, the start of the interval in either
    index, and its size, which is the number of occurrences.
    """

    def __init__(self, sequence: np.ndarray):
        self.sequence = sequence
        self._sides: dict[bool, tuple[np.ndarray, np.ndarray]] = {}

    def _index(self, backwards: bool) -> tuple[np.ndarray, np.ndarray]:
        """The word before each suffix, in the order of suffixes, and where the suffix with that word stands.

        Suffixes are sorted by their first four words, as no phrase is longer.
        """
        if backwards in self._sides:
            return self._sides[backwards]
        text = self.sequence[::-1] if backwards else self.sequence
        rank = text
        for known in (1, 2):
            both = rank * (rank.max() + 1) + np.roll(rank, -known)
            order = _order(both)
            rank = np.empty_like(order)
            rank[order] = np.concatenate([[0], np.cumsum(np.diff(both[order]) != 0)])
        before = text[order - 1]
        place = np.empty_like(order)
        place[_order(before)] = np.arange(len(order))
        self._sides[backwards] = before, place
        return before, place

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every word of the sequence as a phrase."""
        counts = np.bincount(self.sequence)
        used = np.flatnonzero(counts)
        used = used[used > 0]
        low = (np.cumsum(counts) - counts)[used]
        return used[:, None], np.stack([low, low]), counts[used]

    def extend(self, words: np.ndarray, low: np.ndarray, size: np.ndarray,
               right: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The phrases with one more word, on the right or on the left."""
        before, place = self._index(right)
        side = int(right)
        first = np.cumsum(size) - size
        phrase = np.repeat(np.arange(len(size)), size)
        at = np.arange(len(phrase)) + np.repeat(low[side] - first, size)
        added = before[at]
        both = phrase * (int(self.sequence.max()) + 1) + added
        order = _order(both)
        heads = np.flatnonzero(np.diff(both[order], prepend=-1))
        counts = np.diff(heads, append=len(order))
        own = order[heads]
        new_low = np.empty((2, len(heads)), np.int64)
        new_low[side] = place[at[own]]
        # In the other index the phrases follow each other in the order of the added word.
        new_low[1 - side] = low[1 - side][phrase[own]] + heads - first[phrase[own]]
        real = added[own] > 0
        grown = [words[phrase[own]], added[own][:, None]]
        return np.hstack(grown if right else grown[::-1])[real], new_low[:, real], counts[real]


def _shards(batches: Iterator[pa.RecordBatch], shard: int) -> Iterator[tuple[list[tuple[str, bytes]], np.ndarray]]:
    """The words and the sequence of word numbers of about every ``shard`` words."""
    texts: dict[str, list[bytes]] = {}
    held = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
            text = text.translate(_FOLD).replace(b"\n", b" \n ")
            texts.setdefault(lang, []).append(text)
            held += text.count(b" ") + 1
            if held >= shard:
                yield _numbered(texts)
                texts, held = {}, 0
    if held:
        yield _numbered(texts)


def _numbered(texts: dict[str, list[bytes]]) -> tuple[list[tuple[str, bytes]], np.ndarray]:
    """The words of all languages, each with its language, and the sequence of their numbers."""
    words, parts = [("", b"")], [np.zeros(1, np.int64)]
    for lang, own in texts.items():
        joined = pa.array([b" \n ".join([*own, b""])], pa.large_binary())
        found = pc.split_pattern(joined, b" ").flatten().dictionary_encode()
        whole = pa.ListArray.from_arrays(pa.array([0, len(found.dictionary)], pa.int32()), found.dictionary)
        distinct = pc.binary_join(whole, pa.scalar(b" ", pa.large_binary()))[0].as_py().split(b" ")  # faster than to_pylist
        numbers = np.zeros(len(distinct), np.int64)
        for i, word in enumerate(distinct):
            if word == b"":
                numbers[i] = -1  # between two spaces
            elif word != b"\n":
                numbers[i] = len(words)
                words.append((lang, word))
        part = numbers[found.indices.to_numpy()]
        parts.append(part[part >= 0])
    return words, np.concatenate(parts)


def _hit(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys & np.uint64(64 * len(bitmap) - 1)
    return bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1) == 1


def _screened(words: list[tuple[str, bytes]], sequence: np.ndarray, bitmaps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The sequence with breaks in place of rare words and, given a second bitmap, between the words of rare pairs.

    Also the key of each word. The key of a phrase follows from those of its words.
    """
    seeds = {lang: xxhash.xxh64_intdigest(lang.encode(), 42) for lang in {lang for lang, _ in words}}
    keys = np.fromiter((xxhash.xxh64_intdigest(w, seeds[lang]) for lang, w in words), np.uint64, len(words))
    frequent = _hit(bitmaps[0], keys)
    frequent[0] = False
    sequence = np.where(frequent[sequence], sequence, 0)
    if len(bitmaps) > 1:
        rare = ~_hit(bitmaps[1], _phrase_keys(keys, np.stack([sequence[:-1], sequence[1:]], axis=1)))
        sequence = np.insert(sequence, np.flatnonzero(rare) + 1, 0)
    return sequence[np.concatenate([[True], (sequence[1:] > 0) | (sequence[:-1] > 0)])], keys


def _phrase_keys(keys: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    """The key of each phrase, given as a row of word numbers."""
    key = keys[phrases[:, 0]]
    for k in range(1, phrases.shape[1]):
        key = key << np.uint64(1) ^ keys[phrases[:, k]]
    return key & np.uint64(_SLOTS - 1)


def _rows(words: list[tuple[str, bytes]], found: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Phrases, given as rows of word numbers, as text."""
    langs, texts = pa.array([x for x, _ in words], pa.string()), pa.array([w for _, w in words], pa.large_binary())
    space, size = pa.scalar(b" ", pa.large_binary()), found.shape[1]
    for i in range(0, len(found), _BATCH):
        part = found[i:i + _BATCH]
        phrase = pc.binary_join_element_wise(*(texts.take(pa.array(part[:, k])) for k in range(size)), space)
        yield pa.RecordBatch.from_arrays(
            [langs.take(pa.array(part[:, 0])), phrase.cast(pa.binary()), pa.array(np.full(len(part), size, np.int32)),
             pa.array(counts[i:i + _BATCH])], ["lang", "phrase", "size", "n"])


def _count(texts: DataFrame, shard: int, bitmaps: list[Broadcast] | None = None) -> DataFrame:
    """Counts (lang, phrase, size, n) of all words, or of all phrases of frequent words and pairs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, sequence in _shards(batches, shard):
            if bitmaps is None:
                yield from _rows(words, np.arange(1, len(words))[:, None], np.bincount(sequence, minlength=len(words))[1:])
                continue
            sequence, keys = _screened(words, sequence, [b.value for b in bitmaps])
            index = PhraseIndex(sequence)
            found = index.words()
            for size in range(2, LONGEST + 1):
                found = index.extend(*found, right=size % 2 == 0)
                if size > 2:  # the triple at the end decides, as the one at the start has been looked up before
                    likely = _hit(bitmaps[1].value, _phrase_keys(keys, found[0][:, -3:]))
                    found = found[0][likely], found[1][:, likely], found[2][likely]
                yield from _rows(words, found[0], found[2])

    return texts.mapInArrow(count, _ROW).groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def _packed(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Keys and their counts as one row per group of slots: three bytes for each key and as few as do for each count."""
    order = np.argsort(keys)
    keys, counts = keys[order].astype("<u8"), counts[order]
    group = (keys >> np.uint64(_LOW)).astype(np.int32)
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    places = np.append(starts, len(keys))

    def cut(values: np.ndarray, width: int) -> pa.Array:
        return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer((places * width).astype(np.int32)), pa.py_buffer(values.tobytes())])

    return pa.RecordBatch.from_arrays([pa.array(group[starts]), cut(keys.view(np.uint8).reshape(-1, 8)[:, :_LOW // 8], _LOW // 8),
                                       cut(counts, counts.itemsize)], ["group", "keys", "counts"])


def _frequent_keys(texts: DataFrame, shard: int, frequent: Broadcast, least: int) -> DataFrame:
    """The keys of all pairs and triples of frequent words that occur ``least`` times."""
    kind = np.min_scalar_type(least)  # counts beyond ``least`` need not be told apart

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, sequence in _shards(batches, shard):
            sequence, keys = _screened(words, sequence, [frequent.value])
            index = PhraseIndex(sequence)
            found = index.words()
            for _ in range(2):
                found = index.extend(*found, right=True)
                yield _packed(_phrase_keys(keys, found[0]), np.minimum(found[2], least).astype(kind))

    def add(rows: pa.Table) -> pa.Table:
        low = np.frombuffer(b"".join(rows["keys"].to_pylist()), np.uint8).reshape(-1, _LOW // 8)
        keys = sum(low[:, k].astype(np.int32) << 8 * k for k in range(_LOW // 8))
        order = np.argsort(keys)
        keys, counts = keys[order], np.frombuffer(b"".join(rows["counts"].to_pylist()), kind)[order]
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        often = np.add.reduceat(counts, starts, dtype=np.int64) >= least
        return pa.table({"key": (rows["group"][0].as_py() << _LOW) + keys[starts][often].astype(np.int64)})

    return texts.mapInArrow(count, "group int, keys binary, counts binary").groupBy("group").applyInArrow(add, "key long")


def _bitmap(keys: DataFrame, bits: int) -> Broadcast:
    """A bitmap of ``bits`` bits, a power of two, with the bit of each ``key`` set."""
    slots = (keys.select(F.col("key").bitwiseAND(F.lit(bits - 1)).alias("bit"))
             .groupBy(F.shiftright("bit", 6).alias("slot"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 AS int)))").alias("held")).toPandas())
    bitmap = np.zeros(bits // 64, np.int64)
    bitmap[slots["slot"].to_numpy(np.int64)] = slots["held"].to_numpy(np.int64)
    return keys.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))


def _part(words: str, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30, inside: int = 80,
                 top: int = 2000, shard: int = 1 << 20, bits: int = 1 << 26) -> DataFrame:
    """The strongest phrases of two to four words in each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase occurs ``a`` times, at least ``least``. It is cut where that gives the lowest score,
    two million times a / (l + r), with ``l`` and ``r`` the occurrences of its parts; ``n`` counts all
    words of the language. A phrase goes if a longer one holds it in ``inside`` percent of its
    occurrences. Ranks follow the score, then the occurrences, then the text.

    A null text is empty and a null language is ``und``. Rows that repeat others count again.
    Without a frequent phrase the result is empty. ``shard`` bounds the words that a task indexes at once.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).cast("string").alias("text"))
    words = reliable_checkpoint(_count(texts, shard))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    words = words.filter(F.col("n") >= least)
    known = [_bitmap(words.select(F.xxhash64("lang", "phrase").alias("key")), bits)]
    known.append(_bitmap(_frequent_keys(texts, shard, known[0], least), bits))
    longer = _count(texts, shard, known).filter(F.col("n") >= least)
    counts = reliable_checkpoint(words.union(longer).withColumn("phrase", F.col("phrase").cast("string")))

    phrases = counts.filter("size > 1").withColumn("words", F.split("phrase", " "))
    # Of the phrases around one, those with a single further word occur most.
    around = (phrases.filter("size > 2")
              .select("lang", "n", F.explode(F.array(_part("words", 1, F.col("size") - 1), _part("words", 2, F.col("size") - 1))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("around")))
    wide = "decimal(38,0)"
    held = F.col("around").cast(wide) * 100 >= F.col("n").cast(wide) * inside
    alone = phrases.join(around, ["lang", "phrase"], "left").filter(~F.coalesce(held, F.lit(False)))
    cuts = (alone.select("lang", "phrase", "words", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", _part("words", 1, F.col("k")).alias("left"),
                    _part("words", F.col("k") + 1, F.col("size") - F.col("k")).alias("right")))
    sides = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    scored = (cuts.join(sides, ["lang", "left"]).join(sides.toDF("lang", "right", "r"), ["lang", "right"])
              .withColumn("score", F.expr(f"cast(a AS {wide}) * 2000000 div (cast(l AS {wide}) + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    best = [F.desc("score"), F.desc("a"), "phrase"]
    # Phrases are ranked in parts first, so that no task has to sort a whole language.
    for keys in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(64))], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).filter(F.col("rank") <= top)
    return scored.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                              F.col("total").alias("n"), "score")
