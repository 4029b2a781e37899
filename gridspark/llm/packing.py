"""Packing of tokenized documents into sequences by cutting-stock column generation.

A document is cut at multiples of the sequence length into full pieces and a
rest. A rest over half a sequence is cut once more, at the half, since long rests
seldom find partners that fill their sequence. How the pieces share sequences
is a cutting-stock problem over the histogram of their lengths in steps of
``grain`` tokens, whose size does not depend on the corpus. A linear program chooses how often to use each pattern (a set of
lengths that fits one sequence). Its dual prices say what each length is worth,
and a knapsack dynamic program finds the most valuable new patterns, until none
improves the program by more than ``gap``. Pattern counts are rounded down, and
the few pieces left over fill further sequences, longest first.

Documents are then ranked within their length, and ranks are looked up in the
patterns. Ranks come from counts per length and slice of the table, so a length
that very many documents share is ranked by many tasks.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache, partial
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.llm.text import texts_of
from gridspark.session import reliable_checkpoint

_CACHED = 1 << 18
END_OF_TEXT = "<|endoftext|>"
# How a text is split into groups before byte pairs are merged.
_GROUPS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WORD_START = re.compile(r"(?<=\S)(?= \S)")


class Vocabulary(dict):
    """Remembers the token ids of words, as little-endian 32-bit integers.

    A single space between two other characters always starts a new token
    group in a byte-level vocabulary, so a text may be encoded word by word.
    Words are kept without that space; a text's first word, which has none, is
    kept behind a space instead. New words are encoded together, one call per
    text, and their ids told apart by the number of bytes that each id covers.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(i) for token, i in map(bytes.split, lines)}
        special = {END_OF_TEXT: max(ranks.values()) + 1}
        self.encode = partial(tiktoken.Encoding(path, pat_str=_GROUPS, mergeable_ranks=ranks, special_tokens=special).encode,
                              allowed_special="all")
        self.n_bytes = np.zeros(len(ranks) + 1, np.int64)
        self.n_bytes[[*ranks.values(), *special.values()]] = [*map(len, ranks), *map(len, special)]

    def learn(self, words: list[str]) -> None:
        chunks = [w[1:] if w[0] == " " else " " + w for w in words]
        ids = np.array(self.encode("".join(chunks)), "<u4")
        ends = np.cumsum([len(c.encode()) for c in chunks])
        cuts = np.searchsorted(np.cumsum(self.n_bytes[ids]), ends, side="right").tolist()
        self.update((w, ids[a:b].tobytes()) for w, a, b in zip(words, [0, *cuts], cuts))

    def ids(self, text: str) -> bytes:
        """The ids of a whole text."""
        bare = text.split()
        if sum(map(len, bare)) + len(bare) - 1 == len(text):  # only single white space, between words
            words = text.split(" ")
            words[0] = " " + words[0]
        else:
            first, *rest = _WORD_START.split(text)
            words = [" " + first, *(w[1:] for w in rest)]
        if len(self) > _CACHED:
            self.clear()
        if new := [*filterfalse(self.__contains__, dict.fromkeys(words))]:
            self.learn(new)
        return b"".join(map(self.__getitem__, words))


@cache
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary in ``path``, shared by the tasks that one worker process runs."""
    return Vocabulary(path)


def valuable_patterns(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """For each length, the most valuable pattern that holds it, one per row.

    A knapsack dynamic program finds the best value for every remaining room.
    """
    value, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(lengths[0]), capacity + 1):
        fits = int(np.searchsorted(lengths, room, side="right"))
        worth = value[room - lengths[:fits]] + prices[:fits]
        best = int(worth.argmax())
        if worth[best] > value[room - 1]:
            value[room], taken[room] = worth[best], best
        else:
            value[room] = value[room - 1]
    patterns = np.eye(len(lengths), dtype=np.int64)
    room, every = capacity - lengths, np.arange(len(lengths))
    # Rooms that gain nothing by their last token fall back to the next smaller one that does.
    useful = np.maximum.accumulate(np.where(taken >= 0, np.arange(capacity + 1), 0))
    while (open_ := useful[room] > 0).any():
        row, at = every[open_], useful[room[open_]]
        patterns[row, taken[at]] += 1
        room[row] = at - lengths[taken[at]]
    return patterns


def cutting_patterns(lengths: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 0.005,
                     pivots: int = 5000) -> list[tuple[int, np.ndarray]]:
    """Patterns (times used, count of each length) that use each length exactly ``demand`` times.

    ``lengths`` ascend. Column generation stops when the program needs at most
    1 + ``gap`` times the sequences that the tokens would fill without any
    padding, when no pattern is worth more than 1 + ``gap`` sequences, or
    after ``pivots`` exchanges.
    """
    n = len(lengths)
    if not n:
        return []
    basis = np.diag(capacity // lengths).astype(float)
    inverse = np.diag(1.0 / np.diag(basis))
    # Without padding a token is worth 1 / capacity. Prices start there and move to the program's own.
    ideal, trust = lengths / capacity, 0.1
    # Slightly uneven demand keeps exchanges from standing still at ties.
    spread = demand * (1 + 1e-3 * np.modf(np.arange(1, n + 1) * 0.618034)[0])
    while pivots > 0 and (inverse @ demand).sum() > (1 + gap) * (ideal @ demand):
        own = np.maximum(inverse.sum(axis=0), 0.0)
        columns = valuable_patterns(lengths, trust * own + (1 - trust) * ideal, capacity)
        before = pivots
        while pivots > 0:
            worth = columns @ inverse.sum(axis=0)
            good = np.flatnonzero(worth > 1 + gap / 2)
            if not len(good):
                break
            # Of the columns that pay, the one that saves most sequences enters.
            used, enters = np.maximum(inverse @ spread, 0), inverse @ columns[good].T
            ratio = np.full(enters.shape, np.inf)
            np.divide(used[:, None], enters, out=ratio, where=enters > 1e-9)
            best = int(((worth[good] - 1) * ratio.min(axis=0)).argmax())
            new, enters, leaves = columns[good[best]], enters[:, best], int(ratio[:, best].argmin())
            basis[:, leaves] = new
            row = inverse[leaves] / enters[leaves]
            inverse -= np.outer(enters, row)
            inverse[leaves] = row
            pivots -= 1
        if pivots == before:
            if trust == 1:
                break
            trust = min(1.0, trust + 0.3)
    left = demand.astype(np.int64).copy()
    patterns = []
    for times, pattern in sorted(zip(inverse @ demand, basis.T.astype(np.int64)), key=lambda p: -p[0]):
        held = pattern > 0
        times = min(int(times + 1e-6), int((left[held] // pattern[held]).min()))
        if times > 0:
            left -= times * pattern
            patterns.append((times, pattern))
    while left.any():
        room, pattern = capacity, np.zeros(n, np.int64)
        while (fits := np.flatnonzero((left > 0) & (lengths <= room))).size:
            pattern[fits[-1]] += 1
            left[fits[-1]] -= 1
            room -= int(lengths[fits[-1]])
        patterns.append((1, pattern))
    return patterns


def _slots(lengths: np.ndarray, patterns: list[tuple[int, np.ndarray]]) -> list[tuple[int, ...]]:
    """(length, first_rank, end_rank, sequence, per_sequence, offset) for each length of each pattern."""
    rank, sequence, out = np.zeros(len(lengths), np.int64), 0, []
    for times, pattern in patterns:
        offset = 0
        for i in np.flatnonzero(pattern):
            per, length = int(pattern[i]), int(lengths[i])
            out.append((length, int(rank[i]), int(rank[i]) + times * per, sequence, per, offset))
            rank[i] += times * per
            offset += per * length
        sequence += times
    return out


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None,
         capacity: int = 1024, grain: int = 4, slices: int = 256) -> DataFrame:
    """Packs every row of ``docs``; one row per piece.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id and
    offset. A document's ids are those of its text (null: empty) and a closing
    0. ``tokenizer`` is a file of byte-level ranks, by default
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names. Within a
    sequence, pieces follow each other without gaps from offset 0. Rows that
    repeat an identifier are packed like any others.
    """
    spark = docs.sparkSession
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(path)
        try:
            for batch in batches:
                yield pieces_of(batch, known)
        finally:
            known.clear()  # a worker process outlives its tasks

    def pieces_of(batch: pa.RecordBatch, known: Vocabulary) -> pa.RecordBatch:
        owner, rows = [], []
        for i, text in enumerate(texts_of(batch.column(1))):
            ids = known.ids(text.decode("utf-8", "replace")) + b"\0\0\0\0"
            n = len(ids) // 4
            half = n - n % capacity + capacity // 2
            starts = [*range(0, n, capacity), *([half] if half < n else [])]
            for start, end in zip(starts, [*starts[1:], n]):
                piece = ids[4 * start:4 * end]
                owner.append(i)
                rows.append((start, len(piece) // 4, zlib.crc32(piece), n))
        columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * 4)]
        return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner, pa.int64())), *columns],
                                          ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    id_type = docs.select(F.col(id_col)).dtypes[0][1]
    pieces = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        cut, f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long")
    pieces = reliable_checkpoint(pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(slices)))
                                 .withColumn("size", F.ceil(F.col("length") / grain)))

    counts = reliable_checkpoint(pieces.groupBy("size", "slice").agg(F.count("*").alias("n")))
    histogram = counts.groupBy("size").agg(F.sum("n").alias("n")).orderBy("size").toPandas()
    sizes = histogram["size"].to_numpy(np.int64)
    slots = spark.createDataFrame(
        _slots(sizes, cutting_patterns(sizes, histogram["n"].to_numpy(np.int64), capacity // grain)),
        "size long, first_rank long, end_rank long, sequence long, per_sequence long, slot long")

    earlier = Window.partitionBy("size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("size", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    own = Window.partitionBy("size", "slice").orderBy("doc_id", "start", "ids_crc32", "doc_tokens")
    ranked = (pieces.withColumn("own_rank", F.row_number().over(own) - 1).join(before, ["size", "slice"])
              .withColumn("rank", F.col("before") + F.col("own_rank")))
    # The patterns are few: at most one per size and the last sequences.
    placed = ranked.join(F.broadcast(slots), "size").filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        "sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "slot + (rank - first_rank) % per_sequence * size AS place")
    ahead = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0))).drop("place")
