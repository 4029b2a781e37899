"""Substring de-duplication: passages that occur more than once are cut out.

A window is ``size`` consecutive words of one document. Every word covered by
a window that also starts anywhere else is removed.

Finding repeated windows takes two passes over the texts. The first fills a
count-min sketch. It does not count every window but each window's anchor,
the ``anchor``-word run with the smallest hash in it. Equal windows have equal
anchors, so an anchor's count is never below its windows' counts, and there
are a tenth as many anchors as windows. Each partition sends the cells that it
touched, and the merged sketch keeps one bit per cell: counted at least twice.
Its size is fixed by ``cells``. The second pass sends on only the windows whose
anchor was counted twice in every row of the sketch, and Spark counts those
exactly by a 96-bit hash. On a corpus with far more anchors than cells, more
windows reach the exact count; the result stays the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.text import texts_of, window_hashes, word_hashes
from gridspark.session import reliable_checkpoint

_BLOCK = 1 << 16  # cells per block of the sketch
# One odd multiplier per row of the sketch.
_MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` neighbours."""
    out, width = values, 1
    while width * 2 <= size:
        out = np.minimum(out[:-width], out[width:])
        width *= 2
    rest = size - width
    return np.minimum(out[:len(out) - rest], out[rest:]) if rest else out


def _window_anchors(words: np.ndarray, size: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each anchor-length run, and for each window the smallest one in it."""
    runs = window_hashes(words, anchor)
    return runs, _sliding_min(runs, size - anchor + 1)


def _anchor_runs(words: np.ndarray, size: int, anchor: int) -> np.ndarray:
    """The runs that are the smallest of some window, one entry per place."""
    runs, lowest = _window_anchors(words, size, anchor)
    # The largest minimum among the windows that hold a run; the run is an anchor if it reaches it.
    edge = np.zeros(size - anchor, np.uint64)
    held = ~_sliding_min(~np.concatenate([edge, lowest, edge]), size - anchor + 1)
    return runs[runs == held]


def _cells(anchors: np.ndarray, cells: int) -> list[np.ndarray]:
    """The cell of each anchor in each row of the sketch; ``cells`` is a power of two."""
    width = cells // len(_MIXERS)
    shift = np.uint64(65 - width.bit_length())
    return [((anchors * mixer) >> shift) + np.uint64(row * width) for row, mixer in enumerate(_MIXERS)]


def _sketch_part(batches: Iterator[pa.RecordBatch], size: int, anchor: int, cells: int) -> Iterator[pa.RecordBatch]:
    """The touched cells of one partition as sorted offsets per block, at most twice each."""
    found = [np.empty(0, np.uint64)]
    for batch in batches:
        for text in texts_of(batch.column(0)):
            words = text.split()
            if len(words) >= size:
                found.append(_anchor_runs(word_hashes(words)[0], size, anchor))
    places = np.sort(np.concatenate(_cells(np.concatenate(found), cells)))
    third = np.zeros(len(places), bool)
    third[2:] = places[2:] == places[:-2]
    places = places[~third]
    blocks, starts = np.unique(places // np.uint64(_BLOCK), return_index=True)
    offsets = np.split((places % np.uint64(_BLOCK)).astype("<u2"), starts[1:]) if len(blocks) else []
    yield pa.RecordBatch.from_arrays([pa.array(blocks.astype(np.int32)), pa.array([o.tobytes() for o in offsets], pa.binary())],
                                     ["block", "offsets"])


def _merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bitmap per block of the cells counted at least twice."""
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, offsets in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            total = counts.setdefault(block, np.zeros(_BLOCK, np.uint8))
            total[:] = np.minimum(total + np.bincount(np.frombuffer(offsets, "<u2"), minlength=_BLOCK), 2)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(counts), pa.int32()), pa.array([np.packbits(c > 1).tobytes() for c in counts.values()], pa.binary())],
        ["block", "bits"])


def repeated_cells(texts: DataFrame, size: int, anchor: int, cells: int) -> np.ndarray:
    """The merged sketch: one bit per cell, packed; ``cells / 8`` bytes at any input size."""
    parts = texts.mapInArrow(lambda b: _sketch_part(b, size, anchor, cells), "block int, offsets binary")
    merged = parts.repartition("block").mapInArrow(_merge_blocks, "block int, bits binary")
    sketch = np.zeros((cells // _BLOCK, _BLOCK // 8), np.uint8)
    for row in merged.toLocalIterator():
        sketch[row.block] = np.frombuffer(row.bits, np.uint8)
    return sketch.reshape(-1)


def _maybe_repeated(words: np.ndarray, sketch: np.ndarray, size: int, anchor: int) -> np.ndarray:
    """For each window, whether its anchor was counted at least twice in every row."""
    _, lowest = _window_anchors(words, size, anchor)
    twice = np.ones(len(lowest), bool)
    for cell in _cells(lowest, len(sketch) * 8):
        twice &= (sketch[cell >> np.uint64(3)] >> (7 - (cell & np.uint64(7)).astype(np.uint8))) & 1 == 1
    return twice


def _digest(words: list[bytes]) -> bytes:
    return hashlib.sha256(b" ".join(words)).digest()


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 35,
                anchor: int = 12, cells: int = 1 << 28) -> DataFrame:
    """For each row of ``docs``: (doc_id, n_words, n_removed, kept, kept_digest).

    ``kept`` is the text that is left, its words joined by one space, or null
    where nothing was removed; ``kept_digest`` is its SHA-256. Windows are
    judged on the input, so every place of a repeated passage goes, in all
    documents and within one. A null text has no words. Texts with fewer than
    ``size`` words lose nothing.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    sketch = spark.sparkContext.broadcast(repeated_cells(texts, size, anchor, cells))

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, counts, lines = [], [], []
            for text in texts_of(batch.column(1)):
                words = text.split()
                suspect = len(words) >= size and _maybe_repeated(word_hashes(words)[0], sketch.value, size, anchor).any()
                digests.append(_digest(words))
                counts.append(len(words))
                lines.append(b" ".join(words) if suspect else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digests, pa.binary()), pa.array(counts, pa.int64()), pa.array(lines, pa.binary())],
                ["doc_id", "digest", "n_words", "line"])

    id_type = docs.select(F.col(id_col)).dtypes[0][1]
    rows = reliable_checkpoint(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
                               .mapInArrow(screen, f"doc_id {id_type}, digest binary, n_words long, line binary"))
    # Equal texts are handled once; all windows of a text with copies are repeated.
    distinct = (rows.filter("line IS NOT NULL").groupBy("digest")
                .agg(F.first("line").alias("line"), F.count("*").alias("copies")))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty((3, 0), np.uint64)]
            for line in batch.column(1).to_pylist():
                hashes = word_hashes(line.split())
                at = np.flatnonzero(_maybe_repeated(hashes[0], sketch.value, size, anchor))
                found.append(np.stack([at.astype(np.uint64), *(window_hashes(h, size)[at] for h in hashes)]))
            owner = np.repeat(np.arange(len(found) - 1), [f.shape[1] for f in found[1:]])
            at, a, b = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), pa.array(at.astype(np.int32)), pa.array(a.view(np.int64)),
                                              pa.array((b >> np.uint64(32)).astype(np.uint32).view(np.int32))],
                                             ["digest", "at", "a", "b"])

    places = distinct.select("digest", "line").mapInArrow(windows, "digest binary, at int, a long, b int")
    repeated = places.groupBy("a", "b").agg(F.count("*").alias("n")).filter("n > 1").select("a", "b")
    starts = places.join(repeated, ["a", "b"]).groupBy("digest").agg(F.collect_list("at").alias("starts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept, digests = [], [], []
            for line, copies, found in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                words = line.split()
                step = np.zeros(len(words) + 1, np.int64)
                if copies > 1:
                    found = range(len(words) - size + 1)
                found = np.asarray(found or [], np.int64)
                np.add.at(step, found, 1)
                np.add.at(step, found + size, -1)
                left = [words[i] for i in np.flatnonzero(np.cumsum(step[:-1]) == 0)]
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left).decode("utf-8", "replace"))
                digests.append(_digest(left))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(removed, pa.int64()), pa.array(kept, pa.string()),
                                              pa.array(digests, pa.binary())], ["digest", "n_removed", "kept", "kept_digest"])

    results = (distinct.join(starts, "digest", "left").select("digest", "line", "copies", "starts")
               .mapInArrow(cut, "digest binary, n_removed long, kept string, kept_digest binary").filter("n_removed > 0"))
    return rows.drop("line").join(results, "digest", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"), "kept",
        F.coalesce("kept_digest", "digest").alias("kept_digest"))
