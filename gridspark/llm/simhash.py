"""Near-duplicates by SimHash: fingerprints that differ in few bits are linked.

Finding close pairs rests on the pigeonhole principle. The 64 bits are split
into ``blocks`` blocks. Two fingerprints that differ in at most ``distance``
bits differ in at most that many blocks, so they agree in the remaining ones.
Each fingerprint is filed once for every choice of ``blocks - distance``
blocks, and only fingerprints filed together are compared.

Equal fingerprints are one entry. Within a bucket, no list of pairs is made:
each entry is linked to the smallest entry that it can reach there. A bucket
with more than ``chunk`` entries is dealt into chunks, and every two chunks
meet in a task of their own, so memory stays bounded and no link is lost.

At the defaults a bucket fixes about 27 bits. With far more than 2^27
distinct fingerprints, raise ``blocks`` to keep buckets of unrelated texts small.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.components import connected_components
from gridspark.llm.exact_dedup import text_digest
from gridspark.llm.text import free_name, texts_of
from gridspark.session import reliable_checkpoint

_BATCH = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of ``text`` over its shingles, repeats included.

    A bit is set if it is set in over half of the shingles' hashes. A text
    with fewer words is one shingle; one without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(starts.tolist(), ends)),
                         np.uint64, len(ends))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _BATCH):
        part = hashes[i:i + _BATCH].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def _masks(blocks: int, distance: int) -> list[int]:
    """One mask (as a signed integer) for each choice of blocks that must agree."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(c) for c in combinations(parts, blocks - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _reach(values: np.ndarray, distance: int) -> np.ndarray:
    """For each value, the index of the first value it reaches by steps within ``distance``."""
    root = np.arange(len(values))
    left = root
    while len(left):
        first, left = left[0], left[1:]
        todo = [first]
        while todo and len(left):
            near = np.bitwise_count(values[left] ^ values[todo.pop()]) <= distance
            todo.extend(left[near])
            root[left[near]] = first
            left = left[~near]
    return root


def _bucket_links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each bucket of a partition that is sorted by bucket."""
    def links(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1
        edges = np.concatenate([[0], edges, [len(keys)]])
        a, b = [], []
        sizes = np.diff(edges)
        pairs = edges[:-1][sizes == 2]
        close = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= distance]
        a.append(values[close + 1])
        b.append(values[close])
        for i in np.flatnonzero(sizes > 2):
            bucket = values[edges[i]:edges[i + 1]]
            root = _reach(bucket, distance)
            linked = root != np.arange(len(root))
            a.append(bucket[linked])
            b.append(bucket[root[linked]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], ["a", "b"])

    keys, values = np.empty((0, 3), np.int64), np.empty(0, np.uint64)
    for batch in batches:
        columns = [np.asarray(c, np.int64) for c in batch.columns]
        keys = np.concatenate([keys, np.stack(columns[:3], axis=1)])
        values = np.concatenate([values, columns[3].view(np.uint64)])
        # The last bucket may go on in the next batch.
        whole = int(np.argmax(np.all(keys == keys[-1], axis=1))) if len(keys) else 0
        if whole:
            yield links(keys[:whole], values[:whole])
            keys, values = keys[whole:], values[whole:]
    if len(keys):
        yield links(keys, values)


def close_links(prints: DataFrame, distance: int = 4, blocks: int = 7, chunk: int = 1024) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``print`` within ``distance`` bits.

    Not every close pair is listed, but each is joined by a chain of links.
    """
    masks = F.array(*[F.lit(m).cast("long") for m in _masks(blocks, distance)])
    filed = (prints.select("print", F.posexplode(masks).alias("choice", "mask"))
             .select(F.col("choice").cast("long").alias("choice"),
                     F.col("print").bitwiseAND(F.col("mask")).alias("part"), "print"))
    shared = filed.groupBy("choice", "part").agg(F.count("*").alias("n")).filter("n > 1")
    chunks = F.ceil(F.col("n") / chunk)
    own = F.pmod(F.xxhash64("print"), chunks)
    # Chunk i meets chunk j in task (i, j) with i <= j; the pair is one number.
    meetings = F.transform(F.sequence(F.lit(0).cast("long"), chunks - 1),
                           lambda j: F.least(own, j) * chunks + F.greatest(own, j))
    members = (filed.join(shared, ["choice", "part"])
               .select("choice", "part", F.explode(meetings).alias("meeting"), "print"))
    return (members.repartition("choice", "part", "meeting")
            .sortWithinPartitions("choice", "part", "meeting", "print")
            .mapInArrow(lambda batches: _bucket_links(batches, distance), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    distance: int = 4, blocks: int = 7) -> DataFrame:
    """For each row of ``docs``: (doc_id, fingerprint, component_id).

    ``component_id`` is the smallest identifier among all documents reachable
    by links, the document's own included. A null text is an empty text. Rows
    without an identifier take part and get the component of their group,
    which is null only if no row of it has an identifier.
    """
    rows, groups = _grouped(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")),
                            F.col("doc_id"), shingle, distance, blocks)
    return rows.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("lowest").alias("component_id"))


def _grouped(texts: DataFrame, order: Column, shingle: int, distance: int, blocks: int) -> tuple[DataFrame, DataFrame]:
    """The rows (doc_id, first, print) of ``texts`` (doc_id, text), and (print, lowest) for each fingerprint.

    ``first`` is the value of ``order``, and ``lowest`` the smallest one of the whole group.
    """
    @F.arrow_udf("long")
    def prints_of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle) for t in texts_of(texts)], pa.int64())

    rows = reliable_checkpoint(texts.select("doc_id", order.alias("first"), prints_of("text").alias("print")))
    prints = reliable_checkpoint(rows.groupBy("print").agg(F.min("first").alias("first")))
    roots = connected_components(close_links(prints, distance, blocks))
    roots = reliable_checkpoint(roots.union(roots.select("root", "root")).distinct()
                                .join(prints, F.col("node") == F.col("print")).select("print", "root", "first"))
    named = (roots.join(roots.groupBy("root").agg(F.min("first").alias("lowest")), "root")
             .select("print", "lowest"))
    return rows, prints.join(named, "print", "left").select("print", F.coalesce("lowest", "first").alias("lowest"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                         distance: int = 4, blocks: int = 7) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, columns unchanged.

    The row with the smallest identifier stays. Rows without an identifier come
    last, and of rows that share one, that with the smallest digest of its text stays.
    """
    key = free_name(docs, "kept_row")

    def named(identifier: Column, text: Column) -> Column:
        return F.struct(identifier.isNull().alias("unnamed"), F.coalesce(identifier.cast("string"), F.lit("")).alias("name"),
                        text_digest(text).alias("digest"))

    texts = docs.select(docs[id_col].alias("doc_id"), docs[text_col].cast("string").alias("text"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", text_digest(F.col("text")).alias("digest"))
    _, groups = _grouped(texts, order, shingle, distance, blocks)
    kept = groups.select(named(F.col("lowest.doc_id"), F.lit("")).withField("digest", F.col("lowest.digest")).alias(key)).distinct()
    # Rows that repeat both identifier and text share a key, of which one row stays.
    marked = docs.withColumn(key, named(docs[id_col], docs[text_col].cast("string")))
    return marked.join(kept, key, "left_semi").dropDuplicates([key]).drop(key)
