"""Language-model scores from a Brown class-based bigram model.

Every word has a class, and a token's probability is that of its class after
the previous token's class, times that of the word within the class:

    P(w | v) = P(class(w) | class(v)) * P(w | class(w))

Exchange clustering puts the ``frequent`` most frequent words into classes:
sweep by sweep, each moves to the class that raises the likelihood of the class
bigrams most. Spark then counts the classes on both sides of all other words,
and each word joins the class under which its occurrences are likeliest. Words
seen less than ``least`` times say too little about their class. They have one
of their own, which also stands for words never seen.

All counts cover all training documents and are gathered by Spark. What reaches
the driver is bounded by parameters: the bigrams of the frequent words and of the
classes, and the ``lookup`` most frequent words, which tasks keep in memory.

Words travel in buckets, one row for all words of a bucket in a block of texts, so
that rows are few. Where a block holds words outside the lookup table, it asks their
buckets for count and class.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.session import reliable_checkpoint

END = b""  # ends each text and stands before its first word; no word is empty
LONGEST_KEPT = 64  # bytes of a word that tasks may keep in memory
_SMOOTH = 0.1
_BACK_OFF = 5.0
_BUCKETS = 1 << 11
_BLOCK = 1 << 24  # bytes of text that a task holds as words at once
_TOKENS = 1 << 21  # tokens that a task scores at once


def held_out(identifier: Column) -> Column:
    """Whether a document is kept from training: its identifier's CRC-32 is divisible by 10."""
    return F.crc32(F.coalesce(identifier.cast("string"), F.lit("")).cast("binary")) % 10 == 0


def _blocks(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The rows in blocks with about ``size`` bytes in ``column``."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // size, prepend=-1))
        for start, stop in pairwise([*starts.tolist(), len(batch)]):
            yield batch.slice(start, stop - start)


class Reader:
    """Cuts texts into tokens and finds those that are among ``words``."""

    def __init__(self, words: list[bytes]):
        self.numbers = {w: i for i, w in enumerate(words)}

    def read(self, texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """The distinct tokens, their numbers (-1 if not listed), the place of each token among them and the tokens per text."""
        texts = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        # White space at the end of a text leaves an empty word there, its end.
        parts = pc.ascii_split_whitespace(pc.binary_join_element_wise(texts, pc.if_else(pc.equal(texts, ""), "", " "), ""))
        found = parts.flatten().dictionary_encode()
        distinct = found.dictionary.cast(pa.binary()).to_pylist()
        numbers = np.fromiter(map(self.numbers.get, distinct, repeat(-1)), np.int64, len(distinct))
        return distinct, numbers, found.indices.to_numpy(), parts.value_lengths().to_numpy()


def _before(own: np.ndarray, end: int) -> np.ndarray:
    """What stands before each token of whole texts; the end of one text also opens the next."""
    return np.concatenate([[end], own[:-1]])


def _binaries(values: np.ndarray, places: np.ndarray) -> pa.Array:
    """The bytes of ``values``, cut at ``places``."""
    return pa.Array.from_buffers(pa.binary(), len(places) - 1, [None, pa.py_buffer((places * values.itemsize).astype(np.int32)),
                                                                pa.py_buffer(values.tobytes())])


def _numbers(column: pa.ChunkedArray, kind: type | np.dtype) -> np.ndarray:
    """The numbers in all rows of a binary column."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _in_buckets(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]:
    """The order of ``words`` by bucket, where buckets start and end in it, their numbers and their words, joined by spaces."""
    buckets = np.fromiter(map(crc32, words), np.int64, len(words)) % _BUCKETS
    order = np.argsort(buckets, kind="stable")
    starts = np.flatnonzero(np.diff(buckets[order], prepend=-1))
    places = np.append(starts, len(words))
    lists = pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.array(words, pa.binary()).take(pa.array(order)))
    return order, places, pa.array(buckets[order[starts]], pa.int32()), pc.binary_join(lists, b" ")


def _split(column: pa.ChunkedArray) -> pa.Array:
    """All words in the rows of a column of joined words."""
    return pa.array(b" ".join(column.to_pylist()).split(b" "), pa.binary())


def _count_words(training: DataFrame) -> DataFrame:
    """How often each word occurs: (word, n)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader([END])
        for block in _blocks(batches, "text", _BLOCK):
            distinct, numbers, tokens, _ = reader.read(block.column("text"))
            words = np.flatnonzero(numbers < 0)
            order, places, buckets, joined = _in_buckets([distinct[i] for i in words.tolist()])
            counts = np.bincount(tokens, minlength=len(distinct))[words[order]]
            yield pa.RecordBatch.from_arrays([buckets, joined, _binaries(counts.astype(np.uint32), places)], ["bucket", "words", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        found = _split(rows["words"]).dictionary_encode()
        n = np.bincount(found.indices.to_numpy(), _numbers(rows["counts"], np.uint32))
        return pa.table({"word": found.dictionary, "n": n.astype(np.int64)})

    return (training.mapInArrow(count, "bucket int, words binary, counts binary")
            .groupBy("bucket").applyInArrow(add, "word binary, n long"))


def exchange_clusters(bigrams: np.ndarray, classes: int, sweeps: int = 10) -> np.ndarray:
    """The class of each unit, from the matrix of unit bigram counts.

    Starts from classes of equal size in order of frequency and stops when a
    sweep moves nothing. Each move is exact: the unit's counts are taken out
    of its class and the gain of every class is computed.
    """
    n = len(bigrams)
    classes = min(classes, n)
    bigrams = bigrams.astype(float)
    order = np.argsort(-bigrams.sum(axis=0), kind="stable")
    of = np.empty(n, np.int64)
    of[order] = np.arange(n) % classes
    one = np.eye(classes)

    def h(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1.0))

    table = one[of].T @ bigrams @ one[of]
    for _ in range(sweeps):
        moved = 0
        for u in order:
            old, own = of[u], bigrams[u, u]
            after = np.bincount(of, bigrams[u], classes)
            before = np.bincount(of, bigrams[:, u], classes)
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            rows, columns = table.sum(axis=1), table.sum(axis=0)
            diagonal = np.diag(table)
            gain = ((h(table + after) - h(table)).sum(axis=1) + (h(table + before[:, None]) - h(table)).sum(axis=0)
                    - h(diagonal + after) - h(diagonal + before) + h(diagonal) + h(diagonal + after + before + own)
                    - h(rows + after.sum() + own) + h(rows) - h(columns + before.sum() + own) + h(columns))
            new = int(np.argmax(gain)) if gain.max() > gain[old] + 1e-6 else old
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            of[u] = new
            moved += new != old
        if not moved:
            break
    return of


def _cluster_frequent(training: DataFrame, words: list[bytes], classes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count and class of each of ``words`` and the bigrams of classes, all other words being the last class."""
    size = len(words) + 1
    shared = training.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(shared.value)
        pairs = np.zeros(size * size, np.int64)
        for block in _blocks(batches, "text", _BLOCK):
            _, numbers, tokens, _ = reader.read(block.column("text"))
            own = np.where(numbers < 0, size - 1, numbers)[tokens]
            pairs += np.bincount(_before(own, 0) * size + own, minlength=size * size)
        at = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(pairs[at])], ["pair", "n"])

    bigrams = _matrix(training.mapInArrow(count, "pair long, n long"), size)
    of = exchange_clusters(bigrams, classes)
    of[-1] = of.max() + 1
    of = np.unique(of, return_inverse=True)[1]
    one = np.eye(of.max() + 1)[of]
    return bigrams.sum(axis=0)[:-1], of[:-1], one.T @ bigrams @ one


def _matrix(pairs: DataFrame, size: int) -> np.ndarray:
    """The ``size`` x ``size`` matrix of sums of n, from rows (pair, n)."""
    found = pairs.groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    sums = np.zeros(size * size)
    sums[found["pair"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return sums.reshape(size, size)


def _follow(table: np.ndarray, share: np.ndarray) -> np.ndarray:
    """log10 probability of each class (column) after each class (row), backing off to its ``share`` of all tokens."""
    return np.log10((table + _BACK_OFF * share) / (table.sum(axis=1, keepdims=True) + _BACK_OFF))


def _classify_others(training: DataFrame, words: list[bytes], of: np.ndarray, table: np.ndarray, least: int) -> DataFrame:
    """(word, n, class) for all words but the frequent ones, from the classes beside them.

    Words that occur less than ``least`` times get the last class.
    """
    size = len(table)
    mass = table.sum(axis=0) + _SMOOTH
    follow = _follow(table, mass / mass.sum())
    # What an occurrence between two classes adds to the log-likelihood of each class for its word.
    fits = (follow[:, None, :] + follow.T[None, :, :] - np.log10(mass)).reshape(size * size, size)
    shared = training.sparkSession.sparkContext.broadcast((words, np.append(of, size - 1), fits))
    kind = np.min_scalar_type(size * size)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, of, _ = shared.value
        reader = Reader(words)
        for block in _blocks(batches, "text", _BLOCK):
            distinct, numbers, tokens, _ = reader.read(block.column("text"))
            own = of[numbers][tokens]
            others = np.flatnonzero(numbers < 0)
            order, places, buckets, joined = _in_buckets([distinct[i] for i in others.tolist()])
            rank = np.full(len(distinct), -1)
            rank[others[order]] = np.arange(len(others))
            at = np.flatnonzero(own == size - 1)  # never the last token, which is an end
            word = rank[tokens[at]]
            counts = np.bincount(word, minlength=len(others))
            beside = np.sort((word * size + _before(own, of[0])[at]) * size + own[at + 1]) % (size * size)
            yield pa.RecordBatch.from_arrays(
                [buckets, joined, _binaries(counts.astype(np.uint32), places),
                 _binaries(beside.astype(kind), np.append(0, np.cumsum(counts))[places])], ["bucket", "words", "counts", "beside"])

    def choose(rows: pa.Table) -> pa.Table:
        fits = shared.value[2]
        found = _split(rows["words"]).dictionary_encode()
        word = np.repeat(found.indices.to_numpy().astype(np.int64), _numbers(rows["counts"], np.uint32))
        n = np.bincount(word)
        places, times = np.unique(word * size * size + _numbers(rows["beside"], kind), return_counts=True)
        starts = np.flatnonzero(np.diff(places // (size * size), prepend=-1))
        best = []
        parts = np.flatnonzero(np.diff(starts >> 14, prepend=-1)).tolist()  # words whose places are looked at together
        for first, last in pairwise([*parts, len(starts)]):
            own = slice(starts[first], starts[last] if last < len(starts) else len(places))
            gains = fits[places[own] % (size * size)] * times[own, None]
            best.append(np.add.reduceat(gains, starts[first:last] - own.start).argmax(axis=1))
        return pa.table({"word": found.dictionary, "n": n, "class": np.where(n < least, size - 1, np.concatenate(best)).astype(np.int32)})

    return (training.mapInArrow(count, "bucket int, words binary, counts binary, beside binary")
            .groupBy("bucket").applyInArrow(choose, "word binary, n long, class int"))


def _most_frequent(words: DataFrame, most: int) -> DataFrame:
    """At most about ``most`` of the short ``words`` (word, n), by frequency in steps of an eighth of a power of two."""
    step = F.floor(8 * F.log2("n"))
    short = words.filter((F.length("word") <= LONGEST_KEPT) & (F.length("word") > 0))
    steps = short.groupBy(step.alias("step")).agg(F.count("*").alias("words")).orderBy(F.desc("step")).collect()
    held = np.cumsum([r.words for r in steps])
    fitting = [r.step for r, n in zip(steps, held) if n <= most]
    return short.filter(step >= min(fitting)) if fitting else short.limit(0)


def _read_classes(texts: DataFrame, words: DataFrame, known: DataFrame, other: int) -> DataFrame:
    """Each row of ``texts`` (doc_id, held_out, text) with the classes of its tokens instead of its text.

    Also n_tokens, n_known and base, the sum of the log10 counts of its tokens. ``words`` holds count and
    class of all words, and ``known``, a pandas frame, those that tasks keep in memory.
    """
    kind = np.min_scalar_type(other + 1)
    id_type = dict(texts.dtypes)["doc_id"]
    shared = texts.sparkSession.sparkContext.broadcast(
        (list(map(bytes, known["word"])), np.append(known["class"], other + 1).astype(kind), np.append(known["n"], 0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per text, with what is known here, and one per bucket of other words in a block."""
        words, of, n = shared.value
        reader = Reader(words)
        log_n = np.append(np.log10(n[:-1] + _SMOOTH), 0.0)
        for block in _blocks(batches, "text", _BLOCK):
            distinct, numbers, tokens, lengths = reader.read(block.column("text"))
            places = np.append(0, np.cumsum(lengths))
            own = numbers[tokens]
            others = np.flatnonzero(numbers < 0)
            order, _, buckets, joined = _in_buckets([distinct[i] for i in others.tolist()])
            rank = np.zeros(len(distinct), np.int32)
            rank[others[order]] = np.arange(len(others))
            asked = np.append(0, np.cumsum(own < 0))[places]
            rows = {"bucket": pa.nulls(len(block), pa.int32()), "words": pa.nulls(len(block), pa.binary()),
                    "doc_id": block.column("doc_id"), "held_out": block.column("held_out"), "n_tokens": pa.array(lengths, pa.int64()),
                    "n_known": pa.array(np.add.reduceat(n[own] > 0, places[:-1], dtype=np.int64)),
                    "base": pa.array(np.add.reduceat(log_n[own], places[:-1])),
                    "classes": _binaries(of[own], places), "asked": _binaries(rank[tokens[own < 0]], asked)}
            for part in (rows, {"bucket": buckets, "words": joined}):
                size = len(part["bucket"])
                columns = [part.get(name, pa.nulls(size, column.type)) for name, column in rows.items()]
                block_id = pa.array(np.full(size, block.column("row")[0].as_py()))
                yield pa.RecordBatch.from_arrays([block_id, *columns], ["block", *rows])

    def answer(asked: pa.Table, words: pa.Table) -> pa.Table:
        """Classes and counts of the words that blocks ask for."""
        at = pc.index_in(_split(asked["words"]), words["word"].combine_chunks()).fill_null(-1).to_numpy() if len(asked) else np.empty(0, int)
        places = np.append(0, np.cumsum([w.count(b" ") + 1 for w in asked["words"].to_pylist()])).astype(np.int64)
        return pa.table({"block": asked["block"], "bucket": asked["bucket"],
                         "classes": _binaries(np.append(words["class"], other).astype(kind)[at], places),
                         "counts": _binaries(np.append(words["n"], 0).astype(np.int64)[at], places)})

    def fill(rows: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("bucket")
        asked = _numbers(rows["asked"], np.int32)
        n = _numbers(answers["counts"], np.int64)[asked]
        classes = _numbers(rows["classes"], kind).copy()
        classes[classes == other + 1] = _numbers(answers["classes"], kind)[asked]
        owner = np.repeat(np.arange(len(rows)), pc.binary_length(rows["asked"]).to_numpy() // 4)
        lengths = rows["n_tokens"].to_numpy()
        return pa.table({"doc_id": rows["doc_id"], "held_out": rows["held_out"], "n_tokens": lengths,
                         "n_known": rows["n_known"].to_numpy() + np.bincount(owner[n > 0], minlength=len(rows)),
                         "base": rows["base"].to_numpy() + np.bincount(owner, np.log10(n + _SMOOTH), len(rows)),
                         "classes": _binaries(classes, np.append(0, np.cumsum(lengths)))})

    texts = texts.withColumn("row", F.monotonically_increasing_id())
    totals = f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, base double, classes binary"
    parts = reliable_checkpoint(texts.mapInArrow(read, f"block long, bucket int, words binary, {totals}, asked binary"))
    bucket = (F.crc32("word") % _BUCKETS).cast("int")
    answers = (parts.filter("bucket IS NOT NULL").select("bucket", "block", "words").groupBy("bucket")
               .cogroup(words.withColumn("bucket", bucket).groupBy("bucket"))
               .applyInArrow(answer, "block long, bucket int, classes binary, counts binary"))
    return (parts.filter("bucket IS NULL").drop("bucket", "words").groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(fill, totals))


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", frequent: int = 768,
                classes: int = 64, least: int = 2, lookup: int = 1 << 18) -> DataFrame:
    """Scores each row of ``docs`` by a model of the documents that are not held out.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens
    seen in training), train_tokens, base_score (unigrams), score and
    perplexity. Scores are log10 probabilities of the whole text. Null texts
    are empty and consist of the end alone. A missing identifier counts as an
    empty one when documents are held out.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), held_out(F.col(id_col)).alias("held_out"), F.col(text_col).cast("string").alias("text"))
    training = texts.filter("NOT held_out").select("text")
    top = _count_words(training).filter(F.length("word") <= LONGEST_KEPT).orderBy(F.desc("n"), "word").limit(frequent).collect()
    core = [END, *(bytes(r.word) for r in top)]
    n, of, table = _cluster_frequent(training, core, classes)
    other = len(table) - 1
    chosen = spark.createDataFrame([(bytearray(w), int(k), int(c)) for w, k, c in zip(core, n, of)], "word binary, n long, class int")
    words = reliable_checkpoint(chosen.unionAll(_classify_others(training, core, of, table, least)))

    room = np.full(other + 1, 0.0)  # tokens of each class, with the smoothing of each of its words
    total = distinct = 0
    for r in words.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("kinds"), F.count_if(F.col("n") > 0).alias("seen")).collect():
        room[r["class"]] = r.n + _SMOOTH * r.kinds
        total += r.n
        distinct += r.seen
    room[other] += _SMOOTH
    log_room = np.log10(np.maximum(room, _SMOOTH))
    base_rest = float(np.log10(total + _SMOOTH * (distinct + 1)))

    known = _most_frequent(words, lookup).unionAll(chosen.filter(F.length("word") == 0)).toPandas()
    read = reliable_checkpoint(_read_classes(texts, words, known, other))
    kind, end = np.min_scalar_type(other + 1), int(of[0])

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros((other + 1) ** 2, np.int64)
        for block in _blocks(batches, "classes", _TOKENS):
            own = _numbers(block.column("classes"), kind).astype(np.int64)
            pairs += np.bincount(_before(own, end) * (other + 1) + own, minlength=len(pairs))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(pairs))), pa.array(pairs)], ["pair", "n"])

    table = _matrix(read.filter("NOT held_out").select("classes").mapInArrow(count_pairs, "pair long, n long"), other + 1)
    gains = _follow(table, room / room.sum()) - log_room  # of a token, by the class before it and its own

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, "classes", _TOKENS):
            own = _numbers(block.column("classes"), kind).astype(np.int64)
            starts = np.append(0, np.cumsum(block.column("n_tokens").to_numpy()))[:-1]
            moves = np.add.reduceat(gains[_before(own, end), own], starts)
            yield pa.RecordBatch.from_arrays([*block.columns[:5], pa.array(moves)], [*block.schema.names[:5], "moves"])

    id_type = dict(texts.dtypes)["doc_id"]
    scored = read.mapInArrow(score, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, base double, moves double")
    return (scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(int(total)).cast("long").alias("train_tokens"),
                          (F.col("base") - F.col("n_tokens") * base_rest).alias("base_score"), (F.col("base") + F.col("moves")).alias("score"))
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))))
