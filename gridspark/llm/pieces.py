"""SentencePiece ids with the bytes of the source text that each piece stands for.

A text is first normalised by the model's compiled character map: at every
position the longest source string that the map knows is replaced. Each byte of
the result remembers where its replacement began in the source, so the borders of
a piece in the normalised text lead back to source bytes.

No piece goes across the start of a word, so words are encoded on their own
and remembered while a task runs. Models whose pieces do are encoded text by text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.text import texts_of

SPACE = "▁"  # stands for a space within pieces
_SPACE = SPACE.encode()
_WORDS = re.compile(rb" +[^ ]*|^[^ ]+")
_HELD, _LONGEST_HELD = 1 << 18, 64
_CHUNK = 1 << 22  # bytes of text whose ids are sent on together
# Numbers of fields in a model file, and the types of pieces with a meaning of their own.
_PIECE, _NORMALIZER = 1, 3
_TEXT, _TYPE = 1, 3
_CHARACTER_MAP, _DUMMY_PREFIX, _NO_EXTRA_SPACES, _ESCAPES_SPACES = 2, 3, 4, 5
_UNKNOWN, _CONTROL, _BYTE = 2, 3, 6


def _number(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (data[at] & 127) << shift
        shift += 7
        at += 1
        if data[at - 1] < 128:
            return value, at


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protocol-buffer message."""
    at = 0
    while at < len(data):
        tag, at = _number(data, at)
        if tag & 7 == 0:
            value, at = _number(data, at)
        else:
            size, at = _number(data, at) if tag & 7 == 2 else ({1: 8, 5: 4}[tag & 7], at)
            value, at = data[at:at + size], at + size
        yield tag >> 3, value


class CharacterMap:
    """Replaces source strings, longest first, by a compiled map: a double-array trie and its replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size:]
        self.starts = np.array([bool(self.units) and self._child(self._children(0), b) is not None for b in range(256)])

    def _children(self, node: int) -> int:
        unit = self.units[node]
        return node ^ (unit >> 10 << ((unit & 512) >> 6))

    def _child(self, base: int, byte: int) -> int | None:
        node = base ^ byte
        return node if node < len(self.units) and self.units[node] & 0x800000FF == byte else None

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """The length of the longest known string at ``at`` and its replacement."""
        found, base = None, self._children(0)
        for end in range(at, len(text)):
            node = self._child(base, text[end])
            if node is None:
                break
            base = self._children(node)
            if self.units[node] >> 8 & 1:
                found = end + 1 - at, self.units[base] & 0x7FFFFFFF
        if found:
            return found[0], self.replacements[found[1]:self.replacements.index(b"\0", found[1])]
        return None

    def apply(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes the source byte at which its replacement began."""
        out, source, done = [], [], 0
        for at in np.flatnonzero(self.starts[np.frombuffer(text, np.uint8)]).tolist():
            if at >= done and (match := self.longest(text, at)):
                size, replacement = match
                out += [text[done:at], replacement]
                source += [np.arange(done, at), np.full(len(replacement), at)]
                done = at + size
        return b"".join([*out, text[done:]]), np.concatenate([*source, np.arange(done, len(text))]).astype(np.int64)


class PieceModel:
    """A SentencePiece model, read from its file."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            data = file.read()
        pieces, settings = [], {_DUMMY_PREFIX: 1, _NO_EXTRA_SPACES: 1, _ESCAPES_SPACES: 1}
        for number, value in _fields(data):
            if number == _PIECE:
                pieces.append(dict(_fields(value)))
            elif number == _NORMALIZER:
                settings |= dict(_fields(value))
        kinds = [p.get(_TYPE, 1) for p in pieces]
        texts = [p[_TEXT] for p in pieces]
        self.map = CharacterMap(settings[_CHARACTER_MAP]) if settings.get(_CHARACTER_MAP) else None
        self.prefix = b" " * settings[_DUMMY_PREFIX]
        self.trims = bool(settings[_NO_EXTRA_SPACES])
        self.escaped = _SPACE if settings[_ESCAPES_SPACES] else b" "
        self.by_word = not any(_SPACE in t.lstrip(_SPACE) for t in texts if t)
        self.n_bytes = np.array([1 if k == _BYTE else len(t) for t, k in zip(texts, kinds)])
        self.unknown = kinds.index(_UNKNOWN) if _UNKNOWN in kinds else -1
        surfaces = {_UNKNOWN: lambda t: " ⁇ ".encode(), _CONTROL: lambda t: b"", _BYTE: lambda t: bytes([int(t[3:5], 16)])}
        self.surfaces = pa.array([surfaces.get(k, lambda t: t.replace(_SPACE, b" "))(t) for t, k in zip(texts, kinds)],
                                 pa.large_binary())
        # Of a field that comes twice the later value holds: the encoder gets text that is normalised already.
        plain = bytes([_CHARACTER_MAP << 3 | 2, 0, _DUMMY_PREFIX << 3, 0, _NO_EXTRA_SPACES << 3, 0, _ESCAPES_SPACES << 3, 0])
        self.encoder = sentencepiece.SentencePieceProcessor(
            model_proto=data + bytes([_NORMALIZER << 3 | 2, len(plain)]) + plain)
        self.words: dict[bytes, bytes] = {}

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The text to encode, its spaces not yet escaped, and the source byte of each of its bytes and of its end."""
        normal, source = self.map.apply(text) if self.map else (text, np.arange(len(text)))
        end = len(text)
        if self.trims:
            space = np.frombuffer(normal, np.uint8) == 32
            keep = ~(space & np.concatenate([[True], space[:-1]]))
            last = len(normal.decode("utf-8", "replace").rstrip(" " + self.escaped.decode()).encode())
            keep[last:] = False
            if last < len(normal):
                end = int(source[last])
            normal, source = np.frombuffer(normal, np.uint8)[keep].tobytes(), source[keep]
        if not normal:
            return b"", np.array([end])
        return self.prefix + normal, np.concatenate([source[:len(self.prefix)], source, [end]])

    def _encode(self, words: list[bytes]) -> list[bytes]:
        texts = [w.replace(b" ", self.escaped).decode("utf-8", "replace") for w in words]
        return [np.array(ids, "<i4").tobytes() for ids in self.encoder.encode(texts, num_threads=1)]

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a text and the source bytes at which its pieces begin, with the end of the last."""
        normal, source = self.normalise(text)
        words = _WORDS.findall(normal) if self.by_word else [normal] if normal else []
        if len(self.words) > _HELD:
            self.words.clear()
        new = [w for w in dict.fromkeys(words) if w not in self.words]
        found = dict(zip(new, self._encode(new)))
        self.words.update((w, ids) for w, ids in found.items() if len(w) <= _LONGEST_HELD)
        ids = np.frombuffer(b"".join([found.get(w) or self.words[w] for w in words] if found else map(self.words.__getitem__, words)), "<i4")
        if len(self.escaped) > 1:
            widths = np.where(np.frombuffer(normal, np.uint8) == 32, len(self.escaped), 1)
            source = np.repeat(source, np.append(widths, 1))
        if self.unknown >= 0 and (ids == self.unknown).any():  # these pieces differ in length
            sizes = np.array([len(p.encode()) for p in self.encoder.encode(normal.replace(b" ", self.escaped).decode(), out_type=str)])
        else:
            sizes = self.n_bytes[ids]
        return ids, source[np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)]

    def decode(self, ids: pa.Array) -> list[str]:
        """The text of each list of ids."""
        flat = self.surfaces.take(ids.flatten())
        ends = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset:flat.offset + len(flat) + 1]
        lengths = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        edges = ends[np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)].tolist()
        data = memoryview(flat.buffers()[2] or b"")
        texts = (bytes(data[a:b]) for a, b in zip(edges, edges[1:]))
        return [(t[1:] if self.prefix and t[:1] == b" " else t).decode("utf-8", "replace") for t in texts]


@cache
def piece_model(path: str) -> PieceModel:
    """The model in ``path``, shared by the tasks that one worker process runs."""
    return PieceModel(path)


def _path(model: str | None) -> str:
    return model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: str | None = None) -> DataFrame:
    """The pieces of each row of ``docs``: (doc_id, ids, begins, ends).

    Piece i stands for the bytes from ``begins[i]`` up to ``ends[i]`` of the UTF-8 source text. A space that
    the model puts before a text has no bytes. ``model`` is a SentencePiece file, by default
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names. A null or empty text has no pieces. Each
    row gives one row, also if identifiers are missing or repeat.
    """
    path = _path(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = piece_model(path)

        def rows(owners: pa.Array, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            lists = [[ids for ids, _ in found], [edges[:-1] for _, edges in found], [edges[1:] for _, edges in found]]
            offsets = pa.array(np.cumsum([0, *(len(ids) for ids, _ in found)]), pa.int32())
            columns = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x).astype(np.int32))) for x in lists]
            return pa.RecordBatch.from_arrays([owners, *columns], ["doc_id", "ids", "begins", "ends"])

        try:
            for batch in batches:
                found, held, first = [], 0, 0
                for i, text in enumerate(texts_of(batch.column(1))):
                    found.append(known.encode(text))
                    held += len(text)
                    if held > _CHUNK or i == batch.num_rows - 1:
                        yield rows(batch.column(0).slice(first, len(found)), found)
                        found, held, first = [], 0, i + 1
        finally:
            known.words.clear()

    id_type = docs.select(F.col(id_col)).dtypes[0][1]
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        encode, f"doc_id {id_type}, ids array<int>, begins array<int>, ends array<int>")


def decode_pieces(ids: Column | str, model: str | None = None) -> Column:
    """The text that a column of lists of ids stands for; no ids give an empty text."""
    path = _path(model)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array(piece_model(path).decode(ids), pa.string())

    return decode(ids)
