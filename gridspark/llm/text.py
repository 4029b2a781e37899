"""Small helpers shared by the corpus operators.

Words are maximal runs of bytes other than ASCII white space, which is also
how ``bytes.split`` cuts a text. Case is folded for A-Z only.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_tables: dict[int, np.ndarray] = {}


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def free_name(frame: DataFrame, base: str) -> str:
    """A column name that ``frame`` does not use, in any case."""
    taken = {c.lower() for c in frame.columns}
    while base.lower() in taken:
        base += "_"
    return base


def texts_of(column) -> Iterator[bytes]:
    """The texts of an Arrow column as bytes, one at a time; a null is an empty text."""
    return (t.as_py() or b"" for t in column.cast("binary"))


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd ``base`` modulo 2^64."""
    if len(_tables.get(base, ())) < n:
        steps = np.full(2 * n, base, np.uint64)
        steps[0] = 1
        _tables[base] = np.cumprod(steps)
    return _tables[base][:n]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 128-bit hash of each word, as two rows of unsigned integers."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), np.uint64).reshape(-1, 2).T


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words, from the hashes of the words.

    Equal runs have equal hashes wherever they stand: the hash is a polynomial
    over the word hashes, read off prefix sums and divided by the power of
    the base at which the run starts.
    """
    n = len(words)
    if n < size:
        return np.empty(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(_BASE, n))])
    return (sums[size:] - sums[:-size]) * _powers(_INVERSE, n - size + 1)
