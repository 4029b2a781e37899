"""Plain single-process versions of the corpus operators, to compare results with."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from math import log10
from zlib import crc32

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans({c: chr(ord(c) + 32) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def words(text):
    return WORD.findall(text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def copies(rows):
    """{doc_id: (keep_id, group_size, kept, text_sha256)} for distinct identifiers."""
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    return {i: (min(g), len(g), i == min(g), sha(t)) for t, g in groups.items() for i in g}


def fingerprints(rows, shingle=4):
    out = {}
    for i, text in rows:
        w = words((text or "").translate(UPPER))
        grams = [" ".join(w[k:k + shingle]) for k in range(max(1, len(w) - shingle + 1))] if w else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        out[i] = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    return out


def near_groups(prints, distance=4):
    """{doc_id: smallest doc_id reachable} from {doc_id: fingerprint}."""
    ids, group = sorted(prints), {}
    for i in ids:
        if i in group:
            continue
        todo, group[i] = [i], i
        while todo:
            p = prints[todo.pop()]
            for j in ids:
                if j not in group and (prints[j] ^ p).bit_count() <= distance:
                    group[j] = i
                    todo.append(j)
    return group


def cut(rows, size=35):
    """{doc_id: (n_words, n_removed, kept_sha256)}."""
    split = {i: words(t) for i, t in rows}
    seen = Counter(tuple(w[k:k + size]) for w in split.values() for k in range(len(w) - size + 1))
    out = {}
    for i, w in split.items():
        gone = set()
        for k in range(len(w) - size + 1):
            if seen[tuple(w[k:k + size])] > 1:
                gone.update(range(k, k + size))
        out[i] = (len(w), len(gone), sha(" ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def unigrams(rows):
    """{doc_id: (held_out, n_tokens, n_known, train_tokens, base_score)}; None ends a text."""
    tokens = {i: [*words((t or "").translate(UPPER)), None] for i, t in rows}
    held = {i: crc32(str(i).encode()) % 10 == 0 for i in tokens}
    counts = Counter(w for i, t in tokens.items() if not held[i] for w in t)
    n = sum(counts.values())
    rest = log10(n + 0.1 * (len(counts) + 1))
    return {i: (held[i], len(t), sum(w in counts for w in t), n, sum(log10(counts[w] + 0.1) - rest for w in t))
            for i, t in tokens.items()}


def phrases(rows, labels):
    """{doc_id: (n_words, n_base, first_word, last_word, base_labels)}."""
    out = {}
    for i, text in rows:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
        at = [(k, label) for phrase, label in labels.items() for k in range(len(w))
              if w[k:k + len(phrase.split())] == phrase.split()]
        places = [k for k, _ in at]
        out[i] = (len(w), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in at})))
    return out


def url_parts(url):
    """(host, path) of a url."""
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.split(r"[/?#]", rest, maxsplit=1)[0]
    return host.translate(UPPER), re.split(r"[?#]", rest[len(host):], maxsplit=1)[0]
