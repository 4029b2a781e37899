"""Collocations, spelling variants and SentencePiece ids against brute force and the public library."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from gridspark.llm.collocations import PhraseIndex, _bitmap, _count, _frequent_keys, _order, _shards, collocations
from gridspark.llm.pieces import CharacterMap, PieceModel, decode_pieces, encode_pieces
from gridspark.llm.spelling import spelling_variants
from tests.llm import brute


def strongest(rows, least, top=2000):
    """{lang: [(phrase, a, l, r, n, score)]} from (lang, text) rows."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(brute.UPPER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(w)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(w[k:k + size]) for k in range(len(w) - size + 1))
    out = {}
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[k:k + len(p)] == p for k in range(len(q))) for q, b in found.items()):
                continue
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((" ".join(p), a, f[p[:k]], f[p[k:]], totals[lang], score))
        if rows:
            out[lang] = sorted(rows, key=lambda r: (-r[5], -r[1], r[0].encode()))[:top]
    return out


@pytest.fixture(scope="module")
def talk():
    """Made-up texts of few words, so that phrases repeat, with odd rows."""
    chance = random.Random(3)
    words = ["New", "york", "city", "hall", "über", "the", "the", "of", "x y", "a\x00b", "漢字"]
    rows = [(chance.choice(["en", "de", None]), "".join(chance.choice(words) + chance.choice([" ", " ", "  ", "\t", ", ", "\n"])
                                                         for _ in range(chance.randrange(60)))) for _ in range(120)]
    return [*rows, ("en", None), ("en", ""), ("xx", "alone"), ("en", "the " * 3000), ("en", rows[0][1]), ("en", rows[0][1])]


@pytest.mark.parametrize("shard", [1 << 22, 50])
def test_collocations(spark, talk, shard):
    table = spark.createDataFrame([(lang, t, 1, "x") for lang, t in talk], "lang string, text string, n int, phrase string").repartition(3)
    found = defaultdict(list)
    for r in sorted(collocations(table, least=12, top=25, shard=shard).collect()):
        found[r.lang].append((r.phrase, r.a, r.l, r.r, r.n, r.score))
        assert r.rank == len(found[r.lang])
    assert found == strongest(talk, 12, 25) and len(found) == 3


def test_collocations_without_phrases(spark, no_docs):
    table = spark.createDataFrame([("en", "one two"), (None, None)], "lang string, text string")
    assert collocations(table).count() == 0
    assert collocations(table.limit(0)).count() == 0


def test_phrases_with_rare_triples_are_not_sent(spark):
    # Made-up texts: all pairs are frequent, but only one of the two triples is.
    texts = spark.createDataFrame([("en", t) for t in ["a b", "b c", "x y z"] * 40 + ["a b c", "a b c"]], "lang string, text string")
    words = _count(texts, 100).filter("n >= 30")
    known = [_bitmap(words.select(F.xxhash64("lang", "phrase").alias("key")), 1 << 16)]
    known.append(_bitmap(_frequent_keys(texts, 100, known[0], 30), 1 << 16))
    found = {bytes(r.phrase): r.n for r in _count(texts, 100, known).collect()}
    assert found == {b"a b": 42, b"b c": 42, b"x y": 40, b"y z": 40, b"x y z": 40}


@pytest.mark.parametrize("highest", [1, 5, 1 << 40, (1 << 62) - 1])
def test_order_is_stable(highest):
    values = np.random.default_rng(3).integers(0, highest, 3000, endpoint=True) // 7 * 7
    assert (_order(values) == np.argsort(values, kind="stable")).all()
    assert len(_order(values[:0])) == 0


def test_words_are_numbered_by_language():
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "de", "en"], "text": ["A  b.a", "a\tb", None]})
    [(words, sequence)] = _shards(iter([batch]), 100)
    pieces = "".join(f"{words[i][0]}:{words[i][1].decode()} " if i else "|" for i in sequence)
    assert [p for p in pieces.split("|") if p] == ["en:a en:b ", "en:a ", "de:a de:b "]


def test_phrases_grow_to_either_side():
    chance = random.Random(1)
    text = [chance.randrange(4) for _ in range(400)] + [0]
    index = PhraseIndex(np.array(text))
    for sides in ((True, True, True), (False, False, False), (True, False, True), (False, True, True)):
        found = index.words()
        for right in sides:
            found = index.extend(*found, right=right)
        want = Counter(tuple(text[k:k + 4]) for k in range(len(text) - 3) if 0 not in text[k:k + 4])
        assert {tuple(w): n for w, n in zip(found[0].tolist(), found[2].tolist())} == want


def variants(texts, shortest=5, least=3):
    """{word: (form, root, n, n_near, form_n)}."""
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(brute.UPPER)) if len(w) >= shortest)
    counts = {w: n for w, n in counts.items() if n >= least}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))

    out, forms = {}, {}
    for w, n in counts.items():
        close = sorted((-counts[x], x) for x in counts if near(w, x))
        if close and -close[0][0] >= 2 * n:
            forms[w] = close[0][1]
        out[w] = (n, len(close))
    for w, (n, n_near) in out.items():
        root = w
        while root in forms:
            root = forms[root]
        out[w] = (forms.get(w), root, n, n_near, counts.get(forms.get(w)))
    return out


def test_spelling_variants(spark):
    chance = random.Random(2)
    words = {"".join(chance.choice("abé") for _ in range(chance.randrange(4, 8))) for _ in range(150)} | {"hello", "helo", "hellow", "z" * 3000, "z" * 3001}
    texts = [" ".join([w.upper() if w.isascii() else w] * int(3 * 1.6 ** chance.randrange(9))) for w in sorted(words)] + [None, "", "1 2", "hello-helo", "hello-helo"]
    table = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string").repartition(3)
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(table).collect()}
    assert found == variants(texts)
    assert any(found[f][0] for f, *_ in found.values() if f)  # some chains are longer than one step
    assert spelling_variants(table.limit(0)).count() == 0


TEXTS = ["", " ", "Hello  world", " a", "a ", "\n\ta b　c ﬁ ½ ", "a\x00b▁c▁ <s> </s> <unk> <0x41>", "漢字😀かな " * 50, "▁▁x ▁", "   ", "é" * 300,
         "word " * 20000, "x" * 5000, "Ｆｕｌｌ　ｗｉｄｔｈ ①② ｶﾞ", "é ö"]


def test_pieces_equal_the_library(spark, tokenizers_dir):
    model = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = [(i, t) for i, t in enumerate([*TEXTS, None, TEXTS[2]])]
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, ids string").repartition(3)
    found = encode_pieces(table).select("*", decode_pieces("ids").alias("decoded")).collect()
    assert len(found) == len(rows)
    for r in found:
        text = rows[r.doc_id][1] or ""
        assert r.ids == library.encode(text) and r.decoded == library.decode(r.ids)
        # The pieces' bytes follow each other and make up the whole text.
        assert b"".join(text.encode()[a:b] for a, b in zip(r.begins, r.ends)) == text.encode()
    assert encode_pieces(table.limit(0)).count() == 0


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_character_map_equals_the_library(tmp_path, tokenizers_dir, rule):
    """A model with a compiled character map, made from the one without."""
    normalizer = sentencepiece.SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=True)
    with open(os.path.join(tokenizers_dir, "piece_bpe_32k.model"), "rb") as file:
        path = tmp_path / "mapped.model"
        path.write_bytes(file.read() + normalizer.serialized_model_proto())
    library, own = sentencepiece.SentencePieceProcessor(model_file=str(path)), PieceModel(str(path))
    assert isinstance(own.map, CharacterMap)
    for text in TEXTS:
        ids, edges = own.encode(text.encode())
        assert ids.tolist() == library.encode(text)
        normal, offsets = library.normalize(text, with_offsets=True)
        pieces = library.encode(text, out_type=str)
        if pieces and not any(p.startswith("<0x") for p in pieces):
            ends = np.cumsum([0, *map(len, pieces)])
            assert edges.tolist() == [len(text[:offsets[e]].encode()) for e in ends]
