"""URL filter, licenses, language model, decontamination, classifiers and packing."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gridspark.llm import decontaminate, language_model, licenses, ordinal, packing, quality, toxicity, url_filter
from tests.llm import brute


def test_urls(spark):
    urls = ["http://A.Example.NET/en/1?x#y", "https://example.net", "ftp://x.org/fr/?q", "http://casino-win.com/de/1", "no scheme", None, "",
            "://?", "http://example.com/de/x", "http://notexample.com/de/x", "http://a.org/frx"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    found = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert {i: (r.host, r.path) for i, r in found.items()} == {i: brute.url_parts(u) for i, u in enumerate(urls)}
    assert [found[i].rule for i in range(11)] == ["example.net/en/", None, "org/fr/", None, None, None, None, None, "example.com/de/", None, None]
    assert [i for i, r in found.items() if r.verdict == "block"] == [3, 8]
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


@pytest.mark.parametrize("slice_keys", [10_000, 150])
def test_membership_is_exact_for_the_whole_corpus(spark, slice_keys):
    keys = spark.range(4000).selectExpr("concat('host', id) AS key_name", "id")
    listed = spark.range(0, 4400, 11).selectExpr("concat('host', id)")
    flagged = url_filter.flag_listed(keys, "key_name", listed, "hit", slice_keys)
    assert {r.id for r in flagged.filter("hit").collect()} == set(range(0, 4000, 11))


def test_licenses(docs, rows, spark):
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    got = {i: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for i, r in found.items()}
    assert got == brute.phrases(rows, licenses.PHRASES)
    texts = ["Licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: MPL 2.0", "a license to sing",
             "CC BY-NC-SA 4.0", "submit a permit"]
    labels = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [(r.labels, r.score > 0) for r in labels.orderBy("doc_id").collect()] == [
        ("gpl-3", True), ("mpl-2", True), ("", False), ("cc-by-nc,cc-by-nc-sa", True), ("", False)]
    assert len(licenses.signature_rules()) > 200


def license_labels(spark, texts):
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    return [r.labels for r in found.orderBy("doc_id").collect()]


def test_licenses_named_without_the_word(spark):
    texts = ["Distributed under BSD 3-Clause", "Distributed under CeCILL 2.1", "a FreeBSD server"]
    assert license_labels(spark, texts) == ["bsd-3-clause", "cecill-2", ""]


def test_licenses_by_joined_version_and_by_their_own_wording(spark):
    texts = ["Apache License v2.0", "GNU General Public License v3.0", "GPLv3 license", "licensed under LGPLv2.1",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"]
    assert license_labels(spark, texts) == ["apache-2", "gpl-3", "gpl-3", "lgpl-2.1", "mit"]


def test_every_mention_in_a_long_text_has_its_place(spark):
    text = "MIT License and GPL version 3 license too, " * 2000
    found = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    places = [(d.start, -d.minus_end, d.label) for d in found.detections]
    assert places == [x for i in range(0, 16000, 8) for x in ((i, i + 2, "mit"), (i + 3, i + 7, "gpl-3"))]


@pytest.mark.parametrize("lookup", [1 << 18, 20])
def test_language_model(docs, no_docs, rows, lookup):
    found = {r.doc_id: r for r in language_model.score_texts(docs, frequent=10, classes=4, lookup=lookup).collect()}
    for i, (held, n, known, total, base) in brute.unigrams(rows).items():
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held, n, known, total)
        assert abs(r.base_score - base) < 1e-6 * max(1, abs(base)) and r.score < 0
    assert language_model.score_texts(no_docs).count() == 0


def test_language_model_score_does_not_depend_on_lookup(docs):
    runs = [{r.doc_id: r.score for r in language_model.score_texts(docs, frequent=10, classes=4, lookup=n).collect()} for n in (1 << 18, 0)]
    assert runs[0] == pytest.approx(runs[1])


def test_language_model_score_does_not_depend_on_the_texts_held_at_once(docs, monkeypatch):
    scores = []
    for size in (1 << 24, 300):
        monkeypatch.setattr(language_model, "_BLOCK", size)
        monkeypatch.setattr(language_model, "_TOKENS", size)
        scores.append({r.doc_id: (r.n_known, r.score) for r in language_model.score_texts(docs, frequent=10, classes=4, lookup=20).collect()})
    assert scores[0].keys() == scores[1].keys()
    assert all(scores[1][i] == pytest.approx(s) for i, s in scores[0].items())


def test_texts_are_held_in_blocks_of_bounded_size():
    batch = pa.RecordBatch.from_pydict({"text": ["a" * 40] * 50 + [None, "b" * 500, ""]})
    blocks = list(language_model._blocks(iter([batch]), "text", 200))
    assert pa.Table.from_batches(blocks).to_pydict() == batch.to_pydict()
    assert max(len(b) for b in blocks) <= 6 and all(len(b) for b in blocks)


def test_rare_words_join_the_class_of_their_neighbours(spark):
    # Made-up texts: letters and digits take turns. Of the rare words, x stands where letters do and y where digits do.
    texts = [f"{'abcd'[i % 4]} {i % 5} " * 20 for i in range(60)] + ["a 1 x 2 b 3", "b 2 x 1 c 4", "a y b 2 c", "c y d 1 a"]
    docs = spark.createDataFrame([(1, t) for t in texts], "doc_id long, text string")
    words = [bytes([c]) for c in b"abcd01234"]
    of = np.array([0, *[1] * 4, *[2] * 5])
    table = np.array([[0, 60, 0, 0], [9, 0, 900, 2], [60, 900, 0, 2], [0, 2, 2, 0]], float)
    found = language_model._classify_others(docs.select("text"), [b"", *words], of, table, 2).collect()
    assert {bytes(r["word"]): r["class"] for r in found} == {b"x": 1, b"y": 2}


def test_exchange_finds_planted_classes():
    # Units alternate between two groups, so each group is one class.
    pairs = np.zeros((8, 8))
    pairs[:4, 4:], pairs[4:, :4] = np.random.default_rng(1).integers(5, 20, (2, 4, 4))
    of = language_model.exchange_clusters(pairs, 2)
    assert len(set(of[:4])) == len(set(of[4:])) == 1 and of[0] != of[4]


def test_leaks(spark, no_docs):
    item = "If Anna buys 12 apples for 3 dollars each and then sells half of them how much money is left at the end"
    texts = ["Some words before. " + item + " and after", item.replace("12", "70").replace("Anna", "Boris"),
             item.replace("how much money is left at the end", "what colour was the big red house again"), None, "", "nothing of it " * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, None)], "item_id long, text string")
    leaks = {r.doc_id: (r.item_id, r.verbatim) for r in decontaminate.find_leaks(docs, benchmark, bits=1 << 16).collect()}
    assert leaks[0] == (7, True) and leaks[1] == (7, False) and set(leaks) <= {0, 1, 2}
    assert {r.doc_id for r in decontaminate.drop_leaks(docs, benchmark, bits=1 << 16).collect()} == set(range(6)) - set(leaks)
    # One name standing for two values is another question.
    item = "so Anna gave one to Carl because Anna had more than all of them and Carl had none of these left"
    mixed = spark.createDataFrame([(1, item), (2, item.replace("Anna", "Eve")), (3, item.replace("Anna had", "Eve had"))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item)], "item_id long, text string")
    assert {r.doc_id for r in decontaminate.find_leaks(mixed, benchmark, bits=1 << 16).collect()} == {1, 2}
    assert decontaminate.find_leaks(no_docs, benchmark, bits=1 << 16).count() == 0


def leaking(spark, item, texts):
    """The places of the texts that repeat ``item``."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    return {r.doc_id for r in decontaminate.find_leaks(docs, benchmark, bits=1 << 16).collect()}


def test_leaks_with_merged_or_split_values(spark):
    apples = "a farmer has 3 apples and 5 pears in the basket and wants to know how many fruits there are in all"
    assert leaking(spark, apples, [apples.replace("3", "4").replace("5", "4")]) == {0}
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)]
    words[10] = words[40] = "17"
    assert leaking(spark, " ".join(words), [" ".join([*words[:40], "18", *words[41:]])]) == {0}


def test_a_phrase_of_a_short_item_is_no_leak(spark):
    item = "What is the name of the first president of the United States of America"
    texts = ["He was the first president of the United States of America.", f"Tell me: {item}?"]
    assert leaking(spark, item, texts) == {1}


def test_items_of_few_words_are_found(spark):
    capital = "What is the capital of France?"
    assert leaking(spark, capital, [f"Question 4\n{capital} Paris", "The capital of France is large."]) == {0}
    total = "Add 12 and 30 and 41 to 7 and 19 and 23"
    assert leaking(spark, total, [f"Now {total.lower()} please", total.replace("30", "31")]) == {0}


def test_a_word_of_a_text_is_no_leak(spark):
    texts = ["It is true that the answer lies elsewhere.", "Is water wet?\nTrue", "true"]
    assert leaking(spark, "True", texts) == {1, 2}


def test_names_that_open_sentences_may_change(spark):
    """A made-up question asked again with other numbers and names."""
    marbles = ("Tom has 12 marbles in his bag. Anna takes 5 of them away. Tom finds 3 more under the table. "
               "How many marbles does Tom have now?")
    again = marbles.replace("Tom", "Ravi").replace("Anna", "Lena").replace("12", "40").replace("5", "9").replace("3", "6")
    other = "Tom has a dog in his garden. Anna takes it for a walk. Tom finds a ball under the table. How old is Tom now?"
    assert leaking(spark, marbles, [marbles.lower(), again, other]) == {0, 1}


def test_leaks_are_told_by_text_not_by_identifier(spark):
    item = "a farmer has 3 apples and 5 pears in the basket and wants to know how many fruits there are in all"
    docs = spark.createDataFrame([(None, item), (None, "clean"), (1, item), (1, "clean too")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, item)], "item_id long, text string")
    assert {r.text for r in decontaminate.drop_leaks(docs, benchmark, bits=1 << 16).collect()} == {"clean", "clean too"}
    leaks = decontaminate.find_leaks(docs, benchmark, bits=1 << 16).collect()
    assert sorted((r.doc_id or 0, r.item_id) for r in leaks) == [(0, None), (1, None)]


def test_classifiers_on_held_out_documents(spark, data_root, docs):
    root = os.path.join(data_root, "sf0.01")
    texts, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    shown = labels.filter("doc_id % 4 > 0")
    toxic = toxicity.score_toxicity(texts, shown.selectExpr("doc_id", "cast(toxic AS int)"))
    right = toxic.join(labels.filter("doc_id % 4 = 0").withColumnRenamed("toxic", "label"), "doc_id").selectExpr("avg(cast(toxic = (label = 1) AS int))")
    assert right.first()[0] > 0.95
    good = quality.select_by_quality(texts, shown.selectExpr("doc_id", "cast(quality AS int)"))
    right = good.join(labels.filter("doc_id % 4 = 0"), "doc_id").selectExpr("avg(cast(kept = (quality = 1) AS int))")
    assert right.first()[0] > 0.9
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, grade int")
    assert toxicity.score_toxicity(docs, none).filter("toxic").count() == 0
    assert toxicity.drop_toxic(docs, none).columns == docs.columns


def test_ordered_thresholds_recover_grades():
    chance = np.random.default_rng(3)
    marks = chance.integers(0, 4, 900)
    texts = [(b"mark%d " % m) + b"filler%d words" % chance.integers(50) for m in marks]
    words = ordinal.WordFeatures(16)
    model = ordinal.fit_rows([np.array(sorted(words.of(t))) for t in texts], marks, 16)
    assert model.thresholds == sorted(model.thresholds) and len(model.thresholds) == 3
    score = np.array([sum(model.weights.get(f, 0) for f in words.of(b"mark%d" % m)) for m in range(4)])
    assert (np.diff(model.tails(score).sum(axis=1)) > 0.5).all()


def test_packing_round_trip(docs, no_docs, rows, tokenizers_dir):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizers_dir, "byte_bpe_50k.json"))
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in rows}
    pieces, sequences = defaultdict(int), defaultdict(list)
    for r in packing.pack(docs).collect():
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert (zlib.crc32(part.tobytes()), len(ids[r.doc_id])) == (r.ids_crc32, r.doc_tokens)
        pieces[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces == {i: len(x) for i, x in ids.items()}
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert packing.pack(no_docs).count() == 0


def test_patterns_fill_sequences():
    lengths, demand = np.arange(1, 129), np.random.default_rng(2).integers(50, 900, 128)
    patterns = packing.cutting_patterns(lengths, demand, 256)
    assert (sum(t * p for t, p in patterns) == demand).all() and all(p @ lengths <= 256 for _, p in patterns)
    assert sum(t for t, _ in patterns) < 1.01 * (lengths @ demand) / 256


def test_templates_look_words_up(monkeypatch):
    """Each word is examined once, also after a text with more words than are remembered."""
    monkeypatch.setattr(decontaminate, "_CACHED", 4)
    kinds = decontaminate._Kinds()
    text = b'In 1999 the "Old" barn, 3 km off -- was sold. Then Anna left!'
    for openers, first in ((False, 0), (True, 3)):
        words, written, kind, numbers = decontaminate.template(text, kinds, openers)
        assert kind.tolist() == [first, 1, 0, 3, 0, 1, 2, 0, 0, 0, first, 3, 0]
        assert [kinds.bare[n] for n in numbers] == "in 1999 the old barn 3 km off was sold then anna left".split()
        assert ((words == written) == (kind == 0)).all()
    assert len(kinds) == 14
