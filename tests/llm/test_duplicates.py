"""Exact copies, near-duplicates and repeated passages against brute force."""

import random

from gridspark.llm import exact_dedup, simhash, substrings
from gridspark.llm.components import connected_components
from tests.llm import brute


def test_copy_groups(docs, rows):
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.digest.hex()) for r in exact_dedup.copy_groups(docs, fan_in=3).collect()}
    assert found == brute.copies(rows)


def test_drop_copies_keeps_one_row_of_each_text(spark, docs, no_docs, rows):
    kept = exact_dedup.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, g in brute.copies(rows).items() if g[2])
    unnamed = spark.createDataFrame([(None, "a"), (None, "a"), (4, "a"), (None, "b")], "doc_id long, text string")
    assert {tuple(r) for r in exact_dedup.drop_copies(unnamed).collect()} == {(4, "a"), (None, "b")}
    assert exact_dedup.drop_copies(no_docs).count() == 0


def test_near_duplicates(docs, rows):
    prints = brute.fingerprints(rows)
    groups = brute.near_groups(prints)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(groups.values())


def test_near_duplicates_without_identifier_are_dropped(spark):
    text = " ".join(f"w{i}" for i in range(60))
    table = [(None, text), (None, text), (None, text.upper()), (None, "another text"), (5, "a third one"), (None, "a  third one")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(table, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == [(0, "another text"), (0, text), (5, "a third one")]


def test_links_survive_small_chunks(spark):
    chance = random.Random(5)
    prints = {chance.getrandbits(64) for _ in range(40)}
    for p in list(prints)[:10]:  # chains and dense clusters around some of them
        for _ in range(40):
            p ^= 1 << chance.randrange(64) | 1 << chance.randrange(64)
            prints.add(p)
    signed = {i: p for i, p in enumerate(sorted(prints, key=lambda p: p - (p >> 63 << 64)))}
    table = spark.createDataFrame([(p - (p >> 63 << 64),) for p in signed.values()], "print long")
    links = simhash.close_links(table, chunk=4)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    groups = brute.near_groups(signed)
    value = {i: p - (p >> 63 << 64) for i, p in signed.items()}
    assert {value[i]: roots.get(value[i], value[i]) for i in signed} == {value[i]: value[g] for i, g in groups.items()}


def test_repeated_passages(docs, no_docs, rows):
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_digest.hex()) for r in substrings.cut_repeats(docs, cells=1 << 20).collect()}
    assert found == brute.cut(rows)
    assert substrings.cut_repeats(no_docs, cells=1 << 20).count() == 0


def test_a_full_sketch_loses_nothing(docs, rows):
    found = {r.doc_id: r.n_removed for r in substrings.cut_repeats(docs, size=5, anchor=3, cells=1 << 18).collect()}
    assert found == {i: x[1] for i, x in brute.cut(rows, 5).items()}
