"""The whole pipeline over made-up documents with copies, near copies, leaks, toxic texts and odd rows."""

import random

import corpus_pipeline


def test_only_clean_documents_are_packed_once(spark, tmp_path):
    chance = random.Random(9)
    words = [f"word{i}" for i in range(400)]

    def text(n=80):
        return " ".join(chance.choice(words) for _ in range(n))

    item = "If a train leaves at noon and drives through the long valley how far does it get until the evening falls"
    clean = {i: text() for i in range(60)}
    rows = [*clean.items(), (100, clean[3]), (101, clean[4].replace(" ", "  ", 5)), (102, clean[5].upper()), (103, f"{text()} {item} {text(5)}"),
            (3, clean[3]), (104, None), (105, "")]
    toxic = {i: " ".join("vile" if k % 3 else w for k, w in enumerate(text().split())) for i in range(200, 240)}
    rows += toxic.items()
    chance.shuffle(rows)
    (spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars int")
     .repartition(4).write.parquet(f"{tmp_path}/documents.parquet"))
    # All clean documents are labelled, as so few words would not tell a classifier enough about further ones.
    spark.createDataFrame([(1, item), (None, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    (spark.createDataFrame([(i, 1, int(i in toxic)) for i in [*range(60), *range(200, 240, 2)]], "doc_id long, quality int, toxic int")
     .write.parquet(f"{tmp_path}/labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in packed} == set(clean) | {104}
    ends = {}
    for p in sorted(packed, key=lambda p: (p.doc_id, p.start)):
        assert p.start == ends.get(p.doc_id, 0)  # each document is packed once, without gaps
        ends[p.doc_id] = p.start + p.length
    assert all(ends[p.doc_id] == p.doc_tokens for p in packed)
