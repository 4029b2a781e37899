import os

import pytest

# Made-up texts: copies, near-copies, nulls, odd white space, empty and long texts, signs outside ASCII.
PASSAGE = " ".join(f"shared{i % 23}x{i}" for i in range(60))


@pytest.fixture(scope="session")
def rows():
    base = [" ".join(f"w{(i * 7 + k * k) % 97}" for k in range(120)) for i in range(12)]
    texts = [*base, base[0], base[0].replace(" ", " \n"), base[1] + " more", base[2].upper(), None, "", " ", "one", "Zwei Wörter",
             "a b " + PASSAGE + " c", PASSAGE, "x " * 5000, "same " * 80, "same " * 80, "漢字\u3000と\u00a0かな " * 9,
             "Released under the MIT License. Apache License, Version 2.0; CC BY-NC", "under the mit license " * 3]
    return [(i, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows with further columns whose names the operators also use."""
    table = [(i, t, "kept", i, "row", 1.0) for i, t in rows]
    return spark.createDataFrame(table, "doc_id long, text string, digest string, row long, copy_key string, score double").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
