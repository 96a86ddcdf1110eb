"""Small tables for the corpus operators. All texts are made up for the tests."""

import random

DOCS = "doc_id long, text string, source string, lang string, name string, key long, n long"


def documents(spark, texts, sources=None, ids=None):
    """Rows with extra columns whose names the operators use inside."""
    ids = range(len(texts)) if ids is None else ids
    sources = sources or ["a"] * len(texts)
    return spark.createDataFrame([(i, t, s, "en", "x", 7, 7) for i, t, s in zip(ids, texts, sources, strict=True)], DOCS)


def prose(seed, words, vocabulary=4000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


ODD_TEXTS = [None, "", "   \n\t ", "one", "a" * 5000, "x " * 3000, "\n\n\n\n", "Ärger über Öl " * 30, "1 2 3"]
