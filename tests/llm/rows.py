"""Made-up documents with odd rows for the corpus operator tests."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, label int, size int"


def words(seed, n):
    r = random.Random(seed)
    return ["".join(r.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(r.randint(2, 8))) for _ in range(n)]


def corpus():
    """Plain, copied, edited, empty, null, very long and repeated texts."""
    texts = {i: " ".join(words(i, 60 + i)) for i in range(12)}
    texts[20], texts[21] = texts[3], texts[3].upper()
    edited = texts[5].split()
    edited[30] = "changed"
    texts[22] = " ".join(edited)
    texts[23] = "\n".join(words(99, 40)) + " " + " ".join(texts[7].split()[:40])
    texts |= {30: None, 31: "", 32: " \t\n", 33: "one", 34: "one", 35: "a" * 3000, 36: " ".join(words(7, 20000)), 37: "naïve ünïcode 日本語 " * 12}
    return sorted(texts.items())


def table(spark, texts=None):
    """The documents with extra columns whose names operators use themselves, and one row twice."""
    texts = corpus() if texts is None else texts
    rows = [(i, t, "en", "s", len(t or ""), "x", 1, 5) for i, t in texts]
    return spark.createDataFrame(rows + rows[:1], SCHEMA)
