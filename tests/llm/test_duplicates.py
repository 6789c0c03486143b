import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from rows import corpus, table, words

from imageframe.llm.components import connected_components
from imageframe.llm.near_duplicates import near_duplicates
from imageframe.llm.repeats import remove_repeats, repeated_strings
from imageframe.llm.vectors import near_duplicate_vectors


def _groups(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (None, 3)]
    got = {r[0]: r[1] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def _family(seed, n):
    """Copies of one text with a few words changed in each, so that similarities lie around the threshold."""
    r, base, out = np.random.default_rng(seed), words(seed, 120), []
    for _ in range(n):
        text = list(base)
        for at in r.integers(0, 120, r.integers(0, 6)):
            text[at] = f"w{r.integers(1000)}"
        out.append(" ".join(text))
    return out


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, size):
    texts = corpus() + [(1000 + i, t) for i, t in enumerate(_family(1, 60) + _family(2, 25))]
    sets = {}
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or ""))
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = {i: (len(sets[i]), c, i == c) for i, c in _groups(sets, links).items()}
    rows = near_duplicates(table(spark, texts), shingle_words=size).collect()
    assert len(rows) == len(texts) + 1
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == want


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates(table(spark).limit(0)).count() == 0


def test_repeats_equal_a_plain_pass_over_all_strings(spark):
    shared = " ".join(words(5, 60))
    texts = corpus() + [(50 + i, f"{' '.join(words(60 + i, 20))} {shared} {' '.join(words(80 + i, 9))}") for i in range(8)]
    seen, want = set(), {}
    for i, t in texts:
        body = (t or "").encode()
        covered = np.zeros(len(body), bool)
        for at in range(len(body) - 99):
            if body[at : at + 100] in seen:
                covered[at : at + 100] = True
            seen.add(body[at : at + 100])
        want[i] = (len(body), hashlib.sha256(np.frombuffer(body, np.uint8)[~covered].tobytes()).hexdigest())
    rows = remove_repeats(table(spark, texts)).collect()
    assert len(rows) == len(texts) + 1
    assert {r["doc_id"]: (r["n_bytes"], hashlib.sha256(r["kept"]).hexdigest()) for r in rows} == want


def test_very_frequent_strings_give_the_same_result(spark, monkeypatch):
    texts = [(i, f"{' '.join(words(i, 15))} {' '.join(words(500, 40))} {' '.join(words(900 + i, 15))}") for i in range(30)]
    usual = {r[0]: r["kept"] for r in remove_repeats(table(spark, texts)).collect()}
    monkeypatch.setattr("imageframe.llm.repeats.MOST_PLACES", 5)
    assert {r[0]: r["kept"] for r in remove_repeats(table(spark, texts)).collect()} == usual


@pytest.mark.parametrize("length, letters", [(3, 2), (20, 4), (100, 30)])
def test_interval_expansion_finds_exactly_the_repeated_strings(length, letters):
    text = np.random.default_rng(length).integers(97, 97 + letters, 2000).astype(np.uint8)
    text[1000:1300] = text[100:400]
    circle, seen = bytes(text) * 2, Counter()
    for at in range(len(text)):
        seen[circle[at : at + length]] += 1
        assert repeated_strings(text, length)[at] == (seen[circle[at : at + length]] > 1) if at % 97 == 0 else True


def test_vectors_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("imageframe.llm.vectors.TILE", 64)
    r = np.random.default_rng(3)
    centres = r.normal(size=(12, 24))
    x = centres[r.integers(0, 12, 300)] + r.normal(size=(300, 24)) * 0.27
    rows = [(i, v.tolist(), int(i % 3)) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] * 24, 1), (903, rows[0][1], None), (904, [1.0, 2.0], 1), (905, [None] + [1.0] * 23, 1)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = [(a, b) for a in range(300) for b in range(a + 1, 300) if a % 3 == b % 3 and unit[a] @ unit[b] >= 0.93]
    degree = Counter(n for link in links for n in link)
    want = {i: (degree[i], c, i == c) for i, c in _groups([r[0] for r in rows + odd], links).items()}
    got = near_duplicate_vectors(spark.createDataFrame(rows + odd + rows[:1], "vec_id bigint, embedding array<double>, label int")).collect()
    assert links and {r[0]: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<double>, label int")).count() == 0
