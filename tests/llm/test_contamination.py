"""Benchmark leaks in made-up documents: exact, reworded, partial and absent."""

from __future__ import annotations

import random

import numpy as np

from deedflow.llm import contamination
from deedflow.llm.contamination import common_subsequence, find_contamination


def _plain_subsequence(a: list, b: list) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        above, row = row, [0] * (len(b) + 1)
        for j, y in enumerate(b, 1):
            row[j] = above[j - 1] + 1 if x == y else max(above[j], row[j - 1])
    return row[-1]


def test_subsequence_equals_plain_version():
    rng = np.random.default_rng(1)
    for _ in range(50):
        a, b = rng.integers(1, 6, rng.integers(1, 30)).tolist(), rng.integers(0, 6, rng.integers(1, 50)).tolist()
        assert common_subsequence(a, b) == _plain_subsequence(a, b)


def test_leaks(spark, monkeypatch):
    rng = random.Random(5)
    common, rare = ["the", "of", "and", "to", "in", "a", "is"], [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in "nrstlmx"]
    words = lambda n: [rng.choice(common if rng.random() < 0.4 else rare) for _ in range(n)]
    items = {i: words(n) for i, n in enumerate([15, 25, 40, 60, 150, 5] * 3)}
    docs = {i: words(rng.randrange(20, 400)) for i in range(150)}
    expected = set()
    for item, text in items.items():
        for doc in rng.sample(range(150), 3):
            at = rng.randrange(len(docs[doc]) + 1)
            docs[doc][at:at] = text
            expected.add((doc, item))
    half = items[2][:15]
    reworded = [w if i % 6 else "changed" for i, w in enumerate(items[3])]
    docs |= {200: words(50) + half, 201: words(50) + reworded + words(50), 202: [w.upper() + "," for w in items[1]]}
    expected |= {(201, 3), (202, 1)}
    rows = [(i, " ".join(t), "clash") for i, t in docs.items()] + [(300, None, ""), (301, "", ""), (302, "the " * 50_000, ""), (202, " ".join(docs[202]), "")]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, item_id string").repartition(4)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()] + [(90, None), (91, ""), (None, "x y")], "item_id long, text string")
    for batch_words in (100_000, 200):  # all items at once, and a few at a time
        monkeypatch.setattr(contamination, "BATCH_WORDS", batch_words)
        got = {(r["doc_id"], r["item_id"]) for r in find_contamination(corpus, benchmark).collect()}
        assert expected <= got and got - expected <= {(d, i) for d, i in got if len(items[i]) == 5}
    assert find_contamination(corpus.limit(0), benchmark).collect() == []
    assert find_contamination(corpus, benchmark.limit(0)).collect() == []


def test_widespread_items(spark):
    rng = random.Random(6)
    words = lambda n: [f"w{int(rng.paretovariate(0.6)) % 3000}" for _ in range(n)]
    items = [words(30) for _ in range(60)]
    docs = [words(300) for _ in range(150)]
    for doc in docs[::3]:
        doc[100:100] = items[0]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    for texts, holders in ((docs, set(range(0, 150, 3))), ([items[0]], {0})):
        corpus = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
        assert {r["doc_id"] for r in find_contamination(corpus, benchmark).where("item_id = 0").collect()} == holders


def test_short_items_in_long_documents(spark):
    rng = random.Random(7)
    words = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    items = [words(rng.choice((5, 8))) for _ in range(300)]
    docs = [[*words(100), *item, *words(100)] for item in items]
    tables = [spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(x)], f"{n} long, text string") for x, n in ((docs, "doc_id"), (items, "item_id"))]
    assert {(i, i) for i in range(300)} <= {(r["doc_id"], r["item_id"]) for r in find_contamination(*tables).collect()}


def test_latent_space_of_all_documents(spark, monkeypatch):
    fitted = []
    whole = contamination.latent_space
    monkeypatch.setattr(contamination, "latent_space", lambda coded, *rest: fitted.append(coded.count()) or whole(coded, *rest))
    corpus = spark.range(9000).selectExpr("id AS doc_id", "concat('word', id % 300, ' word', id % 7) AS text")
    benchmark = spark.range(300).selectExpr("id AS item_id", "concat('word', id, ' word', id % 7, ' other') AS text")
    find_contamination(corpus, benchmark)
    assert fitted == [9000]


def test_latent_space_has_the_strongest_directions(spark):
    rng = np.random.default_rng(4)
    topics = [rng.choice(np.arange(1, 400), 12, replace=False) for _ in range(6)]
    docs = [rng.choice(topics[i % 6], 80).astype("<u4") for i in range(600)]
    weights = np.ones(400, "float32")
    coded = spark.createDataFrame([(bytearray(d.tobytes()),) for d in docs], "words binary").repartition(5)
    found = contamination.latent_space(coded, [docs[0]], weights, 6)
    rows = np.array([np.bincount(d, minlength=400) for d in docs]) / np.sqrt(80)
    exact = np.linalg.svd(rows, full_matrices=False)[2][:6]
    assert np.linalg.svd(exact @ found)[1].min() > 0.99
