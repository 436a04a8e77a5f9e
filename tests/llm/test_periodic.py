"""Periodic runs against a search through every period and stretch, on small made-up texts."""

from __future__ import annotations

import hashlib
import random

from deedflow.llm.jobs import digest_periodic_runs
from deedflow.llm.periodic import periodic_runs

SCHEMA = "doc_id long, text string, runs string, period string"


def brute_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every stretch that is a run, by trying each period at each start and dropping longer periods of the same stretch."""
    found = {}
    n = len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                stretch = words[start : start + length]
                smallest = next(p for p in range(1, period + 1) if stretch[p:] == stretch[:-p])
                if smallest == period:
                    found[start, period] = length
            start = end + 1
    return [(start, length, period) for (start, period), length in sorted(found.items())]


def brute_collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def made_up_texts() -> list[str | None]:
    """Loops of random lengths in a small vocabulary, loops side by side, and odd texts."""
    draw = random.Random(5)
    texts: list[str | None] = [None, "", "  \n", "one", "a a a a a", "a a a a a a", "é b é b é b é b", "x " * 3000]
    for _ in range(250):
        words: list[str] = []
        for _ in range(draw.randint(1, 5)):
            root = [draw.choice("abcd") for _ in range(draw.randint(1, 40))]
            words += (root * draw.randint(1, 9))[: draw.randint(1, 250)]
        texts.append(draw.choice([" ", "\t\n"]).join(words))
    return texts


def test_runs_equal_a_search_of_every_stretch(spark):
    texts = made_up_texts()
    rows = [(i, t, "clash", None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {r["doc_id"]: r for r in periodic_runs(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split(None) if " " not in (text or "") else text.split(" ")
        runs = brute_runs(words)
        assert [tuple(r) for r in found[i]["runs"]] == runs, i
        assert found[i]["collapsed"] == brute_collapsed(words, runs), i


def test_digests_repeated_rows_and_empty_table(spark):
    text = "start a b a b a b a b stop stop stop stop stop stop"
    rows = [(1, text, None, None), (1, text, None, None), (None, text, None, None), (2, "plain words", None, None)]
    found = sorted(digest_periodic_runs(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: (r["n_runs"], r["doc_id"] or 0))
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert tuple(found[0]) == (2, 0, None, None, None, None, sha(""), sha("plain words"))
    for row, doc in zip(found[1:], (None, 1, 1), strict=True):
        assert tuple(row) == (doc, 2, 9, 6, 1, 6000, sha("1,8,2\n9,6,1\n"), sha("start a b stop"))
    assert digest_periodic_runs(spark.createDataFrame([], SCHEMA)).collect() == []
