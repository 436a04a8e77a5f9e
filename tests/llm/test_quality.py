"""Quality measures against a plain version, and verdicts on made-up documents."""

from __future__ import annotations

import random
import re

from deedflow.llm.quality import clean_lines

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _plain(text: str | None) -> list[int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]


def test_measures_equal_a_plain_version(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice(["a", "b", "é", "🙂", " ", "  ", "\n", "\t", "\x0b", "#", "\xa0"]) for _ in range(n)) for n in (0, 1, 5, 30, 90, 300) * 5]
    texts += [None, "", "\n\n", "a b", "a b c", "a b c a b c", "a a a a a", " lead", "x" * 100_000]
    df = spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(texts)], "doc_id int, text string, quality string, n_words int")
    got = {r["doc_id"]: r for r in clean_lines(df).collect()}
    for i, text in enumerate(texts):
        assert [got[i]["quality"][m] for m in MEASURES] == _plain(text), repr(text)
        assert got[i]["text"] == text and got[i]["n_words"] == 0
    assert clean_lines(df.limit(0)).collect() == []


def test_verdicts(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n)) + "."
    clean = "\n".join(prose(20) for _ in range(6))
    texts = {
        "clean": clean,
        "short": prose(20),
        "one bad line": clean + "\nHome | News | Sport | Weather | Contact",
        "phrases inside words": "\n".join(f"The catalog includes a map of region {prose(9)}" for _ in range(6)),
        "open end": clean.replace("\n", " ")[:-1] + " ...",
        "menu": " | ".join(prose(1) for _ in range(80)),
        "symbols": re.sub(" ", "### ", clean),
        "repeated": prose(12) * 9,
    }
    got = {r["name"]: r["quality"] for r in clean_lines(spark.createDataFrame(list(texts.items()), "name string, text string")).collect()}
    assert {n for n, q in got.items() if q["kept"]} == {"clean", "one bad line", "phrases inside words", "open end"}
    assert {n for n, q in got.items() if q["base_failed"]} == {"short", "repeated"}
    assert got["one bad line"]["clean_text"] == clean
