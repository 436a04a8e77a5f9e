"""Language identification: held-out accuracy, codewords and odd rows."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from deedflow.llm import language
from deedflow.llm.language import codewords, fit, identify_language


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    held_out = F.col("doc_id") % 3 == 0
    found = identify_language(docs.where(held_out), fit(docs.where(~held_out)))
    right = F.avg((F.col("language.language") == F.col("lang")).cast("int"))
    assert found.where("lang IS NOT NULL AND text IS NOT NULL").agg(right).first()[0] > 0.97


def test_odd_rows(spark):
    # Made-up rows in two languages; the columns "language" and "score" clash with the results' names.
    schema = "text string, lang string, language string, score int"
    rows = [("the house and the tree", "en"), ("das Haus und der Baum", "de")] * 5 + [(None, "en"), ("x y", None), ("", "de")]
    model = fit(spark.createDataFrame([(*r, "x", 1) for r in rows], schema))
    assert model.languages == ["de", "en"]
    texts = ["THE TREE", "der Baum " * 200_000, None, "", "123 !?", "的"]
    found = identify_language(spark.createDataFrame([(t, None, "x", 1) for t in texts], schema), model, name="found")
    got = [(r["found"]["language"], r["found"]["score"]) for r in found.collect()]
    assert [x for x, _ in got] == ["en", "de", "und", "und", "und", got[5][0]]
    assert all(0 <= s <= 1 for _, s in got)
    nothing = fit(spark.createDataFrame([], schema))
    assert nothing.predict("the house") == ("und", 0.0)
    single = fit(spark.createDataFrame([("the house", "en", "", 1)], schema))
    assert single.predict("a tree")[0] == "en"


def test_codewords_keep_their_distance():
    for languages in (2, 4, 7, 30):
        codes = codewords(languages)
        apart = (codes[:, None] != codes[None]).sum(axis=2) + 1000 * np.eye(languages)
        assert apart.min() >= max(1, codes.shape[1] // 4)


def test_copies_count_once_in_a_fit(spark, monkeypatch):
    """Made-up texts: one is repeated 15,000 times, and must neither crowd out the others nor reach the driver again and again."""
    rows = [("the same old story", "en")] * 15_000
    rows += [(f"das Haus Nummer {i} und der Baum", "de") for i in range(700)] + [(f"the house number {i} and its tree", "en") for i in range(700)]
    seen = []
    solve = language._ridge
    monkeypatch.setattr(language, "_ridge", lambda sample, *rest: seen.append(len(sample)) or solve(sample, *rest))
    model = fit(spark.createDataFrame(rows, "text string, lang string"), per_language=100)
    assert 2 * 100 < seen[0] <= 2 * 100 * (1 + len(language.SHORT_WORDS))
    assert [model.predict(t)[0] for t in ("the tree", "der Baum", "the same old story")] == ["en", "de", "en"]
