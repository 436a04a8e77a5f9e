"""Token totals follow deliveries, count each once and survive a crash between write and commit."""

from __future__ import annotations

import pytest

from deedflow.llm.token_counts import LAYER, TokenTotals, count_tokens, deltas

CHANGES = "source string, lang string, tokenizer string, kind string, tokens long, old_tokens long, extra int"


def _totals(totals):
    return sorted((tuple(r) for r in totals.read().collect()), key=str)


def test_batches_count_once(spark, warehouse):
    batch = lambda *rows: spark.createDataFrame([(*r, 1) for r in rows], CHANGES)
    first = batch(("a", "en", "t", "insert", 10, None), ("a", "en", "t", "insert", 5, None), (None, None, "t", "insert", None, None), ("b", "en", "t", "insert", 3, None))
    second = batch(("a", "en", "t", "revise", 7, 10), ("b", "en", "t", "delete", 3, None), ("a", "en", "t", "insert", 1, None))
    totals = TokenTotals(spark, "counts", warehouse)
    assert _totals(totals) == []
    assert totals.commit("1", first) and not totals.commit("1", first)
    totals.store.write(deltas(second), LAYER, "counts", version="crashed")  # written, never committed
    assert _totals(totals) == [("a", "en", "t", 2, 15), ("b", "en", "t", 1, 3), (None, None, "t", 1, 0)]
    assert totals.commit("2", second) and not TokenTotals(spark, "counts", warehouse).commit("2", second)
    assert _totals(totals) == [("a", "en", "t", 3, 13), (None, None, "t", 1, 0)]
    assert totals.commit("3", first.limit(0))
    with pytest.raises(Exception, match="unknown kind"):
        totals.commit("4", batch(("a", "en", "t", "replace", 7, 10)))
    assert len(_totals(totals)) == 2


def test_counts(spark):
    rows = [(1, "s", "en", "one two", 0), (1, "s", "en", "one two", 0), (2, None, None, None, 0), (3, "s", "de", "", 0), (4, "s", "de", "a " * 100_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string, tokens int")
    got = count_tokens(docs, tokenizers=("byte_bpe_50k",)).collect()
    assert sorted((r["doc_id"], r["tokens"]) for r in got) == [(1, 2), (1, 2), (2, 0), (3, 0), (4, 100_001)]
    assert count_tokens(docs.limit(0)).collect() == []
