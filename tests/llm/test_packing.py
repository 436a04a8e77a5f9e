"""Packing: exact round trip of token ids, ids of the reference tokenizer, odd rows."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from deedflow.llm.packing import MAX_LENGTH, pack, piece_lengths, write_buckets

SCHEMA = "doc_id long, text string, ids string, start string"


def test_every_id_lies_in_one_piece(spark, tmp_path):
    # Made-up texts: empty, repeated, very long, white space only, no white space at all.
    texts = [None, "", "one", "one", "Les ÉTÉS d'hier, it's 42!\n\n  x " * 900, " " * 5000, "ab" * 50_000, "a <|endoftext|> b<|endoftext|>", "\t\r\n 的"]
    rows = [(i, t, "clash", None) for i, t in enumerate(texts)] + [(2, "one", None, None), (None, "one", None, None)]
    sequences = pack(spark.createDataFrame(rows, SCHEMA).repartition(3))
    got = sequences.collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        pieces = sorted((r for r in got if r["doc_id"] == i), key=lambda r: r["start"])[:: 2 if i == 2 else 1]
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in pieces]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r["start"] for r in pieces] == np.cumsum([0, *(r["length"] for r in pieces)])[:-1].tolist()
        assert {r["doc_tokens"] for r in pieces} == {len(ids)}
    assert all(r["length"] & (r["length"] - 1) == 0 and r["length"] <= MAX_LENGTH and r["offset"] == 0 for r in got)
    assert len({r["sequence_id"] for r in got}) == len(got)
    write_buckets(sequences, f"{tmp_path}/packed")
    assert spark.read.parquet(f"{tmp_path}/packed").where("length = 2048").count() == sum(r["length"] == 2048 for r in got)


def test_lengths_and_empty_table(spark):
    assert [piece_lengths(n) for n in (1, 2048, 4097, 7)] == [[1], [2048], [2048, 2048, 1], [4, 2, 1]]
    assert pack(spark.createDataFrame([], SCHEMA)).collect() == []
