"""Sharding: near equal bytes, gapless slots, alike documents together, odd rows."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from deedflow.llm.sharding import shard_documents, write_shards

SCHEMA = "doc_id long, text string, lang string, source string, shard string, node string"


def made_up_documents(n: int) -> list[tuple]:
    """A third from one source with one text, the rest of very uneven lengths; some metadata is null."""
    draw = random.Random(3)
    rows = []
    for i in range(n):
        text = "copy " * 20 if i % 3 == 0 else "é" * int(draw.paretovariate(1.2) * 30 % 2000)
        lang = draw.choice(["de", "en", "fr", None])
        rows.append((i, None if i % 97 == 1 else text, lang, "hot" if i % 3 == 0 else f"site{i % 7}", "clash", None))
    return rows


def test_shards_hold_equal_bytes_and_every_document(spark, tmp_path):
    rows = made_up_documents(3000)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = shard_documents(docs, shards=11)
    places = found.collect()
    assert sorted(r["doc_id"] for r in places) == list(range(3000))
    shards = defaultdict(list)
    for r in places:
        body = (rows[r["doc_id"]][1] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(body) + 8, zlib.crc32(body))
        shards[r["shard"]].append(r)
    assert sorted(shards) == list(range(11))
    sizes = [sum(r["size"] for r in s) for s in shards.values()]
    assert max(sizes) - min(sizes) <= 0.01 * sum(sizes) / len(sizes)
    assert all(sorted(r["slot"] for r in s) == list(range(len(s))) for s in shards.values())
    # A shard spans fewer languages than a random tenth of the documents, which would have all four.
    spread = [len({rows[r["doc_id"]][2] for r in s}) for s in shards.values()]
    assert sum(spread) / len(spread) < 3
    write_shards(docs.drop("shard"), found, f"{tmp_path}/shards")
    written = spark.read.parquet(f"{tmp_path}/shards").groupBy("shard").count().collect()
    assert {r["shard"]: r["count"] for r in written} == {k: len(s) for k, s in shards.items()}


def test_target_bytes_and_odd_tables(spark):
    same = [(1, "a" * 92, None, None, None, None)] * 40  # one repeated row, 100 bytes with its overhead
    found = shard_documents(spark.createDataFrame(same, SCHEMA), target_bytes=1000).collect()
    assert sorted((r["shard"], r["slot"]) for r in found) == [(s, i) for s in range(4) for i in range(10)]
    few = shard_documents(spark.createDataFrame([(None, None, None, None, None, None)], SCHEMA), shards=24).collect()
    assert [(r["doc_id"], r["size"], r["slot"]) for r in few] == [(None, 8, 0)]
    assert shard_documents(spark.createDataFrame([], SCHEMA), shards=24).collect() == []
