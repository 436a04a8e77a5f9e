"""Near-duplicate groups against a brute-force version on small tables."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from deedflow.llm.graph import connected_components
from deedflow.llm.simhash import allocate, near_duplicate_groups, near_links

SCHEMA = "doc_id long, text string, simhash string, component int"


def _plain_fingerprint(text: str | None, size: int = 3) -> int:
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\x0b", " ").split(" ") if w]
    grams = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64(g.encode(), seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_brute_force(spark):
    # Made-up words; copies with one or two words changed, exact copies, odd rows.
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["red", "blue", "Tree", "é", "sea", "hill", "x1"]) for _ in range(300)) for _ in range(6)]
    for text in list(texts):
        for changes in (0, 1, 1, 2):
            words = text.split(" ")
            for _ in range(changes):
                words[rng.randrange(len(words))] = "CHANGED"
            texts.append(" ".join(words))
    texts += [None, "", "  ", "one", "One", "two words", "é\x0btwo", "a" * 200_000]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(3, texts[3], "clash", 1)]
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    prints = {i: _plain_fingerprint(t) for i, t in enumerate(texts)}
    lowest = dict(zip(prints, prints, strict=True))
    for _ in prints:
        for i in prints:
            lowest[i] = min(lowest[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    assert sorted(map(tuple, got)) == sorted((r[0], f"{prints[r[0]]:016x}", lowest[r[0]]) for r in rows)
    assert len(set(lowest.values())) < len(texts) - 10


@pytest.mark.parametrize("partitions", [1, 2, 3, 4])
def test_search_finds_every_link(spark, partitions):
    rng = np.random.default_rng(5)
    prints = rng.integers(-(2**63), 2**63, 40)
    near = [int(np.int64(p) ^ np.int64(sum(1 << int(b) for b in rng.choice(62, d, False)))) for p in prints for d in (1, 2, 3, 4)]
    every = sorted({*map(int, prints), *near})
    got = near_links(spark.createDataFrame([(x,) for x in every], "simhash long"), 3, partitions).collect()
    apart = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count()
    assert sorted(map(tuple, got)) == [(a, b) for a in every for b in every if a < b and apart(a, b) <= 3]


def test_thresholds_add_up_and_cost_least():
    costs = np.random.default_rng(1).random((50, 3, 4)).cumsum(axis=2)
    chosen = allocate(costs, 1)
    assert (chosen.sum(axis=1) == 1).all()
    cost = lambda row, ts: sum(costs[row, p, t] for p, t in enumerate(ts) if t >= 0)
    options = [(a, b, 1 - a - b) for a in range(-1, 4) for b in range(-1, 4) if -1 <= 1 - a - b <= 3]
    assert all(cost(r, chosen[r]) == pytest.approx(min(cost(r, o) for o in options)) for r in range(50))


def test_empty_table_and_missing_ids(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, "a b c", None, None), (7, "a b c", None, None), (None, "d e f", None, None)]
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"] or -1, r["component_id"] or -1) for r in got) == [(-1, -1), (-1, 7), (7, 7)]


def test_components_of_a_long_chain(spark):
    chain = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    extra = spark.createDataFrame([(100, 101), (101, 100), (5, 5)], "a long, b long")
    got = dict(map(tuple, connected_components(chain.union(extra)).collect()))
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}
