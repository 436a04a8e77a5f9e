"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole search.

A document's fingerprint has 64 bits; bit *i* is 1 if it is set in more than
half of the XXH64 values (seed 42) of the document's word shingles.  Documents
are linked when their fingerprints differ in few bits, and a group is
everything that links reach.

The search never compares all pairs.  The 64 bits are split into partitions,
correlated bits together.  If the thresholds of the partitions of a fingerprint
add up to ``max_distance - partitions + 1``, any fingerprint within
``max_distance`` bits lies within the threshold of at least one partition.  Each
fingerprint gets the thresholds that promise the fewest probes and candidates,
found by dynamic programming over counts estimated from the corpus.  It then
probes an index of (partition, bits) with every value inside its thresholds, and
candidates are verified on all 64 bits.

Equal fingerprints are collapsed before the search, so a group of exact copies
costs as much as one document.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.llm.graph import connected_components
from deedflow.session import materialize

BITS = 64
SEED = 42
BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
BLOCK_BITS = 8  # bits per histogram block when candidate counts are estimated
PROBE_COST = 1.0  # one probe of the index, in candidates
AT_ONCE = 2000  # fingerprints whose probes are made at a time


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a whole text as a signed 64-bit number; 0 if it has no words.

    Words are runs without ASCII white space, with A-Z lower-cased.  A text of
    fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words, shingle_words = [b" ".join(words)], 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    count = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", count)
    in_bytes = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(in_bytes[:, i], minlength=256) @ BYTE_BITS for i in range(8)])
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = 3, name: str = "simhash") -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as a long column ``name``."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return docs.withColumn(name, simhash(F.col(text)))


def _bits(prints: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones per fingerprint, lowest bit first."""
    return np.unpackbits(prints.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _summed(prints: DataFrame, count, shape: tuple[int, int]) -> np.ndarray:
    """Sum of ``count(bits)`` over all fingerprints; the table that reaches the driver has the size of ``shape``."""

    def partial(batches):
        total = np.zeros(shape, "int64")
        for batch in batches:
            total += count(_bits(batch["simhash"].to_numpy()))
        rows, columns = np.indices(shape)
        yield pd.DataFrame({"i": rows.ravel(), "j": columns.ravel(), "n": total.ravel()})

    summed = np.zeros(shape, "int64")
    for row in prints.select("simhash").mapInPandas(partial, "i int, j int, n long").groupBy("i", "j").sum("n").collect():
        summed[row[0], row[1]] = row[2]
    return summed


def correlated_partitions(together: np.ndarray, total: int, partitions: int) -> list[list[int]]:
    """Bits 0 to 63 in equally large partitions, each grown from a free bit by the bits most correlated with it.

    ``together[i, j]`` counts fingerprints with both bits set.
    """
    share = together / max(total, 1)
    ones = np.diag(share)
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-9))
    correlation = np.abs((share - np.outer(ones, ones)) / np.outer(spread, spread))
    free, found = list(range(BITS)), []
    for left in range(partitions, 0, -1):
        size = len(free) // left
        group = [free.pop(0)]
        while len(group) < size:
            group.append(free.pop(int(np.argmax(correlation[np.ix_(free, group)].sum(axis=1)))))
        found.append(sorted(group))
    return found


def within_counts(histogram: np.ndarray, total: int, blocks: list[list[int]], bits: np.ndarray, most: int) -> np.ndarray:
    """Estimated fingerprints within 0..``most`` bits of each given one, in the partition made of ``blocks``.

    ``histogram[b]`` counts the values of block ``b``.  Distances of blocks are
    taken as independent, so their distributions convolve.
    """
    apart = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256))
    near = np.zeros((len(bits), most + 1))
    near[:, 0] = 1
    for b, block in blocks:
        value = bits[:, block] @ (1 << np.arange(len(block)))
        share = np.stack([(histogram[b] * (apart == d)).sum(axis=1) for d in range(most + 1)], axis=1) / max(total, 1)
        own = share[value]
        near = np.stack([(near[:, : d + 1] * own[:, d::-1]).sum(axis=1) for d in range(most + 1)], axis=1)
    return total * near.cumsum(axis=1)


def allocate(costs: np.ndarray, budget: int) -> np.ndarray:
    """Thresholds (-1: no probe) per row and partition that add up to ``budget`` at the lowest cost.

    ``costs[:, p, t]`` is the cost of threshold ``t`` in partition ``p``; -1 is free.
    """
    rows, partitions, levels = costs.shape
    spent = budget + partitions  # thresholds counted from -1 on
    best = np.full((rows, spent + 1), np.inf)
    best[:, 0] = 0
    choice = np.zeros((rows, partitions, spent + 1), int)
    for p in range(partitions):
        options = np.full((rows, spent + 1, levels + 1), np.inf)
        for t in range(min(levels, spent) + 1):
            options[:, t:, t] = best[:, : spent + 1 - t] + (costs[:, p, t - 1][:, None] if t else 0)
        choice[:, p] = options.argmin(axis=2)
        best = options.min(axis=2)
    chosen, left = np.zeros((rows, partitions), int), np.full(rows, spent)
    for p in reversed(range(partitions)):
        chosen[:, p] = choice[np.arange(rows), p, left]
        left -= chosen[:, p]
    return chosen - 1


def near_links(prints: DataFrame, max_distance: int = 3, partitions: int = 2) -> DataFrame:
    """Pairs (``a`` < ``b``) of different fingerprints at most ``max_distance`` bits apart.

    ``prints`` holds each fingerprint once, in the column ``simhash``.
    """
    total = prints.count()
    together = _summed(prints, lambda bits: bits.T.astype("int64") @ bits, (BITS, BITS))
    groups = correlated_partitions(together, total, partitions)
    blocks = [(g, group[i : i + BLOCK_BITS]) for g, group in enumerate(groups) for i in range(0, len(group), BLOCK_BITS)]

    def block_values(bits: np.ndarray) -> np.ndarray:
        values = [bits[:, block] @ (1 << np.arange(len(block))) for _, block in blocks]
        return np.stack([np.bincount(v, minlength=256) for v in values])

    histogram = _summed(prints, block_values, (len(blocks), 256))
    masks = np.array([sum(1 << b for b in group) for group in groups], "uint64").view("int64")
    # Every way to flip 0, 1, .. bits of a partition.
    flips = [
        [
            np.array([sum(1 << b for b in some) for some in combinations(group, t)], "uint64").view("int64")
            for t in range(max_distance + 1)
        ]
        for group in groups
    ]
    probes = np.array([np.cumsum([len(f) for f in flip]) for flip in flips])

    def probe(batches):
        for own in (batch["simhash"].to_numpy()[i : i + AT_ONCE] for batch in batches for i in range(0, len(batch), AT_ONCE)):
            bits = _bits(own)
            near = [
                within_counts(histogram, total, [(b, x) for b, (g, x) in enumerate(blocks) if g == p], bits, max_distance)
                for p in range(len(groups))
            ]
            chosen = allocate(np.stack(near, axis=1) + PROBE_COST * probes, max_distance - len(groups) + 1)
            for p, t in np.argwhere(np.ones((len(groups), max_distance + 1))):
                some = own[chosen[:, p] >= t]
                keys = (some & masks[p])[:, None] ^ flips[p][t]
                yield pd.DataFrame({"part": p, "key": keys.ravel(), "a": np.repeat(some, len(flips[p][t]))})

    index = prints.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(p).cast("long").alias("part"), F.col("simhash").bitwiseAND(F.lit(int(m))).alias("key"))
                    for p, m in enumerate(masks)
                ]
            )
        ),
        F.col("simhash").alias("b"),
    )
    found = prints.select("simhash").mapInPandas(probe, "part long, key long, a long")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return found.join(index, ["part", "key"]).where((F.col("a") < F.col("b")) & close).select("a", "b").distinct()


def near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    partitions: int = 2,
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links reach.  Null and
    wordless texts have fingerprint zero and are linked like any other; rows
    with equal ids keep a row each; a row without an id gets its group's
    smallest id, or null if nobody in the group has one.  Other columns of
    ``docs`` play no part, whatever their names.
    """
    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    own = materialize(with_fingerprint(narrow, "text", shingle_words).select("doc_id", "simhash"), "simhash")
    prints = materialize(own.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    links = near_links(prints, max_distance, partitions)
    linked = connected_components(links).withColumnRenamed("node", "simhash")
    grouped = prints.join(linked, "simhash", "left").withColumn("component", F.coalesce("component", "simhash"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = grouped.join(smallest, "component").select("simhash", "component_id")
    return own.join(of_print, "simhash").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )
