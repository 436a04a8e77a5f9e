"""Periodic runs: stretches of words that repeat with a fixed period, and texts without the repeats.

A document is laid out in overlapping tiles, one set of tiles for each octave of
periods (1, 2 to 3, 4 to 7 and so on), whose size grows with the period.  Each tile
is solved by itself: Z-functions forward and backward from the tile's boundary
word tell how far every period of the octave reaches.  The fragments found are
then shuffled by document and period and stitched into whole runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedflow.session import materialize

LEAST_LENGTH = 6  # words in a run
LEAST_PERIODS = 4  # times that its period fits into a run
AT_ONCE = 200  # documents searched together
FRAGMENTS = "array<struct<period: long, first: long, last: long>>"
RUNS = "array<struct<start: long, length: long, period: long>>"


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, as UTF-8; null has none."""
    return (text or "").encode().split()


def z_function(items: list[int]) -> list[int]:
    """For each position, how many items from there on equal those from the beginning."""
    n = len(items)
    z = [n] + [0] * (n - 1)
    left = right = 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and items[k] == items[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def solve_tile(codes: list[int], boundary: int, octave: int) -> list[tuple[int, int, int]]:
    """Fragments ``(period, first, last)`` around the boundary, for periods from ``octave`` to below twice that.

    Words ``first`` to ``last`` (exclusive) equal the words one period later.
    The tile reaches two octaves back and three ahead, so the fragments of
    neighbouring tiles overlap.  A period that only repeats a shorter one is left out.
    """
    back = codes[max(0, boundary - 2 * octave) : boundary]
    ahead = codes[boundary : boundary + 5 * octave]
    z = z_function(ahead)
    turned = z_function(back[::-1] + [-1] + ahead[: 2 * octave][::-1] + back[::-1])
    found = []
    root = 1  # the smallest period of the first `period` words ahead
    for period in range(1, min(2 * octave, len(ahead))):
        while root < period and root + z[root] < period:
            root += 1
        if period < octave or z[period] < octave or (root < period and period % root == 0):
            continue
        # Reversed, the words before boundary + period begin where `ahead` has that many left.
        behind = turned[len(back) + 1 + min(2 * octave, len(ahead)) - period]
        first, last = boundary - min(behind, len(back)), boundary + min(z[period], 3 * octave)
        if last - first >= 3 * octave:  # every tile of a run sees as much of it
            found.append((period, first, last))
    return found


def alive_tiles(hashes: np.ndarray, octave: int) -> np.ndarray:
    """Boundaries, two octaves apart, from which a block of ``octave`` words recurs one period later."""
    starts = np.arange(0, len(hashes) - octave, 2 * octave)
    alive = np.zeros(len(starts), bool)
    whole = int(np.searchsorted(starts, len(hashes) - 2 * octave, "right"))
    if whole:  # tiles that have every period of the octave ahead
        later = np.lib.stride_tricks.sliding_window_view(hashes[octave:], octave)[:: 2 * octave][:whole]
        alive[:whole] = (later == hashes[starts[:whole], None]).any(1)
    for i in range(whole, len(starts)):
        alive[i] = (hashes[starts[i] + octave :] == hashes[starts[i]]).any()
    return starts[alive]


def find_fragments(codes: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """Fragments of every run among words given as numbers, tile by tile; no run is longer than ``longest`` words.

    Every run holds a boundary that is followed by an octave of words repeated
    one period later.  Hashes of blocks, whose length doubles with the octave,
    pick the tiles where that can be so.
    """
    found = []
    numbers: list[int] = codes.tolist()
    hashes = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)
    octave = 1
    while longest >= max(LEAST_LENGTH, LEAST_PERIODS * octave):
        for boundary in alive_tiles(hashes, octave).tolist():
            found += solve_tile(numbers, boundary, octave)
        mixed = hashes[:-octave] * np.uint64(0xBF58476D1CE4E5B9) + hashes[octave:]
        hashes = mixed ^ (mixed >> np.uint64(29))
        octave *= 2
    return found


def fragments_of(texts: list[str | None]) -> list[list[dict]]:
    """Each text's fragments.  The texts are searched end to end; a number of its own between two of them stops every run."""
    seen: dict[bytes, int] = {}
    codes: list[int] = []
    starts = []
    for i, text in enumerate(texts):
        starts.append(len(codes))
        codes += [seen.setdefault(w, len(seen)) for w in words_of(text)]
        codes.append(-2 - i)
    found: list[list[dict]] = [[] for _ in texts]
    if codes:
        fragments = find_fragments(np.array(codes, np.int64), int(np.diff([*starts, len(codes)]).max()))
        owners = np.searchsorted(starts, [first for _, first, _ in fragments], "right") - 1
        for (period, first, last), i in zip(fragments, owners.tolist(), strict=True):
            found[i].append({"period": period, "first": first - starts[i], "last": last - starts[i]})
    return found


def _scan(batches):
    """Adds each document's fragments."""
    kind = pa.list_(pa.struct([("period", pa.int64()), ("first", pa.int64()), ("last", pa.int64())]))
    for batch in (b.slice(i, AT_ONCE) for b in batches for i in range(0, b.num_rows, AT_ONCE)):
        fragments = pa.array(fragments_of(batch["text"].to_pylist()), kind)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text"], fragments], ["doc_id", "text", "fragments"])


def stitch(fragments: DataFrame, keys: list[str]) -> DataFrame:
    """Whole runs (``start``, ``length``, ``period``) from fragments that touch, per document and period."""
    before = Window.partitionBy(*keys, "period").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(*keys, "period").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, 0)
    apart = F.coalesce(F.col("first") > F.max("last").over(before), F.lit(True)).cast("int")
    runs = (
        fragments.withColumn("apart", apart)
        .withColumn("run", F.sum("apart").over(so_far))
        .groupBy(*keys, "period", "run")
        .agg(F.min("first").alias("start"), (F.max("last") - F.min("first") + F.col("period")).alias("length"))
    )
    return runs.where(F.col("length") >= F.greatest(F.lit(LEAST_LENGTH), LEAST_PERIODS * F.col("period"))).drop("run")


def collapse(words: list[bytes], runs: list[dict]) -> str:
    """The words joined by spaces, without those that repeat a run's first period."""
    depth = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        depth[run["start"] + run["period"]] += 1
        depth[run["start"] + run["length"]] -= 1
    kept = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
    return b" ".join([words[i] for i in kept.tolist()]).decode()


def _collapsed(batches):
    """Replaces each text by its words without the repeats of its runs."""
    for batch in (b.slice(i, AT_ONCE) for b in batches for i in range(0, b.num_rows, AT_ONCE)):
        texts = [collapse(words_of(t.as_py()), r.as_py() or []) for t, r in zip(batch["text"], batch["runs"], strict=True)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["runs"], pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's periodic runs and its text without the repeats: ``doc_id, runs, collapsed``.

    A run is a stretch of words with a smallest period, at least six words and
    four periods long, that no neighbouring word extends.  ``runs`` lists them by
    start and period; word numbers begin at 0.  ``collapsed`` joins by single spaces
    the words that lie in no run behind its first period.  A null or empty text has
    no runs and an empty ``collapsed``; repeated rows each give a row; other columns
    are left out.

    Only documents with fragments are written to the shared checkpoint folder and
    shuffled; all others pass straight through.
    """
    narrow = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    scanned = narrow.mapInArrow(_scan, f"doc_id long, text string, fragments {FRAGMENTS}")
    suspects = materialize(
        scanned.where(F.size("fragments") > 0).withColumn("row", F.monotonically_increasing_id()), "periodic"
    )
    runs = stitch(suspects.select("row", F.inline("fragments")), ["row"])
    listed = runs.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("found"))
    ordered = F.transform("found", lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period")))
    with_runs = suspects.select("row", "doc_id", "text").join(listed, "row", "left").select("doc_id", "text", ordered.alias("runs"))
    without = scanned.where(F.size("fragments") == 0).select("doc_id", "text", F.lit(None).cast(RUNS).alias("runs"))
    collapsed = with_runs.unionByName(without).mapInArrow(_collapsed, f"doc_id long, runs {RUNS}, collapsed string")
    return collapsed.withColumn("runs", F.coalesce("runs", F.array().cast(RUNS)))
