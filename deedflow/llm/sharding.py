"""Sharding by a k-d tree: parts of near equal bytes that each hold alike documents.

The documents' metadata spans a space with one dimension per column.  The tree
starts with all documents and halves each node along the dimension in which its
documents lie widest apart, at the weighted median of their bytes, until every leaf
has its share.  Only narrow rows without texts are moved, medians are found from
histograms, and what reaches the driver is one row per node.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deedflow.operators.numbering import number_rows
from deedflow.session import materialize

DIMENSIONS = ("source", "lang")  # no length: shards of mixed lengths come out more equal
ROW_OVERHEAD = 8  # bytes a document takes in a shard besides its text
DIGIT = 16  # bits found in each pass of a median search; a sort key has three times as many
PLACES = (1 << DIGIT) - 2
EXCHANGES = 3  # documents that may change sides after a cut


def coordinate(value: Column, kind: T.DataType) -> Column:
    """A number that orders values as they do: of text, its first six bytes."""
    if isinstance(kind, T.StringType):
        head = F.rpad(F.hex(F.substring(value.cast("binary"), 1, 6)), 12, "0")
        return F.conv(head, 16, 10).cast("double")
    return value.cast("double")


def small_table(spark: SparkSession, rows: list[tuple], columns: str) -> DataFrame:
    """A few rows as a table for broadcast, made by the plan itself from one literal."""
    names = [c.split()[0] for c in columns.split(", ")]
    literal = F.lit(json.dumps([dict(zip(names, row, strict=True)) for row in rows]))
    return F.broadcast(spark.range(1).select(F.inline(F.from_json(literal, f"array<struct<{columns}>>"))))


def _place_on_scales(rows: DataFrame, n: int) -> DataFrame:
    """Coordinates as whole places on scales of one length, so widths compare across dimensions; nulls lie at 0."""
    at = [F.col("coordinates")[i] for i in range(n)]
    bounds = rows.agg(*[f(c).alias(f"{side}{i}") for i, c in enumerate(at) for side, f in (("low", F.min), ("high", F.max))]).first()
    places = []
    for i, c in enumerate(at):
        low, high = bounds[f"low{i}"] or 0.0, bounds[f"high{i}"] or 0.0
        places.append(F.coalesce(1 + F.floor((c - low) * (PLACES / ((high - low) or 1.0))), F.lit(0)).cast("long"))
    return rows.withColumn("places", F.array(*places)).drop("coordinates")


def _medians(keyed: DataFrame, goals: dict[int, float]) -> dict[int, tuple[int, float]]:
    """Per node, the sort key from which on rows go right, so that the bytes before it come nearest to the goal; and by how much they exceed it.

    Each pass adds up bytes by the next digit of the key, among rows that share
    the digits found so far; a node has at most 65,536 sums in a pass.
    """
    spark = keyed.sparkSession
    found = {node: (0, 0) for node in goals}  # the key's digits so far, and the bytes before them
    for shift in (2 * DIGIT, DIGIT, 0):
        rows = [(node, digits, before, goals[node]) for node, (digits, before) in found.items()]
        state = small_table(spark, rows, "node long, digits long, before long, goal double")
        inside = keyed.join(state, "node").where(F.shiftright("key", shift + DIGIT) == F.col("digits"))
        digit = F.shiftright("key", shift).bitwiseAND(F.lit((1 << DIGIT) - 1))
        sums = inside.groupBy("node", "digits", "before", "goal", digit.alias("digit")).agg(F.sum("size").alias("bytes"))
        up_to = Window.partitionBy("node").orderBy("digit").rowsBetween(Window.unboundedPreceding, 0)
        reached = sums.withColumn("reached", F.col("before") + F.sum("bytes").over(up_to))
        crossing = reached.where("reached >= goal").groupBy("node").agg(F.min_by(F.struct("digits", "digit", "reached", "bytes"), "digit").alias("at"))
        at = {r["node"]: r["at"] for r in crossing.collect()}  # one row per node
        found = {node: (a["digits"] << DIGIT | a["digit"], a["reached"] - a["bytes"]) for node, a in at.items()}
    # The last digit leaves one document, which goes to the side where it misses the goal by less.
    cuts = {}
    for node, (key, before) in found.items():
        over, short = at[node]["reached"] - goals[node], goals[node] - before
        cuts[node] = (key + 1, over) if over < short else (key, -short)
    return cuts


def _even_out(sides: DataFrame, misses: dict[int, float]) -> DataFrame:
    """Lets single rows change sides: each time the one whose size comes nearest to what its side has too much."""
    spark = sides.sparkSession
    for _ in range(EXCHANGES):
        excess = small_table(spark, [(n, abs(m), m < 0) for n, m in misses.items()], "node long, excess double, heavy boolean")
        gap = F.abs(F.col("size") - F.col("excess"))
        heavier = sides.join(excess, "node").where((F.col("right") == F.col("heavy")) & (gap < F.col("excess"))).groupBy("node")
        found = heavier.agg(F.min_by(F.struct("row", "size"), F.struct(gap, "row")).alias("best")).collect()  # one row per node
        if not found:
            break
        for r in found:
            misses[r["node"]] += r["best"]["size"] * (1 if misses[r["node"]] < 0 else -1)
        changes = small_table(spark, [(r["best"]["row"], True) for r in found], "row long, changes boolean")
        turned = F.col("right") != F.coalesce("changes", F.lit(False))
        sides = sides.join(changes, "row", "left").withColumn("right", turned).drop("changes")
    return sides


def _split(rows: DataFrame, leaves: dict[int, int], n: int) -> tuple[DataFrame, dict[int, int]]:
    """Halves every node that has several leaves left; a node is named after the first shard it covers."""
    at = [F.col("places")[i] for i in range(n)]
    widths = [(F.max(c) - F.min(c)).alias(f"width{i}") for i, c in enumerate(at)]
    open_nodes = [node for node, k in leaves.items() if k > 1]
    nodes = rows.where(F.col("node").isin(open_nodes)).groupBy("node").agg(F.sum("size").alias("bytes"), *widths).collect()
    if not nodes:
        return rows, {node: 1 for node in leaves}
    spark = rows.sparkSession
    widest = {r["node"]: max(range(n), key=lambda i, r=r: r[f"width{i}"]) for r in nodes}
    goals = {r["node"]: r["bytes"] * (leaves[r["node"]] // 2) / leaves[r["node"]] for r in nodes}
    chosen = small_table(spark, list(widest.items()), "node long, dimension int")
    key = F.shiftleft(F.get("places", F.col("dimension")), 2 * DIGIT).bitwiseOR(F.col("mixed"))
    cuts = _medians(rows.join(chosen, "node").select("node", "size", key.alias("key")), goals)
    splits = [(node, widest[node], cut, node + leaves[node] // 2) for node, (cut, _) in cuts.items()]
    split = small_table(spark, splits, "node long, dimension int, cut long, right_node long")
    sides = rows.join(split, "node", "left").withColumn("right", F.coalesce(key >= F.col("cut"), F.lit(False)))
    sides = _even_out(sides, {node: miss for node, (_, miss) in cuts.items()})
    moved = sides.withColumn("node", F.when(F.col("right"), F.col("right_node")).otherwise(F.col("node")))
    halves = {node: k for node, k in leaves.items() if node not in cuts}
    for node in cuts:
        halves |= {node: leaves[node] // 2, node + leaves[node] // 2: leaves[node] - leaves[node] // 2}
    return materialize(moved.select(rows.columns), "shards"), halves


def shard_documents(
    docs: DataFrame,
    shards: int | None = None,
    target_bytes: int = 1 << 30,
    dimensions: Sequence[str] = DIMENSIONS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Each document's place: ``doc_id, size, text_crc32, shard, slot``.

    There are as many shards as ``target_bytes`` asks for, or ``shards`` of them,
    of near equal bytes: a cut misses its goal by half a document at most, and
    up to three documents then change sides to make up for it.  ``size``
    is the text's length in UTF-8 and eight bytes; a null text is empty.  Slots
    number each shard's documents from 0.  Null metadata is a value of its own,
    documents with the same metadata are dealt evenly, and repeated rows each get
    a slot.  Other columns are left out; an empty table gives no rows.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    size = (F.octet_length(body) + ROW_OVERHEAD).cast("long")
    coordinates = [coordinate(F.col(d), docs.schema[d].dataType) for d in dimensions]
    narrow = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        size.alias("size"),
        F.crc32(body).alias("text_crc32"),
        F.array(*coordinates).alias("coordinates"),
        F.monotonically_increasing_id().alias("row"),
        F.lit(0).cast("long").alias("node"),
    )
    rows = materialize(narrow, "shards")
    total = rows.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, -(-total // target_bytes))
    n = len(coordinates)
    # Rows at one place of a dimension are ordered by a hash, which spreads them evenly over both sides of a cut.
    mixed = F.xxhash64("row").bitwiseAND(F.lit((1 << 2 * DIGIT) - 1))
    rows = _place_on_scales(rows.withColumn("mixed", mixed), n)
    leaves = {0: shards}
    while max(leaves.values()) > 1:
        rows, leaves = _split(rows, leaves, n)
    order = [F.col("node").asc(), F.col("mixed").asc(), F.col("row").asc()]
    numbered = materialize(number_rows(rows.select("doc_id", "size", "text_crc32", "node", "mixed", "row"), order, "position"), "shards")
    starts = numbered.groupBy(F.col("node").alias("shard")).agg(F.min("position").alias("start"))
    placed = numbered.join(F.broadcast(starts), F.col("node") == F.col("shard"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), (F.col("position") - F.col("start")).alias("slot")
    )


def write_shards(docs: DataFrame, places: DataFrame, path: str, doc_id: str = "doc_id") -> None:
    """Write documents with distinct ids to a new folder with one subfolder per shard, in the order of their slots."""
    placed = docs.join(places.select(F.col("doc_id").alias(doc_id), "shard", "slot"), doc_id)
    ordered = placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.drop("slot").write.mode("errorifexists").partitionBy("shard").parquet(path)
