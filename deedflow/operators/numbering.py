"""Global row numbering in a total order, without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no partition makes Spark move every
row into one task.  Here the rows are range-partitioned on the order keys, so
each task holds one contiguous slice of the order; a task numbers its slice
locally, the slice sizes (one row per partition) give each slice its start,
and a broadcast of that tiny table turns local positions into global ones.

Range bounds come from a sample, so two plans over the same rows may cut
slices differently.  The slices are therefore written once (only the key
columns) before sizes and positions are read from them; callers join the
numbers back on their unique key.  The cost is one sort-based shuffle of the
narrow key columns, one narrow write and one join, spread over all tasks
whatever the key distribution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedflow.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition index in the low 33 bits


def number_rows(
    keys: DataFrame, order: list[Column], name: str = "row_number", partitions: int | None = None
) -> DataFrame:
    """``keys`` with ``name`` added: the 1-based position of each row in ``order``.

    Pass only the columns the order and the caller's join need.  ``order``
    must be a total order (ties broken down to a unique key) with null
    placement stated in each sort expression; the numbering then does not
    depend on how the input is partitioned.
    """
    spark = keys.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        keys.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("__position_id", F.monotonically_increasing_id())
    )
    ranged = materialize(ranged, "numbering")
    part = F.shiftright(F.col("__position_id"), _LOCAL_BITS)
    local = F.col("__position_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    sizes = ranged.groupBy(part.alias("__slice")).agg(F.count(F.lit(1)).alias("__slice_rows"))
    # One row per partition, so this window and the broadcast below are bounded by the partition count.
    before = Window.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__slice", F.coalesce(F.sum("__slice_rows").over(before), F.lit(0)).alias("__slice_start"))
    numbered = ranged.join(F.broadcast(starts), part == F.col("__slice"))
    return numbered.withColumn(name, F.col("__slice_start") + local + F.lit(1)).drop(
        "__slice", "__slice_start", "__position_id"
    )
