"""Comparison of each delivered file's values with those of the yearly lines.

A column that a supplier shifted, rescaled or left empty parses without complaint
and only shows in the reports.  Here every column of every delivery is held against
the same column of all yearly lines: how much of it is filled, and for numbers how
far apart the two distributions lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedflow.functions.parsing import is_missing_sql, parse_number, quote
from deedflow.operators.quantiles import value_band
from deedflow.schemas import COMMA_DECIMAL_COLUMNS, NUMBER_COLUMNS, RAW_COLUMNS


def filled_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows and filled fields per column, in one pass: ``keys, column_name, lines, filled_lines``."""
    counts = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"), *[F.expr(f"count_if(NOT {is_missing_sql(quote(c))})").alias(c) for c in RAW_COLUMNS]
    )
    return counts.unpivot([*keys, "lines"], RAW_COLUMNS, "column_name", "filled_lines")


def value_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """How often each number occurs per number column, with the value band it lies in."""
    numbers = [F.struct(F.lit(c).alias("column_name"), parse_number(c, c in COMMA_DECIMAL_COLUMNS).alias("value")) for c in NUMBER_COLUMNS]
    stacked = rows.select(*keys, F.inline(F.array(*numbers))).where(F.col("value").isNotNull())
    counts = stacked.groupBy(*keys, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("band", value_band(F.col("value")))


def _running(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``below`` and ``up_to``: the shares of a column's values smaller than each value, and at most it.

    Sums go band by band first, so no task orders all values of a column.
    """
    whole = Window.partitionBy(*keys)
    earlier = whole.orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = counts.groupBy(*keys, "band").agg(F.sum("n").alias("in_band"))
    bands = bands.withColumn("first", F.coalesce(F.sum("in_band").over(earlier), F.lit(0))).withColumn("total", F.sum("in_band").over(whole))
    within = Window.partitionBy(*keys, "band").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    up_to = F.col("first") + F.sum("n").over(within)
    shares = counts.join(bands.drop("in_band"), [*keys, "band"]).withColumn("reached", up_to)
    share = lambda reached: F.try_divide(reached, F.col("total"))  # null where a column has no number at all
    return shares.withColumn("up_to", share(F.col("reached"))).withColumn("below", share(F.col("reached") - F.col("n")))


def largest_gap(delivered: DataFrame, usual: DataFrame) -> DataFrame:
    """Per file and column, the largest difference between the two shares of values that are at most some number.

    Both arguments come from ``value_counts``.  Between two of a file's values its own share
    stands still, so the difference is largest at one of them or just below.  The
    yearly values are counted once; the file's values join them as marks of weight
    zero, which pick up the yearly shares where they fall.
    """
    own = _running(delivered, ["path", "column_name"]).select("path", "column_name", "value", "band", "below", "up_to")
    marks = own.select("column_name", "value", "band").distinct().withColumn("n", F.lit(0).cast("long"))
    merged = usual.select("column_name", "value", "band", "n").unionByName(marks)
    merged = merged.groupBy("column_name", "value", "band").agg(F.sum("n").alias("n"))
    base = _running(merged, ["column_name"]).select("column_name", "value", F.col("below").alias("usual_below"), F.col("up_to").alias("usual_up_to"))
    gap = F.greatest(F.abs(F.col("up_to") - F.col("usual_up_to")), F.abs(F.col("below") - F.col("usual_below")))
    return own.join(base, ["column_name", "value"]).groupBy("path", "column_name").agg(F.max(gap).alias("shift"))


def delivery_drift(delivered: DataFrame, lines: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Every column of every delivered file against the same column of the yearly lines.

    ``delivered`` are parsed lines with their ``path``.  ``filled`` and
    ``usual_filled`` are shares of rows; ``shift`` is the largest gap between the
    two distributions of a number column, from 0 to 1, and null for other columns
    and where one side has no number.  ``drifted`` marks a difference above
    ``tolerance`` and what chance allows a file of that length.
    """
    counted = filled_counts(delivered, ["path"])
    usual = filled_counts(lines, [])  # one row per column
    usual = usual.select("column_name", F.try_divide("filled_lines", "lines").alias("usual_filled"))
    gaps = largest_gap(value_counts(delivered, ["path"]), value_counts(lines, []))
    filled = F.col("filled_lines") / F.col("lines")
    allowed = F.lit(tolerance) + 1 / F.sqrt("lines")
    drifted = F.coalesce(F.greatest(F.abs(filled - F.col("usual_filled")), "shift") > allowed, F.lit(False))
    return (
        counted.join(F.broadcast(usual), "column_name")
        .join(gaps, ["path", "column_name"], "left")
        .select("path", "column_name", "lines", filled.alias("filled"), "usual_filled", "shift", drifted.alias("drifted"))
    )
