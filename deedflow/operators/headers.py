"""Recognising the columns of a delivered file by what their values look like.

A file whose header was renamed or reordered can still be loaded when its columns
are known by their values.  Each value is seen in three ways: as itself, as a shape
(digits, capitals, small letters) and as a size of number.  Columns whose
values spread alike over all three belong together.
"""

from __future__ import annotations

import string

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedflow.functions.parsing import clean_text, parse_number, quote
from deedflow.operators.quantiles import value_band
from deedflow.schemas import RAW_COLUMNS
from deedflow.sources.delimited import delivered_lines

BUCKETS = 4096  # distinct values and shapes are hashed to as many, so profiles stay small
BANDS_PER_SIZE = 40  # fine value bands in one size of number; a size spans a fifth
LEAST_LIKENESS = 0.5  # below this likeness a column is not named
LEAST_LEAD = 0.02  # nor if another column or position is as alike but for this much
MATCHES = "path string, position int, column_name string"
CHARACTERS = {"9": string.digits, "A": string.ascii_uppercase, "a": string.ascii_lowercase}  # by what stands for them in a shape


def counted_values(lines: DataFrame, columns: list[str]) -> DataFrame:
    """How often each value stands in a column: ``column_name, value, n``, with one row or more per value.

    Values are counted per batch of lines, in the task that reads them, so most of
    them need not be looked at one by one and none is shuffled.
    """

    def count(batches):
        for batch in batches:
            for name, column in zip(columns, batch.columns, strict=True):
                values, n = column.value_counts().flatten()
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(values), pa.string()), values, n], ["column_name", "value", "n"])

    texts = lines.select(*[F.col(quote(c)).cast("string") for c in columns])
    return texts.mapInArrow(count, "column_name string, value string, n long")


def views(value: Column) -> Column:
    """The traits of a field's text: one per way of looking at it."""
    shape = F.translate(value, "".join(CHARACTERS.values()), "".join(k * len(v) for k, v in CHARACTERS.items()))
    accented = F.regexp_replace(F.regexp_replace(shape, r"\p{Lu}", "A"), r"\p{Ll}", "a")
    shape = F.when(F.octet_length(value) > F.char_length(value), accented).otherwise(shape)
    size = F.floor(value_band(parse_number(value)) / BANDS_PER_SIZE)
    bucket = lambda text: F.pmod(F.xxhash64(text), F.lit(BUCKETS)).cast("int")
    return F.array(bucket(value), BUCKETS + bucket(shape), F.coalesce(2 * BUCKETS + size.cast("int"), F.lit(-1)))


def profiles(fields: DataFrame, keys: list[str]) -> DataFrame:
    """How a column's values spread over traits: ``keys, view, trait, share, filled`` from ``keys, value, n``."""
    present = fields.where(F.col("value").isNotNull())
    traits = present.select(*keys, "n", F.posexplode(views(F.col("value"))).alias("view", "trait"))
    counts = traits.groupBy(*keys, "view", "trait").agg(F.sum("n").alias("n"))
    column = Window.partitionBy(*keys)  # as many rows as there are traits at most
    filled = F.sum(F.when(F.col("view") == 0, F.col("n"))).over(column)
    return counts.withColumn("filled", filled).withColumn("share", F.col("n") / F.col("filled"))


def likeness(delivered: DataFrame, usual: DataFrame) -> DataFrame:
    """Overlap of two columns' spreads from 0 to 1, the mean over all views: ``path, position, column_name, alike``."""
    named = usual.select("column_name", "view", "trait", F.col("share").alias("usual_share"))
    common = delivered.join(named, ["view", "trait"]).groupBy("path", "position", "column_name")
    return common.agg((F.sum(F.least("share", "usual_share")) / 3).alias("alike"))


def assign(pairs: pd.DataFrame) -> pd.DataFrame:
    """Names one file's positions, surest first; each name once, and none where two choices are nearly as good."""
    left = pairs.pivot_table(index="position", columns="column_name", values="alike", fill_value=0.0)
    named = []
    while left.size and left.to_numpy().max() >= LEAST_LIKENESS:
        position, name = left.stack().idxmax()
        rivals = max([0.0, *left.loc[position].drop(name), *left[name].drop(position)])
        if left.loc[position, name] - rivals >= LEAST_LEAD:
            named.append((pairs["path"].iloc[0], position, name))
            left = left.drop(index=position, columns=name)
        else:
            left = left.drop(index=position)
    return pd.DataFrame(named, columns=["path", "position", "column_name"])


def match_unknown_headers(raw_text: DataFrame, listing: DataFrame, lines: DataFrame) -> DataFrame:
    """The column that each position of a delivered file's lines belongs to, whatever its header says.

    ``filled`` counts the position's values; ``column_name`` is null where the
    values are alike in no column of the yearly lines, or in several.
    """
    split = delivered_lines(raw_text, listing).where("well_formed AND field_count <= header_count")
    positions = F.sequence(F.lit(1), F.col("header_count"))
    fields = split.select("path", F.explode(positions).alias("position"), "fields")
    fields = fields.select("path", "position", clean_text(F.try_element_at("fields", F.col("position"))).alias("value"))
    fields = fields.groupBy("path", "position", "value").agg(F.count(F.lit(1)).alias("n"))
    filled = fields.groupBy("path", "position").agg(F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("filled"))
    values = counted_values(lines, RAW_COLUMNS).withColumn("value", clean_text("value"))
    usual = profiles(values, ["column_name"])
    pairs = likeness(profiles(fields, ["path", "position"]), usual)
    matches = pairs.groupBy("path").applyInPandas(assign, MATCHES)  # at most all positions by all columns of a file
    return filled.join(matches, ["path", "position"], "left").select("path", "position", "column_name", "filled")
