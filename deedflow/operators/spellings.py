"""Misspelt municipality names, matched to the name that was probably meant.

A typing error splits a municipality's sales over two names.  Names of one department
that differ by at most two letters are found without comparing all of them: cut a
name into three parts, and two edits leave at least one part whole, so the other name
holds that part near the same place.  Parts become join keys, and only names that
share one are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedflow.functions.parsing import clean_text

EDITS = 2


def _part_start(i: Column, length: Column, edits: int) -> Column:
    """Where the part number ``i`` begins in a name of this length (from 0); the next part's start ends it."""
    return F.floor(i * length / (edits + 1)).cast("int")


def _parts(name: Column, edits: int) -> Column:
    """The name's own parts, with the length of the whole."""
    length = F.length(name)
    start = lambda i: _part_start(i, length, edits)
    piece = lambda i: F.struct(length.alias("length"), i.alias("part"), name.substr(start(i) + 1, start(i + 1) - start(i)).alias("text"))
    return F.transform(F.sequence(F.lit(0), F.lit(edits)), piece)


def _places(name: Column, edits: int) -> Column:
    """Every text that could be a part of a name within ``edits`` of this one."""
    lengths = F.sequence(F.greatest(F.length(name) - edits, F.lit(1)), F.length(name) + edits)

    def pieces(length: Column, i: Column) -> Column:
        start, end = _part_start(i, length, edits), _part_start(i + 1, length, edits)
        shifts = F.sequence(F.greatest(start - edits, F.lit(0)), start + edits)
        return F.transform(shifts, lambda at: F.struct(length.alias("length"), i.alias("part"), name.substr(at + 1, end - start).alias("text")))

    parts = F.sequence(F.lit(0), F.lit(edits))
    return F.array_distinct(F.flatten(F.transform(lengths, lambda length: F.flatten(F.transform(parts, lambda i: pieces(length, i))))))


def similar_names(names: DataFrame, edits: int = EDITS) -> DataFrame:
    """Pairs of different names of one department at most ``edits`` apart: ``code_departement, commune, other, distance``.

    ``names`` has one row per department and name; each pair comes in both orders.
    """
    known = names.select("code_departement", F.explode(_parts(F.col("commune"), edits)).alias("key"), F.col("commune").alias("other"))
    asked = names.select("code_departement", "commune", F.explode(_places(F.col("commune"), edits)).alias("key"))
    pairs = asked.join(known, ["code_departement", "key"]).where("commune <> other").select("code_departement", "commune", "other").distinct()
    distance = F.levenshtein("commune", "other", edits)  # -1 beyond that
    return pairs.withColumn("distance", distance).where("distance >= 0")


def match_commune_spellings(lines: DataFrame, edits: int = EDITS, times: int = 10) -> DataFrame:
    """Rare names with the frequent name of the same department that they probably misspell.

    One row per rare name: the nearest name at least ``times`` as frequent, the
    more frequent one if two are as near.  ``same_code`` tells whether both names
    occur with the same municipality code, which makes an error all but certain.
    Missing names and departments match nothing.
    """
    cleaned = lines.select(*[clean_text(c).alias(c) for c in ("code_departement", "commune", "code_commune")])
    names = cleaned.where("code_departement IS NOT NULL AND commune IS NOT NULL").groupBy("code_departement", "commune")
    names = names.agg(F.count(F.lit(1)).alias("lines"), F.collect_set("code_commune").alias("codes"))
    meant = names.select("code_departement", F.col("commune").alias("other"), F.col("lines").alias("other_lines"), F.col("codes").alias("other_codes"))
    pairs = similar_names(names, edits).join(names, ["code_departement", "commune"]).join(meant, ["code_departement", "other"])
    nearest = Window.partitionBy("code_departement", "commune").orderBy("distance", F.desc("other_lines"), "other")
    likely = pairs.where(F.col("other_lines") >= times * F.col("lines")).withColumn("rank", F.row_number().over(nearest)).where("rank = 1")
    return likely.select(
        "code_departement",
        "commune",
        "lines",
        F.col("other").alias("likely_name"),
        F.col("other_lines").alias("likely_lines"),
        "distance",
        F.arrays_overlap("codes", "other_codes").alias("same_code"),
    )
