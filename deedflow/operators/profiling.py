"""Profiles and audits of the raw lines, the staging view and the fact.

These reports explain the data rather than publish it: repeated lines, late
rows, fallback-id collisions, deeds re-issued in later files, homonymous
municipalities, per-column null and distinct counts, and row counts at each
stage of the pipeline.  All are hash aggregations with map-side combine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.functions.parsing import clean_text, is_missing, quote
from deedflow.schemas import PERIOD_BOUNDS


def content_digest(columns: list[str]) -> Column:
    """SHA-256 of the columns' texts; two lines have the same one only if all texts and nulls are equal.

    The texts are joined by a byte that no UTF-8 text holds, and another one stands
    for null.  Grouping by 32 bytes instead of some thirty texts keeps shuffles and
    aggregation buffers small.
    """
    texts = [F.coalesce(F.col(quote(c)).cast("string").cast("binary"), F.lit(b"\xfe")) for c in columns]
    return F.unhex(F.sha2(F.concat(*[part for text in texts for part in (text, F.lit(b"\xff"))]), 256))


def load_audit(lines: DataFrame) -> DataFrame:
    """Per yearly file: lines read, distinct lines (ignoring line numbers), first and last line."""
    content = [c for c in lines.columns if c not in ("source_name", "line_no")]
    return lines.select("source_name", "line_no", content_digest(content).alias("content")).groupBy("source_name").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_distinct("content").alias("distinct_lines"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )


def duplicate_lines_report(lines: DataFrame) -> DataFrame:
    """Groups of two or more lines of one file equal in every column but the line number."""
    content = [c for c in lines.columns if c not in ("source_name", "line_no")]
    has_id = ~is_missing("identifiant_de_document")
    narrow = lines.select("source_name", "line_no", has_id.alias("has_id"), content_digest(content).alias("content"))
    groups = narrow.groupBy("source_name", "content", "has_id").agg(  # equal lines agree on has_id
        F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no")
    )
    return groups.where(F.col("copies") >= 2).select("source_name", "first_line_no", "copies", "has_id")


def late_rows_report(staged: DataFrame, bounds: dict[str, tuple[str, str]] = PERIOD_BOUNDS) -> DataFrame:
    """Staged lines dated outside their file's period, per period and date year."""
    first = F.create_map(*[x for k, (lo, _) in bounds.items() for x in (F.lit(k), F.lit(lo).cast("date"))])
    last = F.create_map(*[x for k, (_, hi) in bounds.items() for x in (F.lit(k), F.lit(hi).cast("date"))])
    start = F.element_at(first, F.col("source_file"))
    end = F.element_at(last, F.col("source_file"))
    date = F.col("date_mutation")
    outside = start.isNotNull() & ((date < start) | (date > end))
    return (
        staged.where(outside)
        .groupBy("source_file", F.year(date).alias("date_year"))
        .agg(F.count(F.lit(1)).alias("rows"), F.min(date).alias("earliest"), F.max(date).alias("latest"))
    )


def fallback_id_collisions(ids: DataFrame) -> DataFrame:
    """Ids carried both by lines with a source id and by numbered lines."""
    counts = ids.groupBy("identifiant_de_document").agg(
        F.count_if(~F.col("is_fallback")).alias("real_lines"), F.count_if(F.col("is_fallback")).alias("fallback_lines")
    )
    return counts.where((F.col("real_lines") > 0) & (F.col("fallback_lines") > 0))


def republished_deeds(lines: DataFrame) -> DataFrame:
    """Source ids found in two or more yearly files, with their files and distinct price texts."""
    with_id = lines.where(~is_missing("identifiant_de_document"))
    grouped = with_id.groupBy("identifiant_de_document").agg(
        F.array_sort(F.collect_set("source_name")).alias("files"),
        F.array_sort(F.collect_set(clean_text("valeur_fonciere"))).alias("prices"),
        F.count(F.lit(1)).alias("lines"),
    )
    return grouped.where(F.size("files") >= 2)


def deed_summary(staged: DataFrame) -> DataFrame:
    """Per staged document: lines, houses, flats, total built area (null if too large), price, distinct prices, dates."""
    return staged.groupBy("identifiant_de_document").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("type_local") == F.lit("Maison")).alias("houses"),
        F.count_if(F.col("type_local") == F.lit("Appartement")).alias("flats"),
        F.try_sum("surface_reelle_bati").cast("decimal(38,0)").alias("built_area"),
        F.max("valeur_fonciere").alias("price"),
        F.count_distinct("valeur_fonciere").alias("price_values"),
        F.min("date_mutation").alias("first_date"),
        F.max("date_mutation").alias("last_date"),
    )


def homonym_communes(fact: DataFrame) -> DataFrame:
    """Names that stand for two or more (department, municipality code) places in the fact."""
    named = fact.where(F.col("commune").isNotNull())
    grouped = named.groupBy("commune").agg(
        F.count_distinct(F.struct("code_departement", "code_commune")).alias("places"),
        F.array_sort(F.collect_set("code_departement")).alias("departments"),
    )
    return grouped.where(F.col("places") >= 2)


def profile_raw_columns(lines: DataFrame) -> DataFrame:
    """Per file and raw column: rows, missing fields, null tokens, distinct values, longest text."""
    columns = [c for c in lines.columns if c not in ("source_name", "line_no")]
    long = lines.select("source_name", *[F.col(c).cast("string") for c in columns]).unpivot(
        ["source_name"], columns, "column_name", "value"
    )
    missing = is_missing("value")
    present = F.when(~missing, F.col("value"))
    return long.groupBy("source_name", "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(missing).alias("missing"),
        F.count_if(F.col("value").isNotNull() & missing).alias("null_tokens"),
        F.count_distinct(present).alias("distinct_values"),
        F.max(F.length(present)).cast("int").alias("max_length"),
    )


def stage_funnel(
    tagged_lines: DataFrame, staged: DataFrame, sales: DataFrame, deduplicated: DataFrame, fact: DataFrame
) -> DataFrame:
    """Rows per period at each stage, from raw lines to the fact."""
    stages = [
        ("raw_lines", tagged_lines),
        ("staged", staged),
        ("sales", sales),
        ("deduplicated", deduplicated),
        ("fact", fact),
    ]
    counted = [
        df.groupBy("source_file").agg(F.count(F.lit(1)).alias("n")).withColumn("stage", F.lit(name))
        for name, df in stages
    ]
    long = reduce(DataFrame.unionByName, counted)
    wide = long.groupBy("source_file").pivot("stage", [name for name, _ in stages]).agg(F.first("n"))
    return wide.select(
        "source_file", *[F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name) for name, _ in stages]
    )
