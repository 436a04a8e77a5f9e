"""Staging layer: the yearly raw lines as one typed, id-complete relation.

Steps, in order: tag each line with its period, give id-less lines a
fallback id (their position among all lines ordered by date text), type the
date and number fields, and keep the lines whose date is real.  Lines whose
date fails are returned separately so that nothing disappears silently.

Every staged row keeps ``source_name`` and ``line_no`` as lineage; they break
ties downstream so that reruns produce identical tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.functions.parsing import (
    clean_text,
    clean_text_sql,
    is_missing,
    parse_date,
    parse_date_sql,
    parse_number,
    parse_number_sql,
    period_of_file,
    quote,
)
from deedflow.operators.numbering import number_rows
from deedflow.schemas import COMMA_DECIMAL_COLUMNS, PLAIN_NUMBER_COLUMNS, RAW_COLUMNS, STAGED_COLUMNS

LINEAGE_COLUMNS = ["source_name", "line_no"]


def tag_periods(lines: DataFrame) -> DataFrame:
    """Add ``source_file``, the period tag derived from each line's ``source_name``."""
    return lines.withColumn("source_file", period_of_file("source_name"))


def union_lines(lines: DataFrame) -> DataFrame:
    """The yearly lines table, tagged with its period, columns in raw order."""
    tagged = tag_periods(lines)
    extra = [c for c in tagged.columns if c not in {"source_file", "source_name", "line_no", *RAW_COLUMNS}]
    return tagged.select("source_file", "source_name", "line_no", *RAW_COLUMNS, *extra)


def fill_missing_ids(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """Replace each missing document id with the line's 1-based global position.

    Positions follow the raw date text (binary order, missing dates last), then
    ``source_name`` and ``line_no``.  Every line is numbered, including lines
    with an id and lines staging later drops.  Adds ``is_fallback``.

    Only the order columns are numbered; the numbers of id-less lines join
    back on (``source_name``, ``line_no``), the lines' unique key.  Lines with an
    id take no part in the join.
    """
    fallback = lines.withColumn("is_fallback", is_missing("identifiant_de_document"))
    return _take_positions(fallback, _fallback_positions(lines, partitions))


def _fallback_positions(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """``source_name, line_no`` and ``__position``, the global position, of every line without an id."""
    fallback = is_missing("identifiant_de_document")
    keys = lines.select("source_name", "line_no", clean_text("date_mutation").alias("__date_key"), fallback.alias("__no_id"))
    order = [F.col("__date_key").asc_nulls_last(), F.col("source_name").asc(), F.col("line_no").asc()]
    return number_rows(keys, order, "__position", partitions).where("__no_id").drop("__date_key", "__no_id")


def _take_positions(lines: DataFrame, positions: DataFrame) -> DataFrame:
    """``lines`` with the position as id where ``is_fallback``.

    The positions are the narrow side: hashed slice by slice, they spare the wide lines a sort.
    """
    filled = lines.where("is_fallback").join(positions.hint("shuffle_hash"), ["source_name", "line_no"])
    filled = filled.withColumn("identifiant_de_document", F.col("__position").cast("string")).select(lines.columns)
    return lines.where("NOT is_fallback").unionByName(filled)


def typed_numbers(lines: DataFrame) -> DataFrame:
    """Price, areas, rooms and lots as ``decimal(38,0)``; other columns unchanged."""
    out = lines
    for c in COMMA_DECIMAL_COLUMNS:
        out = out.withColumn(c, parse_number(c, decimal_comma=True))
    for c in PLAIN_NUMBER_COLUMNS:
        out = out.withColumn(c, parse_number(c, decimal_comma=False))
    return out


def _loaded_at(loaded_at: _dt.datetime | None) -> Column:
    return F.lit(loaded_at).cast("timestamp") if loaded_at is not None else F.current_timestamp()


def type_lines(filled: DataFrame, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Type id-complete, period-tagged lines into staged columns plus lineage.

    Dates and the five number fields are parsed; other fields become null
    when missing and are otherwise kept exactly.  Adds ``raw_date``, the date
    text as delivered.  The projection is one SQL select list.
    """
    exprs = [f"{quote('identifiant_de_document')}", f"{parse_date_sql(quote('date_mutation'))} AS date_mutation"]
    for c in STAGED_COLUMNS:
        if c in {"identifiant_de_document", "date_mutation", "source_file", "loaded_at"}:
            continue
        if c in COMMA_DECIMAL_COLUMNS:
            exprs.append(f"{parse_number_sql(quote(c), True)} AS {quote(c)}")
        elif c in PLAIN_NUMBER_COLUMNS:
            exprs.append(f"{parse_number_sql(quote(c), False)} AS {quote(c)}")
        else:
            exprs.append(f"{clean_text_sql(quote(c))} AS {quote(c)}")
    exprs += ["source_file", "source_name", "line_no", "is_fallback", "date_mutation AS raw_date"]
    typed = filled.selectExpr(*exprs).withColumn("loaded_at", _loaded_at(loaded_at))
    return typed.select(*STAGED_COLUMNS, "source_name", "line_no", "is_fallback", "raw_date")


def stage_lines(lines: DataFrame, loaded_at: _dt.datetime | None = None, partitions: int | None = None) -> DataFrame:
    """All lines, id-filled and typed, with lineage, before the date filter.

    Columns: the staged columns, then ``source_name``, ``line_no``,
    ``is_fallback`` and ``raw_date`` (the date text as delivered).
    """
    if "source_file" not in lines.columns:
        lines = tag_periods(lines)
    # Typed before they meet their positions: the join's generated code stays small enough to be compiled.
    typed = type_lines(lines.withColumn("is_fallback", is_missing("identifiant_de_document")), loaded_at)
    return _take_positions(typed, _fallback_positions(lines, partitions))


def staged_with_lineage(lines: DataFrame, loaded_at: _dt.datetime | None = None, partitions: int | None = None) -> DataFrame:
    """Staged rows (real dates only) with their lineage columns."""
    return stage_lines(lines, loaded_at, partitions).where(F.col("date_mutation").isNotNull())


def stage_mutations(lines: DataFrame, loaded_at: _dt.datetime | None = None, partitions: int | None = None) -> DataFrame:
    """The typed staging relation: 29 columns, one row per line with a real date."""
    return staged_with_lineage(lines, loaded_at, partitions).select(*STAGED_COLUMNS)


def staging_rejects(lines: DataFrame) -> DataFrame:
    """Lines that staging drops because their date is missing or not a real date.

    Needs no numbering, so it reads only the date and lineage columns.
    """
    return lines.where(parse_date("date_mutation").isNull()).select(
        "source_name",
        "line_no",
        F.col("date_mutation").alias("raw_date"),
        F.when(is_missing("date_mutation"), F.lit("missing_date")).otherwise(F.lit("bad_date")).alias("reason"),
    )


def parsed_numbers(lines: DataFrame) -> DataFrame:
    """Lineage plus the five typed number fields of every line."""
    return typed_numbers(lines.select("source_name", "line_no", *COMMA_DECIMAL_COLUMNS, *PLAIN_NUMBER_COLUMNS))


def parsed_dates(lines: DataFrame) -> DataFrame:
    """Lineage, the raw date text and its parsed date for every line."""
    return lines.select(
        "source_name", "line_no", F.col("date_mutation").alias("raw_date"), parse_date("date_mutation").alias("date_mutation")
    )
