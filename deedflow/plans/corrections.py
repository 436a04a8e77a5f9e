"""Applying a correction delivery (re-issued deed lines) to the fact.

For every id among the correction lines, the fact row is replaced by what
the fact rules give for that id's correction lines alone, or removed when
none survive; other ids are untouched.  The merge is a left-anti join on the
corrected ids plus a union, so it shuffles by id and is idempotent: applying
the same corrections twice gives the same fact.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.functions.parsing import is_missing
from deedflow.operators.marts import build_fact, commune_year_stats
from deedflow.operators.staging import type_lines
from deedflow.plans.refresh import AGG_TABLE, FACT_TABLE
from deedflow.plans.store import TableStore
from deedflow.schemas import FACT_COLUMNS, RAW_COLUMNS
from deedflow.sources.delimited import parse_delimited_lines

CORRECTION_FILE = "valeurs-2023-rectificatif.txt"
CORRECTION_PERIOD = "2023"
KEY = "identifiant_de_document"
LOG_TABLE = "fct_corrections_log"


def correction_lines(
    raw_text: DataFrame,
    listing: DataFrame,
    file_name: str = CORRECTION_FILE,
    period: str = CORRECTION_PERIOD,
    loaded_at: _dt.datetime | None = None,
) -> DataFrame:
    """Typed correction lines with a source id and a real date, tagged with the corrected period."""
    parsed = parse_delimited_lines(raw_text, listing).where(F.col("path") == file_name)
    with_id = parsed.where(~is_missing(KEY)).select(
        F.col("path").alias("source_name"),
        "line_no",
        *RAW_COLUMNS,
        F.lit(period).alias("source_file"),
        F.lit(False).alias("is_fallback"),
    )
    return type_lines(with_id, loaded_at).where(F.col("date_mutation").isNotNull())


def apply_corrections(fact: DataFrame, corrections: DataFrame) -> DataFrame:
    """The fact with every corrected id replaced by its corrected row (or removed)."""
    corrected_ids = corrections.select(KEY).distinct()
    kept = fact.join(corrected_ids, KEY, "left_anti")
    return kept.unionByName(build_fact(corrections).select(*FACT_COLUMNS))


def correction_changes(before: DataFrame, after: DataFrame, corrections: DataFrame) -> DataFrame:
    """Per corrected id: price before and after, and whether the row was inserted, deleted, updated or unchanged."""
    ids = corrections.select(KEY).distinct()
    compared = [c for c in FACT_COLUMNS if c not in (KEY, "loaded_at")]
    old = before.join(ids, KEY, "left_semi").select(KEY, F.struct(*compared).alias("__old"))
    # The fact with corrections is a union whose parts may be cut into different numbers of slices: dealt anew, they can be joined.
    new = after.repartition(KEY).join(ids, KEY, "left_semi").select(KEY, F.struct(*compared).alias("__new"))
    joined = ids.join(old, KEY, "left").join(new, KEY, "left")
    same = reduce(
        lambda a, b: a & b, [F.col(f"__old.{c}").eqNullSafe(F.col(f"__new.{c}")) for c in compared]
    )
    change = (
        F.when(F.col("__old").isNull() & F.col("__new").isNull(), F.lit("unchanged"))
        .when(F.col("__old").isNull(), F.lit("inserted"))
        .when(F.col("__new").isNull(), F.lit("deleted"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("updated"))
    )
    return joined.select(
        KEY,
        F.col("__old.valeur_fonciere").alias("old_price"),
        F.col("__new.valeur_fonciere").alias("new_price"),
        change.alias("change"),
    )


def apply_corrections_upsert(
    spark: SparkSession, fact: DataFrame | None, corrections: DataFrame, root: str | None = None
) -> DataFrame:
    """Publish ``fact`` (None: the published fact) with the corrections merged in, and return it.

    The aggregate is rebuilt from the new fact, and every changed id is added
    to the corrections log with its old and new price.  The three tables are
    committed together.
    """
    store = TableStore(spark, root)
    before = (store.read("marts", FACT_TABLE) if fact is None else fact).select(*FACT_COLUMNS)
    merged = apply_corrections(before, corrections)
    fact_at, fact_version, fact_rows = store.write(merged.select(*FACT_COLUMNS), "marts", FACT_TABLE, ["annee"])
    after = spark.read.parquet(fact_at).select(*FACT_COLUMNS)
    agg_at, agg_version, agg_rows = store.write(commune_year_stats(after), "marts", AGG_TABLE)
    changes = correction_changes(before, after, corrections).where(F.col("change") != "unchanged")
    changes = changes.withColumn("applied_at", F.current_timestamp())
    if store.current("marts", LOG_TABLE):
        changes = store.read("marts", LOG_TABLE).unionByName(changes)
    log_at, log_version, log_rows = store.write(changes, "marts", LOG_TABLE)
    store.commit(
        [
            ("marts", FACT_TABLE, "table", fact_at, fact_version, fact_rows),
            ("marts", AGG_TABLE, "table", agg_at, agg_version, agg_rows),
            ("marts", LOG_TABLE, "table", log_at, log_version, log_rows),
        ]
    )
    return after
