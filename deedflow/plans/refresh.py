"""End-to-end jobs over the yearly lines: stage, build and publish the marts, run the checks.

Staging, fact and aggregate of a build are published together (see ``store``),
so a run stopped at any point and started again, or run twice, leaves tables
equal to one clean run apart from ``loaded_at``.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.functions.parsing import is_missing
from deedflow.operators.marts import build_fact, commune_year_stats
from deedflow.operators.quality import quality_suite
from deedflow.operators.staging import staged_with_lineage
from deedflow.plans.load import load_raw_files
from deedflow.plans.store import TableStore
from deedflow.schemas import FACT_COLUMNS, RAW_COLUMNS, STAGED_COLUMNS
from deedflow.sources.delimited import parse_delimited_lines
from deedflow.sources.landing import route_files_to_tables

STAGING_VIEW = "stg_mutations"
FACT_TABLE = "fct_transactions"
AGG_TABLE = "agg_communes"
SUITE_TABLE = "quality_results"


LAYERS = ("raw", "staging", "marts")


@dataclass
class Marts:
    """One build as read back from its published tables: staging (with lineage), fact and aggregate."""

    staged: DataFrame
    fact: DataFrame
    agg: DataFrame

    @property
    def staging_view(self) -> DataFrame:
        return self.staged.select(*STAGED_COLUMNS)


def publish_marts(store: TableStore, lines: DataFrame, loaded_at: _dt.datetime | None = None) -> Marts:
    """Stage the yearly lines, build the fact from the staging rows and the aggregate from the fact.

    Each step reads what the one before it wrote, so nothing is computed
    twice.  The three tables are committed together.  The staging rows are
    also the session's view ``stg_mutations``.
    """
    spark = store.spark
    staged_at, staged_version, staged_rows = store.write(staged_with_lineage(lines, loaded_at), "staging", STAGING_VIEW)
    staged = spark.read.parquet(staged_at)
    fact_at, fact_version, fact_rows = store.write(build_fact(staged).select(*FACT_COLUMNS), "marts", FACT_TABLE, ["annee"])
    fact = spark.read.parquet(fact_at).select(*FACT_COLUMNS)
    agg_at, agg_version, agg_rows = store.write(commune_year_stats(fact), "marts", AGG_TABLE)
    store.commit(
        [
            ("staging", STAGING_VIEW, "view", staged_at, staged_version, staged_rows),
            ("marts", FACT_TABLE, "table", fact_at, fact_version, fact_rows),
            ("marts", AGG_TABLE, "table", agg_at, agg_version, agg_rows),
        ]
    )
    marts = Marts(staged=staged, fact=fact, agg=spark.read.parquet(agg_at))
    marts.staging_view.createOrReplaceTempView(STAGING_VIEW)
    return marts


def run_quality_suite(store: TableStore, marts: Marts) -> DataFrame:
    """Run the nine checks and store their result with the run time."""
    result = quality_suite(marts.staging_view, marts.fact, marts.agg).withColumn("run_at", F.current_timestamp())
    path, _ = store.publish(result, "marts", SUITE_TABLE)
    return store.spark.read.parquet(path)


def refresh_marts(spark: SparkSession, lines: DataFrame, root: str | None = None, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Stage the yearly lines, publish the view, write fact and aggregate, run the checks.

    Returns the published aggregate.
    """
    store = TableStore(spark, root)
    marts = publish_marts(store, lines, loaded_at)
    run_quality_suite(store, marts)
    return marts.agg


def raw_tables_from_lines(lines: DataFrame) -> DataFrame:
    """Yearly lines with the raw table name each file fills, for a partitioned raw write."""
    files = lines.select(F.col("source_name").alias("file_name")).distinct().withColumn("folder", F.lit(""))
    routes = route_files_to_tables(files).select("file_name", "table_name")
    # One row per loaded file.
    return lines.join(F.broadcast(routes), lines["source_name"] == routes["file_name"]).drop("file_name")


def publish_layers(spark: SparkSession, lines: DataFrame, root: str | None = None, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Publish raw tables, the staging view and the marts under raw, staging and marts.

    Raw tables are written in one partitioned job (one folder per table) and
    committed together; the marts are fully rebuilt; SQL finds every object as
    ``<layer>.<name>``.  Returns one row per published object.
    """
    store = TableStore(spark, root)
    raw = raw_tables_from_lines(lines)
    raw_path, version, _ = store.write(raw.select("table_name", *RAW_COLUMNS), "raw", "_batch", ["table_name"])
    counts = raw.groupBy("table_name", "source_name").count().collect()  # one row per loaded file
    store.commit(
        [
            ("raw", r["table_name"], "table", f"{raw_path}/table_name={r['table_name']}", version, r["count"], r["source_name"])
            for r in counts
        ]
    )
    publish_marts(store, lines, loaded_at)
    register_layers(spark, root)
    published = [r["table_name"] for r in counts] + [STAGING_VIEW, FACT_TABLE, AGG_TABLE]
    return (
        store.commits()
        .where(F.col("layer").isin(*LAYERS) & F.col("name").isin(published))
        .select("layer", F.lower("name").alias("object_name"), "kind", "row_count")
    )


def register_layers(spark: SparkSession, root: str | None = None) -> None:
    """Let SQL read the latest committed tables as ``<layer>.<name>``, e.g. ``marts.fct_transactions``."""
    store = TableStore(spark, root)
    columns = {STAGING_VIEW: STAGED_COLUMNS, FACT_TABLE: FACT_COLUMNS}
    for record in store.commits().where(F.col("layer").isin(*LAYERS)).collect():  # one row per table
        layer, name = record["layer"], record["name"]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{store.root}/{layer}'")
        chosen = ", ".join(columns.get(name, ["*"]))
        spark.sql(f"CREATE OR REPLACE VIEW {layer}.`{name}` AS SELECT {chosen} FROM parquet.`{record['path']}`")


def describe_layers(spark: SparkSession, published: DataFrame) -> DataFrame:
    """Data dictionary of ``published`` objects (see ``publish_layers``): a row per column, with its type and filling."""
    described = []
    for r in published.collect():  # one row per table
        table = spark.table(f"{r['layer']}.`{r['object_name']}`")
        filled = [
            F.count_if(~is_missing(name) if kind == "string" else F.col(name).isNotNull()).alias(name)
            for name, kind in table.dtypes
        ]
        counts = table.agg(F.count(F.lit(1)).alias("__rows"), *filled).first()
        described += [
            (r["layer"], r["object_name"], name.lower(), kind, counts["__rows"], counts[name]) for name, kind in table.dtypes
        ]
    return spark.createDataFrame(
        described, "layer string, object_name string, column_name string, data_type string, row_count long, filled long"
    )


NEW_PERIOD_FILE = "valeurs-2024-s1.txt"


def delivered_as_lines(parsed: DataFrame, file_name: str) -> DataFrame:
    """Parsed lines of one delivered file shaped like the yearly lines table."""
    return parsed.where(F.col("path") == file_name).withColumnRenamed("path", "source_name")


def append_new_period(
    spark: SparkSession,
    lines: DataFrame,
    raw_text: DataFrame,
    listing: DataFrame,
    new_file: str = NEW_PERIOD_FILE,
    root: str | None = None,
    loaded_at: _dt.datetime | None = None,
) -> DataFrame:
    """Load a new delivery, rebuild the marts over the yearly files plus it, rerun the checks.

    Id-less lines are numbered over all files together, so earlier fallback
    ids may change; a rerun with the same files gives the same marts.
    Returns the updated aggregate.
    """
    load_raw_files(spark, raw_text, listing, root)
    store = TableStore(spark, root)
    new_lines = delivered_as_lines(parse_delimited_lines(raw_text, listing), new_file)
    all_lines = lines.unionByName(new_lines, allowMissingColumns=True)
    marts = publish_marts(store, all_lines, loaded_at)
    run_quality_suite(store, marts)
    return marts.agg
