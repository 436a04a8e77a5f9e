"""Bringing the marts up to date with whatever has been delivered since the last run.

New periods and corrections go through one merge.  A run rebuilds the fact rows of
the ids that its files carry, from every line known of those ids, and leaves all
other rows as they are.  Lines of corrections replace an id's other lines for good,
also those that arrive later, so the order of runs changes nothing.

Which files have been taken in is committed together with the tables they changed:
a run that dies is repeated in full, and a run without news changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.operators.marts import build_fact, commune_year_stats
from deedflow.operators.quality import quality_suite
from deedflow.plans.corrections import KEY, LOG_TABLE, correction_changes, correction_lines
from deedflow.plans.load import file_statuses
from deedflow.plans.refresh import AGG_TABLE, FACT_TABLE, SUITE_TABLE
from deedflow.plans.store import TableStore
from deedflow.schemas import FACT_COLUMNS, STAGED_COLUMNS
from deedflow.session import materialize, run_id
from deedflow.streaming.period_stats import stage_streamed_lines

LAYER = "marts"
PROGRESS_TABLE = "deliveries"
LINES = "delivered_lines_"  # one table per run
CORRECTION_MARK = "rectificatif"  # in the name of a file that re-issues lines of an earlier period


def delivered_staging(raw_text: DataFrame, listing: DataFrame, files: list[str]) -> DataFrame:
    """Typed lines of delivered files, with ``corrects``: whether they replace the other lines of their ids."""
    plain = [name for name in files if CORRECTION_MARK not in name]
    staged = stage_streamed_lines(raw_text.where(F.col("path").isin(plain)), listing).withColumn("corrects", F.lit(False))
    for name in files:
        if CORRECTION_MARK in name:
            period = name.split("-")[1]
            staged = staged.unionByName(correction_lines(raw_text, listing, name, period).withColumn("corrects", F.lit(True)))
    return staged


def current_lines_of(ids: DataFrame, lines: DataFrame) -> DataFrame:
    """The lines that decide the fact rows of ``ids``: an id's corrections if it has any, else all of its lines."""
    known = lines.join(ids, KEY, "left_semi")
    corrected = known.where("corrects").select(KEY).distinct()
    return known.where("corrects").unionByName(known.where("NOT corrects").join(corrected, KEY, "left_anti"))


class Deliveries:
    """Marts under one root, kept up to date from the yearly files' staging rows and fact."""

    def __init__(self, spark: SparkSession, staged: DataFrame, fact: DataFrame, root: str | None = None):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.staged = staged.withColumn("corrects", F.lit(False))
        self.base = fact.select(*FACT_COLUMNS)

    def _read_or(self, name: str, otherwise: DataFrame) -> DataFrame:
        record = self.store.current(LAYER, name)
        return self.spark.read.parquet(record["path"]) if record else otherwise

    def _lines(self) -> list[DataFrame]:
        """Yearly and delivered lines, as one table per run that brought some."""
        runs = self.store.commits().where(F.col("name").startswith(LINES)).select("path").collect()  # one row per run
        return [self.staged, *(self.spark.read.parquet(r["path"]) for r in runs)]

    def taken_in(self) -> list[str]:
        """Names of the files whose lines are in the marts."""
        empty = self.spark.createDataFrame([], "file_name string, status string")
        return [r["file_name"] for r in self._read_or(PROGRESS_TABLE, empty).where("status = 'loaded'").collect()]

    def apply(self, raw_text: DataFrame, listing: DataFrame) -> DataFrame:
        """Take in every loadable file not taken in yet; return the municipality-year aggregate.

        Files that fail or hold no lines are reported in the table of deliveries
        and tried again by the next run.
        """
        report = file_statuses(raw_text, listing).select("file_name", "table_name", "status", "rows").collect()
        done = self.taken_in()
        pending = [r["file_name"] for r in report if r["status"] == "loaded" and r["file_name"] not in done]
        if self.store.current(LAYER, AGG_TABLE) and not pending:
            return self.store.read(LAYER, AGG_TABLE)

        lines_name = LINES + run_id()
        lines_at, lines_version, line_rows = self.store.write(delivered_staging(raw_text, listing, pending), LAYER, lines_name)
        arrived = self.spark.read.parquet(lines_at)
        known = self._lines()
        before = self._read_or(FACT_TABLE, self.base).select(*FACT_COLUMNS)
        extended = materialize(self._merged(before, arrived.where("NOT corrects"), known), "extended-fact")
        merged = self._merged(extended, arrived.where("corrects"), known)
        fact_at, fact_version, fact_rows = self.store.write(merged, LAYER, FACT_TABLE, ["annee"])
        fact = self.spark.read.parquet(fact_at).select(*FACT_COLUMNS)
        agg_at, agg_version, agg_rows = self.store.write(commune_year_stats(fact), LAYER, AGG_TABLE)
        agg = self.spark.read.parquet(agg_at)

        changes = correction_changes(extended, fact, arrived.where("corrects")).where(F.col("change") != "unchanged")
        changes = changes.withColumn("applied_at", F.current_timestamp())
        log_at, log_version, log_rows = self.store.write(self._read_or(LOG_TABLE, changes.limit(0)).unionByName(changes), LAYER, LOG_TABLE)
        progress = self.spark.createDataFrame(
            [tuple(r) for r in report if r["file_name"] not in done], "file_name string, table_name string, status string, rows long"
        )
        earlier = self._read_or(PROGRESS_TABLE, progress.limit(0)).join(progress, "file_name", "left_anti")
        done_at, done_version, done_rows = self.store.write(progress.unionByName(earlier), LAYER, PROGRESS_TABLE)
        staging = reduce(DataFrame.unionByName, [t.where("NOT corrects").select(*STAGED_COLUMNS) for t in [*known, arrived]])
        suite = quality_suite(staging, fact, agg).withColumn("run_at", F.current_timestamp())
        suite_at, suite_version, suite_rows = self.store.write(suite, LAYER, SUITE_TABLE)
        self.store.commit(
            [
                (LAYER, lines_name, "table", lines_at, lines_version, line_rows),
                (LAYER, FACT_TABLE, "table", fact_at, fact_version, fact_rows),
                (LAYER, AGG_TABLE, "table", agg_at, agg_version, agg_rows),
                (LAYER, LOG_TABLE, "table", log_at, log_version, log_rows),
                (LAYER, PROGRESS_TABLE, "table", done_at, done_version, done_rows),
                (LAYER, SUITE_TABLE, "table", suite_at, suite_version, suite_rows),
            ]
        )
        return agg

    @staticmethod
    def _merged(fact: DataFrame, arrived: DataFrame, known: list[DataFrame]) -> DataFrame:
        """``fact`` with the rows of all arrived ids rebuilt."""
        ids = arrived.select(KEY).distinct()
        lines = reduce(DataFrame.unionByName, [t.select(arrived.columns) for t in [*known, arrived]])
        rebuilt = build_fact(current_lines_of(ids, lines)).select(*FACT_COLUMNS)
        return fact.join(ids, KEY, "left_anti").unionByName(rebuilt)
