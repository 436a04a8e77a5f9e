"""Keeping the municipality-year aggregate current while a new delivery streams in.

The stream's rows are text lines of delivered files.  Each micro-batch:

1. splits and types its lines (a line without a source id gets the stable
   fallback id ``<file>:<line>``, since a global renumbering of every earlier
   line is not possible without reprocessing them);
2. stores them with the lines streamed before;
3. rebuilds the fact rows of the ids it touched, from the base staging rows
   and all streamed lines of those ids, using the fact rules;
4. recomputes the aggregate for the groups those ids left or entered, and
   swaps those groups into the aggregate.

Only the touched ids and groups are recomputed, but finding them reads the key
columns of the whole base, so arrivals are best taken in large batches.  Every table a batch writes is a version named after the batch
and committed once, so a batch replayed after a restart changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deedflow.functions.parsing import is_missing, period_of_file
from deedflow.operators.marts import build_fact, location_year_stats
from deedflow.operators.staging import type_lines
from deedflow.plans.store import TableStore
from deedflow.session import run_id
from deedflow.schemas import AGG_COLUMNS, COMMUNE_KEYS, FACT_COLUMNS, RAW_COLUMNS
from deedflow.sources.delimited import parse_delimited_lines

KEY = "identifiant_de_document"
LAYER = "stream"


def stage_streamed_lines(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Typed staging rows (with lineage) of a batch of delivered text lines."""
    parsed = parse_delimited_lines(lines, listing)
    missing = is_missing(KEY)
    with_ids = parsed.select(
        F.col("path").alias("source_name"),
        "line_no",
        F.when(missing, F.concat(F.col("path"), F.lit(":"), F.col("line_no").cast("string")))
        .otherwise(F.col(KEY))
        .alias(KEY),
        *[c for c in RAW_COLUMNS if c != KEY],
        period_of_file(F.col("path")).alias("source_file"),
        missing.alias("is_fallback"),
    )
    return type_lines(with_ids).where(F.col("date_mutation").isNotNull())


def _same_keys(left: DataFrame, right: DataFrame, keys: list[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


class PeriodStatsState:
    """Tables of one running stream under ``<root>/stream``: streamed lines, fact overrides, aggregate."""

    def __init__(self, spark: SparkSession, base_staged: DataFrame, base_fact: DataFrame, root: str | None = None):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.base_staged = base_staged
        self.base_fact = base_fact.select(*FACT_COLUMNS)

    def _read_or(self, name: str, empty: DataFrame) -> DataFrame:
        record = self.store.current(LAYER, name)
        return self.spark.read.parquet(record["path"]) if record else empty

    def overrides(self) -> DataFrame:
        empty = self.base_fact.limit(0).withColumn("__present", F.lit(True))
        return self._read_or("fact_overrides", empty)

    def aggregate(self) -> DataFrame:
        record = self.store.current(LAYER, "agg_communes")
        if record is None:
            return location_year_stats(self.base_fact, COMMUNE_KEYS)
        return self.spark.read.parquet(record["path"]).select(*AGG_COLUMNS)

    def _fact_with(self, overrides: DataFrame) -> DataFrame:
        kept = self.base_fact.join(overrides.select(KEY), KEY, "left_anti")
        return kept.unionByName(overrides.where(F.col("__present")).drop("__present"))

    def current_fact(self) -> DataFrame:
        return self._fact_with(self.overrides())

    def apply_batch(self, lines: DataFrame, listing: DataFrame, batch_id: int) -> None:
        """Fold one batch of delivered lines into the fact overrides and the aggregate.

        The three tables a batch writes go to fresh folders and are committed
        together at the end, so a replay either finds the batch committed and
        does nothing, or redoes it from the last committed state.
        """
        version = f"batch-{batch_id:08d}"
        if self.store.is_committed(LAYER, "agg_communes", version):
            return
        attempt = f"{version}-{run_id()[:8]}"
        staged = stage_streamed_lines(lines, listing)
        lines_path, _, line_rows = self.store.write(staged, LAYER, "_lines", version=attempt)
        streamed_all = self.spark.read.parquet(*self._line_versions(), lines_path)
        touched = self.spark.read.parquet(lines_path).select(KEY).distinct()

        base_rows = self.base_staged.join(touched, KEY, "left_semi").select(*streamed_all.columns)
        rebuilt = build_fact(base_rows.unionByName(streamed_all.join(touched, KEY, "left_semi"))).select(*FACT_COLUMNS)

        overrides = self.overrides()
        before = self._fact_with(overrides).join(touched, KEY, "left_semi")
        # Ids that had a base fact row and now produce none are marked absent.
        dropped = (
            touched.join(rebuilt.select(KEY), KEY, "left_anti")
            .join(self.base_fact.select(KEY), KEY, "left_semi")
            .join(self.base_fact.limit(0), KEY, "left")
            .select(*FACT_COLUMNS)
            .withColumn("__present", F.lit(False))
        )
        new_overrides = (
            overrides.join(touched, KEY, "left_anti")
            .unionByName(rebuilt.withColumn("__present", F.lit(True)))
            .unionByName(dropped)
        )
        groups = before.select(*COMMUNE_KEYS).unionByName(rebuilt.select(*COMMUNE_KEYS)).distinct()
        overrides_path, _, _ = self.store.write(new_overrides, LAYER, "fact_overrides", version=attempt)

        fact_now = self._fact_with(self.spark.read.parquet(overrides_path))
        in_groups = fact_now.join(groups, _same_keys(fact_now, groups, COMMUNE_KEYS), "left_semi")
        recomputed = location_year_stats(in_groups, COMMUNE_KEYS)
        agg_before = self.aggregate()
        untouched = agg_before.join(groups, _same_keys(agg_before, groups, COMMUNE_KEYS), "left_anti")
        agg_path, _, agg_rows = self.store.write(
            untouched.unionByName(recomputed), LAYER, "agg_communes", version=attempt
        )
        self.store.commit(
            [
                (LAYER, f"lines_{version}", "table", lines_path, version, line_rows),
                (LAYER, "fact_overrides", "table", overrides_path, version, 0),
                (LAYER, "agg_communes", "table", agg_path, version, agg_rows),
            ]
        )

    def _line_versions(self) -> list[str]:
        records = self.store.commits().where(
            (F.col("layer") == LAYER) & F.col("name").startswith("lines_")
        ).select("path").collect()  # one row per completed batch
        return [r["path"] for r in records]


def start_period_stream(
    spark: SparkSession,
    delivered: DataFrame,
    listing: DataFrame,
    base_staged: DataFrame,
    base_fact: DataFrame,
    checkpoint_location: str,
    root: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start maintaining the aggregate from a stream of delivered text lines."""
    state = PeriodStatsState(spark, base_staged, base_fact, root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        state.apply_batch(batch, listing, batch_id)

    writer = delivered.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_aggregate(spark: SparkSession, base_fact: DataFrame, root: str | None = None) -> DataFrame:
    """The aggregate as maintained by the stream so far (the base aggregate before any batch)."""
    return PeriodStatsState(spark, base_fact.limit(0), base_fact, root).aggregate()
