"""Running the streams over deliveries that have already arrived, with a restart midway.

Delivered files reach a stream in the order and portions in which they came.
Each stream runs over the first half of the arrivals, stops, and starts again
from its checkpoint over the rest, as after a restart of the application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.operators.marts import build_fact
from deedflow.operators.staging import staged_with_lineage
from deedflow.plans.refresh import NEW_PERIOD_FILE
from deedflow.session import materialize, scratch_path
from deedflow.sources.tables import landing_files, mutation_lines, raw_text
from deedflow.streaming.landing import LISTING_SCHEMA, landing_report, start_landing_stream
from deedflow.streaming.period_stats import current_aggregate, start_period_stream

PORTIONS = 4  # of the new period's file


def stream_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load each delivered file as it arrives; one report row per file, as from a batch load."""
    listing = landing_files(spark, tables_dir).orderBy("modified_at", "path").collect()  # one row per file
    base = scratch_path(spark, "landing-stream")
    arrivals_dir, checkpoint, root = f"{base}/arrivals", f"{base}/checkpoint", f"{base}/warehouse"
    half = len(listing) // 2
    for part in (listing[:half], listing[half:]):
        for row in part:
            spark.createDataFrame([row], LISTING_SCHEMA).coalesce(1).write.mode("append").parquet(arrivals_dir)
        arrivals = spark.readStream.schema(LISTING_SCHEMA).option("maxFilesPerTrigger", 1).parquet(arrivals_dir)
        start_landing_stream(spark, arrivals, raw_text(spark, tables_dir), checkpoint, root).awaitTermination()
    return landing_report(spark, root).orderBy("file_name")


def stream_new_period_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The municipality-year aggregate, kept current while the new half-year's file arrives in portions."""
    base = scratch_path(spark, "period-stream")
    arrivals_dir, checkpoint, root = f"{base}/arrivals", f"{base}/checkpoint", f"{base}/warehouse"
    delivered = raw_text(spark, tables_dir).where(F.col("path") == NEW_PERIOD_FILE)
    step = (delivered.agg(F.max("line_no")).first()[0] or 0) // PORTIONS + 1
    base_staged = materialize(staged_with_lineage(mutation_lines(spark, tables_dir)), "base-staged")
    base_fact = materialize(build_fact(base_staged), "base-fact")
    for portions in (range(PORTIONS // 2), range(PORTIONS // 2, PORTIONS)):
        for i in portions:
            portion = delivered.where(F.col("line_no").between(i * step + 1, (i + 1) * step))
            portion.coalesce(1).write.mode("append").parquet(arrivals_dir)
        arrivals = spark.readStream.schema(delivered.schema).option("maxFilesPerTrigger", 1).parquet(arrivals_dir)
        listing = landing_files(spark, tables_dir)
        start_period_stream(spark, arrivals, listing, base_staged, base_fact, checkpoint, root).awaitTermination()
    return current_aggregate(spark, base_fact, root)
