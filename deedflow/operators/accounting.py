"""Accounting for deliveries: every file of the landing folder, and every line in it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.functions.parsing import strip_carriage_return
from deedflow.plans.load import file_statuses
from deedflow.sources.delimited import reject_malformed_lines
from deedflow.sources.landing import route_files_to_tables


def account_for_landing_folder(lines: DataFrame, raw_text: DataFrame, listing: DataFrame) -> DataFrame:
    """Per listed file: its table, what became of it, and its lines by fate.

    Files are 'ignored' (not loadable), 'loaded', 'failed', 'skipped' (no data
    line) or 'empty' (no line at all).  ``rows_loaded`` is what remains of a
    loaded file's data lines after its blank and rejected ones.
    """
    # All sides joined here have at most one row per file.
    yearly = lines.groupBy(F.col("source_name").alias("file_name")).agg(F.count(F.lit(1)).alias("yearly_lines"))
    routes = route_files_to_tables(listing).select(F.col("file_name").alias("path"), "table_name")
    delivered = file_statuses(raw_text, listing).select(F.col("file_name").alias("path"), F.col("status").alias("fate"))
    texts = raw_text.where("line_no > 1").groupBy("path").agg(
        F.count(F.lit(1)).alias("text_lines"), F.count_if(strip_carriage_return(F.col("text")) == "").alias("blank")
    )
    rejected = reject_malformed_lines(raw_text, listing).groupBy("path").agg(F.count(F.lit(1)).alias("rejected"))
    files = listing.select("path", "file_name").join(routes, "path", "left")
    files = files.join(yearly.withColumnRenamed("file_name", "path"), "path", "left")
    for side in (delivered, texts, rejected):
        files = files.join(side, "path", "left")

    def count(name: str) -> Column:
        return F.when(F.col("yearly_lines").isNull(), F.coalesce(F.col(name), F.lit(0))).otherwise(0).cast("long")

    status = (
        F.when(F.col("table_name").isNull(), "ignored")
        .when(F.col("yearly_lines").isNotNull(), "loaded")
        .otherwise(F.coalesce("fate", F.lit("empty")))
    )
    counted = files.select(
        "path",
        "table_name",
        status.alias("status"),
        F.coalesce("yearly_lines", "text_lines", F.lit(0)).cast("long").alias("data_lines"),
        count("blank").alias("blank_lines"),
        count("rejected").alias("rejected_lines"),
    )
    kept = F.col("data_lines") - F.col("blank_lines") - F.col("rejected_lines")
    return counted.withColumn("rows_loaded", F.when(F.col("status") == "loaded", kept).otherwise(0).cast("long"))
