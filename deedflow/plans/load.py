"""Loading delivered files into one all-string raw table per file.

Every file is validated in full before its table is replaced: a file with a
line that has more fields than its header fails and keeps its previous
table; a file with a header and no data lines is skipped.  All accepted
files are written by one partitioned job (one folder per table) and
committed together, so the delivered lines are split once for the checks and
once for the write, however many files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.plans.store import TableStore
from deedflow.schemas import RAW_COLUMNS
from deedflow.sources.delimited import delivered_lines, parse_delimited_lines
from deedflow.sources.files import is_hidden, read_landing_folder
from deedflow.sources.landing import route_files_to_tables

REPORT_SCHEMA = "file_name string, table_name string, status string, rows bigint"


def file_statuses(raw_text: DataFrame, listing: DataFrame) -> DataFrame:
    """Per delivered file (loadable, with lines): its table, load order, status and rows.

    Status is 'failed' when any line has too many fields, 'skipped' when no
    data line remains, otherwise 'loaded' with the rows that will be written.
    """
    routes = route_files_to_tables(listing)
    delivered = routes.join(raw_text.select(F.col("path").alias("file_name")).distinct(), "file_name", "left_semi")
    fits = F.col("field_count") <= F.col("header_count")
    counts = (
        delivered_lines(raw_text, listing)
        .groupBy("file_name")
        .agg(
            F.count_if(F.col("well_formed") & fits).alias("parsed_rows"),
            F.count_if(F.col("well_formed") & ~fits).alias("too_long"),
        )
    )
    joined = delivered.join(counts, "file_name", "left")
    status = (
        F.when(F.coalesce(F.col("too_long"), F.lit(0)) > 0, F.lit("failed"))
        .when(F.coalesce(F.col("parsed_rows"), F.lit(0)) == 0, F.lit("skipped"))
        .otherwise(F.lit("loaded"))
    )
    return joined.select(
        "file_name",
        "table_name",
        "load_order",
        status.alias("status"),
        F.when(status == "loaded", F.col("parsed_rows")).otherwise(F.lit(0)).cast("long").alias("rows"),
    )


def load_raw_files(spark: SparkSession, raw_text: DataFrame, listing: DataFrame, root: str | None = None) -> DataFrame:
    """Load every loadable delivered file into its own raw table; return one report row per file."""
    store = TableStore(spark, root)
    statuses = file_statuses(raw_text, listing)
    report = statuses.collect()  # one row per delivered file
    loaded = [r for r in report if r["status"] == "loaded"]
    # A later file replaces an earlier one that fills the same table.
    winners: dict[str, str] = {}
    for r in sorted(loaded, key=lambda r: r["load_order"]):
        winners[r["table_name"]] = r["file_name"]
    if winners:
        chosen = spark.createDataFrame(list(winners.items()), "table_name string, path string")
        rows = parse_delimited_lines(raw_text, listing).join(F.broadcast(chosen), "path").select(
            "table_name", *RAW_COLUMNS
        )
        path, version, _ = store.write(rows, "raw", "_batch", ["table_name"])
        rows_of = {r["file_name"]: r["rows"] for r in loaded}
        store.commit(
            [
                ("raw", table, "table", f"{path}/table_name={table}", version, rows_of[file_name], file_name)
                for table, file_name in winners.items()
            ]
        )
    return spark.createDataFrame(
        [(r["file_name"], r["table_name"], r["status"], r["rows"]) for r in report], REPORT_SCHEMA
    )


def read_raw_table(spark: SparkSession, table_name: str, root: str | None = None) -> DataFrame:
    """Rows of the latest committed raw table ``table_name``."""
    return TableStore(spark, root).read("raw", table_name)


def load_landing_folder(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Read a landing folder of delivered text files and load its loadable files.

    Every loadable file has a row in the report.  An empty file is skipped; a
    file that Spark hides because of its name (``_x.txt``) fails, and loads
    once it is renamed.  Header lines lose a trailing carriage return before
    their names are read, as data lines do when they are split.
    """
    lines, listing = read_landing_folder(spark, folder)
    listing = listing.withColumn("header_text", F.regexp_replace("header_text", "\r$", ""))
    report = load_raw_files(spark, lines, listing, root)
    without_lines = route_files_to_tables(listing).join(report, "file_name", "left_anti")
    status = F.when(is_hidden(F.col("file_name")), F.lit("failed")).otherwise(F.lit("skipped"))
    return report.unionByName(
        without_lines.select("file_name", "table_name", status.alias("status"), F.lit(0).cast("long").alias("rows"))
    )
