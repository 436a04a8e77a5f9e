"""The landing folder: which delivered files a load takes and how their headers read.

A listing holds one row per file (path, folder, file name, modification time
and the header line).  Loadable files sit at the top level and end in
``.txt``; each fills the raw table named after its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedflow.functions.parsing import normalise_header_name, normalise_header_name_sql, table_name_for


def loadable_files(listing: DataFrame) -> DataFrame:
    """Top-level files whose name ends in '.txt' (case-sensitive)."""
    return listing.where((F.col("folder") == F.lit("")) & F.col("file_name").endswith(".txt"))


def route_files_to_tables(listing: DataFrame) -> DataFrame:
    """One row per loadable file: its raw table name and its place in the load order.

    Files load in ascending name order; when two files give the same table
    name, the later one replaces the earlier.
    """
    files = loadable_files(listing)
    # The listing has one row per delivered file, so ordering it is cheap.
    order = Window.partitionBy(F.lit(0)).orderBy("file_name")
    return files.select(
        "file_name",
        table_name_for("file_name").alias("table_name"),
        F.row_number().over(order).cast("int").alias("load_order"),
    )


def normalise_headers(listing: DataFrame) -> DataFrame:
    """One row per header field of every '.txt' file: position, raw text and column name."""
    files = listing.where(F.col("file_name").endswith(".txt"))
    fields = files.select("path", F.posexplode(F.split(F.col("header_text"), r"\|", -1)).alias("pos", "raw_name"))
    return fields.select(
        "path",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        normalise_header_name("raw_name").alias("column_name"),
    )


def header_columns(listing: DataFrame) -> DataFrame:
    """Per file path: the ordered array of normalised column names."""
    names = f"transform(split(header_text, '[|]', -1), h -> {normalise_header_name_sql('h')})"
    return listing.selectExpr("path", "file_name", "folder", "modified_at", f"{names} AS header")
