"""Input tables: a folder holding one Parquet table per name (``<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MUTATION_LINES = "mutation_lines"
RAW_TEXT = "raw_text"
LANDING_FILES = "landing_files"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; columns are pruned by the plans that use it."""
    return spark.read.parquet(table_path(tables_dir, name))


def mutation_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of the loaded yearly files, one string column per normalised header name."""
    return read_table(spark, tables_dir, MUTATION_LINES)


def raw_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical text lines of delivered files that are not loaded yet."""
    return read_table(spark, tables_dir, RAW_TEXT)


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing of the landing folder: path, folder, file name, modification time, header."""
    return read_table(spark, tables_dir, LANDING_FILES)
