"""Reading a landing folder of delivered text files into lines and a listing.

``read_landing_folder`` returns the two relations the loaders work on: one
row per physical line (path, line number, text) and one row per file (path,
folder, name, modification time, header line).  Files are read in parallel
splits by Spark's text source; no file is ever held whole in one task.

Line numbers are exact and file-based: each line is ordered by its file, the
byte offset of the split it was read from and its position within that split,
numbered globally with the range-partitioned numbering, and then made
relative to the first line of its file.

The listing comes from the file system, so it also names files without any
line and files that Spark's readers hide (names starting with ``_`` or ``.``).
"""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.operators.numbering import number_rows

LISTING_COLUMNS = ["path", "folder", "file_name", "modified_at", "header_text"]


def _root_address(spark: SparkSession, folder: str) -> tuple[str, JavaObject, JavaObject]:
    """The folder's full address with a closing slash, its path and its file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.getFileStatus(path).getPath().toString().rstrip("/") + "/", path, system


def _relative(address: Column, root: str) -> Column:
    """A file's path below ``root``, from the encoded address that Spark gives."""
    decoded = F.url_decode(F.replace(address, F.lit("+"), F.lit("%2B")))
    plain = F.regexp_replace(decoded, "^file:/+", "file:/")
    return plain.substr(F.lit(len(root) + 1), F.length(plain))


def is_hidden(name: Column) -> Column:
    """True for file names that Spark's readers pass over."""
    return name.startswith("_") | name.startswith(".")


def list_files(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """One row per file under ``folder``: its path relative to it, and its modification time."""
    root, path, system = _root_address(spark, folder)
    found = system.listFiles(path, recursive)
    rows = []
    while found.hasNext():  # one entry per delivered file
        file = found.next()
        rows.append((file.getPath().toString().removeprefix(root), file.getModificationTime()))
    files = spark.createDataFrame(rows, "path string, modified long")
    return files.select("path", F.timestamp_millis("modified").alias("modified_at"))


def read_landing_folder(spark: SparkSession, folder: str, recursive: bool = True) -> tuple[DataFrame, DataFrame]:
    """(lines, listing) of every file under ``folder``; paths are relative to it.

    ``lines`` has path, line_no (1 is the header) and text without its line
    feed; ``listing`` has path, folder ('' at the top level), file_name,
    modified_at and header_text (the file's first line).  Which files a load
    takes is decided afterwards from the listing.
    """
    root = folder.rstrip("/")
    # Lines end at '\n' only, so a carriage return stays in the text, as delivered.
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower()).option("lineSep", "\n")
    raw = reader.text(root).select(
        F.col("value").alias("text"),
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
        # Position within the split: rows of a split are read in file order.
        F.monotonically_increasing_id().alias("__in_split"),
    )
    order = [F.col("__file").asc(), F.col("__block").asc(), F.col("__in_split").asc()]
    keyed = raw.select("__file", "__block", "__in_split")
    positions = number_rows(keyed, order, "__position")
    starts = positions.groupBy("__file").agg(F.min("__position").alias("__first"))
    numbered = raw.join(positions, ["__file", "__block", "__in_split"]).join(F.broadcast(starts), "__file")  # a start per file
    lines = numbered.select(
        _relative(F.col("__file"), _root_address(spark, root)[0]).alias("path"),
        (F.col("__position") - F.col("__first") + F.lit(1)).alias("line_no"),
        "text",
    )
    headers = lines.where(F.col("line_no") == 1).select("path", F.col("text").alias("header_text"))
    files = list_files(spark, root, recursive).join(headers, "path", "left")
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    listing = files.select(
        "path",
        F.when(F.col("path").contains("/"), F.regexp_replace(F.col("path"), r"/[^/]*$", "")).otherwise(F.lit("")).alias("folder"),
        name.alias("file_name"),
        "modified_at",
        "header_text",
    )
    return lines, listing
