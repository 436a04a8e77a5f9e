"""Atomic publishing of tables by version folders and an append-only commit log.

A table is published by writing its rows into a new version folder and only
then adding a commit record that names that folder.  Readers resolve a
table through its latest commit, so a half-written version (a job that died
part-way) is never visible, and a rerun simply writes and commits a newer
version.  Nothing is ever overwritten in place; old versions stay until an
operator removes them.

Layout under the warehouse root::

    <root>/<layer>/<name>/<version>/...              table data (Parquet)
    <root>/_commits/                                 one JSON file per commit

All records of a commit lie in one file, so tables committed together become
visible together or not at all.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deedflow.session import run_id, warehouse_root

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)


class TableStore:
    """Versioned tables under one root folder, grouped into layers."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")

    @property
    def commit_path(self) -> str:
        return f"{self.root}/_commits"

    def new_version_path(self, layer: str, name: str, version: str | None = None) -> tuple[str, str]:
        version = version or f"v{_dt.datetime.now(_dt.UTC).strftime('%Y%m%dT%H%M%S')}-{run_id()[:12]}"
        return f"{self.root}/{layer}/{name}/{version}", version

    def write(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: Sequence[str] = (),
        version: str | None = None,
        fmt: str = "parquet",
        options: dict[str, str] | None = None,
    ) -> tuple[str, str, int]:
        """Write ``df`` into a new version folder of ``layer.name``; return (path, version, rows).

        The folder is new for every call (``version`` names it), so nothing
        existing is replaced.  The row count is gathered while writing.
        """
        path, version = self.new_version_path(layer, name, version)
        observation = Observation(f"rows_{layer}_{name}_{version}".replace("-", "_"))
        observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
        writer = observed.write.mode("errorifexists").options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.format(fmt).save(path)
        return path, version, int(observation.get["rows"])

    def commit(self, records: Sequence[tuple], source: str | None = None) -> None:
        """Add commit records (layer, name, kind, path, version, rows[, source]), all or none of them.

        ``source`` (or a seventh field per record) names what the version was
        built from, e.g. the delivered file of a raw table.
        """
        now = _dt.datetime.now(_dt.UTC).replace(tzinfo=None)
        rows = [(*r[:6], now, r[6] if len(r) > 6 else source) for r in records]
        df = self.spark.createDataFrame(rows, COMMIT_SCHEMA)
        df.coalesce(1).write.mode("append").json(self.commit_path)

    def publish(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: Sequence[str] = (),
        kind: str = "table",
        fmt: str = "parquet",
        options: dict[str, str] | None = None,
    ) -> tuple[str, int]:
        """Write and commit a new version of ``layer.name``; return (path, rows)."""
        path, version, rows = self.write(df, layer, name, partition_by, fmt=fmt, options=options)
        self.commit([(layer, name, kind, path, version, rows)])
        return path, rows

    def log(self, layer: str | None = None, name: str | None = None) -> DataFrame:
        """Commit records, all or those of one table; empty before the first commit."""
        try:
            found = self.spark.read.schema(COMMIT_SCHEMA).json(self.commit_path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            found = self.spark.createDataFrame([], COMMIT_SCHEMA)
        if layer is not None:
            found = found.where(F.col("layer") == layer)
        if name is not None:
            found = found.where(F.col("name") == name)
        return found

    def commits(self) -> DataFrame:
        """Latest commit per (layer, name); empty before the first commit."""
        return self._latest(self.log())

    @staticmethod
    def _latest(log: DataFrame) -> DataFrame:
        latest = Window.partitionBy("layer", "name").orderBy(F.desc("committed_at"), F.desc("version"))
        return log.withColumn("__r", F.row_number().over(latest)).where(F.col("__r") == 1).drop("__r")

    def is_committed(self, layer: str, name: str, version: str) -> bool:
        """True when this version of ``layer.name`` was committed at some point."""
        return not self.log(layer, name).where(F.col("version") == version).isEmpty()

    def current(self, layer: str, name: str) -> dict | None:
        """The latest commit record of ``layer.name`` as a dict, or None."""
        rows = self._latest(self.log(layer, name)).limit(1).collect()
        return rows[0].asDict() if rows else None

    def read(self, layer: str, name: str) -> DataFrame:
        """Rows of the latest committed version of ``layer.name``."""
        record = self.current(layer, name)
        if record is None:
            raise LookupError(f"table {layer}.{name} has not been published")
        return self.spark.read.parquet(record["path"])
