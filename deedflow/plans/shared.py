"""Built-once marts shared by the reports and checks of one input.

Reports, checks and profiles all read the same staging rows, fact and
aggregate.  Rebuilding the chain for each of them would repeat the global
numbering, the id ranking and the exact medians every time, so the first job
that needs them builds and publishes them, and later jobs read the published
versions.  Each version records a fingerprint of its input (file paths,
sizes, modification times, the library version and a hash of its code); a
changed input or changed code builds fresh versions, so nothing stale is read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow import __version__
from deedflow.operators.deeds import PARCEL, deed_sales_fact, single_homes
from deedflow.operators.marts import build_fact, commune_year_stats
from deedflow.operators.staging import staged_with_lineage
from deedflow.plans.store import TableStore
from deedflow.schemas import FACT_COLUMNS
from deedflow.sources.tables import mutation_lines, table_path

LAYER = "work"


def _code_fingerprint() -> str:
    """Hash of this package's source and SQL files: a code change invalidates shared marts."""
    root = Path(__file__).resolve().parent.parent
    digest = hashlib.sha1()
    for path in sorted(root.rglob("*")):
        if path.suffix in (".py", ".sql"):
            digest.update(str(path.relative_to(root)).encode())
            digest.update(path.read_bytes())
    return digest.hexdigest()[:16]


CODE_FINGERPRINT = _code_fingerprint()

# Marts already resolved in this process, by (warehouse root, input fingerprint).
_RESOLVED: dict[tuple[str, str], "SharedMarts"] = {}


def input_fingerprint(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = ("mutation_lines",)) -> str:
    """One text that changes whenever an input file or the library changes.

    Only file metadata is read (no content), summarised by one aggregate row.
    """
    files = spark.read.format("binaryFile").load([table_path(tables_dir, n) for n in names])
    row = files.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("length").alias("bytes"),
        F.max("modificationTime").alias("latest"),
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h"),
    ).first()
    return f"{__version__}+{CODE_FINGERPRINT}|{tables_dir}|{row['n']}|{row['bytes']}|{row['latest']}|{row['h']}"


def short_hash(fingerprint: str) -> str:
    """A fingerprint as part of a folder name."""
    return hashlib.sha1(fingerprint.encode()).hexdigest()[:16]


def _published(store: TableStore, name: str, fingerprint: str) -> DataFrame | None:
    record = store.current(LAYER, name)
    if record and record.get("source") == fingerprint:
        return store.spark.read.parquet(record["path"])
    return None


def _publish(store: TableStore, df: DataFrame, name: str, fingerprint: str) -> DataFrame:
    path, version, rows = store.write(df, LAYER, name)
    store.commit([(LAYER, name, "table", path, version, rows)], source=fingerprint)
    return store.spark.read.parquet(path)


class SharedMarts:
    """Staging rows (with lineage), fact and aggregate of one input, each built when it is first asked for."""

    def __init__(self, store: TableStore, tables_dir: str, fingerprint: str):
        self.store, self.tables_dir, self.fingerprint = store, tables_dir, fingerprint

    def _built_once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        found = _published(self.store, name, self.fingerprint)
        return _publish(self.store, build(), name, self.fingerprint) if found is None else found

    @cached_property
    def staged(self) -> DataFrame:
        return self._built_once("staged", lambda: staged_with_lineage(mutation_lines(self.store.spark, self.tables_dir)))

    @cached_property
    def fact(self) -> DataFrame:
        return self._built_once("fact", lambda: build_fact(self.staged).select(*FACT_COLUMNS)).select(*FACT_COLUMNS)

    @cached_property
    def agg(self) -> DataFrame:
        return self._built_once("agg", lambda: commune_year_stats(self.fact))


def shared_marts(spark: SparkSession, tables_dir: str, root: str | None = None) -> SharedMarts:
    """The marts of ``tables_dir``, each built at most once per input, and only if it is used."""
    store = TableStore(spark, root)
    fingerprint = input_fingerprint(spark, tables_dir)
    known = _RESOLVED.get((store.root, fingerprint))
    if known is None or known.store.spark is not spark:
        known = _RESOLVED[(store.root, fingerprint)] = SharedMarts(store, tables_dir, fingerprint)
    return known


def shared_homes(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Sales of single homes with their parcel (see ``operators.deeds``), built at most once per input."""
    store = TableStore(spark, root)
    fingerprint = input_fingerprint(spark, tables_dir)
    homes = _published(store, "homes", fingerprint)
    if homes is None:
        deeds = deed_sales_fact(mutation_lines(spark, tables_dir), PARCEL)
        homes = _publish(store, single_homes(deeds), "homes", fingerprint)
    return homes
