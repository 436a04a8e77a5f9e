"""Medians kept up to date from changes, without reading the groups that did not change.

A median cannot be updated from the old median, but it can from how often each value
occurs.  These counts are stored; a delivery adds to them and takes from them,
and only the groups it touches are ranked anew.  Groups are spread over buckets by
a hash, and a change opens only the buckets of its own groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.operators.quantiles import exact_quantiles, quantiles_of_counts, value_counts
from deedflow.plans.store import TableStore
from deedflow.session import materialize

LAYER = "medians"
BUCKETS = 64
COUNTS = "_counts_"  # one table of signed counts per change


class MaintainedMedians:
    """Exact medians of ``measures`` per group of ``keys``, named ``name``."""

    def __init__(self, spark: SparkSession, name: str, keys: list[str], measures: dict[str, Column], root: str | None = None):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.name, self.keys, self.measures = name, keys, measures

    def _counts(self) -> list[str]:
        """Paths of all signed counts so far."""
        own = self.store.commits().where((F.col("layer") == LAYER) & F.col("name").startswith(self.name + COUNTS))
        return [r["path"] for r in own.select("path").collect()]  # one row per change

    def read(self) -> DataFrame | None:
        """The medians after the last change, or None before the first."""
        return self.store.read(LAYER, self.name) if self.store.current(LAYER, self.name) else None

    def apply(self, change: str, rows: DataFrame, sign: Column) -> DataFrame:
        """Count ``rows`` in (``sign`` 1) or out (-1), and return the medians.

        ``change`` names the change: one that was already applied is left out.
        """
        if self.store.current(LAYER, f"{self.name}{COUNTS}{change}"):
            return self.read()
        counts = value_counts(rows, self.keys, self.measures, sign).where("__weight <> 0")
        counts = counts.withColumn("bucket", F.pmod(F.xxhash64("__group"), F.lit(BUCKETS)).cast("int"))
        at, version, n = self.store.write(counts.repartition("bucket"), LAYER, f"{self.name}{COUNTS}{change}", ["bucket"])
        arrived = self.spark.read.parquet(at)
        touched = arrived.select("__group").distinct()
        buckets = [r["bucket"] for r in arrived.select("bucket").distinct().collect()]  # at most BUCKETS rows
        known = self.spark.read.parquet(at)
        for path in self._counts():
            known = known.unionByName(self.spark.read.parquet(path))
        # Only folders of touched buckets are read.
        own = known.where(F.col("bucket").isin(buckets)).join(F.broadcast(touched), "__group", "left_semi")
        medians = quantiles_of_counts(own, True, list(self.measures), [0.5])
        before = self.read()
        if before is not None:
            kept = before.withColumn("__group", F.struct(*self.keys)).join(touched, "__group", "left_anti")
            medians = kept.select(medians.columns).unionByName(medians)
        medians_at, medians_version, groups = self.store.write(medians, LAYER, self.name)
        self.store.commit(
            [
                (LAYER, f"{self.name}{COUNTS}{change}", "table", at, version, n),
                (LAYER, self.name, "table", medians_at, medians_version, groups),
            ]
        )
        return self.spark.read.parquet(medians_at)


def follow_arrivals(spark: SparkSession, versions: DataFrame, root: str | None = None) -> DataFrame:
    """Department medians per year after every arrival in the fact's history (see ``history``), taken in one by one."""
    versions = materialize(versions, "versions")
    measures = {"prix_median": F.col("valeur_fonciere"), "prix_m2_median": F.col("prix_m2")}
    medians = MaintainedMedians(spark, "departments", ["code_departement", "annee"], measures, root)
    for row in versions.select("valid_from").distinct().orderBy("valid_from").collect():  # one row per arrival
        at = F.lit(row["valid_from"])
        changed = versions.where((F.col("valid_from") == at) | (F.col("valid_to") == at))
        medians.apply(row["valid_from"].strftime("%Y%m%dT%H%M%S"), changed, F.when(F.col("valid_from") == at, 1).otherwise(-1))
    final = medians.read()
    if final is None:
        final = exact_quantiles(versions, medians.keys, measures, [0.5])  # no file has arrived
    whole = lambda name: F.round(f"{name}_p50", 0).cast("long").alias(name)
    return final.select(*medians.keys, whole("prix_median"), whole("prix_m2_median"))
