"""Comma-separated report extracts of the marts, and reading them back typed.

Extracts carry upper-case headers and keep the declared column order (a
year-partitioned table read back would otherwise put the year last).  Reading
uses the declared schema with header checking, so codes such as '01' stay
text and a reordered file is an error instead of a silent column shift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deedflow.schemas import AGG_COLUMNS, FACT_COLUMNS, FACT_SCHEMA

AGG_SCHEMA = T.StructType(
    [
        T.StructField("code_commune", T.StringType()),
        T.StructField("commune", T.StringType()),
        T.StructField("code_departement", T.StringType()),
        T.StructField("annee", T.IntegerType()),
        *[T.StructField(c, T.LongType()) for c in AGG_COLUMNS[4:11]],
        T.StructField("surface_mediane", T.DoubleType()),
        T.StructField("surface_moyenne", T.DoubleType()),
        T.StructField("nb_maisons", T.LongType()),
        T.StructField("nb_appartements", T.LongType()),
    ]
)

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",  # the CSV writer trims text unless told otherwise
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def upper_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name.upper(), f.dataType, f.nullable) for f in schema.fields])


EXTRACTS = "extracts"
FACT_EXTRACT = "fct_transactions"
AGG_EXTRACT = "agg_communes"

FACT_EXTRACT_SCHEMA = upper_schema(FACT_SCHEMA)
AGG_EXTRACT_SCHEMA = upper_schema(AGG_SCHEMA)


def upper_case(df: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` in that order, renamed to upper case."""
    return df.select(*[F.col(c).alias(c.upper()) for c in columns])


def export_report_extracts(fact: DataFrame, agg: DataFrame, root: str | None = None) -> DataFrame:
    """Write both extracts as new CSV versions under ``extracts``; return the fact extract.

    Each export is a new version that replaces the previous one as current;
    earlier files are left in place, not deleted.
    """
    from deedflow.plans.store import TableStore

    store = TableStore(fact.sparkSession, root)
    fact_extract = upper_case(fact, FACT_COLUMNS)
    store.publish(fact_extract, EXTRACTS, FACT_EXTRACT, fmt="csv", options=CSV_OPTIONS)
    store.publish(upper_case(agg, AGG_COLUMNS), EXTRACTS, AGG_EXTRACT, fmt="csv", options=CSV_OPTIONS)
    return fact_extract


def current_extract_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Folder of the current version of extract ``name``."""
    from deedflow.plans.store import TableStore

    record = TableStore(spark, root).current(EXTRACTS, name)
    if record is None:
        raise LookupError(f"extract {name} has not been written")
    return record["path"]


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_fact_extract(spark: SparkSession, path: str) -> DataFrame:
    """The fact extract with its declared types; a mismatched header raises an error."""
    return _read(spark, path, FACT_EXTRACT_SCHEMA)


def read_agg_extract(spark: SparkSession, path: str) -> DataFrame:
    """The aggregate extract with its declared types; a mismatched header raises an error."""
    return _read(spark, path, AGG_EXTRACT_SCHEMA)


def sample_transactions(fact: DataFrame, fraction: float = 0.1, buckets: int = 10_000) -> DataFrame:
    """Whole fact rows whose id hashes into the first ``fraction`` of ``buckets``.

    The choice depends only on the id, so every run and partitioning gives the
    same sample, and each row is kept independently with probability
    ``fraction``.
    """
    bucket = F.pmod(F.xxhash64(F.col("identifiant_de_document")), F.lit(buckets))
    return fact.where(bucket < F.lit(int(round(fraction * buckets))))
