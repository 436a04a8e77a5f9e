"""Token totals by source, language and tokenizer version, kept up to date by deltas.

Every delivery of inserted, deleted and revised documents is reduced to signed
sums and committed once under its batch id.  Totals are the sum of all committed
deltas, so no document is counted again, and delivering a batch twice, also after
a crash part-way, changes nothing.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedflow.llm.packing import encoding
from deedflow.plans.store import TableStore
from deedflow.session import run_id

KEYS = ["source", "lang", "tokenizer"]
LAYER = "token_counts"
TOKENIZERS = ("byte_bpe_50k", "byte_bpe_multi_50k")


def count_tokens(docs: DataFrame, tokenizer_dir: str | None = None, tokenizers: tuple[str, ...] = TOKENIZERS) -> DataFrame:
    """``doc_id, source, lang, tokenizer, tokens`` of every document and tokenizer; a null text has no tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, f"{name}.tiktoken") for name in tokenizers]

    @F.arrow_udf("array<long>")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array([[len(encoding(p).encode_ordinary(t.as_py() or "")) for p in paths] for t in texts], pa.list_(pa.int64()))

    named = F.arrays_zip(F.array(*map(F.lit, tokenizers)).alias("tokenizer"), counted(F.col("text")).alias("tokens"))
    return docs.select("doc_id", "source", "lang", F.inline(named).alias("tokenizer", "tokens"))


def deltas(changes: DataFrame) -> DataFrame:
    """Signed sums per source, language and tokenizer of a delivery's changes.

    ``changes`` has the keys, ``kind`` (insert, delete or revise), ``tokens`` and,
    for revisions, ``old_tokens``.  Null keys are groups of their own, null
    counts are zero, and any other kind raises an error.
    """
    now, before = F.coalesce("tokens", F.lit(0)), F.coalesce("old_tokens", F.lit(0))
    kind = F.col("kind")
    unknown = F.raise_error(F.concat(F.lit("unknown kind of change: "), F.coalesce(kind, F.lit("null"))))
    documents = F.when(kind == "insert", 1).when(kind == "delete", -1).when(kind == "revise", 0).otherwise(unknown.cast("int"))
    tokens = F.when(kind == "insert", now).when(kind == "delete", -now).otherwise(now - before)
    return changes.groupBy(*KEYS).agg(F.sum(documents).alias("documents"), F.sum(tokens).alias("tokens"))


class TokenTotals:
    """The totals called ``name`` under a warehouse folder."""

    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        self.store = TableStore(spark, root)
        self.name = name

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a delivery's deltas; False, without reading ``changes``, if ``batch`` was committed before.

        The deltas go to a new folder and count only once the commit record is
        written.  Should two writers commit one batch at the same time, the
        first record counts.
        """
        if self.store.is_committed(LAYER, self.name, batch):
            return False
        path, _, rows = self.store.write(deltas(changes), LAYER, self.name, version=run_id())
        self.store.commit([(LAYER, self.name, "delta", path, batch, rows)])
        return True

    def read(self) -> DataFrame:
        """``documents`` and ``tokens`` per source, language and tokenizer; groups that are empty again are left out."""
        spark = self.store.spark
        first = Window.partitionBy("version").orderBy("committed_at", "path")
        log = self.store.log(LAYER, self.name).withColumn("__n", F.row_number().over(first)).where("__n = 1")
        paths = [r["path"] for r in log.select("path").collect()]
        schema = "source string, lang string, tokenizer string, documents long, tokens long"
        summed = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
        totals = summed.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return totals.where("documents <> 0 OR tokens <> 0")
