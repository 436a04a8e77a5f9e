"""Inputs laid out as large tables are: many files, and text that must survive a round trip."""

from __future__ import annotations

import contextlib
import io
import os
import re

from pyspark.sql import functions as F

from deedflow import jobs
from deedflow.functions.parsing import MISSING_TOKENS, clean_text
from deedflow.operators.staging import stage_mutations, tag_periods, type_lines
from deedflow.plans.store import TableStore
from deedflow.schemas import RAW_COLUMNS
from deedflow.sources.extracts import AGG_EXTRACT, CSV_OPTIONS


def test_marts_over_a_table_of_many_files(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    lines = spark.read.parquet(f"{source}/mutation_lines.parquet")
    lines.repartition(12, "line_no").write.parquet(f"{tmp_path}/mutation_lines.parquet")
    assert len([f for f in os.listdir(tmp_path / "mutation_lines.parquet") if f.endswith(".parquet")]) == 12
    for job in (jobs.commune_year_stats, jobs.headline_kpis, jobs.quality_suite):
        one = sorted(map(str, job(spark, source).collect()))
        many = sorted(map(str, job(spark, str(tmp_path)).collect()))
        assert many == one, job.__name__


def test_csv_extracts_keep_text_exactly(spark, warehouse):
    # Made-up names with spaces at either end, delimiters, quotes and a null.
    rows = [(1, " VILLE "), (2, 'A,"B"'), (3, None), (4, "VILLE"), (5, "  ")]
    df = spark.createDataFrame(rows, "id int, name string")
    path, _ = TableStore(spark, warehouse).publish(df, "extracts", AGG_EXTRACT, fmt="csv", options=CSV_OPTIONS)
    back = spark.read.schema("id int, name string").options(**CSV_OPTIONS).csv(path)
    assert sorted(map(tuple, back.collect())) == rows


def test_wide_lines_are_not_sorted_for_their_numbers(spark):
    columns = ", ".join(["source_name string", "line_no long", *[f"{c} string" for c in RAW_COLUMNS]])
    row = {"identifiant_de_document": None, "date_mutation": "05/01/2021", "commune": "LYON"}
    rows = [("valeurs-2021.txt", n, *[{**row, "identifiant_de_document": "77" if n == 2 else "NA"}.get(c) for c in RAW_COLUMNS]) for n in (1, 2, 3)]
    staged = stage_mutations(spark.createDataFrame(rows, columns))
    plan = staged._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert sorted(r["identifiant_de_document"] for r in staged.collect()) == ["1", "3", "77"]


def test_typing_lines_is_compiled(spark, data_dir):
    """The JVM interprets methods of more than 8,000 bytes, which makes wide projections three times slower."""
    lines = tag_periods(spark.read.parquet(f"{data_dir}/sf0.001/mutation_lines.parquet"))
    code = io.StringIO()
    with contextlib.redirect_stdout(code):
        type_lines(lines.withColumn("is_fallback", F.col("identifiant_de_document").isNull())).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code.getvalue())]
    assert sizes and max(sizes) <= 8000


def test_only_whole_missing_tokens_are_cleaned(spark):
    texts = [*MISSING_TOKENS, None, ",", "NA,N/A", ",NA", "0", " ", "Na", "185000,50"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", clean_text("t").alias("clean")).collect()
    assert all(r["clean"] == (None if r["t"] in MISSING_TOKENS else r["t"]) for r in found)
