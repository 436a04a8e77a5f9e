"""Repeated lines are told by a digest of their texts."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from deedflow.functions.parsing import clean_text
from deedflow.operators.headers import counted_values, profiles, views
from deedflow.operators.profiling import duplicate_lines_report, load_audit

SCHEMA = "source_name string, line_no long, identifiant_de_document string, voie string, commune string"
ROWS = [
    ("a.txt", 2, "1", "RUE", "LYON"),
    ("a.txt", 3, "1", "RUE", "LYON"),
    ("a.txt", 4, "1", "RUEL", "YON"),
    ("a.txt", 5, None, "", None),
    ("a.txt", 6, None, None, ""),
    ("a.txt", 7, None, None, ""),
    ("a.txt", 8, "", None, ""),
    ("b.txt", 2, "1", "RUE", "LYON"),
]


def test_lines_are_equal_only_if_every_text_and_null_is(spark):
    lines = spark.createDataFrame(ROWS, SCHEMA)
    assert {tuple(r) for r in duplicate_lines_report(lines).collect()} == {("a.txt", 2, 2, True), ("a.txt", 6, 2, False)}
    assert {tuple(r) for r in load_audit(lines).collect()} == {("a.txt", 7, 5, 2, 8), ("b.txt", 1, 1, 2, 2)}


def test_texts_of_lines_are_not_shuffled(spark):
    lines = spark.createDataFrame(ROWS, SCHEMA)
    for report in (duplicate_lines_report(lines), load_audit(lines)):
        plan = report._jdf.queryExecution().executedPlan().toString()
        dealt = re.findall(r"Exchange hashpartitioning\((.*)\)", plan)
        assert dealt and not any("voie" in keys or "commune" in keys for keys in dealt)


def test_column_profiles_equal_a_count_of_every_value(spark):
    """Texts made up for the test, with accents, repeated values, missing ones and nulls."""
    texts = ["ÉTÉ 12", "Rue 7", "rue 9", "NA", None, "185000,50", "185000,50", "-3", "Œuvre", ""] * 40 + ["x1"]
    lines = spark.createDataFrame([(t, t if i % 3 else None) for i, t in enumerate(texts)], "a string, b string").repartition(3)
    counted = counted_values(lines, ["a", "b"])
    assert counted.count() < 2 * len(texts) / 3  # equal values of a batch share a row
    once = lines.unpivot([], ["a", "b"], "column_name", "value").withColumn("n", F.lit(1))
    want, got = (
        {tuple(r) for r in profiles(v.withColumn("value", clean_text("value")), ["column_name"]).select("column_name", "view", "trait", "n", "share").collect()}
        for v in (once, counted)
    )
    assert want == got
    totals = {(c, v): sum(r[3] for r in got if r[:2] == (c, v)) for c in "ab" for v in range(3)}
    present = {"a": [t for t in texts if t not in ("NA", "", None)], "b": [t for i, t in enumerate(texts) if i % 3 and t not in ("NA", "", None)]}
    assert totals == {(c, v): len(present[c]) for c in "ab" for v in range(3)}
    shapes = {r[0]: r[1] for r in spark.createDataFrame([(t,) for t in ("ÉTÉ 12", "AAA 99", "Œuvre", "Aaaaa")], "t string").select("t", views(F.col("t"))[1]).collect()}
    bucket = lambda text: spark.range(1).select(F.pmod(F.xxhash64(F.lit(text)), F.lit(4096)).cast("int") + 4096).first()[0]
    assert shapes == {"ÉTÉ 12": bucket("AAA 99"), "AAA 99": bucket("AAA 99"), "Œuvre": bucket("Aaaaa"), "Aaaaa": bucket("Aaaaa")}
