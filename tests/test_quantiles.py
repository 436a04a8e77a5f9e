"""Distributed exact quantiles and global numbering against brute force."""

from __future__ import annotations

import random
from decimal import Decimal

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from deedflow.operators import quantiles
from deedflow.operators.numbering import number_rows
from deedflow.operators.quantiles import exact_quantiles, quantiles_of_counts, weighted_values


def _expected(values, q):
    values = sorted(values)
    pos = q * (len(values) - 1)
    lo, hi = int(np.floor(pos)), int(np.ceil(pos))
    return float(values[lo]) + (float(values[hi]) - float(values[lo])) * (pos - lo)


def test_quantiles_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    # One hot group holding most rows, small groups, a null key, ties and null values.
    for _ in range(3000):
        rows.append(("hot", Decimal(rng.randint(1, 400))))
    for g in range(40):
        for _ in range(rng.randint(1, 9)):
            rows.append((f"g{g}", Decimal(rng.randint(1, 50)) / Decimal(7)))
    rows += [("signs", Decimal(v)) for v in (-900, -3, "-0.5", 0, "0.000001", 2, 70_000)]
    rows += [(None, Decimal(5)), (None, Decimal(8)), ("nulls", None)]
    df = spark.createDataFrame(rows, "k string, v decimal(20,6)")
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    found = exact_quantiles(df, ["k"], {"v": F.col("v")}, probs)
    got = {r["k"]: r for r in found.collect()}
    groups = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(round(float(v), 6))
    # A group without any value has no row; callers left-join their counts to it.
    assert set(got) == set(groups)
    for k, values in groups.items():
        for q in probs:
            assert abs(float(got[k][f"v_p{int(round(q * 100))}"]) - _expected(values, q)) < 1e-5, (k, q)


def test_even_median_is_mean_of_middle_values(spark):
    df = spark.createDataFrame(
        [(k, Decimal(v)) for k, v in [("a", "2"), ("a", "3"), ("b", "2"), ("b", "3"), ("b", "10"), ("c", "1000.000001"), ("c", "1000.999999")]],
        "k string, v decimal(20,6)",
    )
    found = exact_quantiles(df, ["k"], {"v": F.col("v")}, [0.5])
    got = {r["k"]: r["v_p50"] for r in found.collect()}
    assert got == {"a": Decimal("2.5"), "b": Decimal("3"), "c": Decimal("1000.5")}


def test_close_values_of_one_band_are_told_apart(spark):
    rows = [(Decimal(1_000_000) + Decimal(i) / 1000,) for i in range(1001)]
    df = spark.createDataFrame(rows, "v decimal(20,6)").repartition(7)
    row = exact_quantiles(df, [], {"v": F.col("v")}, [0.1, 0.5]).first()
    assert (row["v_p10"], row["v_p50"]) == (Decimal("1000000.1"), Decimal("1000000.5"))


def test_global_quantile_of_empty_input_is_one_null_row(spark):
    df = spark.createDataFrame([], "v decimal(10,2)")
    rows = exact_quantiles(df, [], {"v": F.col("v")}, [0.5]).collect()
    assert len(rows) == 1 and rows[0]["v_p50"] is None


def test_numbering_matches_single_partition_row_number(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["b", "a", None, "c"]), f"f{rng.randint(0, 3)}", i) for i in range(2000)]
    df = spark.createDataFrame(rows, "d string, f string, n long")
    order = [F.col("d").asc_nulls_last(), F.col("f").asc(), F.col("n").asc()]
    expected = df.withColumn("rn", F.row_number().over(Window.orderBy(*order)))
    for parts in (1, 7):
        got = number_rows(df.repartition(5), order, "rn", partitions=parts)
        diff = got.select("f", "n", "rn").exceptAll(expected.select("f", "n", "rn"))
        assert diff.count() == 0
        assert got.count() == 2000


def test_large_groups_are_narrowed_down_and_small_ones_sorted(spark, monkeypatch):
    rng = random.Random(5)
    sizes = {"large": 400, "small": 7, "single": 1, None: 300}
    values = {k: [rng.randint(1, 900) for _ in range(n)] for k, n in sizes.items()}
    df = spark.createDataFrame([(k, v, None if v % 3 else v) for k, vs in values.items() for v in vs], "k string, v int, w int")
    measures = {"v": F.col("v"), "w": F.col("w")}
    sorted_only = exact_quantiles(df, ["k"], measures, [0.25, 0.5])
    assert sorted_only._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    monkeypatch.setattr(quantiles, "SORTED_AT_ONCE", 50)
    both = exact_quantiles(df, ["k"], measures, [0.25, 0.5])
    assert both.columns == sorted_only.columns and both.dtypes == sorted_only.dtypes
    got = {r["k"]: r for r in both.collect()}
    assert got == {r["k"]: r for r in sorted_only.collect()} and set(got) == set(sizes)
    for k, vs in values.items():
        assert float(got[k]["v_p25"]) == _expected(vs, 0.25) and float(got[k]["v_p50"]) == _expected(vs, 0.5)


def test_only_values_near_a_quantile_are_shuffled(spark):
    df = spark.createDataFrame([("a", v, 1) for v in (1000, 1001, 1001, 1002, 5000)] + [("a", 5000, -1), ("b", 7, 1), ("b", 7, -1)], "k string, v int, n int")
    found = quantiles_of_counts(weighted_values(df, ["k"], {"v": F.col("v")}, F.col("n")), True, ["v"], [0.5])
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert [(r["k"], float(r["v_p50"])) for r in found.collect()] == [("a", 1001.0)]  # rows taken back leave no trace
