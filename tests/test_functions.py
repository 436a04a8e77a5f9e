"""Scalar parsing, naming, rounding and label rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from deedflow.functions import (
    amount_label,
    area_label,
    change_label,
    grouped_count,
    normalise_header_name,
    parse_date,
    parse_number,
    round_ratio,
    table_name_for,
)
from deedflow.functions.parsing import period_of_file, strip_carriage_return


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("185000,50", Decimal("185001")),
        ("1000,49", Decimal("1000")),
        ("1000,50", Decimal("1001")),
        ("-2,5", Decimal("-3")),
        ("1,234", Decimal("1")),
        ("0017", Decimal("17")),
        ("1 234,5", None),
        ("1.234,5", None),
        ("abc", None),
        ("", None),
        ("NA", None),
        ("N/A", None),
        (None, None),
        ("9" * 45, None),
    ],
)
def test_comma_decimal_number(spark, text, expected):
    assert _one(spark, lambda c: parse_number(c, decimal_comma=True), text) == expected


@pytest.mark.parametrize("text, expected", [("4", Decimal("4")), ("4,0", None), ("4.0", Decimal("4")), ("nan", None)])
def test_plain_number(spark, text, expected):
    assert _one(spark, lambda c: parse_number(c, decimal_comma=False), text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("05/01/2021", dt.date(2021, 1, 5)),
        ("5/1/2021", dt.date(2021, 1, 5)),
        ("29/02/2020", dt.date(2020, 2, 29)),
        ("31/02/2021", None),
        ("2021-01-05", None),
        ("05/01/21", None),
        ("05/01/2021 10:00", None),
        (" 05/01/2021", None),
        ("NULL", None),
        (None, None),
    ],
)
def test_dates(spark, text, expected):
    assert _one(spark, parse_date, text) == expected


@pytest.mark.parametrize(
    "raw, name",
    [
        ("Valeur fonciere", "valeur_fonciere"),
        ("B/T/Q", "btq"),
        (" IDENTIFIANT DE DOCUMENT ", "identifiant_de_document"),
        ("Surface Carrez du 1er lot", "surface_carrez_du_1er_lot"),
        ("a  b", "a__b"),
    ],
)
def test_header_names(spark, raw, name):
    assert _one(spark, normalise_header_name, raw) == name


def test_table_names_and_periods(spark):
    assert _one(spark, table_name_for, "sales-2020-s2.txt") == "SALES_2020_S2"
    assert _one(spark, table_name_for, "valeurs-2024-s1-complement.txt") == "VALEURS_2024_S1_COMPLEMENT"
    assert _one(spark, period_of_file, "valeurs-2020-s2.txt") == "2020_S2"
    assert _one(spark, period_of_file, "valeurs-2021.txt") == "2021"
    assert _one(spark, period_of_file, "valeurs-2023-rectificatif.txt") == "2023"
    assert _one(spark, period_of_file, "valeurs-2024-s1-complement.txt") == "2024_S1"
    assert _one(spark, strip_carriage_return, "a|b\r") == "a|b"
    assert _one(spark, strip_carriage_return, "a|b\r\r") == "a|b\r"


def test_round_ratio_is_exact(spark):
    rows = [
        (Decimal("2000001"), 4000000),  # 0.50000025 -> 1
        (Decimal("1999999"), 4000000),  # 0.49999975 -> 0
        (Decimal("-5"), 2),  # -2.5 -> -3
        (Decimal("5"), 2),
    ]
    df = spark.createDataFrame(rows, "s decimal(38,0), n long")
    got = [r[0] for r in df.select(round_ratio(F.col("s"), F.col("n"))).collect()]
    assert got == [Decimal("1"), Decimal("0"), Decimal("-3"), Decimal("3")]
    df6 = spark.createDataFrame([(Decimal("3.000000"), 2), (Decimal("0.349999"), 1)], "s decimal(38,6), n long")
    got1 = [r[0] for r in df6.select(round_ratio(F.col("s"), F.col("n"), 1, 6)).collect()]
    assert got1 == [Decimal("1.5"), Decimal("0.3")]


def test_labels(spark):
    df = spark.createDataFrame([(1234.9, None, 1200.5, -0.04, 1234567)], "p double, a double, b double, pct double, n long")
    row = df.select(
        amount_label(F.col("p"), " €").alias("p"),
        area_label(F.col("a")).alias("a"),
        area_label(F.col("b")).alias("b"),
        change_label(F.col("pct"), F.lit(2022)).alias("c"),
        grouped_count(F.col("n")).alias("n"),
    ).first()
    assert row["p"] == "1,234 €"
    assert row["a"] == "N/A"
    assert row["b"] == "1200 m²"
    assert row["c"] == "-0.0% vs 2022"
    assert row["n"] == "1,234,567"


def test_staging_tests_texts_without_building_arrays(spark):
    """Arrays of tokens made the generated code of thirty columns too long for the JVM to compile."""
    from deedflow.operators.staging import type_lines
    from deedflow.schemas import RAW_COLUMNS

    schema = ", ".join(f"`{c}` string" for c in RAW_COLUMNS) + ", source_file string, source_name string, line_no long, is_fallback boolean"
    rows = [(*[text] * len(RAW_COLUMNS), "2021", "a.txt", i, False) for i, text in enumerate(["NA", "", None, "NA "])]
    typed = type_lines(spark.createDataFrame(rows, schema))
    assert [r["commune"] for r in typed.orderBy("line_no").collect()] == [None, None, None, "NA "]
    assert "array_contains" not in typed._jdf.queryExecution().optimizedPlan().toString()
