"""Deeds added up over their lines, deliveries accounted for, and the layers' data dictionary."""

from __future__ import annotations

from decimal import Decimal

from deedflow import jobs
from deedflow.operators.deeds import deed_sales_fact
from deedflow.schemas import RAW_COLUMNS


def test_deeds_add_up_their_lines(spark):
    """Rows made up for the test: (file, line, id, price, type, area)."""
    given = [
        ("valeurs-2021.txt", 2, "900001", "300000,00", "Maison", "80"),
        ("valeurs-2022.txt", 2, "900001", "200000,00", "Maison", "60"),
        ("valeurs-2022.txt", 3, "900001", "200000,00", "Appartement", "40"),
        ("valeurs-2022.txt", 4, "900001", "200000,00", "Appartement", "40"),  # repeats the line before
        ("valeurs-2022.txt", 5, None, "150000,00", "Maison", "70"),
        ("valeurs-2022.txt", 6, "NA", "150000,00", "Appartement", "30"),
        ("valeurs-2022.txt", 7, None, "160000,00", "Maison", ""),
        ("valeurs-2022.txt", 8, None, "170000,00", "Maison", "2"),  # outside the price band
        ("valeurs-2021.txt", 9, "900002", "180000,00", "Maison", "90"),
        ("valeurs-2022.txt", 9, "900002", "180000,00", "Dépendance", "90"),  # the last file has no home
    ]
    shared = {"date_mutation": "05/03/2021", "nature_mutation": "Vente", "code_departement": "69", "code_commune": "1"}
    names = {"identifiant_de_document": 2, "valeur_fonciere": 3, "type_local": 4, "surface_reelle_bati": 5}
    rows = [(g[0], g[1], *[g[names[c]] if c in names else shared.get(c) for c in RAW_COLUMNS]) for g in given]
    lines = spark.createDataFrame(rows, "source_name string, line_no long, " + ", ".join(f"{c} string" for c in RAW_COLUMNS))
    found = deed_sales_fact(lines).select("identifiant_de_document", "valeur_fonciere", "houses", "flats", "built_area", "prix_m2")
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == [
        (None, Decimal(150000), 1, 1, Decimal(100), Decimal(1500)),
        (None, Decimal(160000), 1, 0, None, None),
        ("900001", Decimal(200000), 1, 1, Decimal(100), Decimal(2000)),
    ]


def test_every_delivered_line_is_accounted_for(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    found = {r["path"]: r for r in jobs.account_for_landing_folder(spark, tables).collect()}
    assert len(found) == 10
    report = {r["file_name"]: r for r in jobs.load_raw_files(spark, tables).collect()}
    for name, r in report.items():
        assert (found[name]["status"], found[name]["rows_loaded"]) == (r["status"], r["rows"])
    assert found["archive/valeurs-2019-s2.txt"]["status"] == "ignored" and found["archive/valeurs-2019-s2.txt"]["data_lines"] > 0


def test_data_dictionary_matches_the_tables(spark, data_dir):
    found = jobs.describe_layers(spark, f"{data_dir}/sf0.001").collect()
    raw = [r for r in found if r["object_name"] == "valeurs_2021"]
    assert sorted(r["column_name"] for r in raw) == sorted(RAW_COLUMNS) and {r["data_type"] for r in raw} == {"string"}
    types = {(r["object_name"], r["column_name"]): r["data_type"] for r in found}
    assert types["fct_transactions", "prix_m2"] == "decimal(38,6)" and types["agg_communes", "surface_mediane"] == "double"
    assert all(0 <= r["filled"] <= r["row_count"] for r in found)
