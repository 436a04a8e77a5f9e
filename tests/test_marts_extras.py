"""Corrections, extracts, sampling, approximations and restart-safe refreshes on the small tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from deedflow import jobs
from deedflow.operators import marts as M
from deedflow.operators.quantiles import exact_quantiles
from deedflow.operators.staging import staged_with_lineage
from deedflow.plans import corrections as C
from deedflow.plans.refresh import publish_layers, refresh_marts
from deedflow.schemas import AGG_COLUMNS, FACT_COLUMNS, NUMBER_COLUMNS, STAGED_COLUMNS
from deedflow.session import materialize
from deedflow.sources import extracts as X
from deedflow.sources.tables import landing_files, mutation_lines, raw_text


@pytest.fixture(scope="module")
def small(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    staged = staged_with_lineage(mutation_lines(spark, tables)).cache()
    fact = M.build_fact(staged).cache()
    return tables, staged, fact


def test_corrections_are_idempotent_and_explained(spark, small, warehouse):
    tables, _, fact = small
    corrections = C.correction_lines(raw_text(spark, tables), landing_files(spark, tables)).cache()
    once = C.apply_corrections(fact, corrections).cache()
    twice = C.apply_corrections(once, corrections)
    compared = [c for c in FACT_COLUMNS if c != "loaded_at"]
    assert once.select(*compared).exceptAll(twice.select(*compared)).count() == 0
    assert once.groupBy("identifiant_de_document").count().where("count > 1").count() == 0
    changes = {r["identifiant_de_document"]: r for r in C.correction_changes(fact, once, corrections).collect()}
    assert set(changes) == {r[0] for r in corrections.select("identifiant_de_document").distinct().collect()}
    before = {r["identifiant_de_document"]: r["valeur_fonciere"] for r in fact.collect()}
    after = {r["identifiant_de_document"]: r["valeur_fonciere"] for r in once.collect()}
    for key, row in changes.items():
        assert row["old_price"] == before.get(key) and row["new_price"] == after.get(key)
        if row["change"] == "inserted":
            assert key not in before and key in after
        if row["change"] == "deleted":
            assert key in before and key not in after
    untouched = set(before) - set(changes)
    assert all(before[k] == after[k] for k in untouched)
    published = C.apply_corrections_upsert(spark, fact, corrections, warehouse)
    assert published.count() == once.count()


def test_changes_of_a_fact_too_large_to_broadcast(spark):
    values = {
        "identifiant_de_document": "CAST(id AS STRING)",
        "date_mutation": "DATE'2023-05-01'",
        "nature_mutation": "'Vente'",
        "type_local": "'Maison'",
        "valeur_fonciere": "CAST(id * 1000 + 100000 AS DECIMAL(38,0))",
        "surface_reelle_bati": "CAST(1000 AS DECIMAL(38,0))",
        "loaded_at": "current_timestamp()",
    }
    empty = {c: "CAST(NULL AS DECIMAL(38,0))" for c in NUMBER_COLUMNS}
    columns = [f"{values.get(c, empty.get(c, 'CAST(NULL AS STRING)'))} AS {c}" for c in STAGED_COLUMNS]
    lines = spark.range(3000).selectExpr(*columns, "'a.txt' AS source_name", "id AS line_no").where("valeur_fonciere >= 500000")
    fact = materialize(M.build_fact(lines.where("line_no < 2000")))
    corrections = materialize(lines.where("line_no >= 1990").withColumn("valeur_fonciere", F.col("valeur_fonciere") + 1))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        changes = C.correction_changes(fact, C.apply_corrections(fact, corrections), corrections)
        assert {r["change"]: r["count"] for r in changes.groupBy("change").count().collect()} == {"updated": 10, "inserted": 1000}
    finally:
        spark.conf.set(threshold, before)


def test_extract_round_trip(spark, small, tmp_path):
    _, _, fact = small
    agg = M.commune_year_stats(fact)
    root = str(tmp_path / "warehouse")
    written = X.export_report_extracts(fact, agg, root)
    fact_path = X.current_extract_path(spark, X.FACT_EXTRACT, root)
    agg_path = X.current_extract_path(spark, X.AGG_EXTRACT, root)
    back = X.read_fact_extract(spark, fact_path)
    assert back.columns == [c.upper() for c in FACT_COLUMNS]
    assert back.exceptAll(written).count() == 0 and written.exceptAll(back).count() == 0
    agg_back = X.read_agg_extract(spark, agg_path)
    assert agg_back.columns == [c.upper() for c in AGG_COLUMNS]
    assert agg_back.where(F.col("CODE_DEPARTEMENT").startswith("0")).count() > 0
    # A file whose header names another column order is an error, not a silent shift.
    shuffled = written.select(*reversed(written.columns))
    shuffled.write.mode("overwrite").options(**X.CSV_OPTIONS).csv(str(tmp_path / "bad"))
    with pytest.raises(Exception):
        X.read_fact_extract(spark, str(tmp_path / "bad")).collect()


def test_sample_is_repeatable_and_about_a_tenth(spark, small):
    _, _, fact = small
    n = fact.count()
    a = X.sample_transactions(fact)
    b = X.sample_transactions(fact.repartition(7))
    assert a.select("identifiant_de_document").exceptAll(b.select("identifiant_de_document")).count() == 0
    k = a.count()
    assert abs(k - 0.1 * n) <= 3 * math.sqrt(0.09 * n)


def test_approximations_stay_within_bounds(spark, small):
    _, _, fact = small
    approx = {r["annee"]: r for r in M.location_year_stats_approx(fact, ["annee"]).collect()}
    exact = {r["annee"]: r for r in M.location_year_stats(fact, ["annee"]).collect()}
    assert set(approx) == set(exact)
    priced = fact.where("has_prix = 1")
    for year in exact:
        prices = sorted(float(r[0]) for r in priced.where(F.col("annee") == year).select("valeur_fonciere").collect())
        n = len(prices)
        got = approx[year]["prix_median"]
        ranks = [i for i, p in enumerate(prices) if round(p) == got]
        assert ranks and min(abs(i - (n - 1) / 2) for i in ranks) <= 0.01 * n + 1
        assert approx[year]["nb_transactions"] == exact[year]["nb_transactions"]
        assert approx[year]["prix_moyen"] == exact[year]["prix_moyen"]
    distinct = {r["annee"]: r for r in jobs.approx_distinct_communes(spark, small[0]).collect()}
    truth = fact.groupBy("annee").agg(F.count_distinct("commune").alias("names")).collect()
    for r in truth:
        assert abs(distinct[r["annee"]]["names_estimate"] - r["names"]) <= 0.05 * r["names"]


def test_refresh_twice_gives_identical_marts(spark, small, warehouse):
    tables, _, _ = small
    lines = mutation_lines(spark, tables)
    first = refresh_marts(spark, lines, warehouse).collect()
    second = refresh_marts(spark, lines, warehouse).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    listing = {(r["layer"], r["object_name"]): r for r in publish_layers(spark, lines, warehouse).collect()}
    assert listing[("staging", "stg_mutations")]["kind"] == "view"
    assert listing[("marts", "agg_communes")]["row_count"] == len(first)
    assert {k for k in listing if k[0] == "raw"} == {
        ("raw", "valeurs_2020_s2"), ("raw", "valeurs_2021"), ("raw", "valeurs_2022"), ("raw", "valeurs_2023")
    }


def test_exact_medians_of_the_aggregate(spark, small):
    _, _, fact = small
    agg = {tuple(r[k] for k in ("code_commune", "commune", "code_departement", "annee")): r for r in M.commune_year_stats(fact).collect()}
    med = exact_quantiles(fact.where("has_prix = 1"), ["code_commune", "commune", "code_departement", "annee"], {"p": F.col("valeur_fonciere")}, [0.5])
    for r in med.collect():
        key = (r["code_commune"], r["commune"], r["code_departement"], r["annee"])
        assert agg[key]["prix_median"] == int(r["p_p50"].quantize(1, rounding="ROUND_HALF_UP"))
