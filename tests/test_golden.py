"""The golden lines through staging, the fact, the aggregate, reports and checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from deedflow.operators import marts as M
from deedflow.operators import quality as Q
from deedflow.operators import reports as R
from deedflow.operators import staging as S
from deedflow.schemas import AGG_COLUMNS, FACT_SCHEMA, STAGED_COLUMNS

from .golden import EXPECTED_AGG, golden_lines

LOADED_AT = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def chain(spark):
    lines = golden_lines(spark)
    staged = S.staged_with_lineage(lines, LOADED_AT).cache()
    fact = M.build_fact(staged).cache()
    agg = M.commune_year_stats(fact).cache()
    return lines, staged, fact, agg


def test_stage_counts_and_schema(chain):
    lines, staged, fact, agg = chain
    assert lines.count() == 20
    assert staged.count() == 19
    assert fact.count() == 9
    assert agg.count() == 6
    assert staged.select(*STAGED_COLUMNS).columns == STAGED_COLUMNS
    assert [(f.name, f.dataType) for f in fact.schema.fields] == [(f.name, f.dataType) for f in FACT_SCHEMA.fields]


def test_fact_rows(chain):
    _, _, fact, _ = chain
    by_price = {(r["valeur_fonciere"], r["type_local"]): r for r in fact.collect()}
    assert by_price[(Decimal(300000), "Maison")]["identifiant_de_document"] == "9001"
    assert by_price[(Decimal(300000), "Maison")]["surface_reelle_bati"] == Decimal(120)
    assert by_price[(Decimal(100001), "Appartement")]["prix_m2"] == Decimal("2000.020000")
    assert by_price[(Decimal(100000), "Appartement")]["prix_m2"] == Decimal("3333.333333")
    assert by_price[(Decimal(1001), "Maison")]["prix_m2"] is None
    assert by_price[(Decimal(80000), "Appartement")]["has_surface"] == 0
    assert "9002" not in {r["identifiant_de_document"] for r in fact.collect()}
    assert all(r["loaded_at"] == LOADED_AT for r in fact.collect())


def test_aggregate_rows(chain):
    _, _, _, agg = chain
    got = sorted(tuple(r) for r in agg.select(*AGG_COLUMNS).collect())
    assert got == sorted(EXPECTED_AGG)


def test_reports(chain):
    _, _, fact, agg = chain
    filtered = R.filter_fact(fact)
    kpi = R.headline_kpis(filtered).first()
    assert (kpi["nb_transactions"], kpi["prix_median"], kpi["prix_m2_median"], kpi["nb_communes"]) == (7, 100001.0, 2500.0, 2)
    yoy = {r["measure"]: r for r in R.year_over_year_change(fact).collect()}
    assert yoy["valeur_fonciere"]["label"] == "+100.0% vs 2022"
    assert yoy["prix_m2"]["label"] == "+566.7% vs 2022"
    assert [tuple(r) for r in R.volume_by_year(filtered).collect()] == [(2020, 1), (2021, 2), (2022, 1), (2023, 3)]
    assert [(r["type_local"], r["nb_transactions"]) for r in R.type_mix(filtered).collect()] == [("Appartement", 4), ("Maison", 3)]
    depts = [(r["code_departement"], round(r["prix_m2_median"], 6)) for r in R.top_departments(filtered).collect()]
    assert depts == [("971", 30000.0), ("2A", 3333.333333), ("01", 2000.01)]
    assert R.top_communes(R.reliable_communes(agg)).count() == 0


def test_empty_choices_select_nothing(chain):
    _, _, fact, _ = chain
    kpi = R.headline_kpis(R.filter_fact(fact, years=[])).first()
    assert (kpi["nb_transactions"], kpi["prix_median"], kpi["prix_m2_median"]) == (0, None, None)
    assert R.filter_fact(fact, types=[]).count() == 0
    assert R.filter_fact(fact, departments=["2A"]).count() == 2
    yoy = {r["measure"]: r for r in R.year_over_year_change(fact, years=[2023]).collect()}
    assert yoy["prix_m2"]["previous_value"] is None and yoy["prix_m2"]["label"] is None


def test_quality_suite(chain):
    _, staged, fact, agg = chain
    suite = {r["check_name"]: r for r in Q.quality_suite(staged, fact, agg).collect()}
    assert len(suite) == 9
    assert suite["unique_staging_identifiant_de_document"]["failures"] == 2
    assert suite["unique_staging_identifiant_de_document"]["status"] == "fail"
    assert all(r["status"] == "pass" for name, r in suite.items() if not name.startswith("unique_"))
    dupes = {r["identifiant_de_document"]: r["n"] for r in Q.check_unique(staged).collect()}
    assert dupes == {"9001": 4, "9002": 2}


def test_fact_rejects_explain_every_other_row(chain):
    _, staged, fact, _ = chain
    rejects = M.fact_rejects(staged)
    assert rejects.count() + fact.count() == staged.count()
    reasons = sorted(r["reason"] for r in rejects.collect())
    assert reasons.count("duplicate_id") == 3
    assert reasons.count("unit_price_band") == 2
    assert "not_sale" in reasons and "price_out_of_bounds" in reasons and "not_residential" in reasons


def test_staging_rejects(spark):
    rejects = S.staging_rejects(golden_lines(spark)).collect()
    assert [(r["raw_date"], r["reason"]) for r in rejects] == [("31/02/2022", "bad_date")]


def test_quality_checks_fail_when_they_should(spark):
    # Made-up aggregate rows that break the checks.
    agg = spark.createDataFrame(
        [("1", "A", "01", 2019, 0), ("1", "A", "01", 2019, None), ("1", "A", "01", None, 5)],
        "code_commune string, commune string, code_departement string, annee int, nb_transactions long",
    )
    accepted = Q.check_accepted_values(agg).collect()
    assert [(r["annee"], r["n"]) for r in accepted] == [(2019, 2)]
    assert Q.check_positive_counts(agg).count() == 1
    nulls = {r["column_name"]: r["failing_rows"] for r in Q.check_not_null({"aggregate": agg}, [("aggregate", "annee"), ("aggregate", "nb_transactions")]).collect()}
    assert nulls == {"annee": 1, "nb_transactions": 1}
