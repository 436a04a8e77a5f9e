"""Marts that follow deliveries, their history, and what the delivered columns look like."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from deedflow import jobs
from deedflow.operators.deeds import deed_sales_fact
from deedflow.operators.drift import delivery_drift
from deedflow.operators.headers import match_unknown_headers
from deedflow.operators.marts import PRICE_BOUNDS, UNIT_PRICE_BAND, build_fact, location_year_stats
from deedflow.operators.profiling import deed_summary
from deedflow.operators.quantiles import exact_quantiles
from deedflow.operators.staging import staged_with_lineage
from deedflow.plans.deliveries import CORRECTION_MARK, PROGRESS_TABLE, Deliveries
from deedflow.plans.history import VERSION_COLUMNS, arrived_lines, fact_versions, publish_history
from deedflow.plans.load import file_statuses
from deedflow.plans.medians import MaintainedMedians
from deedflow.plans.refresh import FACT_TABLE
from deedflow.plans.shared import shared_marts
from deedflow.schemas import NUMBER_COLUMNS, RAW_COLUMNS
from deedflow.sources.tables import landing_files, mutation_lines, raw_text

KEY = "identifiant_de_document"


@pytest.fixture(scope="module")
def given(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    marts = shared_marts(spark, tables)
    return marts.staged, marts.fact, raw_text(spark, tables), landing_files(spark, tables)


def test_one_run_and_two_runs_give_the_same_marts(spark, given, tmp_path):
    staged, fact, lines, listing = given
    whole = Deliveries(spark, staged, fact, f"{tmp_path}/once")
    steps = Deliveries(spark, staged, fact, f"{tmp_path}/steps")
    once = whole.apply(lines, listing)
    first = steps.apply(lines, listing.where(~F.col("path").contains(CORRECTION_MARK)))
    second = steps.apply(lines, listing)
    assert first.exceptAll(second).count() > 0
    assert once.exceptAll(second).count() == second.exceptAll(once).count() == 0
    commits = steps.store.log().count()
    again = steps.apply(lines, listing)
    assert again.exceptAll(second).count() == 0 and steps.store.log().count() == commits
    report = {r["file_name"]: r["status"] for r in steps.store.read("marts", PROGRESS_TABLE).collect()}
    assert report == {r["file_name"]: r["status"] for r in file_statuses(lines, listing).collect()}
    logged = steps.store.read("marts", "fct_corrections_log").collect()
    assert logged and any(r["old_price"] != r["new_price"] for r in logged)
    # The history ends with the same fact.
    standing = fact_versions(arrived_lines(staged, lines, listing)).where("valid_to IS NULL").select(*VERSION_COLUMNS)
    merged = whole.store.read("marts", FACT_TABLE).select(*VERSION_COLUMNS)
    assert standing.exceptAll(merged).count() == merged.exceptAll(standing).count() == 0


def plain_fact(lines: list, at) -> dict:
    """The fact's ids at a time, each with its line's place, by going through all lines."""
    by_id: dict[str, list] = {}
    for r in lines:
        if r["arrived"] <= at:
            by_id.setdefault(r[KEY], []).append(r)
    found = {}
    for key, known in by_id.items():
        known = [r for r in known if r["corrects"]] or known
        sales = [
            r for r in known
            if r["nature_mutation"] == "Vente" and r["valeur_fonciere"] is not None and r["type_local"] in ("Maison", "Appartement")
            and PRICE_BOUNDS[0] < r["valeur_fonciere"] < PRICE_BOUNDS[1]
        ]
        area = lambda r: r["surface_reelle_bati"]
        best = min(sales, key=lambda r: (area(r) is None, -(area(r) or 0), r["source_name"], r["line_no"]), default=None)
        if best and (not area(best) or UNIT_PRICE_BAND[0] <= best["valeur_fonciere"] / area(best) <= UNIT_PRICE_BAND[1]):
            found[key] = (best["date_mutation"], best["valeur_fonciere"], area(best), best["commune"])
    return found


def test_history_holds_the_fact_of_every_time(spark, given, tmp_path):
    staged, _, raw, listing = given
    arrived = arrived_lines(staged, raw, listing)
    lines = arrived.collect()
    versions = publish_history(spark, arrived, f"{tmp_path}/history").collect()
    times = sorted({r["arrived"] for r in lines})
    assert len(times) >= 5 and {r["valid_from"] for r in versions} <= set(times)
    for t in times:
        stood = [r for r in versions if r["valid_from"] <= t and (r["valid_to"] is None or r["valid_to"] > t)]
        shown = {r[KEY]: (r["date_mutation"], r["valeur_fonciere"], r["surface_reelle_bati"], r["commune"]) for r in stood}
        assert len(shown) == len(stood) and shown == plain_fact(lines, t)
        as_of = f"_as_of(TIMESTAMP '{t}')"
        assert spark.sql(f"SELECT count(*) FROM fct_transactions{as_of}").first()[0] == len(stood)
        totals = spark.sql(f"SELECT sum(nb_transactions), sum(prix_max) FROM agg_communes{as_of}").first()
        groups: dict[tuple, int] = {}
        for r in stood:
            group = (r["code_commune"], r["commune"], r["code_departement"], r["annee"])
            groups[group] = max(groups.get(group, 0), int(r["valeur_fonciere"]))
        assert tuple(totals) == (len(stood), sum(groups.values()))


def test_medians_follow_changes_and_read_touched_groups_only(spark, tmp_path):
    """Prices made up for the test: groups grow, shrink, move and vanish; one key is null."""
    measures = {"price": F.col("price")}
    medians = MaintainedMedians(spark, "towns", ["town"], measures, str(tmp_path))
    draw = random.Random(4)
    rows = [(draw.choice(["a", "b", None, "d"]), draw.randint(1, 30)) for _ in range(200)]
    table = lambda rows: spark.createDataFrame(rows, "town string, price int")
    medians.apply("first", table(rows), F.lit(1))
    taken = [r for r in rows if r[0] == "b"] + [r for r in rows if r[0] is None][:7]
    after = medians.apply("second", table(taken), F.lit(-1))
    assert medians.apply("second", table(taken), F.lit(-1)).exceptAll(after).count() == 0  # applied once
    left = list((Counter(rows) - Counter(taken)).elements())
    want = exact_quantiles(table(left), ["town"], measures, [0.5])
    assert after.exceptAll(want).count() == want.exceptAll(after).count() == 0 and want.count() == 3
    plan = spark.read.parquet(medians._counts()[0]).where("bucket IN (1)")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan


def test_followed_department_medians_equal_a_rebuild(spark, data_dir, given):
    staged, _, raw, listing = given
    found = jobs.maintained_medians(spark, f"{data_dir}/sf0.001")
    standing = fact_versions(arrived_lines(staged, raw, listing)).where("valid_to IS NULL")
    want = location_year_stats(standing, ["code_departement", "annee"]).select(found.columns)
    assert found.exceptAll(want).count() == want.exceptAll(found).count() == 0


def rows_of_texts(spark, texts: list[dict], path: bool):
    head = "path string, " if path else "source_name string, "
    rows = [("f", i, *[t.get(c) for c in RAW_COLUMNS]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, head + "line_no long, " + ", ".join(f"{c} string" for c in RAW_COLUMNS))


def test_drift_is_the_largest_gap_between_distributions(spark):
    """Values made up for the test: the delivery's areas are ten times too large, its rooms as usual, its prices missing."""
    usual = [{"surface_reelle_bati": str(20 + i % 90), "nombre_pieces_principales": str(i % 6), "valeur_fonciere": "1000,50"} for i in range(600)]
    new = [{"surface_reelle_bati": f"{10 * (20 + i % 90)}", "nombre_pieces_principales": str(i % 6), "valeur_fonciere": "NA"} for i in range(300)]
    found = {r["column_name"]: r for r in delivery_drift(rows_of_texts(spark, new, True), rows_of_texts(spark, usual, False)).collect()}
    assert sorted(found) == sorted(RAW_COLUMNS)
    for name in NUMBER_COLUMNS[1:]:
        a, b = ([float(t[name]) for t in side if name in t] for side in (new, usual))
        share = lambda values, x: sum(v <= x for v in values) / len(values)
        gap = max(abs(share(a, x) - share(b, x)) for x in a + b) if a and b else None
        assert found[name]["shift"] == (None if gap is None else pytest.approx(gap))
    assert found["valeur_fonciere"]["shift"] is None and (found["valeur_fonciere"]["filled"], found["valeur_fonciere"]["usual_filled"]) == (0, 1)
    assert {c for c, r in found.items() if r["drifted"]} == {"surface_reelle_bati", "valeur_fonciere"}


def test_columns_are_recognised_whatever_the_header_says(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    raw, listing, lines = raw_text(spark, tables), landing_files(spark, tables), mutation_lines(spark, tables)
    truth = {(r["path"], r["position"]): r["column_name"] for r in jobs.normalise_headers(spark, tables).collect()}
    found = match_unknown_headers(raw, listing, lines).collect()
    full = [r for r in found if r["filled"] >= 100]
    named = [r["column_name"] == truth[r["path"], r["position"]] for r in full if r["column_name"]]
    assert len(full) > 50 and sum(named) >= 0.9 * len(full) and len(named) - sum(named) <= 0.05 * len(full)
    assert all(r["column_name"] is None for r in found if r["filled"] == 0)
    # Fields in the opposite order under names that say nothing: the same columns at mirrored positions.
    path, width = "valeurs-2024-s1.txt", len(RAW_COLUMNS)
    mirrored = raw.where(F.col("path") == path).withColumn("text", F.array_join(F.reverse(F.split("text", r"\|", -1)), "|"))
    renamed = listing.where(F.col("path") == path).withColumn("header_text", F.lit("|".join(f"x{i}" for i in range(width))))
    turned = {r["position"]: r["column_name"] for r in match_unknown_headers(mirrored, renamed, lines).collect()}
    straight = {r["position"]: r["column_name"] for r in found if r["path"] == path}
    assert sum(turned[width + 1 - p] == name for p, name in straight.items()) >= width - 1  # lines with quoted bars differ


def test_an_oversized_area_drops_its_own_row_only(spark):
    """Deeds made up for the test: areas of 38 digits, alone and adding up to more than a number holds."""
    home = {"date_mutation": "05/03/2021", "nature_mutation": "Vente", "valeur_fonciere": "200000,00", "type_local": "Maison"}
    huge = "9" * 38
    texts = [home | {KEY: "900001", "surface_reelle_bati": huge}, home | {KEY: "900002", "surface_reelle_bati": "80"}]
    texts += [home | {KEY: "900003", "surface_reelle_bati": huge, "no_voie": str(i)} for i in range(2)]
    lines = rows_of_texts(spark, texts, False).withColumn("source_name", F.lit("valeurs-2021.txt"))
    staged = staged_with_lineage(lines)
    assert [r[KEY] for r in build_fact(staged).collect()] == ["900002"]
    assert {r[KEY]: r["built_area"] for r in deed_summary(staged).collect()}["900003"] is None
    assert [r[KEY] for r in deed_sales_fact(lines).collect()] == ["900002"]


def test_history_needs_no_column_that_the_fact_lacks(spark):
    columns = {  # a made-up sale
        "identifiant_de_document": "'7'", "date_mutation": "DATE'2021-02-03'", "nature_mutation": "'Vente'", "code_postal": "'69001'",
        "commune": "'LYON'", "code_departement": "'69'", "code_commune": "'381'", "type_local": "'Maison'", "source_file": "'2021'",
        "source_name": "'valeurs-2021.txt'", "line_no": "1L", "arrived": "TIMESTAMP'2022-01-01'", "corrects": "false", "loaded_at": "TIMESTAMP'2022-01-01'",
    }
    numbers = {"valeur_fonciere": 200000, "surface_reelle_bati": 100, "nombre_pieces_principales": 4, "surface_terrain": 0, "nombre_de_lots": 0}
    parts = [f"{v} AS {c}" for c, v in columns.items()] + [f"CAST({v} AS DECIMAL(38,0)) AS {c}" for c, v in numbers.items()]
    [version] = fact_versions(spark.range(1).selectExpr(*parts)).collect()
    assert (version["valeur_fonciere"], version["prix_m2"], version["valid_to"]) == (200000, 2000, None)
