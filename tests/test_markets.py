"""Price indices and estimates: least squares against a plain solver, and errors against a plain estimate."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np
import pytest

from deedflow import jobs
from deedflow.operators.deeds import DEED_KEYS
from deedflow.operators.estimates import estimate_home_prices
from deedflow.operators.indices import home_price_index, resale_index
from deedflow.plans.shared import shared_homes

SCHEMA = (
    "source_file string, identifiant_de_document string, date_mutation date, valeur_fonciere decimal(38,0), "
    "code_departement string, code_commune string, code_voie string, annee int, built_area decimal(38,0), "
    "prix_m2 decimal(38,6), prefixe_de_section string, section string, no_plan string, kind string"
)


def home(number: int, year: int, quarter: int, price: float, plot: str | None = "1", kind: str = "flat", dep: str | None = "69") -> tuple:
    """A sale made up for the test: 100 m² at the given price per m²."""
    date, m2 = dt.date(year, 3 * quarter - 1, 10), Decimal(f"{price:.6f}")
    return (str(year), str(number), date, Decimal(round(price * 100)), dep, "1", "10", year, Decimal(100), m2, None, "AB", plot, kind)


def plain_index(sales: list[tuple[str, int, float]], base: int) -> dict[int, float | None]:
    """The index by least squares over one unknown per site and quarter, solved as a whole."""
    sites, quarters = sorted({s[0] for s in sales}), sorted({s[1] for s in sales})
    matrix = np.zeros((len(sales), len(sites) + len(quarters)))
    for i, (site, quarter, _) in enumerate(sales):
        matrix[i, sites.index(site)] = matrix[i, len(sites) + quarters.index(quarter)] = 1
    solved = np.linalg.lstsq(matrix, np.log([s[2] for s in sales]), rcond=None)[0][len(sites) :]
    linked, grown = {base}, True
    while grown:
        near = {q for site in sites if linked & (sold := {s[1] for s in sales if s[0] == site}) for q in sold}
        grown, linked = not near <= linked, linked | near
    level = lambda q: 100 * math.exp(solved[quarters.index(q)] - solved[quarters.index(base)])
    return {q: level(q) if q in linked else None for q in quarters}


def test_resale_index_is_the_least_squares_fit(spark):
    draw = random.Random(2)
    sales = [(f"p{draw.randint(1, 25)}", 2021 * 4 + draw.randint(0, 8), draw.uniform(900, 9000)) for _ in range(90)]
    # Two quarters linked to each other only, and a site sold once.
    sales += [("island", 2023 * 4 + 2, 1000.0), ("island", 2023 * 4 + 3, 2000.0), ("once", 2021 * 4 + 1, 29000.0)]
    rows = [home(i, q // 4, q % 4 + 1, price, site) for i, (site, q, price) in enumerate(sales)]
    rows.append(home(-1, 2021, 1, 29000, None))  # without a parcel
    found = {r["annee"] * 4 + r["trimestre"] - 1: r for r in resale_index(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = plain_index(sales, 2021 * 4)
    assert found.keys() == want.keys()
    for q, level in want.items():
        assert found[q]["indice"] == (None if level is None else pytest.approx(level, rel=1e-6))
        again = [s for s in sales if s[1] == q and any(t[0] == s[0] and t[1] != q for t in sales)]
        assert found[q]["nb_resales"] == len(again)


def test_price_index_ignores_the_mix(spark):
    """Flats at 1000 and houses at 3000 a m², both a tenth dearer a year later, when mostly houses are sold."""
    rows = [home(i, 2021, 1, 1000) for i in range(3)] + [home(9, 2021, 1, 3000, kind="house", dep=None)]
    rows += [home(20, 2022, 1, 1100)] + [home(i, 2022, 1, 3300, kind="house", dep=None) for i in range(30, 35)]
    rows += [home(40, 2023, 1, 9000, dep="01")]
    found = {r["annee"]: r for r in home_price_index(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[2021]["indice"] == pytest.approx(100) and found[2022]["indice"] == pytest.approx(110)
    assert found[2022]["coverage"] == 1 and found[2022]["nb_transactions"] == 6
    assert (found[2023]["indice"], found[2023]["coverage"]) == (None, 0)
    without_base = home_price_index(spark.createDataFrame(rows, SCHEMA), base_year=2019).collect()
    assert all(r["indice"] is None and r["coverage"] is None for r in without_base)


def middle_error(rows: list, estimates: list[float]) -> float:
    return float(np.median([abs(e - float(r["valeur_fonciere"])) / float(r["valeur_fonciere"]) for r, e in zip(rows, estimates, strict=True)]))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_estimates_beat_the_median_of_department_and_type(spark, data_dir, folder):
    homes = shared_homes(spark, f"{data_dir}/{folder}")
    known = homes.toPandas()
    earlier = known[known["annee"] < 2023]
    medians = earlier.groupby(["code_departement", "kind"], dropna=False)["prix_m2"].median().astype(float).to_dict()
    overall = float(earlier["prix_m2"].median())
    rows = homes.where("annee = 2023").collect()
    plain = [float(r["built_area"]) * medians.get((r["code_departement"], r["kind"]), overall) for r in rows]
    found = jobs.estimate_home_prices(spark, f"{data_dir}/{folder}").collect()
    assert len(found) == len(rows) and all(r["estimate"] > 0 for r in found)
    assert len({tuple(r[k] for k in DEED_KEYS) for r in found}) == len(rows)
    assert middle_error(found, [r["estimate"] for r in found]) < middle_error(rows, plain)


def test_estimates_fall_back_from_street_to_common_level(spark):
    rows = [home(i, 2021 + i % 2, 1 + i % 4, 2000 + i, dep=f"{i % 3}") for i in range(60)]
    unknown = [home(100, 2023, 1, 29999, dep="new"), home(101, 2023, 2, 29999, dep=None), home(102, 2023, 2, 501, dep="1")]
    found = estimate_home_prices(spark.createDataFrame(rows + unknown, SCHEMA)).collect()
    assert len(found) == 3 and all(150_000 < r["estimate"] < 260_000 for r in found)
    # Later prices change no estimate, and without earlier sales there is still one.
    assert all(r["estimate"] > 0 for r in estimate_home_prices(spark.createDataFrame(unknown, SCHEMA)).collect())
