"""Price indices that follow prices, not the mix of homes that happen to be sold.

``home_price_index`` weighs each quarter's medians as the base year's sales were
spread over departments and home types.  ``resale_index`` compares every site only
with itself, through sales of the same parcel in different quarters.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.operators.quantiles import exact_quantiles

QUARTER = ["annee", "trimestre"]
STRATUM = ["code_departement", "kind"]
SITE = ["code_departement", "code_commune", "prefixe_de_section", "section", "no_plan", "kind"]
OPTIONAL = "prefixe_de_section"  # parcels of most municipalities have none


def with_quarter(homes: DataFrame) -> DataFrame:
    return homes.withColumn("trimestre", F.quarter("date_mutation"))


def home_price_index(homes: DataFrame, base_year: int = 2021) -> DataFrame:
    """Price level per quarter with the base year's mix of homes; the base year's prices are about 100.

    ``homes`` are single homes (see ``deeds.single_homes``).  A stratum is a
    department and a type of home.  ``coverage`` is the share of the base year's
    sales in strata that were also sold in the quarter.  Without any such stratum
    ``indice`` is null; a base year without sales makes ``coverage`` null too.
    """
    sold = with_quarter(homes)
    based = sold.where(F.col("annee") == base_year)
    weights = based.groupBy(*STRATUM).agg(F.count(F.lit(1)).alias("w"))
    base = _same_stratum(weights, exact_quantiles(based, STRATUM, {"b": F.col("prix_m2")}, [0.5]))
    medians = _same_stratum(exact_quantiles(sold, [*QUARTER, *STRATUM], {"m": F.col("prix_m2")}, [0.5]), base)
    w, m, b = F.col("w"), F.col("m_p50").cast("double"), F.col("b_p50").cast("double")
    levels = medians.groupBy(*QUARTER).agg((100 * F.sum(w * m) / F.sum(w * b)).alias("indice"), F.sum(w).alias("covered"))
    counts = sold.groupBy(*QUARTER).agg(F.count(F.lit(1)).alias("nb_transactions"))
    whole = weights.agg(F.sum("w")).first()[0]
    coverage = F.coalesce("covered", F.lit(0)) / F.lit(whole).cast("long")
    return counts.join(levels, QUARTER, "left").select(*QUARTER, "indice", coverage.alias("coverage"), "nb_transactions")


def _same_stratum(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join by stratum; a missing department is one too."""
    named = right.select(*[F.col(c).alias(f"of_{c}") if c in STRATUM else c for c in right.columns])
    return left.join(named, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in STRATUM]).drop(*[f"of_{c}" for c in STRATUM])


def resale_index(homes: DataFrame, base_year: int = 2021, base_quarter: int = 1) -> DataFrame:
    """Price level per quarter from sites sold in several quarters; the base quarter is 100.

    ``homes`` are single homes with the columns of ``SITE``; those without a
    parcel are left out.  Every site and every quarter has an effect on the
    logarithm of the price per m², fitted by least squares.  Sites are solved
    where they lie: what they leave over is one sum for each two quarters, so
    the equations that reach the driver don't grow with the sales.  ``indice``
    is null for quarters that no chain of sites links to the base.
    """
    known = with_quarter(homes).where(" AND ".join(f"{c} IS NOT NULL" for c in SITE if c != OPTIONAL))
    number = (F.col("annee") * 4 + F.col("trimestre") - 1).alias("quarter")
    sums = known.groupBy(*SITE, number).agg(F.count(F.lit(1)).alias("n"), F.sum(F.log(F.col("prix_m2").cast("double"))).alias("y"))
    # One entry per quarter, however many sales a site has.
    sites = sums.groupBy(*SITE).agg(F.collect_list(F.struct("quarter", "n", "y")).alias("sold"))
    total = lambda field: F.aggregate("sold", F.lit(0.0), lambda s, q: s + q[field])
    resold = sites.where(F.size("sold") > 1).withColumn("homes", total("n")).withColumn("level", total("y") / F.col("homes"))
    each = resold.select("sold", "homes", "level", F.inline("sold"))
    right = each.groupBy("quarter").agg(F.sum("n").alias("resales"), F.sum(F.col("y") - F.col("n") * F.col("level")).alias("y"))
    other = F.explode("sold").alias("other")
    pairs = each.select("quarter", "n", "homes", other).groupBy("quarter", F.col("other.quarter").alias("other"))
    shared = pairs.agg(F.sum(F.col("n") * F.col("other.n") / F.col("homes")).alias("shared"))
    levels = _solve(right.collect(), shared.collect(), base_year * 4 + base_quarter - 1)  # one row for each two quarters
    spark = homes.sparkSession
    found = F.broadcast(spark.createDataFrame(levels, "annee int, trimestre int, indice double, nb_resales long"))
    quarters = known.select(*QUARTER).distinct()
    at_base = (F.col("annee") == base_year) & (F.col("trimestre") == base_quarter)
    return quarters.join(found, QUARTER, "left").select(
        *QUARTER,
        F.when(at_base, F.lit(100.0)).otherwise(F.col("indice")).alias("indice"),
        F.coalesce("nb_resales", F.lit(0)).cast("long").alias("nb_resales"),
    )


def _solve(right: list, shared: list, base: int) -> list[tuple]:
    """Rows of the index for quarters with resales, from the normal equations without the sites."""
    quarters = sorted(r["quarter"] for r in right)
    at = {q: i for i, q in enumerate(quarters)}
    matrix, y = np.zeros((len(at), len(at))), np.zeros(len(at))
    for r in right:
        matrix[at[r["quarter"]], at[r["quarter"]]] += r["resales"]
        y[at[r["quarter"]]] = r["y"]
    for r in shared:
        matrix[at[r["quarter"]], at[r["other"]]] -= r["shared"]
    linked, ahead = set(), [at[base]] if base in at else []
    while ahead:
        i = ahead.pop()
        if i not in linked:
            linked.add(i)
            ahead += np.flatnonzero(matrix[i]).tolist()
    levels: dict[int, float] = {}
    if linked:
        free = sorted(linked - {at[base]})
        levels = dict(zip(free, np.linalg.solve(matrix[np.ix_(free, free)], y[free]).tolist(), strict=True)) | {at[base]: 0.0}
    index = lambda i: 100 * float(np.exp(levels[i])) if i in levels else None
    return [(r["quarter"] // 4, r["quarter"] % 4 + 1, index(at[r["quarter"]]), int(r["resales"])) for r in right]
