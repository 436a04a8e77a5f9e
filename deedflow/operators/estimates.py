"""Price estimates for homes, learned from earlier sales.

The logarithm of a home's price per m² is taken as the sum of a common level, slopes
for time, area and type, and an effect of the department, of the municipality within
it and of the street within that.  Each place's effect is drawn towards none by how
little its sales tell against their scatter, so a street with two sales adds little
to its municipality, and a home in an unknown street or municipality is valued by
the next larger place.

Sales are read once and summed per street; everything after that works on those sums.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.operators.deeds import DEED_KEYS
from deedflow.operators.marts import UNIT_PRICE_BAND

PLACES = [["code_departement"], ["code_departement", "code_commune"], ["code_departement", "code_commune", "code_voie"]]
SLOPES = ["years", "size", "house"]
UNKNOWN = math.log(math.sqrt(UNIT_PRICE_BAND[0] * UNIT_PRICE_BAND[1]))  # level without any earlier sale


def _with_features(homes: DataFrame, year: int) -> DataFrame:
    """Adds what the slopes apply to: years before the estimated one, size, and whether it is a house."""
    start = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    return homes.withColumns(
        {
            "years": F.date_diff("date_mutation", start) / 365.25,
            "size": F.log(F.col("built_area").cast("double")),
            "house": (F.col("kind") == "house").cast("double"),
        }
    )


def _product(a: str, b: str) -> str:
    return "__" + "_x_".join(sorted((a, b)))


def _sums(sold: DataFrame) -> DataFrame:
    """Per street: sales, and sums of the log price, the features and all their products."""
    names = ["y", *SLOPES]
    products = {_product(a, b): F.sum(F.col(a) * F.col(b)) for i, a in enumerate(names) for b in names[i:]}
    totals = {f"__{a}": F.sum(a) for a in names}
    return sold.groupBy(*PLACES[-1]).agg(F.count(F.lit(1)).alias("n"), *[c.alias(k) for k, c in (totals | products).items()])


def _slopes(streets: DataFrame) -> list[float]:
    """Least-squares slopes within municipalities, so that dear places selling more in some year don't count as a trend."""
    names = ["y", *SLOPES]
    columns = [c for c in streets.columns if c.startswith("__")]
    towns = streets.groupBy(*PLACES[1]).agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in columns])
    within = [
        F.sum(F.col(_product(a, b)) - F.col(f"__{a}") * F.col(f"__{b}") / F.col("n")).alias(_product(a, b)) for i, a in enumerate(names) for b in names[i:]
    ]
    moments = towns.agg(*within).first()
    matrix = np.array([[moments[_product(a, b)] or 0.0 for b in SLOPES] for a in SLOPES])
    return np.linalg.lstsq(matrix, np.array([moments[_product("y", a)] or 0.0 for a in SLOPES]), rcond=1e-9)[0].tolist()


def _shrinkage(groups: DataFrame) -> float:
    """Sales that a place needs for its effect to count half: the scatter within places over that between them."""
    mean = F.col("total") / F.col("n")
    t = groups.agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("places"),
        F.sum("squares").alias("squares"),
        F.sum("total").alias("total"),
        F.sum(F.col("total") * mean).alias("between"),
        F.sum(F.col("n") * F.col("n")).alias("weights"),
    ).first()
    n, places = t["n"] or 0, t["places"]
    if n <= places or places < 2:
        return math.inf
    within = (t["squares"] - t["between"]) / (n - places)
    between = (t["between"] - t["total"] ** 2 / n - (places - 1) * within) / (n - t["weights"] / n)
    return within / between if between > 0 else math.inf


def _place_effects(streets: DataFrame) -> list[DataFrame]:
    """Per level of ``PLACES``, each place's ``effect`` on top of the larger places around it."""
    effects = []
    rest = streets
    for place in PLACES:
        known = rest.where(" AND ".join(f"{c} IS NOT NULL" for c in place))
        groups = known.groupBy(*place).agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares"))
        half = _shrinkage(groups)
        effect = (F.col("total") / (F.col("n") + F.lit(half))).alias("effect")
        effects.append(groups.select(*place, effect))
        e = F.coalesce("effect", F.lit(0.0))
        rest = rest.join(effects[-1], place, "left").select(
            *PLACES[-1], "n", (F.col("total") - F.col("n") * e).alias("total"), (F.col("squares") - 2 * e * F.col("total") + F.col("n") * e * e).alias("squares")
        )
    return effects


def _explained(slopes: list[float], of: str = "{}") -> Column:
    """What the slopes make of the features, or of their sums named by the pattern ``of``."""
    return sum((F.col(of.format(name)) * slope for name, slope in zip(SLOPES, slopes, strict=True)), F.lit(0.0))


def estimate_home_prices(homes: DataFrame, year: int = 2023) -> DataFrame:
    """Estimated price of every home sold in ``year``, from sales of earlier years only.

    ``homes`` are single homes (see ``deeds.single_homes``).  ``estimate`` is never
    null and always above 0; without any earlier sale it rests on the middle of
    the plausible prices per m².
    """
    earlier = homes.where(F.col("annee") < year).withColumn("y", F.log(F.col("prix_m2").cast("double")))
    streets = _sums(_with_features(earlier, year))
    slopes = _slopes(streets)
    level = streets.agg(F.sum(F.col("__y") - _explained(slopes, "__{}")) / F.sum("n")).first()[0]
    # Sums of what slopes and level leave over, and of its squares.
    total = F.col("__y") - _explained(slopes, "__{}")
    cross = sum((F.col(_product("y", name)) * slope for name, slope in zip(SLOPES, slopes, strict=True)), F.lit(0.0))
    square = sum((F.col(_product(a, b)) * p * q for a, p in zip(SLOPES, slopes) for b, q in zip(SLOPES, slopes)), F.lit(0.0))
    base = F.lit(UNKNOWN if level is None else level)
    rest = streets.select(
        *PLACES[-1],
        "n",
        (total - F.col("n") * base).alias("total"),
        (F.col(_product("y", "y")) - 2 * cross + square - 2 * base * total + F.col("n") * base * base).alias("squares"),
    )
    valued = _with_features(homes.where(F.col("annee") == year), year).withColumn("log_price", base + _explained(slopes))
    for place, effects in zip(PLACES, _place_effects(rest), strict=True):
        valued = valued.join(effects, place, "left")
        valued = valued.withColumn("log_price", F.col("log_price") + F.coalesce("effect", F.lit(0.0))).drop("effect")
    estimate = F.exp("log_price") * F.col("built_area").cast("double")
    return valued.select(*DEED_KEYS, "built_area", estimate.alias("estimate"))
