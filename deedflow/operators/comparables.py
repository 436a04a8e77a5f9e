"""Comparable sales: for each home of a year, the earlier sales nearest to it in place, type and area."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedflow.operators.deeds import DEED_KEYS

MARKET = ["code_departement", "code_commune", "kind"]


def comparable_sales(homes: DataFrame, year: int = 2023, wanted: int = 5) -> DataFrame:
    """The ``wanted`` closest sales before ``year`` for each home sold in it, closest first.

    ``homes`` are single homes (see ``deeds.single_homes``).  Comparable homes lie
    in the same municipality and are of the same type; the nearest built area
    comes first, then the latest sale, the smaller area and the lower price.

    Homes are never compared one by one.  Each market keeps a scale of its
    distinct areas with the best sales of each; every distinct area asked for
    finds its place on that scale, looks at the neighbouring areas, and shares
    the answer among all homes of that area.
    """
    known = homes.where(" AND ".join(f"{c} IS NOT NULL" for c in MARKET))
    earlier = known.where(F.col("annee") < year).select(*MARKET, "built_area", "date_mutation", "valeur_fonciere")
    best_first = Window.partitionBy(*MARKET, "built_area").orderBy(F.desc("date_mutation"), "valeur_fonciere")
    best = earlier.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= wanted)
    sale = F.struct(F.col("date_mutation").alias("date"), F.col("built_area").alias("area"), F.col("valeur_fonciere").alias("price"))
    offered = best.groupBy(*MARKET, "built_area").agg(F.collect_list(sale).alias("sales"))

    subjects = known.where(F.col("annee") == year)
    asked = subjects.select(*MARKET, "built_area").distinct()
    up_to = Window.partitionBy(*MARKET).orderBy("built_area", F.col("sales").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    scale = offered.unionByName(asked, allowMissingColumns=True).withColumn("place", F.count("sales").over(up_to))
    # The nearest sales stand at this place or below it, or above it, as many places away as sales are wanted.
    neighbours = F.explode(F.sequence(F.col("place") - wanted + 1, F.col("place") + wanted))
    looking = scale.where(F.col("sales").isNull()).select(*MARKET, "built_area", neighbours.alias("place"))
    near = looking.join(scale.where(F.col("sales").isNotNull()).select(*MARKET, "place", "sales"), [*MARKET, "place"])
    closest = F.struct(
        F.abs(F.col("sale.area") - F.col("built_area")).alias("gap"),
        F.date_diff(F.lit("1970-01-01").cast("date"), F.col("sale.date")).alias("age"),
        F.col("sale.area").alias("area"),
        F.col("sale.price").alias("price"),
        F.col("sale.date").alias("date"),
    )
    ranked = near.withColumn("sale", F.explode("sales")).groupBy(*MARKET, "built_area")
    answers = ranked.agg(F.slice(F.sort_array(F.collect_list(closest)), 1, wanted).alias("found"))
    return (
        subjects.join(answers, [*MARKET, "built_area"])
        .select(*DEED_KEYS, "built_area", F.posexplode("found").alias("at", "sale"))
        .select(
            *DEED_KEYS,
            (F.col("at") + 1).cast("int").alias("position"),
            "built_area",
            F.col("sale.date").alias("comparable_date"),
            F.col("sale.area").alias("comparable_area"),
            F.col("sale.price").alias("comparable_price"),
        )
    )
