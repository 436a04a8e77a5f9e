"""Marts: the residential transactions fact and location-by-year statistics.

Fact rules, in order (the order changes the answer):

1. residential sales: nature exactly 'Vente', price strictly between the
   bounds, type exactly 'Maison' or 'Appartement';
2. one row per document id: the line with the largest built area, null
   areas last;
3. the price-per-m² band: the kept row stays if its area is null or 0, or
   its price per m² lies in the band; a failing row is not replaced.

The id ranking is a top-1 window, which Spark plans as a group limit on both
sides of the shuffle, so even an id shared by many lines sends at most one row
per map task across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedflow.functions.rounding import round_ratio
from deedflow.operators.quantiles import exact_quantiles
from deedflow.schemas import COMMUNE_KEYS, RESIDENTIAL_TYPES, STAGED_COLUMNS, UNIT_PRICE_TYPE

PRICE_BOUNDS = (1000, 50_000_000)  # strict lower and upper price bounds, euros
UNIT_PRICE_BAND = (500, 30_000)  # inclusive price-per-m² band, euros


def is_residential_sale(
    price_bounds: tuple[int, int] = PRICE_BOUNDS, types: list[str] = RESIDENTIAL_TYPES
) -> Column:
    lo, hi = price_bounds
    price = F.col("valeur_fonciere")
    return (
        (F.col("nature_mutation") == F.lit("Vente"))
        & (price > F.lit(lo))
        & (price < F.lit(hi))
        & F.col("type_local").isin(types)
    )


def residential_sales(staged: DataFrame, price_bounds: tuple[int, int] = PRICE_BOUNDS) -> DataFrame:
    """Staged rows that are residential sales within the strict price bounds."""
    return staged.where(F.coalesce(is_residential_sale(price_bounds), F.lit(False)))


def _id_rank_order(staged_columns: list[str]) -> list[Column]:
    order = [F.col("surface_reelle_bati").desc_nulls_last()]
    # Lineage breaks ties so that reruns keep the same row; without it, any
    # remaining staged column does.
    ties = ["source_name", "line_no"] if "line_no" in staged_columns else [c for c in STAGED_COLUMNS if c != "loaded_at"]
    return order + [F.col(c).asc_nulls_last() for c in ties if c != "surface_reelle_bati"]


def rank_by_area(sales: DataFrame, key: str = "identifiant_de_document") -> DataFrame:
    """Add ``__id_rank``: 1 for the line each id keeps (largest area, nulls last)."""
    window = Window.partitionBy(key).orderBy(*_id_rank_order(sales.columns))
    return sales.withColumn("__id_rank", F.row_number().over(window))


def dedupe_largest_area(sales: DataFrame, key: str = "identifiant_de_document") -> DataFrame:
    """One sale per id: the line with the largest built area, null areas last."""
    return rank_by_area(sales, key).where(F.col("__id_rank") == 1).drop("__id_rank")


def unit_price(price: Column | None = None, area: Column | None = None) -> Column:
    """Price per m² to 6 decimals (half up) when the area is positive, else null."""
    price = F.col("valeur_fonciere") if price is None else price
    area = F.col("surface_reelle_bati") if area is None else area
    return F.when(area > 0, (price / area).cast(UNIT_PRICE_TYPE))


def in_unit_price_band(band: tuple[int, int] = UNIT_PRICE_BAND) -> Column:
    """True when the area is null or 0, or price / area lies in the inclusive band.

    Compared as whole numbers (lo·area <= price <= hi·area), so no rounding
    of the quotient can move a row across a bound; negative areas fail, and so
    does an area too large to multiply.
    """
    lo, hi = band
    price = F.col("valeur_fonciere")
    area = F.col("surface_reelle_bati")
    least, most = (F.try_multiply(area, F.lit(bound)) for bound in (lo, hi))
    inside = (area > 0) & (price >= least) & (price <= most)
    return area.isNull() | (area == 0) | F.coalesce(inside, F.lit(False))


def unit_price_band(kept: DataFrame, band: tuple[int, int] = UNIT_PRICE_BAND) -> DataFrame:
    """Kept sales inside the band, with ``prix_m2``."""
    return kept.where(in_unit_price_band(band)).withColumn("prix_m2", unit_price())


def fact_columns(df: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """Project sales onto the fact's columns, behind ``carried`` ones."""
    date = F.col("date_mutation")
    return df.select(
        *(carried or []),
        "identifiant_de_document",
        "date_mutation",
        F.year(date).alias("annee"),
        F.month(date).alias("mois"),
        F.quarter(date).alias("trimestre"),
        "nature_mutation",
        "valeur_fonciere",
        "code_postal",
        "commune",
        "code_departement",
        "code_commune",
        "type_local",
        "surface_reelle_bati",
        "nombre_pieces_principales",
        "surface_terrain",
        "nombre_de_lots",
        unit_price().alias("prix_m2"),
        F.when(F.col("valeur_fonciere") > 0, 1).otherwise(0).alias("has_prix"),
        F.when(F.col("surface_reelle_bati") > 0, 1).otherwise(0).alias("has_surface"),
        "source_file",
        "loaded_at",
    )


def build_fact(
    staged: DataFrame,
    price_bounds: tuple[int, int] = PRICE_BOUNDS,
    band: tuple[int, int] = UNIT_PRICE_BAND,
    key: str = "identifiant_de_document",
) -> DataFrame:
    """The residential transactions fact, one row per document id."""
    kept = dedupe_largest_area(residential_sales(staged, price_bounds), key)
    return fact_columns(kept.where(in_unit_price_band(band)))


def fact_rejects(
    staged: DataFrame,
    price_bounds: tuple[int, int] = PRICE_BOUNDS,
    band: tuple[int, int] = UNIT_PRICE_BAND,
    key: str = "identifiant_de_document",
) -> DataFrame:
    """Every staged row that is not its id's fact row, with the first reason that applies.

    The line each id keeps comes from the group-limited top-1 ranking; the
    other lines of the id are found by joining on the lines' unique key
    (``source_name``, ``line_no``), so an id with very many lines never has
    to be sorted in one task.
    """
    lo, hi = price_bounds
    price = F.col("valeur_fonciere")
    sale = F.coalesce(is_residential_sale(price_bounds), F.lit(False))
    sales = staged.where(sale)
    screened = staged.where(~sale).select(
        "source_file",
        key,
        F.when(F.coalesce(F.col("nature_mutation") != F.lit("Vente"), F.lit(True)), F.lit("not_sale"))
        .when(price.isNull() | (price <= F.lit(lo)) | (price >= F.lit(hi)), F.lit("price_out_of_bounds"))
        .otherwise(F.lit("not_residential"))
        .alias("reason"),
    )
    lineage = ["source_name", "line_no"]
    if all(c in sales.columns for c in lineage):
        kept = dedupe_largest_area(sales, key).select(*lineage, F.lit(True).alias("__kept"), in_unit_price_band(band).alias("__in_band"))
        ranked = sales.join(kept, lineage, "left").select(
            "source_file",
            key,
            F.when(F.col("__kept").isNull(), F.lit("duplicate_id"))
            .when(~F.col("__in_band"), F.lit("unit_price_band"))
            .alias("reason"),
        )
    else:
        ranked = rank_by_area(sales, key).select(
            "source_file",
            key,
            F.when(F.col("__id_rank") > 1, F.lit("duplicate_id"))
            .when(~in_unit_price_band(band), F.lit("unit_price_band"))
            .alias("reason"),
        )
    return screened.unionByName(ranked.where(F.col("reason").isNotNull()))


def location_year_stats(fact: DataFrame, keys: list[str] = COMMUNE_KEYS) -> DataFrame:
    """Sales counts, exact medians, means, extremes and type counts per key group.

    Reads fact rows with ``has_prix = 1``; null keys form their own groups.
    Price measures are whole euros rounded half away from zero; price-per-m²
    measures ignore null ``prix_m2``; area measures use non-null areas
    (zeros included) rounded to one decimal.
    """
    priced = fact.where(F.col("has_prix") == 1)
    price = F.col("valeur_fonciere")
    m2 = F.col("prix_m2")
    area = F.col("surface_reelle_bati")
    sums = priced.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("nb_transactions"),
        F.sum(price).alias("__price_sum"),
        F.count(price).alias("__price_n"),
        F.min(price).alias("__price_min"),
        F.max(price).alias("__price_max"),
        F.sum(m2).alias("__m2_sum"),
        F.count(m2).alias("__m2_n"),
        F.sum(area).alias("__area_sum"),
        F.count(area).alias("__area_n"),
        F.count_if(F.col("type_local") == F.lit("Maison")).alias("nb_maisons"),
        F.count_if(F.col("type_local") == F.lit("Appartement")).alias("nb_appartements"),
    )
    medians = exact_quantiles(
        priced,
        keys,
        {"prix_median": price, "prix_m2_median": m2, "surface_mediane": area},
        [0.5],
    )
    joined = sums.join(medians, [sums[k].eqNullSafe(medians[k]) for k in keys], "left")
    return joined.select(
        *[sums[k] for k in keys],
        "nb_transactions",
        F.round(F.col("prix_median_p50"), 0).cast("long").alias("prix_median"),
        round_ratio(F.col("__price_sum"), F.col("__price_n")).cast("long").alias("prix_moyen"),
        F.col("__price_min").cast("long").alias("prix_min"),
        F.col("__price_max").cast("long").alias("prix_max"),
        F.round(F.col("prix_m2_median_p50"), 0).cast("long").alias("prix_m2_median"),
        round_ratio(F.col("__m2_sum"), F.col("__m2_n"), 0, 6).cast("long").alias("prix_m2_moyen"),
        F.round(F.col("surface_mediane_p50"), 1).cast("double").alias("surface_mediane"),
        round_ratio(F.col("__area_sum"), F.col("__area_n"), 1).cast("double").alias("surface_moyenne"),
        "nb_maisons",
        "nb_appartements",
    )


def commune_year_stats(fact: DataFrame) -> DataFrame:
    """Municipality-by-year statistics: the published aggregate mart."""
    return location_year_stats(fact, COMMUNE_KEYS)


def location_year_stats_approx(fact: DataFrame, keys: list[str] = COMMUNE_KEYS, accuracy: int = 10_000) -> DataFrame:
    """As ``location_year_stats`` with mergeable-sketch medians.

    ``percentile_approx`` returns an input value whose rank is within
    ``n / accuracy`` of the median's, with memory bounded per group however
    large the group grows.
    """
    priced = fact.where(F.col("has_prix") == 1)
    price = F.col("valeur_fonciere")
    m2 = F.col("prix_m2")
    area = F.col("surface_reelle_bati")
    out = priced.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("nb_transactions"),
        F.percentile_approx(price, 0.5, accuracy).alias("__price_med"),
        F.sum(price).alias("__price_sum"),
        F.count(price).alias("__price_n"),
        F.min(price).alias("__price_min"),
        F.max(price).alias("__price_max"),
        F.percentile_approx(m2, 0.5, accuracy).alias("__m2_med"),
        F.sum(m2).alias("__m2_sum"),
        F.count(m2).alias("__m2_n"),
        F.percentile_approx(area, 0.5, accuracy).alias("__area_med"),
        F.sum(area).alias("__area_sum"),
        F.count(area).alias("__area_n"),
        F.count_if(F.col("type_local") == F.lit("Maison")).alias("nb_maisons"),
        F.count_if(F.col("type_local") == F.lit("Appartement")).alias("nb_appartements"),
    )
    return out.select(
        *keys,
        "nb_transactions",
        F.round(F.col("__price_med"), 0).cast("long").alias("prix_median"),
        round_ratio(F.col("__price_sum"), F.col("__price_n")).cast("long").alias("prix_moyen"),
        F.col("__price_min").cast("long").alias("prix_min"),
        F.col("__price_max").cast("long").alias("prix_max"),
        F.round(F.col("__m2_med"), 0).cast("long").alias("prix_m2_median"),
        round_ratio(F.col("__m2_sum"), F.col("__m2_n"), 0, 6).cast("long").alias("prix_m2_moyen"),
        F.round(F.col("__area_med"), 1).cast("double").alias("surface_mediane"),
        round_ratio(F.col("__area_sum"), F.col("__area_n"), 1).cast("double").alias("surface_moyenne"),
        "nb_maisons",
        "nb_appartements",
    )


__all__ = [
    "PRICE_BOUNDS",
    "UNIT_PRICE_BAND",
    "build_fact",
    "commune_year_stats",
    "dedupe_largest_area",
    "fact_columns",
    "fact_rejects",
    "in_unit_price_band",
    "location_year_stats",
    "location_year_stats_approx",
    "rank_by_area",
    "residential_sales",
    "unit_price",
    "unit_price_band",
]

