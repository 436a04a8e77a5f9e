"""A sales fact with one row per deed, however many lines and homes the deed covers.

The transactions fact keeps one line per document id, so a sale of a house with
a flat counts as its larger part.  Here the lines of a deed are added up, and
lines without an id are brought together by date, price and place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.functions.parsing import clean_text, period_of_file
from deedflow.operators.marts import residential_sales, unit_price_band
from deedflow.operators.staging import type_lines
from deedflow.schemas import RAW_COLUMNS

ID = "identifiant_de_document"
DEED_KEYS = ["source_file", ID, "date_mutation", "valeur_fonciere", "code_departement", "code_commune", "code_voie"]

PARCEL = ["prefixe_de_section", "section", "no_plan"]


def current_lines(lines: DataFrame) -> DataFrame:
    """Lines without repeats; of an id that several files carry, only those of the last file.

    Lines without an id take no part in the join, so they don't gather in one task.
    """
    named = lines.select("source_name", *RAW_COLUMNS).distinct().withColumn(ID, clean_text(ID))
    with_id = named.where(F.col(ID).isNotNull())
    last = with_id.groupBy(ID).agg(F.max("source_name").alias("source_name"))
    return with_id.join(last, [ID, "source_name"], "left_semi").unionByName(named.where(F.col(ID).isNull()))


def deed_sales_fact(lines: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Residential sales per deed: homes sold, their area together and the price per m².

    Deeds whose areas add up to a number too large to hold are left out, as any
    deed outside the band is.  ``carried`` names staged columns to keep from the
    deed's first residential line; a deed of a single home has no other.
    """
    tagged = current_lines(lines).select(
        "*",
        period_of_file("source_name").alias("source_file"),
        F.lit(None).cast("long").alias("line_no"),
        F.col(ID).isNull().alias("is_fallback"),
    )
    sales = residential_sales(type_lines(tagged).where(F.col("date_mutation").isNotNull()))
    first = [F.min(F.struct(*carried)).alias("first")] if carried else []
    deeds = sales.groupBy(*DEED_KEYS).agg(
        F.count_if(F.col("type_local") == "Maison").alias("houses"),
        F.count_if(F.col("type_local") == "Appartement").alias("flats"),
        F.try_sum("surface_reelle_bati").cast("decimal(38,0)").alias("surface_reelle_bati"),
        F.count("surface_reelle_bati").alias("areas"),
        *first,
    )
    summed = deeds.where(F.col("surface_reelle_bati").isNotNull() | (F.col("areas") == 0))
    return unit_price_band(summed).select(
        *DEED_KEYS,
        F.year("date_mutation").alias("annee"),
        "houses",
        "flats",
        F.col("surface_reelle_bati").alias("built_area"),
        "prix_m2",
        *[f"first.{c}" for c in carried],
    )


def single_homes(deeds: DataFrame) -> DataFrame:
    """Deeds that sell one house or flat of known area, with its ``kind``: the sales whose price is that of a home."""
    one = deeds.where((F.col("houses") + F.col("flats") == 1) & (F.col("built_area") > 0))
    return one.withColumn("kind", F.when(F.col("houses") == 1, F.lit("house")).otherwise(F.lit("flat")))
