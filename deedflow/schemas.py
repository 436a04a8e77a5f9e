"""Column lists and types shared by the staging layer, the marts and the reports.

The French column names are the data contract of the source files and of the
published tables, so they are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw columns of a yearly file after header normalisation, in file order.
RAW_COLUMNS: list[str] = [
    "identifiant_de_document",
    "reference_document",
    "no_disposition",
    "date_mutation",
    "nature_mutation",
    "valeur_fonciere",
    "no_voie",
    "btq",
    "type_de_voie",
    "code_voie",
    "voie",
    "code_postal",
    "commune",
    "code_departement",
    "code_commune",
    "prefixe_de_section",
    "section",
    "no_plan",
    "code_type_local",
    "type_local",
    "identifiant_local",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "surface_terrain",
    "nature_culture",
    "nature_culture_speciale",
    "nombre_de_lots",
    "code_service_ch",
    "no_volume",
    "surface_carrez_du_1er_lot",
]

# Source columns that the staging layer does not carry.
DROPPED_RAW_COLUMNS: list[str] = ["code_service_ch", "no_volume", "surface_carrez_du_1er_lot"]

# Number fields written with a decimal comma: price and both areas.
COMMA_DECIMAL_COLUMNS: list[str] = ["valeur_fonciere", "surface_reelle_bati", "surface_terrain"]

# Number fields parsed without turning commas into points.
PLAIN_NUMBER_COLUMNS: list[str] = ["nombre_pieces_principales", "nombre_de_lots"]

NUMBER_COLUMNS: list[str] = COMMA_DECIMAL_COLUMNS + PLAIN_NUMBER_COLUMNS

# Staged columns, in published order.
STAGED_COLUMNS: list[str] = [c for c in RAW_COLUMNS if c not in DROPPED_RAW_COLUMNS] + [
    "source_file",
    "loaded_at",
]

# First and last day of each period, used to spot late rows.
PERIOD_BOUNDS: dict[str, tuple[str, str]] = {
    "2020_S2": ("2020-07-01", "2020-12-31"),
    "2021": ("2021-01-01", "2021-12-31"),
    "2022": ("2022-01-01", "2022-12-31"),
    "2023": ("2023-01-01", "2023-12-31"),
    "2024_S1": ("2024-01-01", "2024-06-30"),
}

NUMBER_TYPE = T.DecimalType(38, 0)
UNIT_PRICE_TYPE = T.DecimalType(38, 6)

FACT_COLUMNS: list[str] = [
    "identifiant_de_document",
    "date_mutation",
    "annee",
    "mois",
    "trimestre",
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
    "prix_m2",
    "has_prix",
    "has_surface",
    "source_file",
    "loaded_at",
]

FACT_SCHEMA = T.StructType(
    [
        T.StructField("identifiant_de_document", T.StringType()),
        T.StructField("date_mutation", T.DateType()),
        T.StructField("annee", T.IntegerType()),
        T.StructField("mois", T.IntegerType()),
        T.StructField("trimestre", T.IntegerType()),
        T.StructField("nature_mutation", T.StringType()),
        T.StructField("valeur_fonciere", NUMBER_TYPE),
        T.StructField("code_postal", T.StringType()),
        T.StructField("commune", T.StringType()),
        T.StructField("code_departement", T.StringType()),
        T.StructField("code_commune", T.StringType()),
        T.StructField("type_local", T.StringType()),
        T.StructField("surface_reelle_bati", NUMBER_TYPE),
        T.StructField("nombre_pieces_principales", NUMBER_TYPE),
        T.StructField("surface_terrain", NUMBER_TYPE),
        T.StructField("nombre_de_lots", NUMBER_TYPE),
        T.StructField("prix_m2", UNIT_PRICE_TYPE),
        T.StructField("has_prix", T.IntegerType()),
        T.StructField("has_surface", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

COMMUNE_KEYS: list[str] = ["code_commune", "commune", "code_departement", "annee"]

AGG_MEASURES: list[str] = [
    "nb_transactions",
    "prix_median",
    "prix_moyen",
    "prix_min",
    "prix_max",
    "prix_m2_median",
    "prix_m2_moyen",
    "surface_mediane",
    "surface_moyenne",
    "nb_maisons",
    "nb_appartements",
]

AGG_COLUMNS: list[str] = COMMUNE_KEYS + AGG_MEASURES

# Residential property types kept in the fact.
RESIDENTIAL_TYPES: list[str] = ["Maison", "Appartement"]
