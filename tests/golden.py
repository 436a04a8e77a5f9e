"""Twenty made-up raw lines with known results through the whole chain.

All names and ids are invented for the tests.  Each line pins one rule:
fallback ids, largest-area ranking with nulls last, the type filter before
ranking, rounding of decimal commas, strict price bounds, the inclusive
price-per-m² band, bad dates and homonymous municipalities.
"""

from __future__ import annotations

from deedflow.schemas import RAW_COLUMNS

FILES = {"2020_S2": "valeurs-2020-s2.txt", "2021": "valeurs-2021.txt", "2022": "valeurs-2022.txt", "2023": "valeurs-2023.txt"}

# period, id, date, nature, price, department, code, municipality, type, area
GOLDEN = [
    ("2020_S2", None, "15/07/2020", "Vente", "200000,00", "01", "1", "ALPHA", "Maison", "100"),
    ("2021", "9001", "05/01/2021", "Vente", "300000,00", "01", "1", "ALPHA", "Maison", "120"),
    ("2021", "9001", "05/01/2021", "Vente", "300000,00", "01", "1", "ALPHA", "Appartement", "40"),
    ("2021", "9001", "05/01/2021", "Vente", "300000,00", "01", "1", "ALPHA", "Maison", None),
    ("2021", "9001", "05/01/2021", "Vente", "300000,00", "01", "1", "ALPHA", "Dépendance", "500"),
    ("2021", None, "31/03/2021", "Vente", "100000,50", "01", "1", "ALPHA", "Appartement", "49,5"),
    ("2021", "9002", "01/04/2021", "Vente", "40000,00", "01", "1", "ALPHA", "Maison", "100"),
    ("2021", "9002", "01/04/2021", "Vente", "40000,00", "01", "1", "ALPHA", "Appartement", "20"),
    ("2022", None, "31/02/2022", "Vente", "150000,00", "01", "1", "ALPHA", "Maison", "80"),
    ("2022", None, "10/06/2022", "Vente terrain à bâtir", "150000,00", "01", "1", "ALPHA", "Maison", "80"),
    ("2022", None, "11/06/2022", "Vente", "1000,49", "2A", "4", "BETA", "Maison", None),
    ("2022", None, "12/06/2022", "Vente", "1000,50", "2A", "4", "BETA", "Maison", None),
    ("2022", None, "13/06/2022", "Vente", "49999999,50", "2A", "4", "BETA", "Maison", None),
    ("2022", None, "14/06/2022", "Vente", "80000,00", "2A", "4", "BETA", "Appartement", "0"),
    ("2022", None, "31/12/2022", "Vente", "50000,00", "01", "1", "ALPHA", "Maison", "100"),
    ("2023", None, "01/01/2023", "Vente", "300000,00", "971", "1", "ALPHA", "Appartement", "10"),
    ("2023", None, "02/01/2023", "Vente", "300001,00", "971", "1", "ALPHA", "Appartement", "10"),
    ("2023", None, "03/01/2023", "Vente", "abc", "01", "1", "ALPHA", "Maison", "70"),
    ("2023", None, "04/10/2023", "Vente", "100000,00", "2A", "4", "BETA", "Appartement", "30"),
    ("2023", None, "04/10/2023", "Vente", "100000,00", "2A", "4", "BETA", "Appartement", "30"),
]

FIELDS = [
    "identifiant_de_document",
    "date_mutation",
    "nature_mutation",
    "valeur_fonciere",
    "code_departement",
    "code_commune",
    "commune",
    "type_local",
    "surface_reelle_bati",
]

# code, municipality, department, year, n, median, mean, min, max, m2 median, m2 mean,
# area median, area mean, houses, flats
EXPECTED_AGG = [
    ("1", "ALPHA", "01", 2020, 1, 200000, 200000, 200000, 200000, 2000, 2000, 100.0, 100.0, 1, 0),
    ("1", "ALPHA", "01", 2021, 2, 200001, 200001, 100001, 300000, 2250, 2250, 85.0, 85.0, 1, 1),
    ("1", "ALPHA", "01", 2022, 1, 50000, 50000, 50000, 50000, 500, 500, 100.0, 100.0, 1, 0),
    ("4", "BETA", "2A", 2022, 2, 40501, 40501, 1001, 80000, None, None, 0.0, 0.0, 1, 1),
    ("4", "BETA", "2A", 2023, 2, 100000, 100000, 100000, 100000, 3333, 3333, 30.0, 30.0, 0, 2),
    ("1", "ALPHA", "971", 2023, 1, 300000, 300000, 300000, 300000, 30000, 30000, 10.0, 10.0, 0, 1),
]


def golden_lines(spark):
    """The golden lines shaped like the yearly lines table (every column text)."""
    rows = []
    for line_no, g in enumerate(GOLDEN, start=2):
        values = dict(zip(FIELDS, g[1:]))
        values["no_disposition"] = "000001"
        rows.append((FILES[g[0]], line_no, *[values.get(c) for c in RAW_COLUMNS]))
    schema = "source_name string, line_no long, " + ", ".join(f"{c} string" for c in RAW_COLUMNS)
    return spark.createDataFrame(rows, schema)
