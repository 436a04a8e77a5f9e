"""Display labels for the report tables.

Amounts are truncated toward zero before formatting, as whole-euro labels
should never show a rounded-up price.  Numbers are always returned beside
their labels by the reports, so no information is lost in the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def grouped_count(c: Column) -> Column:
    """Whole number with ',' between thousands: 1234567 gives '1,234,567'."""
    return F.format_number(c.cast("long"), 0)


def amount_label(c: Column, unit: str) -> Column:
    """Amount truncated toward zero, ',' between thousands, then the unit: '1,234 €'."""
    return F.when(c.isNotNull(), F.concat(F.format_number(c.cast("double").cast("long"), 0), F.lit(unit)))


def area_label(c: Column) -> Column:
    """Area truncated toward zero without grouping, then ' m²'; 'N/A' when null."""
    return F.coalesce(F.concat(c.cast("double").cast("long").cast("string"), F.lit(" m²")), F.lit("N/A"))


def change_label(pct: Column, previous_year: Column) -> Column:
    """Signed percent with one decimal and the base year, e.g. '+3.2% vs 2022'; null without a change."""
    return F.when(pct.isNotNull(), F.format_string("%+.1f%% vs %d", pct, previous_year))
