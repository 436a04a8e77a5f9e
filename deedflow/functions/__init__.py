"""Column expressions: parsing of delivered text, exact rounding and display labels."""

from deedflow.functions.labels import amount_label, area_label, change_label, grouped_count
from deedflow.functions.parsing import (
    MISSING_TOKENS,
    clean_text,
    is_missing,
    normalise_header_name,
    parse_date,
    parse_number,
    strip_carriage_return,
    table_name_for,
)
from deedflow.functions.rounding import pct_change, round_ratio

__all__ = [
    "MISSING_TOKENS",
    "amount_label",
    "area_label",
    "change_label",
    "clean_text",
    "grouped_count",
    "is_missing",
    "normalise_header_name",
    "parse_date",
    "parse_number",
    "pct_change",
    "round_ratio",
    "strip_carriage_return",
    "table_name_for",
]
