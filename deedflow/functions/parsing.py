"""Column expressions that read the text of the delivered files.

All functions return Spark ``Column`` expressions, so they run inside the
JVM's generated code and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedflow.schemas import NUMBER_TYPE

# Field texts that mean "no value" in the delivered files.
MISSING_TOKENS: list[str] = ["", "NA", "N/A", "NULL", "null", "nan", "NaN", "None", "n/a"]

# A number after the decimal comma became a point: optional minus, digits,
# optionally a point and more digits.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

# Day-first date text: one- or two-digit day and month, four-digit year.
DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DATE_FORMAT = "d/M/yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# SQL text of the same rules.  Wide projections (30 columns) are built from
# these with one ``selectExpr`` call instead of hundreds of calls into the JVM.


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _tokens_sql() -> str:
    return "(" + ", ".join("'" + t + "'" for t in MISSING_TOKENS) + ")"


def is_missing_sql(expr: str) -> str:
    return f"({expr} IS NULL OR {expr} IN {_tokens_sql()})"


def clean_text_sql(expr: str) -> str:
    # A null field makes the test null, which also yields null.  One call for all tokens (none holds a
    # comma) keeps the code of wide projections short enough for the JVM to compile it.
    return f"CASE WHEN find_in_set({expr}, '{','.join(MISSING_TOKENS)}') = 0 THEN {expr} END"


def parse_number_sql(expr: str, decimal_comma: bool = True, scale: int = 0) -> str:
    text = f"replace({expr}, ',', '.')" if decimal_comma else expr
    # The whole text or '' (which casts to null): one reference to the field.
    return f"try_cast(regexp_extract({text}, r'{NUMBER_PATTERN}', 0) AS decimal(38,{scale}))"


def parse_date_sql(expr: str) -> str:
    return f"try_to_date(regexp_extract({expr}, r'{DATE_PATTERN}', 0), '{DATE_FORMAT}')"


def normalise_header_name_sql(expr: str) -> str:
    return f"replace(replace(trim(lower({expr})), ' ', '_'), '/', '')"


def is_missing(c: Column | str) -> Column:
    """True when the field is null or one of the missing-value tokens."""
    if isinstance(c, str):
        return F.expr(is_missing_sql(quote(c)))
    return c.isNull() | c.isin(MISSING_TOKENS)


def clean_text(c: Column | str) -> Column:
    """The field unchanged, or null when it is missing.  No trimming."""
    if isinstance(c, str):
        return F.expr(clean_text_sql(quote(c)))
    return F.when(~c.isin(MISSING_TOKENS), c)


def parse_number(c: Column | str, decimal_comma: bool = True, scale: int = 0) -> Column:
    """Typed whole number of a field, rounded half away from zero; null if invalid.

    With ``decimal_comma`` every ',' first becomes '.', so ``185000,50`` reads
    as 185001.  Anything but an optional minus, digits and one optional
    fraction (spaces, letters, two separators) gives null, as does a value
    too large for ``decimal(38, scale)``.  Missing-value tokens never match
    the number pattern, so they give null too.
    """
    if isinstance(c, str):
        return F.expr(parse_number_sql(quote(c), decimal_comma, scale))
    text = F.replace(c, F.lit(","), F.lit(".")) if decimal_comma else c
    target = NUMBER_TYPE if scale == 0 else f"decimal(38,{scale})"
    return F.regexp_extract(text, NUMBER_PATTERN, 0).try_cast(target)


def parse_date(c: Column | str) -> Column:
    """Date of a day-first ``d/m/yyyy`` text; null for other shapes and impossible dates."""
    if isinstance(c, str):
        return F.expr(parse_date_sql(quote(c)))
    return F.try_to_date(F.regexp_extract(c, DATE_PATTERN, 0), DATE_FORMAT)


def normalise_header_name(c: Column | str) -> Column:
    """Column name of a raw header field.

    Lower case, outer spaces removed, each inner space becomes '_' (two spaces
    give two underscores) and each '/' is removed: ``B/T/Q`` gives ``btq``.
    """
    c = _col(c)
    return F.replace(F.replace(F.trim(F.lower(c)), F.lit(" "), F.lit("_")), F.lit("/"), F.lit(""))


def table_name_for(file_name: Column | str) -> Column:
    """Raw table name of a delivered file: name without '.txt', '-' to '_', upper case."""
    c = _col(file_name)
    stem = F.regexp_replace(c, r"\.txt$", "")
    return F.upper(F.replace(stem, F.lit("-"), F.lit("_")))


def period_of_file(file_name: Column | str) -> Column:
    """Period tag of a yearly file: its year, plus '_S1' or '_S2' for a half-year file.

    ``valeurs-2020-s2.txt`` gives '2020_S2', ``valeurs-2021.txt`` '2021' and a
    re-issue such as ``valeurs-2023-rectificatif.txt`` the year it corrects.
    """
    c = _col(file_name)
    year = F.regexp_extract(c, r"([0-9]{4})", 1)
    half = F.upper(F.regexp_extract(c, r"[0-9]{4}-([sS][12])(?![0-9A-Za-z])", 1))
    return F.when(year != "", F.when(half != "", F.concat(year, F.lit("_"), half)).otherwise(year))


def strip_carriage_return(c: Column | str) -> Column:
    """The line without one trailing carriage return."""
    c = _col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)
