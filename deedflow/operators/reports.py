"""Market reports over the fact and the municipality-year aggregate.

Report filters follow the dashboard's rules: chosen years and types select
fact rows (an empty choice selects nothing), price per m² must be present and
positive, and a department choice applies only when it is not empty.  All
medians are exact and come from ``exact_quantiles``; the results are small
tables (a few rows per year, type or department).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedflow.functions.labels import amount_label, area_label, change_label, grouped_count
from deedflow.functions.rounding import pct_change
from deedflow.operators.quantiles import exact_quantiles
from deedflow.schemas import COMMUNE_KEYS, RESIDENTIAL_TYPES

# Municipality names left out of the ranking by default.
EXCLUDED_COMMUNES: list[str] = ["LUNERAY", "CAULNES", "LONGUEIL ANNEL"]
DEFAULT_CURRENT_YEAR = 2023
MIN_SALES = 100
MAX_UNIT_PRICE = 20_000


def _isin_or_nothing(c: Column, values: Sequence) -> Column:
    return c.isin(list(values)) if len(values) else F.lit(False)


def filter_fact(
    fact: DataFrame,
    years: Sequence[int] | None = None,
    types: Sequence[str] = RESIDENTIAL_TYPES,
    departments: Sequence[str] = (),
) -> DataFrame:
    """Fact rows for the chosen years, types and departments with a positive price per m².

    ``years=None`` means every year present; an empty ``years`` or ``types``
    selects nothing; an empty ``departments`` means all departments.
    """
    cond = F.col("prix_m2").isNotNull() & (F.col("prix_m2") > 0) & _isin_or_nothing(F.col("type_local"), types)
    cond = cond & (F.col("annee").isNotNull() if years is None else _isin_or_nothing(F.col("annee"), years))
    if departments:
        cond = cond & F.col("code_departement").isin(list(departments))
    return fact.where(cond)


def _one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two single-row frames (global aggregates) side by side."""
    return left.withColumn("__one", F.lit(1)).join(right.withColumn("__one", F.lit(1)), "__one").drop("__one")


def headline_kpis(filtered: DataFrame) -> DataFrame:
    """One row: sales, median price, median price per m², distinct municipality names."""
    counts = filtered.agg(
        F.count(F.lit(1)).alias("nb_transactions"), F.count_distinct("commune").alias("nb_communes")
    )
    medians = exact_quantiles(
        filtered, [], {"prix": F.col("valeur_fonciere"), "prix_m2": F.col("prix_m2")}, [0.5]
    )
    return _one_row_join(counts, medians).select(
        "nb_transactions",
        F.col("prix_p50").cast("double").alias("prix_median"),
        F.col("prix_m2_p50").cast("double").alias("prix_m2_median"),
        "nb_communes",
    )


def year_over_year_change(
    fact: DataFrame,
    years: Sequence[int] | None = None,
    types: Sequence[str] = RESIDENTIAL_TYPES,
    departments: Sequence[str] = (),
) -> DataFrame:
    """Median price and price per m² of the latest chosen year against the year before.

    The latest year comes from the choice (every year present by default,
    2023 when the choice is empty); the previous year's values come from the
    filtered rows even if that year was not chosen, so they are null then.
    """
    if years is None:
        current = fact.agg(F.coalesce(F.max("annee"), F.lit(DEFAULT_CURRENT_YEAR)).alias("current_year"))
    else:
        current = fact.sparkSession.range(1).select(
            F.lit(max(years) if len(years) else DEFAULT_CURRENT_YEAR).cast("int").alias("current_year")
        )
    filtered = filter_fact(fact, years, types, departments)
    two_years = filtered.join(
        F.broadcast(current), F.col("annee").isin(F.col("current_year"), F.col("current_year") - 1), "left_semi"
    )
    medians = exact_quantiles(
        two_years, ["annee"], {"valeur_fonciere": F.col("valeur_fonciere"), "prix_m2": F.col("prix_m2")}, [0.5]
    )
    cur = medians.select(
        F.col("annee").alias("__cy"), F.col("valeur_fonciere_p50").alias("__cv"), F.col("prix_m2_p50").alias("__cm")
    )
    prev = medians.select(
        F.col("annee").alias("__py"), F.col("valeur_fonciere_p50").alias("__pv"), F.col("prix_m2_p50").alias("__pm")
    )
    wide = current.join(F.broadcast(cur), F.col("__cy") == F.col("current_year"), "left").join(
        F.broadcast(prev), F.col("__py") == F.col("current_year") - 1, "left"
    )
    rows = F.array(
        F.struct(F.lit("valeur_fonciere").alias("measure"), F.col("__cv").alias("cur"), F.col("__pv").alias("prev")),
        F.struct(F.lit("prix_m2").alias("measure"), F.col("__cm").alias("cur"), F.col("__pm").alias("prev")),
    )
    long = wide.select("current_year", F.inline(rows))
    pct = pct_change(F.col("cur"), F.col("prev"))
    previous_year = (F.col("current_year") - 1).cast("int")
    return long.select(
        "measure",
        F.col("current_year").cast("int").alias("current_year"),
        previous_year.alias("previous_year"),
        F.col("cur").cast("double").alias("current_value"),
        F.col("prev").cast("double").alias("previous_value"),
        pct.alias("pct_change"),
        change_label(pct, previous_year).alias("label"),
    )


def volume_by_year(filtered: DataFrame) -> DataFrame:
    """Filtered sales per year, by year."""
    return filtered.groupBy("annee").agg(F.count(F.lit(1)).alias("nb_transactions")).orderBy("annee")


def unit_price_by_year(filtered: DataFrame) -> DataFrame:
    """Exact median price per m² per year, by year."""
    medians = exact_quantiles(filtered, ["annee"], {"prix_m2": F.col("prix_m2")}, [0.5])
    return medians.select("annee", F.col("prix_m2_p50").cast("double").alias("prix_m2_median")).orderBy("annee")


def reliable_communes(
    agg: DataFrame,
    years: Sequence[int] | None = None,
    departments: Sequence[str] = (),
    min_sales: int = MIN_SALES,
    max_unit_price: int = MAX_UNIT_PRICE,
    excluded: Sequence[str] = EXCLUDED_COMMUNES,
) -> DataFrame:
    """Municipality-years with more than ``min_sales`` sales and a plausible median price per m².

    The sales threshold applies per year.  Excluded names are exact text;
    null names are kept.  Types do not apply to the aggregate.
    """
    m2 = F.col("prix_m2_median")
    cond = (F.col("nb_transactions") > min_sales) & m2.isNotNull() & (m2 > 0) & (m2 < max_unit_price)
    cond = cond & (F.col("annee").isNotNull() if years is None else _isin_or_nothing(F.col("annee"), years))
    if excluded:
        cond = cond & (F.col("commune").isNull() | ~F.col("commune").isin(list(excluded)))
    if departments:
        cond = cond & F.col("code_departement").isin(list(departments))
    return agg.where(cond).select(*COMMUNE_KEYS, "nb_transactions", "prix_m2_median")


def top_communes(reliable: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` names with the highest median of their yearly median prices per m².

    Grouped by name alone, so homonyms merge; each yearly median counts once.
    """
    named = reliable.where(F.col("commune").isNotNull())
    medians = exact_quantiles(named, ["commune"], {"prix_m2": F.col("prix_m2_median")}, [0.5])
    ranked = medians.select("commune", F.col("prix_m2_p50").cast("double").alias("prix_m2_median"))
    return ranked.orderBy(F.desc("prix_m2_median"), F.asc("commune")).limit(k)


def type_mix(filtered: DataFrame) -> DataFrame:
    """Sales and share of all filtered sales per property type, most frequent first."""
    counts = filtered.groupBy("type_local").agg(F.count(F.lit(1)).alias("nb_transactions"))
    # One row per property type: the share's denominator is a sum over a handful of rows.
    total = F.sum("nb_transactions").over(Window.partitionBy(F.lit(0)))
    return counts.select(
        "type_local", "nb_transactions", (F.lit(100.0) * F.col("nb_transactions") / total).alias("share_pct")
    ).orderBy(F.desc("nb_transactions"), F.asc("type_local"))


def type_comparison(filtered: DataFrame) -> DataFrame:
    """Per property type: median price per m², median price and count of priced sales."""
    counts = filtered.groupBy("type_local").agg(F.count("valeur_fonciere").alias("nb_transactions"))
    medians = exact_quantiles(
        filtered, ["type_local"], {"prix_m2": F.col("prix_m2"), "prix": F.col("valeur_fonciere")}, [0.5]
    )
    joined = counts.join(medians, counts["type_local"].eqNullSafe(medians["type_local"]), "left")
    return joined.select(
        counts["type_local"],
        F.col("prix_m2_p50").cast("double").alias("prix_m2_median"),
        F.col("prix_p50").cast("double").alias("prix_median"),
        "nb_transactions",
    ).orderBy("type_local")


def department_medians(filtered: DataFrame) -> DataFrame:
    """Per department (nulls dropped): priced-sale count and median price, price per m² and area."""
    named = filtered.where(F.col("code_departement").isNotNull())
    counts = named.groupBy("code_departement").agg(F.count("valeur_fonciere").alias("nb_transactions"))
    medians = exact_quantiles(
        named,
        ["code_departement"],
        {"prix": F.col("valeur_fonciere"), "prix_m2": F.col("prix_m2"), "surface": F.col("surface_reelle_bati")},
        [0.5],
    )
    joined = counts.join(medians, "code_departement", "left")
    return joined.select(
        "code_departement",
        "nb_transactions",
        F.col("prix_p50").cast("double").alias("prix_median"),
        F.col("prix_m2_p50").cast("double").alias("prix_m2_median"),
        F.col("surface_p50").cast("double").alias("surface_mediane"),
    )


def top_departments(filtered: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` departments with the highest median price per m², highest first."""
    return department_medians(filtered).orderBy(F.desc("prix_m2_median"), F.asc("code_departement")).limit(k)


def department_table(top: DataFrame) -> DataFrame:
    """Display labels for the department ranking, numbers kept beside them."""
    return top.select(
        F.col("code_departement").alias("departement"),
        grouped_count(F.col("nb_transactions")).alias("transactions"),
        amount_label(F.col("prix_median"), " €").alias("prix_median_label"),
        amount_label(F.col("prix_m2_median"), " €/m²").alias("prix_m2_label"),
        area_label(F.col("surface_mediane")).alias("surface_label"),
        "prix_m2_median",
    ).orderBy(F.desc("prix_m2_median"), F.asc("departement"))


def filter_domains(fact: DataFrame) -> DataFrame:
    """Years and departments a user can choose from, with their display positions."""
    years = fact.select(F.col("annee")).where(F.col("annee").isNotNull()).distinct()
    depts = fact.select(F.col("code_departement")).where(F.col("code_departement").isNotNull()).distinct()
    # Both lists hold one row per distinct year or department, so ranking them is cheap.
    year_rows = years.select(
        F.lit("year").alias("kind"),
        F.col("annee").cast("string").alias("value"),
        F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("annee")).cast("int").alias("position"),
    )
    dept_rows = depts.select(
        F.lit("department").alias("kind"),
        F.col("code_departement").alias("value"),
        F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("code_departement")).cast("int").alias("position"),
    )
    return year_rows.unionByName(dept_rows)


def monthly_market_trend(fact: DataFrame) -> DataFrame:
    """Sales and median prices per month, in calendar order."""
    counts = fact.groupBy("annee", "mois").agg(F.count(F.lit(1)).alias("nb_transactions"))
    medians = exact_quantiles(
        fact, ["annee", "mois"], {"prix": F.col("valeur_fonciere"), "prix_m2": F.col("prix_m2")}, [0.5]
    )
    keys = ["annee", "mois"]
    joined = counts.join(medians, [counts[k].eqNullSafe(medians[k]) for k in keys], "left")
    return joined.select(
        *[counts[k] for k in keys],
        "nb_transactions",
        F.col("prix_p50").cast("double").alias("prix_median"),
        F.col("prix_m2_p50").cast("double").alias("prix_m2_median"),
    ).orderBy("annee", "mois")


def quarterly_price_by_type(fact: DataFrame) -> DataFrame:
    """Per quarter and property type: sales, sales with a unit price, median unit price."""
    keys = ["annee", "trimestre", "type_local"]
    counts = fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("nb_transactions"), F.count("prix_m2").alias("with_area")
    )
    medians = exact_quantiles(fact, keys, {"prix_m2": F.col("prix_m2")}, [0.5])
    joined = counts.join(medians, [counts[k].eqNullSafe(medians[k]) for k in keys], "left")
    return joined.select(
        *[counts[k] for k in keys],
        "nb_transactions",
        "with_area",
        F.col("prix_m2_p50").cast("double").alias("prix_m2_median"),
    ).orderBy(*keys)


def location_price_change(stats: DataFrame, places: list[str]) -> DataFrame:
    """Change of each place's median price per m² against the same place's previous year.

    ``stats`` holds one row per place and year (null keys match nulls).
    """
    cur = stats.select(*places, "annee", "prix_m2_median", "nb_transactions")
    prev = stats.select(
        *[F.col(c).alias(f"__prev_{c}") for c in places],
        (F.col("annee") + 1).alias("__prev_next_year"),
        F.col("prix_m2_median").alias("previous_median"),
    )
    cond = [cur[c].eqNullSafe(prev[f"__prev_{c}"]) for c in places] + [cur["annee"] == prev["__prev_next_year"]]
    joined = cur.join(prev, cond)
    return joined.select(
        *places,
        "annee",
        "prix_m2_median",
        "previous_median",
        pct_change(F.col("prix_m2_median"), F.col("previous_median")).alias("pct_change"),
        "nb_transactions",
    )


def commune_price_change(agg: DataFrame) -> DataFrame:
    """Change of each municipality's median price per m² against its previous year."""
    return location_price_change(agg, ["code_commune", "commune", "code_departement"])


def department_price_change(department_stats: DataFrame) -> DataFrame:
    """Change of each department's median price per m² against its previous year."""
    return location_price_change(department_stats, ["code_departement"])


def department_rankings_by_year(fact: DataFrame) -> DataFrame:
    """Departments ranked by median price per m² within each year; ties share a rank."""
    rows = fact.where(F.col("code_departement").isNotNull() & F.col("prix_m2").isNotNull())
    keys = ["annee", "code_departement"]
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("nb_transactions"))
    medians = exact_quantiles(rows, keys, {"prix_m2": F.col("prix_m2")}, [0.5])
    joined = counts.join(medians, [counts[k].eqNullSafe(medians[k]) for k in keys], "left").select(
        *[counts[k] for k in keys], F.col("prix_m2_p50").cast("double").alias("prix_m2_median"), "nb_transactions"
    )
    # One row per department and year: each year's window holds at most the department count.
    in_year = Window.partitionBy("annee").orderBy(F.desc("prix_m2_median"))
    return joined.withColumn("rank_in_year", F.rank().over(in_year).cast("int"))


def department_price_deciles(fact: DataFrame, probs: Sequence[float] = (0.1, 0.25, 0.5, 0.75, 0.9)) -> DataFrame:
    """Deciles and quartiles of price per m² per department and year (linear interpolation)."""
    rows = fact.where(F.col("code_departement").isNotNull() & F.col("prix_m2").isNotNull())
    keys = ["code_departement", "annee"]
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("nb_values"))
    quantiles = exact_quantiles(rows, keys, {"v": F.col("prix_m2")}, list(probs))
    joined = counts.join(quantiles, [counts[k].eqNullSafe(quantiles[k]) for k in keys], "left")
    return joined.select(
        *[counts[k] for k in keys],
        "nb_values",
        *[F.col(f"v_p{int(round(q * 100))}").cast("double").alias(f"p{int(round(q * 100))}") for q in probs],
    )


def postcode_year_stats(fact: DataFrame) -> DataFrame:
    """Sales and median prices per postcode and year; a null postcode is its own group."""
    keys = ["code_postal", "annee"]
    counts = fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("nb_transactions"))
    medians = exact_quantiles(
        fact, keys, {"prix": F.col("valeur_fonciere"), "prix_m2": F.col("prix_m2")}, [0.5]
    )
    joined = counts.join(medians, [counts[k].eqNullSafe(medians[k]) for k in keys], "left")
    return joined.select(
        *[counts[k] for k in keys],
        "nb_transactions",
        F.col("prix_p50").cast("double").alias("prix_median"),
        F.col("prix_m2_p50").cast("double").alias("prix_m2_median"),
    )


def approx_distinct_communes(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per year, HyperLogLog estimates of distinct places and distinct names.

    A place is a (department, municipality code) pair with both parts present.
    Sketches merge map-side, so memory per year stays fixed as data grows.
    """
    place = F.when(
        F.col("code_departement").isNotNull() & F.col("code_commune").isNotNull(),
        F.concat_ws("\u0000", F.col("code_departement"), F.col("code_commune")),
    )
    return fact.where(F.col("annee").isNotNull()).groupBy("annee").agg(
        F.approx_count_distinct(place, rsd).alias("places_estimate"),
        F.approx_count_distinct("commune", rsd).alias("names_estimate"),
    )
