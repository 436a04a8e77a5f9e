"""Declared data checks on the staging view and the marts, and laws of the marts.

Each check selects the offending rows (or values) and passes when there are
none.  Counting failures is one aggregate per table, so running the whole
suite costs a handful of scans, never a driver-side loop over rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCEPTED_YEARS: list[int] = [2020, 2021, 2022, 2023]

# (model, column) pairs that must never be null.
NOT_NULL_CHECKS: list[tuple[str, str]] = [
    ("staging", "identifiant_de_document"),
    ("staging", "date_mutation"),
    ("fact", "valeur_fonciere"),
    ("aggregate", "code_commune"),
    ("aggregate", "annee"),
    ("aggregate", "nb_transactions"),
]


def _status(failures: F.Column) -> F.Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


def check_not_null(models: dict[str, DataFrame], checks: Sequence[tuple[str, str]] = NOT_NULL_CHECKS) -> DataFrame:
    """One row per (model, column): rows where the column is null, and a status."""
    parts = []
    for model in dict.fromkeys(m for m, _ in checks):
        columns = [c for m, c in checks if m == model]
        counts = models[model].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        parts.append(
            counts.unpivot([], columns, "column_name", "failing_rows").select(
                F.lit(model).alias("model"), "column_name", F.col("failing_rows").cast("long").alias("failing_rows")
            )
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("status", _status(F.col("failing_rows")))


def check_unique(df: DataFrame, column: str = "identifiant_de_document") -> DataFrame:
    """Values of ``column`` (nulls ignored) that occur on two or more rows, with their count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_accepted_values(df: DataFrame, column: str = "annee", accepted: Sequence = ACCEPTED_YEARS) -> DataFrame:
    """Distinct non-null values outside ``accepted``, with their row count."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def check_positive_counts(agg: DataFrame, keys: Sequence[str] = ("code_commune", "commune", "code_departement", "annee")) -> DataFrame:
    """Aggregate rows whose ``nb_transactions`` is below one (nulls pass)."""
    return agg.where(F.col("nb_transactions") < 1).select(*keys, "nb_transactions")


def quality_suite(staged: DataFrame, fact: DataFrame, agg: DataFrame) -> DataFrame:
    """The nine declared checks with their failure counts and status."""
    not_null = check_not_null({"staging": staged, "fact": fact, "aggregate": agg}).select(
        F.concat(F.lit("not_null_"), F.col("model"), F.lit("_"), F.col("column_name")).alias("check_name"),
        "model",
        "column_name",
        F.col("failing_rows").alias("failures"),
    )

    def counted(kind: str, model: str, column: str, failing: DataFrame) -> DataFrame:
        return failing.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(f"{kind}_{model}_{column}").alias("check_name"),
            F.lit(model).alias("model"),
            F.lit(column).alias("column_name"),
            "failures",
        )

    others = [
        counted("unique", "staging", "identifiant_de_document", check_unique(staged)),
        counted("accepted_values", "aggregate", "annee", check_accepted_values(agg)),
        counted("expression", "aggregate", "nb_transactions", check_positive_counts(agg)),
    ]
    out = reduce(DataFrame.unionByName, [not_null, *others])
    return out.withColumn("status", _status(F.col("failures")))


def fact_invariants(fact: DataFrame, agg: DataFrame, band: tuple[int, int] = (500, 30_000)) -> DataFrame:
    """Violations of the laws the marts must keep; every count is 0 on a correct build."""
    lo, hi = band
    ids = fact.groupBy("identifiant_de_document").agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("fact_id_unique")
    )
    agg_laws = agg.agg(
        F.count_if(
            F.coalesce(F.col("nb_maisons") + F.col("nb_appartements") != F.col("nb_transactions"), F.lit(True))
        ).alias("houses_plus_flats"),
        F.count_if(
            ~F.coalesce(
                (F.col("prix_min") <= F.col("prix_median")) & (F.col("prix_median") <= F.col("prix_max")), F.lit(False)
            )
        ).alias("median_between"),
        F.coalesce(F.sum("nb_transactions"), F.lit(0)).alias("__agg_total"),
    )
    fact_laws = fact.agg(
        F.count_if(F.col("has_prix") == 1).alias("__priced"),
        F.count_if((F.col("prix_m2") < lo) | (F.col("prix_m2") > hi)).alias("band"),
    )
    one = F.lit(1)
    wide = (
        ids.withColumn("__one", one)
        .join(agg_laws.withColumn("__one", one), "__one")
        .join(fact_laws.withColumn("__one", one), "__one")
    )
    wide = wide.withColumn("counts_sum", F.when(F.col("__agg_total") != F.col("__priced"), 1).otherwise(0).cast("long"))
    laws = ["fact_id_unique", "houses_plus_flats", "counts_sum", "median_between", "band"]
    return wide.select(*[F.col(c).cast("long").alias(c) for c in laws]).unpivot([], laws, "law", "violations")
