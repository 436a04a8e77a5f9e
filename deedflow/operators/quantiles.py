"""Exact, interpolated quantiles per group that never gather a large group into one task.

``F.median`` keeps every distinct value of a group in one aggregation
buffer, so one very large group (a city holding a third of all sales) would
have to fit in one task's memory.  Groups of a bounded number of rows are
gathered and sorted, all measures in one shuffle; for larger groups this operator
narrows the search instead:

1. stacks the measures into (group, measure, value) rows and counts them per
   value band, half a per cent wide, which gives at most some thousand bands
   per group whatever the number of rows (a hash aggregate with map-side
   combine);
2. finds the band that holds each wanted rank;
3. reads the rows again and keeps the values of those bands only, so that no
   other value is ever shuffled;
4. ranks them, each band by itself, and interpolates between the two
   neighbouring ranks.

The quantile at ``q`` is the value at 0-based rank ``q * (n - 1)``, linearly
interpolated between neighbours (for ``q = 0.5``, the mean of the two middle
values of an even count).  Arithmetic stays in decimals, so the result is
exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALUE_TYPE = "decimal(30,7)"  # 23 integer digits and 7 decimals: every price, area and unit price fits
RESULT_TYPE = "decimal(38,11)"
SORTED_AT_ONCE = 100_000  # rows of a group that one task may gather and sort
BANDS_PER_E = 200  # value bands between a value and e times that value


def quantile_column(measure: str, q: float) -> str:
    """Output column name of a measure's quantile, e.g. ``prix_m2_p50``."""
    return f"{measure}_p{int(round(q * 100))}"


def value_band(value: Column) -> Column:
    """Number of the band that holds ``value``; a larger value never has a smaller number."""
    size = F.log1p(F.abs(value).cast("double"))
    return F.floor(F.signum(value.cast("double")) * size * F.lit(BANDS_PER_E)).cast("int")


def _rank(q: float, count: Column) -> tuple[Column, Column]:
    """The rank ``q * (count - 1)`` and its fraction."""
    exact = F.lit(q).cast("decimal(5,4)") * (count - F.lit(1)).cast("decimal(20,0)")
    return exact, (exact - F.floor(exact)).cast("decimal(5,4)")


def _wanted_ranks(probs: list[float]) -> Column:
    """Per probability, the ranks below and above ``q * (n - 1)`` and the fraction between them."""
    ranks = []
    for i, q in enumerate(probs):
        exact, fraction = _rank(q, F.col("__n"))
        for side, rank in enumerate((F.floor(exact), F.ceil(exact))):
            ranks.append(
                F.struct(
                    F.lit(i).alias("q"), F.lit(side).alias("side"), rank.cast("long").alias("rank"), fraction.alias("fraction")
                )
            )
    return F.array(*ranks)


def _ranks_within(ranks: Column, first: Column, count: Column) -> Column:
    return F.filter(ranks, lambda r: (r["rank"] >= first) & (r["rank"] < first + count))


def weighted_values(df: DataFrame, keys: list[str], measures: dict[str, Column], weight: Column | None = None) -> DataFrame:
    """Every value of each measure with its group: ``__group, __measure, __value, __weight``.

    ``__group`` is one struct of the keys: unlike null-safe tests of several
    keys, it lets later joins and windows share a shuffle.  ``weight`` says how
    many times a row counts, which may be negative for rows taken back.
    """
    own = F.struct(*keys) if keys else F.lit(0)
    values = [
        F.struct(F.lit(name).alias("__measure"), value.cast(VALUE_TYPE).alias("__value")) for name, value in measures.items()
    ]
    rows = df.select(own.alias("__group"), (F.lit(1) if weight is None else weight).alias("__weight"), F.inline(F.array(*values)))
    return rows.where(F.col("__value").isNotNull()).select("__group", "__measure", "__value", "__weight")


def value_counts(df: DataFrame, keys: list[str], measures: dict[str, Column], weight: Column | None = None) -> DataFrame:
    """``weighted_values`` with a row per different value, however often it occurs."""
    rows = weighted_values(df, keys, measures, weight)
    return rows.groupBy("__group", "__measure", "__value").agg(F.sum("__weight").alias("__weight"))


def exact_quantiles(df: DataFrame, keys: list[str], measures: dict[str, Column], probs: list[float]) -> DataFrame:
    """Exact quantiles of each measure per group of ``keys``.

    Returns one row per group that has at least one non-null value, with a
    ``decimal(38,11)`` column per (measure, q) named by ``quantile_column``;
    a measure with no values in a group gives null.  Null keys form groups.
    Without keys there is always one row.  ``probs`` may carry up to four
    decimals.
    """
    if not keys:
        return quantiles_of_counts(weighted_values(df, keys, measures), False, list(measures), probs)
    sizes = df.groupBy(F.struct(*keys).alias("__group")).agg(F.count(F.lit(1)).alias("__rows"))
    large = sizes.where(F.col("__rows") > SORTED_AT_ONCE).select("__group")
    if large.isEmpty():
        return _sorted_quantiles(df, keys, measures, probs)
    # At most one group per 100,000 rows is that large.
    split = lambda how: df.withColumn("__group", F.struct(*keys)).join(F.broadcast(large), "__group", how).select(*df.columns)
    banded = quantiles_of_counts(weighted_values(split("left_semi"), keys, measures), True, list(measures), probs)
    return _sorted_quantiles(split("left_anti"), keys, measures, probs).unionByName(banded)


def _sorted_quantiles(df: DataFrame, keys: list[str], measures: dict[str, Column], probs: list[float]) -> DataFrame:
    """``exact_quantiles`` of groups that fit in a task: their values are gathered and sorted."""
    rows = df.select(F.struct(*keys).alias("__group"), *[value.cast(VALUE_TYPE).alias(name) for name, value in measures.items()])
    rows = rows.where(F.coalesce(*[F.col(name) for name in measures]).isNotNull())
    gathered = rows.groupBy("__group").agg(*[F.sort_array(F.collect_list(name)).alias(name) for name in measures])
    quantiles = []
    for name in measures:
        for q in probs:
            exact, fraction = _rank(q, F.size(name))
            low, high = (F.get(F.col(name), rank.cast("int")) for rank in (F.floor(exact), F.ceil(exact)))
            quantiles.append((low + (high - low) * fraction).cast(RESULT_TYPE).alias(quantile_column(name, q)))
    return gathered.select("__group.*", *quantiles)


def quantiles_of_counts(counts: DataFrame, grouped: bool, measures: list[str], probs: list[float]) -> DataFrame:
    """``exact_quantiles`` from ``weighted_values``; ``grouped`` tells whether their groups have keys.

    A value may have several rows, whose weights are added up.
    """
    group = ["__group", "__measure"]
    counted = counts.withColumn("__band", value_band(F.col("__value")))
    whole_group = Window.partitionBy(*group)
    earlier = whole_group.orderBy("__band").rowsBetween(Window.unboundedPreceding, -1)
    bands = (
        counted.groupBy(*group, "__band")
        .agg(F.sum("__weight").alias("__count"))
        .withColumn("__first", F.coalesce(F.sum("__count").over(earlier), F.lit(0)))
        .withColumn("__n", F.sum("__count").over(whole_group))
        .withColumn("__ranks", _ranks_within(_wanted_ranks(probs), F.col("__first"), F.col("__count")))
        .where(F.size("__ranks") > 0)
        .select(*group, "__band", "__first", "__ranks")
    )
    up_to = Window.partitionBy(*group, "__band").orderBy("__value").rowsBetween(Window.unboundedPreceding, 0)
    # At most two bands per group, measure and quantile are wanted: a small table, whatever the number of values.
    near = counted.join(F.broadcast(bands), [*group, "__band"]).groupBy(*group, "__band", "__first", "__ranks", "__value")
    ranked = near.agg(F.sum("__weight").alias("__weight")).where("__weight > 0").withColumn(
        "__start", F.col("__first") + F.sum("__weight").over(up_to) - F.col("__weight")
    )
    found = ranked.select(
        *group, "__value", F.explode(_ranks_within(F.col("__ranks"), F.col("__start"), F.col("__weight"))).alias("__rank")
    )
    quantiles = [_interpolated(name, i).alias(quantile_column(name, q)) for name in measures for i, q in enumerate(probs)]
    if not grouped:
        return found.agg(*quantiles)
    return found.groupBy("__group").agg(*quantiles).select("__group.*", *[quantile_column(m, q) for m in measures for q in probs])


def _interpolated(measure: str, q: int) -> Column:
    """The quantile number ``q`` of ``measure``, from the group's found ranks."""
    own = (F.col("__measure") == F.lit(measure)) & (F.col("__rank.q") == F.lit(q))
    low = F.max(F.when(own & (F.col("__rank.side") == 0), F.col("__value")))
    high = F.max(F.when(own & (F.col("__rank.side") == 1), F.col("__value")))
    return (low + (high - low) * F.max(F.when(own, F.col("__rank.fraction")))).cast(RESULT_TYPE)
