"""The marts as they stood at any earlier time.

Every fact row is kept in all its versions, each with the time that brought it and
the time that changed or removed it.  The versions follow from when each file
arrived, so the whole history is computed at once, without replaying arrivals: per
id, the best line so far is a running minimum over its few arrival times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedflow.operators.marts import fact_columns, in_unit_price_band, is_residential_sale, location_year_stats
from deedflow.plans.corrections import KEY
from deedflow.plans.deliveries import delivered_staging
from deedflow.plans.load import file_statuses
from deedflow.plans.refresh import AGG_TABLE, FACT_TABLE
from deedflow.plans.store import TableStore
from deedflow.schemas import AGG_COLUMNS, COMMUNE_KEYS, FACT_COLUMNS, STAGED_COLUMNS

VERSION_COLUMNS = [c for c in FACT_COLUMNS if c not in ("source_file", "loaded_at")]
PERIOD = ["valid_from", "valid_to"]


def arrived_lines(staged: DataFrame, raw_text: DataFrame, listing: DataFrame) -> DataFrame:
    """Yearly and delivered staging rows with ``arrived``, their file's time, and ``corrects``."""
    loaded = [r["file_name"] for r in file_statuses(raw_text, listing).where("status = 'loaded'").collect()]  # one row per file
    lines = staged.withColumn("corrects", F.lit(False)).unionByName(delivered_staging(raw_text, listing, loaded))
    times = F.broadcast(listing.select(F.col("path").alias("source_name"), F.col("modified_at").alias("arrived")))  # one row per file
    return lines.join(times, "source_name")


def fact_versions(lines: DataFrame) -> DataFrame:
    """Every version of every fact row: the fact's columns with ``valid_from`` and ``valid_to``.

    At each arrival an id's row follows from the lines that have arrived by then:
    from its corrections if there are any, else from all its lines.  An arrival
    that leaves a row's columns as they are starts no version.  ``valid_to`` is
    null while a version stands.
    """
    sale = F.coalesce(is_residential_sale(), F.lit(False))
    area = F.col("surface_reelle_bati")
    carried = [c for c in STAGED_COLUMNS if c in FACT_COLUMNS and c != "surface_reelle_bati"]  # what a fact row is made of
    # The largest area first, missing areas last, then the line's place: the order in which an id keeps its line.
    ranked = F.struct(area.isNull().alias("unknown"), (-area).alias("opposite"), "source_name", "line_no", "surface_reelle_bati", *carried)
    arrivals = lines.where(sale | F.col("corrects")).groupBy(KEY, "arrived").agg(
        F.min(F.when(sale & ~F.col("corrects"), ranked)).alias("line"),
        F.min(F.when(sale & F.col("corrects"), ranked)).alias("correction"),
        F.max("corrects").alias("corrected"),
    )
    in_order = Window.partitionBy(KEY).orderBy("arrived")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    kept = F.when(F.max("corrected").over(so_far), F.min("correction").over(so_far)).otherwise(F.min("line").over(so_far))
    states = arrivals.select(F.col(KEY).alias("id"), "arrived", kept.alias("kept")).select("id", "arrived", "kept.*")
    in_band = in_unit_price_band() & F.col(KEY).isNotNull()  # without a sale, every column is null
    rows = fact_columns(states.withColumn("in_band", in_band), ["id", "arrived", "in_band"])
    state = rows.select(F.col("id").alias(KEY), "arrived", F.when(F.col("in_band"), F.struct(*VERSION_COLUMNS[1:])).alias("row"))
    changed = state.withColumn("before", F.lag("row").over(in_order)).where(~F.col("row").eqNullSafe(F.col("before")))
    versions = changed.withColumn("valid_to", F.lead("arrived").over(in_order)).where(F.col("row").isNotNull())
    return versions.select(KEY, "row.*", F.col("arrived").alias("valid_from"), "valid_to")


def aggregate_versions(versions: DataFrame) -> DataFrame:
    """The municipality-year aggregate at every arrival that touched a group, with the period in which it stood."""
    starts = versions.select(*COMMUNE_KEYS, F.col("valid_from").alias("at"))
    ends = versions.where("valid_to IS NOT NULL").select(*COMMUNE_KEYS, F.col("valid_to").alias("at"))
    touched = starts.unionByName(ends).distinct()
    until = F.lead("at").over(Window.partitionBy(*COMMUNE_KEYS).orderBy("at"))
    named = touched.withColumn("until", until).select(*[F.col(c).alias(f"of_{c}") for c in COMMUNE_KEYS], F.col("at").alias("valid_from"), F.col("until").alias("valid_to"))
    same = [versions[c].eqNullSafe(named[f"of_{c}"]) for c in COMMUNE_KEYS]
    stands = (versions["valid_from"] <= named["valid_from"]) & F.coalesce(versions["valid_to"] > named["valid_from"], F.lit(True))
    active = versions.join(named, [*same, stands]).select(*[versions[c] for c in VERSION_COLUMNS], named["valid_from"], named["valid_to"])
    return location_year_stats(active, [*COMMUNE_KEYS, *PERIOD]).select(*AGG_COLUMNS, *PERIOD)


def publish_history(spark: SparkSession, lines: DataFrame, root: str | None = None) -> DataFrame:
    """Publish both histories, let SQL read them (see ``register_history``), and return that of the fact."""
    store = TableStore(spark, root)
    fact_at, fact_version, fact_rows = store.write(fact_versions(lines), "marts", f"{FACT_TABLE}_history")
    versions = spark.read.parquet(fact_at)
    agg_at, agg_version, agg_rows = store.write(aggregate_versions(versions), "marts", f"{AGG_TABLE}_history")
    store.commit(
        [
            ("marts", f"{FACT_TABLE}_history", "table", fact_at, fact_version, fact_rows),
            ("marts", f"{AGG_TABLE}_history", "table", agg_at, agg_version, agg_rows),
        ]
    )
    register_history(spark, root)
    return versions


def register_history(spark: SparkSession, root: str | None = None) -> None:
    """Let this session's SQL read the published marts of any time.

    ``SELECT * FROM fct_transactions_as_of(TIMESTAMP '2024-01-01')``, and likewise
    ``agg_communes_as_of``; all versions are in ``marts.fct_transactions_history``
    and ``marts.agg_communes_history``.
    """
    store = TableStore(spark, root)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS marts LOCATION '{store.root}/marts'")
    for name, columns in ((FACT_TABLE, VERSION_COLUMNS), (AGG_TABLE, AGG_COLUMNS)):
        history = f"marts.{name}_history"
        spark.sql(f"CREATE OR REPLACE VIEW {history} AS SELECT * FROM parquet.`{store.current('marts', f'{name}_history')['path']}`")
        types = dict(spark.table(history).dtypes)
        spark.sql(
            f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}_as_of(at TIMESTAMP)
            RETURNS TABLE ({', '.join(f'{c} {types[c]}' for c in columns)})
            RETURN SELECT {', '.join(columns)} FROM {history}
            WHERE valid_from <= {name}_as_of.at AND (valid_to IS NULL OR valid_to > {name}_as_of.at)"""
        )
