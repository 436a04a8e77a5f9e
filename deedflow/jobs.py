"""Named jobs: each takes a session and the folder of input tables and returns a DataFrame.

The folder holds one Parquet table per name: ``mutation_lines`` (lines of the
loaded yearly files), ``raw_text`` (lines of later deliveries) and
``landing_files`` (the landing folder's listing).  Jobs that publish tables
write them under the session's warehouse folder (``spark.deedflow.warehouse``,
or a folder inside ``spark.checkpoint.dir``) and return what they published.

Report jobs use the dashboard's default choices: every year present, houses
and flats, all departments.  The operator functions they call take the
choices as parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.operators import accounting as A
from deedflow.operators import comparables as CS
from deedflow.operators import deeds as DS
from deedflow.operators import drift as DR
from deedflow.operators import estimates as E
from deedflow.operators import headers as HD
from deedflow.operators import indices as I
from deedflow.operators import marts as M
from deedflow.operators import profiling as P
from deedflow.operators import quality as Q
from deedflow.operators import reports as R
from deedflow.operators import spellings as SP
from deedflow.operators import staging as S
from deedflow.plans import corrections as C
from deedflow.plans import deliveries as DL
from deedflow.plans import history as H
from deedflow.plans import load as L
from deedflow.plans import medians as MM
from deedflow.plans import refresh as RF
from deedflow.plans.shared import input_fingerprint, shared_homes, shared_marts, short_hash
from deedflow.plans.store import TableStore
from deedflow.schemas import FACT_COLUMNS, STAGED_COLUMNS
from deedflow.session import warehouse_root
from deedflow.sources import delimited as D
from deedflow.sources import extracts as X
from deedflow.sources import landing as LF
from deedflow.sources.tables import LANDING_FILES, MUTATION_LINES, RAW_TEXT, landing_files, mutation_lines, raw_text

ALL_TABLES = (MUTATION_LINES, RAW_TEXT, LANDING_FILES)


# -- shared chain -----------------------------------------------------------
#
# Reports, checks and profiles read staging, fact and aggregate built once per
# input (see ``plans.shared``); the pipeline jobs themselves rebuild them.


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_marts(spark, tables_dir).staged


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_marts(spark, tables_dir).fact


def _agg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_marts(spark, tables_dir).agg


def _filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.filter_fact(_fact(spark, tables_dir))


# -- staging ----------------------------------------------------------------


def union_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four yearly files as one table, each line tagged with its period."""
    return S.union_lines(mutation_lines(spark, tables_dir))


def parse_french_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price, areas, rooms and lots of every line as whole-number decimals."""
    return S.parsed_numbers(mutation_lines(spark, tables_dir))


def parse_transfer_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfer date of every line, null where the text is not a real day-first date."""
    return S.parsed_dates(mutation_lines(spark, tables_dir))


def fill_missing_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line's document id, with a stable global row number where the source has none."""
    ids = S.fill_missing_ids(mutation_lines(spark, tables_dir))
    return ids.select("source_name", "line_no", "identifiant_de_document", "is_fallback")


def stage_mutations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed staging view, published in the session as ``stg_mutations``."""
    staged = S.stage_mutations(mutation_lines(spark, tables_dir))
    staged.createOrReplaceTempView(RF.STAGING_VIEW)
    return staged


def staging_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped by staging for a missing or impossible date, written to quarantine."""
    store = TableStore(spark)
    path, _ = store.publish(S.staging_rejects(mutation_lines(spark, tables_dir)), "quarantine", "staging_rejects")
    return spark.read.parquet(path)


# -- marts ------------------------------------------------------------------


def residential_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged lines that are residential sales within the price bounds."""
    return M.residential_sales(_staged(spark, tables_dir)).select(*STAGED_COLUMNS)


def dedupe_largest_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One residential sale per document id: the line with the largest built area."""
    sales = M.residential_sales(_staged(spark, tables_dir))
    return M.dedupe_largest_area(sales).select(*STAGED_COLUMNS)


def unit_price_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept sales inside the price-per-m² band, with their price per m²."""
    kept = M.dedupe_largest_area(M.residential_sales(_staged(spark, tables_dir)))
    return M.unit_price_band(kept).select(
        "identifiant_de_document", "valeur_fonciere", "surface_reelle_bati", "prix_m2"
    )


def build_transactions_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the residential fact from the yearly lines and publish it, partitioned by year."""
    store = TableStore(spark)
    fact = M.build_fact(S.staged_with_lineage(mutation_lines(spark, tables_dir)))
    path, _ = store.publish(fact.select(*FACT_COLUMNS), "marts", RF.FACT_TABLE, ["annee"])
    return spark.read.parquet(path).select(*FACT_COLUMNS)


def fact_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each staged line did not become a fact row, written to quarantine."""
    store = TableStore(spark)
    path, _ = store.publish(M.fact_rejects(_staged(spark, tables_dir)), "quarantine", "fact_rejects")
    return spark.read.parquet(path)


def commune_year_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipality-by-year statistics from the fact, published as the aggregate mart.

    The statistics come from the marts built once for this input.
    """
    store = TableStore(spark)
    path, _ = store.publish(_agg(spark, tables_dir), "marts", RF.AGG_TABLE)
    return spark.read.parquet(path)


def commune_year_stats_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipality-by-year statistics with sketch-based medians, for very large groups."""
    return M.location_year_stats_approx(_fact(spark, tables_dir))


def department_year_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department-by-year statistics from the fact."""
    return M.location_year_stats(_fact(spark, tables_dir), ["code_departement", "annee"])


def refresh_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole chain: staging view, fact, aggregate and checks; returns the aggregate."""
    return RF.refresh_marts(spark, mutation_lines(spark, tables_dir))


def stage_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per period at each stage from raw lines to the fact."""
    lines = mutation_lines(spark, tables_dir)
    staged = _staged(spark, tables_dir)
    sales = M.residential_sales(staged)
    deduplicated = M.dedupe_largest_area(sales)
    fact = M.fact_columns(deduplicated.where(M.in_unit_price_band()))
    return P.stage_funnel(S.tag_periods(lines), staged, sales, deduplicated, fact)


# -- delivered files ----------------------------------------------------------


def route_files_to_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loadable files of the landing folder with the raw table each one fills."""
    return LF.route_files_to_tables(landing_files(spark, tables_dir))


def normalise_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names of each delivered file's header fields."""
    return LF.normalise_headers(landing_files(spark, tables_dir))


def parse_delimited_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of loadable delivered files split into named string fields."""
    return D.parse_delimited_lines(raw_text(spark, tables_dir), landing_files(spark, tables_dir))


def reject_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines that cannot become one row, written to quarantine."""
    store = TableStore(spark)
    rejects = D.reject_malformed_lines(raw_text(spark, tables_dir), landing_files(spark, tables_dir))
    path, _ = store.publish(rejects, "quarantine", "malformed_lines")
    return spark.read.parquet(path)


def load_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every loadable delivered file into its raw table; one report row per file."""
    return L.load_raw_files(spark, raw_text(spark, tables_dir), landing_files(spark, tables_dir))


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines read per loaded yearly file."""
    return P.load_audit(mutation_lines(spark, tables_dir))


def publish_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish raw, staging and marts layers; list what was published."""
    return RF.publish_layers(spark, mutation_lines(spark, tables_dir))


def describe_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the layers and describe every column that SQL users find there."""
    return RF.describe_layers(spark, publish_layers(spark, tables_dir))


def delivery_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each delivered file's columns differ from those of the yearly lines."""
    return DR.delivery_drift(parse_delimited_lines(spark, tables_dir), mutation_lines(spark, tables_dir))


def match_commune_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Misspelt municipality names of the yearly lines, with the name probably meant."""
    return SP.match_commune_spellings(mutation_lines(spark, tables_dir))


def match_unknown_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which column each position of the delivered files holds, judged by its values alone."""
    return HD.match_unknown_headers(raw_text(spark, tables_dir), landing_files(spark, tables_dir), mutation_lines(spark, tables_dir))


def account_for_landing_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every file in the landing folder and of every line in it."""
    return A.account_for_landing_folder(
        mutation_lines(spark, tables_dir), raw_text(spark, tables_dir), landing_files(spark, tables_dir)
    )


def deed_sales_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the residential sales fact with one row per deed."""
    path, _ = TableStore(spark).publish(DS.deed_sales_fact(mutation_lines(spark, tables_dir)), "marts", "fct_deed_sales")
    return spark.read.parquet(path)


def home_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly price index of homes, with the departments and home types sold in 2021 as its fixed mix."""
    return I.home_price_index(shared_homes(spark, tables_dir))


def resale_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly price index from homes sold again at the same site."""
    return I.resale_index(shared_homes(spark, tables_dir))


def estimate_home_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price estimates for the homes sold in 2023, learned from the years before."""
    return E.estimate_home_prices(shared_homes(spark, tables_dir))


def comparable_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most comparable earlier sales of every home sold in 2023."""
    return CS.comparable_sales(shared_homes(spark, tables_dir))


# -- checks -------------------------------------------------------------------


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of the six columns that must be filled."""
    marts = shared_marts(spark, tables_dir)
    return Q.check_not_null({"staging": marts.staged, "fact": marts.fact, "aggregate": marts.agg})


def check_unique_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document ids on more than one staged line."""
    return Q.check_unique(_staged(spark, tables_dir))


def check_accepted_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate years outside 2020–2023."""
    return Q.check_accepted_values(_agg(spark, tables_dir))


def check_positive_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate rows with fewer than one transaction."""
    return Q.check_positive_counts(_agg(spark, tables_dir))


def quality_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine declared checks, stored with the run time."""
    marts = shared_marts(spark, tables_dir)
    result = Q.quality_suite(marts.staged, marts.fact, marts.agg)
    store = TableStore(spark)
    path, _ = store.publish(result.withColumn("run_at", F.current_timestamp()), "marts", RF.SUITE_TABLE)
    return spark.read.parquet(path).drop("run_at")


def fact_invariants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per law of the fact and aggregate."""
    marts = shared_marts(spark, tables_dir)
    return Q.fact_invariants(marts.fact, marts.agg)


# -- profiles -----------------------------------------------------------------


def duplicate_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of exactly repeated lines within each yearly file."""
    return P.duplicate_lines_report(mutation_lines(spark, tables_dir))


def late_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged lines dated outside their file's period."""
    return P.late_rows_report(_staged(spark, tables_dir))


def homonym_communes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipality names that stand for several places in the fact."""
    return P.homonym_communes(_fact(spark, tables_dir))


def profile_raw_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and distinct values per file and raw column."""
    return P.profile_raw_columns(mutation_lines(spark, tables_dir))


def fallback_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fallback row numbers that equal a real document id."""
    return P.fallback_id_collisions(S.fill_missing_ids(mutation_lines(spark, tables_dir)))


def republished_deeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source ids found in several yearly files, with their prices."""
    return P.republished_deeds(mutation_lines(spark, tables_dir))


def deed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged document: lines, units, area, price and dates."""
    return P.deed_summary(_staged(spark, tables_dir))


# -- reports ------------------------------------------------------------------


def filter_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years and departments offered as report filters."""
    return R.filter_domains(_fact(spark, tables_dir))


def headline_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, median price, median price per m² and municipality names covered."""
    return R.headline_kpis(_filtered(spark, tables_dir))


def year_over_year_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median price change of the latest year against the year before."""
    return R.year_over_year_change(_fact(spark, tables_dir))


def volume_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered sales per year."""
    return R.volume_by_year(_filtered(spark, tables_dir))


def unit_price_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median price per m² per year."""
    return R.unit_price_by_year(_filtered(spark, tables_dir))


def reliable_communes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipality-years fit for ranking."""
    return R.reliable_communes(_agg(spark, tables_dir))


def top_communes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 municipality names with the highest median price per m²."""
    return R.top_communes(R.reliable_communes(_agg(spark, tables_dir)))


def type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and share per property type."""
    return R.type_mix(_filtered(spark, tables_dir))


def type_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median prices and counts per property type."""
    return R.type_comparison(_filtered(spark, tables_dir))


def top_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 departments with the highest median price per m²."""
    return R.top_departments(_filtered(spark, tables_dir))


def department_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display labels for the department ranking."""
    return R.department_table(R.top_departments(_filtered(spark, tables_dir)))


def monthly_market_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales and median prices over the whole fact."""
    return R.monthly_market_trend(_fact(spark, tables_dir))


def quarterly_price_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly median price per m² and volume per property type."""
    return R.quarterly_price_by_type(_fact(spark, tables_dir))


def commune_price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year change of each municipality's median price per m²."""
    return R.commune_price_change(_agg(spark, tables_dir))


def department_price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year change of each department's median price per m²."""
    stats = M.location_year_stats(_fact(spark, tables_dir), ["code_departement", "annee"])
    return R.department_price_change(stats)


def department_rankings_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departments ranked by median price per m² within each year."""
    return R.department_rankings_by_year(_fact(spark, tables_dir))


def department_price_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deciles and quartiles of price per m² per department and year."""
    return R.department_price_deciles(_fact(spark, tables_dir))


def postcode_year_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and median prices per postcode and year."""
    return R.postcode_year_stats(_fact(spark, tables_dir))


def approx_distinct_communes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct places and names trading each year."""
    return R.approx_distinct_communes(_fact(spark, tables_dir))


# -- extracts, corrections, new periods ----------------------------------------


def export_report_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write fact and aggregate CSV extracts with upper-case headers; returns the fact extract."""
    marts = shared_marts(spark, tables_dir)
    return X.export_report_extracts(marts.fact, marts.agg)


def read_report_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the extracts, then read the fact extract back with its declared types."""
    export_report_extracts(spark, tables_dir)
    return X.read_fact_extract(spark, X.current_extract_path(spark, X.FACT_EXTRACT))


def sample_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable tenth of the fact, chosen by document id."""
    return X.sample_transactions(_fact(spark, tables_dir))


def _corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.correction_lines(raw_text(spark, tables_dir), landing_files(spark, tables_dir))


def apply_corrections_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact of the yearly files with the re-issued 2023 deeds merged in by id.

    It is published beside the current marts, which may hold later periods.
    ``plans.corrections`` merges a correction into the current marts.
    """
    root = f"{warehouse_root(spark)}/corrected-years"
    return C.apply_corrections_upsert(spark, _fact(spark, tables_dir), _corrections(spark, tables_dir), root)


def correction_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the correction delivery changes in the fact, id by id."""
    fact = _fact(spark, tables_dir)
    corrections = _corrections(spark, tables_dir)
    return C.correction_changes(fact, C.apply_corrections(fact, corrections), corrections)


def append_new_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the 2024 first-half delivery and rebuild the marts over five files; returns the aggregate."""
    return RF.append_new_period(
        spark, mutation_lines(spark, tables_dir), raw_text(spark, tables_dir), landing_files(spark, tables_dir)
    )


def apply_all_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take every delivery not taken in yet into the marts, corrections last; returns the aggregate.

    The marts that follow deliveries lie beside the yearly ones, in a folder of
    their own for each state of the yearly lines.
    """
    marts = shared_marts(spark, tables_dir)
    root = f"{warehouse_root(spark)}/followed-{short_hash(input_fingerprint(spark, tables_dir))}"
    deliveries = DL.Deliveries(spark, marts.staged, marts.fact, root)
    return deliveries.apply(raw_text(spark, tables_dir), landing_files(spark, tables_dir))


def maintained_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median price and price per m² per department and year, kept up to date file by file as deliveries arrived."""
    lines = H.arrived_lines(_staged(spark, tables_dir), raw_text(spark, tables_dir), landing_files(spark, tables_dir))
    root = f"{warehouse_root(spark)}/followed-{short_hash(input_fingerprint(spark, tables_dir, ALL_TABLES))}"
    return MM.follow_arrivals(spark, H.fact_versions(lines), root)


def marts_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every fact row since the first file arrived, published for SQL with the aggregate's."""
    lines = H.arrived_lines(_staged(spark, tables_dir), raw_text(spark, tables_dir), landing_files(spark, tables_dir))
    return H.publish_history(spark, lines)
