"""Splitting delivered lines, quarantining malformed ones, and loading files into raw tables."""

from __future__ import annotations

import datetime as dt

from deedflow.plans.load import load_raw_files, read_raw_table
from deedflow.plans.store import TableStore
from deedflow.sources.landing import normalise_headers, route_files_to_tables

HEADER = "Identifiant de document|Date mutation|Valeur fonciere|Voie"
LISTING_SCHEMA = "path string, folder string, file_name string, modified_at timestamp, header_text string"
TS = dt.datetime(2024, 7, 1)


def _listing(spark, files):
    return spark.createDataFrame(
        [(p, p.rsplit("/", 1)[0] if "/" in p else "", p.rsplit("/", 1)[-1], TS, h) for p, h in files], LISTING_SCHEMA
    )


def _text(spark, lines):
    return spark.createDataFrame(lines, "path string, line_no long, text string")


def test_routing_and_headers(spark):
    listing = _listing(spark, [("b-2.txt", " A B |C/D"), ("a-1.txt", "x"), ("sub/c.txt", "y"), ("r.TXT", "z")])
    routes = [tuple(r) for r in route_files_to_tables(listing).orderBy("load_order").collect()]
    assert routes == [("a-1.txt", "A_1", 1), ("b-2.txt", "B_2", 2)]
    names = {(r["path"], r["position"]): r["column_name"] for r in normalise_headers(listing).collect()}
    assert names[("b-2.txt", 1)] == "a_b" and names[("b-2.txt", 2)] == "cd" and ("sub/c.txt", 1) in names


def test_load_statuses_and_reload(spark, warehouse):
    # Made-up files: one good, one with an over-long line, one with a header only.
    listing = _listing(spark, [("good.txt", HEADER), ("bad.txt", HEADER), ("empty.txt", HEADER)])
    text = _text(
        spark,
        [
            ("good.txt", 1, HEADER),
            ("good.txt", 2, "1|05/01/2024|100,00|RUE A"),
            ("good.txt", 3, "1|05/01/2024|100,00|RUE A"),
            ("bad.txt", 1, HEADER),
            ("bad.txt", 2, "1|05/01/2024|100,00|RUE A"),
            ("bad.txt", 3, "1|05/01/2024|100,00|RUE A|extra"),
            ("empty.txt", 1, HEADER),
        ],
    )
    first = {r["file_name"]: (r["status"], r["rows"]) for r in load_raw_files(spark, text, listing, warehouse).collect()}
    assert first == {"good.txt": ("loaded", 2), "bad.txt": ("failed", 0), "empty.txt": ("skipped", 0)}
    table = read_raw_table(spark, "GOOD", warehouse)
    assert table.count() == 2 and all(t == "string" for _, t in table.dtypes)
    again = {r["file_name"]: (r["status"], r["rows"]) for r in load_raw_files(spark, text, listing, warehouse).collect()}
    assert again == first
    assert read_raw_table(spark, "GOOD", warehouse).count() == 2
    store = TableStore(spark, warehouse)
    assert store.current("raw", "BAD") is None


def test_half_written_version_is_invisible(spark, warehouse):
    store = TableStore(spark, warehouse)
    df = spark.range(5)
    store.publish(df, "marts", "t")
    # A version written without its commit (a job that died before committing).
    store.write(spark.range(100), "marts", "t")
    assert store.read("marts", "t").count() == 5
