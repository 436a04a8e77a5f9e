"""Every job that has reference SQL returns the rows that SQL returns.

The SQL runs on an embedded engine over the same Parquet tables.  Numbers are
compared to nine significant digits: the jobs compute medians in exact
decimals, the reference SQL in doubles.
"""

from __future__ import annotations

import decimal
import math
from collections import Counter

import duckdb
import pytest

from deedflow import jobs
from deedflow.sql import reference_names, reference_sql


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        v = float(v)
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    tables = f"{data_dir}/{folder}"
    con = duckdb.connect()
    for t in ("mutation_lines", "landing_files", "raw_text"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    result = con.execute(reference_sql(name))
    expected_cols = [d[0] for d in result.description]
    expected = _rows(result.fetchall())
    df = getattr(jobs, name)(spark, tables)
    assert df.columns == expected_cols
    got = _rows(df.collect())
    assert got == expected
