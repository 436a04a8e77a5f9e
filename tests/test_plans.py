"""Physical plans: no Python in the hot path, no single task over raw rows, pushdown reaches the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from deedflow.operators import marts as M
from deedflow.operators import reports as R
from deedflow.operators import staging as S
from deedflow.plans.shared import shared_marts
from deedflow.sources.tables import mutation_lines

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _single_partition_children(plan: str) -> list[str]:
    lines = plan.splitlines()
    return [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line and i + 1 < len(lines)]


@pytest.fixture(scope="module")
def frames(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    staged = S.staged_with_lineage(mutation_lines(spark, tables))
    marts = shared_marts(spark, tables)
    filtered = R.filter_fact(marts.fact)
    return {
        "fact": M.build_fact(staged),
        "aggregate": M.commune_year_stats(marts.fact),
        "departments": R.top_departments(filtered),
        "deciles": R.department_price_deciles(marts.fact),
        "kpis": R.headline_kpis(filtered),
        "rejects": M.fact_rejects(marts.staged),
    }


@pytest.mark.parametrize("name", ["fact", "aggregate", "departments", "deciles", "kpis", "rejects"])
def test_no_python_and_no_single_task_over_rows(frames, name):
    plan = _plan(frames[name])
    assert not any(op in plan for op in PYTHON_OPERATORS)
    for child in _single_partition_children(plan):
        assert "Aggregate" in child, child


def test_id_ranking_limits_groups_before_the_shuffle(frames):
    plan = _plan(frames["fact"])
    assert plan.count("WindowGroupLimit") >= 2


def test_report_filters_reach_the_parquet_scan(spark, data_dir):
    fact = shared_marts(spark, f"{data_dir}/sf0.001").fact
    chosen = R.filter_fact(fact, years=[2022], departments=["75"]).select("annee", "prix_m2")
    plan = _formatted(chosen)
    assert "PushedFilters: [" in plan and "EqualTo(code_departement,75)" in plan
    assert "ReadSchema: struct<annee:int,code_departement:string,type_local:string,prix_m2:decimal(38,6)>" in plan
