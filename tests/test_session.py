"""Intermediate tables and their removal."""

from __future__ import annotations

from pathlib import Path

from deedflow.session import materialize, remove_scratch, shared_root


def test_scratch_tables_go_and_jobs_still_run(spark):
    folder = Path(shared_root(spark).removeprefix("file:")) / "deedflow-scratch"
    remove_scratch(spark)
    others = set(folder.glob("*"))
    numbers = materialize(spark.range(10), "numbers")
    assert numbers.count() == 10 and len(set(folder.glob("*")) - others) == 1
    assert remove_scratch(spark) == 1 and set(folder.glob("*")) == others
    assert remove_scratch(spark) == 0
    assert materialize(spark.range(5), "numbers").count() == 5
