"""Built-once marts follow their input, and a replayed stream batch changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from deedflow.plans.shared import input_fingerprint, shared_marts
from deedflow.plans.store import TableStore
from deedflow.sources.tables import landing_files, raw_text
from deedflow.streaming.landing import _load_batch, landing_report


def test_shared_marts_follow_their_input(spark, data_dir, tmp_path, warehouse):
    source = spark.read.parquet(f"{data_dir}/sf0.001/mutation_lines.parquet")
    folder = str(tmp_path / "tables")
    source.write.parquet(f"{folder}/mutation_lines.parquet")
    first = shared_marts(spark, folder, warehouse)
    before = first.fact.count()
    fingerprint = input_fingerprint(spark, folder)
    assert shared_marts(spark, folder, warehouse) is first
    # Drop one year's file from the input: the marts must be rebuilt, not reused.
    smaller = source.where(F.col("source_name") != "valeurs-2023.txt")
    smaller.write.mode("overwrite").parquet(f"{folder}/mutation_lines.parquet")
    assert input_fingerprint(spark, folder) != fingerprint
    second = shared_marts(spark, folder, warehouse)
    assert second.fact.where(F.col("source_file") == "2023").count() == 0
    assert second.fact.count() < before


def test_replayed_landing_batch_changes_nothing(spark, data_dir, warehouse):
    tables = f"{data_dir}/sf0.001"
    listing = landing_files(spark, tables)
    lines = raw_text(spark, tables)
    store = TableStore(spark, warehouse)
    _load_batch(spark, store, lines, listing, 0)
    first = sorted(map(tuple, landing_report(spark, warehouse).collect()))
    commits = store.log().count()
    _load_batch(spark, store, lines, listing, 0)
    assert sorted(map(tuple, landing_report(spark, warehouse).collect())) == first
    assert store.log().count() == commits


def test_shared_marts_are_built_only_when_used(spark, data_dir, warehouse):
    marts = shared_marts(spark, f"{data_dir}/sf0.001", warehouse)
    assert marts.staged.count() > 0
    built = lambda: {r["name"] for r in TableStore(spark, warehouse).commits().collect()}
    assert built() == {"staged"}
    assert marts.fact.count() > 0 and built() == {"staged", "fact"}
