"""Published layers, appended periods and repeated corrections."""

from __future__ import annotations

from deedflow.operators.marts import build_fact, commune_year_stats
from deedflow.operators.staging import staged_with_lineage
from deedflow.plans.corrections import apply_corrections_upsert, correction_lines
from deedflow.plans.load import load_landing_folder, load_raw_files, read_raw_table
from deedflow.plans.refresh import append_new_period, publish_layers
from deedflow.plans.store import TableStore
from deedflow.sources.tables import mutation_lines


def rows(df):
    return sorted(map(str, df.collect()))


def test_layers_are_readable_by_sql_and_by_routed_name(spark, data_dir, warehouse):
    lines = mutation_lines(spark, f"{data_dir}/sf0.001")
    listed = publish_layers(spark, lines, warehouse).collect()
    assert len(listed) == 7
    for r in listed:
        found = spark.sql(f"SELECT count(*) FROM {r['layer']}.{r['object_name']}").first()[0]
        assert found == r["row_count"] > 0, r
    assert read_raw_table(spark, "VALEURS_2021", warehouse).count() == lines.where("source_name = 'valeurs-2021.txt'").count()

    # A made-up delivery of the same file replaces its table.
    listing = spark.createDataFrame(
        [("valeurs-2021.txt", "", "valeurs-2021.txt", None, "Commune|Code postal")],
        "path string, folder string, file_name string, modified_at timestamp, header_text string",
    )
    text = spark.createDataFrame([("valeurs-2021.txt", 2, "LYON|69001")], "path string, line_no long, text string")
    load_raw_files(spark, text, listing, warehouse)
    assert read_raw_table(spark, "VALEURS_2021", warehouse).count() == 1
    assert TableStore(spark, warehouse).commits().where("lower(name) = 'valeurs_2021'").count() == 1


def test_every_file_of_a_landing_folder_is_reported(spark, tmp_path, warehouse):
    folder = tmp_path / "landing"
    folder.mkdir()
    for name, text in {"a b.txt": "Commune\nLYON\n", "_x.txt": "Commune\nPARIS\n", "empty.txt": "", "notes.csv": "x"}.items():
        (folder / name).write_text(text)
    report = load_landing_folder(spark, str(folder), warehouse).select("file_name", "status", "rows")
    assert sorted(map(tuple, report.collect())) == [("_x.txt", "failed", 0), ("a b.txt", "loaded", 1), ("empty.txt", "skipped", 0)]
