"""The streams end with what a batch build gives, whenever they are stopped and started again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from deedflow.operators.marts import build_fact, commune_year_stats
from deedflow.operators.staging import staged_with_lineage
from deedflow.plans.load import load_raw_files, read_raw_table
from deedflow.plans.refresh import NEW_PERIOD_FILE
from deedflow.plans.store import TableStore
from deedflow.schemas import AGG_COLUMNS
from deedflow.sources.tables import landing_files, mutation_lines, raw_text
from deedflow.streaming.landing import _load_batch, landing_report
from deedflow.streaming.period_stats import PeriodStatsState, stage_streamed_lines
from deedflow.streaming.replay import stream_landing_files, stream_new_period_stats


class Stopped(Exception):
    pass


@pytest.fixture()
def stopping(monkeypatch):
    """Make the next commit fail, as if the application had been stopped just before it."""

    def stop(*args, **kwargs):
        raise Stopped

    def arm(run):
        with monkeypatch.context() as patch:
            patch.setattr(TableStore, "commit", stop)
            with pytest.raises(Stopped):
                run()

    return arm


def rows(df):
    return sorted(map(str, df.collect()))


def test_landing_stream_equals_batch_load(spark, data_dir, warehouse):
    tables = f"{data_dir}/sf0.001"
    batch = load_raw_files(spark, raw_text(spark, tables), landing_files(spark, tables), warehouse)
    assert rows(stream_landing_files(spark, tables)) == rows(batch)


def test_landing_batch_stopped_before_or_after_its_commit(spark, data_dir, warehouse, stopping):
    tables = f"{data_dir}/sf0.001"
    lines, listing = raw_text(spark, tables), landing_files(spark, tables)
    store = TableStore(spark, warehouse)
    stopping(lambda: _load_batch(spark, store, lines, listing, 0))
    assert store.log().isEmpty()
    for _ in range(2):
        _load_batch(spark, store, lines, listing, 0)
    batch = load_raw_files(spark, lines, listing, f"{warehouse}/batch")
    assert rows(landing_report(spark, warehouse)) == rows(batch)
    for r in batch.where("status = 'loaded'").collect():
        loaded = read_raw_table(spark, r["table_name"], warehouse)
        assert rows(loaded) == rows(read_raw_table(spark, r["table_name"], f"{warehouse}/batch"))


def test_period_stream_equals_batch_build_with_the_same_ids(spark, data_dir, warehouse, stopping):
    tables = f"{data_dir}/sf0.001"
    listing = landing_files(spark, tables)
    delivered = raw_text(spark, tables).where(F.col("path") == NEW_PERIOD_FILE)
    staged = staged_with_lineage(mutation_lines(spark, tables))
    both = staged.unionByName(stage_streamed_lines(delivered, listing).select(*staged.columns))
    expected = rows(commune_year_stats(build_fact(both)).select(*AGG_COLUMNS))
    assert rows(stream_new_period_stats(spark, tables).select(*AGG_COLUMNS)) == expected

    state = PeriodStatsState(spark, staged, build_fact(staged), warehouse)
    stopping(lambda: state.apply_batch(delivered, listing, 0))
    for _ in range(2):
        state.apply_batch(delivered, listing, 0)
    assert rows(state.aggregate().select(*AGG_COLUMNS)) == expected
