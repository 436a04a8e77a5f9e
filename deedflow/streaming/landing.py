"""Loading delivered files continuously as they arrive in the landing folder.

The stream's rows are file arrivals (the landing listing's columns).  Each
micro-batch validates and loads its loadable files exactly as the batch
loader does, writes every accepted file and the batch's report into new
folders, and commits them together; the stream's checkpoint records which
arrivals are done.  A batch replayed after a restart finds its commit and
does nothing, or redoes its work into fresh folders, so no file is lost or
loaded twice, and a file is visible whole or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deedflow.plans.load import REPORT_SCHEMA, file_statuses
from deedflow.plans.store import TableStore
from deedflow.schemas import RAW_COLUMNS
from deedflow.session import run_id
from deedflow.sources.delimited import parse_delimited_lines

LISTING_SCHEMA = "path string, folder string, file_name string, modified_at timestamp, header_text string"
REPORT_LAYER = "_stream_reports"


def _load_batch(spark: SparkSession, store: TableStore, raw_text: DataFrame, batch: DataFrame, batch_id: int) -> None:
    version = f"stream-{batch_id:08d}"
    report_name = f"batch-{batch_id:08d}"
    if store.is_committed(REPORT_LAYER, report_name, version):
        return  # replay of a batch that completed before a restart
    attempt = f"{version}-{run_id()[:8]}"
    statuses = file_statuses(raw_text, batch).collect()  # one row per delivered file of this batch
    current = {r["name"]: r["source"] for r in store.commits().where(F.col("layer") == "raw").collect()}
    winners: dict[str, str] = {}
    for r in sorted(statuses, key=lambda r: r["file_name"]):
        if r["status"] != "loaded":
            continue
        earlier_source = current.get(r["table_name"])
        # A table keeps the file that sorts last, as a batch load over all files would.
        if earlier_source is not None and earlier_source > r["file_name"]:
            continue
        winners[r["table_name"]] = r["file_name"]
    records = []
    if winners:
        chosen = spark.createDataFrame(list(winners.items()), "table_name string, path string")
        rows = parse_delimited_lines(raw_text, batch).join(F.broadcast(chosen), "path").select("table_name", *RAW_COLUMNS)
        path, _, _ = store.write(rows, "raw", "_stream", ["table_name"], version=attempt)
        rows_of = {r["file_name"]: r["rows"] for r in statuses}
        records += [
            ("raw", table, "table", f"{path}/table_name={table}", version, rows_of[file_name], file_name)
            for table, file_name in winners.items()
        ]
    report = spark.createDataFrame(
        [(r["file_name"], r["table_name"], r["status"], r["rows"]) for r in statuses], REPORT_SCHEMA
    ).coalesce(1)
    report_path, _, report_rows = store.write(report, REPORT_LAYER, report_name, version=attempt)
    records.append((REPORT_LAYER, report_name, "table", report_path, version, report_rows))
    # Tables and report of the batch become visible together.
    store.commit(records)


def start_landing_stream(
    spark: SparkSession,
    arrivals: DataFrame,
    raw_text: DataFrame,
    checkpoint_location: str,
    root: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start loading each arriving file once; returns the running query.

    ``arrivals`` is a streaming DataFrame with the landing listing's columns.
    ``available_now`` processes what has arrived and stops; otherwise the
    query keeps watching.
    """
    store = TableStore(spark, root)

    def load(batch: DataFrame, batch_id: int) -> None:
        _load_batch(spark, store, raw_text, batch, batch_id)

    writer = arrivals.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def landing_report(spark: SparkSession, root: str | None = None) -> DataFrame:
    """One row per delivered file loaded by the stream so far, as the batch loader reports it."""
    store = TableStore(spark, root)
    reports = store.commits().where(F.col("layer") == REPORT_LAYER).select("path").collect()  # one per batch
    if not reports:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return spark.read.parquet(*[r["path"] for r in reports]).select("file_name", "table_name", "status", "rows")
