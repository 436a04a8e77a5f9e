"""Session helpers: building a session, the shared checkpoint folder, lineage cuts.

Jobs that cut lineage or write intermediate tables use the folder that the
cluster names in ``spark.checkpoint.dir``.  Only a local session without that
setting gets a private temporary folder, so tests and laptop runs work out of
the box while cluster runs always use the shared, fault-tolerant location.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.deedflow.warehouse"


def build_session(
    master: str | None = None, app_name: str = "deedflow", conf: dict[str, str] | None = None
) -> SparkSession:
    """Return a session configured for the jobs of this package.

    Adaptive execution re-plans joins and partition counts from runtime sizes,
    which is how small derived tables get broadcast only once their size is
    known.  ``conf`` adds or overrides settings.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    for key, value in defaults.items():
        builder = builder.config(key, value)
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting a private one only for local sessions.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a shared folder for checkpoints and intermediate tables"
        )
    folder = tempfile.mkdtemp(prefix="deedflow-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """Stable shared folder for tables and stream progress, kept across restarts."""
    ensure_checkpoint_dir(spark)
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    return base.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Folder that holds the published layers.

    ``spark.deedflow.warehouse`` names it explicitly; otherwise it lives in the
    shared checkpoint folder so that it survives restarts of the application.
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{shared_root(spark)}/deedflow-warehouse"


_SCRATCH: list[str] = []  # folders that this process was given for intermediate tables


def scratch_path(spark: SparkSession, label: str = "stage") -> str:
    """A new, unique folder for an intermediate table in the shared checkpoint folder."""
    path = f"{shared_root(spark)}/deedflow-scratch/{label}-{uuid.uuid4().hex}"
    _SCRATCH.append(path)
    return path


def remove_scratch(spark: SparkSession) -> int:
    """Delete the intermediate tables that this process wrote; returns how many there were.

    To be called once the results of its jobs have been written or collected:
    a DataFrame that still reads an intermediate table fails afterwards.
    Published tables stay.
    """
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    removed = 0
    while _SCRATCH:
        path = jvm.org.apache.hadoop.fs.Path(_SCRATCH.pop())
        removed += path.getFileSystem(conf).delete(path, True)
    return removed


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    Used after operators whose output depends on a runtime partitioning (range
    bounds, partition-local positions): once written, every later branch reads
    the same rows, the lineage is cut, and a lost executor re-reads its input
    instead of recomputing it.  Parquet keeps the write columnar and
    compressed, far cheaper than serialising rows into an RDD checkpoint.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def run_id() -> str:
    """Unique id for one run of a job, used to name new table versions."""
    return uuid.uuid4().hex
