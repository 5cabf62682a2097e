"""Session helpers: a tuned SparkSession and the shared work folder for jobs.

Jobs that write intermediate tables, stream checkpoints or snapshots put them under
the folder the cluster names in ``spark.checkpoint.dir``.  Only a local session
without that setting gets a fresh folder of its own, so tests and laptops work
without configuration while a cluster never writes to machine-local disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Settings every job here relies on: UTC wall clocks, adaptive execution with
# partition coalescing and skew splitting, and Arrow for the few pandas paths.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "incidentflow",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or fetch a session with the package defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a fresh folder is created and recorded in the
    session, so later calls agree.  On a cluster an unset value is an error.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="incidentflow-")
    spark.conf.set(CHECKPOINT_DIR_CONF, root)
    _set_rdd_checkpoint_dir(spark, root)
    return root


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:  # no SparkContext handle (Spark Connect): treat as remote
        return False


def _set_rdd_checkpoint_dir(spark: SparkSession, root: str) -> None:
    try:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root + "/rdd")
    except Exception:  # Spark Connect checkpoints through the server's setting
        pass


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder path under the work root that no earlier run has used."""
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The checkpoint files go to the session's checkpoint folder (shared storage on a
    cluster), so a lost executor does not force recomputation from the sources.
    Meant for small intermediate results that several branches of a job reuse.
    """
    spark = df.sparkSession
    _set_rdd_checkpoint_dir(spark, work_root(spark))
    return df.checkpoint(eager=True)
