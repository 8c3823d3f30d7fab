"""Session-level helpers: where jobs may write, and a session for the command line.

Jobs never pick a machine-local folder on their own. Written tables and
checkpoints go under the shared folder the cluster names in
``spark.checkpoint.dir``; only when that setting is absent and Spark runs on one machine
does :func:`shared_root` create a private folder and register it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. If it is unset, creates a
    private folder, sets it as the checkpoint directory and returns it.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="clinlake-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_id() -> str:
    """A fresh run identifier (UUID4 text)."""
    return str(uuid.uuid4())


def run_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    run_id = run_id or new_run_id()
    return f"{shared_root(spark)}/clinlake/{job}/{run_id}"


def build_session(app_name: str = "clinlake", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume: AQE on, UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
    )
    return builder.getOrCreate()
