"""Defaults shared by the whole library, and session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Extract cutoff used when no bookmark exists: far enough back for a full load.
DEFAULT_CUTOFF = datetime(2000, 1, 1)
# Run time used by the ready-made jobs so that their output is reproducible.
DEFAULT_RUN_TS = datetime(2027, 1, 1, tzinfo=timezone.utc)
# Name of the sales-mart process in the control table.
PROCESS_NAME = "internet_reseller_etl"
# Null marker of the CSV interchange files (backslash, capital N).
NULL_MARKER = "\\N"

# Settings every job expects. Timestamps of audit columns are instants shown in
# UTC; AQE re-plans joins at runtime (broadcasts small sides by measured size,
# splits skewed partitions such as the hot product's lines).
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}
# Rows of order lines compress well: at Spark's default of 64 MB of shuffled data, one task would sort and
# de-duplicate millions of them at once. A session that sets its own size keeps it.
TASK_SHUFFLE_SIZE = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m")


def build_session(app_name: str = "martforge", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    # Remove checkpoint files once nothing refers to them any more.
    builder = builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the job settings to an existing session and make sure a checkpoint dir exists."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    size, default = TASK_SHUFFLE_SIZE
    spark.conf.set(size, spark.conf.get(size, default))
    checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder used for checkpoints and for marts without an explicit location.

    On a cluster this is ``spark.checkpoint.dir`` (or the context's checkpoint
    dir). Only in a local session, where all tasks share this machine's disk,
    a fresh local folder stands in when neither is set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="martforge-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique path under the checkpoint dir for one job's mart or stream state; writers create the folder."""
    return f"{checkpoint_dir(spark)}/martforge-{label}-{uuid.uuid4().hex[:12]}"
