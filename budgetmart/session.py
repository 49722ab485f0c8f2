"""Spark session helpers and the shared work folder.

Jobs that stage data (checkpoints, published outputs, streaming progress)
write below the folder named by ``spark.checkpoint.dir``.  On a cluster that
setting must point at shared storage; it is read from the running session and
only filled in by :func:`build_session` when the caller passes a local folder
(tests and local runs).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = "local[*]", app_name: str = "budgetmart",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    ``master`` None leaves the master to ``spark-submit``.  ``checkpoint_dir``
    is only applied when the session has no checkpoint folder yet; a
    cluster's own setting always wins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        use_checkpoint_dir(spark, checkpoint_dir)
    return spark


def use_checkpoint_dir(spark: SparkSession, path: str) -> None:
    """Set the session's checkpoint folder (for sessions that have none)."""
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set(CHECKPOINT_KEY, path)


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder for checkpoints and staged tables.

    Looks at the SQL conf, the SparkContext conf and the context's current
    checkpoint folder, in that order.  Only a ``local[...]`` session without
    any setting falls back to a fresh local folder; a cluster session must
    name shared storage.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not value:
        current = spark.sparkContext.getCheckpointDir()
        value = current if current else None
    if not value and spark.sparkContext.master.startswith("local"):
        # A single-machine session (tests, local runs) may use a local folder.
        value = tempfile.mkdtemp(prefix="budgetmart-checkpoints-")
        use_checkpoint_dir(spark, value)
    if value and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    if not value and required:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at shared storage before running staged jobs")
    return value


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path below the shared work folder; ``unique`` appends a fresh run id."""
    root = checkpoint_root(spark).rstrip("/")
    tail = "/".join(p.strip("/") for p in parts if p)
    path = f"{root}/budgetmart/{tail}" if tail else f"{root}/budgetmart"
    if unique:
        path = f"{path}/run-{uuid.uuid4().hex[:12]}"
    return path
