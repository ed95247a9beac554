"""Session helpers: a local session for scripts and tests, and the shared scratch root.

Jobs that write intermediate or report datasets put them below the folder the
cluster names in ``spark.checkpoint.dir``. That folder is shared by all
executors, so written datasets survive the loss of any executor, which a
machine-local temporary folder would not.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(app: str = "strata", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution, UTC time and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; jobs need a shared folder for their datasets"
    )


def scratch_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/strata/{job}-{uuid.uuid4().hex[:12]}"
