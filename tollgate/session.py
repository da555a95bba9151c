"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", partitions: int = 8, app: str = "tollgate") -> SparkSession:
    """A session with AQE on (runtime broadcast, partition coalescing and skew
    splitting), UTC as session zone and the web UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Signing keys are folded into literals; keep them out of plan text.
        .config("spark.sql.redaction.string.regex", "(?i)secret|x'[0-9a-f]{64,}'")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below it.  It must be
    set by whoever owns the session on a cluster; only a ``local`` session
    without one gets a private folder of its machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        master = spark.sparkContext.master or ""
        if not re.fullmatch(r"local(\[.*\])?", master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        # A single-machine session: a private folder of this machine is shared by all its tasks.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tollgate-"))
        root = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
