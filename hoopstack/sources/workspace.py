"""Where jobs write: tables, exports, stream checkpoints and lineage cuts.

Everything goes under the shared folder named by ``spark.checkpoint.dir``,
which a cluster sets to storage every executor can reach. Only a local
session without that setting gets a fresh private folder, which is then
registered as its checkpoint folder so later calls reuse it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for this session's writes."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_CONF} to a folder on shared storage; "
            "a cluster job cannot write to a machine-local temporary folder."
        )
    folder = tempfile.mkdtemp(prefix="hoopstack-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the work folder."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A new identifier, safe as a database or table name."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
