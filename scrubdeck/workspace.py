"""Where jobs write their tables and checkpoints.

Every job that writes output takes a fresh folder below the session's shared
checkpoint folder (``spark.checkpoint.dir``), so executors on any node can
read what another wrote, and a lost executor never loses a written table.
Only a local-mode session with no such setting gets a private temporary
folder; a cluster session without it is refused.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints of this session."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder all executors share")
        root = tempfile.mkdtemp(prefix="scrubdeck-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path below the shared root."""
    return f"{shared_root(spark)}/scrubdeck/{name}-{uuid.uuid4().hex}"
