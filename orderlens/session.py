"""Where jobs put what they write.

Jobs write their outputs and lineage cuts under the shared folder the cluster
names in ``spark.checkpoint.dir``. Only a local-mode session (a laptop or a
test) without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="orderlens-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job; nothing else ever writes there."""
    return f"{shared_dir(spark)}/orderlens/{label}-{uuid.uuid4().hex[:12]}"
