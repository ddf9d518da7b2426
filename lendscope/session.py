"""Where jobs keep their own outputs: snapshots, stream checkpoints, lineage cuts.

All of it lives under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only when that setting is absent and Spark runs in
local mode does a job fall back to a fresh folder of its own; on a cluster a
missing setting is an error, because a machine-local folder is not visible to
the other executors.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "before running lendscope jobs on a cluster"
            )
        root = tempfile.mkdtemp(prefix="lendscope-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A folder name no other run uses, under the shared work root."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/lendscope/{purpose}/run-{stamp}-{uuid.uuid4().hex[:8]}"
