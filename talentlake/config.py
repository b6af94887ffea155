"""Where jobs keep their state.

Jobs write tables (bronze, silver, skill tags, marts, quarantine) and
streaming checkpoints under one work root.  The root is, in order:

1. the session setting ``talentlake.root``;
2. ``<checkpoint dir>/talentlake``, where the checkpoint dir is the shared
   folder the cluster names in ``spark.checkpoint.dir`` (or that was set with
   ``SparkContext.setCheckpointDir``).

A local-mode session (``local[...]``) with neither set gets a fresh scratch
checkpoint folder of its own; a cluster session without one is an error,
because a machine-local folder is not visible to executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

ROOT_SETTING = "talentlake.root"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a scratch one only in local
    mode when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "No shared folder for job state: set spark.checkpoint.dir (or talentlake.root) for this session"
    )


def work_root(spark: SparkSession) -> str:
    """The folder under which jobs keep tables and checkpoints."""
    root = spark.conf.get(ROOT_SETTING, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/talentlake"


def fresh_workspace(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work root for one job run."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
