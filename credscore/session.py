"""Where jobs keep checkpoints and the tables they publish.

Jobs write only below the folder that the session names in ``spark.checkpoint.dir``, which on a
cluster is a shared file system. A local-mode session without that setting (a test) gets one fresh
temporary folder per process; a cluster session without it is refused, since executors on other
machines could not read a folder local to the driver.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"
_local_root: str | None = None


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (its setting, or the folder set on its context); a new
    temporary folder only for a local session with neither."""
    global _local_root
    sc = spark.sparkContext
    root = sc.getConf().get(_CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_CONF} to a folder on storage shared by the cluster")
        if _local_root is None:
            _local_root = tempfile.mkdtemp(prefix="credscore-")
        root = _local_root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint folder for tables and streaming progress of this library."""
    return "/".join([checkpoint_root(spark), "credscore", *parts])
