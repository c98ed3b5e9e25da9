"""Where jobs keep the tables they write.

Jobs write into the shared folder that the cluster names as its checkpoint
directory, never into a machine-local temporary folder. Every run gets its own
sub-folder so that reruns never collide with earlier output. Tables and stream
checkpoints with a name of their own lie beside those, where later sessions find them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; an error when none is configured."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir (or call "
            "sparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def lasting_dir(spark: SparkSession, name: str) -> str:
    """The folder that belongs to ``name`` in every session.

    Spark gives each session a new sub-folder of the folder set for checkpoints, so this is its sibling.
    """
    return f"{shared_root(spark).rsplit('/', 1)[0]}/feedlake-tables/{name}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/feedlake/{name}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe table name that no earlier run used."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
