"""Where jobs write tables and streaming checkpoints.

Jobs that persist results write below the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor and a restarted driver can see them.
Nothing here falls back to a machine-local folder: a session without that
setting is an error, and tests set it themselves.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, from ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name``; nothing else writes there."""
    return f"{shared_dir(spark)}/spindle/{name}/{uuid.uuid4().hex}"
