"""Where jobs keep their own intermediate tables: the cluster's shared checkpoint folder.

The folder comes from the session (``spark.checkpoint.dir``), which a cluster points at
shared storage that survives the loss of any executor.  Nothing is ever written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class NoSharedFolder(RuntimeError):
    """The session names no shared checkpoint folder."""


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise NoSharedFolder(
            "set spark.checkpoint.dir to a shared folder (e.g. an hdfs:// or s3a:// URI)"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{shared_root(spark)}/quotelake/{label}-{uuid.uuid4().hex[:16]}"
