"""Where jobs keep state, checkpoints and intermediate tables.

The location comes from the session's ``spark.checkpoint.dir`` (a folder
every executor can reach). Without it, a folder in the session's warehouse is
used, which executors share too; never a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, or else one inside its warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    return root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"


def work_dir(spark: SparkSession, purpose: str, explicit: str | None = None) -> str:
    """A fresh folder for one run's state under the shared checkpoint folder; ``explicit`` wins."""
    return explicit or f"{checkpoint_root(spark).rstrip('/')}/ebbtide/{purpose}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` use the session's shared folder."""
    root = checkpoint_root(spark)
    # Classic sessions take the folder through the SparkContext; remote sessions
    # have none and read spark.checkpoint.dir from the session conf instead.
    try:
        spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root
