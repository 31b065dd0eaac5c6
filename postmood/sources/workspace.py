"""Output folders for jobs, placed under the cluster's shared checkpoint folder.

Jobs that write tables, models or streaming checkpoints put them in a fresh
folder below ``spark.checkpoint.dir``, the shared folder every executor can
reach. The setting is read from the session. Only a local session without
it gets a private temporary folder; a cluster session must name one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="postmood-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that all executors share "
            "(or call SparkContext.setCheckpointDir) before running jobs that write output"
        )
    return root


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, not yet existing folder path for one run of ``job``."""
    return os.path.join(checkpoint_root(spark), "postmood", f"{job}-{uuid.uuid4().hex}")
