"""Where a job keeps the data it writes.

Jobs write bronze, silver and gold tables, streaming checkpoints and fitted models under a
shared folder that every executor can reach. That folder is the cluster's
``spark.checkpoint.dir``; each run takes its own sub-folder so reruns never collide.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent (a local session, as in tests) a fresh local folder is
    created and registered, so ``DataFrame.checkpoint()`` works too.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = tempfile.mkdtemp(prefix="veracity-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing path for one run of ``job`` under the shared root.

    Writers create it; nothing written by an earlier run is ever replaced.
    """
    return f"{shared_root(spark)}/veracity/{job}/{uuid.uuid4().hex}"
