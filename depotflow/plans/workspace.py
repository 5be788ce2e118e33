"""Where jobs put the tables they write.

Jobs that write tables (loads, layouts, reports, merges, streams) put them
under the cluster's shared checkpoint folder, the one Spark uses for
``DataFrame.checkpoint()``, so that every executor can read them and they
survive the loss of any one machine. The folder comes from the session's
``spark.checkpoint.dir`` setting (or the SparkContext's checkpoint folder).
Each run gets a fresh sub-folder; nothing is ever deleted.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` or the SparkContext. Only a local-mode
    session without one gets a fresh temporary folder; on a cluster a
    missing setting is an error, since a machine-local folder would not be
    visible to the executors.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="depotflow-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, pointing it at the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_folder(spark))


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` inside the shared folder."""
    ensure_checkpoint_dir(spark)
    return os.path.join(shared_folder(spark), "depotflow-runs", f"{job}-{uuid.uuid4().hex[:12]}")
