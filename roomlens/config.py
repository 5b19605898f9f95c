"""Where jobs keep the tables they write.

Jobs that write tables (cleaned inputs, quarantines, snapshots, stream state)
put them under the cluster's shared checkpoint folder, read from the session's
``spark.checkpoint.dir`` setting, unless the caller passes a path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as the session names it."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local"):
        # Local mode runs on one machine, so a local folder is shared by all
        # of its executor threads.
        folder = tempfile.mkdtemp(prefix="roomlens-")
        spark.sparkContext.setCheckpointDir(folder)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that all executors share"
        )
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/roomlens/{job}/{uuid.uuid4().hex}"
