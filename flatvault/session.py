"""Session helpers: where jobs keep the tables they write.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session; never a machine-local temporary folder), each run in a
fresh subfolder, so a lost executor recomputes from written tables instead of
from the whole lineage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; an error when the session names none."""
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    return d


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` inside the shared folder."""
    return os.path.join(shared_dir(spark), "flatvault", f"{job}-{uuid.uuid4().hex}")
