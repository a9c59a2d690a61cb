"""Access to the stored tables of a warehouse folder.

Each table is one Parquet dataset named ``<name>.parquet`` inside a root
folder (a file or a folder of part files). Timestamps are stored without a
zone and read as TIMESTAMP_NTZ.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table; projections and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(root, name))
