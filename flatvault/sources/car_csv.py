"""The daily car-price CSV files: a header row, quoted fields, six fixed columns."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatvault.schema import CAR_CSV_SCHEMA
from flatvault.sources.layers import exists

# An unquoted empty field is NULL, a quoted one is an empty text.
_EMPTY = {"nullValue": "\u0000", "emptyValue": ""}


def _scan(spark: SparkSession, paths: str | list[str], with_file: bool) -> DataFrame:
    reader = spark.read.schema(CAR_CSV_SCHEMA).option("header", True).option("quote", '"').option("escape", '"')
    df = reader.option("mode", "PERMISSIVE").options(**_EMPTY).option("pathGlobFilter", "*.csv").csv(paths)
    return df.select(F.col("_metadata.file_name").alias("source_file"), *df.columns) if with_file else df


def read_car_csv(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """Scan car CSV files (a file, folder or glob on any Hadoop file system) with the fixed schema.

    ``with_file`` adds ``source_file``, the name of the file each row came from.
    """
    return _scan(spark, path, with_file)


def read_named_files(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """Rows of the files in ``folder`` that have one of ``names``, with ``source_file``; absent files give no rows.

    Each file is looked up by its name, so the rest of the folder is neither listed nor read.
    """
    paths = [p for p in (os.path.join(folder, n) for n in names) if exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], T.StructType([T.StructField("source_file", T.StringType()), *CAR_CSV_SCHEMA.fields]))
    return _scan(spark, paths, True)


def daily_file_name(day: dt.date) -> str:
    """``Y-M-D.csv`` without zero padding (2026-2-3.csv)."""
    return f"{day.year}-{day.month}-{day.day}.csv"


def weekday_file_names(first: dt.date, last: dt.date) -> list[str]:
    """The file names of each Monday to Friday from ``first`` to ``last``."""
    days = (first + dt.timedelta(n) for n in range((last - first).days + 1))
    return [daily_file_name(d) for d in days if d.weekday() < 5]


def read_daily_car_file(spark: SparkSession, folder: str, day: dt.date) -> DataFrame:
    """The file of one day from a folder; no rows (not an error) when that day has no file."""
    return read_named_files(spark, folder, [daily_file_name(day)]).drop("source_file")
