"""Day keys of the daily car files and rate requests (no zero padding)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FILE_NAME = r"^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})\.csv$"


def file_key(day: Column) -> Column:
    """``Y-M-D`` without zero padding, the daily file's name without extension."""
    return F.date_format(day, "y-M-d")


def rate_key(day: Column) -> Column:
    """``D/M/Y`` without zero padding, the day as the rate service is asked for it."""
    return F.date_format(day, "d/M/y")


def file_day(source_file: Column) -> Column:
    """The date written in a daily file name such as ``2026-2-3.csv``; NULL if the name is not one."""
    parts = [F.regexp_extract(source_file, _FILE_NAME, i) for i in (1, 2, 3)]
    ok = source_file.rlike(_FILE_NAME)
    return F.when(ok, F.try_make_timestamp_ntz(
        parts[0].cast("int"), parts[1].cast("int"), parts[2].cast("int"), F.lit(0), F.lit(0), F.lit(0)
    )).cast("date")
