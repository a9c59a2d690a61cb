"""Groups of keys that share a value, directly or over a chain of others.

Every key starts as a group of its own, named by itself. In each round a group takes the
smallest name that it shares a value with, and names are followed twice, so a chain of
any length is joined in a number of rounds that grows with its logarithm. Each
round is written, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_value_groups(spark: SparkSession, members: DataFrame, root: str) -> DataFrame:
    """``(key, name)`` for each key of ``members(key, value)``; ``name`` is the smallest key of its group.

    Tables are written to new folders under ``root``. A NULL value is shared with nobody.
    """

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    members = written(members.distinct(), "members")
    names = written(members.select("key", F.col("key").alias("name")).distinct(), "names-0")
    shared = members.where(F.col("value").isNotNull())
    for turn in range(1, 1000):
        named = shared.join(names, "key")
        least = named.groupBy("value").agg(F.min("name").alias("least"))
        nearest = named.join(least, "value").groupBy("name").agg(F.min("least").alias("next"))
        moves = written(nearest.where(F.col("next") < F.col("name")), f"moves-{turn}")
        if moves.isEmpty():
            return names
        onward = moves.select(F.col("name").alias("next"), F.col("next").alias("after"))
        moves = moves.join(onward, "next", "left").select("name", F.coalesce("after", "next").alias("next"))
        names = written(names.join(moves, "name", "left").select("key", F.coalesce("next", "name").alias("name")), f"names-{turn}")
    raise RuntimeError("groups did not settle")
