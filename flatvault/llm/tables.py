"""Shared table helpers: intermediate tables in the cluster's shared folder, and Arrow columns as bytes."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatvault.session import run_dir


def saved(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage at a table that outlives any executor, so a costly step
    runs once however often its result is read.
    """
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def utf8(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """A string column as one UTF-8 ``bytes`` value per row; NULL gives an empty text."""
    return [b"" if v is None else v for v in column.cast(pa.large_binary()).to_pylist()]


def numbered(spark: SparkSession, df: DataFrame, order: list[str], name: str) -> DataFrame:
    """``df`` saved in the given order, with each row's place in it as ``rank``, counted from 0."""
    rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    place = F.monotonically_increasing_id()
    rows = rows.select("*", F.shiftright(place, 33).alias("_part"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("_at"))
    rows = saved(spark, rows, name)
    # One count for each write task: their number is a setting, not a data size.
    before, total = [], 0
    for part, n in sorted(rows.groupBy("_part").count().collect()):
        before += [F.lit(part), F.lit(total)]
        total += n
    start = F.element_at(F.create_map(*before), F.col("_part")) if before else F.lit(0)
    return rows.withColumn("rank", start + F.col("_at")).drop("_part", "_at")


def _width(kind: T.DataType, value: Column) -> Column:
    """About how many bytes ``value`` takes in a broadcast table."""
    if isinstance(kind, T.ArrayType):
        if isinstance(kind.elementType, (T.StringType, T.BinaryType, T.ArrayType, T.StructType)):
            each = F.transform(value, lambda v: _width(kind.elementType, v))
            size = F.aggregate(each, F.lit(0).cast("long"), lambda total, v: total + v)
        else:
            size = F.size(value).cast("long") * 8
    elif isinstance(kind, T.StructType):
        size = sum((_width(f.dataType, value[f.name]) for f in kind), F.lit(0).cast("long"))
    elif isinstance(kind, (T.StringType, T.BinaryType)):
        size = F.octet_length(value).cast("long")
    elif isinstance(kind, (T.MapType, T.VariantType)):
        size = F.octet_length(F.to_json(value)).cast("long")
    else:
        return F.lit(8).cast("long")
    return F.coalesce(size, F.lit(0)) + 8


def broadcast_if_small(df: DataFrame, most_bytes: int = 96 << 20) -> DataFrame:
    """``df`` marked for a broadcast join when all its values take at most ``most_bytes``; else Spark shuffles both sides.

    Sizes are summed over all rows, so long lists and texts count in full, with 32 bytes for each row's place in the hash table.
    """
    row = sum((_width(f.dataType, F.col(f"`{f.name}`")) for f in df.schema), F.lit(32).cast("long"))
    total = df.agg(F.sum(row)).first()[0] or 0
    return F.broadcast(df) if total <= most_bytes else df
