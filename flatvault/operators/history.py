"""Reading the stored satellite: current rows, live offers and flag repair.

The stored ``actual_flg`` is not trusted (earlier loads left superseded rows
flagged). A key's current row is derived on read: latest ``valid_from``; at
equal ``valid_from`` a tombstone (``delete_flg`` 1) counts later; then the
smallest ``hashdiff_key``. The pick is an aggregate over a struct whose leading
fields are the sort key, so it is combined map-side and a key with many
versions never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatvault.functions.keys import micros

RK = "apartment_offer_rk"


def current_order_key() -> list[Column]:
    """Ascending sort fields whose minimum is the current row of a key."""
    return [
        (-micros(F.col("valid_from"))).alias("_o1"),
        (-F.col("delete_flg").cast("int")).alias("_o2"),
        F.col("hashdiff_key").alias("_o3"),
    ]


# Columns that order a key's rows; the lineage pair breaks any remaining tie.
ORDER_COLUMNS = ["valid_from", "delete_flg", "hashdiff_key", "dataflow_id", "dataflow_dttm"]


def prune(versions: DataFrame, columns: list[str] | None, key: str = RK) -> DataFrame:
    """Keep only ``columns`` plus the key and ordering columns, so the scan reads no more."""
    if columns is None:
        return versions
    keep = [key] + [c for c in ORDER_COLUMNS if c in versions.columns]
    keep += [c for c in columns if c not in keep]
    return versions.select(*[c for c in versions.columns if c in keep])


def current_rows(versions: DataFrame, key: str = RK, columns: list[str] | None = None) -> DataFrame:
    """One row per non-NULL key: its current stored row (all columns, or ``columns`` plus ordering ones)."""
    versions = prune(versions, columns, key)
    cols = versions.columns
    picked = (
        versions.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(F.struct(*current_order_key(), *[F.col(c) for c in cols if c != key])).alias("_cur"))
    )
    return picked.select(key, *[F.col(f"_cur.{c}").alias(c) for c in cols if c != key]).select(*cols)


def live_rows(versions: DataFrame, key: str = RK, columns: list[str] | None = None) -> DataFrame:
    """Current rows that are not tombstones."""
    return current_rows(versions, key, columns).where(F.col("delete_flg") == 0)


def close_versions(versions: DataFrame, key: str = RK) -> DataFrame:
    """Distinct rows with ``actual_flg`` rebuilt: 1 on each key's current row, 0 elsewhere.

    Rows that differ only in the stored flag are one row. Rows per key are
    bounded by the number of loads, so a window per key is safe.
    """
    distinct = versions.where(F.col(key).isNotNull()).dropDuplicates([c for c in versions.columns if c != "actual_flg"])
    # Ties beyond the stated order (same time, flag and hash) break on the
    # remaining columns in table order, as in ``current_rows``.
    rest = [F.col(c) for c in versions.columns if c not in (key, "actual_flg")]
    w = Window.partitionBy(key).orderBy(*current_order_key(), *rest)
    return distinct.withColumn(
        "actual_flg", F.when(F.row_number().over(w) == 1, F.lit(1)).otherwise(F.lit(0)).cast("smallint")
    )


def superseded_versions(versions: DataFrame, key: str = RK) -> DataFrame:
    """Keys with more than one distinct row flagged actual, and the earliest such row."""
    return (
        versions.where(F.col(key).isNotNull() & (F.col("actual_flg") == 1))
        .dropDuplicates()
        .groupBy(key)
        .agg(F.min("valid_from").alias("first_valid_from"), F.count(F.lit(1)).alias("actual_rows"))
        .where(F.col("actual_rows") > 1)
    )


def real_changes(versions: DataFrame, key: str = RK) -> DataFrame:
    """Each key's history without rows that changed nothing, with ``valid_to`` and a rebuilt ``actual_flg``.

    Of rows equal in time and ``delete_flg`` the smallest hash counts; at equal times the
    tombstone comes last. A version equal to the one right before it and a tombstone right
    after a tombstone are dropped. ``valid_to`` is the start of the key's next row, NULL for its last.
    Rows without a key are left out. Repeats are reduced before the window, which then holds
    no more rows of a key than there were loads.
    """
    at = [key, "valid_from", "delete_flg"]
    rest = [c for c in versions.columns if c not in (*at, "hashdiff_key", "actual_flg")]
    rows = versions.where(F.col(key).isNotNull()).groupBy(*at).agg(F.min(F.struct("hashdiff_key", *rest)).alias("_r"))
    w = Window.partitionBy(key).orderBy("valid_from", "delete_flg")
    before = F.lag(F.struct("delete_flg", F.col("_r.hashdiff_key").alias("hash"))).over(w)
    same = (F.col("_b.delete_flg") == F.col("delete_flg")) & ((F.col("delete_flg") == 1) | (F.col("_b.hash") == F.col("_r.hashdiff_key")))
    rows = rows.withColumn("_b", before).where(~F.coalesce(same, F.lit(False))).withColumn("valid_to", F.lead("valid_from").over(w))
    last = F.col("valid_to").isNull().cast("smallint").alias("actual_flg")
    return rows.select(*at, "valid_to", last, *[F.col(f"_r.{c}").alias(c) for c in ("hashdiff_key", *rest)])
