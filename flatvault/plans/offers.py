"""Offer warehouse jobs over a folder of stored tables.

Every function takes ``(spark, tables_dir)`` and returns a lazy DataFrame; the
tables it reads are named in its docstring.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatvault.functions.keys import micros, offer_rk, payload_hashdiff
from flatvault.functions.prices import display_price, has_display_price, strip_unicode
from flatvault.operators import cuts, history, offers
from flatvault.operators.history import RK
from flatvault.operators.replay import ordinal_snapshots
from flatvault.session import run_dir
from flatvault.sources.tables import read_table


def _snapshots(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "offer_snapshots")


def _versions(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "offer_versions")


def offer_hash_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and change hash of every landed row, counted per (key, hash) pair. Reads offer_snapshots."""
    keyed = offers.with_keys(_snapshots(spark, tables_dir))
    return keyed.groupBy(RK, "hashdiff_key").agg(
        F.first("hub_key").alias("hub_key"), F.count(F.lit(1)).alias("n_rows")
    ).select(RK, "hashdiff_key", "hub_key", "n_rows")


def snapshot_key_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per offer key within each snapshot, with copies and payload variants. Reads offer_snapshots."""
    return offers.snapshot_key_rows(_snapshots(spark, tables_dir), columns=["price"]).select(
        "dataflow_id", RK, "dataflow_dttm", "hashdiff_key", "price", "copies", "variants"
    )


def latest_rows(snapshots: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the newest landed row of each key (latest landing, then smallest hashdiff)."""
    keyed = offers.with_keys(snapshots).where(F.col(RK).isNotNull())
    order = [(-micros(F.col("dataflow_dttm"))).alias("_o1"), F.col("hashdiff_key").alias("_o2")]
    return keyed.groupBy(RK).agg(F.min(F.struct(*order, *columns)).alias("_p")).select(RK, *[F.col(f"_p.{c}").alias(c) for c in columns])


def latest_offer_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest landed row of each key (latest landing, then smallest hashdiff). Reads offer_snapshots."""
    columns = ["dataflow_id", "dataflow_dttm", "hashdiff_key", "id_offer", "address", "price", "description"]
    return latest_rows(_snapshots(spark, tables_dir), columns)


def live_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers live in the stored satellite: each key's current row when not a tombstone. Reads offer_versions."""
    cols = ["id_offer", "address", "price", "amount_rooms"]
    return history.live_rows(_versions(spark, tables_dir), columns=cols).select(
        RK, "valid_from", "hashdiff_key", "id_offer", "address", "price", "amount_rooms"
    )


def _first_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = offers.first_snapshot(_snapshots(spark, tables_dir))
    return offers.satellite_delta(raw, _versions(spark, tables_dir))


def first_snapshot_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed, deleted and new rows of the first snapshot against the stored history."""
    return _first_delta(spark, tables_dir).select(RK, "change", "hashdiff_key", "id_offer", "address", "price")


def changed_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live keys whose payload in the first snapshot differs from the stored current version."""
    return (
        _first_delta(spark, tables_dir)
        .where(F.col("change") == "changed")
        .select(
            RK,
            F.col("old_hashdiff"),
            F.col("hashdiff_key").alias("new_hashdiff"),
            F.col("old_price"),
            F.col("price").alias("new_price"),
        )
    )


def new_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the first snapshot with no live stored version; ``returning`` when the history knows them."""
    known = _versions(spark, tables_dir).where(F.col(RK).isNotNull()).select(RK).distinct()
    new = _first_delta(spark, tables_dir).where(F.col("change") == "new")
    return new.join(known.withColumn("returning", F.lit(True)), RK, "left").select(
        RK, F.coalesce(F.col("returning"), F.lit(False)).alias("returning"), "hashdiff_key", "id_offer", "address"
    )


def deleted_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live stored keys missing from the first snapshot; tombstones carry the last payload."""
    cur = history.current_rows(_versions(spark, tables_dir)).select(RK, F.col("valid_from").alias("last_valid_from"))
    gone = _first_delta(spark, tables_dir).where(F.col("change") == "deleted")
    return gone.join(cur, RK, "inner").select(RK, "last_valid_from", "hashdiff_key", "id_offer", "address")


def load_offer_satellite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row appended when all landed snapshots are applied in order. Reads offer_snapshots, offer_versions."""
    delta = offers.satellite_delta(_snapshots(spark, tables_dir), _versions(spark, tables_dir))
    return delta.select(RK, "valid_from", "dataflow_id", "change", "hashdiff_key", "delete_flg", "id_offer", "address", "price")


def close_offer_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct satellite rows with ``actual_flg`` set on each key's newest row only. Reads offer_versions."""
    return history.close_versions(_versions(spark, tables_dir)).select(
        RK, "valid_from", "delete_flg", "hashdiff_key", "dataflow_id", "actual_flg", "id_offer", "address"
    )


def superseded_offer_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys with more than one row flagged actual. Reads offer_versions."""
    return history.superseded_versions(_versions(spark, tables_dir))


def hub_satellite_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys missing on either side, bad hub keys and bad hashdiffs. Reads offer_hub, offer_versions."""
    hub = read_table(spark, tables_dir, "offer_hub")
    sat = _versions(spark, tables_dir).where(F.col(RK).isNotNull())
    hub_keys = hub.select(RK).distinct()
    sat_keys = sat.select(RK).distinct()
    null_ts = F.lit(None).cast("timestamp_ntz")
    not_in_hub = sat_keys.join(hub_keys, RK, "left_anti").select(F.lit("not_in_hub").alias("issue"), RK, null_ts.alias("valid_from"))
    no_versions = hub_keys.join(sat_keys, RK, "left_anti").select(F.lit("no_versions").alias("issue"), RK, null_ts.alias("valid_from"))
    bad_key = (
        hub.where(~F.md5(F.col("hub_key")).eqNullSafe(F.col(RK)))
        .select(F.lit("bad_key").alias("issue"), RK, null_ts.alias("valid_from"))
        .distinct()
    )
    bad_hash = (
        sat.where(payload_hashdiff() != F.col("hashdiff_key"))
        .select(F.lit("bad_hashdiff").alias("issue"), RK, "valid_from")
        .distinct()
    )
    return not_in_hub.unionByName(no_versions).unionByName(bad_key).unionByName(bad_hash)


def vanished_hub_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct key differences between the hub and the landed snapshots, both ways."""
    hub_keys = read_table(spark, tables_dir, "offer_hub").select(RK).where(F.col(RK).isNotNull())
    snap_keys = _snapshots(spark, tables_dir).select(offer_rk().alias(RK)).where(F.col(RK).isNotNull())
    return (
        hub_keys.subtract(snap_keys).withColumn("side", F.lit("hub_only"))
        .unionByName(snap_keys.subtract(hub_keys).withColumn("side", F.lit("snapshot_only")))
    )


def offer_address_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing ids seen under two or more exact addresses, one row per (id, address). Reads offer_snapshots."""
    pairs = (
        _snapshots(spark, tables_dir)
        .where(F.col("id_offer").isNotNull() & F.col("address").isNotNull())
        .groupBy("id_offer", "address")
        .agg(F.min("dataflow_dttm").alias("first_seen"))
    )
    w = Window.partitionBy("id_offer")
    return (
        pairs.withColumn("n_addresses", F.count(F.lit(1)).over(w))
        .where(F.col("n_addresses") >= 2)
        .select("id_offer", "address", offer_rk().alias(RK), "first_seen", "n_addresses")
    )


def offer_load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows with a NULL id_offer or address, with the reason. Reads offer_snapshots."""
    return offers.load_rejects(_snapshots(spark, tables_dir))


def snapshot_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot: rows, keys, repeated rows, NULL keys and unparseable prices. Reads offer_snapshots."""
    raw = _snapshots(spark, tables_dir)
    per_row = raw.select(
        "dataflow_id",
        "dataflow_dttm",
        offer_rk().alias(RK),
        (F.col("id_offer").isNull() | F.col("address").isNull()).alias("null_key"),
        (~has_display_price(strip_unicode(F.col("price")))).alias("unpriced"),
        # A digest of the whole row (JSON is an unambiguous encoding) keeps the
        # distinct-row count narrow instead of shuffling every long description.
        F.sha2(F.to_json(F.struct(*[F.col(c) for c in raw.columns]), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}), 256).alias("_row"),
    )
    return per_row.groupBy("dataflow_id").agg(
        F.max("dataflow_dttm").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(RK).alias("keys"),
        (F.count(F.lit(1)) - F.count_distinct("_row")).alias("repeated_rows"),
        F.count_if("null_key").alias("null_keys"),
        F.count_if("unpriced").alias("unpriced"),
    )


def current_load_cuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each job's current bookmark from the append-only cut table. Reads load_cuts."""
    return cuts.current_cuts(read_table(spark, tables_dir, "load_cuts"))


def snapshot_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a satellite run reads: strictly after its cut, counted per snapshot. Reads offer_snapshots, load_cuts."""
    cut = cuts.job_cut(read_table(spark, tables_dir, "load_cuts"), cuts.SAT_JOB[0])
    inc = cuts.since_cut(_snapshots(spark, tables_dir), cut)
    return inc.groupBy("dataflow_id").agg(F.max("dataflow_dttm").alias("dataflow_dttm"), F.count(F.lit(1)).alias("rows"))


def load_offer_hub(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys landed after the hub cut that the hub lacks, once each. Reads offer_snapshots, offer_hub, load_cuts."""
    cut = cuts.job_cut(read_table(spark, tables_dir, "load_cuts"), cuts.HUB_JOB[0])
    inc = cuts.since_cut(_snapshots(spark, tables_dir), cut)
    return offers.new_hub_keys(inc, read_table(spark, tables_dir, "offer_hub"))


def offer_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last sighting, snapshot count, returns and versions per key. Reads offer_snapshots."""
    raw = _snapshots(spark, tables_dir)
    snaps = ordinal_snapshots(offers.snapshots_of(raw), "dataflow_id", "dataflow_dttm")
    per = (
        offers.with_keys(raw)
        .where(F.col(RK).isNotNull())
        .groupBy(RK, "dataflow_id")
        .agg(F.min("dataflow_dttm").alias("first"), F.max("dataflow_dttm").alias("last"))
        .join(snaps.select(F.col("snap_id").alias("dataflow_id"), "idx"), "dataflow_id")
    )
    w = Window.partitionBy(RK).orderBy("idx")
    gaps = per.withColumn("_gap", (F.col("idx") - F.lag("idx").over(w)) > 1)
    life = gaps.groupBy(RK).agg(
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        F.count(F.lit(1)).alias("snapshots"),
        F.count_if("_gap").alias("returns"),
    )
    versions = offers.with_keys(raw).where(F.col(RK).isNotNull()).groupBy(RK).agg(
        F.count_distinct("hashdiff_key").alias("versions")
    )
    return life.join(versions, RK).select(RK, "first_seen", "last_seen", "snapshots", "returns", "versions")


def offer_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a key's chosen price text between consecutive appearances. Reads offer_snapshots."""
    per = offers.snapshot_key_rows(_snapshots(spark, tables_dir), columns=["price"], counts=False)
    w = Window.partitionBy(RK).orderBy("dataflow_dttm", "dataflow_id")
    seq = per.select(RK, "dataflow_id", "dataflow_dttm", "price").withColumn("_n", F.row_number().over(w)).withColumn(
        "old_price", F.lag("price").over(w)
    )
    changed = seq.where((F.col("_n") > 1) & ~F.col("price").eqNullSafe(F.col("old_price")))
    return changed.select(
        RK,
        "dataflow_dttm",
        "old_price",
        F.col("price").alias("new_price"),
        display_price(F.col("old_price")).alias("old_value"),
        display_price(F.col("price")).alias("new_value"),
    )


def approx_active_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows landed and approximate distinct offers per day. Reads offer_snapshots.

    HyperLogLog++ with a 0.5% relative standard deviation: the 2% bound is four
    deviations, for about 48 KB of sketch per day.
    """
    raw = _snapshots(spark, tables_dir)
    return raw.groupBy(F.to_date("dataflow_dttm").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(offer_rk(), 0.005).alias("offers")
    )


def conform_offer_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored satellite rows in the serving layout: no lineage, all payload, empty coordinates. Reads offer_versions."""
    v = _versions(spark, tables_dir)
    keep = [c for c in v.columns if c not in ("dataflow_id", "dataflow_dttm")]
    return v.select(
        *keep, F.lit(None).cast("double").alias("latitude"), F.lit(None).cast("double").alias("longitude")
    )


def conform_offer_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the conformed satellite and return it, every payload column included."""
    path = os.path.join(run_dir(spark, "offer-conformed"), "offers")
    conform_offer_rows(spark, tables_dir).write.parquet(path)
    return spark.read.parquet(path)


def version_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price changes between consecutive stored versions of each offer. Reads offer_versions.

    Tombstones repeat the last payload and are skipped; versions of a key are
    ordered by valid_from (then hashdiff, lineage). Rows per key are bounded by
    the number of loads, so the window cannot skew.
    """
    v = (
        _versions(spark, tables_dir)
        .where(F.col(RK).isNotNull() & (F.col("delete_flg") == 0))
        .select(RK, "valid_from", "hashdiff_key", "dataflow_id", "price")
        .dropDuplicates([RK, "valid_from", "hashdiff_key"])
    )
    w = Window.partitionBy(RK).orderBy("valid_from", "hashdiff_key", "dataflow_id")
    seq = v.withColumn("_n", F.row_number().over(w)).withColumn("old_price", F.lag("price").over(w))
    changed = seq.where((F.col("_n") > 1) & ~F.col("price").eqNullSafe(F.col("old_price")))
    return changed.select(
        RK,
        "valid_from",
        "old_price",
        F.col("price").alias("new_price"),
        display_price(F.col("old_price")).alias("old_value"),
        display_price(F.col("price")).alias("new_value"),
    )
