"""Taking over a warehouse that earlier loads filled, so that refreshes can go on from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatvault.functions.keys import offer_hub_key
from flatvault.operators import history
from flatvault.operators.history import RK
from flatvault.plans.warehouse import APPLIED, HUB, REJECTS, SATELLITE, OfferWarehouse
from flatvault.schema import HUB_COLUMNS, SATELLITE_COLUMNS
from flatvault.session import run_dir
from flatvault.sources.tables import read_table

STEP = "takeover"


def take_over(spark: SparkSession, versions: DataFrame, hub: DataFrame, root: str) -> OfferWarehouse:
    """A new warehouse under ``root`` with the real changes of ``versions``, every key in its hub, and its snapshots registered.

    Rows without a key go to the rejects. A repeated run writes the same partitions again.
    """
    wh = OfferWarehouse(spark, "", root, base=())
    rows = history.real_changes(versions.select(*SATELLITE_COLUMNS))
    wh.append(rows.select(*SATELLITE_COLUMNS), SATELLITE, STEP)

    first = F.min(F.struct("valid_from", "dataflow_id", "dataflow_dttm", "source_system_dk", offer_hub_key().alias("hub_key")))
    keys = wh.satellite().groupBy(RK).agg(first.alias("_f")).select(RK, "_f.*").select(*HUB_COLUMNS)
    stored = hub.select(*HUB_COLUMNS)
    wh.append(stored.unionByName(keys.join(stored, RK, "left_anti")), HUB, STEP)

    missing = F.when(F.col("id_offer").isNull(), "id_offer").when(F.col("address").isNull(), "address").otherwise(RK)
    bad = versions.where(F.col(RK).isNull()).withColumn("reason", missing)
    wh.append(bad.select("dataflow_id", "dataflow_dttm", "id_offer", "address", "reason", "link_to_offer"), REJECTS, STEP)
    wh.append(versions.groupBy("dataflow_id").agg(F.min("dataflow_dttm").alias("dataflow_dttm")), APPLIED, STEP)
    return wh


def take_over_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offer history of the warehouse taken over, each version with its validity. Reads offer_versions, offer_hub."""
    versions, hub = (read_table(spark, tables_dir, t) for t in ("offer_versions", "offer_hub"))
    wh = take_over(spark, versions, hub, run_dir(spark, "warehouse-takeover"))
    return history.real_changes(wh.satellite()).select(RK, "valid_from", "delete_flg", "valid_to", "hashdiff_key", "actual_flg")
