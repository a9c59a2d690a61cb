"""Flats behind the offers: one flat may be relisted under a new id or with an edited address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatvault.functions.keys import offer_rk
from flatvault.operators.groups import shared_value_groups
from flatvault.operators.history import RK
from flatvault.session import run_dir
from flatvault.sources.tables import read_table

ALIKE = ("address", "amount_rooms", "square", "house_address")


def _plain(c: str) -> Column:
    """Lower case without white space; NULL when nothing is left."""
    text = F.regexp_replace(F.lower(c), r"(?U)\s", "")
    return F.when(text != "", text)


def link_relisted_flats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat of each offer: offers with one id, or alike in address, rooms, area and house, are the same flat.

    ``flat_rk`` is the flat's smallest offer key. Reads offer_snapshots.
    """
    root = run_dir(spark, "relisted-flats")
    rows = read_table(spark, tables_dir, "offer_snapshots").withColumn(RK, offer_rk()).where(F.col(RK).isNotNull())
    # A missing part makes the whole description NULL, which agrees with nothing.
    looks = F.concat(*[F.concat(_plain(c), F.lit(" ")) for c in ALIKE])
    seen = [F.min("dataflow_dttm").alias("first_seen"), F.max("dataflow_dttm").alias("last_seen")]
    rows.groupBy(RK, "id_offer", looks.alias("looks")).agg(*seen).write.parquet(f"{root}/offers")
    offers = spark.read.parquet(f"{root}/offers")
    values = F.explode(F.array(F.concat(F.lit("#"), F.col("id_offer").cast("string")), "looks")).alias("value")
    flats = shared_value_groups(spark, offers.select(F.col(RK).alias("key"), values), f"{root}/groups")
    flats = flats.select(F.col("key").alias(RK), F.col("name").alias("flat_rk"))
    each = offers.groupBy(RK, "id_offer").agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")).join(flats, RK)
    facts = each.groupBy("flat_rk").agg(
        F.count(F.lit(1)).alias("offers"), F.count_distinct("id_offer").alias("listings"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
    )
    return flats.join(facts, "flat_rk").select(RK, "flat_rk", "offers", "listings", "first_seen", "last_seen")
