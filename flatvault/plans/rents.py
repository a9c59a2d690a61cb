"""Usual rents: what offers like a given one ask for.

The model is a table of medians, for each region, then each number of rooms in it, then each size.
A cell with few offers leans on the cell above it, so that rare combinations do not
mislead. Every step is a grouped aggregate; the model has as many rows as there are cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatvault.functions.prices import display_price
from flatvault.functions.regions import with_region
from flatvault.functions.text import room_digits
from flatvault.operators.history import RK
from flatvault.plans.offers import latest_rows
from flatvault.session import run_dir
from flatvault.sources.tables import read_table

LEVELS = ("region", "rooms", "size")
LEAST_RENT = 1000  # smaller numbers are misread prices
SIZE_STEP = 20  # square metres of one size class
LEAN = 200  # a cell of so many offers counts as much as the cell above it


def offer_facts(snapshots: DataFrame, regions: DataFrame, aliases: DataFrame) -> DataFrame:
    """``(key, rent, region, rooms, size)`` of each offer's newest row; unknown facts are NULL."""
    rows = with_region(latest_rows(snapshots, ["price", "address", "amount_rooms", "square"]), regions, aliases)
    area = F.regexp_extract("square", r"^\s*([0-9]{1,6})", 1).try_cast("int")
    value = display_price(F.col("price"))
    return rows.select(
        RK, F.when(value >= LEAST_RENT, value).alias("rent"), "region",
        room_digits(F.col("amount_rooms")).alias("rooms"), F.floor(area / SIZE_STEP).cast("string").alias("size"),
    )


def _cell(depth: int) -> Column:
    return F.concat_ws("|", *[F.coalesce(c, F.lit("?")) for c in LEVELS[:depth]])


def learn(spark: SparkSession, offers: DataFrame, path: str) -> DataFrame:
    """Write the model of the ``offers`` with a rent to the new folder ``path``: ``(depth, cell, offers, usual)``."""
    known = offers.where(F.col("rent").isNotNull())
    for depth in range(len(LEVELS) + 1):
        cells = known.groupBy(_cell(depth).alias("cell"), _cell(max(depth - 1, 0)).alias("above")).agg(
            F.count(F.lit(1)).alias("offers"), F.percentile_approx("rent", 0.5, 1000).alias("usual")
        )
        if depth:
            above = spark.read.parquet(f"{path}/depth={depth - 1}").select(F.col("cell").alias("above"), F.col("usual").alias("_u"))
            leaning = (F.col("offers") * F.col("usual") + LEAN * F.col("_u")) / (F.col("offers") + LEAN)
            cells = cells.join(above, "above").withColumn("usual", leaning)
        cells.select("cell", "offers", "usual").write.parquet(f"{path}/depth={depth}")
    return spark.read.parquet(path)


def estimate(offers: DataFrame, model: DataFrame) -> DataFrame:
    """``offers`` with ``estimate``, the usual rent of the smallest cell of the model that each is in."""
    found = []
    for depth in reversed(range(len(LEVELS) + 1)):
        cells = model.where(F.col("depth") == depth).select(F.col("cell").alias(f"_c{depth}"), F.col("usual").alias(f"_u{depth}"))
        offers = offers.withColumn(f"_c{depth}", _cell(depth)).join(cells, f"_c{depth}", "left").drop(f"_c{depth}")
        found.append(f"_u{depth}")
    return offers.withColumn("estimate", F.coalesce(*found)).drop(*found)


def estimate_rents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rent and estimate of every offer. About an eighth of the offers is held out to measure the error.

    The model, and the mean error on held-out offers beside that of one median for all, are
    written too. Reads offer_snapshots, area_regions, city_aliases.
    """
    root = run_dir(spark, "rents")
    offer_facts(*(read_table(spark, tables_dir, t) for t in ("offer_snapshots", "area_regions", "city_aliases"))).withColumn(
        "held_out", F.col("rent").isNotNull() & F.substring(RK, 1, 1).isin("0", "1")
    ).write.parquet(f"{root}/offers")
    offers = spark.read.parquet(f"{root}/offers")
    model = learn(spark, offers.where(~F.col("held_out")), f"{root}/model")
    estimate(offers, model).select(RK, "rent", "held_out", "estimate").write.parquet(f"{root}/estimates")
    found = spark.read.parquet(f"{root}/estimates")
    one = model.where("depth = 0").select(F.max("usual")).scalar()
    error = lambda guess: F.avg(F.abs(guess - F.col("rent")))
    measured = found.where("held_out").withColumn("_one", one)
    measured.agg(F.count(F.lit(1)).alias("offers"), error(F.col("estimate")).alias("error"), error(F.col("_one")).alias("median_error")).write.parquet(f"{root}/errors")
    return found
