"""Region of a free-text address from two ordered lookup tables.

Both tables become one pattern of all texts to look for, which Spark computes as a scalar
subquery and compiles once: nothing passes through the driver and no join is needed. Order matters: the first listed region whose name or short form occurs
in the lower-cased address wins; only then are city aliases tried, again in list order
(a short alias inside a longer city name still matches, by design).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Endings and prefix removed to form a region's short forms.
REGION_SUFFIXES = (" область", " край")
REGION_PREFIX = "республика "


def region_variants(region: Column) -> Column:
    """The lower-cased name and its short forms (first occurrence removed), without empty ones."""
    name = F.lower(region)
    short = [F.regexp_replace(name, f"^(.*?){part}", "$1") for part in (*REGION_SUFFIXES, REGION_PREFIX)]
    return F.array_remove(F.array_distinct(F.array(name, *short)), "")


def with_region(df: DataFrame, regions: DataFrame, aliases: DataFrame) -> DataFrame:
    """``df`` with the ``region`` of its ``address``: first matching region, else first matching city alias, else NULL."""
    names = regions.select(F.lit(0).alias("turn"), "priority", F.explode(region_variants(F.col("region"))).alias("text"), "region")
    cities = aliases.select(F.lit(1).alias("turn"), "priority", F.lower("alias").alias("text"), "region")
    texts = names.unionByName(cities).where("text != ''").groupBy("text").agg(F.min(F.struct("turn", "priority", "region")).alias("first"))
    ordered = F.array_sort(F.collect_list(F.struct("first", "text")))
    quoted = F.transform(ordered, lambda t: F.concat(F.lit("\\Q"), t["text"], F.lit("\\E")))
    # At each place of an address, the pattern finds the first text in the list that starts there, even inside another one.
    pattern = F.concat(F.lit("(?=("), F.array_join(quoted, "|"), F.lit("))"))
    first = F.map_from_entries(F.transform(ordered, lambda t: F.struct(t["text"], t["first"])))
    sought = texts.agg(F.struct(pattern.alias("pattern"), first.alias("first")))
    found = F.regexp_extract_all(F.lower("address"), F.col("_sought.pattern"), F.lit(1))
    best = F.array_min(F.transform(found, lambda t: F.try_element_at(F.col("_sought.first"), t)))
    return df.withColumn("_sought", sought.scalar()).withColumn("region", best["region"]).drop("_sought")
