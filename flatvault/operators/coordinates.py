"""Coordinates of offers: stored geocoder replies and manual corrections.

Geocoder replies become a lookup keyed by request text (one row per distinct
request), so every offer with the same address shares one answer and both
values of a pair always come from one reply.

A manual correction applies to every offer whose lower-cased address contains
the correction's lower-cased text. Matching goes by shared pieces of text: a
correction is known by its rarest piece among all addresses, so common
beginnings such as "street" bring no candidates, and ``contains`` confirms what is
left. Every true match shares the piece, so nothing is lost and unrelated rows are
never paired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatvault.functions.geo import geocode_request, reply_point

# Lengths of the pieces: a text is known by pieces of the greatest length that fits it.
PIECES = (1, 2, 4, 8)


def parsed_replies(replies: DataFrame) -> DataFrame:
    """Each stored reply with latitude, longitude and ``found``."""
    lat, lon = reply_point(F.col("body"))
    return replies.select("query", "requested_at", lat.alias("latitude"), lon.alias("longitude")).withColumn(
        "found", F.col("latitude").isNotNull()
    )


def geocode_lookup(replies: DataFrame) -> DataFrame:
    """One row per query: the latest found reply's pair (ties: greater lat, then lon) and attempts."""
    p = parsed_replies(replies)
    best = F.max(F.when(F.col("found"), F.struct("requested_at", "latitude", "longitude")))
    return (
        p.groupBy("query")
        .agg(best.alias("_b"), F.count(F.lit(1)).alias("attempts"))
        .select(
            "query",
            F.col("_b.latitude").alias("latitude"),
            F.col("_b.longitude").alias("longitude"),
            F.col("_b").isNotNull().alias("found"),
            "attempts",
        )
    )


def with_request(df: DataFrame) -> DataFrame:
    return df.withColumn("request", geocode_request(F.col("address")))


def geocoded(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``geo_lat``/``geo_lon`` from the lookup of each row's request text (found replies only)."""
    found = lookup.where(F.col("found")).select(
        F.col("query").alias("request"), F.col("latitude").alias("geo_lat"), F.col("longitude").alias("geo_lon")
    )
    # Rows without a request match nothing; spread over many keys, they do not meet in one task.
    spread = F.concat(F.lit("\u0000"), F.xxhash64(*df.columns).cast("string"))
    asked = with_request(df).withColumn("_asked", F.coalesce("request", spread))
    return asked.join(found.withColumnRenamed("request", "_asked"), "_asked", "left").drop("_asked")


def correction_checks(fixes: DataFrame) -> DataFrame:
    """Each correction with ``accepted`` and the first failing field as ``reason``."""
    reason = (
        F.when(F.col("address").isNull() | (F.col("address") == ""), "address")
        .when(F.col("latitude").isNull(), "latitude")
        .when(F.col("longitude").isNull(), "longitude")
    )
    return fixes.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def accepted_corrections(fixes: DataFrame) -> DataFrame:
    return correction_checks(fixes).where(F.col("accepted")).select("seq", "address", "latitude", "longitude")


def _pieces(text: Column, lengths: Column) -> Column:
    """All pieces of ``text`` that have one of ``lengths``."""
    starts = lambda n: F.sequence(F.lit(1), F.length(text) - n + 1)
    fitting = F.filter(lengths, lambda n: n <= F.length(text))
    return F.array_distinct(F.flatten(F.transform(fitting, lambda n: F.transform(starts(n), lambda i: F.substr(text, i, n)))))


def correction_candidates(addresses: DataFrame, fixes: DataFrame) -> DataFrame:
    """(address, seq, needle) for distinct addresses that hold the rarest piece of a correction's text."""
    corr = accepted_corrections(fixes).select("seq", F.lower("address").alias("needle"))
    lengths = F.array(*map(F.lit, PIECES))
    fitting = F.array_max(F.filter(lengths, lambda n: n <= F.length("needle")))
    corr = corr.select("seq", "needle", F.explode(_pieces(F.col("needle"), F.array(fitting))).alias("piece"))
    addr = addresses.select("address").where(F.col("address").isNotNull()).distinct()
    held = addr.select("address", F.explode(_pieces(F.lower("address"), lengths)).alias("piece"))
    # Both uses below need the same columns of this index, so Spark cuts the addresses and shuffles the pieces once.
    held = held.join(corr.select("piece").distinct(), "piece", "left_semi").repartition("piece")
    common = held.groupBy("piece").agg(F.sum(F.length("address") + 1).alias("letters"))
    # A piece that no address holds is the rarest of all: its correction matches nothing.
    rarity = F.struct(F.coalesce("letters", F.lit(0)), "piece")
    rarest = corr.join(common, "piece", "left").groupBy("seq", "needle").agg(F.min(rarity).alias("_r"))
    return held.join(rarest.select("seq", "needle", F.col("_r.piece").alias("piece")), "piece").drop("piece")


def address_matches(addresses: DataFrame, fixes: DataFrame) -> DataFrame:
    """(address, seq) for every distinct address containing an accepted correction's text, ignoring case."""
    found = correction_candidates(addresses, fixes).where(F.lower("address").contains(F.col("needle")))
    return found.select("address", "seq").distinct()


def latest_correction(df: DataFrame, fixes: DataFrame) -> DataFrame:
    """Add ``fix_seq``, ``fix_lat``, ``fix_lon`` of the greatest-seq correction matching each row's address."""
    m = address_matches(df, fixes)
    best = m.groupBy("address").agg(F.max("seq").alias("fix_seq"))
    acc = accepted_corrections(fixes).select(
        F.col("seq").alias("fix_seq"), F.col("latitude").alias("fix_lat"), F.col("longitude").alias("fix_lon")
    )
    return df.join(best.join(acc, "fix_seq"), "address", "left")


def located(df: DataFrame, lookup: DataFrame, fixes: DataFrame) -> DataFrame:
    """Coordinates as a pair: a matching correction first, else the geocode lookup, else NULL."""
    g = latest_correction(geocoded(df, lookup), fixes)
    use_fix = F.col("fix_seq").isNotNull()
    return g.withColumns(
        {
            "latitude": F.when(use_fix, F.col("fix_lat")).otherwise(F.col("geo_lat")),
            "longitude": F.when(use_fix, F.col("fix_lon")).otherwise(F.col("geo_lon")),
        }
    )
