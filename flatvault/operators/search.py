"""The offer search over the serving table: filters, cards and summary."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatvault.functions.prices import comparable_price, display_price, leading_number_text

TITLE_SUFFIX = "-комнатная квартира"


def region_filter(df: DataFrame, region: str | None) -> DataFrame:
    """Address contains the region text, ignoring case; no filter for an empty choice."""
    if not region:
        return df
    return df.where(F.lower("address").contains(region.lower()))


def price_bound(text: str | int | float | None) -> float | None:
    """A bound as given by a caller: empty, non-numeric and numeric 0 are ignored; the text '0' applies."""
    if text is None or isinstance(text, bool):
        return None
    if isinstance(text, (int, float)):
        return None if text == 0 else float(text)
    try:
        return float(text) if text.strip() else None
    except ValueError:
        return None


def price_filter(df: DataFrame, low: str | None, high: str | None) -> DataFrame:
    """Inclusive optional bounds on the comparable price; NULL never passes an applied bound."""
    p = comparable_price(F.col("price"))
    lo, hi = price_bound(low), price_bound(high)
    if lo is not None:
        df = df.where(p >= F.lit(lo))
    if hi is not None:
        df = df.where(p <= F.lit(hi))
    return df


def rooms_filter(df: DataFrame, rooms: list[str]) -> DataFrame:
    """Any chosen room text is a substring of amount_rooms, ignoring case; empty list keeps all."""
    if not rooms:
        return df
    cond = reduce(lambda a, b: a | b, [F.lower("amount_rooms").contains(r.lower()) for r in rooms])
    return df.where(F.coalesce(cond, F.lit(False)))


def cards(df: DataFrame) -> DataFrame:
    """Map cards of located offers."""
    return df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "apartment_offer_rk",
        F.col("id_offer").alias("id"),
        F.concat(F.col("amount_rooms"), F.lit(TITLE_SUFFIX)).alias("title"),
        "latitude",
        "longitude",
        display_price(F.col("price")).alias("price"),
        F.col("amount_rooms").alias("rooms"),
        F.col("address").alias("region"),
        "square",
        "description",
        "link_to_offer",
    )


def exact_price(price_text: Column) -> Column:
    """display_price as an exact decimal, for sums and averages without binary rounding."""
    num = leading_number_text(price_text)
    return F.coalesce(F.when(num != "", num.try_cast("decimal(38,8)")), F.lit(0).cast("decimal(38,8)"))


def summary(cards_df: DataFrame, price_text_col: str = "price_text") -> DataFrame:
    """count and averagePrice (exact mean, half up to 2 places; 0 when empty)."""
    return cards_df.agg(
        F.count(F.lit(1)).alias("count"),
        F.coalesce(F.round(F.avg(exact_price(F.col(price_text_col))), 2), F.lit(0)).cast("double").alias("averagePrice"),
    )


def search(mart: DataFrame, region: str | None, low: str | None, high: str | None, rooms: list[str]) -> DataFrame:
    """Filtered mart rows (all filters ANDed); ``cards`` then drops unlocated rows."""
    return rooms_filter(price_filter(region_filter(mart, region), low, high), rooms)
