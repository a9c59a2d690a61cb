"""Display texts of map cards, markers and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLACEHOLDER = "не указано"
NBSP = "\u00a0"  # no-break space
ROUBLE = "₽"
DESCRIPTION_LIMIT = 100


def room_digits(rooms: Column) -> Column:
    """The ASCII digits of the room text, in order ('' for NULL)."""
    return F.coalesce(F.regexp_replace(rooms, r"[^0-9]", ""), F.lit(""))


def or_placeholder(c: Column) -> Column:
    return F.when(c.isNull() | (c == ""), F.lit(PLACEHOLDER)).otherwise(c)


def short_description(c: Column, limit: int = DESCRIPTION_LIMIT) -> Column:
    """First ``limit`` code points plus '...' when longer; NULL for NULL or empty."""
    return (
        F.when(c.isNull() | (c == ""), F.lit(None).cast("string"))
        .when(F.length(c) > limit, F.concat(F.substring(c, 1, limit), F.lit("...")))
        .otherwise(c)
    )


def marker_label(rooms: Column, price_exact: Column) -> Column:
    """'2к | 25 тыс': room digits and the price in thousands rounded half up."""
    k = F.round(price_exact / F.lit(1000), 0).cast("decimal(38,0)").cast("string")
    digits = room_digits(rooms)
    return F.when(digits != "", F.concat(digits, F.lit("к | "), k, F.lit(" тыс"))).otherwise(F.concat(k, F.lit(" тыс")))


def rouble_text(price_exact: Column) -> Column:
    """Whole roubles (half up) grouped in threes with no-break spaces, then a no-break space and the sign."""
    whole = F.round(price_exact, 0)
    grouped = F.translate(F.format_number(whole, 0), ",", NBSP)
    return F.concat(grouped, F.lit(NBSP + ROUBLE))


def coords_text(lat: Column, lon: Column) -> Column:
    """'lat, lon' with exactly six decimals, NULL if either is missing."""
    return F.when(lat.isNotNull() & lon.isNotNull(), F.format_string("%.6f, %.6f", lat, lon))


def plain_number(x: Column) -> Column:
    """Shortest decimal text of a DOUBLE without an exponent (47.5, 0.0005)."""
    s = x.cast("string")
    plain = F.regexp_replace(
        F.regexp_replace(x.cast("decimal(38,20)").cast("string"), r"(\.\d*?)0+$", "$1"), r"\.$", ".0"
    )
    return F.when(s.contains("E"), plain).otherwise(s)


# Eleven digits from 7 or 8 on, with up to two spaces, dashes or brackets between two of them, and a leading plus.
PHONE = r"\+?(?<![0-9])[78](?:[ \u00A0()\-]{0,2}[0-9]){10}(?![0-9])"


def without_phones(text: Column) -> Column:
    """``text`` with three stars in place of each phone number."""
    return F.regexp_replace(text, PHONE, "***")
