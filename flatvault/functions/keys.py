"""Business keys and change hashes of the Data Vault loads.

Offer key: ``id_offer`` as decimal text, ``#``, the address exactly as stored;
NULL when either part is NULL. The hub keeps that text as ``hub_key`` and its
lower-case hex MD5 as ``apartment_offer_rk``.

Offer hashdiff: MD5 of the 22 payload values as text, ``#``-joined, NULL read
as empty. ``#`` inside values is not escaped, so it is a change detector, not
an injective encoding.

Car key: mark ``#`` model ``#`` capacity ``#`` year, capacity written as the
shortest decimal text of the FLOAT without a trailing ``.0``. Car hashdiff adds
``#`` and the USD cost without trailing fractional zeros; NULL parts propagate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flatvault.schema import OFFER_PAYLOAD


def _text(c: Column) -> Column:
    return c.cast("string")


def offer_hub_key(id_offer: Column = None, address: Column = None) -> Column:
    """``id#address``; ``concat`` (not ``concat_ws``) so a NULL part gives NULL."""
    id_offer = F.col("id_offer") if id_offer is None else id_offer
    address = F.col("address") if address is None else address
    return F.concat(_text(id_offer), F.lit("#"), address)


def offer_rk(id_offer: Column = None, address: Column = None) -> Column:
    """Lower-case hex MD5 of the UTF-8 hub key; NULL for a NULL key."""
    return F.md5(offer_hub_key(id_offer, address))


def payload_hashdiff(columns: list[str] | None = None) -> Column:
    """MD5 of the payload values as text, ``#``-joined, NULL as empty; never NULL."""
    cols = OFFER_PAYLOAD if columns is None else columns
    return F.md5(F.concat_ws("#", *[F.coalesce(_text(F.col(c)), F.lit("")) for c in cols]))


def float_text(c: Column) -> Column:
    """Shortest round-trip text of a FLOAT, with a trailing ``.0`` removed (2.0 -> 2)."""
    return F.regexp_replace(_text(c), r"\.0$", "")


def decimal_text(c: Column) -> Column:
    """Plain decimal text without trailing fractional zeros or a bare point (100.50 -> 100.5)."""
    return F.regexp_replace(F.regexp_replace(_text(c), r"(\.\d*?)0+$", "$1"), r"\.$", "")


def car_key_text() -> Column:
    return F.concat(
        F.col("mark"),
        F.lit("#"),
        F.col("model"),
        F.lit("#"),
        float_text(F.col("engine_capacity")),
        F.lit("#"),
        _text(F.col("year_of_release")),
    )


def car_rk() -> Column:
    return F.md5(car_key_text())


def car_hashdiff() -> Column:
    return F.md5(F.concat(car_key_text(), F.lit("#"), decimal_text(F.col("cost"))))


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of a TIMESTAMP_NTZ, computed without any time zone.

    Used to build descending sort keys inside aggregate structs.
    """
    day = F.unix_date(F.to_date(ts)).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), ts)  # DECIMAL(8,6): seconds with microseconds
    return (
        day * F.lit(86_400_000_000)
        + F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(ts).cast("bigint") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )
