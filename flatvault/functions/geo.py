"""Geocoding requests, stored geocoder replies and map projection maths."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from flatvault.functions.prices import strip_unicode

COUNTRY = "Россия"
COUNTRY_SUFFIX = ", " + COUNTRY

# Path of the first feature's point in a geocoder reply; its text is "longitude latitude".
POS_PATH = "$.response.GeoObjectCollection.featureMember[0].GeoObject.Point.pos"
_NUM = r"[-+]?[0-9]+(?:\.[0-9]+)?"
_POS = rf"^(?U)\s*({_NUM})\s+({_NUM})\s*$"


def geocode_request(address: Column) -> Column:
    """Request text: NULL for NULL or blank, unchanged when it names the country, else country appended."""
    blank = address.isNull() | (strip_unicode(address) == "")
    return (
        F.when(blank, F.lit(None).cast("string"))
        .when(F.lower(address).contains(COUNTRY.lower()), address)
        .otherwise(F.concat(address, F.lit(COUNTRY_SUFFIX)))
    )


def reply_point(body: Column) -> tuple[Column, Column]:
    """(latitude, longitude) of a reply; both NULL on invalid JSON, missing path or a bad pos."""
    pos = F.try_variant_get(F.try_parse_json(body), POS_PATH, "string")
    ok = F.coalesce(pos.rlike(_POS), F.lit(False))
    lon = F.when(ok, F.regexp_extract(pos, _POS, 1).try_cast("double"))
    lat = F.when(ok, F.regexp_extract(pos, _POS, 2).try_cast("double"))
    both = lat.isNotNull() & lon.isNotNull()
    return F.when(both, lat), F.when(both, lon)


def mercator_pixels(lat: Column, lon: Column, zoom: int) -> tuple[Column, Column]:
    """World pixel coordinates of Web Mercator at ``zoom`` with 256-pixel tiles."""
    scale = 256.0 * (2**zoom)
    x = (lon + F.lit(180.0)) / F.lit(360.0) * F.lit(scale)
    y = (F.lit(0.5) - F.ln(F.tan(F.lit(math.pi / 4) + lat * F.lit(math.pi / 360.0))) / F.lit(2 * math.pi)) * F.lit(scale)
    return x, y


EARTH_KM = 6371.0


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in kilometres of two points in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))
