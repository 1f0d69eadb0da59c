"""Great-circle distances and IPv4 numbers as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
IPV4_PATTERN = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def haversine_km(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance between two points given in degrees."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dp = p2 - p1
    dl = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def ipv4_number(col: Column | str) -> Column:
    """a.b.c.d as a*2^24 + b*2^16 + c*2^8 + d; null unless exactly four groups of
    one to three ASCII digits, each at most 255, and nothing else."""
    c = _c(col)
    parts = [F.regexp_extract(c, IPV4_PATTERN, i).try_cast("long") for i in range(1, 5)]
    ok = c.rlike(IPV4_PATTERN)
    for p in parts:
        ok = ok & (p <= 255)
    value = (parts[0] * F.lit(16777216) + parts[1] * F.lit(65536) + parts[2] * F.lit(256)
             + parts[3])
    return F.when(ok, value)
