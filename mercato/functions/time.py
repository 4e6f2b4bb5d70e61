"""Timestamp parsing and time arithmetic on ``timestamp_ntz`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mercato.functions.text import ColumnOrName, _col

# The only accepted layout: four-digit year, two-digit fields, one blank, nothing around it.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def parse_timestamp(c: ColumnOrName, strict: bool = False) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text naming a real calendar time into ``timestamp_ntz``.

    Any other text (``junk``, empty, ``2018-02-30 ...``, other layouts) becomes null instead
    of failing the job, unless ``strict`` asks for that."""
    c = _col(c)
    parsed = F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))
    if not strict:
        return parsed
    refused = F.raise_error(F.concat(F.lit("Invalid timestamp: "), c)).cast("timestamp_ntz")
    return F.when(parsed.isNotNull() | c.isNull(), parsed).otherwise(refused)


def month_bucket(ts: ColumnOrName) -> Column:
    """``yyyy-MM`` of a timestamp, without any time-zone shift."""
    return F.date_format(_col(ts), "yyyy-MM")


def _micros(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Floor of elapsed 24-hour periods: 23:00 to 01:00 next day is 0, the reverse is -1."""
    return F.floor(_micros(start, end) / F.lit(_MICROS_PER_DAY)).cast("bigint")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Elapsed days with fraction."""
    return _micros(start, end) / F.lit(float(_MICROS_PER_DAY))


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Elapsed hours with fraction."""
    return _micros(start, end) / F.lit(float(_MICROS_PER_HOUR))


EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: ColumnOrName, lng1: ColumnOrName, lat2: ColumnOrName, lng2: ColumnOrName) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dp = p2 - p1
    dl = F.radians(_col(lng2)) - F.radians(_col(lng1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
