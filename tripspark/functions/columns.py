"""Derived trip measures as built-in Column expressions (no Python UDFs).

All timestamps are wall-clock ``timestamp_ntz``, so hours and durations never depend on the
session time zone. Divisions that can hit zero use ``try_divide`` and give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PU = "pickup_datetime"
DO = "dropoff_datetime"

# Days of week that the segmentation treats as "weekend"; Spark numbers Sunday as 1, so these
# are Thursday, Friday and Saturday.
DEFAULT_WEEKEND_DAYS = (5, 6, 7)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_minutes(pickup: str | Column = PU, dropoff: str | Column = DO) -> Column:
    """Clock-minute boundaries crossed: each end is truncated to its minute, then subtracted.

    10:00:59 to 10:01:00 is 1 minute; 10:00:00 to 10:00:59 is 0.
    """
    return (F.floor(F.unix_timestamp(_col(dropoff)) / 60)
            - F.floor(F.unix_timestamp(_col(pickup)) / 60)).cast("bigint")


def duration_seconds(pickup: str | Column = PU, dropoff: str | Column = DO) -> Column:
    """Signed elapsed whole seconds between pickup and dropoff."""
    return F.unix_timestamp(_col(dropoff)) - F.unix_timestamp(_col(pickup))


def speed_mph(distance: str | Column = "trip_distance", seconds: Column | None = None) -> Column:
    """Miles per hour; null at zero duration, negative for a reversed trip."""
    s = duration_seconds() if seconds is None else seconds
    return F.try_divide(_col(distance), s / F.lit(3600.0))


def unit_bin(c: str | Column, width: float = 1.0) -> Column:
    """Bin of ``width``, truncating toward zero: 2.7 -> 2, -0.7 -> 0; null on overflow."""
    value = _col(c) if width == 1.0 else _col(c) / F.lit(float(width))
    return value.try_cast("int")


def pickup_hour(c: str | Column = PU) -> Column:
    return F.hour(_col(c))


def pickup_year(c: str | Column = PU) -> Column:
    return F.year(_col(c))


def day_of_year(c: str | Column = PU) -> Column:
    return F.dayofyear(_col(c))


def weekday(c: str | Column = PU) -> Column:
    """1 = Sunday ... 7 = Saturday."""
    return F.dayofweek(_col(c))


def calendar_parts(c: str | Column = PU) -> dict[str, Column]:
    """Hour, day of year, day of week, month and year of a timestamp."""
    ts = _col(c)
    return {"hour": F.hour(ts), "day_of_year": F.dayofyear(ts), "weekday": F.dayofweek(ts),
            "month": F.month(ts), "year": F.year(ts)}


def fare_share(fare: str | Column = "fare_amount", total: str | Column = "total_amount") -> Column:
    """fare / total as a fraction; null when the total is zero."""
    return F.try_divide(_col(fare), _col(total))


def tip_rate(tip: str | Column = "tip_amount", total: str | Column = "total_amount") -> Column:
    """tip / (total - tip) as a fraction; null when that divisor is zero."""
    return F.try_divide(_col(tip), _col(total) - _col(tip))


def weekend_flag(c: str | Column = PU, days: tuple[int, ...] = DEFAULT_WEEKEND_DAYS) -> Column:
    """True when the day of week (1 = Sunday) is one of ``days``."""
    return F.dayofweek(_col(c)).isin(*days)


def feature_speed(distance: str | Column = "trip_distance", seconds: Column | None = None) -> Column:
    """Segmentation speed: miles per 1,000 s, seconds wrapped to one day plus one.

    Not miles per hour; the wrap keeps reversed or multi-day trips finite.
    """
    s = duration_seconds() if seconds is None else seconds
    return _col(distance) / ((F.pmod(s, F.lit(86400)) + F.lit(1)) / F.lit(1000.0))
