"""Column expressions applied to whole trip tables."""

from tripspark.functions.columns import (
    calendar_parts,
    day_of_year,
    duration_minutes,
    duration_seconds,
    fare_share,
    feature_speed,
    pickup_hour,
    pickup_year,
    speed_mph,
    tip_rate,
    unit_bin,
    weekday,
    weekend_flag,
)
from tripspark.functions.codes import decode_payment_type, decode_vendor

__all__ = [
    "calendar_parts", "day_of_year", "decode_payment_type", "decode_vendor", "duration_minutes",
    "duration_seconds", "fare_share", "feature_speed", "pickup_hour", "pickup_year", "speed_mph",
    "tip_rate", "unit_bin", "weekday", "weekend_flag",
]
