"""Trip layouts, the common trip schema and the clean stage.

Raw yearly trip files came in six layouts. Each is declared here as an ordered list of
(name, type): files are bound **by position**, because header spellings vary between years.
The names are this library's canonical ones, so the harmonisers never depend on raw headers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

TS = T.TimestampNTZType()
INT = T.IntegerType()
DBL = T.DoubleType()
STR = T.StringType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


@dataclass(frozen=True)
class Layout:
    """One raw file layout: its table name, company, years and positional schema."""

    name: str
    company: str
    first_year: int
    last_year: int
    fields: tuple[tuple[str, T.DataType], ...]
    has_coordinates: bool

    @property
    def schema(self) -> T.StructType:
        return _struct(list(self.fields))

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.fields]


_TRIP_TIMES = (("pickup_datetime", TS), ("dropoff_datetime", TS))

YELLOW_V1 = Layout("yellow_trips_v1", "yellow", 2010, 2014, (
    ("vendor_id", STR), *_TRIP_TIMES, ("passenger_count", INT), ("trip_distance", DBL),
    ("pickup_longitude", DBL), ("pickup_latitude", DBL), ("ratecode_id", INT),
    ("store_and_forward_flag", STR), ("dropoff_longitude", DBL), ("dropoff_latitude", DBL),
    ("payment_type", STR), ("fare_amount", DBL), ("surcharge", DBL), ("mta_tax", DBL),
    ("tip_amount", DBL), ("tolls_amount", DBL), ("total_amount", DBL),
), True)

YELLOW_V2 = Layout("yellow_trips_v2", "yellow", 2015, 2016, (
    ("vendor_id", INT), *_TRIP_TIMES, ("passenger_count", INT), ("trip_distance", DBL),
    ("pickup_longitude", DBL), ("pickup_latitude", DBL), ("ratecode_id", INT),
    ("store_and_forward_flag", STR), ("dropoff_longitude", DBL), ("dropoff_latitude", DBL),
    ("payment_type", INT), ("fare_amount", DBL), ("extra", DBL), ("mta_tax", DBL),
    ("tip_amount", DBL), ("tolls_amount", DBL), ("improvement_surcharge", DBL), ("total_amount", DBL),
), True)

YELLOW_V3 = Layout("yellow_trips_v3", "yellow", 2017, 2018, (
    ("vendor_id", INT), *_TRIP_TIMES, ("passenger_count", INT), ("trip_distance", DBL),
    ("ratecode_id", INT), ("store_and_forward_flag", STR), ("pickup_location_id", INT),
    ("dropoff_location_id", INT), ("payment_type", INT), ("fare_amount", DBL), ("extra", DBL),
    ("mta_tax", DBL), ("tip_amount", DBL), ("tolls_amount", DBL), ("improvement_surcharge", DBL),
    ("total_amount", DBL),
), False)

_GREEN_V1_FIELDS = (
    ("vendor_id", INT), *_TRIP_TIMES, ("store_and_forward_flag", STR), ("ratecode_id", INT),
    ("pickup_longitude", DBL), ("pickup_latitude", DBL), ("dropoff_longitude", DBL),
    ("dropoff_latitude", DBL), ("passenger_count", INT), ("trip_distance", DBL), ("fare_amount", DBL),
    ("extra", DBL), ("mta_tax", DBL), ("tip_amount", DBL), ("tolls_amount", DBL), ("ehail_fee", DBL),
    ("total_amount", DBL), ("payment_type", INT), ("trip_type", INT),
)

GREEN_V1 = Layout("green_trips_v1", "green", 2013, 2014, _GREEN_V1_FIELDS, True)

GREEN_V2 = Layout("green_trips_v2", "green", 2015, 2016, (
    *_GREEN_V1_FIELDS[:17], ("improvement_surcharge", DBL), *_GREEN_V1_FIELDS[17:],
), True)

GREEN_V3 = Layout("green_trips_v3", "green", 2017, 2018, (
    ("vendor_id", INT), *_TRIP_TIMES, ("store_and_forward_flag", STR), ("ratecode_id", INT),
    ("pickup_location_id", INT), ("dropoff_location_id", INT), ("passenger_count", INT),
    ("trip_distance", DBL), ("fare_amount", DBL), ("extra", DBL), ("mta_tax", DBL),
    ("tip_amount", DBL), ("tolls_amount", DBL), ("ehail_fee", DBL), ("improvement_surcharge", DBL),
    ("total_amount", DBL), ("payment_type", INT), ("trip_type", INT),
), False)

LAYOUTS: tuple[Layout, ...] = (YELLOW_V1, YELLOW_V2, YELLOW_V3, GREEN_V1, GREEN_V2, GREEN_V3)
LAYOUTS_BY_NAME = {lay.name: lay for lay in LAYOUTS}
COORDINATE_LAYOUTS = tuple(lay for lay in LAYOUTS if lay.has_coordinates)
ZONED_LAYOUTS = tuple(lay for lay in LAYOUTS if not lay.has_coordinates)

COMMON_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("vendor_id", INT), ("taxi_company", STR), *_TRIP_TIMES,
    ("pickup_location_id", INT), ("dropoff_location_id", INT), ("passenger_count", INT),
    ("trip_distance", DBL), ("store_and_forward_flag", STR), ("ratecode_id", INT),
    ("fare_amount", DBL), ("tolls_amount", DBL), ("total_amount", DBL), ("mta_tax", DBL),
    ("improvement_surcharge", DBL), ("extra", DBL), ("tip_amount", DBL), ("payment_type", INT),
)
COMMON_SCHEMA = _struct(list(COMMON_FIELDS))
COMMON_COLUMNS = [n for n, _ in COMMON_FIELDS]

# Cleaning drops the two columns that are often missing and never analysed.
DROPPED_BY_CLEANING = ("vendor_id", "store_and_forward_flag")
CLEAN_COLUMNS = [n for n in COMMON_COLUMNS if n not in DROPPED_BY_CLEANING]
CLEAN_SCHEMA = _struct([(n, t) for n, t in COMMON_FIELDS if n not in DROPPED_BY_CLEANING])

RIDE_HAIL_SCHEMA = _struct([
    ("company", STR), ("date", T.DateType()), ("location", STR), ("count", INT),
    ("grouping", STR), ("monthly", INT), ("parent", STR), ("estimated", T.BooleanType()),
])

ZONE_VERTEX_SCHEMA = _struct([
    ("location_id", INT), ("ring", INT), ("seq", INT), ("x", DBL), ("y", DBL),
])


def layout_for(company: str, year: int) -> Layout:
    """The layout a company's file for a given year arrived in."""
    for lay in LAYOUTS:
        if lay.company == company and lay.first_year <= year <= lay.last_year:
            return lay
    raise KeyError(f"no {company} layout covers {year}")
