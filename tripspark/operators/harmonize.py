"""Bring each raw layout to the 18-column common trip schema.

The harmonisers take a layout already bound by position (canonical names) and a *zone
resolver*: a function ``(df, lon_col, lat_col, out_col) -> df`` that adds a zone id. The
default resolver is the stored tile index; tests or other cities can pass another one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.functions.codes import decode_payment_type, decode_vendor
from tripspark.schema import COMMON_FIELDS, Layout

ZoneResolver = Callable[[DataFrame, str, str, str], DataFrame]

# For the earliest yellow layout, which column feeds improvement_surcharge. Its ``surcharge``
# holds the rush-hour and overnight charge; the study mapped it there and set extra to 0.
YELLOW_V1_SURCHARGE_TARGET = "improvement_surcharge"


def _common_select(df: DataFrame, company: str, overrides: dict[str, F.Column]) -> DataFrame:
    cols = []
    for name, dtype in COMMON_FIELDS:
        if name == "taxi_company":
            expr = F.lit(company)
        elif name in overrides:
            expr = overrides[name]
        else:
            expr = F.col(name)
        cols.append(expr.cast(dtype).alias(name))
    return df.select(*cols)


def _with_zones(df: DataFrame, resolver: ZoneResolver) -> DataFrame:
    df = resolver(df, "pickup_longitude", "pickup_latitude", "pickup_location_id")
    return resolver(df, "dropoff_longitude", "dropoff_latitude", "dropoff_location_id")


def harmonize(df: DataFrame, layout: Layout, resolver: ZoneResolver | None = None,
              surcharge_target: str = YELLOW_V1_SURCHARGE_TARGET) -> DataFrame:
    """Map one bound layout onto the common schema, one output row per input row."""
    overrides: dict[str, F.Column] = {}
    if layout.has_coordinates:
        if resolver is None:
            raise ValueError(f"{layout.name} has coordinates; a zone resolver is needed")
        df = _with_zones(df, resolver)
    names = set(layout.names)
    if "extra" not in names:
        overrides["extra"] = F.lit(0.0)
    if "improvement_surcharge" not in names:
        overrides["improvement_surcharge"] = F.lit(0.0)
    if "surcharge" in names:
        overrides[surcharge_target] = F.col("surcharge")
        if surcharge_target != "improvement_surcharge":
            overrides.setdefault("improvement_surcharge", F.lit(0.0))
    if dict(layout.fields)["vendor_id"].typeName() == "string":
        overrides["vendor_id"] = decode_vendor("vendor_id")
    if dict(layout.fields)["payment_type"].typeName() == "string":
        overrides["payment_type"] = decode_payment_type("payment_type")
    return _common_select(df, layout.company, overrides)


def union_trips(frames: list[DataFrame]) -> DataFrame:
    """Stack harmonised layouts, keeping repeats."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def decode_legacy_codes(trips_v1: DataFrame) -> DataFrame:
    """Distinct text (vendor, payment) pairs with their integer codes and row counts.

    Groups on the raw text first (map-side combined), then decodes the few distinct pairs.
    """
    pairs = trips_v1.groupBy("vendor_id", "payment_type").agg(F.count(F.lit(1)).alias("trips"))
    return pairs.select("vendor_id", "payment_type", decode_vendor("vendor_id").alias("vendor_code"),
                        decode_payment_type("payment_type").alias("payment_code"), "trips")
