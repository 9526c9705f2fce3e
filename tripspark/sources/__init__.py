"""Readers for trip layouts, stages and reference tables, and writers for results."""

from tripspark.sources.tables import (
    bind_layout,
    normalize_column_names,
    read_common_trips,
    read_daily_service,
    read_daily_service_csv,
    read_layout,
    read_stage,
    read_table,
    read_trip_archives,
    read_trip_csv,
)

__all__ = [
    "bind_layout", "normalize_column_names", "read_common_trips", "read_daily_service",
    "read_daily_service_csv", "read_layout", "read_stage", "read_table", "read_trip_archives", "read_trip_csv",
    
]
