"""Scans of trip layouts, stages and reference tables.

Every reader declares its schema; nothing infers types. Raw layouts are bound by position, so
the header spelling of a given year does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.schema import COMMON_COLUMNS, RIDE_HAIL_SCHEMA, Layout
from tripspark.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Strip and lower-case every column name."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def bind_layout(df: DataFrame, layout: Layout, keep_names: bool = False) -> DataFrame:
    """Bind a raw table to a layout by position, casting each column to its declared type.

    With ``keep_names`` the table's own (trimmed, lower-cased) names are kept; otherwise the
    layout's canonical names are used, which is what the harmonisers expect.
    """
    if len(df.columns) != len(layout.fields):
        raise ValueError(f"{layout.name}: expected {len(layout.fields)} columns, got {len(df.columns)}")
    names = [c.strip().lower() for c in df.columns] if keep_names else layout.names
    return df.select([
        F.col(f"`{src}`").cast(dtype).alias(name)
        for src, name, (_, dtype) in zip(df.columns, names, layout.fields)
    ])


def read_layout(spark: SparkSession, data_dir: str, layout: Layout, keep_names: bool = False) -> DataFrame:
    """Scan a raw layout table and bind it by position."""
    return bind_layout(read_table(spark, data_dir, layout.name), layout, keep_names)


def read_trip_csv(spark: SparkSession, paths: str | list[str], layout: Layout) -> DataFrame:
    """Read raw trip CSV (plain or gzip) with a header, bound by position to the layout.

    Malformed values become null instead of failing the job; archive noise such as a repeated
    header inside a file turns into an all-null row, which cleaning drops later.
    """
    return (spark.read.schema(layout.schema)
            .option("header", True)
            .option("mode", "PERMISSIVE")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .csv(paths))


def read_common_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The harmonised trip stage, with its columns in the common order."""
    return read_table(spark, data_dir, "common_trips").select(*COMMON_COLUMNS)


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """Scan a stage written by :func:`tripspark.sources.sinks.write_stage`.

    Company and year are partition columns, so filters on them prune whole folders.
    """
    return spark.read.parquet(path)


def read_daily_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ride-hail daily counts table, cast to its declared schema."""
    df = read_table(spark, data_dir, "ride_hail_daily")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in RIDE_HAIL_SCHEMA.fields])


def read_daily_service_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read ride-hail daily counts from CSV with their declared schema; ``NA`` reads as null."""
    return (spark.read.schema(RIDE_HAIL_SCHEMA).option("header", True)
            .option("nullValue", "NA").option("dateFormat", "yyyy-MM-dd").csv(paths))


def read_trip_archives(spark: SparkSession, archives: dict[tuple[str, int], str | list[str]],
                       resolver=None) -> DataFrame:
    """Read yearly CSV archives keyed by (company, year) and stack them on the common schema.

    Years sharing a layout are read in one multi-path scan; each layout is then harmonised
    (codes decoded, zones assigned through ``resolver`` where the layout has coordinates).
    """
    from tripspark.operators.harmonize import harmonize, union_trips
    from tripspark.schema import LAYOUTS_BY_NAME, layout_for

    by_layout: dict[str, list[str]] = {}
    for (company, year), paths in sorted(archives.items()):
        lay = layout_for(company, year)
        by_layout.setdefault(lay.name, []).extend([paths] if isinstance(paths, str) else list(paths))
    frames = [harmonize(read_trip_csv(spark, paths, LAYOUTS_BY_NAME[name]), LAYOUTS_BY_NAME[name], resolver)
              for name, paths in by_layout.items()]
    return union_trips(frames)
