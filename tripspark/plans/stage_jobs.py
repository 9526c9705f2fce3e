"""Stage jobs: raw ingest, harmonisation, cleaning.

Each writes a restartable stage (see :mod:`tripspark.sources.stages`) and returns what it
stored, read back from storage. Without an explicit stage folder the job writes to a fresh
folder under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripspark.operators import geo
from tripspark.operators.cleaning import clean_trips as apply_cleaning, cleaning_audit as audit_rows, is_clean, rejected_trips
from tripspark.operators.harmonize import decode_legacy_codes as decode_pairs, harmonize, union_trips
from tripspark.schema import CLEAN_COLUMNS, COMMON_COLUMNS, LAYOUTS, LAYOUTS_BY_NAME, ZONED_LAYOUTS, Layout
from tripspark.session import work_folder
from tripspark.sources.sinks import write_stage
from tripspark.sources.stages import current_generation, part_path, read_part, write_parts
from tripspark.sources.tables import read_common_trips, read_layout, read_table


def _raw_writer(spark: SparkSession, data_dir: str, layout: Layout):
    def write(path: str) -> None:
        raw = read_layout(spark, data_dir, layout, keep_names=True)
        pickup = raw.columns[1]
        staged = raw.withColumn("company", F.lit(layout.company)).withColumn("year", F.year(F.col(pickup)))
        write_stage(staged, path, partition_by=("company", "year"))
    return write


def ingest_raw_layouts(spark: SparkSession, data_dir: str, stage_path: str | None = None,
                       overwrite: bool = False) -> DataFrame:
    """Store the six raw layouts, bound by position, as a stage partitioned by company and year.

    Column names are trimmed and lower-cased, values unchanged, every row kept. Returns one row
    per (layout, company, year) written with its row count, counted from the stored files.
    """
    root = stage_path or work_folder(spark, "raw-stage")
    gen = write_parts(spark, root, [(lay.name, _raw_writer(spark, data_dir, lay)) for lay in LAYOUTS],
                      overwrite=overwrite, parallelism=len(LAYOUTS))
    counts = [spark.read.schema("company string, year int").parquet(part_path(spark, gen, lay.name)).groupBy("company", "year").count()
              .select(F.lit(lay.name).alias("layout"), "company", F.col("year").cast("int"),
                      F.col("count").alias("rows"))
              for lay in LAYOUTS]
    return union_trips(counts)


def _common_writer(frame: DataFrame):
    def write(path: str) -> None:
        write_stage(frame, path)
    return write


def _store_common_stage(spark: SparkSession, frames: list[DataFrame], stage_path: str | None) -> DataFrame:
    trips = union_trips(frames)
    root = stage_path or work_folder(spark, "common-stage")
    write_parts(spark, root, [("common_trips", _common_writer(trips))])
    return read_part(spark, root, "common_trips", trips.schema).select(*COMMON_COLUMNS)


def harmonize_zoned_layouts(spark: SparkSession, data_dir: str, stage_path: str | None = None) -> DataFrame:
    """The two zone-id layouts on the common schema, written as the common stage and read back."""
    frames = [harmonize(read_layout(spark, data_dir, lay), lay) for lay in ZONED_LAYOUTS]
    return _store_common_stage(spark, frames, stage_path)


def tile_index_resolver(spark: SparkSession, index: geo.TileIndex):
    """Zone resolver backed by a stored tile index: a broadcast equi-join per trip end, all of
    them sharing one broadcast of the index."""
    cells = geo.index_cells(spark, index)

    def resolve(df: DataFrame, lon: str, lat: str, out: str) -> DataFrame:
        return geo.assign_zone_grid(df, index, lon, lat, out, cells=cells)
    return resolve


def _harmonized_layouts(spark: SparkSession, data_dir: str, index_path: str | None) -> dict[str, DataFrame]:
    """Each raw layout on the common schema; builds the tile index unless ``index_path`` names one."""
    if index_path is None:
        index_path = work_folder(spark, "zone-tile-index")
        geo.save_tile_index(spark, read_table(spark, data_dir, "zone_vertices"), index_path)
    resolver = tile_index_resolver(spark, geo.load_tile_index(spark, index_path))
    return {lay.name: harmonize(read_layout(spark, data_dir, lay), lay, resolver) for lay in LAYOUTS}


def harmonize_all_layouts(spark: SparkSession, data_dir: str, stage_path: str | None = None,
                          index_path: str | None = None) -> DataFrame:
    """All six layouts on the common schema: codes decoded, zones assigned, charges filled, stacked.

    Coordinates become zone ids through the tile index (built from the zone polygons unless
    ``index_path`` names a stored one). The result is written as the common stage and read back.
    """
    return _store_common_stage(spark, list(_harmonized_layouts(spark, data_dir, index_path).values()), stage_path)


def decode_legacy_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct text vendor and payment codes of the earliest yellow layout, decoded, with counts."""
    return decode_pairs(read_layout(spark, data_dir, LAYOUTS_BY_NAME["yellow_trips_v1"]))


def clean_trip_stage(spark: SparkSession, trips: DataFrame, stage_path: str) -> dict[str, int]:
    """Clean ``trips`` into a stage partitioned by company and year; returns the audit counts.

    The counts are observed on the same scan that writes the stage, so cleaning reads its
    input once, and are stored beside it as a one-row ``cleaning_audit`` part. When a resumed
    run finds the clean part already written, the counts come from a separate one-scan audit.
    """
    obs = Observation("cleaning_audit")
    flagged = trips.withColumn("__clean", is_clean()).observe(
        obs, F.count(F.lit(1)).alias("rows_before"), F.count_if(F.col("__clean")).alias("rows_after"))
    clean = flagged.where(F.col("__clean")).select(*CLEAN_COLUMNS)
    counts: dict[str, int] = {}

    def write_clean(path: str) -> None:
        write_stage(clean, path)
        counts.update({k: int(v) for k, v in obs.get.items()})

    def write_audit(path: str) -> None:
        if not counts:
            row = audit_rows(trips).first()
            counts.update(rows_before=int(row["rows_before"]), rows_after=int(row["rows_after"]))
        spark.createDataFrame([(counts["rows_before"], counts["rows_after"],
                                counts["rows_before"] - counts["rows_after"])],
                              "rows_before bigint, rows_after bigint, rows_rejected bigint") \
            .coalesce(1).write.parquet(path)

    gen = write_parts(spark, stage_path, [("clean_trips", write_clean), ("cleaning_audit", write_audit)])
    if not counts:
        row = spark.read.parquet(part_path(spark, gen, "cleaning_audit")).first()
        counts.update(rows_before=int(row["rows_before"]), rows_after=int(row["rows_after"]))
    return counts


def clean_trips(spark: SparkSession, data_dir: str, stage_path: str | None = None) -> DataFrame:
    """Apply the cleaning rules to the common trips and store the clean stage; return it read back."""
    root = stage_path or work_folder(spark, "clean-stage")
    trips = read_common_trips(spark, data_dir)
    clean_trip_stage(spark, trips, root)
    return read_part(spark, root, "clean_trips", trips.select(*CLEAN_COLUMNS).schema).select(*CLEAN_COLUMNS)


def quarantine_rejected_trips(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Store every common trip that cleaning rejects, with the names of its bad values."""
    target = out_path or work_folder(spark, "quarantine")
    rejected = rejected_trips(read_common_trips(spark, data_dir))
    rejected.write.mode("errorifexists").parquet(target)
    return spark.read.schema(rejected.schema).parquet(target)


def rebuild_clean_trips(spark: SparkSession, data_dir: str, stage_path: str | None = None,
                        index_path: str | None = None) -> DataFrame:
    """Rebuild the clean trips from the six raw layouts; returns rows read and kept per layout and pickup year.

    Under ``stage_path``, ``common`` holds all layouts on the common schema and ``clean`` their clean
    trips. A stopped run goes on with the stage that is not complete yet.
    """
    root = stage_path or work_folder(spark, "rebuilt-trips")
    trips = union_trips([df.withColumn("layout", F.lit(name))
                         for name, df in _harmonized_layouts(spark, data_dir, index_path).items()])
    if current_generation(spark, f"{root}/common") is None:
        write_parts(spark, f"{root}/common", [
            ("common_trips", lambda path: write_stage(trips, path, partition_by=("layout", "year")))])
    stored = read_part(spark, f"{root}/common", "common_trips", trips.schema)
    if current_generation(spark, f"{root}/clean") is None:
        clean_trip_stage(spark, stored.select(*COMMON_COLUMNS), f"{root}/clean")
    return stored.groupBy("layout", F.year("pickup_datetime").alias("year")).agg(
        F.count(F.lit(1)).alias("rows_in"), F.count_if(is_clean()).alias("rows_clean"))


__all__ = ["apply_cleaning", "clean_trip_stage", "clean_trips", "decode_legacy_codes", "harmonize_all_layouts",
           "harmonize_zoned_layouts", "ingest_raw_layouts", "quarantine_rejected_trips", "rebuild_clean_trips",
           "tile_index_resolver"]
