"""Yearly trip files that are delivered again: what they change, and a store in which only changed years are replaced.

The store keeps each company year in a folder of its own, and a small table that names the current ones.
A replaced year gets a new folder before the table is renewed, so readers see all of a change or none,
and files of other years are never touched. Nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripspark.operators.cleaning import clean_trips
from tripspark.schema import CLEAN_COLUMNS
from tripspark.session import matching_paths, stored
from tripspark.sources.sinks import write_stage
from tripspark.sources.stages import current_generation, read_part, write_parts

CompanyYear = tuple[str, int]


def current_folders(spark: SparkSession, root: str) -> dict[CompanyYear, str]:
    """The folder that now holds each company year of a store; none if there is no store yet."""
    if current_generation(spark, root) is None:
        return {}
    return {(r["company"], r["year"]): r["folder"] for r in read_part(spark, root, "years", "company string, year int, folder string").collect()}


def read_years(spark: SparkSession, root: str, schema: StructType, years: Iterable[CompanyYear] | None = None) -> DataFrame:
    """Trips of a store: all, or those of some company years, whose folders alone are read."""
    folders = current_folders(spark, root)
    wanted = [folders[y] for y in (folders if years is None else years) if y in folders]
    return spark.read.schema(schema).parquet(*wanted) if wanted else spark.createDataFrame([], schema)


def put_years(trips: DataFrame, root: str, years: Iterable[CompanyYear] = ()) -> None:
    """Make ``trips`` the content of their company years, and leave those of ``years`` that have no trips empty.

    Trips need a company and a pickup time.
    """
    spark, folder = trips.sparkSession, f"{root}/files/{uuid.uuid4().hex[:12]}"
    write_stage(trips.withColumn("company", F.col("taxi_company")), folder, partition_by=("company", "year"))
    current = {y: path for y, path in current_folders(spark, root).items() if y not in set(years)}
    for path in matching_paths(spark, f"{folder}/company=*/year=*"):
        company, year = (unquote(part.split("=", 1)[1]) for part in path.split("/")[-2:])
        current[company, int(year)] = path
    table = [(company, year, path) for (company, year), path in current.items()]
    write_parts(spark, root, [("years", lambda path: spark.createDataFrame(table, "company string, year int, folder string").coalesce(1).write.parquet(path))],
                overwrite=True)


def count_changes(before: DataFrame, delivered: DataFrame) -> DataFrame:
    """taxi_company, year, rows_before, removed and added: rows of one side without a counterpart on the other.

    Rows are equal if all columns are, nulls and NaN included. Copies pair off one by one: three against one leave two.
    """
    sides = before.withColumn("__old", F.lit(1)).unionByName(delivered.withColumn("__old", F.lit(0)))
    rows = sides.groupBy(*before.columns).agg(F.sum("__old").alias("__old"), F.sum(1 - F.col("__old")).alias("__new"))
    left_over = F.col("__old") - F.col("__new")
    return rows.groupBy("taxi_company", F.year("pickup_datetime").alias("year")).agg(
        F.sum("__old").alias("rows_before"), F.sum(F.greatest(left_over, F.lit(0))).alias("removed"), F.sum(F.greatest(-left_over, F.lit(0))).alias("added"))


def merge_delivery(delivered: DataFrame, trips_root: str, clean_root: str) -> DataFrame:
    """Take whole company years delivered again into the stored trips, and clean those that changed anew.

    Returns a row per company year delivered: taxi_company, year, rows_before, removed, added,
    rows_after and replaced. Only these years are read. The clean trips are replaced first: if the
    job stops between the two, the next run finds the same changes and does both. Merging the
    same delivery again changes nothing. The delivery is worked out once and stored, since every step reads it.
    """
    spark, delivered = delivered.sparkSession, stored(delivered, "delivered-trips")
    company_year = (F.col("taxi_company"), F.year("pickup_datetime").alias("year"))
    years = [tuple(r) for r in delivered.select(*company_year).distinct().collect()]  # a row per company year, as below
    changes = count_changes(read_years(spark, trips_root, delivered.schema, years), delivered).collect()
    changed = [(r["taxi_company"], r["year"]) for r in changes if r["removed"] or r["added"]]
    if changed:
        key = F.struct(F.col("taxi_company").alias("company"), F.year("pickup_datetime").alias("year"))
        renewed = delivered.filter(key.isin([F.struct(F.lit(company).alias("company"), F.lit(year).alias("year")) for company, year in changed]))
        put_years(clean_trips(renewed).select(*CLEAN_COLUMNS), clean_root, changed)
        put_years(renewed, trips_root, changed)
    after = read_years(spark, trips_root, delivered.schema, years).groupBy(*company_year).agg(F.count("*").alias("rows_after"))
    report = spark.createDataFrame([(*r, bool(r["removed"] or r["added"])) for r in changes],
                                   "taxi_company string, year int, rows_before bigint, removed bigint, added bigint, replaced boolean")
    return report.join(after, ["taxi_company", "year"]).select("taxi_company", "year", "rows_before", "removed", "added", "rows_after", "replaced")
