"""Report suites: the whole statistics catalogue written as one result file per statistic.

The clean trips are written once as a Parquet stage (cutting lineage; each statistic then scans
only the columns it needs), and the statistics are independent small jobs submitted
concurrently so a large cluster is not idle between them. Row counts of each result are
observed on the write itself.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripspark.operators import stats, timeline
from tripspark.operators.cleaning import MAX_BROADCAST_ZONES, airport_trips
from tripspark.operators.segments import DEFAULT_K, assign_segments, fit_segments
from tripspark.plans.stage_jobs import clean_trip_stage
from tripspark.schema import CLEAN_COLUMNS
from tripspark.session import broadcast_if_small, work_folder
from tripspark.sources.sinks import write_result_csv
from tripspark.sources.stages import read_part
from tripspark.sources.tables import read_common_trips, read_table

StatisticFn = Callable[[DataFrame, Sequence[str]], DataFrame]


AMOUNTS = ("trip_distance", "fare_amount", "tolls_amount", "total_amount", "mta_tax", "improvement_surcharge",
           "extra", "tip_amount")
CODES = ("pickup_location_id", "dropoff_location_id", "passenger_count", "ratecode_id", "payment_type")
UNCLEANED_VALUES = (*CODES, "pickup_year", "dropoff_year", "duration", *AMOUNTS)
BOROUGH_VALUES = ("pickup_hour", "pickup_weekday", "pickup_day_of_year", "pickup_month", "pickup_year", *CODES,
                  "duration", *AMOUNTS)
AIRPORT_VALUES = ("pickup_hour", "payment_type", "fare_amount", "tolls_amount")


def _since_2014(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("pickup_datetime") >= F.lit(dt.datetime(2014, 1, 1)).cast("timestamp_ntz"))


def _special_statistics(members: DataFrame | None) -> dict[str, StatisticFn]:
    by_borough = {} if members is None else {
        "borough_destinations": lambda t, by: stats.borough_destinations(t, members, by=by),
        "borough_destinations_by_hour": lambda t, by: stats.borough_destinations(t, members, by_hour=True, by=by),
    }
    return by_borough | {
        "zone_company_dominance": lambda t, by: stats.zone_company_dominance(t, by=by),
        "category_slices": lambda t, by: stats.category_slices(t, by=by),
        "daily_timeline": lambda t, by: timeline.daily_timeline(t, by=by),
        "pickup_zones_by_company_since_2014": lambda t, by: stats.compute(_since_2014(t), "pickup_zones_by_company", by),
        "column_mean": lambda t, by: stats.column_mean(t, by=by),
        "column_variance": lambda t, by: stats.column_variance(t, by=by),
        "trip_profile": lambda t, by: stats.trip_profile(t, by=by),
        "monthly_revenue_share": lambda t, by: stats.monthly_revenue_share(t, by=by),
        "rank_destinations": lambda t, by: stats.rank_destinations(t, by=by),
        "trips_by_airport": lambda t, by: stats.trips_by_airport(t, by=by),
        "revenue_by_airport": lambda t, by: stats.revenue_by_airport(t, by=by),
        "airport_trips_by_hour": lambda t, by: stats.airport_trips_by_hour(t, by=by),
        "approx_trip_quantiles_by_year": lambda t, by: stats.approx_trip_quantiles_by_year(t, by=by),
        "approx_distinct_routes_by_month": lambda t, by: stats.approx_distinct_routes_by_month(t, by=by),
    }


def catalogue(trips: DataFrame, members: DataFrame | None, by: Sequence[str] = (),
              shared_path: str | None = None, parallelism: int = 8) -> dict[str, DataFrame]:
    """Every statistic of the catalogue over ``trips``, with ``by`` added to each key.

    Without ``members`` (zones per borough), the statistics per borough are left out.

    With ``shared_path``, plain counts are summed from a dozen small tables of counts, and
    statistics with the same keys share one aggregate of all their measures. These tables are
    stored under that path, several at a time; the other statistics run separately.
    """
    out: dict[str, DataFrame] = {}
    if shared_path is not None:
        counts = stats.base_counts(trips, by)
        groups = [g for g in stats.shareable_measure_groups().values() if len(g) > 1]
        tables = counts + [stats.shared_measures(trips, g, by) for g in groups]
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            stored = list(pool.map(_store, tables, [f"{shared_path}/table-{i}" for i in range(len(tables))]))
        out.update(stats.counts_from_base(stored[:len(counts)], by))
        for group, table in zip(groups, stored[len(counts):]):
            out.update(stats.split_shared_measures(table, group, by))
    names = [n for n in stats.CATALOGUE if n not in out]
    out.update({name: stats.compute(trips, name, by) for name in names})
    out.update({name: fn(trips, by) for name, fn in _special_statistics(members).items()})
    return out


def write_results(results: dict[str, DataFrame], out_root: str, parallelism: int = 8) -> list[tuple[str, str, int]]:
    """Write each result to ``out_root/<name>`` as CSV; returns (name, path, rows) per result."""
    def write(item):
        name, df = item
        obs = Observation(f"rows_{name}")
        path = f"{out_root.rstrip('/')}/{name}"
        write_result_csv(df.observe(obs, F.count(F.lit(1)).alias("rows")), path)
        return name, path, int(obs.get.get("rows", 0))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(write, sorted(results.items())))


def _summary(spark: SparkSession, rows: list[tuple[str, str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, "statistic string, path string, rows bigint")


def _clean_stage(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    stage, trips = f"{root}/clean-stage", read_common_trips(spark, data_dir)
    clean_trip_stage(spark, trips, stage)
    return read_part(spark, stage, "clean_trips", trips.select(*CLEAN_COLUMNS).schema).select(*CLEAN_COLUMNS)


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _segment_stage(spark: SparkSession, data_dir: str, root: str, trips: DataFrame | None = None,
                   k: int = DEFAULT_K, seed: int = 42) -> DataFrame:
    """Clean trips labelled with their fitted cluster, stored."""
    trips = _clean_stage(spark, data_dir, root) if trips is None else trips
    return _store(assign_segments(fit_segments(trips, k=k, seed=seed), trips), f"{root}/clustered-stage")


def global_report(spark: SparkSession, data_dir: str, out_path: str | None = None, parallelism: int = 8,
                  share_scans: bool = True, trips: DataFrame | None = None) -> DataFrame:
    """Run the whole catalogue over clean trips; one CSV per statistic. Returns what was written.

    Pass ``trips`` to report on a stage that is already stored, or on uncleaned trips to choose
    cut-offs; otherwise the common trips are cleaned first.
    """
    root = out_path or work_folder(spark, "global-report")
    trips = _clean_stage(spark, data_dir, root) if trips is None else trips
    results = catalogue(trips, read_table(spark, data_dir, "borough_members"),
                        shared_path=f"{root}/shared" if share_scans else None, parallelism=parallelism)
    return _summary(spark, write_results(results, f"{root}/results", parallelism))


def segment_report(spark: SparkSession, data_dir: str, out_path: str | None = None, parallelism: int = 8,
                   k: int = DEFAULT_K, seed: int = 42, share_scans: bool = True,
                   trips: DataFrame | None = None) -> DataFrame:
    """Fit the segmentation, label every clean trip (or those of a stored stage given as ``trips``),
    and run the catalogue split by cluster."""
    root = out_path or work_folder(spark, "segment-report")
    results = catalogue(_segment_stage(spark, data_dir, root, trips, k, seed),
                        read_table(spark, data_dir, "borough_members"), by=("cluster",),
                        shared_path=f"{root}/shared" if share_scans else None, parallelism=parallelism)
    return _summary(spark, write_results(results, f"{root}/results", parallelism))


def airport_report(spark: SparkSession, data_dir: str, out_path: str | None = None, parallelism: int = 8,
                   share_scans: bool = True, trips: DataFrame | None = None, by: Sequence[str] = ()) -> DataFrame:
    """The catalogue over airport trips only, plus airport class counts and revenue over all trips.

    ``trips`` may be a stored clean stage; ``by`` names columns of it, such as a cluster, to split by.
    """
    root = out_path or work_folder(spark, "airport-report")
    trips = _clean_stage(spark, data_dir, root) if trips is None else trips
    airport = _store(airport_trips(trips), f"{root}/airport-stage")
    results = {f"airport_{name}": df for name, df in
               catalogue(airport, read_table(spark, data_dir, "borough_members"), by,
                         shared_path=f"{root}/shared" if share_scans else None, parallelism=parallelism).items()}
    results["trips_by_airport"] = stats.trips_by_airport(trips, by)
    results["revenue_by_airport"] = stats.revenue_by_airport(trips, by)
    return _summary(spark, write_results(results, f"{root}/results", parallelism))


def uncleaned_trip_statistics(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """How often each value occurs in trips as they came, to choose the cleaning cut-offs.

    The whole catalogue over the same uncleaned trips is written beside it, a file per statistic.
    """
    trips = read_common_trips(spark, data_dir)
    global_report(spark, data_dir, out_path or work_folder(spark, "uncleaned-report"), trips=trips)
    return stats.value_counts(trips, UNCLEANED_VALUES)


def borough_trip_statistics(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Trips, revenue and miles per value of each statistic for the clean trips that start in each borough.

    A zone listed for two boroughs counts for both. The rest of the catalogue is written per
    borough, a file per statistic.
    """
    root = out_path or work_folder(spark, "borough-report")
    members = read_table(spark, data_dir, "borough_members").select(
        "borough", F.col("location_id").cast("int").alias("pickup_location_id")).distinct()
    trips = _clean_stage(spark, data_dir, root)
    placed = _store(trips.join(broadcast_if_small(members, MAX_BROADCAST_ZONES), "pickup_location_id"),
                    f"{root}/borough-stage")
    write_results(catalogue(placed, None, by=("borough",), shared_path=f"{root}/shared"), f"{root}/results")
    return stats.value_counts(placed, BOROUGH_VALUES, by=("borough",),
                              sums={"revenue": "total_amount", "miles": "trip_distance"}).select(
        "borough", "statistic", "value", "trips", "revenue", "miles")


def segment_airport_statistics(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Airport trips per cluster and value of hour, payment, fare and tolls.

    The airport report split by cluster is written beside it, a file per statistic.
    """
    root = out_path or work_folder(spark, "segment-airport-report")
    trips = _segment_stage(spark, data_dir, root)
    airport_report(spark, data_dir, f"{root}/report", trips=trips, by=("cluster",))
    airport = spark.read.schema(trips.schema).parquet(f"{root}/report/airport-stage")
    return stats.value_counts(airport, AIRPORT_VALUES, by=("cluster",))
