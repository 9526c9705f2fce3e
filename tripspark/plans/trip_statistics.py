"""Named statistics over the clean trips of a data folder.

Every function takes ``(spark, data_dir)``, scans ``common_trips`` there, applies the cleaning
rules (pushed into the scan) and returns a lazy DataFrame. The catalogue ones differ only in
their keys and measures, which live in :mod:`tripspark.operators.stats`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.functions import columns as C
from tripspark.operators import stats
from tripspark.operators.cleaning import airport_trips, cleaning_audit as audit_rows
from tripspark.operators.cleaning import clean_trips as apply_cleaning
from tripspark.schema import CLEAN_COLUMNS
from tripspark.sources.tables import read_common_trips, read_table

Query = Callable[[SparkSession, str], DataFrame]


def clean_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips of a data folder (16 columns, repeats kept)."""
    return apply_cleaning(read_common_trips(spark, data_dir))


def _catalogue_query(name: str) -> Query:
    stat = stats.CATALOGUE[name]

    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return stats.compute(clean_trip_rows(spark, data_dir), stat)

    query.__name__ = name
    query.__qualname__ = name
    query.__doc__ = f"{stat.description} Over clean trips."
    return query


trips_by_hour = _catalogue_query("trips_by_hour")
trips_by_day_of_year = _catalogue_query("trips_by_day_of_year")
trips_by_weekday = _catalogue_query("trips_by_weekday")
trips_by_month = _catalogue_query("trips_by_month")
trips_by_pickup_zone = _catalogue_query("trips_by_pickup_zone")
trips_by_dropoff_zone = _catalogue_query("trips_by_dropoff_zone")
trips_by_passenger_count = _catalogue_query("trips_by_passenger_count")
duration_histogram = _catalogue_query("duration_histogram")
duration_histogram_by_hour = _catalogue_query("duration_histogram_by_hour")
distance_histogram = _catalogue_query("distance_histogram")
distance_histogram_by_hour = _catalogue_query("distance_histogram_by_hour")
pickup_zones_by_hour = _catalogue_query("pickup_zones_by_hour")
dropoff_zones_by_hour = _catalogue_query("dropoff_zones_by_hour")
od_matrix_by_hour = _catalogue_query("od_matrix_by_hour")
trips_by_ratecode = _catalogue_query("trips_by_ratecode")
fare_histogram = _catalogue_query("fare_histogram")
tolls_histogram = _catalogue_query("tolls_histogram")
total_histogram = _catalogue_query("total_histogram")
total_histogram_by_hour = _catalogue_query("total_histogram_by_hour")
tip_histogram = _catalogue_query("tip_histogram")
mta_tax_histogram = _catalogue_query("mta_tax_histogram")
surcharge_histogram = _catalogue_query("surcharge_histogram")
extra_histogram = _catalogue_query("extra_histogram")
trips_by_payment_type = _catalogue_query("trips_by_payment_type")
payment_types_by_year = _catalogue_query("payment_types_by_year")
trips_by_year_company = _catalogue_query("trips_by_year_company")
distance_histogram_by_year_company = _catalogue_query("distance_histogram_by_year_company")
passengers_by_year_company = _catalogue_query("passengers_by_year_company")
pickup_zones_by_company = _catalogue_query("pickup_zones_by_company")
fare_histogram_by_company = _catalogue_query("fare_histogram_by_company")
distance_histogram_by_company = _catalogue_query("distance_histogram_by_company")
daily_pickups = _catalogue_query("daily_pickups")
daily_dropoffs = _catalogue_query("daily_dropoffs")
trips_by_year = _catalogue_query("trips_by_year")
avg_speed_by_hour = _catalogue_query("avg_speed_by_hour")
avg_speed_by_zone = _catalogue_query("avg_speed_by_zone")
avg_duration_by_zone = _catalogue_query("avg_duration_by_zone")
avg_distance_by_zone = _catalogue_query("avg_distance_by_zone")
avg_total_by_zone = _catalogue_query("avg_total_by_zone")
avg_total_by_hour = _catalogue_query("avg_total_by_hour")
avg_total_by_year = _catalogue_query("avg_total_by_year")
avg_total_by_month = _catalogue_query("avg_total_by_month")
avg_extra_by_hour = _catalogue_query("avg_extra_by_hour")
avg_fare_share_by_year = _catalogue_query("avg_fare_share_by_year")
avg_tip_rate = _catalogue_query("avg_tip_rate")
avg_tip_rate_by_year = _catalogue_query("avg_tip_rate_by_year")
avg_charges_by_year = _catalogue_query("avg_charges_by_year")
daily_avg_fare = _catalogue_query("daily_avg_fare")
daily_avg_total = _catalogue_query("daily_avg_total")
revenue_by_year = _catalogue_query("revenue_by_year")
revenue_by_year_company = _catalogue_query("revenue_by_year_company")
mta_tax_by_year = _catalogue_query("mta_tax_by_year")
surcharge_by_year = _catalogue_query("surcharge_by_year")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after cleaning and how many the rules reject, in one scan."""
    return audit_rows(read_common_trips(spark, data_dir))


def airport_trip_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips touching JFK or LaGuardia, or charged the Newark rate."""
    return airport_trips(clean_trip_rows(spark, data_dir)).select(*CLEAN_COLUMNS)


def column_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each numeric trip measure, one row per measure."""
    return stats.column_mean(clean_trip_rows(spark, data_dir))


def column_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population variance of each numeric trip measure, one row per measure."""
    return stats.column_variance(clean_trip_rows(spark, data_dir))


def trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population variance of eleven trip measures."""
    return stats.trip_profile(clean_trip_rows(spark, data_dir))


def monthly_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's revenue and share of its year's revenue."""
    return stats.monthly_revenue_share(clean_trip_rows(spark, data_dir))


def rank_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destinations of each pickup zone ranked by trips, self-loops dropped."""
    return stats.rank_destinations(clean_trip_rows(spark, data_dir))


def trips_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips touching each airport class, and trips touching none."""
    return stats.trips_by_airport(clean_trip_rows(spark, data_dir))


def revenue_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross revenue of each airport class, and of trips touching none."""
    return stats.revenue_by_airport(clean_trip_rows(spark, data_dir))


def category_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card, cash and dispute trips per year, and the three main rate codes."""
    return stats.category_slices(clean_trip_rows(spark, data_dir))


def zone_company_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones served by both companies since 2014: does yellow at least match green?"""
    return stats.zone_company_dominance(clean_trip_rows(spark, data_dir))


def borough_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per dropoff zone for trips starting in each borough."""
    return stats.borough_destinations(clean_trip_rows(spark, data_dir), read_table(spark, data_dir, "borough_members"))


def borough_destinations_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per dropoff zone and pickup hour for trips starting in each borough."""
    return stats.borough_destinations(clean_trip_rows(spark, data_dir), read_table(spark, data_dir, "borough_members"),
                                      by_hour=True)


def trip_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean trip with its duration, speed, ratio and calendar columns."""
    trips = clean_trip_rows(spark, data_dir)
    s = C.duration_seconds()
    return trips.select(
        "pickup_datetime", "dropoff_datetime", "trip_distance", "fare_amount", "total_amount", "tip_amount",
        C.duration_minutes().alias("duration_minutes"),
        s.alias("duration_s"),
        C.speed_mph(seconds=s).alias("speed_mph"),
        C.fare_share().alias("fare_share"),
        C.tip_rate().alias("tip_rate"),
        C.weekend_flag().alias("weekend"),
        C.feature_speed(seconds=s).alias("feature_speed"),
        C.pickup_hour().alias("pickup_hour"),
        C.pickup_year().alias("year"),
        F.month("pickup_datetime").alias("month"),
    )


def cleaning_rule_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many common trips each cleaning rule rejects on its own (rules overlap), one scan."""
    from tripspark.operators.cleaning import rule_rejections

    return rule_rejections(read_common_trips(spark, data_dir))


def airport_trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips per pickup hour for each airport class and for trips touching none."""
    return stats.airport_trips_by_hour(clean_trip_rows(spark, data_dir))
