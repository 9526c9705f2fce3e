"""The statistics catalogue over clean trips.

A statistic is data: a name, grouping keys, aggregate measures and an optional row filter.
:func:`compute` runs any of them as one partial-plus-final hash aggregate; ``by`` adds keys such
as ``cluster`` to every grouping. Counts, sums and means combine map-side before the shuffle,
so a hot key (one pickup zone holding a tenth of all trips) only ever ships one partial row
per task. Groups without rows produce no output row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripspark.functions import columns as C
from tripspark.operators.cleaning import CARD_PAYMENT
from tripspark.operators.summaries import daily_summaries, merged_quantiles

ColumnFn = Callable[[], Column]


@dataclass(frozen=True)
class Statistic:
    """Keys and measures of one statistic, as Column factories."""

    name: str
    description: str
    keys: tuple[tuple[str, ColumnFn], ...]
    measures: tuple[tuple[str, ColumnFn], ...]
    where: ColumnFn | None = None


# ---- key factories -------------------------------------------------------------------------

def _hour() -> Column:
    return C.pickup_hour()


def _year() -> Column:
    return C.pickup_year()


def _col(name: str) -> ColumnFn:
    return lambda: F.col(name)


def _bin(name: str) -> ColumnFn:
    return lambda: C.unit_bin(name)


def _count() -> Column:
    return F.count(F.lit(1))


def _avg(expr: ColumnFn) -> ColumnFn:
    return lambda: F.avg(expr())


def _sum(name: str) -> ColumnFn:
    return lambda: F.sum(F.col(name))


def _card() -> Column:
    return F.col("payment_type") == CARD_PAYMENT


HOUR = ("pickup_hour", _hour)
YEAR = ("year", _year)
COMPANY = ("taxi_company", _col("taxi_company"))
PU_ZONE = ("pickup_location_id", _col("pickup_location_id"))
DO_ZONE = ("dropoff_location_id", _col("dropoff_location_id"))
TRIPS = (("trips", _count),)


def _counts(name: str, description: str, *keys, where: ColumnFn | None = None) -> Statistic:
    return Statistic(name, description, tuple(keys), TRIPS, where)


def _means(name: str, description: str, keys, measures, where: ColumnFn | None = None) -> Statistic:
    return Statistic(name, description, tuple(keys), tuple(measures), where)


CATALOGUE: dict[str, Statistic] = {s.name: s for s in [
    # counts and histograms
    _counts("trips_by_hour", "Trips per pickup hour of day.", HOUR),
    _counts("trips_by_day_of_year", "Trips per day of the year, years pooled.",
            ("day_of_year", lambda: C.day_of_year())),
    _counts("trips_by_weekday", "Trips per pickup weekday (1 = Sunday).", ("weekday", lambda: C.weekday())),
    _counts("trips_by_month", "Trips per calendar month, years pooled.",
            ("month", lambda: F.month("pickup_datetime"))),
    _counts("trips_by_pickup_zone", "Trips per pickup zone.", PU_ZONE),
    _counts("trips_by_dropoff_zone", "Trips per dropoff zone.", DO_ZONE),
    _counts("trips_by_passenger_count", "Trips per party size.", ("passenger_count", _col("passenger_count"))),
    _counts("duration_histogram", "Trips per clock minute of duration.",
            ("duration_minutes", lambda: C.duration_minutes())),
    _counts("duration_histogram_by_hour", "Duration histogram per pickup hour.",
            HOUR, ("duration_minutes", lambda: C.duration_minutes())),
    _counts("distance_histogram", "Trips per whole mile.", ("distance_bin", _bin("trip_distance"))),
    _counts("distance_histogram_by_hour", "Distance histogram per pickup hour.",
            HOUR, ("distance_bin", _bin("trip_distance"))),
    _counts("pickup_zones_by_hour", "Trips per pickup zone and pickup hour.", HOUR, PU_ZONE),
    _counts("dropoff_zones_by_hour", "Trips per dropoff zone and pickup hour.", HOUR, DO_ZONE),
    _counts("od_matrix_by_hour", "Origin-destination counts per pickup hour, self-loops kept.",
            HOUR, PU_ZONE, DO_ZONE),
    _counts("trips_by_ratecode", "Trips per rate code.", ("ratecode_id", _col("ratecode_id"))),
    _counts("fare_histogram", "Trips per dollar of fare.", ("fare_bin", _bin("fare_amount"))),
    _counts("tolls_histogram", "Trips per dollar of tolls.", ("tolls_bin", _bin("tolls_amount"))),
    _counts("total_histogram", "Trips per dollar of total.", ("total_bin", _bin("total_amount"))),
    _counts("total_histogram_by_hour", "Total histogram per pickup hour.",
            HOUR, ("total_bin", _bin("total_amount"))),
    _counts("tip_histogram", "Card trips per dollar of tip.", ("tip_bin", _bin("tip_amount")), where=_card),
    _counts("mta_tax_histogram", "Trips per dollar of MTA tax.", ("mta_tax_bin", _bin("mta_tax"))),
    _counts("surcharge_histogram", "Trips per dollar of improvement surcharge.",
            ("surcharge_bin", _bin("improvement_surcharge"))),
    _counts("extra_histogram", "Trips per dollar of extra.", ("extra_bin", _bin("extra"))),
    _counts("trips_by_payment_type", "Trips per payment type.", ("payment_type", _col("payment_type"))),
    _counts("payment_types_by_year", "Trips per payment type and year.",
            YEAR, ("payment_type", _col("payment_type"))),
    _counts("trips_by_year_company", "Yearly trips per company.", YEAR, COMPANY),
    _counts("distance_histogram_by_year_company", "Distance histogram per company and year.",
            COMPANY, YEAR, ("distance_bin", _bin("trip_distance"))),
    _counts("passengers_by_year_company", "Trips per party size, company and year.",
            ("passenger_count", _col("passenger_count")), COMPANY, YEAR),
    _counts("pickup_zones_by_company", "Trips per pickup zone and company.", PU_ZONE, COMPANY),
    _counts("fare_histogram_by_company", "Fare histogram per company.", COMPANY, ("fare_bin", _bin("fare_amount"))),
    _counts("distance_histogram_by_company", "Distance histogram per company.",
            COMPANY, ("distance_bin", _bin("trip_distance"))),
    _counts("daily_pickups", "Trips per pickup day.", YEAR, ("day_of_year", lambda: C.day_of_year())),
    _counts("daily_dropoffs", "Trips per dropoff day.",
            ("year", lambda: F.year("dropoff_datetime")),
            ("day_of_year", lambda: C.day_of_year("dropoff_datetime"))),
    _counts("trips_by_year", "Yearly trips over both companies.", YEAR),
    # means and sums
    _means("avg_speed_by_hour", "Mean speed (mph) per pickup hour, no cap.",
           [HOUR], [("avg_speed_mph", _avg(lambda: C.speed_mph()))]),
    _means("avg_speed_by_zone", "Mean speed per pickup zone, speeds under 60 mph only.",
           [PU_ZONE], [("avg_speed_mph", _avg(lambda: C.speed_mph()))],
           where=lambda: C.speed_mph() < 60),
    _means("avg_duration_by_zone", "Mean duration in seconds per pickup zone.",
           [PU_ZONE], [("avg_duration_s", _avg(lambda: C.duration_seconds()))]),
    _means("avg_distance_by_zone", "Mean miles per pickup zone.",
           [PU_ZONE], [("avg_distance", _avg(_col("trip_distance")))]),
    _means("avg_total_by_zone", "Mean total per pickup zone.",
           [PU_ZONE], [("avg_total", _avg(_col("total_amount")))]),
    _means("avg_total_by_hour", "Mean total per pickup hour.",
           [HOUR], [("avg_total", _avg(_col("total_amount")))]),
    _means("avg_total_by_year", "Mean total per year.", [YEAR], [("avg_total", _avg(_col("total_amount")))]),
    _means("avg_total_by_month", "Mean total per month, years pooled.",
           [("month", lambda: F.month("pickup_datetime"))], [("avg_total", _avg(_col("total_amount")))]),
    _means("avg_extra_by_hour", "Mean extra per pickup hour.", [HOUR], [("avg_extra", _avg(_col("extra")))]),
    _means("avg_fare_share_by_year", "Mean per-trip fare share of the total, per year.",
           [YEAR], [("avg_fare_share", _avg(lambda: C.fare_share()))]),
    _means("avg_tip_rate", "Mean per-trip tip rate of card trips.",
           [], [("avg_tip_rate", _avg(lambda: C.tip_rate()))], where=_card),
    _means("avg_tip_rate_by_year", "Mean tip rate of card trips per year.",
           [YEAR], [("avg_tip_rate", _avg(lambda: C.tip_rate()))], where=_card),
    _means("avg_charges_by_year", "Yearly means of extra, surcharge, tolls, fare and tip, all payments.",
           [YEAR], [("avg_extra", _avg(_col("extra"))),
                    ("avg_improvement_surcharge", _avg(_col("improvement_surcharge"))),
                    ("avg_tolls", _avg(_col("tolls_amount"))),
                    ("avg_fare", _avg(_col("fare_amount"))),
                    ("avg_tip", _avg(_col("tip_amount")))]),
    _means("daily_avg_fare", "Mean fare per pickup day.",
           [YEAR, ("day_of_year", lambda: C.day_of_year())], [("avg_fare", _avg(_col("fare_amount")))]),
    _means("daily_avg_total", "Mean total per pickup day.",
           [YEAR, ("day_of_year", lambda: C.day_of_year())], [("avg_total", _avg(_col("total_amount")))]),
    _means("revenue_by_year", "Gross yearly revenue.", [YEAR], [("revenue", _sum("total_amount"))]),
    _means("revenue_by_year_company", "Gross yearly revenue per company.",
           [YEAR, COMPANY], [("revenue", _sum("total_amount"))]),
    _means("mta_tax_by_year", "MTA tax collected per year.", [YEAR], [("mta_tax_total", _sum("mta_tax"))]),
    _means("surcharge_by_year", "Improvement surcharge collected per year.",
           [YEAR], [("surcharge_total", _sum("improvement_surcharge"))]),
]}


def compute(trips: DataFrame, stat: Statistic | str, by: Sequence[str] = ()) -> DataFrame:
    """Run one statistic over (clean) trips, with ``by`` columns added to its keys."""
    s = CATALOGUE[stat] if isinstance(stat, str) else stat
    df = trips if s.where is None else trips.where(s.where())
    keys = [fn().alias(alias) for alias, fn in s.keys] + [F.col(c) for c in by]
    measures = [fn().alias(alias) for alias, fn in s.measures]
    return df.groupBy(*keys).agg(*measures)


# ---- statistics that are not a single group-by -----------------------------------------------

# Numeric trip measures summarised by column_mean and column_variance.
MEASURE_COLUMNS = ("passenger_count", "trip_distance", "fare_amount", "tolls_amount", "total_amount",
                   "mta_tax", "improvement_surcharge", "extra", "tip_amount")


def _unpivot_measures(agg: DataFrame, names: Sequence[str], value_cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Turn one wide row of ``<name>__<value>`` columns into one row per measure."""
    parts = []
    for n in names:
        parts.append(f"'{n}'")
        parts.extend(f"`{n}__{v}`" for v in value_cols)
    out_cols = ", ".join(["measure", *value_cols])
    return agg.selectExpr(*[f"`{b}`" for b in by], f"stack({len(names)}, {', '.join(parts)}) as ({out_cols})")


def column_mean(trips: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS, by: Sequence[str] = ()) -> DataFrame:
    """Mean of each measure, one row per measure; one scan for all of them."""
    agg = trips.groupBy(*by).agg(*[F.avg(F.col(c).cast("double")).alias(f"{c}__mean") for c in columns])
    return _unpivot_measures(agg, columns, ["mean"], by)


def column_variance(trips: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS, by: Sequence[str] = ()) -> DataFrame:
    """Population variance (divisor n) of each measure, one row per measure."""
    agg = trips.groupBy(*by).agg(*[F.var_pop(F.col(c).cast("double")).alias(f"{c}__variance") for c in columns])
    return _unpivot_measures(agg, columns, ["variance"], by)


def expression_mean(trips: DataFrame, expr: Column, by: Sequence[str] = ()) -> DataFrame:
    """Mean of any expression."""
    return trips.groupBy(*by).agg(F.avg(expr).alias("mean"))


def expression_variance(trips: DataFrame, expr: Column, by: Sequence[str] = ()) -> DataFrame:
    """Population variance of any expression."""
    return trips.groupBy(*by).agg(F.var_pop(expr).alias("variance"))


def profile_measures() -> list[tuple[str, Column]]:
    """The eleven measures of the overall trip profile."""
    return [
        ("payment_type", F.col("payment_type")),
        ("ratecode_id", F.col("ratecode_id")),
        ("dropoff_weekday", C.weekday("dropoff_datetime")),
        ("pickup_hour", C.pickup_hour()),
        ("dropoff_hour", F.hour("dropoff_datetime")),
        ("passenger_count", F.col("passenger_count")),
        ("speed_mph", C.speed_mph()),
        ("trip_distance", F.col("trip_distance")),
        ("fare_amount", F.col("fare_amount")),
        ("tolls_amount", F.col("tolls_amount")),
        ("tip_amount", F.col("tip_amount")),
    ]


def trip_profile(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean and population variance of eleven measures in one aggregate, then one row each."""
    measures = profile_measures()
    aggs = []
    for name, expr in measures:
        x = expr.cast("double")
        aggs += [F.avg(x).alias(f"{name}__mean"), F.var_pop(x).alias(f"{name}__variance")]
    agg = trips.groupBy(*by).agg(*aggs)
    return _unpivot_measures(agg, [n for n, _ in measures], ["mean", "variance"], by)


def monthly_revenue_share(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each month's revenue and its fraction of the year's revenue.

    One aggregate to (year, month); the yearly total is a window sum over that small result,
    so the trips are scanned and shuffled once.
    """
    from pyspark.sql import Window

    monthly = (trips.groupBy(C.pickup_year().alias("year"), F.month("pickup_datetime").alias("month"), *by)
               .agg(F.sum("total_amount").alias("revenue")))
    year_w = Window.partitionBy("year", *by)
    return monthly.withColumn("share", F.try_divide(F.col("revenue"), F.sum("revenue").over(year_w)))


def pair_counts(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Trips per (pickup zone, dropoff zone[, by...]), self-loops included."""
    return (trips.groupBy("pickup_location_id", "dropoff_location_id", *by)
            .agg(F.count(F.lit(1)).alias("trips")))


def rank_pairs(pairs: DataFrame, by: Sequence[str] = (), partition_by_extra: bool = False) -> DataFrame:
    """Drop self-loops from pair counts and rank each origin's destinations by trips."""
    from pyspark.sql import Window

    part = ["pickup_location_id", *by] if partition_by_extra else ["pickup_location_id"]
    w = Window.partitionBy(*part).orderBy(F.col("trips").desc())
    return (pairs.where(F.col("pickup_location_id") != F.col("dropoff_location_id"))
            .withColumn("rank", F.rank().over(w)))


def rank_destinations(trips: DataFrame, by: Sequence[str] = (), partition_by_extra: bool = False) -> DataFrame:
    """Count origin-destination pairs (self-loops dropped) and rank them within each origin.

    Ties share a rank and leave gaps. The window runs on the aggregated pairs (at most zones
    squared per ``by`` value), never on trips. By default the ranking ignores ``by`` columns,
    as the study's flow ranking did; set ``partition_by_extra`` to rank within each of them.
    """
    return rank_pairs(pair_counts(trips, by), by, partition_by_extra)


# Airport classes: (name, predicate). Classes overlap; "no_airport" is none of the three.
def airport_classes() -> list[tuple[str, Column]]:
    pu, do = F.col("pickup_location_id"), F.col("dropoff_location_id")
    jfk = (pu == 132) | (do == 132)
    lga = (pu == 138) | (do == 138)
    ewr = F.col("ratecode_id") == 3
    return [("no_airport", F.coalesce(~(jfk | lga | ewr), F.lit(False))),
            ("jfk", F.coalesce(jfk, F.lit(False))),
            ("laguardia", F.coalesce(lga, F.lit(False))),
            ("newark", F.coalesce(ewr, F.lit(False)))]


def trips_by_airport(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Four rows (per ``by`` value): trips touching JFK, LaGuardia, Newark, or none; one scan."""
    classes = airport_classes()
    agg = trips.groupBy(*by).agg(*[F.count_if(p).alias(n) for n, p in classes])
    return agg.unpivot(list(by), [n for n, _ in classes], "airport_class", "trips")


def revenue_by_airport(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Gross revenue of the same four classes; null for an empty class; one scan."""
    classes = airport_classes()
    agg = trips.groupBy(*by).agg(*[F.sum(F.when(p, F.col("total_amount"))).alias(n) for n, p in classes])
    return agg.unpivot(list(by), [n for n, _ in classes], "airport_class", "revenue")


def category_slices(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Chart slices: card, cash and dispute trips per year; rate codes 1-3 over all years.

    One grouping-sets aggregate over (year, payment type) and (rate code) reads the trips
    once; codes outside the slices become null keys and are dropped afterwards.
    """
    pay = F.when(F.col("payment_type").isin(1, 2, 4), F.col("payment_type"))
    rate = F.when(F.col("ratecode_id").isin(1, 2, 3), F.col("ratecode_id"))
    keyed = trips.select(*by, C.pickup_year().alias("year"), pay.alias("pay"), rate.alias("rate"))
    agg = keyed.groupingSets([[*by, "year", "pay"], [*by, "rate"]], *by, "year", "pay", "rate").agg(
        F.count(F.lit(1)).alias("trips"), F.grouping_id().alias("gid"))
    # grouping id 1: by (year, payment type); 6: by rate code alone
    payment = F.col("gid") == 1
    kept = agg.where((payment & F.col("pay").isNotNull()) | ((F.col("gid") == 6) & F.col("rate").isNotNull()))
    return kept.select(F.when(payment, F.lit("payment")).otherwise(F.lit("ratecode")).alias("slice"),
                       F.when(payment, F.col("year")).cast("int").alias("year"),
                       F.when(payment, F.col("pay")).otherwise(F.col("rate")).cast("int").alias("code"),
                       *by, "trips")


def zone_company_dominance(trips: DataFrame, since_year: int = 2014, by: Sequence[str] = ()) -> DataFrame:
    """Per pickup zone served by both companies since ``since_year``: is yellow at least green?"""
    import datetime as dt

    since = F.lit(dt.datetime(since_year, 1, 1)).cast("timestamp_ntz")
    counts = (trips.where(F.col("pickup_datetime") >= since)
              .groupBy("pickup_location_id", *by)
              .agg(F.count_if(F.col("taxi_company") == "yellow").alias("yellow_trips"),
                   F.count_if(F.col("taxi_company") == "green").alias("green_trips")))
    return (counts.where((F.col("yellow_trips") > 0) & (F.col("green_trips") > 0))
            .withColumn("yellow_dominant", (F.col("yellow_trips") >= F.col("green_trips")).cast("int")))


def borough_destinations(trips: DataFrame, members: DataFrame, by_hour: bool = False,
                         by: Sequence[str] = ()) -> DataFrame:
    """Trips per dropoff zone for each origin borough.

    Trips are first aggregated to (pickup zone, dropoff zone[, hour]) - a table bounded by the
    zone domain - and only that is joined to the distinct (borough, zone) membership pairs, so
    the join never sees trip rows and a zone in two boroughs counts for both.
    """
    keys = ["pickup_location_id", "dropoff_location_id"] + (["pickup_hour"] if by_hour else []) + list(by)
    base = trips.withColumn("pickup_hour", C.pickup_hour()) if by_hour else trips
    flows = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("trips"))
    pairs = members.select("borough", F.col("location_id").cast("int").alias("pickup_location_id")).distinct()
    out_keys = ["borough"] + (["pickup_hour"] if by_hour else []) + ["dropoff_location_id"] + list(by)
    return (flows.join(pairs, "pickup_location_id")
            .groupBy(*out_keys).agg(F.sum("trips").alias("trips")))


# ---- approximate statistics for very large inputs ----------------------------------------------

QUANTILE_PROBABILITIES = (0.25, 0.5, 0.75, 0.99)


def approx_trip_quantiles_by_year(trips: DataFrame, probabilities: Sequence[float] = QUANTILE_PROBABILITIES,
                                  by: Sequence[str] = ()) -> DataFrame:
    """Approximate quantiles of duration (s), distance and total per year.

    Trips are summarised per day, and a year merges its days, so no task gets a whole year's partial summaries.
    """
    yearly = daily_summaries(trips, by).withColumn("year", F.year("date"))
    return merged_quantiles(yearly, ["year", *by], probabilities).drop("trips")


def approx_distinct_routes_by_month(trips: DataFrame, rsd: float = 0.01, by: Sequence[str] = ()) -> DataFrame:
    """Approximate distinct (pickup, dropoff) zone pairs per month with a HyperLogLog++ sketch."""
    route = F.col("pickup_location_id").cast("bigint") * F.lit(1 << 20) + F.col("dropoff_location_id")
    return (trips.groupBy(C.pickup_year().alias("year"), F.month("pickup_datetime").alias("month"), *by)
            .agg(F.approx_count_distinct(route, rsd).cast("double").alias("routes")))


# ---- few aggregates for many statistics ------------------------------------------------------

# Statistics whose keys together form one small table of counts, smallest tables first. All other
# counts are sums over these tables. A day has one weekday and one month, and codes and flat
# charges take few values, so counting them together adds few rows.
BASE_COUNTS = (
    ("daily_pickups", "trips_by_weekday", "trips_by_month"),
    ("daily_dropoffs",),
    ("passengers_by_year_company",),
    ("payment_types_by_year", "trips_by_ratecode", "mta_tax_histogram", "surcharge_histogram", "extra_histogram"),
    ("tolls_histogram",),
    ("fare_histogram_by_company",),
    ("pickup_zones_by_company",),
    ("distance_histogram_by_year_company",),
    ("total_histogram_by_hour",),
    ("distance_histogram_by_hour",),
    ("duration_histogram_by_hour",),
    ("od_matrix_by_hour",),
)


def shareable_counts() -> list[str]:
    """Catalogue statistics that are plain counts without a row filter."""
    return [n for n, s in CATALOGUE.items() if s.where is None and s.measures == TRIPS]


def base_counts(trips: DataFrame, by: Sequence[str] = ()) -> list[DataFrame]:
    """One table of counts per entry of ``BASE_COUNTS``; each reads only its own columns."""
    return [compute(trips, _counts("", "", *[key for name in names for key in CATALOGUE[name].keys]), by)
            for names in BASE_COUNTS]


def counts_from_base(tables: Sequence[DataFrame], by: Sequence[str] = ()) -> dict[str, DataFrame]:
    """Every plain count statistic, summed from the first (stored) table of :func:`base_counts` with its keys."""
    def expressions(*names: str) -> set[tuple[str, str]]:
        return {(alias, str(fn())) for name in names for alias, fn in CATALOGUE[name].keys}

    held = [expressions(*names) for names in BASE_COUNTS]
    out = {}
    for name in shareable_counts():
        table, keys = next((df, keys) for df, keys in zip(tables, held) if expressions(name) <= keys)
        columns = [alias for alias, _ in CATALOGUE[name].keys] + list(by)
        out[name] = (table.select(*columns, "trips") if expressions(name) == keys
                     else table.groupBy(*columns).agg(F.sum("trips").alias("trips")))
    return out


def shareable_measure_groups() -> dict[tuple[str, ...], list[str]]:
    """Unfiltered, non-count statistics grouped by identical keys (same names, same expressions)."""
    groups: dict[tuple[str, ...], list[str]] = {}
    for name, stat in CATALOGUE.items():
        if stat.where is not None or stat.measures == TRIPS:
            continue
        signature = tuple(f"{alias}={fn()}" for alias, fn in stat.keys)
        groups.setdefault(signature, []).append(name)
    return groups


def shared_measures(trips: DataFrame, names: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """One aggregate carrying the measures of several statistics that share their keys."""
    first = CATALOGUE[names[0]]
    measures: dict[str, ColumnFn] = {}
    for name in names:
        stat = CATALOGUE[name]
        if [a for a, _ in stat.keys] != [a for a, _ in first.keys] or stat.where is not None:
            raise ValueError(f"{name} does not share the keys of {names[0]}")
        for alias, fn in stat.measures:
            measures[f"{name}__{alias}"] = fn
    keys = [fn().alias(alias) for alias, fn in first.keys] + [F.col(c) for c in by]
    return trips.groupBy(*keys).agg(*[fn().alias(alias) for alias, fn in measures.items()])


def split_shared_measures(combined: DataFrame, names: Sequence[str], by: Sequence[str] = ()) -> dict[str, DataFrame]:
    """Each statistic's own columns of a :func:`shared_measures` table."""
    out = {}
    for name in names:
        stat = CATALOGUE[name]
        out[name] = combined.select(*[F.col(a) for a, _ in stat.keys], *by,
                                    *[F.col(f"{name}__{a}").alias(a) for a, _ in stat.measures])
    return out


def airport_trips_by_hour(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Trips per pickup hour for each airport class (classes overlap), from one aggregate."""
    classes = airport_classes()
    agg = trips.groupBy(C.pickup_hour().alias("pickup_hour"), *by).agg(
        *[F.count_if(p).alias(n) for n, p in classes])
    return agg.unpivot(["pickup_hour", *by], [n for n, _ in classes], "airport_class", "trips")


# ---- distributions of single trip values -------------------------------------------------------

# Integer values of a trip; amounts are truncated toward zero.
TRIP_VALUES: dict[str, ColumnFn] = {
    "pickup_hour": _hour,
    "pickup_weekday": lambda: C.weekday(),
    "pickup_day_of_year": lambda: C.day_of_year(),
    "pickup_month": lambda: F.month("pickup_datetime"),
    "pickup_year": _year,
    "dropoff_year": lambda: F.year("dropoff_datetime"),
    "duration": lambda: C.duration_minutes(),
    **{name: _col(name) for name in ("pickup_location_id", "dropoff_location_id", "passenger_count", "ratecode_id",
                                     "payment_type", "trip_distance", "fare_amount", "tolls_amount", "total_amount",
                                     "mta_tax", "improvement_surcharge", "extra", "tip_amount")},
}


def value_counts(trips: DataFrame, names: Sequence[str], by: Sequence[str] = (),
                 sums: dict[str, str] | None = None) -> DataFrame:
    """Trips per (``by``, statistic, value), null being a value; ``sums`` maps output names to columns to total.

    NaN, infinities and values beyond 32 bits count as null. Tips are counted for card trips only.
    Every statistic is an aggregate of its own that reads just its own columns, so no trip is
    copied; give it a table or a stored stage rather than the result of long work.
    """
    sums = sums or {}
    parts = []
    for name in names:
        rows = trips.where(_card()) if name == "tip_amount" else trips
        counted = rows.groupBy(*[F.col(c) for c in by], TRIP_VALUES[name]().try_cast("int").alias("value")).agg(
            _count().alias("trips"), *[F.sum(column).alias(alias) for alias, column in sums.items()])
        parts.append(counted.select(*by, F.lit(name).alias("statistic"), "value", "trips", *sums))
    return reduce(DataFrame.unionByName, parts)
