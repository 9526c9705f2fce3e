"""Declared cleaning rules for the common trip stage.

Rules are data: a list of (name, predicate). ``clean_trips`` applies them all in one ``where``,
which Catalyst merges and pushes into the Parquet scan (time bounds are written as ranges on
the timestamp, not as ``year(...)``, so they push down too). Cleaning never deduplicates.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripspark.schema import CLEAN_COLUMNS, COMMON_FIELDS, DROPPED_BY_CLEANING

# Pickup zones of the two New York City airports in the zone map.
JFK_ZONE = 132
LAGUARDIA_ZONE = 138
# Rate code of the far (Newark) airport fare.
NEWARK_RATECODE = 3
# Rate code of card payment.
CARD_PAYMENT = 1
# Largest zone list broadcast to every task.
MAX_BROADCAST_ZONES = 100_000


@dataclass(frozen=True)
class CleaningBounds:
    """Inclusive bounds of the cleaning rules; the defaults are the study's cut-offs."""

    companies: tuple[str, ...] = ("yellow", "green")
    zones: tuple[int, int] = (1, 265)
    codes: tuple[int, int] = (1, 6)
    years: tuple[int, int] = (2010, 2018)
    duration_minutes: tuple[int, int] = (0, 720)
    passenger_count: tuple[int, int] = (1, 6)
    ranges: dict[str, tuple[float, float]] = field(default_factory=lambda: {
        "trip_distance": (0.0, 110.0),
        "fare_amount": (0.0, 200.0),
        "tolls_amount": (0.0, 120.0),
        "total_amount": (0.0, 250.0),
        "mta_tax": (0.0, 1.0),
        "improvement_surcharge": (0.0, 0.5),
        "extra": (0.0, 1.0),
        "tip_amount": (0.0, 60.0),
    })


DEFAULT_BOUNDS = CleaningBounds()


def _year_range(c: str, first: int, last: int) -> str:
    return (f"({c} >= TIMESTAMP_NTZ '{first:04d}-01-01 00:00:00' "
            f"AND {c} < TIMESTAMP_NTZ '{last + 1:04d}-01-01 00:00:00')")


def _literal(v) -> str:
    return f"{float(v)!r}D" if isinstance(v, float) else str(int(v))


def _between(c: str, lo, hi) -> str:
    return f"({c} BETWEEN {_literal(lo)} AND {_literal(hi)})"


# Clock-minute duration: each end truncated to its minute, then subtracted.
_DURATION_MINUTES_SQL = ("(floor(unix_timestamp(dropoff_datetime) / 60) "
                         "- floor(unix_timestamp(pickup_datetime) / 60))")


def completeness_rules() -> list[tuple[str, str]]:
    """No null (or NaN) in any column that cleaning keeps."""
    rules = []
    for name, dtype in COMMON_FIELDS:
        if name in DROPPED_BY_CLEANING:
            continue
        pred = f"{name} IS NOT NULL"
        if dtype.typeName() == "double":
            pred += f" AND NOT isnan({name})"
        rules.append((f"{name}_present", f"({pred})"))
    return rules


def domain_rules(b: CleaningBounds = DEFAULT_BOUNDS) -> list[tuple[str, str]]:
    """Company, zone and code domains."""
    companies = ", ".join(f"'{c}'" for c in b.companies)
    return [
        ("company_known", f"(taxi_company IN ({companies}))"),
        ("pickup_zone_known", _between("pickup_location_id", *b.zones)),
        ("dropoff_zone_known", _between("dropoff_location_id", *b.zones)),
        ("ratecode_known", _between("ratecode_id", *b.codes)),
        ("payment_known", _between("payment_type", *b.codes)),
    ]


def time_rules(b: CleaningBounds = DEFAULT_BOUNDS) -> list[tuple[str, str]]:
    """Both ends inside the study years; clock-minute duration within bounds."""
    return [
        ("pickup_in_period", _year_range("pickup_datetime", *b.years)),
        ("dropoff_in_period", _year_range("dropoff_datetime", *b.years)),
        ("duration_in_bounds", _between(_DURATION_MINUTES_SQL, *b.duration_minutes)),
    ]


def value_rules(b: CleaningBounds = DEFAULT_BOUNDS) -> list[tuple[str, str]]:
    """Inclusive value ranges of party size, miles and money."""
    rules = [("passengers_in_bounds", _between("passenger_count", *b.passenger_count))]
    rules += [(f"{c}_in_bounds", _between(c, float(lo), float(hi))) for c, (lo, hi) in b.ranges.items()]
    return rules


def cleaning_rules(b: CleaningBounds = DEFAULT_BOUNDS) -> list[tuple[str, str]]:
    """Every rule as (name, SQL predicate), in the order they are documented."""
    return completeness_rules() + domain_rules(b) + time_rules(b) + value_rules(b)


def clean_predicate(b: CleaningBounds = DEFAULT_BOUNDS) -> Column:
    """The conjunction of all rules, parsed once (null when a compared value is null)."""
    return F.expr(" AND ".join(sql for _, sql in cleaning_rules(b)))


def is_clean(b: CleaningBounds = DEFAULT_BOUNDS) -> Column:
    """One boolean Column that is true exactly for clean trips (never null)."""
    return F.coalesce(clean_predicate(b), F.lit(False))


def drop_incomplete(trips: DataFrame) -> DataFrame:
    """Drop the two unanalysed columns, then rows with a null or NaN anywhere else."""
    return trips.drop(*DROPPED_BY_CLEANING).dropna()


def clean_trips(trips: DataFrame, b: CleaningBounds = DEFAULT_BOUNDS) -> DataFrame:
    """Keep the trips that pass every rule, without the vendor and flag columns."""
    return trips.where(clean_predicate(b)).select(*CLEAN_COLUMNS)


def cleaning_audit(trips: DataFrame, b: CleaningBounds = DEFAULT_BOUNDS) -> DataFrame:
    """One row: rows before cleaning, rows after, rows rejected; one scan."""
    ok = is_clean(b)
    return (trips.agg(F.count(F.lit(1)).alias("rows_before"),
                      F.count_if(ok).alias("rows_after"))
            .select("rows_before", "rows_after",
                    (F.col("rows_before") - F.col("rows_after")).alias("rows_rejected")))


def rule_rejections(trips: DataFrame, b: CleaningBounds = DEFAULT_BOUNDS) -> DataFrame:
    """How many rows each rule rejects on its own, in one scan (rules overlap)."""
    rules = cleaning_rules(b)
    agg = trips.agg(*[F.count_if(~F.coalesce(F.expr(p), F.lit(False))).alias(n) for n, p in rules])
    stack = ", ".join(f"'{n}', `{n}`" for n, _ in rules)
    return agg.selectExpr(f"stack({len(rules)}, {stack}) as (rule, rejected)")


def value_checks(b: CleaningBounds = DEFAULT_BOUNDS) -> dict[str, str]:
    """The rule that each judged value has to pass, by the value's name."""
    rules = dict(domain_rules(b) + time_rules(b) + value_rules(b))
    rule_of = {"taxi_company": "company_known", "pickup_location_id": "pickup_zone_known",
               "dropoff_location_id": "dropoff_zone_known", "ratecode_id": "ratecode_known",
               "payment_type": "payment_known", "pickup_datetime": "pickup_in_period",
               "dropoff_datetime": "dropoff_in_period", "duration": "duration_in_bounds",
               "passenger_count": "passengers_in_bounds", **{c: f"{c}_in_bounds" for c in b.ranges}}
    return {value: rules[rule] for value, rule in rule_of.items()}


def rejected_trips(trips: DataFrame, b: CleaningBounds = DEFAULT_BOUNDS) -> DataFrame:
    """The trips that cleaning rejects, unchanged, with ``reasons``: the names of their bad values.

    A missing value is bad; a duration is not judged when one of its ends is missing.
    """
    bad = [F.when(~F.coalesce(F.expr(rule), F.lit(value == "duration")), value)
           for value, rule in sorted(value_checks(b).items())]
    return trips.where(~is_clean(b)).withColumn("reasons", F.array_compact(F.array(*bad)))


def is_airport_trip(pickup: str = "pickup_location_id", dropoff: str = "dropoff_location_id",
                    ratecode: str = "ratecode_id") -> Column:
    """Either end at JFK or LaGuardia, or charged the far-airport rate."""
    airports = (JFK_ZONE, LAGUARDIA_ZONE)
    return (F.col(pickup).isin(*airports) | F.col(dropoff).isin(*airports)
            | (F.col(ratecode) == NEWARK_RATECODE))


def airport_trips(trips: DataFrame) -> DataFrame:
    """Trips touching an airport."""
    return trips.where(is_airport_trip())


def card_trips(trips: DataFrame) -> DataFrame:
    """Card-paid trips, the only ones with recorded tips."""
    return trips.where(F.col("payment_type") == CARD_PAYMENT)


def borough_trips(trips: DataFrame, members: DataFrame, borough: str) -> DataFrame:
    """Trips that start in one borough; membership is a (borough, location_id) table.

    The borough's zone list is broadcast after a row-count check (a zone map has a few
    hundred zones).
    """
    from tripspark.session import broadcast_if_small

    zones = (members.where(F.col("borough") == borough)
             .select(F.col("location_id").cast("int").alias("pickup_location_id")).distinct())
    return trips.join(broadcast_if_small(zones, MAX_BROADCAST_ZONES), "pickup_location_id", "left_semi")
