"""Trips at the same time: how many taxis are occupied, and which trips could have shared one.

Wall-clock times are turned into whole minutes or microseconds without a time zone, so the hours in which
clocks change count like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ALL_ZONES = 0
SHARE_WITHIN_S, SEATS = 600, 6
SLOT_S = 3600
DAY = 1440


def wall_minute(time: str) -> Column:
    """Whole minutes of a wall-clock time since 1970."""
    return F.expr(f"unix_date(to_date({time})) * {DAY}L + hour({time}) * 60 + minute({time})")


def wall_time(minute: str) -> Column:
    """The wall-clock time of a whole minute since 1970."""
    return F.expr(f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(cast({minute} div {DAY} as int), 0, cast({minute} % {DAY} as int))")


def trips_under_way(trips: DataFrame) -> DataFrame:
    """Longest stretches of minutes with the same number of trips under way, per pickup zone and for all (0).

    A trip counts from its pickup minute up to, but not including, its dropoff minute. Starts and
    ends are summed per zone and minute first. Running totals then come in two steps, days first and
    minutes within each day after, so no task gets more than a day of minutes or a zone's days.
    """
    ends = F.array(F.struct(F.col("start").alias("minute"), F.lit(1).alias("change")),
                   F.struct(F.col("stop").alias("minute"), F.lit(-1).alias("change")))
    changes = (trips.select("pickup_location_id", wall_minute("pickup_datetime").alias("start"),
                            wall_minute("dropoff_datetime").alias("stop"))
               .filter("start < stop")
               .select(F.explode(F.array("pickup_location_id", F.lit(ALL_ZONES))).alias("zone"), ends.alias("ends"))
               .select("zone", F.inline("ends"))
               .groupBy("zone", "minute").agg(F.sum("change").alias("change")).filter("change <> 0")
               .withColumn("day", F.expr(f"minute div {DAY}")))
    days = Window.partitionBy("zone").orderBy("day")
    by_day = (changes.groupBy("zone", "day").agg(F.sum("change").alias("total"), F.min("minute").alias("first"))
              .select("zone", "day", (F.sum("total").over(days) - F.col("total")).alias("before"),
                      F.lead("first").over(days).alias("next_day")))
    minutes = Window.partitionBy("zone", "day").orderBy("minute")
    stretches = changes.join(by_day, ["zone", "day"]).select(
        "zone", "minute", F.coalesce(F.lead("minute").over(minutes), "next_day").alias("until"),
        (F.col("before") + F.sum("change").over(minutes)).alias("trips"))
    return stretches.filter("trips > 0").select(F.col("zone").alias("pickup_location_id"), wall_time("minute").alias("from_minute"),
                                                wall_time("until").alias("to_minute"), "trips")


def shareable_trips(trips: DataFrame) -> DataFrame:
    """Per pickup hour: trips, and those that another party could have joined.

    The other trip has the same two zones and a pickup at most ``SHARE_WITHIN_S`` seconds away, and both parties
    fit into ``SEATS`` seats. Rows that are equal in every column are one trip. Trips are compared within
    hours of a route; those close to the end of an hour are also shown to the next, so a busy route is never in one task.
    """
    second = 1_000_000
    moment = wall_minute("pickup_datetime") * (60 * second) + (F.expr("extract(SECOND FROM pickup_datetime)") * second).cast("long")
    near = F.array_distinct(F.array(*[F.floor((F.col("moment") + shift * second) / (SLOT_S * second))
                                      for shift in (0, -SHARE_WITHIN_S, SHARE_WITHIN_S)]))
    seen = (trips.distinct().select("pickup_location_id", "dropoff_location_id", "passenger_count", moment.alias("moment"),
                                    F.hour("pickup_datetime").alias("hour"))
            .select("*", F.posexplode(near).alias("copy", "slot")))
    around = (Window.partitionBy("pickup_location_id", "dropoff_location_id", "slot").orderBy("moment")
              .rangeBetween(-SHARE_WITHIN_S * second, SHARE_WITHIN_S * second))
    fitting = F.lit(0)  # trips around, this one included, that leave room for this party
    for party in range(1, SEATS):
        small = F.count_if(F.col("passenger_count") <= SEATS - party).over(around)
        fitting = F.when(F.col("passenger_count") == party, small).otherwise(fitting)
    itself = (F.col("passenger_count") * 2 <= SEATS).cast("int")
    return (seen.withColumn("others", fitting - itself).filter("copy = 0").groupBy("hour")
            .agg(F.count(F.lit(1)).alias("trips"), F.count_if(F.col("others") > 0).alias("shareable")))
