"""Zone flow graph: nodes banded by activity and trip measures, edges kept by per-zone budgets.

Everything runs on per-zone aggregates (one row per zone, bounded by the zone map), so the
quartiles, bands and budgets never touch trip rows. Edges are directed: A to B and B to A
are separate edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripspark.functions import columns as C
from tripspark.operators.stats import pair_counts, rank_pairs

LEVEL_MEASURES = ("activity", "distance", "duration", "speed", "total")
# Destinations kept per origin range from MIN_BUDGET to MAX_BUDGET, by the origin's pickups.
MIN_BUDGET = 2
MAX_BUDGET = 10
SPEED_CAP_MPH = 60


def zone_measures(trips: DataFrame) -> DataFrame:
    """Per pickup zone: trips, mean distance, mean duration (s), mean total, mean speed under the cap."""
    s = C.duration_seconds()
    speed = C.speed_mph(seconds=s)
    return trips.groupBy("pickup_location_id").agg(
        F.count(F.lit(1)).alias("activity"),
        F.avg("trip_distance").alias("distance"),
        F.avg(s).alias("duration"),
        F.avg(F.when(speed < SPEED_CAP_MPH, speed)).alias("speed"),
        F.avg("total_amount").alias("total"))


def flow_aggregates(trips: DataFrame) -> DataFrame:
    """Per pickup zone (``gid`` 1) and per (pickup, dropoff) pair (``gid`` 0) in one scan.

    Zone rows carry the node measures (trips, mean distance, duration, capped speed, total);
    pair rows carry the trip counts the edges are ranked by.
    """
    s = C.duration_seconds()
    speed = C.speed_mph(seconds=s)
    keyed = trips.select("pickup_location_id", "dropoff_location_id", "trip_distance", s.alias("duration_s"),
                         F.when(speed < SPEED_CAP_MPH, speed).alias("capped_speed"), "total_amount")
    return keyed.groupingSets([["pickup_location_id"], ["pickup_location_id", "dropoff_location_id"]],
                              "pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("trip_distance").alias("distance"),
        F.avg("duration_s").alias("duration"), F.avg("capped_speed").alias("speed"),
        F.avg("total_amount").alias("total"), F.grouping_id().alias("gid"))


def measures_from_flows(flows: DataFrame) -> DataFrame:
    """The per-zone rows of :func:`flow_aggregates`, shaped like :func:`zone_measures`."""
    return flows.where(F.col("gid") == 1).select("pickup_location_id", F.col("trips").alias("activity"),
                                                 "distance", "duration", "speed", "total")


def pairs_from_flows(flows: DataFrame) -> DataFrame:
    """The pair rows of :func:`flow_aggregates`, shaped like pair counts."""
    return flows.where(F.col("gid") == 0).select("pickup_location_id", "dropoff_location_id", "trips")


def level_of(value: Column, q1: Column, q3: Column) -> Column:
    """LOW below the first quartile, MEDIUM below the third, else HIGH; null for null."""
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(value < q1, "LOW").when(value < q3, "MEDIUM").otherwise("HIGH"))


def zone_levels(measures: DataFrame, names: Sequence[str] = LEVEL_MEASURES) -> DataFrame:
    """Band each measure by its exact quartiles over zones (linear interpolation).

    ``measures`` has one row per zone, so the quartiles are window aggregates over that small
    table.
    """
    everything = Window.partitionBy()
    banded = measures.select("*", *[q for n in names for q in (
        F.percentile(F.col(n).cast("double"), 0.25).over(everything).alias(f"{n}__q1"),
        F.percentile(F.col(n).cast("double"), 0.75).over(everything).alias(f"{n}__q3"))])
    return banded.select("pickup_location_id", *[
        level_of(F.col(n).cast("double"), F.col(f"{n}__q1"), F.col(f"{n}__q3")).alias(f"{n}_level") for n in names])


def graph_nodes(trips: DataFrame, zones: DataFrame, measures: DataFrame | None = None) -> DataFrame:
    """Every zone of the lookup table with borough, name and five levels (null without trips)."""
    levels = zone_levels(zone_measures(trips) if measures is None else measures)
    lookup = zones.select(F.col("location_id").cast("bigint").alias("location_id"), "borough", "zone")
    return (lookup.join(levels, lookup["location_id"] == levels["pickup_location_id"].cast("bigint"), "left")
            .select("location_id", "borough", "zone", *[f"{n}_level" for n in LEVEL_MEASURES]))


def edge_budget(trips: DataFrame, low: int = MIN_BUDGET, high: int = MAX_BUDGET,
                pairs: DataFrame | None = None) -> DataFrame:
    """Per pickup zone: max(low, round-half-even(high * (n - min) / (max - min))); low when max = min.

    n counts every clean pickup of the zone, self-loops included. Given ``pairs`` (pair counts),
    n is summed from them instead of rescanning the trips.
    """
    if pairs is None:
        counts = trips.groupBy("pickup_location_id").agg(F.count(F.lit(1)).alias("pickups"))
    else:
        counts = pairs.groupBy("pickup_location_id").agg(F.sum("trips").alias("pickups"))
    # one row per pickup zone: the span is a window aggregate over that small table
    everything = Window.partitionBy()
    counts = counts.select("*", F.min("pickups").over(everything).alias("lo"),
                           F.max("pickups").over(everything).alias("hi"))
    scaled = F.bround(F.lit(float(high)) * (F.col("pickups") - F.col("lo")) / (F.col("hi") - F.col("lo")), 0)
    budget = F.when(F.col("hi") == F.col("lo"), F.lit(low)).otherwise(F.greatest(F.lit(low), scaled.cast("int")))
    return counts.select("pickup_location_id", "pickups", budget.cast("int").alias("budget"))


def top_flows(trips: DataFrame, by: Sequence[str] = (), pairs: DataFrame | None = None) -> DataFrame:
    """Ranked origin-destination pairs within each origin's budget (ties may exceed it).

    One aggregation of the trips to pair counts (or the given ``pairs``) feeds both the
    ranking and the budgets.
    """
    pairs = pair_counts(trips, by) if pairs is None else pairs
    ranked = rank_pairs(pairs, by)
    budget = edge_budget(trips, pairs=pairs).select("pickup_location_id", "budget")
    # one row per pickup zone of clean trips, whose ids the cleaning rules bound to 1-265
    return ranked.join(F.broadcast(budget), "pickup_location_id").where(F.col("rank") <= F.col("budget"))


def graph_edges(trips: DataFrame, by: Sequence[str] = (), pairs: DataFrame | None = None) -> DataFrame:
    """Directed weighted edges (source, target[, by...], weight, rank)."""
    flows = top_flows(trips, by, pairs)
    return flows.select(F.col("pickup_location_id").alias("source"), F.col("dropoff_location_id").alias("target"),
                        *by, F.col("trips").alias("weight"), "rank")
