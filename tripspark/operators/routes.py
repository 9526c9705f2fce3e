"""Fastest ways between zones, over any number of other zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.session import stored

PLACES = 263
"""Zones above this number stand for unknown places."""


def zone_links(trips: DataFrame) -> DataFrame:
    """source, target and minutes: the mean duration of trips from one zone to another, those under a minute left out."""
    minutes = F.expr("floor(unix_timestamp(dropoff_datetime) / 60) - floor(unix_timestamp(pickup_datetime) / 60)")
    return (trips.select(F.col("pickup_location_id").alias("source"), F.col("dropoff_location_id").alias("target"), minutes.alias("minutes"))
            .filter(f"minutes > 0 AND source <> target AND source <= {PLACES} AND target <= {PLACES}")
            .groupBy("source", "target").agg(F.avg("minutes").alias("minutes")))


def fastest_routes(links: DataFrame) -> DataFrame:
    """source, target, minutes, direct_minutes and route (zones in order) for every pair that a chain of links joins.

    Each round lengthens the routes that the last one improved by one link, and keeps a
    route where it beats the best so far. It ends when nothing improves. There is a row per pair of
    zones at most, so the work does not depend on the number of trips; each round is stored, so a
    lost executor never replays earlier ones.
    """
    links = stored(links, "zone-links")
    steps = links.select(F.col("source").alias("via"), F.col("target").alias("next"), F.col("minutes").alias("more"))
    best = stored(links.select("source", "target", "minutes", F.array("source", "target").alias("route"), F.lit(True).alias("improved")),
                   "zone-routes")
    while not best.filter("improved").isEmpty():
        longer = (best.filter("improved").select("source", F.col("target").alias("via"), "minutes").join(steps, "via").filter("source <> next")
                  .groupBy("source", F.col("next").alias("target"))
                  .agg(F.min(F.col("minutes") + F.col("more")).alias("faster"), F.min_by("via", F.col("minutes") + F.col("more")).alias("via")))
        # only routes that win take up their stops: those to the last zone but one, then the target
        known = best.select("source", F.col("target").alias("via"), F.col("route").alias("stops"))
        won = (longer.join(best, ["source", "target"], "left").filter("minutes IS NULL OR faster < minutes")
               .join(known, ["source", "via"])
               .select("source", "target", F.col("faster").alias("minutes"), F.concat("stops", F.array("target")).alias("route"), F.lit(True).alias("improved")))
        won = stored(won, "zone-routes")
        kept = best.join(won.select("source", "target"), ["source", "target"], "left_anti").withColumn("improved", F.lit(False))
        best = stored(won.unionByName(kept), "zone-routes")
    direct = links.withColumnRenamed("minutes", "direct_minutes")
    return best.join(direct, ["source", "target"], "left").select("source", "target", "minutes", "direct_minutes", "route")
