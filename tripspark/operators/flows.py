"""What the flow of trips between zones tells: how central a zone is, and how flows will look under new totals.

Trips are counted per pair of zones first. All later steps work on those counts, a row per pair at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripspark.session import stored

ROUNDS_PER_STORE = 8
SWEEPS_PER_STORE = 3


def zone_flows(trips: DataFrame) -> DataFrame:
    """source, target, trips: the trips from each zone to each other zone or back to itself."""
    return (trips.groupBy(F.col("pickup_location_id").alias("source"), F.col("dropoff_location_id").alias("target"))
            .agg(F.count("*").alias("trips")))


def importance(flows: DataFrame, zones: DataFrame, damping: float = 0.85, tolerance: float = 1e-12) -> DataFrame:
    """The columns of ``zones`` (a row per location_id) and importance, which adds up to 1: weighted PageRank.

    A zone passes ``damping`` of its importance on to the zones its trips lead to, in proportion
    to the trips; the rest, and all that zones without such trips hold, is shared out equally.
    Trips within a zone and to places not in ``zones`` don't count. Ranks are stored after every few
    rounds, until those change all zones by less than ``tolerance`` together.
    """
    known = zones.select(F.col("location_id").cast("int").alias("location_id"))
    links = (flows.filter("source <> target").join(known, F.col("source") == known["location_id"], "left_semi")
             .join(known, F.col("target") == known["location_id"], "left_semi")
             .withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy("source"))))
    itself = known.select(F.col("location_id").alias("source"), F.col("location_id").alias("target"), F.lit(0.0).alias("share"))
    links = stored(links.select("source", "target", "share").union(itself), "flow-shares")  # so that every zone has a row in each round
    count = known.count()
    ranks, change = known.select("location_id", F.lit(1 / max(count, 1)).alias("importance")), 1.0
    passed_on = F.sum("passed").over(Window.partitionBy())  # over a row per zone
    while count and change > tolerance:
        before = ranks
        for _ in range(ROUNDS_PER_STORE):
            ranks = (links.join(ranks, links["source"] == ranks["location_id"]).groupBy(F.col("target").alias("location_id"))
                     .agg((damping * F.sum(F.col("share") * F.col("importance"))).alias("passed"))
                     .select("location_id", (F.col("passed") + (1 - passed_on) / count).alias("importance")))
        ranks = stored(ranks, "importance")
        change = (ranks.join(before.withColumnRenamed("importance", "before"), "location_id")
                  .agg(F.sum(F.abs(F.col("importance") - F.col("before")))).first()[0])
    return zones.join(ranks, "location_id")


def estimate_flows(before: DataFrame, after: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """source, target, estimate and actual for all pairs of a zone where trips of ``after`` start and one where they end.

    Only the totals per zone of ``after`` are used for the estimate. The flows of ``before``, plus one each, are
    scaled by a factor per start and a factor per end until they add up to those totals
    (iterative proportional fitting). A pair of zones is a row of the result, so pairs
    are all made once, and each sweep only replaces the two factors.
    """
    starts = after.groupBy("source").agg(F.sum("trips").alias("started"))
    ends = after.groupBy("target").agg(F.sum("trips").alias("ended"))
    pairs = (starts.crossJoin(ends).join(before.withColumnRenamed("trips", "seed"), ["source", "target"], "left")
             .join(after.withColumnRenamed("trips", "actual"), ["source", "target"], "left")
             .withColumn("seed", 1 + F.coalesce("seed", F.lit(0))).withColumn("actual", F.coalesce("actual", F.lit(0))))
    pairs = stored(pairs, "flow-pairs")

    def start_factors(factors: DataFrame) -> DataFrame:
        return (pairs.join(factors, "target").groupBy("source")
                .agg((F.first("started") / F.sum(F.col("seed") * F.col("end_factor"))).alias("start_factor")))

    factors, change = ends.select("target", F.lit(1.0).alias("end_factor")), 1.0
    while change > tolerance:
        for _ in range(SWEEPS_PER_STORE):
            last = factors
            factors = (pairs.join(start_factors(last), "source").groupBy("target")
                       .agg((F.first("ended") / F.sum(F.col("seed") * F.col("start_factor"))).alias("end_factor")))
        factors = stored(factors, "flow-factors")
        # the ends add up by now; what is left is how far the starts are off
        sums = pairs.join(factors, "target").join(start_factors(last), "source").groupBy("source").agg(
            F.abs(F.sum(F.col("seed") * F.col("start_factor") * F.col("end_factor")) / F.first("started") - 1).alias("off"))
        change = sums.agg(F.max("off")).first()[0] or 0.0
    return (pairs.join(factors, "target").join(start_factors(factors), "source")
            .select("source", "target", (F.col("seed") * F.col("start_factor") * F.col("end_factor")).alias("estimate"), "actual"))


def communities(flows: DataFrame) -> DataFrame:
    """location_id, community and modularity: zones grouped so that most trips stay within a group.

    Every zone starts alone. In each round each group picks the neighbour with which it would raise modularity
    most, and pairs that pick each other join, so many join at once; it ends when no pair would gain. A
    community is named after its lowest zone. Modularity is that of the whole grouping, the same on
    all rows. Trips within a zone don't count, and zones without others are left out.
    """
    ends = F.inline(F.array(F.struct(F.col("source").alias("one"), F.col("target").alias("other")),
                            F.struct(F.col("target").alias("one"), F.col("source").alias("other"))))
    links = stored(flows.filter("source <> target").select("trips", ends).groupBy("one", "other").agg(F.sum("trips").alias("trips")), "flow-links")
    everything = float(links.agg(F.sum("trips")).first()[0] or 1)
    of_group = F.sum("trips").over(Window.partitionBy("community"))
    zones = stored(links.groupBy(F.col("one").alias("location_id")).agg(F.sum("trips").alias("trips"))
                   .select("location_id", F.col("location_id").alias("community"), "trips", F.col("trips").alias("total"), F.lit(True).alias("joined")),
                   "communities")

    def between_groups() -> DataFrame:
        one, other = (zones.select(F.col("location_id").alias(end), F.col("community").alias(f"{end}_group"), F.col("total").alias(f"{end}_total"))
                      for end in ("one", "other"))
        return (links.join(one, "one").join(other, "other").groupBy("one_group", "other_group", "one_total", "other_total")
                .agg(F.sum("trips").alias("trips")))

    while not zones.filter("joined").isEmpty():
        gain = F.col("trips") / everything - (F.col("one_total") / everything) * (F.col("other_total") / everything)
        # both sides of a pair order it alike, so the best pair of all always picks each other
        pair = F.struct(gain.alias("gain"), F.least("one_group", "other_group").alias("low"), F.greatest("one_group", "other_group").alias("high"))
        joins = (between_groups().filter("one_group <> other_group").groupBy("one_group").agg(F.max(pair).alias("pick"))
                 .filter("pick.gain > 1e-15").groupBy("pick.low", "pick.high").count().filter("count = 2"))
        zones = stored(zones.join(joins, F.col("community") == F.col("high"), "left")
                       .select("location_id", F.coalesce("low", "community").alias("community"), "trips", F.col("low").isNotNull().alias("joined"))
                       .select("location_id", "community", "trips", of_group.alias("total"), "joined"), "communities")
    within = between_groups().filter("one_group = other_group").agg(F.sum("trips")).first()[0] or 0
    expected = zones.agg(F.sum(F.col("trips") / everything * F.col("total") / everything)).first()[0] or 0.0
    return zones.select("location_id", "community", F.lit(within / everything - expected).alias("modularity"))
