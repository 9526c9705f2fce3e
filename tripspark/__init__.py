"""Trip analytics on Spark.

Loads taxi trip records whose file layout changed over the years into one schema, assigns
coordinates to taxi zones with a distributed spatial join, cleans trips by declared rules,
segments them with k-means and computes demand, fare, speed, airport and origin-destination
statistics, zone flow graphs and density rasters. Every step is a DataFrame, MLlib or
Structured Streaming job; nothing is collected to the driver except model parameters.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
