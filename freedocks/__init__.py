"""Bike-share dock availability on Spark.

Reads monthly station status files (as line tables or CSV), drops readings
with missing values, keeps one reading per station, and computes the share of
free docks per station and for the whole network; from those it builds monthly
usage series, fills unreliable months and compares years. Every step is a
built-in Spark DataFrame operation.
"""

__version__ = "0.1.0"
