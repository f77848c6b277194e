"""When bikes are in use: free docks by hour of day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freedocks.functions import line_field, strict_int, year_of_file
from freedocks.operators.cleaning import KEY_FIELDS, all_strict
from freedocks.operators.succession import LAST_REPORTED, SECONDS_PATTERN


def local_time(seconds: str, zone: str) -> Column:
    """The wall-clock time of Unix ``seconds`` in ``zone``, whatever the session's time zone."""
    utc = F.expr(f"timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, {seconds})")
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def hourly_dock_profile(fields: DataFrame, zone: str = "Europe/Madrid") -> DataFrame:
    """Network free-dock percentage per year, weekend or workday, and hour of local time.

    ``fields`` must carry the raw line. A station's reading of one time counts
    once, the first by file and line; then each station counts once per hour of
    day, by its average bikes and docks, however often it reports.
    """
    timed = fields.where(all_strict(KEY_FIELDS) & line_field("line", LAST_REPORTED).rlike(SECONDS_PATTERN)).select(
        year_of_file("file_name").alias("year"),
        "station_id",
        line_field("line", LAST_REPORTED).cast("long").alias("seconds"),
        F.struct("file_name", "line_no", strict_int("bikes").alias("bikes"), strict_int("docks").alias("docks")).alias("reading"),
    )
    once = timed.groupBy("year", "station_id", "seconds").agg(F.min("reading").alias("reading"))
    placed = once.withColumn("at", local_time("seconds", zone))
    hours = ["year", (F.weekday("at") >= 5).alias("weekend"), F.hour("at").alias("hour")]
    stations = placed.groupBy(*hours, "station_id").agg(F.avg("reading.bikes").alias("bikes"), F.avg("reading.docks").alias("docks"))
    network = stations.groupBy("year", "weekend", "hour").agg(F.count(F.lit(1)).alias("stations"), F.sum("bikes").alias("bikes"), F.sum("docks").alias("docks"))
    # Averages aren't whole numbers, which the percentage of counts would make of them.
    pct = F.try_divide(F.col("docks"), F.col("bikes") + F.col("docks")) * 100
    return network.select("year", "weekend", "hour", "stations", pct.alias("pct"))
