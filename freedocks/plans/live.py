"""The live feed: readings of every station some minutes apart, and how its free docks rise and fall over the day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freedocks.functions import is_missing, plain_count
from freedocks.operators.succession import has_time, once_per_time
from freedocks.plans.profile import local_time

#: Hours of a workday, then those of a day at the weekend.
SLOTS = 48


def live_readings(fields: DataFrame) -> DataFrame:
    """``station_id, time, share``: the percentage of free docks in each reading of a station with any capacity.

    ``fields`` must carry the raw line. Readings of one station and time count once, the first by file and line.
    """
    bikes, docks = (plain_count(c).cast("long") for c in ("bikes", "docks"))
    kept = fields.where(~is_missing("station_id") & has_time() & F.coalesce(bikes + docks > 0, F.lit(False)))
    return once_per_time(kept.withColumn("share", docks / (bikes + docks) * 100), ["station_id"], ["share"])


def day_slot(seconds: str, zone: str) -> Column:
    """The hour of local time at ``seconds``, from 0, and from 24 at weekends."""
    at = local_time(seconds, zone)
    return F.hour(at) + F.when(F.weekday(at) >= 5, SLOTS // 2).otherwise(0)


def daily_profiles(readings: DataFrame, zone: str) -> DataFrame:
    """``station_id, readings, pct, profile``: each station's average share, and that of each of the SLOTS hours.

    An hour without readings takes the station's average. Readings are added up
    by hour before they meet, so a busy station costs no task more than others.
    """
    hours = readings.groupBy("station_id", day_slot("time", zone).alias("slot")).agg(F.sum("share").alias("total"), F.count(F.lit(1)).alias("n"))
    stations = hours.groupBy("station_id").agg(
        F.sum("n").alias("readings"),
        (F.sum("total") / F.sum("n")).alias("pct"),
        F.map_from_entries(F.collect_list(F.struct("slot", F.col("total") / F.col("n")))).alias("_levels"),
    )
    levels = F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda slot: F.coalesce(F.try_element_at("_levels", slot), F.col("pct")))
    return stations.select("station_id", "readings", "pct", levels.alias("profile"))
