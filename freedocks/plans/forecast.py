"""Free docks an hour ahead: what a station usually has at that hour, and how far it is from that now.

The learned model is a table of one row per station and one for stations not
seen before, so forecasts can be made later from the table alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freedocks.operators.succession import with_known
from freedocks.plans.live import SLOTS, daily_profiles, day_slot

#: Seconds between a forecast and the latest reading that it may use.
AHEAD = 3600
MODEL_SCHEMA = "station_id STRING, pct DOUBLE, profile ARRAY<DOUBLE>, persistence DOUBLE"


def _with_usual(readings: DataFrame, stations: DataFrame, zone: str) -> DataFrame:
    """``readings`` with ``known``, and the station's usual shares at both times, NULL for a station not seen before."""
    asked = with_known(readings, ["station_id"], ["share"], AHEAD).withColumn("_known_time", F.col("known.time"))
    slots = asked.withColumns({"_slot": day_slot("time", zone), "_known_slot": day_slot("_known_time", zone)})
    return slots.join(stations, "station_id", "left")


def learned_model(readings: DataFrame, zone: str = "Europe/Madrid") -> DataFrame:
    """Each station's usual shares over the day, and which part of a departure from them lasts until the forecast.

    The row without a station holds the averages of all stations, for those without readings so far.
    """
    stations = daily_profiles(readings, zone).select("station_id", "pct", "profile")
    seen = _with_usual(readings, stations, zone)
    now, before = F.col("share") - F.get("profile", F.col("_slot")), F.col("known.share") - F.get("profile", F.col("_known_slot"))
    lasting = seen.agg(F.try_divide(F.sum(now * before), F.sum(before * before))).first()[0]
    everywhere = stations.agg(F.avg("pct").alias("pct"), F.array(*[F.avg(F.get("profile", F.lit(i))) for i in range(SLOTS)]).alias("profile"))
    both = stations.unionByName(everywhere.select(F.lit(None).cast("string").alias("station_id"), "pct", "profile"))
    return both.withColumn("persistence", F.lit(min(max(lasting or 0.0, 0.0), 1.0)))


def forecasts(readings: DataFrame, model: DataFrame, since: int, zone: str = "Europe/Madrid") -> DataFrame:
    """``station_id, time, actual, forecast`` for each reading from ``since`` on, with two plain guesses beside it.

    ``usual`` is the station's average in the model and ``latest`` its latest
    reading an hour before. Without any earlier reading anywhere, half the docks are taken to be free.
    """
    general = model.where("station_id is null").first()
    average = F.lit(50.0 if general.pct is None else general.pct)
    seen = _with_usual(readings, model.where("station_id is not null").select("station_id", "pct", "profile"), zone).where(F.col("time") >= since)
    everywhere = F.array(*[F.lit(level).cast("double") for level in general.profile])

    def usual(slot: str) -> Column:
        return F.coalesce(F.get("profile", F.col(slot)), F.get(everywhere, F.col(slot)), average)

    departure = F.coalesce(F.col("known.share") - usual("_known_slot"), F.lit(0.0))
    forecast = F.least(F.greatest(usual("_slot") + departure * general.persistence, F.lit(0.0)), F.lit(100.0))
    guess = F.coalesce("pct", average)
    return seen.select("station_id", "time", F.col("share").alias("actual"), forecast.alias("forecast"), guess.alias("usual"), F.coalesce("known.share", guess).alias("latest"))


def forecast_errors(made: DataFrame) -> DataFrame:
    """One row: the number of forecasts and the mean error of ``forecast`` and of both guesses, in percentage points."""
    return made.agg(F.count(F.lit(1)).alias("n"), *[F.avg(F.abs(F.col(c) - F.col("actual"))).alias(c) for c in ("forecast", "usual", "latest")])
