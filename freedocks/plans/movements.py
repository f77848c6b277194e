"""What successive readings of a station tell: bikes taken and returned, spells without bikes or docks, and the state at every hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from freedocks.functions import is_missing, is_strict_int, line_field, strict_int, year_of_file
from freedocks.operators.cleaning import KEY_FIELDS, all_strict
from freedocks.operators.succession import has_time, in_sequence, once_per_time
from freedocks.sources.lines import is_data_line

STATUS, CLOSED = 7, "CLOSED"
HOUR = 3600


def monthly_bike_movements(fields: DataFrame) -> DataFrame:
    """Per month, how many bikes were taken from and returned to stations between successive readings.

    ``fields`` must carry the raw line. Readings of closed stations don't count,
    and neither does a month's first reading of a station, which has none before it.
    """
    open_now = F.coalesce(line_field("line", STATUS) != CLOSED, F.lit(True))
    kept = fields.where(~is_missing("station_id") & is_strict_int("bikes") & has_time() & open_now)
    by = ["period", "station_id"]
    readings = once_per_time(kept.withColumn("bikes", strict_int("bikes").cast("long")), by, ["bikes"])
    change = F.col("after.bikes") - F.col("bikes")
    none = F.lit(0).cast("long")
    stations = in_sequence(readings, by, ["bikes"]).groupBy(*by).agg(
        F.count("after").alias("pairs"),
        F.coalesce(F.sum(F.greatest(-change, none)), none).alias("taken"),
        F.coalesce(F.sum(F.greatest(change, none)), none).alias("returned"),
    )
    return stations.groupBy("period").agg(F.count(F.lit(1)).alias("stations"), *[F.sum(c).alias(c) for c in ("pairs", "taken", "returned")])


def empty_full_spells(fields: DataFrame) -> DataFrame:
    """The spells in which a station had no bikes (``empty``) or no free docks (``full``), per year.

    ``fields`` must carry the raw line. A spell is a longest run of readings in
    one state; it ends with the station's next reading, or not at all (NULL) if
    the year has none. A reading without bikes and docks, as of a closed station,
    is in neither state.
    """
    bikes, docks = strict_int("bikes"), strict_int("docks")
    state = F.when((bikes == 0) & (docks > 0), "empty").when((docks == 0) & (bikes > 0), "full")
    kept = fields.where(all_strict(KEY_FIELDS) & has_time()).withColumns({"year": year_of_file("file_name"), "state": state})
    by = ["year", "station_id"]
    ordered = in_sequence(once_per_time(kept, by, ["state"]), by, ["state"])
    edges = ordered.where("state is not null").select(
        *by,
        "time",
        "state",
        F.col("number").alias("at"),
        (~F.col("before.state").eqNullSafe(F.col("state"))).alias("starts"),
        (~F.col("after.state").eqNullSafe(F.col("state"))).alias("ends"),
        F.col("after.time").alias("ended"),
    )
    # Between a spell's first and last reading lies no other edge, so the one after its start is its end.
    paired = in_sequence(edges.where("starts or ends"), by, ["at", "ended"]).where("starts")
    last = F.when(F.col("ends"), F.struct("at", "ended")).otherwise(F.struct(F.col("after.at").alias("at"), F.col("after.ended").alias("ended")))
    spells = paired.withColumn("last", last)
    return spells.select(*by, F.col("time").alias("started"), "state", (F.col("last.at") - F.col("at") + 1).alias("readings"), F.col("last.ended").alias("ended"))


def network_by_hour(fields: DataFrame, info_lines: DataFrame) -> DataFrame:
    """Bikes and free docks of the whole network at every full hour of each year.

    ``fields`` must carry the raw line. A station counts with its latest reading
    of the year, however old, and only if the info files name it. Each station adds
    what changed since its last hour with a reading, and the hours are summed up
    in turn: no reading is repeated for the hours it stays the latest.
    """
    known = info_lines.where(is_data_line()).select(F.substring_index("line", ",", 1).alias("station_id")).distinct()
    year_start, year_end = (F.unix_seconds(F.to_timestamp(F.concat((F.col("year") + k).cast("string"), F.lit("-01-01 00:00:00+00:00")))) for k in (0, 1))
    kept = fields.where(all_strict(("bikes", "docks")) & has_time()).select(
        year_of_file("file_name").alias("year"),
        "station_id",
        line_field("line", 5).cast("long").alias("time"),
        "file_name",
        "line_no",
        strict_int("bikes").cast("long").alias("bikes"),
        strict_int("docks").cast("long").alias("docks"),
    )
    kept = kept.where((F.col("time") >= year_start) & (F.col("time") < year_end)).withColumn("hour_start", F.ceil(F.col("time") / HOUR) * HOUR)
    latest = F.min(F.struct((-F.col("time")).alias("ago"), "file_name", "line_no", "bikes", "docks"))
    hourly = kept.groupBy("year", "station_id", "hour_start").agg(latest.alias("r"), F.min("time").alias("first")).join(known, "station_id", "left_semi")

    station = W.partitionBy("year", "station_id").orderBy("hour_start")
    change = {c: F.col(f"r.{c}") - F.coalesce(F.lag(f"r.{c}").over(station), F.lit(0)) for c in ("bikes", "docks")}
    change["stations"] = F.lag("r").over(station).isNull().cast("long")
    changes = hourly.withColumns(change).groupBy("year", "hour_start").agg(*[F.sum(c).alias(c) for c in change], F.min("first").alias("first"), (-F.min("r.ago")).alias("last"))
    ends = changes.groupBy("year").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    from_hour, to_hour = F.ceil(F.col("first") / HOUR) * HOUR, F.floor(F.col("last") / HOUR) * HOUR
    hours = ends.where(from_hour <= to_hour).select("year", F.explode(F.sequence(from_hour, to_hour, F.lit(HOUR).cast("long"))).alias("hour_start"))
    running = W.partitionBy("year").orderBy("hour_start")
    summed = hours.join(changes, ["year", "hour_start"], "left").select("year", "hour_start", *[F.coalesce(F.sum(c).over(running), F.lit(0)).alias(c) for c in ("stations", "bikes", "docks")])
    pct = F.when(F.col("bikes") + F.col("docks") != 0, F.col("docks") / (F.col("bikes") + F.col("docks")) * 100)
    return summed.withColumn("pct", pct)
