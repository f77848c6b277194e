"""Whether usage changed between years: each month's change, and how much of it chance among stations could explain."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freedocks.functions import period_month, plain_count, year_of_file
from freedocks.sources.lines import is_data_line

#: Random draws per month and pair of years, and how many of them one task makes at a time.
DRAWS, AT_ONCE = 10_000, 1000
#: The range leaves out this share of draws at either end.
TAIL = 0.025

COUNTS = ["bikes_from", "docks_from", "bikes_to", "docks_to"]


def station_averages(fields: DataFrame, info_lines: DataFrame) -> DataFrame:
    """``month, year, station_id, bikes, docks``: averages of the stations that an info file of any year names."""
    known = info_lines.where(is_data_line()).select(F.substring_index("line", ",", 1).alias("station_id")).distinct()
    counts = fields.select(period_month("period", strict=False).alias("month"), year_of_file("file_name").alias("year"), "station_id", *[plain_count(c).alias(c) for c in ("bikes", "docks")])
    valid = counts.where("bikes is not null and docks is not null")
    averages = valid.groupBy("month", "year", "station_id").agg(F.avg("bikes").alias("bikes"), F.avg("docks").alias("docks"))
    return averages.join(known, "station_id", "left_semi")


def drawn_changes(stations: pd.DataFrame) -> pd.DataFrame:
    """Changes of AT_ONCE networks of as many stations, drawn with replacement from those of one month and pair of years."""
    stations = stations.sort_values("station_id")
    keys = stations.iloc[0][["month", "year_from", "year_to", "part"]].astype(int)
    drawn = np.random.default_rng(keys.tolist()).integers(len(stations), size=(AT_ONCE, len(stations)))
    bikes_from, docks_from, bikes_to, docks_to = (stations[c].to_numpy()[drawn].sum(1) for c in COUNTS)
    some = (bikes_from + docks_from > 0) & (bikes_to + docks_to > 0)
    change = (docks_to[some] / (bikes_to + docks_to)[some] - docks_from[some] / (bikes_from + docks_from)[some]) * 100
    return pd.DataFrame({**keys[:3].to_dict(), "change": change})


def usage_change_range(fields: DataFrame, info_lines: DataFrame) -> DataFrame:
    """Per month and two years: the change of the network's free-dock percentage, and its range under random draws of stations.

    Only stations with readings in both years count, each by its average bikes
    and docks. A task draws from one row per station of the network. ``low`` and
    ``high`` are the ends of the range; all three are NULL for a network without capacity.
    """
    averages = station_averages(fields, info_lines)
    years = [averages.select("month", "station_id", F.col("year").alias(f"year_{end}"), F.col("bikes").alias(f"bikes_{end}"), F.col("docks").alias(f"docks_{end}")) for end in ("from", "to")]
    pairs = years[0].join(years[1], ["month", "station_id"]).where("year_from < year_to")
    keys = ["month", "year_from", "year_to"]

    def pct(end: str) -> Column:
        bikes, docks = F.sum(f"bikes_{end}"), F.sum(f"docks_{end}")
        return F.try_divide(docks, bikes + docks) * 100

    changes = pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("stations"), (pct("to") - pct("from")).alias("change"))
    parts = pairs.withColumn("part", F.explode(F.sequence(F.lit(1), F.lit(DRAWS // AT_ONCE))))
    drawn = parts.groupBy(*keys, "part").applyInPandas(drawn_changes, "month int, year_from int, year_to int, change double")
    low, high = (F.expr(f"percentile_disc({p}) within group (order by change)").alias(name) for p, name in ((TAIL, "low"), (1 - TAIL, "high")))
    return changes.join(drawn.groupBy(*keys).agg(low, high), keys, "left")
