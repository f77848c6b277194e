"""How far riders must go from a full station to the nearest one with a free dock at that time.

The readings of a year are cut into spans of time. Each span with a full reading
gets every station's state at its start, so that it can be followed on its own:
a task holds the stations and the readings of six hours, however many there are in all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from freedocks.functions import strict_int, year_of_file
from freedocks.operators.cleaning import KEY_FIELDS, all_strict
from freedocks.operators.succession import has_time, once_per_time
from freedocks.plans.capacity import INFO_STATION, quoted_fields
from freedocks.session import new_work_path
from freedocks.sources.lines import is_data_line

INFO_LATITUDE, INFO_LONGITUDE = 3, 4
EARTH_RADIUS = 6_371_000
SPAN = 6 * 3600

FOUND = "year int, station_id string, full_readings long, stranded long, metres double, max_metres double"


def station_places(info_lines: DataFrame) -> DataFrame:
    """``year, station_id, lat, lon`` in degrees, from the first info line of each station and year; others are left out."""
    fields = info_lines.where(is_data_line()).select("file_name", "line_no", quoted_fields("line").alias("_fields"))
    lat, lon = (F.get("_fields", F.lit(i)).try_cast("double").alias(name) for i, name in ((INFO_LATITUDE, "lat"), (INFO_LONGITUDE, "lon")))
    typed = fields.select(year_of_file("file_name").alias("year"), F.get("_fields", F.lit(INFO_STATION)).alias("station_id"), F.struct("file_name", "line_no", lat, lon).alias("_line"))
    first = typed.groupBy("year", "station_id").agg(F.min("_line").alias("_first"))
    return first.select("year", "station_id", "_first.lat", "_first.lon").where("lat is not null and lon is not null")


def metres(lat: float, lon: float, lats: np.ndarray, lons: np.ndarray) -> np.ndarray:
    """Distances from one place to others along the earth's surface; all in radians."""
    half = np.sin((lats - lat) / 2) ** 2 + np.cos(lat) * np.cos(lats) * np.sin((lons - lon) / 2) ** 2
    return 2 * EARTH_RADIUS * np.arcsin(np.sqrt(np.minimum(half, 1)))


def follow_span(key: tuple, rows: pa.Table) -> pa.Table:
    """Per station, its full readings in one span of a year and how far their nearest free docks were."""
    rows = rows.sort_by("time")
    names = rows.column("station_id").combine_chunks().dictionary_encode()
    station = names.indices.to_numpy()
    time, free, full, lat, lon = (rows.column(c).to_numpy() for c in ("time", "free", "full", "lat", "lon"))
    lats, lons = np.zeros(len(names.dictionary)), np.zeros(len(names.dictionary))
    lats[station], lons[station] = np.radians(lat), np.radians(lon)
    now = np.zeros(len(lats), bool)
    around: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    found: dict[int, list[float]] = {}
    at = 0
    for i in np.flatnonzero(full):
        # Readings of the same second count as well.
        until = np.searchsorted(time, time[i], "right")
        now[station[at:until]] = free[at:until]
        at, s = until, int(station[i])
        if s not in around:
            far = metres(lats[s], lons[s], lats, lons)
            order = np.argsort(far)
            order = order[order != s]
            around[s] = order, far[order]
        order, far = around[s]
        open_docks = now[order]
        found.setdefault(s, []).append(far[open_docks.argmax()] if open_docks.any() else np.nan)
    year = key[0].as_py()
    result = []
    for s, distances in found.items():
        reached = [d for d in distances if not np.isnan(d)]
        result.append((year, names.dictionary[s].as_py(), len(distances), len(distances) - len(reached), float(sum(reached)), max(reached, default=None)))
    columns = zip(*result, strict=True)
    kinds = {"year": pa.int32(), "station_id": pa.string(), "full_readings": pa.int64(), "stranded": pa.int64(), "metres": pa.float64(), "max_metres": pa.float64()}
    return pa.table({name: pa.array(values, kind) for (name, kind), values in zip(kinds.items(), columns, strict=True)})


def nearest_free_docks(fields: DataFrame, info_lines: DataFrame) -> DataFrame:
    """Per year and station that was ever full: its full readings, and the distances to the nearest free dock.

    ``fields`` must carry the raw line. A station's state is its latest reading
    of the year. ``stranded`` counts full readings at which no other station was
    known to have a free dock. Stations without coordinates don't take part.
    """
    by = ["year", "station_id"]
    counts = {c: strict_int(c) for c in ("bikes", "docks")}
    kept = fields.where(all_strict(KEY_FIELDS) & has_time()).withColumns({"year": year_of_file("file_name"), **counts})
    places = station_places(info_lines)
    readings = once_per_time(kept, by, ["bikes", "docks"]).join(places.select(*by), by, "left_semi")
    states = readings.select(*by, "time", F.floor(F.col("time") / SPAN).alias("span"), (F.col("docks") > 0).alias("free"), ((F.col("docks") == 0) & (F.col("bikes") > 0)).alias("full"))
    # They are needed three times below; stored, the lines are taken apart and put in order only once.
    path = new_work_path(states.sparkSession, "station-states")
    states.write.parquet(path)
    states = states.sparkSession.read.schema(states.schema).parquet(path)

    # Each station's last state before a span, for spans with a full reading: as many rows as stations and spans, not readings.
    spans = states.where("full").select("year", "span").distinct()
    last = states.groupBy(*by, "span").agg(F.max_by("free", "time").alias("free"))
    asked = spans.join(places.select(*by), "year").select(*by, "span", F.lit(None).cast("boolean").alias("free"), F.lit(True).alias("asks"))
    earlier = W.partitionBy(*by).orderBy("span").rangeBetween(W.unboundedPreceding, -1)
    known = last.withColumn("asks", F.lit(False)).unionByName(asked).withColumn("free", F.last("free", ignorenulls=True).over(earlier))
    carried = known.where("asks and free").select(*by, F.lit(-1).cast("long").alias("time"), "span", "free", F.lit(False).alias("full"))

    rows = states.join(spans, ["year", "span"], "left_semi").unionByName(carried).join(places, by)
    found = rows.groupBy("year", "span").applyInArrow(follow_span, FOUND)
    reached = F.sum("full_readings") - F.sum("stranded")
    return found.groupBy(*by).agg(
        F.sum("full_readings").alias("full_readings"),
        F.sum("stranded").alias("stranded"),
        F.try_divide(F.sum("metres"), reached).alias("mean_metres"),
        F.max("max_metres").alias("max_metres"),
    )
