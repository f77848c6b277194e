"""Stations grouped by how their free docks rise and fall over the day.

Groups are found by k-means. Profiles are whole numbers of a millionth of a
percentage point, so every sum is exact: the groups are the same however Spark
spreads the stations and in whatever order it adds them up.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freedocks.plans.live import SLOTS, daily_profiles
from freedocks.session import new_work_path

UNIT = 10**6
#: Stations that the first centres are drawn from, and the number of draws. All stations then decide where centres move.
SAMPLE, STARTS = 2000, 40


def first_centres(points: np.ndarray, groups: int, starts: int = STARTS) -> np.ndarray:
    """The best centres of several searches from random starts, each start favouring points far from those drawn."""
    random, best = np.random.default_rng(7), None
    for _ in range(starts):
        centres = points[random.integers(len(points), size=1)]
        while len(centres) < groups:
            far = ((points[:, None] - centres) ** 2).sum(2).min(1)
            if not far.any():
                break
            centres = np.vstack([centres, points[random.choice(len(points), p=far / far.sum())]])
        cost = np.inf
        while True:
            distances = ((points[:, None] - centres) ** 2).sum(2)
            nearest, now = distances.argmin(1), distances.min(1).sum()
            if now >= cost:
                break
            cost = now
            centres = np.array([points[nearest == g].mean(0) if (nearest == g).any() else centres[g] for g in range(len(centres))])
        if best is None or cost < best[0]:
            best = cost, centres
    return best[1]


def _nearest(centres: list[list[int]]) -> Column:
    """The squared distance to the nearest centre, and that centre's number from 1."""

    def distance(centre: list[int]) -> Column:
        squares = F.zip_with("point", F.array(*[F.lit(x).cast("long") for x in centre]), lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, x: total + x)

    return F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(i).alias("group_no")) for i, c in enumerate(centres, 1)]))


def station_groups(readings: DataFrame, groups: int = 4, zone: str = "Europe/Madrid") -> DataFrame:
    """``station_id, readings, pct, group_no`` for every station with a reading.

    Groups are numbered from 1 by the average share of their centres. There are
    fewer where stations have fewer different profiles.
    """
    spark, path = readings.sparkSession, new_work_path(readings.sparkSession, "station-profiles")
    point = F.transform("profile", lambda x: F.round(x * UNIT).cast("long"))
    profiles = daily_profiles(readings, zone).select("station_id", "readings", "pct", point.alias("point"))
    profiles.write.parquet(path)
    profiles = spark.read.schema(profiles.schema).parquet(path)

    drawn = profiles.orderBy(F.xxhash64("station_id"), "station_id").limit(SAMPLE).select("point").collect()
    if not drawn:
        return profiles.select("station_id", "readings", "pct", F.lit(None).cast("int").alias("group_no"))
    centres = first_centres(np.array([r.point for r in drawn], float), groups).round().astype(int).tolist()
    cost = None
    while True:
        centres.sort(key=lambda c: (sum(c), c))
        placed = profiles.withColumn("nearest", _nearest(centres))
        sums = [F.sum(F.get("point", F.lit(i)).cast("decimal(38,0)")) for i in range(SLOTS)]
        # One row per group, however many stations there are.
        found = placed.groupBy("nearest.group_no").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("nearest.distance").cast("decimal(38,0)")).alias("cost"), F.array(*sums).alias("sums")).collect()
        now = sum(r.cost for r in found)
        if cost is not None and now >= cost:
            return placed.select("station_id", "readings", "pct", "nearest.group_no")
        cost = now
        for r in found:
            centres[r.group_no - 1] = [int(round(s / r.n)) for s in r.sums]
