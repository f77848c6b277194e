"""Readings of a station in the order of their time, each with the one before and the one after it.

A busy station can hold a large part of all lines. Its readings are therefore
ordered within spans of time, of which one task never holds more than one per
station, and the spans' edges are then joined up. As a reading's time counts
once, a span holds at most as many readings as it has seconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from freedocks.functions import line_field

# Position of a reading's time in a status line, in Unix seconds of ten digits.
LAST_REPORTED = 5
SECONDS_PATTERN = r"\A[0-9]{10}\z"

DAY = 86_400


def has_time(line: str = "line") -> Column:
    """True when the line states its time as ten digits."""
    return F.coalesce(line_field(line, LAST_REPORTED).rlike(SECONDS_PATTERN), F.lit(False))


def once_per_time(readings: DataFrame, by: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One reading per ``by`` group and time of the line: the first by file and line.

    Returns ``*by, time, *values``. ``readings`` must carry the raw line, whose time is ten digits.
    """
    first = F.min(F.struct("file_name", "line_no", *values)).alias("_first")
    timed = readings.withColumn("time", line_field("line", LAST_REPORTED).cast("long"))
    return timed.groupBy(*by, "time").agg(first).select(*by, "time", *[F.col(f"_first.{v}").alias(v) for v in values])


def in_sequence(readings: DataFrame, by: Sequence[str], values: Sequence[str], span: int = DAY) -> DataFrame:
    """``readings`` with ``number`` (from 0 in each ``by`` group), ``before`` and ``after``.

    The latter two hold the ``time`` and ``values`` of the group's neighbouring
    readings, and are NULL at its ends. ``by`` columns are never NULL, and times
    are unique within a group.
    """
    keys = [*by, "_span"]
    spanned = readings.withColumn("_span", F.floor(F.col("time") / span))
    here = F.struct("time", *values)
    inside = W.partitionBy(*keys).orderBy("time")
    ordered = spanned.withColumns({"_rank": F.row_number().over(inside) - 1, "before": F.lag(here).over(inside), "after": F.lead(here).over(inside)})

    edges = spanned.groupBy(*keys).agg(F.min_by(here, "time").alias("_first"), F.max_by(here, "time").alias("_last"), F.count(F.lit(1)).alias("_n"))
    across = W.partitionBy(*by).orderBy("_span")
    earlier = F.sum("_n").over(across.rowsBetween(W.unboundedPreceding, -1))
    edges = edges.select(*keys, F.coalesce(earlier, F.lit(0)).alias("_start"), F.lag("_last").over(across).alias("_previous"), F.lead("_first").over(across).alias("_next"))
    return ordered.join(edges, keys).select(
        *readings.columns,
        (F.col("_rank") + F.col("_start")).alias("number"),
        F.coalesce("before", "_previous").alias("before"),
        F.coalesce("after", "_next").alias("after"),
    )


def with_known(readings: DataFrame, by: Sequence[str], values: Sequence[str], delay: int, span: int = DAY) -> DataFrame:
    """``readings`` with ``known``: ``time`` and ``values`` of the group's latest reading at least ``delay`` seconds older.

    It is NULL where there is none. Every reading stands in line twice, when it
    asks and when it becomes known, so no reading is joined with a range of others.
    ``by`` columns are never NULL, and times are unique within a group.
    """
    keys = [*by, "_span"]
    turns = F.array(
        F.struct((F.col("time") + delay).alias("_at"), F.lit(False).alias("_asks")),
        F.struct(F.col("time").alias("_at"), F.lit(True).alias("_asks")),
    )
    events = readings.select("*", F.inline(turns)).withColumns(
        {"_span": F.floor(F.col("_at") / span), "_told": F.when(~F.col("_asks"), F.struct("time", *values))}
    )
    so_far = W.partitionBy(*keys).orderBy("_at", "_asks").rowsBetween(W.unboundedPreceding, 0)
    inside = events.withColumn("_inside", F.last("_told", ignorenulls=True).over(so_far)).where("_asks")
    earlier_spans = W.partitionBy(*by).orderBy("_span").rowsBetween(W.unboundedPreceding, -1)
    told = events.groupBy(*keys).agg(F.max_by("_told", F.when(~F.col("_asks"), F.col("_at"))).alias("_told"))
    carried = told.select(*keys, F.last("_told", ignorenulls=True).over(earlier_spans).alias("_carried"))
    return inside.join(carried, keys).select(*readings.columns, F.coalesce("_inside", "_carried").alias("known"))
