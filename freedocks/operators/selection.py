"""Picking one reading per station.

A station may report many times a month with conflicting counts, and nothing
marks which reading is right; the jobs keep the first. "First" is defined by
an explicit order, ``file_name`` then ``line_no`` by default, so the pick is
the same at any partitioning and on any re-run after a lost executor.

The pick is a two-level aggregation, with no sort of the raw lines:

1. per group, station and file, a hash aggregation keeps the first line
   number and its counts (``min`` and ``min_by`` on numbers). It runs
   partially in every map task, so at most one row per station and file
   leaves a task however hot the station; a station holding a third of all
   lines costs its tasks a hash-map update per line, not one reducer.
2. per group and station, the first file's row wins. This level sees one row
   per station and file, a size fixed by the network and the deliveries.

Rows that may not be picked are not filtered out first: they fall into a
NULL station key and are still counted by any ``counts`` aggregates. This
also keeps the selection inside the aggregation, so Catalyst has no
predicate to inline into the line parsing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_ORDER = ("file_name", "line_no")


def pick_first(
    df: DataFrame,
    order_by: Sequence[str] = LINE_ORDER,
    by: Sequence[str] = (),
    key: str | Column = "station_id",
    payload: Sequence[str] = ("bikes", "docks"),
    keep: Column | None = None,
    counts: Mapping[str, Column] | None = None,
    check: tuple[Column, Column] | None = None,
) -> DataFrame:
    """For each ``by`` group and station key, the first row in ``order_by`` among rows to ``keep``.

    Returns ``*by, station_id, *order_by, *payload, *counts``. Rows outside
    ``keep`` get a NULL station key and NULL picks; ``counts`` are count-like
    aggregates (summed across files) evaluated over every row. ``check`` is a
    condition every row must meet and the error message to stop the job with
    otherwise; it is evaluated with the grouping key, on every row.
    """
    keep = F.lit(True) if keep is None else keep
    counts = dict(counts or {})
    file_col, rest = order_by[0], list(order_by[1:])
    position = F.col(rest[0]) if len(rest) == 1 else F.struct(*rest)
    position_if_kept = F.when(keep, position)
    station = F.col(key) if isinstance(key, str) else key
    group_key = F.when(keep, station)
    if check is not None:
        ok, message = check
        group_key = F.when(~F.coalesce(ok, F.lit(False)), F.raise_error(message).cast("string")).otherwise(group_key)
    per_file = df.groupBy(*by, group_key.alias("station_id"), F.col(file_col)).agg(
        F.min(position_if_kept).alias("_pos"),
        *[F.min_by(F.col(c), position_if_kept).alias(c) for c in payload],
        *[agg.alias(name) for name, agg in counts.items()],
    )
    first = F.min(F.when(F.col("_pos").isNotNull(), F.struct(file_col, "_pos", *payload)))
    per_station = per_file.groupBy(*by, "station_id").agg(
        first.alias("_first"), *[F.sum(name).alias(name) for name in counts]
    )
    if len(rest) == 1:
        positions = [F.col("_first._pos").alias(rest[0])]
    else:
        positions = [F.col("_first._pos")[c].alias(c) for c in rest]
    return per_station.select(
        *by,
        "station_id",
        F.col(f"_first.{file_col}").alias(file_col),
        *positions,
        *[F.col(f"_first.{c}").alias(c) for c in payload],
        *counts.keys(),
    )


def first_per_station(
    df: DataFrame,
    order_by: Sequence[str] = LINE_ORDER,
    by: Sequence[str] = (),
    key: str | Column = "station_id",
    payload: Sequence[str] = ("bikes", "docks"),
    keep: Column | None = None,
    check: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Keep one whole reading per ``by`` group and station: the first in ``order_by``.

    Returns ``*by, station_id, *order_by, *payload``, one row per station
    that has a row to ``keep``. ``order_by`` must be unique within a station
    for the pick to be repeatable; file name and line number are.
    """
    picked = pick_first(df, order_by=order_by, by=by, key=key, payload=payload, keep=keep, check=check)
    return picked.where(F.col(order_by[0]).isNotNull())
