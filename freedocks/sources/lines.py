"""Status and info files held as line tables.

A line table has one row per line of a delivered file: ``file_name`` (the
path, ``drop_NNN/YYYY/YYYY_MM_STATIONS.csv``), ``line_no`` (1-based) and
``line`` (the raw text). It keeps every byte of the files, so the jobs can
reproduce file order exactly and split lines the way the original jobs did,
with no CSV quoting rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freedocks.functions import (
    BIKES,
    DOCKS,
    EBIKE,
    MECHANICAL,
    STATION_ID,
    line_field,
    period_of_file,
)

LINE_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"

# Base-name suffix of monthly status files; yearly info files end in _INFO.csv.
STATUS_SUFFIX = "_STATIONS.csv"


def read_line_table(spark: SparkSession, *paths: str) -> DataFrame:
    """Read one or more Parquet line tables with their fixed schema (no inference)."""
    return spark.read.schema(LINE_SCHEMA).parquet(*paths)


def only_status_files(lines: DataFrame) -> DataFrame:
    """Keep the lines of monthly status files; yearly info files are left out by name.

    The suffix holds no ``/``, so testing the whole path is the same as testing
    its base name, and the test reaches the Parquet scan as a pushed filter.
    """
    return lines.where(F.col("file_name").endswith(STATUS_SUFFIX))


def is_data_line() -> "F.Column":
    """True for a data line: not a file's line 1 (the header) and not blank."""
    return (F.col("line_no") != 1) & (F.col("line") != "")


def status_fields(
    lines: DataFrame,
    *,
    keep_headers: bool = False,
    with_line: bool = False,
    all_leading: bool = False,
) -> DataFrame:
    """Split status lines into the positional fields the jobs read.

    Returns ``file_name, line_no, period, station_id, bikes, docks`` as text,
    each NULL when empty or absent. ``period`` is the month in the file's base
    name. Each file's line 1 and blank lines are skipped unless
    ``keep_headers``, which keeps them with ``is_data`` false so that a file
    without any data line still marks its month. ``with_line`` adds the raw
    line; ``all_leading`` adds fields 2 and 3 (``mechanical``, ``ebike``).
    """
    data = is_data_line()
    if not keep_headers:
        lines = lines.where(data)
    cols = ["file_name", "line_no", period_of_file("file_name").alias("period")]
    positions = [("station_id", STATION_ID), ("bikes", BIKES)]
    if all_leading:
        positions += [("mechanical", MECHANICAL), ("ebike", EBIKE)]
    positions.append(("docks", DOCKS))
    cols += [line_field("line", i).alias(name) for name, i in positions]
    if with_line:
        cols.append("line")
    if keep_headers:
        cols.append(F.coalesce(data, F.lit(False)).alias("is_data"))
    return lines.select(*cols)
