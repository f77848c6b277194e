"""Merging month files that are delivered again.

Deliveries whose folder names begin alike belong together: ``drop_000_r1`` holds
files of ``drop_000`` once more. Of each month, only the file of the latest such
delivery counts, unless it has no data line. The readings keep their file's name,
so the choice is the same in whatever order the deliveries are merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freedocks.functions import period_of_file, strict_int
from freedocks.sinks.months import read_months, replace_months
from freedocks.sources.lines import is_data_line, status_fields

READING_SCHEMA = "file_name STRING, line_no BIGINT, station_id STRING, bikes INT, docks INT"

# Length of the part of a folder's name that its later deliveries share.
GROUP_LENGTH = 8


def delivery(file_name: str = "file_name") -> Column:
    """The folder that a file was delivered in."""
    return F.substring_index(file_name, "/", 1)


def files_without_data(lines: DataFrame) -> DataFrame:
    """``file_name, period`` of files that hold nothing but a header or blank lines; they replace nothing."""
    counted = lines.groupBy("file_name").agg(F.count_if(is_data_line()).alias("n"))
    return counted.where("n = 0").select("file_name", period_of_file("file_name").alias("period"))


def latest_files(readings: DataFrame) -> DataFrame:
    """``readings`` of the files that count: per month and group of deliveries, those of the latest one."""
    files = readings.select("file_name", "period").distinct()
    group = F.substring(delivery(), 1, GROUP_LENGTH)
    latest = files.groupBy("period", group.alias("_group")).agg(F.max(delivery()).alias("_latest"))
    kept = files.join(latest, (files["period"] == latest["period"]) & (delivery() == F.col("_latest"))).select("file_name")
    return readings.join(kept, "file_name", "left_semi")


def merge_deliveries(lines: DataFrame, root: str) -> None:
    """Merge status files into the readings kept by month under ``root``.

    Only months with new data lines are written, each as a whole. A file that is
    merged again takes the place of its own earlier lines.
    """
    spark = lines.sparkSession
    fields = status_fields(lines)
    new = fields.select("file_name", "line_no", "station_id", strict_int("bikes").alias("bikes"), strict_int("docks").alias("docks"), "period")
    # The months of the calendar: a short list however many lines there are.
    periods = [r["period"] for r in new.select("period").distinct().collect()]
    if not periods:
        return
    kept = read_months(spark, root, READING_SCHEMA, periods).join(new.select("file_name").distinct(), "file_name", "left_anti")
    replace_months(latest_files(kept.unionByName(new)), root)


def merged_readings(spark: SparkSession, root: str) -> DataFrame:
    """The current readings under ``root``: ``file_name, line_no, period, station_id, bikes, docks``."""
    return read_months(spark, root, READING_SCHEMA).select("file_name", "line_no", "period", "station_id", "bikes", "docks")
