"""Stated station capacity against what stations report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freedocks.functions import strict_int, year_of_file
from freedocks.functions.fields import MISSING_TOKEN
from freedocks.operators.cleaning import KEY_FIELDS, all_strict
from freedocks.sources.lines import is_data_line

# Positions in the yearly info files, and the character that stands for their separating commas.
INFO_STATION, INFO_CAPACITY = 0, 8
SEPARATOR = "\x01"


def quoted_fields(line: Column | str) -> Column:
    """The fields of an info line: commas inside double quotes don't separate, and the quotes go."""
    line = F.col(line) if isinstance(line, str) else line
    parts = F.transform(F.split(line, '"', -1), lambda part, i: F.when(i % 2 == 0, F.translate(part, ",", SEPARATOR)).otherwise(part))
    return F.split(F.array_join(parts, ""), SEPARATOR, -1)


def stated_capacity(info_lines: DataFrame) -> DataFrame:
    """``year, station_id, capacity``: the first capacity that is an integer among a station's info lines of the year."""
    fields = info_lines.where(is_data_line()).select("file_name", "line_no", quoted_fields("line").alias("_fields"))
    typed = fields.select(
        year_of_file("file_name").alias("year"),
        F.get("_fields", F.lit(INFO_STATION)).alias("station_id"),
        F.struct("file_name", "line_no").alias("_place"),
        strict_int(F.get("_fields", F.lit(INFO_CAPACITY))).alias("capacity"),
    )
    named = typed.where(~F.col("station_id").isin("", MISSING_TOKEN))
    first = F.min_by("capacity", F.when(F.col("capacity").isNotNull(), F.col("_place")))
    return named.groupBy("year", "station_id").agg(first.alias("capacity"))


def station_capacity_check(fields: DataFrame, info_lines: DataFrame) -> DataFrame:
    """Each year's and station's stated capacity, its readings, and how many report more bikes and docks than that.

    Readings are counted by their sum of bikes and docks before they meet the
    capacities, so the join sees a few rows per station however many lines it has.
    """
    total = strict_int("bikes").cast("long") + strict_int("docks")
    readings = fields.where(all_strict(KEY_FIELDS)).select(year_of_file("file_name").alias("year"), "station_id", total.alias("reported"))
    counted = readings.groupBy("year", "station_id", "reported").agg(F.count(F.lit(1)).alias("n"))
    both = counted.join(stated_capacity(info_lines), ["year", "station_id"], "full")
    none = F.lit(0).cast("long")
    return both.groupBy("year", "station_id").agg(
        F.max("capacity").alias("capacity"),
        F.coalesce(F.sum("n"), none).alias("readings"),
        F.max("reported").alias("max_reported"),
        F.coalesce(F.sum(F.when(F.col("reported") > F.col("capacity"), F.col("n"))), none).alias("n_over"),
        (F.max("reported") > F.max("capacity")).alias("exceeds"),
    )
