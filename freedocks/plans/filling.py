"""Missing bike or dock counts filled in from each station's usual size, kept as a table by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freedocks.functions import is_missing, is_strict_int, line_field, strict_int, year_of_file
from freedocks.operators.cleaning import KEY_FIELDS, all_strict
from freedocks.plans.movements import CLOSED, STATUS
from freedocks.session import new_work_path
from freedocks.sinks.months import read_months, replace_months

FILLED_SCHEMA = "file_name STRING, line_no BIGINT, station_id STRING, bikes BIGINT, docks BIGINT, filled STRING"


def usual_sizes(fields: DataFrame) -> DataFrame:
    """``year, station_id, size``: a station's most frequent positive sum of bikes and docks, the largest on a tie."""
    total = strict_int("bikes").cast("long") + strict_int("docks")
    sums = fields.where(all_strict(KEY_FIELDS)).select(year_of_file("file_name").alias("year"), "station_id", total.alias("size"))
    counted = sums.where("size > 0").groupBy("year", "station_id", "size").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("year", "station_id").agg(F.max_by("size", F.struct("n", "size")).alias("size"))


def fill_counts(fields: DataFrame, sizes: DataFrame) -> DataFrame:
    """Readings with both counts, and those that lack one, which ``filled`` names.

    ``fields`` must carry the raw line. The missing count is what is left of the
    station's usual size, and 0 for a closed station. It stays NULL for a station
    without a usual size.
    """
    no_bikes, no_docks = is_missing("bikes") & is_strict_int("docks"), is_strict_int("bikes") & is_missing("docks")
    kept = fields.where(is_strict_int("station_id") & (all_strict(("bikes", "docks")) | no_bikes | no_docks)).select(
        "file_name",
        "line_no",
        "period",
        "station_id",
        year_of_file("file_name").alias("year"),
        strict_int("bikes").cast("long").alias("bikes"),
        strict_int("docks").cast("long").alias("docks"),
        (F.coalesce(line_field("line", STATUS), F.lit("")) == CLOSED).alias("closed"),
    )
    rest = F.greatest(F.col("size") - F.coalesce("bikes", "docks"), F.lit(0))
    missing = F.when(F.col("closed"), F.lit(0)).when(F.col("size").isNotNull(), rest)
    filled = F.when(F.col("bikes").isNull(), "bikes").when(F.col("docks").isNull(), "docks")
    counts = {c: F.coalesce(c, missing).alias(c) for c in ("bikes", "docks")}
    return kept.join(sizes, ["year", "station_id"], "left").select("file_name", "line_no", "station_id", *counts.values(), filled.alias("filled"), "period")


def renew_filled(fields: DataFrame, root: str) -> None:
    """Fill the readings of whole years and write them in place of their months kept under ``root``.

    Lines that could not be filled are kept too, with their count NULL, so that they can be reported.
    """
    path = new_work_path(fields.sparkSession, "usual-sizes")
    sizes = usual_sizes(fields)
    sizes.write.parquet(path)
    # Read back, the sizes' own size is known: one row per year and station meets the lines without a shuffle of these.
    replace_months(fill_counts(fields, fields.sparkSession.read.schema(sizes.schema).parquet(path)), root)


def filled_readings(spark: SparkSession, root: str) -> DataFrame:
    """The readings under ``root`` that have both counts, given or filled in."""
    kept = read_months(spark, root, FILLED_SCHEMA).where("bikes is not null and docks is not null")
    return kept.select("file_name", "line_no", "period", "station_id", "bikes", "docks", "filled")


def fill_report(spark: SparkSession, root: str) -> DataFrame:
    """Per month under ``root``, the lines that were filled and those left out for want of a usual size."""
    out = F.col("bikes").isNull() | F.col("docks").isNull()
    counts = F.count_if(F.col("filled").isNotNull() & ~out).alias("filled"), F.count_if(out).alias("left_out")
    return read_months(spark, root, FILLED_SCHEMA).groupBy("period").agg(*counts)
